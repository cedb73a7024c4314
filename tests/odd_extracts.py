"""Generate small extracts in which almost every value is an edge case. All data is synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BLANKS = [None, "", " ", "\xa0"]
IDS = [
    *BLANKS,
    *map(str, range(1, 25)),
    "007",
    "+7",
    "-0",
    " 3",
    "4\t",
    "\u20035",
    "TMP-1",
    "9" * 19,
]
DATES = [
    *BLANKS,
    *(
        "2023-01-01",
        "2023-03-12 02:30:00",
        " 2023-06-30T23:59:59 ",
        "2023-12-31",
        "2021-01-03",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2020-01-01 24:00:00",
        "2020-01-01\n",
        "0000-01-01",
        "0001-01-01",
    ),
    *(
        "1582-10-10",
        "9999-12-31",
        "31/12/2022",
        "30/02/2022",
        "1/2/2022",
        "2022",
        "2022-1-1",
        "soon",
    ),
    *["2023-05-05"] * 6,
]
AMOUNTS = [
    *BLANKS,
    *(
        "10",
        "10.0",
        "1e1",
        " 2.50 ",
        "-3.25",
        "+.5",
        "7.",
        "0",
        "-0",
        "1,5",
        "-1,250",
        "1.000,5",
    ),
    *("NaN", "Infinity", "1e999", "12d", "0x10", "\t4", "4\n", "٣", "1 000", "."),
]
COUNTRIES = [
    *BLANKS,
    *["DE"] * 5,
    "de",
    " DE",
    "NA",
    "AR",
    "FR",
    "Île de  Vorn",
    "ÎLE\xa0DE VORN",
]
CODES = [*BLANKS, "A", "a", "A ", "B.1", "B.2", "😀", "￮"]
WORDS = [
    "wind",
    "Wind",
    "solar",
    "SOLAR",
    "ocean",
    "Ωμέγα",
    "ветер",
    "风能",
    "x2",
    "it's",
    "a_b",
    "🌱",
]
SEPARATORS = [" ", " ", " ", "; ", ", ", '"', "\n", "\r\n", "\\", " - ", "\xa0"]
PATHS = [*BLANKS, "/", "/a", "a/b", "/a//b/", "/a/b/c", "/A/b", "/ a"]
FILE_NAMES = [
    *["project.csv", "organization.csv", "topics.csv", "legalBasis.csv"] * 4,
    *(
        None,
        "",
        "in/",
        "../project.csv",
        "webLink.csv",
        "PROJECT.CSV",
        ".csv",
        "_a b%20é.csv",
    ),
    *("project.csv\n", "notes.txt"),
]
VALUES_BY_COLUMN = {
    **dict.fromkeys(["id", "projectID", "projectId", "organisationID"], IDS[:9]),
    **dict.fromkeys(["startDate", "endDate"], DATES),
    **dict.fromkeys(["totalCost", "ecContribution", "ecMaxContribution"], AMOUNTS[:13]),
    **dict.fromkeys(
        ["topic", "topicCode", "legalBasis", "code", "status", "keywords"], CODES
    ),
    **dict.fromkeys(
        ["title", "Title", "name", "topicName", "", "Unnamed: 0", "a;b"], SEPARATORS
    ),
    "country": COUNTRIES,
    "year": ["2020", "0", " 2020", "20200", ""],
}


def write_extracts(
    output_dir: Path, template_dir: str, size: int, seed: int = 0
) -> str:
    """Write extracts using the schemas in ``template_dir``. Most tables get ``size`` rows."""
    rng = random.Random(seed)
    timestamps = [
        datetime(2025, 6, 29) + timedelta(days=days)
        for days in (0, 1, 1.5, 2, 3, 3.0001)
    ]
    valid_vectors = [[round(rng.gauss(0, 1), 2) for _ in range(384)] for _ in range(8)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 383,
        [0.0] * 384,
        *([1.0] * 383 + [x] for x in (None, math.nan, math.inf)),
    ]

    def generate_text():
        length = rng.choice([0, 1, 2, 5, 25, 29, 30, 60])
        return rng.choice(
            [
                None,
                *[
                    "".join(
                        rng.choice(SEPARATORS) + rng.choice(WORDS)
                        for _ in range(length)
                    )
                ]
                * 9,
            ]
        )

    def generate_csv():
        header = rng.choices(list(VALUES_BY_COLUMN), k=rng.randint(1, 9))
        widths = [
            len(header) + rng.choice([0, 0, 0, 0, -1, 1])
            for _ in range(rng.randint(0, 9))
        ]
        records = [
            [rng.choice(VALUES_BY_COLUMN[column]) for column in [*header, ""][:width]]
            for width in widths
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=rng.choice(";;,")).writerows(
            [header, *records, *records[:1]]
        )
        return rng.choice(
            [None, "", "\ufeff" + buffer.getvalue(), *[buffer.getvalue()] * 12]
        )

    def generate_value(table, column, row_index):
        if column in ("line_no", "upload_id", "update_id", "request_id"):
            return row_index * 2**34 * (-1) ** row_index
        if (table, column) == ("project_vectors", "id"):
            return str(row_index)
        if column in ("title", "abstract") and "project" in table:
            return generate_text()
        if column == "content":
            return generate_csv()
        choices_by_column = {
            "id": IDS,
            "project_id": IDS,
            "organisation_id": IDS[:12],
            "country": COUNTRIES + [None] * (40 if table == "search_requests" else 0),
            "vat_number": [
                *BLANKS * 20,
                "MISSING",
                "de 1",
                "DE-1",
                "FR2",
                "fr2 ",
                "IT3",
            ],
            "term_path": PATHS,
            "role": [None, "thirdParty", "coordinator"],
            "file_name": FILE_NAMES,
            "size_bytes": [0, *[5] * 8, 104_857_600, 104_857_601],
            "batch_id": range(size),
            "folder_id": [-1, 1, 2],
            "embedding": valid_vectors * 3 + invalid_vectors,
            "q": [
                None,
                "",
                "?!",
                "unheard",
                *WORDS,
                "wind solar",
                "Ocean, WIND wind",
                "wind unheard",
            ],
            "k": [None, None, 0, 1, 2, 3, 50, 51],
            "vector_only": [None, False, True],
            "year_min": [*[None] * 9, -1, 0, 2023],
            "year_max": [*[None] * 9, 0, 2023],
        }
        choices_by_suffix = {
            "date": DATES,
            "cost": AMOUNTS,
            "contribution": AMOUNTS,
            "at": timestamps,
        }
        default_choices = (
            CODES if table != "raw_organization" or column == "name" else [None]
        )
        return rng.choice(
            choices_by_column.get(column)
            or choices_by_suffix.get(column.split("_")[-1], default_choices)
        )

    for source in sorted(Path(template_dir).glob("*.parquet")):
        table = source.stem
        if not table.startswith(("raw_", "project_", "bronze_", "search_")):
            continue
        schema = pq.ParquetDataset(source).schema
        row_count = size * (3 if table in ("raw_organization", "bronze_uploads") else 1)
        rows = [
            {column: generate_value(table, column, i) for column in schema.names}
            for i in range(row_count)
        ]
        if table == "project_updates":
            rows += rows[::5]
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / source.name)
    return str(output_dir)
