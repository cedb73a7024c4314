"""Test parsing CSV from files and from string columns. The malformed inputs are synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.operators.csv_files import describe_files, scan_files
from grantlake.sources.bronze import normalize_column_names, read_csv
from tests.support import physical_plan, rows

CELLS = st.text(alphabet='ab ;,#"\\\r\n\0é🌱', max_size=6)
TABLES = st.lists(st.lists(CELLS, min_size=3, max_size=3), max_size=8)


def render_csv(records, delimiter=";", **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, **dialect).writerows(
        [["a", "b", "c"], *records]
    )
    return buffer.getvalue()


def collect_in_line_order(df):
    return [list(row)[1:] for row in df.orderBy("line_no").collect()]


def nullify_empty_cells(records):
    return [[cell or None for cell in record] for record in records]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(TABLES, st.sampled_from(";,"), st.sampled_from(["\n", "\r\n"])),
        min_size=8,
    )
)
def test_scan_files_round_trip(frame, files):
    contents = [
        render_csv(records, delimiter, lineterminator=ending)
        for records, delimiter, ending in files
    ]
    scanned_df = scan_files(frame("file int, content string", *enumerate(contents)))
    assert rows(scanned_df, "file", "record_no", "cells") == [
        (file_id, record_no, cells)
        for file_id, (records, _, _) in enumerate(files)
        for record_no, cells in enumerate(nullify_empty_cells(records), 1)
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(TABLES, st.sampled_from(";,"), st.sampled_from(["\n", "\r\n"]))
def test_read_csv_round_trip(spark, tmp_path_factory, records, delimiter, ending):
    path = tmp_path_factory.mktemp("bronze") / "export.csv"
    path.write_bytes(render_csv(records, delimiter, lineterminator=ending).encode())
    assert collect_in_line_order(read_csv(spark, str(path))) == nullify_empty_cells(
        records
    )


def test_both_readers_pad_short_records_and_skip_long_ones(spark, frame, tmp_path):
    content = '\ufeff"a;1",b\r\n\r\n1\r\n2,x,\r\n"3,\n4"\r\n5,,x\r\n6,NA'
    expected = [["1", None], ["3,\n4", None], ["6", "NA"]]
    (tmp_path / "export.csv").write_bytes(content.encode())
    df = read_csv(spark, str(tmp_path / "export.csv"))
    assert df.columns == ["line_no", "a;1", "b"]
    assert collect_in_line_order(df) == expected
    assert df.count() == 3
    files_df = frame("content string", (content,))
    assert [
        cells for _, cells in rows(scan_files(files_df), "record_no", "cells")
    ] == expected
    assert rows(describe_files(files_df)) == [(",", ["a;1", "b"], 3, 2, 2)]


def test_malformed_or_large_file_does_not_affect_other_files(frame):
    large_field = 'x""\n' * 300_000
    files_df = frame(
        "file int, content string",
        (1, 'a;b\n"open;1\n2;3'),
        (2, f'a;b\n"{large_field}";1'),
        (3, None),
    )
    scanned_df = scan_files(files_df)
    assert rows(scanned_df.filter("file > 1"), "cells") == [
        ([large_field.replace('""', '"'), "1"],)
    ]
    assert "Exchange" not in physical_plan(scanned_df)


def test_scans_all_records_of_large_file(frame):
    files_df = frame(
        "content string", ("a;b\n" + '1;"x"\n2;y;z\n' * 200_000,)
    ).repartition(2)
    assert rows(scan_files(files_df).groupBy("cells").max("record_no")) == [
        (["1", "x"], 200_000)
    ]


@pytest.mark.parametrize("content", [None, "", "\n\n"])
def test_missing_or_empty_export_returns_no_rows(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "export.csv").write_text(content)
    df = read_csv(spark, str(tmp_path / "export.csv"))
    assert (df.columns, df.count()) == ([], 0)


def test_part_files_are_read_in_name_order(spark, tmp_path):
    (tmp_path / "part 1+é.csv").write_text("n\n0\n")
    (tmp_path / "part 2.csv.gz").write_bytes(gzip.compress(b"n\n1\n2\n"))
    (tmp_path / "part 3.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(3, 500))
    )
    assert collect_in_line_order(read_csv(spark, str(tmp_path))) == [
        [str(n)] for n in range(500)
    ]


def test_header_mismatch_between_part_files_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a;b\n1;2\n")
    (tmp_path / "2.csv").write_text("b;a\n2;1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_row_order_is_preserved_across_partitions(spark, setting, tmp_path):
    row_count = 40_000
    (tmp_path / "big.csv").write_text(
        "n;pad\n" + "".join(f"{n};{'x' * 99}\n" for n in range(row_count))
    )
    with setting("spark.sql.files.maxPartitionBytes", "1m"):
        df = read_csv(spark, str(tmp_path / "big.csv")).drop("pad")
        assert df.rdd.getNumPartitions() > 1
        assert collect_in_line_order(df) == [[str(n)] for n in range(row_count)]


@pytest.mark.parametrize(
    ("preamble", "ending", "stray"),
    [("", "\n", ""), ("\ufeff\r\n", "\r\n", ""), ("", "\n", 'a 5" disk;b;c\n')],
)
def test_multiline_records_are_parsed_across_partitions(
    spark, setting, tmp_path, preamble, ending, stray
):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('aé;"\r\n', k=9)) for _ in range(3)] for _ in range(300)
    ]
    records[100][1] = "a field longer than a part\n" * 200
    path = tmp_path / "export.csv"
    path.write_bytes(
        (preamble + render_csv(records, lineterminator=ending) + stray + "x;y").encode()
    )
    expected = [
        *records,
        *([stray.strip().split(";")] if stray else []),
        ["x", "y", None],
    ]
    with setting("spark.sql.files.maxPartitionBytes", "1k"):
        partitioned_df = read_csv(spark, str(path))
        assert collect_in_line_order(partitioned_df) == expected
        assert partitioned_df.rdd.getNumPartitions() > 10


@settings(max_examples=5, deadline=None, database=None)
@given(st.integers())
def test_read_csv_matches_scan_files(spark, frame, setting, tmp_path_factory, seed):
    fragments = ["a", "é", ";", ",", '"', '""', "\r", "\n", "\r\n"]
    body = "".join(
        random.Random(seed).choices(fragments, [9, 2, 4, 1, 2, 1, 1, 2, 2], k=4000)
    )
    content = '"a' + "\r\n" * 400 + '\n";b;c\n1;2;DE\r\n' + body + "\n"
    path = tmp_path_factory.mktemp("bronze") / "export.csv"
    path.write_bytes(content.encode())
    scanned = rows(
        scan_files(frame("content string", (content,))), "record_no", "cells"
    )
    with setting("spark.sql.files.maxPartitionBytes", "600"):
        assert collect_in_line_order(read_csv(spark, str(path))) == [
            cells for _, cells in scanned
        ]


def test_duplicate_and_blank_headers_get_unique_names():
    header = ["projectID", "projectId", "", "Title", "title", "title", "line_no"]
    expected = [
        "project_id",
        "projectId",
        "unnamed_2",
        "Title_3",
        "title",
        "title_5",
        "line_no_6",
    ]
    assert normalize_column_names(header) == expected
