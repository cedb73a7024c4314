"""Tests for storing and listing uploads on the file system. Malicious file names are synthetic."""

from datetime import datetime

import pytest

from grantlake.plans.inferred import InferredTables
from grantlake.plans.uploads import file_listing, landing_report, store_uploads
from tests.support import rows

SCHEMA = (
    "upload_id bigint, batch_id bigint, folder_id bigint, file_name string, size_bytes bigint,"
    " received_at timestamp_ntz, modified_at timestamp_ntz, content string"
)
RECEIVED_AT = datetime(2025, 3, 9, 2, 30, 59, 999_999)


@pytest.fixture
def uploads(frame):
    def make_uploads(*files):
        data = [
            (upload_id, 1, 7, name, len(text), RECEIVED_AT, RECEIVED_AT, text)
            for upload_id, (name, text) in enumerate(files)
        ]
        return frame(SCHEMA, *data)

    return make_uploads


def read_files(root):
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_stores_only_accepted_files_and_prevents_path_traversal(uploads, tmp_path):
    batch_df = uploads(
        ("../../a.csv", "old"),
        ("/a.csv", "new"),
        ("b.txt", ""),
        ("c.csv", "large"),
        ("d/", ""),
    )
    store_uploads(batch_df, str(tmp_path / "in/landing"), max_bytes=3)
    assert read_files(tmp_path) == {"in/landing/7/a.csv": "new"}
    assert rows(
        landing_report(batch_df, max_bytes=3),
        "upload_id",
        "error",
        "batch_ok",
        "stored",
    ) == [
        (0, None, False, False),
        (1, None, False, True),
        (2, "not_csv", False, False),
        (3, "too_large", False, False),
        (4, "bad_name", False, False),
    ]


def test_later_upload_overwrites_entire_file(uploads, tmp_path):
    for text in ("a long first version", "é"):
        store_uploads(uploads(("a.csv", text)), str(tmp_path))
    assert read_files(tmp_path) == {"7/a.csv": "é"}


def test_listing_preserves_names_unsupported_by_file_system(spark, uploads, tmp_path):
    store_uploads(
        uploads(("x" * 300 + ".csv", "long"), ("a\0.csv", "nul"), ("b.csv", "b")),
        str(tmp_path),
    )
    assert {"b", "long", "nul"} < set(read_files(tmp_path).values())
    assert rows(file_listing(spark, str(tmp_path)), "path", "bytes") == [
        ("7/a\0.csv", 3),
        ("7/b.csv", 1),
        (f"7/{'x' * 300}.csv", 4),
    ]


def test_listing_is_recursive_and_includes_hidden_files(spark, uploads, tmp_path):
    root = tmp_path / "año 100%"
    store_uploads(uploads((".a.csv", ""), ("_é %20.csv", "é")), str(root / "x/y"))
    assert rows(file_listing(spark, str(root))) == [
        ("x/y/7/.a.csv", 0, "2025-03-09T02:30:59+00:00", 1),
        ("x/y/7/_é %20.csv", 2, "2025-03-09T02:30:59+00:00", 2),
    ]
    assert rows(file_listing(spark, str(tmp_path / "missing"))) == []


def test_load_infers_schema_and_skips_empty_files(spark, frame, tmp_path):
    tables = InferredTables(spark, str(tmp_path))
    schema = "folder_id bigint, name string, content string"
    content = f"n;N;a.b;flag;text\n 007;1;{2**63};TRUE; x\n-1;2.5;1;false;1\n;;;;\n"
    tables.load(frame(schema, (1, "any.csv", content), (1, "other.csv", "a\nold\n")))
    tables.load(frame(schema, (1, "any.csv", "n\n"), (1, "other.csv", "b\n2\n")))
    typed_df = tables.table(1, "any")
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
    ]
    assert rows(typed_df) == [
        (-1, 2.5, 1, False, "1"),
        (7, 1, 2.0**63, True, " x"),
        (None,) * 5,
    ]
    assert rows(tables.table(1, "other"), "b") == [(2,)]
