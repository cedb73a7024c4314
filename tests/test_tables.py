"""Tests for table storage and scratch space."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from grantlake.operators.concurrency import map_concurrently
from grantlake.sources.parquet import (
    BUCKETS,
    BucketedTable,
    ParquetTable,
    PartitionedTable,
)
from grantlake.sources.scratch import materialize, new_scratch_folder, scratch_scope
from grantlake.sources.tables import MAX_FOLDERS, Table
from tests.support import rows

SCHEMA = "key int, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_missing_table_reads_as_empty(spark, table):
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == ([], 0)
    assert Table(spark, table.path, SCHEMA).read().columns == ["key", "value"]


def test_corrupt_table_raises_on_read(frame, table):
    table.replace(frame(SCHEMA, (1, 1)))
    for part_file in Path(table.path).glob("*/*.parquet"):
        part_file.write_text("damage made up for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_replacing_table_from_itself_preserves_reader_snapshot(frame, table):
    table.replace(frame(SCHEMA, (1, 1)))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.withColumn("value", lit(2))) == 1
    assert (rows(snapshot_df), rows(table.read())) == ([(1, 1)], [(1, 2)])
    assert len(table.unused_folders()) == 1


def test_failed_upsert_preserves_existing_rows(frame, table):
    table.replace(frame(SCHEMA, (1, 1)))
    failing_df = table.read().withColumn("value", raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, ["key"])
    assert rows(table.read()) == [(1, 1)]


def test_parquet_table_stores_only_current_rows_and_survives_failed_write(
    spark, frame, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "table"))
    for value in range(3):
        table.replace_unless_empty(frame(SCHEMA, (1, value), (2, value)))
    failing_df = table.read().withColumn("value", raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        table.replace_unless_empty(failing_df)
    assert rows(spark.read.parquet(table.path)) == [(1, 2), (2, 2)]
    assert sorted(pd.read_parquet(table.path).values.tolist()) == [[1, 2], [2, 2]]
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_failed_overwrite_preserves_staged_data(spark, frame, tmp_path, monkeypatch):
    table = ParquetTable(spark, str(tmp_path / "table"))
    original_write = DataFrameWriter.parquet
    table.replace_unless_empty(frame(SCHEMA, (1, 1)))

    def fail_on_target_write(writer, path, **options):
        if path == table.path:
            raise RuntimeError("an outage made up for the test")
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_target_write)
    with pytest.raises(OSError) as exc_info:
        table.replace_unless_empty(frame(SCHEMA, (2, 2)))
    (staging_path,) = map(str, tmp_path.glob("draft-*"))
    assert staging_path in str(exc_info.value)
    assert rows(spark.read.parquet(staging_path)) == [(2, 2)]


def test_parquet_table_path_accepts_trailing_slash(spark, frame, tmp_path):
    frame(SCHEMA, (1, 1)).write.parquet(f"{tmp_path}/table")
    table = ParquetTable(spark, f"{tmp_path}/table/")
    assert table.replace_unless_empty(frame(SCHEMA, (2, 2))) == 1
    assert rows(table.read()) == [(2, 2)]


def test_only_specified_partitions_are_overwritten_or_cleared(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), "key", "value int")
    assert rows(table.read()) == []
    table.replace_partitions(
        frame(SCHEMA, (1, 1), (2, 2), (3, 3)), frame("key int", [1], [2], [3])
    )
    original_files = set((tmp_path / "table/key=1").iterdir())
    table.replace_partitions(frame(SCHEMA, (2, 9)), frame("key int", [2], [3]))
    assert rows(table.read()) == [(1, 1), (2, 9)]
    assert set((tmp_path / "table/key=1").iterdir()) == original_files


@pytest.fixture
def bucketed(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "table"), "key", "value int")
    initial_df = spark.range(300).selectExpr("id AS key", "0 AS value")
    table.replace_keys(initial_df, initial_df.select("key"))
    return table


def test_writes_one_file_per_bucket_and_rewrites_only_changed_buckets(
    bucketed, frame, tmp_path
):
    original_files = set(tmp_path.rglob("*.parquet"))
    assert len(original_files) == BUCKETS
    bucketed.replace_keys(frame(SCHEMA, (1, 9)), frame("key int", [0], [1]))
    assert rows(bucketed.read()) == [(1, 9), *((key, 0) for key in range(2, 300))]
    assert rows(bucketed.read(frame("key int", [0], [1], [2]))) == [(1, 9), (2, 0)]
    assert len(original_files ^ set(tmp_path.rglob("*.parquet"))) == 4


def test_interrupted_bucket_overwrite_recovers_other_keys(bucketed, frame, tmp_path):
    def truncate_bucket_and_fail(table, staged_df, _):
        bucket_path = f"{table.path}/bucket={staged_df.first().bucket}"
        table.empty.drop("bucket").write.parquet(bucket_path, "overwrite")
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "copy_partitions", truncate_bucket_and_fail)
        bucketed.replace_keys(frame(SCHEMA, (0, 1)), frame("key int", [0]))
    for key in (0, 1):
        bucketed.replace_keys(frame(SCHEMA, (key, 2)), frame("key int", [key]))
    stored_df = bucketed.spark.read.parquet(str(tmp_path / "table"))
    assert rows(stored_df, "key", "value") == [
        (0, 2),
        (1, 2),
        *((key, 0) for key in range(2, 300)),
    ]


def test_overwrite_is_skipped_only_when_source_is_empty(spark, frame, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "a table"))
    non_empty_df = frame(SCHEMA, (1, 1))
    empty_df = frame(SCHEMA)
    assert table.replace_unless_empty(non_empty_df) == 1
    assert table.replace_unless_empty(empty_df) is None
    assert table.replace_unless_empty(empty_df, source=empty_df) is None
    assert rows(table.read()) == [(1, 1)]
    assert table.replace_unless_empty(empty_df, source=non_empty_df) == 0
    assert rows(table.read()) == []


def test_upserts_replace_all_rows_per_key_across_compactions(frame, table):
    rng, expected = random.Random(0), {key: [0] for key in range(100)}
    table.replace(frame(SCHEMA, *((key, 0) for key in expected)))
    for step in range(1, 2 * MAX_FOLDERS + 2):
        batch = {
            key: [step, -step]
            for key in rng.sample([None, *range(95, 105)], step % 9 + 1)
        }
        expected |= batch
        batch_rows = [(key, value) for key, values in batch.items() for value in values]
        assert table.upsert(frame(SCHEMA, *batch_rows), ["key"], {"step": step}) == len(
            batch_rows
        )
        assert len(table.version().folders) <= MAX_FOLDERS
    expected_rows = [
        (key, value) for key, values in expected.items() for value in values
    ]
    assert rows(table.read()) == rows(frame(SCHEMA, *expected_rows))
    assert table.version().notes == {"step": step}


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_folder(session, "stage").startswith(
        "hdfs:///shared/grantlake/stage-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_scratch_scope_deletes_only_files_created_within_scope(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (inner_df,) = map_concurrently(spark, materialize, [spark.range(1)])
        part_file = Path(urlsplit(inner_df.inputFiles()[0]).path)
        assert part_file.exists()
    assert not part_file.exists()
    assert outer_df.count() == 1
