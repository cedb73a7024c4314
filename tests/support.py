"""Shared test helpers."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet extract in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Count shuffle records written by all stages while building and evaluating a DataFrame."""
    stages = collect_stage_metrics(
        spark, lambda: build_df().write.format("noop").mode("append").save()
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each stage of the Spark jobs it triggers."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    total_jobs = context.dagScheduler().numTotalJobs()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, total_jobs)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def assert_same_result(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB query's schema and rows, within float tolerance."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_schema(schema: pa.Schema) -> list[tuple]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_map(dtype):
            return f"map<{dtype.key_type},{dtype.item_type}>"
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(zip(*(column.to_pylist() for column in floats_last)), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (False, [_sort_key(item) for item in value])
    return (value is None, value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right
