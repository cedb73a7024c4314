"""Helpers for applying streaming micro-batches to a stored table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantlake.sources.scratch import materialize, scratch_scope
from grantlake.sources.tables import Table


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its batch ID.

    With a ``trigger_interval`` such as ``"1 minute"`` the query keeps running. Otherwise it
    processes the available data and stops. On restart it resumes from ``checkpoint_path`` and may
    replay the last batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def merge_stream(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    table: Table,
    key_cols: Sequence[str],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    reduce_fn: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert ``merge_fn(reduce_fn(batch_df), table.read())`` for each micro-batch, exactly once.

    The batch ID is committed atomically with the data, so replayed batches are skipped.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must still be consumed, because that is when Spark commits stream state.
        reduced_df = materialize(reduce_fn(batch_df), table.spark)
        last_batch_key = f"last batch of {checkpoint_path}"
        if batch_id > table.version().notes.get(last_batch_key, -1):
            table.upsert(
                merge_fn(reduced_df, table.read()), key_cols, {last_batch_key: batch_id}
            )

    return for_each_batch(stream_df, upsert_batch, checkpoint_path, trigger_interval)
