"""Streaming indexing of project records that may be late or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantlake.search.collection import SearchCollection
from grantlake.search.documents import updated_documents
from grantlake.sources.scratch import materialize
from grantlake.streaming.batches import for_each_batch


def index_updates(
    updates: DataFrame,
    collection: SearchCollection,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each project into a search collection.

    Each batch is compared with the stored documents instead of a watermark, so no record is dropped
    for being late, an older one never overwrites a newer one, and batch replays are idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        collection.index(materialize(updated_documents(batch), collection.spark))

    return for_each_batch(updates, process_batch, checkpoint, trigger_interval)
