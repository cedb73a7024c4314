"""Poll the bronze folder and refresh the lake whenever an export is replaced."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grantlake.plans.lake import Lake
from grantlake.plans.manifest import Manifest
from grantlake.plans.refresh import RefreshResult, refresh
from grantlake.plans.silver import SOURCE_FILES
from grantlake.search.encoders import HASHING_ENCODER, TextEncoder
from grantlake.sources.filesystem import list_folder
from grantlake.sources.inline import create_local_dataframe
from grantlake.sources.tables import Table
from grantlake.sources.warehouse import Warehouse
from grantlake.streaming.batches import for_each_batch

EPOCH = datetime(1970, 1, 1)


class BronzeWatcher:
    """Refreshes outputs downstream of exports whose mtime advanced since the last successful run."""

    def __init__(
        self,
        lake: Lake,
        warehouse: Warehouse | None = None,
        encoder: TextEncoder = HASHING_ENCODER,
    ):
        self.lake = lake
        self.warehouse = warehouse
        self.encoder = encoder
        self.manifest = Manifest(
            Table(lake.spark, f"{lake.state}/file_times"), ["name"]
        )

    def poll(self, force: bool = False) -> list[RefreshResult]:
        """Poll once and refresh the outputs of changed exports, or of all exports with ``force``.

        Modification times are read before the refresh and committed after it, so the next poll
        repeats a run that failed or during which a file was replaced again.
        """
        mtimes = self._file_times()
        changed_files = [
            row.name for row in self.manifest.changed(mtimes, force).collect()
        ]
        if not changed_files:
            return []
        results = refresh(self.lake, changed_files, self.warehouse, self.encoder)
        self.manifest.save(mtimes)
        return results

    def start(self, trigger_interval: str = "60 seconds") -> StreamingQuery:
        """Poll every ``trigger_interval``, one run at a time, until the query is stopped.

        Spark's file source never reads a path twice, so it would miss an export that is overwritten
        in place. A rate source triggers the polling instead.
        """
        rate_stream = self.lake.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return for_each_batch(
            rate_stream,
            lambda *_: self.poll(),
            f"{self.lake.state}/clock",
            trigger_interval,
        )

    def _file_times(self) -> DataFrame:
        """Return each existing export's mtime, using the latest part for multi-part exports."""
        mtimes = []
        for name in SOURCE_FILES:
            if parts := list_folder(self.lake.spark, f"{self.lake.bronze}/{name}"):
                latest_ms = max(part.modified_ms for part in parts)
                mtimes.append((name, EPOCH + timedelta(milliseconds=latest_ms)))
        return create_local_dataframe(
            self.lake.spark, mtimes, "name string, mtime timestamp_ntz"
        )
