"""Detect changed files between runs using a manifest of modification times."""

import logging
from collections.abc import Sequence
from json import JSONDecodeError

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from grantlake.sources.tables import Table

log = logging.getLogger(__name__)

READ_ERRORS = (JSONDecodeError, UnicodeDecodeError, Py4JJavaError, PySparkException)


class Manifest:
    """Tracks each file's ``mtime`` as of the last successful run, keyed by the ``key`` columns."""

    def __init__(self, table: Table, key: Sequence[str]):
        self.table = table
        self.key = list(key)

    def changed(self, files: DataFrame, force: bool = False) -> DataFrame:
        """Return files that are new or newer than their saved mtime, or all files with ``force``.

        Deleted files and replacements with the same or an older mtime do not count as changes.
        """
        saved = self._saved(files).withColumnRenamed("mtime", "saved_mtime")
        joined = files.join(saved, self.key, "left").select(
            *self.key, "saved_mtime", "mtime"
        )
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        is_newer = col("mtime") > coalesce("saved_mtime", epoch)
        return joined if force else joined.filter(is_newer)

    def save(self, files: DataFrame) -> None:
        """Overwrite the manifest with these mtimes. Call only after processing the changes."""
        self.table.replace(files.select(*self.key, "mtime"))

    def _saved(self, files: DataFrame) -> DataFrame:
        """Read saved mtimes. A corrupt manifest counts as empty, as it only costs a full refresh."""
        try:
            if self.table.exists():
                saved = self.table.read().select(*self.key, "mtime")
                saved.write.format("noop").mode("append").save()
                return saved
        except READ_ERRORS as error:
            log.warning(
                "%s is unreadable and counts as empty: %s", self.table.path, error
            )
        return files.select(*self.key, "mtime").limit(0)
