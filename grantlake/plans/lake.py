"""Storage locations and table access for the data lake layers."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators.columns import LINE_NO
from grantlake.plans.lineage import SEARCH_TABLE, get_layer
from grantlake.plans.silver import SILVER_TABLES, ExportFormat, conform_external_table
from grantlake.sources.bronze import read_csv
from grantlake.sources.filesystem import exists
from grantlake.sources.parquet import ParquetTable
from grantlake.sources.tables import Table

FOLDERS = ("bronze", "silver", "gold", "search", "state")


class TableProvider(Protocol):
    """Interface for table lookup by name, such as a `Lake`, tables derived on demand, or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Lake:
    """Layer paths of a data lake. ``lake["dim_project"]`` reads a stored table."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    search: str
    state: str
    exports: ExportFormat = ExportFormat()

    @classmethod
    def at(cls, spark: SparkSession, root: str, **overrides) -> Self:
        """Create a lake under ``root``. Keyword arguments override layer paths or ``exports``."""
        return cls(
            spark, **{**{name: f"{root}/{name}" for name in FOLDERS}, **overrides}
        )

    def export(self, file_name: str) -> DataFrame:
        """Read a CSV export from the bronze layer and standardize its dates and amounts."""
        path = f"{self.bronze}/{file_name}"
        export_format = self.exports
        return export_format.standardize(
            read_csv(self.spark, path, export_format.null_tokens)
        )

    def table(self, name: str) -> ParquetTable | Table:
        """Return a handle to the named table, whether or not it exists yet.

        Silver and gold are plain Parquet under the table's name, or under ``name.parquet`` if an
        external tool wrote that path. Only the search collection, which takes upserts, is versioned.
        """
        path = f"{getattr(self, get_layer(name))}/{name}"
        if name == SEARCH_TABLE:
            return Table(self.spark, path)
        external_path = f"{path}.parquet"
        return ParquetTable(
            self.spark, external_path if exists(self.spark, external_path) else path
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.table(name).read()
        return (
            conform_external_table(df)
            if name in SILVER_TABLES and LINE_NO not in df.columns
            else df
        )

    def create_views(self, names: Iterable[str]) -> None:
        """Register each existing table in ``names`` as a temporary view for ``spark.sql``."""
        for name in names:
            if self.table(name).exists():
                self[name].createOrReplaceTempView(name)
