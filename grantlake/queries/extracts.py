"""Access to a folder of Parquet extracts and the lake tables derived from them."""

from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from grantlake.operators.columns import empty_cells_to_null
from grantlake.operators.concurrency import map_concurrently
from grantlake.plans.gold import GOLD_TABLES
from grantlake.plans.lake import Lake
from grantlake.plans.refresh import build_gold
from grantlake.plans.silver import SILVER_TABLES
from grantlake.sources.scratch import new_scratch_folder

# Maps each source CSV file to its raw extract, which is parsed but not cleaned.
EXTRACT_BY_FILE = {
    "project.csv": "raw_project",
    "organization.csv": "raw_organization",
    "topics.csv": "raw_topics",
    "legalBasis.csv": "raw_legal_basis",
    "policyPriorities.csv": "raw_policy_priorities",
    "euroSciVoc.csv": "raw_science_terms",
    "webItem.csv": "raw_web_items",
    "webLink.csv": "raw_web_links",
}


class Extracts:
    """Silver and gold table provider: ``extracts[name]`` reads a stored table or derives it lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.lake = Lake.at(spark, new_scratch_folder(spark, "lake"))
        self._known: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read an extract without transforming it."""
        if name not in self._known:
            self._known[name] = self.spark.read.parquet(
                f"{self.data_dir}/{name}.parquet"
            )
        return self._known[name]

    def records(self, name: str) -> DataFrame:
        """Read an extract, converting empty strings to null."""
        return empty_cells_to_null(self.read(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = self._derive(name)
        return self._known[name]

    def store(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Write ``df`` (default: the named silver table) to the lake and return the stored table."""
        df = self[name] if df is None else df
        write_result = self.lake.table(name).replace_unless_empty(df)
        self._known[name] = df.limit(0) if write_result is None else self.lake[name]
        return self._known[name]

    def store_silver(self, names: Iterable[str]) -> Lake:
        """Write the named silver tables to the lake."""
        map_concurrently(self.spark, self.store, names)
        return self.lake

    def store_gold(self, names: Iterable[str]) -> Self:
        """Write the named gold tables to the lake, so later lookups read the stored tables."""
        build_gold(self.lake, self, names)
        return self

    def _derive(self, name: str) -> DataFrame:
        if name in SILVER_TABLES:
            table = SILVER_TABLES[name]
            return table.build(self.records(EXTRACT_BY_FILE[table.source_file]))
        if self.lake.table(name).exists():
            return self.lake[name]
        return GOLD_TABLES[name].build(
            *(self[source] for source in GOLD_TABLES[name].inputs)
        )
