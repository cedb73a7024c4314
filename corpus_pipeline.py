"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of labelled
documents used to train the classifiers. Every stage except the last preserves its input columns,
regardless of their names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from grantlake.llm import queries
from grantlake.llm.exact_dedup import drop_exact_duplicates
from grantlake.llm.mixing import resample
from grantlake.llm.simhash import drop_near_duplicates
from grantlake.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents the quality classifier rejects, including null or wordless texts."""
    return docs.filter(
        queries.fit_quality_model(spark, sf_dir).score("text") >= queries.GOOD_FROM
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and duplicate rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash cluster to one row with the smallest id. Null ids are dropped."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages only as much as their mixing weights require.

    Sampling is without replacement, and rows with a null id are dropped.
    """
    return resample(
        docs, queries.fit_mixing_rates(docs, sf_dir, size=None, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token ids into 2,048-token sequences, treating null text as empty."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
