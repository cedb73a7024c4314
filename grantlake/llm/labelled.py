"""Bounded, deterministic sampling of labelled rows for fitting the models in this package."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from grantlake.operators.partitioning import deterministic_rand
from grantlake.operators.ranking import keep_first
from grantlake.sources.scratch import materialize


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key_col``, excluding null keys.

    If there are no more than ``max_rows`` rows with a non-null key, all of them are returned.
    """
    non_null_rows = df.filter(col(key_col).isNotNull())
    rand_value = deterministic_rand("sample", key_col)
    candidates = non_null_rows.filter(
        rand_value <= 2 * max_rows / max(non_null_rows.count(), 1)
    )
    return candidates.orderBy(rand_value, *non_null_rows.columns).limit(max_rows)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    Rows with a null id or label are dropped, and the result is deduplicated by id.
    """
    valid_labels = labels.select("doc_id", "label").filter(col("label").isNotNull())
    sampled_labels = broadcast(bounded_sample(valid_labels, "doc_id", max_rows))
    labelled_texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    return materialize(keep_first(labelled_texts, ["doc_id"], ["label", "text"]))
