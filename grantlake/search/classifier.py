"""Predict a project's programme from its text with a naive Bayes classifier.

Training is an aggregation and scoring is a join, so the model is a DataFrame with no size limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log, rint

from grantlake.operators.joins import lookup_join
from grantlake.operators.partitioning import repartition_by_key
from grantlake.operators.ranking import keep_first
from grantlake.search.keywords import postings_of
from grantlake.sources.scratch import materialize

# Additive smoothing applied to every (term, label) count.
SMOOTHING = 0.2

# Logarithms are stored as fixed-point integers so that their sums do not depend on row order.
FIXED_POINT_SCALE = 1_000_000


def with_program_label(documents: DataFrame, project_codes: DataFrame) -> DataFrame:
    """Add ``label``: each document's lowest programme code, or null if it has none."""
    grouped_codes = project_codes.groupBy(col("project_id").alias("id"))
    return documents.join(
        grouped_codes.agg(F.min("program_code").alias("label")), "id", "left"
    )


def train(documents: DataFrame) -> DataFrame:
    """Train a model on documents with a ``label`` column.

    The model has one row per observed (term, label) pair and one null-term row per label. A
    label's score is its ``prior``, plus ``per_word`` for each in-vocabulary term of the text, plus
    the ``evidence`` of those terms that co-occurred with the label in training.
    """
    term_label_counts = materialize(
        postings_of(documents, carried=["label"]).groupBy("term", "label").count()
    )
    vocabulary_size = term_label_counts.select("term").distinct().count()
    smoothed_total = F.sum("count") + SMOOTHING * vocabulary_size
    label_weights = (
        term_label_counts.groupBy("label")
        .agg(_fixed_point_log(SMOOTHING / smoothed_total).alias("per_word"))
        .join(
            documents.groupBy("label").agg(_fixed_point_log(count("*")).alias("prior")),
            "label",
            "right",
        )
    )
    label_weights = materialize(label_weights)
    evidence = term_label_counts.select(
        "term",
        "label",
        _fixed_point_log(1 + col("count") / SMOOTHING).alias("evidence"),
    )
    return lookup_join(evidence, label_weights, "label").unionByName(
        label_weights, allowMissingColumns=True
    )


def predict(model: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``predicted``: the highest-scoring label that shares a term with the document.

    Falls back to the most frequent label when no term matches.
    """
    majority_class = (
        model.filter(col("term").isNull()).orderBy(desc("prior"), "label").first()
    )
    postings = postings_of(
        repartition_by_key(documents, "project_id"), carried=["project_id"]
    )
    document_terms = postings.select("project_id", "term")
    # Every in-vocabulary term matches a null-label row, so the same pass also counts known terms.
    weights = model.unionByName(
        model.select("term").distinct(), allowMissingColumns=True
    )
    known_word_count = F.max(count("*")).over(Window.partitionBy("project_id"))
    scores = (
        lookup_join(document_terms, weights, "term")
        .groupBy("project_id", "label", "prior", "per_word")
        .agg(F.sum("evidence").alias("evidence"), known_word_count.alias("known_words"))
        .dropna(subset="label")
    )
    score = col("prior") + col("per_word") * col("known_words") + col("evidence")
    top_labels = keep_first(scores, ["project_id"], [score.desc(), "label"])
    predictions = top_labels.select("project_id", col("label").alias("predicted"))
    fallback_label = lit(majority_class and majority_class.label).cast("string")
    return documents.join(predictions, "project_id", "left").withColumn(
        "predicted", coalesce("predicted", fallback_label)
    )


def _fixed_point_log(value: Column) -> Column:
    return rint(log(value) * FIXED_POINT_SCALE).cast("bigint")
