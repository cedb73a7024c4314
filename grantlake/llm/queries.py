"""Queries that run each corpus operator with production settings, as ``function(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings``, ``pages`` and
``conversations``. Where an operator returns texts or token ids, its query reports their digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    transform,
)

from grantlake.llm.chat import format_chats, extract_loss_text, parse_turns
from grantlake.llm.embedding_dedup import group_similar_embeddings
from grantlake.llm.exact_dedup import find_exact_duplicates, text_digest
from grantlake.llm.html_extraction import ContentModel, extract_marked_text
from grantlake.llm.mixing import DomainClassifier, temperature_weights
from grantlake.llm.packing import pack_sequences
from grantlake.llm.quality import QualityModel
from grantlake.llm.simhash import group_by_simhash
from grantlake.llm.suffix_dedup import remove_duplicate_substrings
from grantlake.llm.toxicity import ToxicityModel

SHINGLE_WORDS, SIMHASH_RADIUS = 3, 2
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
MIX_EXPONENT = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048

# DuckDB equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size and text digest."""
    documents = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(documents, carry=[text_digest().alias("text_sha256")])


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group within Hamming distance 2."""
    documents = read_table(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = group_by_simhash(documents, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.select("doc_id", fingerprint_hex, "component_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group at a cosine similarity of at least 0.9."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), cosine=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling rates and copy counts for a same-size mix that upsamples small sources."""
    documents = read_table(spark, data_dir, "documents")
    return fit_mixing_rates(documents, data_dir, size=1.0, max_rate=4.0)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        documents, _read_training_labels(spark, data_dir, "toxic")
    )
    return _scores(documents, model.score("text"), TOXIC_FROM)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what is removed from each document by dropping duplicate 200-byte substrings."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    model = ContentModel.fit(pages, extract_marked_text("html"))
    texts = pages.select("page_id", "url", model.extract("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    documents = read_table(spark, data_dir, "documents")
    return _scores(
        documents, fit_quality_model(spark, data_dir).score("text"), GOOD_FROM
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and return digests to verify the round trip.

    Each digest covers a whole conversation, so unlike formatting, this requires each conversation
    to fit in a single row.
    """
    parsed = format_chats(turns).withColumn("turns", parse_turns(col("text")))
    new_turns = F.slice("turns", col("n_repeated") + 1, array_size("turns"))
    lines = transform(
        new_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    window = struct(
        "first_turn",
        array_join(lines, "").alias("lines"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.sum(array_size(new_turns)).alias("n_turns"),
            sort_array(collect_list(window)).alias("windows"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(windows.lines, ''), 256) AS turns_sha256",
            "bigint(length(array_join(windows.loss, ''))) AS loss_chars",
            "sha2(array_join(windows.loss, ''), 256) AS loss_sha256",
            "formatted_chars",
            "bigint(size(windows)) AS n_windows",
        )
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``."""
    documents = read_table(spark, data_dir, "documents")
    return QualityModel.fit(
        documents, _read_training_labels(spark, data_dir, "quality")
    )


def fit_mixing_rates(
    documents: DataFrame, data_dir: str, size: float | None, max_rate: float
) -> DataFrame:
    """Fit sampling rates that weight each source and language by its token count to the power 0.7.

    A document's languages are predicted from its text by a classifier trained on the ``lang``
    column of a sample from ``data_dir``. If ``size`` is None, use the largest feasible size.
    """
    labelled_df = read_table(documents.sparkSession, data_dir, "documents")
    classifier = DomainClassifier.fit(
        labelled_df, labelled_df.selectExpr("doc_id", "lang AS label")
    )
    memberships = classifier.memberships(documents)
    return memberships.fit_rates(
        temperature_weights(memberships.domain_tokens(), MIX_EXPONENT),
        memberships.source_weights(MIX_EXPONENT),
        size,
        max_rate,
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return the pieces with their token ids and a checksum.

    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    pieces = pack_sequences(
        documents, tokenizer_file, END_ID, SEQUENCE_TOKENS, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def _scores(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
