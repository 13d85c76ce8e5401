"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact, encode.

``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the
full output of the previous stage, and all but the last return the ``documents`` columns.

Every stage ignores extra columns, processes text without truncation, and returns empty output for
empty input. A null ``lang``, ``source`` or ``n_chars`` passes through without affecting filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.llm.credentials import redact_credentials
from sitedelta.llm.decontamination import drop_contaminated
from sitedelta.llm.jaccard_join import drop_near_duplicates
from sitedelta.llm.pieces import encode_documents
from sitedelta.llm.quality import score_quality
from sitedelta.llm.queries import quality_model
from sitedelta.plans.shop import load
from sitedelta.sources.scratch import IterationCheckpointer

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least 0.5.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If the
    documents' labels do not cover both classes, all rows are kept; a single-class label table
    raises an error.
    """
    scored_df = score_quality(
        docs, quality_model(spark, docs, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return scored_df.filter(F.col("predicted") == 1).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster and drop exact duplicate rows.

    Null and blank texts are not clustered, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item.

    Null and empty texts are kept. Each row is checked independently, regardless of its ID.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``.

    No rows are dropped. Duplicates are redacted identically; null and clean texts are unchanged.
    """
    length = F.length("text").cast("long")
    redacted_df = redact_credentials(
        docs.select(*DOCUMENT_COLUMNS, length.alias("length_before"))
    )
    n_chars = F.when(length != F.col("length_before"), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` and flag whether they decode back to the original text.

    Null and empty texts produce no tokens, and duplicate rows are each encoded.
    """
    encoded_df = encode_documents(
        docs, decode=True, keep=["doc_id", "text", "lang", "source"]
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, checkpointing each as Parquet in the shared directory.

    Each checkpoint is released once the next one is written, so at most two exist at a time.
    """
    docs = load(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
