"""Corpus token counts, in total and after truncation to a context limit.

The corpus is tokenized once and aggregated into an exact length histogram. Totals, quantiles and
truncated totals come from suffix sums over that small table, without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitedelta.llm.batches import ID, TextFunction, map_texts
from sitedelta.llm.vocabularies import make_byte_tokenizer_factory
from sitedelta.sources.scratch import materialize

_LENGTH_BUCKET_WIDTH = 4096


def token_lengths(
    docs: DataFrame, ranks_path: str | None = None, keep: Sequence[str] = ID
) -> DataFrame:
    """Compute ``n_tokens`` per text (0 if null or empty). Special tokens count as plain text."""
    get_tokenizer = make_byte_tokenizer_factory(docs.sparkSession, ranks_path)

    def make_token_counter() -> TextFunction:
        encode = get_tokenizer().encode_to_numpy

        def count_tokens(texts: pa.Array) -> list[list[int]]:
            return [[len(encode(text)) if text else 0 for text in texts.to_pylist()]]

        return count_tokens

    return map_texts(docs, make_token_counter, "n_tokens long", keep)


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``, counting duplicate documents.

    Each row has ``n_docs``, the count and token total of longer documents (``docs_longer``,
    ``tokens_longer``), the length's ``quantile``, the ``truncated_tokens`` left if every document
    were truncated to that length, and the corpus totals. Sums are computed within length buckets
    and then across them, so a window partition holds at most one bucket or one row per bucket.
    """
    length = F.col("n_tokens")
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("tokens", length * F.col("n_docs"))
    counts = counts.withColumn("band", F.floor(length / _LENGTH_BUCKET_WIDTH))
    desc_window = Window.partitionBy(F.lit(0)).orderBy(F.desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = counts.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in ("n_docs", "tokens"))
    )
    buckets = buckets.select(
        "band",
        _exclusive_prefix_sum("n_docs", desc_window).alias("docs_above"),
        _exclusive_prefix_sum("tokens", desc_window).alias("tokens_above"),
        F.sum("n_docs").over(full_window).alias("total_docs"),
        F.sum("tokens").over(full_window).alias("total_tokens"),
    )
    bucket_window = Window.partitionBy("band").orderBy(length.desc())
    docs_longer = F.col("docs_above") + _exclusive_prefix_sum("n_docs", bucket_window)
    tokens_longer = F.col("tokens_above") + _exclusive_prefix_sum(
        "tokens", bucket_window
    )
    joined = counts.join(buckets, "band")
    return joined.withColumns(
        {"docs_longer": docs_longer, "tokens_longer": tokens_longer}
    ).select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        "tokens_longer",
        (_cumulative_docs() / F.col("total_docs")).alias("quantile"),
        (F.col("total_tokens") - _tokens_over_limit(length)).alias("truncated_tokens"),
        "total_docs",
        "total_tokens",
    )


def _cumulative_docs() -> Column:
    return F.col("total_docs") - F.col("docs_longer")


def _tokens_over_limit(limit: Column) -> Column:
    return F.col("tokens_longer") - limit * F.col("docs_longer")


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative document fraction reaches each ``share``."""
    decimal_probs = F.array(*(F.lit(Decimal(str(share))) for share in probabilities))
    exploded = histogram.withColumn("share", F.explode(decimal_probs))
    candidates = exploded.filter(
        _cumulative_docs() >= F.col("share") * F.col("total_docs")
    )
    share = F.col("share").cast("double").alias("share")
    return candidates.groupBy(share).agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut`` and the remaining ``truncated_tokens`` for each ``context_limit``.

    Uses the row of the largest length within the limit. If there is none, all documents are truncated.
    """
    limit = F.col("context_limit")
    eligible_length = F.when(F.col("n_tokens") <= limit, F.col("n_tokens"))
    limit_stats = (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit, "total_docs", "total_tokens")
        .agg(
            F.coalesce(F.max_by("docs_longer", eligible_length), "total_docs").alias(
                "docs_longer"
            ),
            F.coalesce(
                F.max_by("tokens_longer", eligible_length), "total_tokens"
            ).alias("tokens_longer"),
        )
    )
    retained_tokens = (F.col("total_tokens") - _tokens_over_limit(limit)).alias(
        "truncated_tokens"
    )
    return limit_stats.select(
        limit, F.col("docs_longer").alias("docs_cut"), retained_tokens
    )
