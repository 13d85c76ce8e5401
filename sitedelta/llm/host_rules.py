"""Document quality rules and blocking of hosts with high failure rates.

Raw failure rates are unreliable for hosts with few documents. Each host's rate is therefore
shrunk towards the corpus rate, using a beta prior fitted to all hosts (empirical Bayes).
Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.operators.skew import join_lookup
from sitedelta.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_NGRAM_SIZE = 3
_HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for failing a document and for blocking a host.

    A host is blocked if its smoothed failure rate exceeds ``max_host_failure_rate`` and is more
    than ``min_host_deviations`` posterior standard deviations above the corpus rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_chars: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5
    min_host_deviations: float = 3.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a boolean column that is true when a document fails the rule."""
        n_words = F.col("n_words")
        min_chars, max_chars = self.mean_word_chars
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": F.col("n_dup_lines")
            > self.max_dup_lines_per_word * n_words,
            "odd_word_length": ~F.col("word_chars").between(
                min_chars * n_words, max_chars * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate.

    ``strength`` is the prior's effective sample size in documents, from 0 to infinity.
    """

    mean: float
    strength: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return self.mean + (n_failed - self.mean * n_docs) / (n_docs + self.strength)

    def deviation(self, rate: Column, n_docs: Column) -> Column:
        """Return the posterior standard deviation, given the posterior mean ``rate``."""
        return F.sqrt(F.abs(rate * (1 - rate)) / (n_docs + self.strength + 1))


def extract_domain(source: Column) -> Column:
    """Return the lowercase domain of a URL or hostname without ``www.``, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(source)), _HOST, 1), F.lit(""))


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [
        F.get(words, start + offset if offset else start)
        for offset in range(_REPEAT_NGRAM_SIZE)
    ]


def _hash_ngrams(words: Column) -> Column:
    """Return sorted n-grams, packed into longs for fast sorting (hash high, position low)."""

    def pack_ngram(_: Column, position: Column) -> Column:
        return (
            F.shiftleft(F.hash(*_ngram_at(words, position)).cast("long"), 32) + position
        )

    placeholders = F.array_repeat(F.lit(0), F.size(words) - (_REPEAT_NGRAM_SIZE - 1))
    return F.sort_array(F.transform(placeholders, pack_ngram))


def _keep_duplicates(sorted_array: Column, key: Callable[[Column], Column]) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(sorted_array, index - 1)
        next_entry = F.get(sorted_array, index + 1)
        return (key(prev_entry) == key(entry)) | (key(next_entry) == key(entry))

    return F.filter(sorted_array, is_duplicate)


def _candidate_ngrams(words: Column, hashed_ngrams: Column) -> Column:
    """Return the text and position of n-grams with repeated hashes, to rule out collisions."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_ngram_at(words, start)).alias("words"), start.alias("at")
        )

    candidates = _keep_duplicates(
        hashed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    return F.sort_array(F.transform(candidates, unpack_ngram))


def _repeated_ngram_starts(candidates: Column) -> Column:
    return F.sort_array(
        _keep_duplicates(candidates, lambda ngram: ngram["words"])["at"]
    )


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(_REPEAT_NGRAM_SIZE))

    return F.aggregate(
        F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, x: acc + x
    )


def measure_texts(docs: DataFrame, source: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and the quality metrics, which are all 0 for null or blank text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that repeat
    an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once.
    """
    text = F.coalesce("text", F.lit(""))
    lines, words = F.col("lines"), F.col("words")
    tokenized = docs.select(
        "doc_id",
        extract_domain(F.col(source)).alias("host"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
    )
    # Store each array in its own column so that lambdas index it instead of recomputing it.
    metrics = (
        tokenized.withColumn("hashed", _hash_ngrams(words))
        .withColumn("suspects", _candidate_ngrams(words, F.col("hashed")))
        .withColumn("starts", _repeated_ngram_starts(F.col("suspects")))
        .withColumns(
            {
                "n_words": F.size(words),
                "word_chars": F.length(F.concat_ws("", words)),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": _count_covered_words(F.col("starts")),
            }
        )
    )
    return metrics.select(
        "doc_id", "host", *(F.col(name).cast("long") for name in MEASURES)
    )


def _failed_rules(rules: QualityRules) -> Column:
    return F.array_compact(
        F.array(*(F.when(f, name) for name, f in rules.failures().items()))
    )


def count_failures(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Count total documents, documents failing any rule, and failures of each rule, per host."""
    return (
        metrics.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size(_failed_rules(rules)) > 0).alias("n_failed"),
            *(
                F.count_if(fails).alias(f"n_{name}")
                for name, fails in rules.failures().items()
            ),
        )
    )


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit the beta-binomial model to all hosts by the method of moments.

    The variance of host failure rates in excess of sampling noise estimates the intra-host
    correlation. Higher correlation gives a weaker prior. If there is no overdispersion, or it
    cannot be estimated, the strength is infinite and every host gets the corpus rate. Otherwise,
    if every host's rate is 0 or 1, the strength is zero and each host keeps its observed rate.
    """
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    sums = (F.sum(term) for term in (n, n * n, failed, failed * failed / n))
    n_hosts, n_docs, sum_sq_docs, n_failed, weighted_sq_rates = counts.agg(
        F.count("*"), *sums
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
        return BetaPrior(mean, math.inf)
    chi_squared = (weighted_sq_rates - n_failed * mean) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    )
    if correlation <= 0:
        return BetaPrior(mean, math.inf)
    return BetaPrior(mean, 1 / correlation - 1 if correlation < 1 else 0.0)


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's counts, smoothed ``host_failure_rate`` and ``host_blocked`` flag."""
    counts = materialize(count_failures(metrics, rules))
    prior, n_docs = fit_prior(counts), F.col("n_docs")
    rate = prior.shrink(F.col("n_failed"), n_docs)
    is_outlier = rate - prior.mean > rules.min_host_deviations * prior.deviation(
        rate, n_docs
    )
    is_blocked = is_outlier & (rate > rules.max_host_failure_rate)
    return counts.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def apply_host_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return each document's quality metrics, failed rules, host status and ``kept`` flag.

    A document is rejected if it is too short or repetitive (``base_failed``), or if its host is
    blocked for a failure rate that is both high and significantly above the corpus rate.
    The other rules are weaker signals and only affect the host's rate. Null and empty texts are too
    short. A document without a source has no host and is evaluated on its own. Duplicate rows each
    count, and a rate exactly at the threshold passes. Texts are read once and never shuffled.
    """
    metrics = materialize(measure_texts(docs, source))
    host_status = evaluate_hosts(metrics, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return join_lookup(metrics, host_status, ["host"], "left").select(
        "doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_blocked).alias("kept"),
        F.array_join(_failed_rules(rules), ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )
