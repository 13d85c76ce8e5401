"""Approximate metrics from bounded-size, mergeable sketches, avoiding the shuffle of exact counts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.functions.clock import to_calendar_date, week_start
from sitedelta.functions.urls import strip_query_and_fragment
from sitedelta.operators.compare import select_versions
from sitedelta.operators.visits import explode_goals, with_hits_count
from sitedelta.settings import V1_V2, Versions

# A HyperLogLog sketch of 2^n registers has a relative standard error of 1.04 / sqrt(2^n).
_DAY_PRECISION = 14
_PAGE_PRECISION = 13
_STRIPE_PRECISION = 12

# Version-level sketches are sharded into stripes so that no single task merges all partial results.
_STRIPES = 32

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000


def daily_user_sketches(hits: DataFrame) -> DataFrame:
    """Return the exact hit count and an HLL client sketch (at most 16 KB) per version and day."""
    return (
        hits.dropna(subset=["client_id", "ts"])
        .groupBy("version", to_calendar_date(F.col("ts")).alias("day"))
        .agg(
            measures.total_hits(),
            F.hll_sketch_agg("client_id", _DAY_PRECISION).alias("clients"),
        )
    )


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each version's daily, weekly and overall unique users by merging daily sketches."""
    day = F.col("day")
    periods = F.create_map(
        F.lit("day"), day, F.lit("week"), week_start(day), F.lit("all"), F.lit(None)
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("version", "grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            measures.total("total_hits"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("unique_users"),
        )
        .drop("period")
    )


def page_reach(hits: DataFrame) -> DataFrame:
    """Return the exact hit count and approximate distinct client count for each page."""
    approx_clients = F.hll_sketch_estimate(
        F.hll_sketch_agg("client_id", _PAGE_PRECISION)
    )
    return (
        hits.dropna(subset=["url", "client_id"])
        .groupBy("version", strip_query_and_fragment(F.col("url")).alias("page"))
        .agg(
            F.count("*").alias("page_hits"),
            F.least(approx_clients, F.count("*")).alias("unique_clients"),
        )
    )


def audience_overlap(hits: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Estimate distinct clients in each version, their union and their intersection.

    The intersection uses inclusion-exclusion. Each client hashes to exactly one stripe, so the
    per-stripe estimates can be summed.
    """
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col("version") == label, F.col("client_id")), _STRIPE_PRECISION
        )
        for label in versions
    ]
    stripes = (
        select_versions(hits, versions)
        .groupBy(F.pmod(F.xxhash64("client_id"), _STRIPES))
        .agg(sketches[0].alias("a"), sketches[1].alias("b"))
        .select(
            F.hll_sketch_estimate("a").alias("v1_users"),
            F.hll_sketch_estimate("b").alias("v2_users"),
            F.hll_sketch_estimate(F.hll_union("a", "b")).alias("either_users"),
        )
    )
    overlap = F.col("v1_users") + F.col("v2_users") - F.col("either_users")
    totals = stripes.agg(*map(measures.total, stripes.columns))
    return totals.withColumn(
        "both_users", F.least(F.greatest(overlap, F.lit(0)), *stripes.columns)
    )


def goal_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of visit steps and duration per goal, within 0.1% rank error."""
    occurrences = explode_goals(with_hits_count(visits)).select(
        "version",
        "goal_id",
        F.col("hits_count").cast("long").alias("steps"),
        F.col("visit_duration").try_cast("long").alias("duration_sec"),
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        occurrences.unpivot(
            ["version", "goal_id"], ["steps", "duration_sec"], "metric", "value"
        )
        .dropna(subset=["goal_id", "value"])
        .groupBy("version", "goal_id", "metric")
        .agg(
            F.count("*").alias("value_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def frequent_urls(
    hits: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all URLs with at least ``share`` of a version's views, none below ``share - tolerance``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total views. It
    is sized for half the tolerance, and the cutoff is the midpoint of the two bounds. Each task
    builds one sketch per version, and the sketches are merged in two stages.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must lie between 0 and the share")
    max_candidates = math.ceil(1 / (share - tolerance))
    num_counters = max(math.ceil(3.5 / (tolerance / 2)), max_candidates)
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {max_candidates})"
    )
    return (
        hits.select("version", "url", "page_view_id")
        .dropna()
        .withColumn("stripe", F.spark_partition_id() % _STRIPES)
        .groupBy("version", "stripe")
        .agg(
            F.expr(f"approx_top_k_accumulate(url, {num_counters}) AS sketch"),
            measures.views(),
        )
        .groupBy("version")
        .agg(top_items.alias("frequent"), F.sum("views").alias("version_views"))
        .select("version", F.inline("frequent").alias("url", "views"), "version_views")
        .filter(F.col("views") >= F.col("version_views") * (share - tolerance / 2))
    )
