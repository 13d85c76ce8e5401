"""Measure the steps and time to each goal's first completion, and break its steps down by page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.functions.clock import interval_to_seconds
from sitedelta.functions.ids import id_digits
from sitedelta.functions.urls import fill_missing
from sitedelta.operators.compare import select_versions
from sitedelta.operators.navigation import hit_pages
from sitedelta.operators.skew import HotKeys, join_lookup
from sitedelta.operators.visits import explode_goals, list_key, explode_hit_list
from sitedelta.settings import V1_V2, Versions
from sitedelta.sources.scratch import materialize

_HIT_KEY = ["digits", "version"]
_GOAL_KEY = ["version", "goal_id"]
_BUCKETS_PER_LOG_UNIT = 256


def first_goal_completions(
    visits: DataFrame, hits: DataFrame, goal_hits: DataFrame
) -> DataFrame:
    """Return the ``steps`` and ``seconds`` before each goal's first completion in a visit.

    Identical visits are aggregated into one weighted row per goal. Only hits that triggered a goal
    are looked up. ``seconds`` is null if unknown or negative.
    """
    hit_id = F.col("watch_id").cast("string").alias("digits")
    hit_times = hits.groupBy(hit_id, "version").agg(F.min("ts").alias("hit_ts"))
    goals = goal_hits.dropna(subset=["goal_id"]).select(hit_id, *_GOAL_KEY).distinct()
    visit_cols = ["list_key", "version", "ts", "visits"]
    weighted_visits = visits.groupBy("version", "watch_ids", "ts").agg(
        F.count("*").alias("visits")
    )
    visit_hits = (
        weighted_visits.select("*", list_key())
        .select(*visit_cols, explode_hit_list())
        .dropna(subset=_HIT_KEY)
    )
    elapsed = interval_to_seconds(F.col("first.hit_ts") - F.col("ts"))
    return (
        join_lookup(visit_hits, goals.join(hit_times, _HIT_KEY, "left"), _HIT_KEY)
        .groupBy(*visit_cols, "goal_id")
        .agg(F.min(F.struct("pos", "hit_ts")).alias("first"))
        .withColumns(
            {"steps": F.col("first.pos"), "seconds": F.when(elapsed >= 0, elapsed)}
        )
        .select(*_GOAL_KEY, "visits", "steps", "seconds")
    )


def exact_medians(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` per key from the count ``n`` of each distinct non-negative ``value``.

    The two middle ranks are first located among narrow logarithmic buckets (at most a few thousand
    per key), and then among the values in those one or two buckets.
    """
    n = F.col("n")
    count_below = F.col("below")
    total_count = F.col("size")

    def contains_median_rank(offset: Column) -> Column:
        return (offset <= F.floor(total_count / 2)) & (
            offset + n >= F.ceil(total_count / 2)
        )

    bucketed = histogram.withColumn(
        "band", F.floor(F.log1p("value") * _BUCKETS_PER_LOG_UNIT)
    )
    key_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, "band")
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum(n).alias("n"))
        .withColumn("below", F.sum(n).over(key_window.orderBy("band")) - n)
        .withColumn("size", F.sum(n).over(key_window))
        .filter(contains_median_rank(count_below))
    )
    return (
        bucketed.join(median_buckets.drop("n"), [*keys, "band"])
        .withColumn(
            "below", count_below + F.sum(n).over(bucket_window.orderBy("value")) - n
        )
        .filter(contains_median_rank(count_below))
        .groupBy(*keys)
        .agg(F.avg("value").alias("median"))
    )


def steps_to_goal(
    visits: DataFrame, hits: DataFrame, goal_hits: DataFrame
) -> DataFrame:
    """Compute the mean and median hits and seconds to first completion per version and goal."""
    group_keys = [*_GOAL_KEY, "measure"]
    histogram = materialize(
        first_goal_completions(visits, hits, goal_hits)
        .unpivot([*_GOAL_KEY, "visits"], ["steps", "seconds"], "measure", "value")
        .dropna(subset=["value"])
        .groupBy(*group_keys, "value")
        .agg(F.sum("visits").alias("n"))
    )
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    means = histogram.groupBy(*group_keys).agg(
        F.sum("n").alias("n"), mean.alias("mean")
    )

    def pivot_stat(stat: str, measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(stat)))

    stats = means.unionByName(
        exact_medians(histogram, group_keys), allowMissingColumns=True
    )
    return stats.groupBy(*_GOAL_KEY).agg(
        pivot_stat("n", "steps").alias("reached_visits"),
        F.coalesce(pivot_stat("n", "seconds"), F.lit(0)).alias("timed_visits"),
        pivot_stat("mean", "steps").alias("avg_steps_before"),
        pivot_stat("median", "steps").alias("median_steps_before"),
        pivot_stat("mean", "seconds").alias("avg_seconds_before"),
        pivot_stat("median", "seconds").alias("median_seconds_before"),
    )


def goal_steps_by_page(
    visits: DataFrame, hits: DataFrame, versions: Versions = V1_V2
) -> DataFrame:
    """Compute each common goal's mean steps per page in both versions, and their ``step_change``.

    Steps whose hit has no web URL are attributed to the page ``unknown``, so a goal's pages sum to
    its mean steps. Steps are pre-aggregated by goal and hit before the join with the hit log.
    """
    hit_lists = select_versions(visits, versions).select(
        "version",
        "goal_ids",
        id_digits(F.col("watch_ids"), within_64_bits=False).alias("hit_list"),
    )
    # Prepend a null sentinel to each list so that an empty list still counts as an occurrence.
    exploded_hits = F.posexplode_outer(
        F.array_prepend("hit_list", F.lit(None).cast("string"))
    )
    hit_counts = materialize(
        explode_goals(hit_lists)
        .select("version", "goal_id", exploded_hits.alias("pos", "digits"))
        .dropna(subset=["goal_id", "pos"])
        .groupBy(*_HIT_KEY, "goal_id")
        .agg(
            F.count_if(F.col("pos") > 0).alias("steps"),
            F.count_if(F.col("pos") == 0).alias("n"),
        )
    )

    def sum_by_version(name: str) -> list[Column]:
        counts = (
            F.when(F.col("version") == label, F.col(name)).otherwise(0)
            for label in versions
        )
        return [
            F.sum(count).alias(f"{side}_{name}")
            for side, count in zip(("v1", "v2"), counts)
        ]

    goals = (
        hit_counts.filter(F.col("n") > 0).groupBy("goal_id").agg(*sum_by_version("n"))
    )
    steps = hit_counts.filter(F.col("steps") > 0).drop("n")
    steps_with_page = HotKeys.measure(steps, _HIT_KEY).join(
        steps, hit_pages(hits), "left"
    )
    pages = steps_with_page.groupBy(
        "goal_id", fill_missing(F.col("page")).alias("page")
    )
    pages = materialize(pages.agg(*sum_by_version("steps")))
    common_goal_pages = join_lookup(
        pages, goals.filter(F.least("v1_n", "v2_n") > 0), ["goal_id"]
    )
    v1_mean, v2_mean = (
        F.col(f"{side}_steps") / F.col(f"{side}_n") for side in ("v1", "v2")
    )
    step_cols = (
        v1_mean.alias("v1_steps"),
        v2_mean.alias("v2_steps"),
        (v2_mean - v1_mean).alias("step_change"),
    )
    return common_goal_pages.select("goal_id", "page", *step_cols)
