"""Site-wide metrics: one row per version, across all hosts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.operators.goals import GOAL_TOTALS, goal_sums, goal_totals
from sitedelta.operators.skew import top_k
from sitedelta.operators.urls import landing_and_exit_counts
from sitedelta.settings import V1_V2, Versions

# The columns of the full metrics table and the rows of the comparison table, in output order.
SITE_METRICS = (
    "total_visits",
    "total_hits",
    "unique_users",
    "new_users",
    "new_user_rate",
    "bounce_rate",
    "pages_per_visit",
    "user_engagement",
    "visits_depth_1",
    "visits_depth_2plus",
    "deep_visits_rate",
    "hits_per_user",
    "visits_per_user",
    "avg_pages",
    "session_duration_sec",
    "top_landing_page",
    "top_exit_page",
    "top_pages_count",
)
KEY_METRICS = (
    "total_visits",
    "total_hits",
    "unique_users",
    "new_users",
    "new_user_rate",
    "bounce_rate",
    "pages_per_visit",
    "deep_visits_rate",
    "hits_per_user",
    "visits_per_user",
)


def visit_totals(
    visits: DataFrame, keys: Sequence[Column | str] = ("version",)
) -> DataFrame:
    """Aggregate visits, bounces, new users and mean duration by ``keys`` in one scan."""
    return visits.groupBy(*keys).agg(
        measures.total_visits(),
        measures.count_bounces(),
        measures.new_users(),
        measures.avg_session_duration(),
    )


def hit_totals(hits: DataFrame) -> DataFrame:
    """Return the hit count and exact distinct user count per version."""
    return hits.groupBy("version").agg(measures.total_hits(), measures.unique_users())


def page_views_by_url(hits: DataFrame) -> DataFrame:
    """Count views by version and exact URL; null URLs form their own group."""
    return hits.groupBy("version", "url").agg(measures.views())


def top_pages(hits: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed URLs per version; ties sort by URL ascending, nulls last."""
    order = [F.desc("views"), F.asc_nulls_last("url")]
    ranked = top_k(page_views_by_url(hits), ["version"], order, k, rank="url_rank")
    return ranked.select("version", "url_rank", "url", "views")


def top_pages_count(url_counts: DataFrame, k: int = 3) -> DataFrame:
    """Sum the ``views`` of each version's ``k`` most viewed URLs."""
    top_urls = top_k(
        url_counts.select("version", "views"), ["version"], [F.desc("views")], k
    )
    return top_urls.groupBy("version").agg(F.sum("views").alias("top_pages_count"))


def _top_url_by(count_col: str) -> Column:
    return F.min(F.when(F.col(count_col) > 0, F.struct(-F.col(count_col), "url")))[
        "url"
    ]


def top_landing_page() -> Column:
    """Aggregate URL counts to the URL with the most ``landings``; ties sort by URL ascending."""
    return _top_url_by("landings").alias("top_landing_page")


def top_exit_page() -> Column:
    """Aggregate URL counts to the URL with the most ``exits``; ties sort by URL ascending."""
    return _top_url_by("exits").alias("top_exit_page")


def join_site_totals(*dfs: DataFrame) -> DataFrame:
    """Combine tables with one row per version in a single shuffle; missing counts default to 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    dtypes = {name: dtype for name, dtype in unioned.dtypes if name != "version"}
    joined = unioned.groupBy("version").agg(
        *[F.max(name).alias(name) for name in dtypes]
    )
    return joined.fillna(
        0, [name for name, dtype in dtypes.items() if dtype == "bigint"]
    )


def log_totals(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Combine visit and hit totals into one row per version."""
    return join_site_totals(visit_totals(visits), hit_totals(hits))


def _with_ratios(*dfs: DataFrame) -> DataFrame:
    return (
        join_site_totals(*dfs)
        .fillna(0.0, ["session_duration_sec"])
        .withColumn(
            "visits_depth_2plus", F.col("total_visits") - F.col("visits_depth_1")
        )
        .withColumns(measures.visit_rates() | measures.traffic_ratios())
    )


def traffic_metrics(
    visits: DataFrame, hits: DataFrame, *extra_dfs: DataFrame
) -> DataFrame:
    """Compute URL-independent counts and ratios, combined with the per-version ``extra_dfs``."""
    return _with_ratios(visit_totals(visits), hit_totals(hits), *extra_dfs)


def _top_landing_and_exit_pages(url_counts: DataFrame) -> DataFrame:
    return url_counts.groupBy("version").agg(top_landing_page(), top_exit_page())


def site_metrics(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute the 18 site metrics for every version found in either log."""
    url_metrics = _top_landing_and_exit_pages(
        landing_and_exit_counts(visits)
    ), top_pages_count(page_views_by_url(hits))
    return traffic_metrics(visits, hits, *url_metrics).select("version", *SITE_METRICS)


def site_metrics_from_totals(totals: DataFrame, url_counts: DataFrame) -> DataFrame:
    """Compute the site metrics from previously stored ``log_totals`` and ``url_counts``."""
    metrics = _with_ratios(
        totals, _top_landing_and_exit_pages(url_counts), top_pages_count(url_counts)
    )
    return metrics.select("version", *SITE_METRICS)


def with_goal_totals(metrics: DataFrame, goal_sums_df: DataFrame) -> DataFrame:
    """Prepend the three goal totals derived from ``goal_sums`` to the site metric columns."""
    joined = metrics.join(goal_totals(goal_sums_df), "version", "left").fillna(
        0, [GOAL_TOTALS[0]]
    )
    return joined.select("version", *GOAL_TOTALS, *SITE_METRICS)


def site_metrics_with_goals(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute goal totals and site metrics directly from the visit and hit logs."""
    return with_goal_totals(site_metrics(visits, hits), goal_sums(visits))


def key_metrics(
    metrics: DataFrame, names: Sequence[str] = KEY_METRICS, versions: Versions = V1_V2
) -> DataFrame:
    """Return one row per named metric with its ``v1`` and ``v2`` values, or 0 where missing."""
    values = F.array(*[name if name in metrics.columns else F.lit(0) for name in names])
    version_aggs = [
        F.max(F.when(F.col("version") == label, values.cast("array<double>"))).alias(
            alias
        )
        for alias, label in zip(("v1", "v2"), versions)
    ]
    exploded = metrics.agg(*version_aggs).select(
        "*", F.posexplode(F.lit(list(names))).alias("pos", "metric")
    )
    return exploded.select(
        "metric", *[F.get(v, "pos").alias(v) for v in ("v1", "v2")]
    ).fillna(0.0)
