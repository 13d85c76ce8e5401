"""Visit metrics and their changes, segmented by campaign, audience, landing page, depth and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.functions.changes import is_significant, metric_change
from sitedelta.functions.ids import has_id, list_length
from sitedelta.functions.urls import (
    extract_campaign_source,
    fill_missing,
    strip_query_and_fragment,
)
from sitedelta.operators.compare import compare_metrics, pair_versions, select_versions
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions

Z_95 = 1.96
QUALITY_METRICS = ["total_visits", "bounce_rate", "session_duration_sec"]


def _visit_quality(visits: DataFrame, *keys: Column | str) -> DataFrame:
    return visits.groupBy(*keys).agg(
        measures.total_visits(), measures.bounce_rate(), measures.avg_session_duration()
    )


def _goal_visits() -> Column:
    return F.sum(has_id(F.col("goal_ids")).cast("long")).alias("goal_visits")


def campaign_metrics(visits: DataFrame) -> DataFrame:
    """Aggregate visit quality metrics by the campaign source tagged on the landing URL."""
    return visits.groupBy(
        "version", extract_campaign_source(F.col("start_url")).alias("source")
    ).agg(
        measures.total_visits(),
        measures.bounce_rate(),
        measures.percent(_goal_visits(), measures.total_visits()).alias("goal_rate"),
        measures.avg_session_duration(),
    )


def segment_changes(
    visits: DataFrame,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Compare versions for new, returning and unknown visitors on each tracking counter."""
    is_new = F.col("is_new_user").try_cast("int")
    audience = (
        F.when(is_new == 1, "new").when(is_new == 0, "returning").otherwise("unknown")
    )
    quality = _visit_quality(
        visits, "version", "counter_id", audience.alias("audience")
    )
    return compare_metrics(quality, ["counter_id", "audience"], versions, threshold)


def landing_counts(visits: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Count visits and bounces per landing page in each of the two versions."""
    landings = select_versions(visits, versions).select(
        "version",
        strip_query_and_fragment(fill_missing(F.col("start_url"))).alias("page"),
        measures.is_bounce().alias("bounced"),
    )
    counts = []
    for prefix, label in zip(("v1", "v2"), versions):
        in_version = F.col("version") == label
        counts.append(F.count_if(in_version).alias(f"{prefix}_visits"))
        counts.append(
            F.count_if(in_version & F.col("bounced")).alias(f"{prefix}_bounces")
        )
    return landings.groupBy("page").agg(*counts)


def bounce_significance(visits: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Run a pooled two-proportion z-test on bounce rate for each landing page in both versions."""
    n1, x1, n2, x2 = map(F.col, ("v1_visits", "v1_bounces", "v2_visits", "v2_bounces"))
    pooled = (x1 + x2) / (n1 + n2)
    z_score = F.try_divide(
        x2 / n2 - x1 / n1, F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    )
    return (
        landing_counts(visits, versions)
        .filter(F.least(n1, n2) > 0)
        .withColumn("z_score", z_score)
        .withColumn("beyond_chance", is_significant(F.col("z_score"), Z_95))
    )


def bounce_attribution(visits: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Decompose the change in the site's bounce rate by landing page, in percentage points.

    ``mix_effect`` comes from the change in a page's traffic share and ``rate_effect`` from the
    change in its bounce rate. Summed over all pages, the two equal the site-wide change.
    """
    in_v1, in_v2 = (F.col("version") == label for label in versions)
    site_totals = visits.agg(
        F.struct(F.count_if(in_v1).alias("v1"), F.count_if(in_v2).alias("v2"))
    )
    share_1 = F.try_divide("v1_visits", "site.v1")
    share_2 = F.try_divide("v2_visits", "site.v2")
    raw_rate_1 = F.try_divide("v1_bounces", "v1_visits") * 100
    raw_rate_2 = F.try_divide("v2_bounces", "v2_visits") * 100
    rate_1 = F.coalesce(raw_rate_1, raw_rate_2)
    rate_2 = F.coalesce(raw_rate_2, raw_rate_1)
    return (
        landing_counts(visits, versions)
        .withColumn("site", site_totals.scalar())
        .select(
            "page",
            "v1_visits",
            "v2_visits",
            ((share_2 - share_1) * (rate_1 + rate_2) / 2).alias("mix_effect"),
            ((rate_2 - rate_1) * (share_1 + share_2) / 2).alias("rate_effect"),
        )
        .filter(F.col("mix_effect").isNotNull())
    )


def depth_distribution(visits: DataFrame) -> DataFrame:
    """Count visits and goal visits by depth, with the percentage reaching at least that depth."""
    depths = visits.groupBy(
        "version", list_length(F.col("watch_ids")).alias("depth")
    ).agg(measures.total_visits(), _goal_visits())
    window = Window.partitionBy("version")
    visit_sum = F.sum(F.when(F.col("depth").isNotNull(), F.col("total_visits")))
    # Filter null depths last: Spark would push an earlier filter down to the scan and parse twice.
    return (
        depths.withColumn(
            "visits_at_least", visit_sum.over(window.orderBy(F.desc("depth")))
        )
        .withColumn(
            "reach_percent", measures.percent("visits_at_least", visit_sum.over(window))
        )
        .filter(F.col("depth").isNotNull())
    )


def daily_alerts(
    visits: DataFrame, threshold: float = SIGNIFICANT_PERCENT
) -> DataFrame:
    """Return days on which a metric changed significantly from the same weekday a week earlier."""
    daily = _visit_quality(
        visits.dropna(subset=["visit_date"]), "version", "visit_date"
    )
    window = Window.partitionBy("version", "metric").orderBy(F.unix_date("visit_date"))
    return (
        daily.unpivot(["version", "visit_date"], QUALITY_METRICS, "metric", "day_value")
        .withColumn("week_before", F.max("day_value").over(window.rangeBetween(-7, -7)))
        .withColumn(
            "change_percent", metric_change(F.col("week_before"), F.col("day_value"))
        )
        .filter(is_significant(F.col("change_percent"), threshold))
        .select(
            "version",
            "visit_date",
            "metric",
            "week_before",
            "day_value",
            "change_percent",
        )
    )


def change_confidence_intervals(
    visits: DataFrame, versions: Versions = V1_V2
) -> DataFrame:
    """Compute a 95% confidence interval for the change in each metric that is a mean over visits.

    The normal approximation needs only means and variances, so it takes one scan and no resampling.
    """
    metric_exprs = {
        "bounce_rate": measures.is_bounce().cast("double") * 100,
        "new_user_rate": F.coalesce(
            measures.to_double(F.col("is_new_user")) * 100, F.lit(0.0)
        ),
        "session_duration_sec": F.coalesce(measures.visit_duration(), F.lit(0.0)),
    }
    estimates = [
        F.struct(
            F.lit(name).alias("metric"),
            F.avg(name).alias("mean"),
            (F.var_samp(name) / F.count("*")).alias("variance"),
        )
        for name in metric_exprs
    ]
    by_version = (
        visits.withColumns(metric_exprs)
        .groupBy("version")
        .agg(F.array(*estimates).alias("estimates"), measures.total_visits())
        .filter(F.col("total_visits") >= 2)
    )
    paired = pair_versions(by_version, [], F.col("estimates"), versions)
    difference = F.col("b.mean") - F.col("a.mean")
    margin = Z_95 * F.sqrt(F.col("a.variance") + F.col("b.variance"))
    return paired.select(F.inline(F.arrays_zip("a", "b"))).select(
        "a.metric",
        F.col("a.mean").alias("v1_value"),
        F.col("b.mean").alias("v2_value"),
        (difference - margin).alias("diff_low"),
        (difference + margin).alias("diff_high"),
    )
