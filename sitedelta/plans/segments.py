"""Query plans for segment breakdowns, change attribution and statistical significance."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.operators import segments
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import load

_LANDING_PAGES_CTE = f"""
{sql.VISIT_FACTS_CTE},
landings AS (
    SELECT coalesce({sql.page("start_url")}, 'unknown') AS page,
        count(*) FILTER (version = 'v1') AS n1, count(*) FILTER (version = 'v1' AND bounced) AS x1,
        count(*) FILTER (version = 'v2') AS n2, count(*) FILTER (version = 'v2' AND bounced) AS x2
    FROM facts WHERE version IN ('v1', 'v2') GROUP BY ALL
)"""


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit quality metrics per version and landing URL `utm_source`."""
    return segments.campaign_metrics(load(spark, data_dir, "visits"))


CAMPAIGN_METRICS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
tagged AS (
    SELECT *, list_filter(
        string_split(regexp_extract(split_part(start_url, '#', 1), '(?s)[?](.*)', 1), '&'),
        lambda piece: starts_with(piece, 'utm_source='))[1] AS tag
    FROM facts
)
SELECT version, source, total_visits, bounce_rate, goal_rate, session_duration_sec
FROM (
    SELECT version, coalesce(nullif(lower(tag[12:]), ''), '(none)') AS source,
        count(*) FILTER (has_goal) / count(*) * 100 AS goal_rate, {sql.VISIT_QUALITY_EXPRS}
    FROM tagged GROUP BY ALL
)
"""


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics between versions for new and returning visitors per tracking counter."""
    return segments.segment_changes(load(spark, data_dir, "visits"))


SEGMENT_CHANGES_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
segments AS (
    SELECT version, counter_id,
        CASE is_new_user WHEN 1 THEN 'new' WHEN 0 THEN 'returning' ELSE 'unknown' END AS audience,
        {sql.VISIT_QUALITY_EXPRS}
    FROM facts GROUP BY ALL
)
{sql.comparison("segments", "counter_id", "audience")}
"""


def landing_bounce_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on each landing page's bounce rate change."""
    return segments.bounce_significance(load(spark, data_dir, "visits"))


BOUNCE_SIGNIFICANCE_SQL = f"""
WITH {_LANDING_PAGES_CTE}
SELECT page, n1 AS v1_visits, x1 AS v1_bounces, n2 AS v2_visits, x2 AS v2_bounces,
    (x2 / n2 - x1 / n1) / nullif(sqrt(p * (1 - p) * (1 / n1 + 1 / n2)), 0) AS z_score,
    coalesce(abs(z_score) > 1.96e0, false) AS beyond_chance
FROM (SELECT *, (x1 + x2) / (n1 + n2) AS p FROM landings WHERE n1 > 0 AND n2 > 0)
"""


def bounce_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the bounce rate change into traffic mix and rate effects per landing page."""
    return segments.bounce_attribution(load(spark, data_dir, "visits"))


BOUNCE_ATTRIBUTION_SQL = f"""
WITH {_LANDING_PAGES_CTE},
shares AS (
    SELECT *, n1 / nullif(sum(n1) OVER (), 0) AS s1, n2 / nullif(sum(n2) OVER (), 0) AS s2,
        if(n1 > 0, x1 / n1, x2 / n2) * 100 AS r1, if(n2 > 0, x2 / n2, x1 / n1) * 100 AS r2
    FROM landings
)
SELECT page, n1 AS v1_visits, n2 AS v2_visits, (s2 - s1) * (r1 + r2) / 2 AS mix_effect,
    (r2 - r1) * (s1 + s2) / 2 AS rate_effect
FROM shares WHERE s1 IS NOT NULL AND s2 IS NOT NULL
"""


def depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit depth distribution and the number of converting visits at each depth."""
    return segments.depth_distribution(load(spark, data_dir, "visits"))


DEPTH_DISTRIBUTION_SQL = f"""
WITH {sql.VISIT_FACTS_CTE}
SELECT *,
    (sum(total_visits) OVER (PARTITION BY version ORDER BY depth DESC))::BIGINT AS visits_at_least,
    visits_at_least / sum(total_visits) OVER (PARTITION BY version) * 100 AS reach_percent
FROM (
    SELECT version, depth::INT AS depth, count(*) AS total_visits,
        count(*) FILTER (has_goal) AS goal_visits
    FROM facts WHERE depth IS NOT NULL GROUP BY ALL
)
"""


def daily_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a metric changed more than 20% from the same weekday a week earlier."""
    return segments.daily_alerts(load(spark, data_dir, "visits"))


DAILY_ALERTS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
daily AS (SELECT version, visit_date, {sql.VISIT_QUALITY_EXPRS} FROM facts GROUP BY ALL),
series AS ({sql.unpivot_metrics("daily", "version, visit_date")})
SELECT version, b.visit_date, metric, a.value AS week_before, b.value AS day_value,
    {sql.change("a.value", "b.value")} AS change_percent
FROM series a JOIN series b USING (version, metric)
WHERE b.visit_date = a.visit_date + 7 AND abs(change_percent) > 20
"""


def metric_change_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the change in each per-visit metric."""
    return segments.change_confidence_intervals(load(spark, data_dir, "visits"))


CHANGE_INTERVALS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
observed AS (
    SELECT version, if(bounced, 100, 0) AS bounce_rate,
        coalesce(is_new_user, 0) * 100e0 AS new_user_rate,
        coalesce(visit_duration, 0) AS session_duration_sec
    FROM facts
),
moments AS (
    SELECT version, metric, avg(value) AS mean, var_samp(value) / count(*) AS variance
    FROM ({sql.unpivot_metrics("observed", "version")}) GROUP BY ALL HAVING count(*) >= 2
)
SELECT metric, a.mean AS v1_value, b.mean AS v2_value,
    b.mean - a.mean - 1.96 * sqrt(a.variance + b.variance) AS diff_low,
    b.mean - a.mean + 1.96 * sqrt(a.variance + b.variance) AS diff_high
FROM moments a JOIN moments b USING (metric) WHERE a.version = 'v1' AND b.version = 'v2'
"""
