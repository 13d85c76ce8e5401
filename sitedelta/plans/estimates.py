"""Estimates from sketches and fitted models. The SQL provides exact reference values for each."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.operators import models, sketches
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import HOME_PAGE, load
from sitedelta.sources.scratch import scratch_folder
from sitedelta.sources.tables import write_table


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily client sketches and use them to estimate unique users by day, week and version."""
    daily_sketches = sketches.daily_user_sketches(load(spark, data_dir, "hits"))
    stored_sketches = write_table(
        daily_sketches, f"{scratch_folder(spark, 'users')}/daily_sketches"
    )
    return sketches.users_by_period(stored_sketches)


EXACT_USERS_BY_PERIOD_SQL = """
SELECT version, grain, min(day) AS period_start, count(*), count(DISTINCT client_id)
FROM (
    SELECT *, if(grain = 'week', date_trunc('week', ts), ts)::DATE AS day
    FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM hits)
)
WHERE client_id IS NOT NULL AND ts IS NOT NULL
GROUP BY version, grain, if(grain = 'all', NULL, day)
"""


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients per page and version."""
    return sketches.page_reach(load(spark, data_dir, "hits"))


EXACT_PAGE_REACH_SQL = f"""
SELECT version, {sql.page("url")} AS page, count(*), count(DISTINCT client_id)
FROM hits WHERE client_id IS NOT NULL AND url IS NOT NULL GROUP BY ALL
"""


def approx_goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each goal's steps and duration."""
    return sketches.goal_quantiles(load(spark, data_dir, "visits"))


GOAL_VALUES_SQL = f"""
WITH {sql.VISIT_FACTS_CTE}
SELECT version, goal_id, metric, list(value)
FROM (SELECT version, goal_id, depth AS steps, visit_duration AS duration_sec FROM occurrences)
UNPIVOT (value FOR metric IN (steps, duration_sec))
WHERE goal_id IS NOT NULL GROUP BY ALL
"""


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs with at least 0.5% of a version's views, without counting every URL."""
    return sketches.frequent_urls(load(spark, data_dir, "hits"))


EXACT_URL_VIEWS_SQL = """
SELECT version, url, count(*), sum(count(*)) OVER (PARTITION BY version)
FROM hits WHERE url IS NOT NULL AND page_view_id IS NOT NULL GROUP BY version, url
"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many clients used both versions."""
    return sketches.audience_overlap(load(spark, data_dir, "hits"))


EXACT_AUDIENCE_OVERLAP_SQL = """
SELECT count(*) FILTER (a), count(*) FILTER (b), count(*) FILTER (a OR b), count(*) FILTER (a AND b)
FROM (
    SELECT bool_or(version = 'v1') AS a, bool_or(version = 'v2') AS b
    FROM hits WHERE client_id IS NOT NULL GROUP BY client_id
)
"""


def bounce_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bounce probability model on earlier visits and score the last 14 days."""
    return models.bounce_risk(load(spark, data_dir, "visits"))


def goal_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a goal propensity model on earlier visits and score the last 14 days."""
    return models.goal_propensity(load(spark, data_dir, "visits"))


HOLDOUT_VISITS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE}
SELECT version, visit_id, bounced, coalesce(len(goal_list) > 0, false) AS reached_goal
FROM facts QUALIFY max(visit_date) OVER (PARTITION BY version) - visit_date < 14
"""


def adjusted_version_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the new version's effect on bounce odds, controlling for user and landing mix."""
    return models.adjusted_version_effect(load(spark, data_dir, "visits"), HOME_PAGE)


BOUNCE_TERMS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE}
SELECT true AS intercept, version = 'v2' AS v2, is_new_user = 1 AS new_user,
    contains(start_url, 'utm_source=') AS campaign,
    {sql.page("start_url")} = '{HOME_PAGE}' AS home_landing, bounced
FROM facts WHERE version IN ('v1', 'v2')
"""
