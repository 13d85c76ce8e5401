"""Query plans for metric table releases and restatements caused by late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.releases import compare_releases, publish_metrics
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.goals import COMMON_GOAL_STATS_SQL
from sitedelta.plans.shop import SHOP, log_paths
from sitedelta.plans.site import SITE_METRICS_WITH_GOALS_SQL
from sitedelta.plans.urls import URL_METRICS_SQL
from sitedelta.sources.scratch import scratch_folder


def metrics_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics without and then with late-arriving data, and diff the two releases."""
    publish_args = spark, *log_paths(data_dir), scratch_folder(spark, "releases"), SHOP
    preliminary = publish_metrics(*publish_args, max_delay_days=1)
    return compare_releases(preliminary, publish_metrics(*publish_args))


_RELEASE_TABLE_QUERIES = {
    "full_metrics": f"""SELECT 'site' AS subject, * EXCLUDE (top_landing_page, top_exit_page)
        FROM ({SITE_METRICS_WITH_GOALS_SQL})""",
    "url_metrics": f"SELECT url AS subject, * EXCLUDE (url) FROM ({URL_METRICS_SQL})",
    "goal_stats_common_v1_v2": f"""SELECT goal_id::VARCHAR AS subject, * EXCLUDE (goal_id)
        FROM ({COMMON_GOAL_STATS_SQL})""",
}
_RELEASE_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM ({sql.unpivot_metrics(f'({query})', 'version, subject')})"
    for name, query in _RELEASE_TABLE_QUERIES.items()
)
_ON_TIME_FILTER = "ts IS NULL OR export_date - ts::DATE <= 1"

RESTATED_FIGURES_SQL = f"""
SELECT table_name, version, subject, metric, a.value AS old_value, b.value AS new_value,
    CASE WHEN a.metric IS NULL THEN 'added' WHEN b.metric IS NULL THEN 'removed'
        WHEN a.value IS NOT DISTINCT FROM b.value OR abs(a.value - b.value) <= 1e-9 THEN 'kept'
        ELSE 'restated' END AS status
FROM (
    WITH visits AS (FROM main.visits WHERE {_ON_TIME_FILTER}), hits AS (FROM main.hits WHERE {_ON_TIME_FILTER})
    {_RELEASE_METRICS_SQL}
) a FULL JOIN ({_RELEASE_METRICS_SQL}) b USING (table_name, version, subject, metric)
"""
