"""Site-wide metrics, version comparisons and reports."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.advice import Advisor
from sitedelta.jobs.comparisons import run_analysis_document, run_site_comparison
from sitedelta.jobs.metrics import run_site_metrics
from sitedelta.jobs.reports import metrics_report
from sitedelta.operators import compare, site
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import load_logs, log_paths
from sitedelta.sources.scratch import scratch_folder
from sitedelta.sources.tables import write_table


def site_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write site-wide metrics for each version from the visit and hit logs."""
    return run_site_metrics(
        spark, *log_paths(data_dir), scratch_folder(spark, "site-metrics")
    )


SITE_METRICS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
totals AS (
    SELECT version,
        (SELECT count(*) FROM facts WHERE version = v.version) AS total_visits,
        (SELECT count(*) FROM hits WHERE version = v.version) AS total_hits,
        (SELECT count(DISTINCT [client_id]) FROM hits WHERE version = v.version) AS unique_users,
        (SELECT coalesce(sum(is_new_user), 0)::BIGINT FROM facts WHERE version = v.version)
            AS new_users,
        (SELECT count(*) FROM facts WHERE version = v.version AND bounced) AS bounces,
        (SELECT sum(visit_duration) FROM facts WHERE version = v.version) AS duration
    FROM (SELECT version FROM visits UNION SELECT version FROM hits) v
),
url_views AS (
    SELECT version, count(page_view_id) AS n FROM hits GROUP BY version, url
    QUALIFY row_number() OVER (PARTITION BY version ORDER BY n DESC) <= 3
)
SELECT version, total_visits, total_hits, unique_users, new_users,
    coalesce(new_users / n * 100, 0) AS new_user_rate,
    coalesce(bounces / n * 100, 0) AS bounce_rate,
    coalesce(total_hits / n, 0) AS pages_per_visit,
    coalesce((n - bounces) / n * 100, 0) AS user_engagement,
    bounces AS visits_depth_1,
    total_visits - bounces AS visits_depth_2plus,
    user_engagement AS deep_visits_rate,
    coalesce(total_hits / nullif(unique_users, 0), 0) AS hits_per_user,
    coalesce(total_visits / nullif(unique_users, 0), 0) AS visits_per_user,
    pages_per_visit AS avg_pages,
    coalesce(duration / n, 0) AS session_duration_sec,
    (SELECT coalesce(start_url, 'unknown') FROM visits WHERE version = t.version
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_landing_page,
    (SELECT coalesce(end_url, 'unknown') FROM visits WHERE version = t.version
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_exit_page,
    (SELECT coalesce(sum(u.n), 0)::BIGINT FROM url_views u WHERE version = t.version)
        AS top_pages_count
FROM (SELECT *, nullif(total_visits, 0) AS n FROM totals) t
"""


def site_metrics_with_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of three goal aggregates and the 18 site metrics for each version."""
    metrics = site.site_metrics_with_goals(*load_logs(spark, data_dir))
    return write_table(metrics, f"{scratch_folder(spark, 'site-metrics')}/full_metrics")


SITE_METRICS_WITH_GOALS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
goals AS (
    SELECT version, count(*) AS n, avg(depth) AS steps, avg(visit_duration) AS duration
    FROM occurrences GROUP BY version
)
SELECT version, coalesce(n, 0) AS goal_visits_total, steps AS goal_avg_steps,
    duration AS goal_avg_duration_sec, site.* EXCLUDE (version)
FROM ({SITE_METRICS_SQL}) site LEFT JOIN goals USING (version)
"""


def key_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten key metrics, pivoted to one column per version."""
    metrics = site.key_metrics(site.traffic_metrics(*load_logs(spark, data_dir)))
    return write_table(
        metrics, f"{scratch_folder(spark, 'key-metrics')}/advanced_metrics"
    )


_NUMERIC_METRICS_CTE = f"""
metrics AS MATERIALIZED (
    SELECT * EXCLUDE (top_landing_page, top_exit_page) FROM ({SITE_METRICS_SQL})
)"""

KEY_METRICS_SQL = f"""
WITH {_NUMERIC_METRICS_CTE}
SELECT metric,
    coalesce(max(value) FILTER (version = 'v1'), 0) AS v1,
    coalesce(max(value) FILTER (version = 'v2'), 0) AS v2
FROM unnest({list(site.KEY_METRICS)}) AS wanted(metric)
LEFT JOIN ({sql.unpivot_metrics("metrics", "version")}) USING (metric)
GROUP BY metric
"""


def site_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site metrics, compare them across versions and flag changes above 20%."""
    output_dir = scratch_folder(spark, "site-changes")
    write_table(
        site.site_metrics(*load_logs(spark, data_dir)), f"{output_dir}/full_metrics"
    )
    return run_site_comparison(spark, f"{output_dir}/full_metrics", output_dir)


SITE_METRIC_CHANGES_SQL = f"WITH {_NUMERIC_METRICS_CTE} {sql.comparison('metrics')}"


def site_analysis_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site metrics and return their structure, comparison and counts as one document."""
    output_dir = scratch_folder(spark, "site-analysis")
    write_table(
        site.site_metrics(*load_logs(spark, data_dir)), f"{output_dir}/full_metrics"
    )
    return run_analysis_document(
        spark, "site", f"{output_dir}/full_metrics", output_dir
    )


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    visits, hits = load_logs(spark, data_dir)
    top_views = site.top_pages_count(site.page_views_by_url(hits))
    return compare.compare_metrics(site.traffic_metrics(visits, hits, top_views))


def site_comparison_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the full site comparison as nested JSON for prompts and tools."""
    return compare.comparison_json(_changes(spark, data_dir))


def metrics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report with a unit, insight and suggested fix for each significant site metric."""
    output_dir = scratch_folder(spark, "site-report")
    return metrics_report(_changes(spark, data_dir), output_dir, Advisor())


SITE_REPORT_FIGURES_SQL = f"""
SELECT metric,
    CASE WHEN metric LIKE '%rate' OR metric = 'user_engagement' THEN 'percent'
        WHEN metric LIKE '%sec' THEN 'seconds' ELSE 'count' END AS unit,
    v1_value AS version_a, v2_value AS version_b, change_percent AS relative_change
FROM ({SITE_METRIC_CHANGES_SQL}) WHERE significant
"""
