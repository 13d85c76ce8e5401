"""Traffic by URL, page and section."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.metrics import run_url_metrics
from sitedelta.operators import compare, site, urls
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import SHOP, load, load_logs, log_paths
from sitedelta.sources.scratch import scratch_folder

_URL_TRAFFIC_CTE = f"""
{sql.VISIT_FACTS_CTE},
requests AS (SELECT version, url, count(*) AS requests FROM hits GROUP BY ALL),
landings AS (
    SELECT version, start_url AS url, count(*) AS landings, count(*) FILTER (bounced) AS bounces
    FROM facts GROUP BY ALL
),
traffic AS (
    SELECT url, coalesce(requests, 0) AS page_hits, coalesce(landings, 0) AS page_visits,
        coalesce(bounces, 0) AS page_bounces, coalesce(bounces / landings * 100, 0) AS bounce_rate,
        coalesce(requests / landings, 0) AS avg_pages_per_visit, version
    FROM requests FULL JOIN landings USING (version, url) WHERE {sql.is_internal_url("url")}
)"""


def url_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hits, landings, bounces and their ratios for each version's top 200 internal URLs."""
    return run_url_metrics(
        spark, *log_paths(data_dir), scratch_folder(spark, "url-metrics"), SHOP
    )


URL_METRICS_SQL = f"""
WITH {_URL_TRAFFIC_CTE}
FROM traffic QUALIFY row_number() OVER (PARTITION BY version ORDER BY page_hits DESC, url) <= 200
"""


def url_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic and bounce metrics for every internal URL present in both versions."""
    return compare.compare_metrics(
        urls.url_traffic(*load_logs(spark, data_dir), SHOP), ["url"]
    )


URL_METRIC_CHANGES_SQL = f"WITH {_URL_TRAFFIC_CTE} {sql.comparison('traffic', 'url')}"


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most viewed URLs of each version."""
    return site.top_pages(load(spark, data_dir, "hits"))


TOP_PAGES_SQL = """
SELECT version,
    (row_number() OVER (PARTITION BY version ORDER BY views DESC, url NULLS LAST))::INT AS url_rank,
    url, views
FROM (SELECT version, url, count(page_view_id) AS views FROM hits GROUP BY ALL)
QUALIFY url_rank <= 10
"""


def page_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added and removed pages, which a paired comparison omits."""
    return urls.page_churn(load(spark, data_dir, "hits"), SHOP)


PAGE_CHURN_SQL = f"""
WITH used AS (
    SELECT *, {sql.page("url")} AS page, count(*) OVER (PARTITION BY version) AS n
    FROM hits WHERE version IN ('v1', 'v2') AND {sql.is_internal_url("url")}
)
SELECT page, if(min(version) = 'v1', 'removed', 'added') AS status, count(*) AS page_hits,
    count(DISTINCT client_id) AS unique_clients, count(*) / min(n) * 100 AS hit_share
FROM used GROUP BY page HAVING count(DISTINCT version) = 1
"""


def section_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each version's hits, views and users by host and section, with subtotals."""
    return urls.section_rollup(load(spark, data_dir, "hits"))


SECTION_TRAFFIC_ROLLUP_SQL = f"""
WITH parts AS (
    SELECT *, regexp_matches(url, '^https?://') AS web,
        if(web, lower(split_part({sql.page("url")}, '/', 3)), 'unknown') AS host,
        if(web, split_part({sql.page("url")}, '/', 4), 'unknown') AS section
    FROM hits
)
SELECT CASE grouping(host, section) WHEN 0 THEN 'section' WHEN 1 THEN 'host' ELSE 'version' END
        AS grain,
    version, host, section, count(*) AS total_hits, count(page_view_id) AS views,
    count(DISTINCT [client_id]) AS unique_users
FROM parts GROUP BY version, ROLLUP (host, section)
"""


def page_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute landings, exits and exit rate for each page."""
    return urls.exit_rates(*load_logs(spark, data_dir))


PAGE_EXIT_RATES_SQL = f"""
WITH uses AS (
    SELECT version, url, if(page_view_id IS NULL, 'other', 'view') AS kind FROM hits
    UNION ALL SELECT version, start_url, 'landing' FROM visits
    UNION ALL SELECT version, end_url, 'exit' FROM visits
)
SELECT version, coalesce({sql.page("url")}, 'unknown') AS page,
    count(*) FILTER (kind = 'view') AS views, count(*) FILTER (kind = 'landing') AS landings,
    count(*) FILTER (kind = 'exit') AS exits, exits / nullif(views, 0) * 100 AS exit_rate
FROM uses GROUP BY version, page
"""
