"""Jobs that compute metric tables from the visit and hit logs.

Each job validates all inputs before writing and replaces its tables under ``output`` only after
all of them are complete. An interrupted run leaves the existing tables intact, and reruns are
idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators import goals, navigation, site, urls
from sitedelta.settings import V1_V2, Site, Versions
from sitedelta.sources.logs import HITS, VISITS, LogSource, read_log
from sitedelta.sources.scratch import materialize
from sitedelta.sources.staging import replacing_in
from sitedelta.sources.tables import read_back, write_table

VISIT_COLUMNS = ("watch_ids", "is_new_user", "visit_duration", "start_url", "end_url")
GOAL_VISIT_COLUMNS = (*VISIT_COLUMNS, "goal_ids")
HIT_COLUMNS = ("page_view_id", "url", "client_id")


def _write_site_tables(
    metrics: DataFrame, output: str, versions: Versions
) -> DataFrame:
    written = write_table(metrics, f"{output}/full_metrics")
    write_table(
        site.key_metrics(written, versions=versions), f"{output}/advanced_metrics"
    )
    return written


def common_goals_table_name(versions: Versions) -> str:
    """Return the table name for goals common to both versions."""
    return f"goal_stats_common_{versions.base}_{versions.other}"


def _write_goal_tables(stats: DataFrame, output: str, versions: Versions) -> DataFrame:
    written = write_table(stats, f"{output}/goal_stats", split_by="version")
    common_goals = goals.keep_common_goals(written, versions)
    return write_table(common_goals, f"{output}/{common_goals_table_name(versions)}")


def run_site_metrics(
    spark: SparkSession,
    visits: LogSource,
    hits: LogSource,
    output: str,
    versions: Versions = V1_V2,
) -> DataFrame:
    """Write ``full_metrics`` and ``advanced_metrics``, and return ``full_metrics``."""
    visits_df = read_log(spark, VISITS, visits, VISIT_COLUMNS)
    hits_df = read_log(spark, HITS, hits, HIT_COLUMNS)
    with replacing_in(spark, output) as staging_dir:
        metrics = _write_site_tables(
            site.site_metrics(visits_df, hits_df), staging_dir, versions
        )
    return read_back(metrics, f"{output}/full_metrics")


def run_url_metrics(
    spark: SparkSession,
    visits: LogSource,
    hits: LogSource,
    output: str,
    website: Site,
    top_n: int = urls.TOP_URLS,
    versions: Versions = V1_V2,
) -> DataFrame:
    """Write the site tables and ``url_metrics``, and return ``url_metrics``.

    The site tables cover all hosts, and ``url_metrics`` is partitioned by version.
    """
    visits_df = read_log(spark, VISITS, visits, VISIT_COLUMNS)
    hits_df = read_log(spark, HITS, hits, HIT_COLUMNS)
    totals, url_counts = run_in_parallel(
        spark,
        lambda: materialize(site.log_totals(visits_df, hits_df)),
        lambda: materialize(urls.url_counts(visits_df, hits_df)),
    )
    top_urls = urls.url_metrics(url_counts, website, top_n)
    with replacing_in(spark, output) as staging_dir:
        run_in_parallel(
            spark,
            lambda: _write_site_tables(
                site.site_metrics_from_totals(totals, url_counts), staging_dir, versions
            ),
            lambda: write_table(
                top_urls, f"{staging_dir}/url_metrics", split_by="version"
            ),
        )
    return read_back(top_urls, f"{output}/url_metrics")


def run_goal_metrics(
    spark: SparkSession,
    visits: LogSource,
    hits: LogSource,
    output: str,
    versions: Versions = V1_V2,
) -> DataFrame:
    """Write the site tables with goal totals, ``goal_stats`` and the common goals table.

    ``goal_stats`` is partitioned by version. Returns the common goals table,
    ``goal_stats_common_<base>_<other>``.
    """
    visits_df = read_log(spark, VISITS, visits, GOAL_VISIT_COLUMNS)
    hits_df = read_log(spark, HITS, hits, HIT_COLUMNS)
    metrics, sums = run_in_parallel(
        spark,
        lambda: materialize(site.site_metrics(visits_df, hits_df)),
        lambda: materialize(goals.goal_sums(visits_df)),
    )
    key_metrics = site.key_metrics(metrics, versions=versions)
    with replacing_in(spark, output) as staging_dir:
        *_, common_goals = run_in_parallel(
            spark,
            lambda: write_table(
                site.with_goal_totals(metrics, sums), f"{staging_dir}/full_metrics"
            ),
            lambda: write_table(key_metrics, f"{staging_dir}/advanced_metrics"),
            lambda: _write_goal_tables(goals.goal_means(sums), staging_dir, versions),
        )
    return read_back(common_goals, f"{output}/{common_goals_table_name(versions)}")


def run_page_snapshots(
    spark: SparkSession,
    visits: LogSource,
    hits: LogSource,
    output: str,
    search_page: str,
) -> DataFrame:
    """Write ``page_snapshots``, partitioned by version, as input for the page comparison."""
    visits_df = read_log(spark, VISITS, visits, ("watch_ids", "goal_ids"))
    hits_df = read_log(spark, HITS, hits, ("watch_id", "url", "ts", "client_id"))
    snapshots = navigation.page_snapshot(visits_df, hits_df, search_page)
    return write_table(snapshots, f"{output}/page_snapshots", split_by="version")
