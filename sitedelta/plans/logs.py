"""Query plans for log profiling, data quality checks and incremental refreshes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.intake import quarantine_visits
from sitedelta.jobs.metrics import GOAL_VISIT_COLUMNS, HIT_COLUMNS
from sitedelta.jobs.refresh import refresh_daily_metrics, upsert_visits
from sitedelta.operators import profile, visits
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import load, load_logs
from sitedelta.sources.scratch import scratch_folder

REQUIRED_COLUMNS = {
    "visits": ("version", *GOAL_VISIT_COLUMNS),
    "hits": ("version", *HIT_COLUMNS),
    "page_snapshots": ("version", "page"),
}

_ID_LISTS_CTE = f"""
{sql.VISIT_FACTS_CTE},
lists AS (
    SELECT version, visit_id, 'watch_ids' AS list_name, watch_ids AS raw_text, hit_list AS ids
    FROM facts
    UNION ALL SELECT version, visit_id, 'goal_ids', goal_ids, goal_list FROM facts
)"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the input tables: size, versions, columns, types and missing values."""
    profiles = [
        profile.table_profile(
            load(spark, data_dir, table_name), table_name, required_columns
        )
        for table_name, required_columns in REQUIRED_COLUMNS.items()
    ]
    return reduce(DataFrame.union, profiles)


def visit_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each visit's hit and goal ID lists into typed rows."""
    return visits.explode_list_elements(load(spark, data_dir, "visits"))


LIST_ELEMENTS_SQL = f"""
WITH {_ID_LISTS_CTE}
SELECT version, visit_id, list_name, generate_subscripts(ids, 1)::INT AS element_no,
    len(ids)::INT AS list_length, unnest(ids) AS element_id
FROM lists
"""


def visit_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine visits with a malformed ID list and report the reason for each."""
    return quarantine_visits(
        load(spark, data_dir, "visits"), scratch_folder(spark, "quarantine")
    )


LIST_PARSE_ERRORS_SQL = f"""
WITH {_ID_LISTS_CTE}
SELECT version, visit_id, list_name, if(ids IS NULL, 'not_an_array', 'bad_element') AS reason,
    raw_text
FROM lists WHERE raw_text <> '' AND (ids IS NULL OR list_count(ids) < len(ids))
"""


def visit_hit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced hits missing from the hit log, and orphan hits that no visit references."""
    return visits.reconcile_hits(*load_logs(spark, data_dir))


UNMATCHED_HITS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
listed AS (SELECT version, unnest(hit_list) AS watch_id, visit_id, export_date FROM facts)
SELECT version, watch_id, 'not_logged' AS problem, min(visit_id) AS visit_id,
    min(export_date) AS first_export
FROM listed ANTI JOIN hits USING (version, watch_id) WHERE watch_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT version, watch_id, 'not_listed', NULL, min(export_date)
FROM hits ANTI JOIN listed USING (version, watch_id) GROUP BY ALL
"""


def visits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert export batches into a table holding the latest record for each visit."""
    return upsert_visits(
        load(spark, data_dir, "visits"), scratch_folder(spark, "current-visits")
    )


LATEST_VISITS_SQL = """
FROM visits QUALIFY row_number() OVER (
    PARTITION BY version, visit_id
    ORDER BY export_date DESC, visit_duration DESC, counter_id DESC, watch_ids DESC,
        is_new_user DESC, visit_date DESC, ts DESC, ts_utc DESC, start_url DESC, end_url DESC,
        goal_ids DESC
) = 1
"""


def daily_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh daily site metrics, updating days affected by late-arriving rows."""
    return refresh_daily_metrics(
        *load_logs(spark, data_dir), scratch_folder(spark, "daily")
    )


DAILY_METRICS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
by_visits AS (
    SELECT version, visit_date AS metric_date, sum(is_new_user) AS new, {sql.VISIT_QUALITY_EXPRS}
    FROM facts GROUP BY ALL
),
by_hits AS (
    SELECT version, ts::DATE AS metric_date, count(*) AS n, count(DISTINCT [client_id]) AS users
    FROM hits GROUP BY ALL
)
SELECT version, metric_date, coalesce(total_visits, 0) AS total_visits,
    coalesce(n, 0) AS total_hits, coalesce(users, 0) AS unique_users,
    coalesce(new, 0)::BIGINT AS new_users, coalesce(bounce_rate, 0) AS bounce_rate,
    coalesce(session_duration_sec, 0) AS session_duration_sec
FROM by_visits FULL JOIN by_hits USING (version, metric_date) WHERE metric_date IS NOT NULL
"""
