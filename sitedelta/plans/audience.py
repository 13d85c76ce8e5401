"""Client and session queries."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.daily_users import DailyUsers
from sitedelta.jobs.intake import filter_robots
from sitedelta.operators import audience, sessions, user_bitmaps
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import load, log_paths
from sitedelta.sources.scratch import scratch_folder


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each version."""
    return audience.weekly_retention(load(spark, data_dir, "hits"))


WEEKLY_RETENTION_SQL = """
WITH weeks AS (
    SELECT version, client_id, date_trunc('week', ts)::DATE AS monday,
        min(date_trunc('week', ts)::DATE) OVER (PARTITION BY version, client_id) AS cohort_week
    FROM hits WHERE client_id IS NOT NULL AND ts IS NOT NULL
),
sizes AS (SELECT version, cohort_week, count(DISTINCT client_id) AS size FROM weeks GROUP BY ALL)
SELECT version, cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT client_id) AS active_clients, size AS cohort_size,
    active_clients / size * 100 AS retention
FROM weeks JOIN sizes USING (version, cohort_week) GROUP BY version, cohort_week, monday, size
"""


def heaviest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each version's top 100 clients by hits, to identify bots that skew per-user metrics."""
    return audience.top_clients_by_hits(load(spark, data_dir, "hits"))


TOP_CLIENTS_BY_HITS_SQL = """
WITH clients AS (
    SELECT version, client_id, count(*) AS total_hits, count(DISTINCT url) AS distinct_urls,
        count(DISTINCT ts::DATE) AS active_days,
        count(*) / sum(count(*)) OVER (PARTITION BY version) * 100 AS hit_share
    FROM hits GROUP BY version, client_id
)
SELECT version,
    (row_number() OVER (PARTITION BY version ORDER BY total_hits DESC, client_id))::INT
        AS client_rank,
    * EXCLUDE (version)
FROM clients WHERE client_id IS NOT NULL QUALIFY client_rank <= 100
"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full hit log in batch, to backfill or validate the streaming output."""
    return sessions.client_sessions(load(spark, data_dir, "hits"))


CLIENT_SESSIONS_SQL = """
WITH unique_hits AS (
    SELECT version, client_id, ts, watch_id, min(url) AS url
    FROM hits WHERE client_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY version, client_id ORDER BY ts, watch_id) AS gap
    FROM unique_hits
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECOND)
        OVER (PARTITION BY version, client_id ORDER BY ts, watch_id) AS session_no
    FROM gaps
)
SELECT version, client_id, min(ts) AS session_start, max(ts) AS session_end,
    date_sub('second', min(ts), max(ts)) AS duration_sec, count(*) AS hits_count,
    first(url ORDER BY ts, watch_id) AS start_url, last(url ORDER BY ts, watch_id) AS end_url
FROM numbered GROUP BY version, client_id, session_no
"""


def robot_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs without bot traffic, and report its impact on each version's metrics."""
    return filter_robots(
        spark, *log_paths(data_dir), scratch_folder(spark, "robot-filter")
    )


TRAFFIC_BY_KIND_SQL = f"""
WITH {sql.VISIT_FACTS_CTE}, {sql.VISIT_HITS_CTE},
robots AS (
    SELECT DISTINCT version, client_id, 'robot' AS kind FROM hits WHERE ts IS NOT NULL
    GROUP BY version, client_id, date_trunc('minute', ts) HAVING count(DISTINCT watch_id) > 20
),
traced AS (
    SELECT row_no, min(client_id) AS client_id
    FROM listed JOIN hits USING (version, watch_id) GROUP BY row_no
),
both_logs AS (
    SELECT version, client_id, row_no, bounced, visit_duration
    FROM facts LEFT JOIN traced USING (row_no)
    UNION ALL BY NAME SELECT version, client_id FROM hits
)
SELECT version, if(client_id IS NULL, 'unknown', coalesce(kind, 'human')) AS traffic,
    count(DISTINCT client_id) AS clients, count(*) - count(row_no) AS total_hits,
    count(row_no) AS total_visits, coalesce(avg(bounced::INT) * 100, 0) AS bounce_rate,
    coalesce(total_hits / nullif(total_visits, 0), 0) AS pages_per_visit,
    coalesce(sum(visit_duration) / nullif(total_visits, 0), 0) AS session_duration_sec
FROM both_logs LEFT JOIN robots USING (version, client_id) GROUP BY version, traffic
"""


def _materialize_bitmaps(hits: DataFrame) -> DataFrame:
    daily_users = DailyUsers(
        hits.sparkSession, scratch_folder(hits.sparkSession, "daily-users")
    )
    daily_users.add(hits)
    return daily_users.bitmaps()


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's daily, weekly, monthly and cumulative users exactly, from stored bitmaps."""
    return user_bitmaps.rolling_users(
        _materialize_bitmaps(load(spark, data_dir, "hits"))
    )


ROLLING_USERS_SQL = """
WITH seen AS (SELECT DISTINCT version, ts::DATE AS day, [client_id] AS who FROM hits)
SELECT d.version, d.day AS metric_date,
    count(DISTINCT who) FILTER (s.day = d.day) AS users_1d,
    count(DISTINCT who) FILTER (s.day > d.day - 7) AS users_7d,
    count(DISTINCT who) FILTER (s.day > d.day - 28) AS users_28d,
    count(DISTINCT who) AS users_to_date
FROM (SELECT DISTINCT version, day FROM seen) d
JOIN seen s ON s.version = d.version AND s.day <= d.day GROUP BY ALL
"""


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lost users for each week."""
    return user_bitmaps.weekly_user_flow(
        _materialize_bitmaps(load(spark, data_dir, "hits"))
    )


WEEKLY_USER_FLOW_SQL = """
WITH seen AS (
    SELECT *, lag(week) OVER (PARTITION BY version, client_id ORDER BY week) AS seen_before
    FROM (SELECT DISTINCT version, date_trunc('week', ts)::DATE AS week, client_id FROM hits)
    WHERE week IS NOT NULL
),
flows AS (
    SELECT version, week, count(*) AS active_users,
        count(*) FILTER (seen_before IS NULL) AS new_users,
        count(*) FILTER (seen_before = week - 7) AS retained_users,
        count(*) FILTER (seen_before < week - 7) AS returned_users
    FROM seen GROUP BY ALL
)
SELECT f.*, coalesce(b.active_users, 0) - f.retained_users AS lost_users
FROM flows f LEFT JOIN flows b ON b.version = f.version AND b.week = f.week - 7
"""
