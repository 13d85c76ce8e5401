"""The materialized clickstream, and the queries that read it without reshuffling it."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.clickstream import build_clickstream
from sitedelta.operators import clickstream
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.logs import LATEST_VISITS_SQL
from sitedelta.plans.shop import log_paths, table_path
from sitedelta.sources.scratch import scratch_folder


def _materialize_clickstream(
    spark: SparkSession, data_dir: str
) -> clickstream.Clickstream:
    input_paths = *log_paths(data_dir), table_path(data_dir, "goal_hits")
    return build_clickstream(spark, *input_paths, scratch_folder(spark, "clickstream"))


def clickstream_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated hits by client, enriched with their visit, step number and goals."""
    return _materialize_clickstream(spark, data_dir).rows


CLICKSTREAM_SQL = f"""
WITH originals AS (
    FROM hits QUALIFY row_number() OVER (
        PARTITION BY version, watch_id ORDER BY export_date, ts, url, client_id, page_view_id) = 1
),
listed AS (
    SELECT version, unnest(ids) AS watch_id, visit_id, generate_subscripts(ids, 1)::INT AS step_no,
        is_new_user, start_url
    FROM (SELECT *, {sql.ids("watch_ids")} AS ids FROM ({LATEST_VISITS_SQL}))
),
places AS (
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY version, watch_id ORDER BY visit_id, step_no) = 1
),
goals AS (
    SELECT version, watch_id, string_agg(goal_id::VARCHAR, ',' ORDER BY goal_id) AS goal_list
    FROM (SELECT DISTINCT version, watch_id, goal_id FROM goal_hits) GROUP BY ALL
)
SELECT version, watch_id, client_id, ts, url,
    CASE WHEN client_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY version, client_id ORDER BY ts, watch_id)
    END AS client_hit_no,
    visit_id, step_no, is_new_user, start_url, coalesce(goal_list, '') AS goal_list
FROM originals LEFT JOIN places USING (version, watch_id) LEFT JOIN goals USING (version, watch_id)
"""

_LAST_PAGES_CTE = f"""
clicks AS MATERIALIZED (
    SELECT *, if(regexp_matches(url, '^https?://'), {sql.page("url")}, NULL) AS page
    FROM ({CLICKSTREAM_SQL})
),
linked AS (
    SELECT c.*, c.visit_id = p.visit_id AS in_visit,
        if(epoch(c.ts - p.ts) <= 1800, p.page, NULL) AS last_page,
        if(last_page IS NULL, NULL, epoch(c.ts - p.ts)) AS gap
    FROM clicks c ASOF LEFT JOIN (FROM clicks WHERE page IS NOT NULL) p
        ON c.version = p.version AND c.client_id = p.client_id AND c.client_hit_no > p.client_hit_no
)"""


def clickstream_page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page transitions: in total, by new users, within a visit, and reaching a goal."""
    return clickstream.page_moves(_materialize_clickstream(spark, data_dir))


PAGE_MOVES_SQL = f"""
WITH {_LAST_PAGES_CTE}
SELECT version, last_page AS from_page, page AS to_page, count(*) AS moves,
    count(*) FILTER (is_new_user = 1) AS new_user_moves,
    count(*) FILTER (in_visit) AS in_visit_moves, count(*) FILTER (goal_list <> '') AS goal_moves,
    avg(gap) AS avg_seconds
FROM linked WHERE last_page IS NOT NULL AND page IS NOT NULL GROUP BY ALL
"""


def pages_before_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goal completions by version and preceding page, with the average seconds elapsed."""
    return clickstream.pages_before_goals(_materialize_clickstream(spark, data_dir))


PAGES_BEFORE_GOALS_SQL = f"""
WITH {_LAST_PAGES_CTE}
SELECT version, goal::DECIMAL(20, 0) AS goal_id, coalesce(last_page, 'unknown') AS page,
    count(*) AS reaches, avg(gap) AS avg_seconds
FROM (SELECT *, unnest(string_split(goal_list, ',')) AS goal FROM linked WHERE goal_list <> '')
GROUP BY 1, 2, 3
"""
