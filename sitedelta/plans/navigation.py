"""Query plans for page-to-page navigation analysis."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.metrics import run_page_snapshots
from sitedelta.operators import graph, navigation, renames
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import (
    CHECKOUT,
    HOME_PAGE,
    SEARCH_PAGE,
    SHOP,
    load,
    load_logs,
    log_paths,
)
from sitedelta.plans.urls import PAGE_CHURN_SQL
from sitedelta.sources.scratch import scratch_folder

PAGE_STEPS_CTE = f"""
taken AS (
    SELECT DISTINCT version, client_id, ts, watch_id, url, {sql.page("url")} AS page
    FROM hits WHERE client_id IS NOT NULL AND ts IS NOT NULL AND regexp_matches(url, '^https?://')
),
neighbours AS (
    SELECT *, epoch(lead(ts) OVER client - ts) AS gap, lead(page) OVER client AS following_page
    FROM taken WINDOW client AS (PARTITION BY version, client_id ORDER BY ts, watch_id, url)
),
steps AS MATERIALIZED (
    SELECT version, ts, page, if(gap <= 1800, following_page, NULL) AS next_page,
        if(gap <= 1800, gap, NULL) AS stay
    FROM neighbours
)"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions in each version."""
    return navigation.page_transitions(load(spark, data_dir, "hits"))


PAGE_TRANSITIONS_SQL = f"""
WITH {PAGE_STEPS_CTE}
SELECT version, page AS from_page, next_page AS to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY version, page) AS move_share
FROM steps WHERE next_page IS NOT NULL GROUP BY version, page, next_page
"""


def time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median dwell time per page and version."""
    return navigation.time_on_page(load(spark, data_dir, "hits"))


TIME_ON_PAGE_SQL = f"""
WITH {PAGE_STEPS_CTE}
SELECT version, page, count(*) AS page_hits, count(stay) AS stays, avg(stay) AS time_on_page_avg,
    median(stay) AS time_on_page_median
FROM steps GROUP BY version, page
"""


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely next pages from each page, for hints and prefetching."""
    return navigation.likely_next_pages(load(spark, data_dir, "hits"))


NEXT_PAGES_SQL = f"""
WITH {PAGE_STEPS_CTE},
training AS (FROM steps QUALIFY max(ts::DATE) OVER (PARTITION BY version) - ts::DATE >= 14),
moves AS (
    SELECT version, page, next_page, count(*) AS n
    FROM training WHERE next_page IS NOT NULL GROUP BY ALL
)
SELECT version, page AS from_page, best[1] AS next_1, best[2] AS next_2, best[3] AS next_3
FROM (
    SELECT version, page, list(next_page ORDER BY n DESC, next_page) AS best FROM moves GROUP BY ALL
)
"""


def top_visit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most common full visit paths in each version."""
    return navigation.top_paths(*load_logs(spark, data_dir))


_VISIT_PAGES_CTE = f"""
{sql.VISIT_FACTS_CTE}, {sql.VISIT_HITS_CTE},
urls AS (
    SELECT version, watch_id, {sql.page("min(url)")} AS page
    FROM hits WHERE regexp_matches(url, '^https?://') GROUP BY ALL
),
stops AS (
    FROM listed JOIN urls USING (version, watch_id)
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY row_no ORDER BY place)
)"""

TOP_PATHS_SQL = f"""
WITH {_VISIT_PAGES_CTE},
routes AS (
    SELECT version, string_agg(page, ' > ' ORDER BY place) AS path, count(*)::INT AS path_length
    FROM stops GROUP BY version, row_no
)
SELECT version,
    (row_number() OVER (PARTITION BY version ORDER BY count(*) DESC, path, path_length))::INT
        AS path_rank,
    path, path_length, count(*) AS total_visits
FROM routes GROUP BY version, path, path_length QUALIFY path_rank <= 100
"""


def page_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write each version's page snapshot from the logs for page-level comparison."""
    output_dir = scratch_folder(spark, "page-snapshots")
    return run_page_snapshots(spark, *log_paths(data_dir), output_dir, SEARCH_PAGE)


PAGE_SNAPSHOT_SQL = f"""
WITH {_VISIT_PAGES_CTE}, {PAGE_STEPS_CTE},
places AS (
    SELECT version, row_no, page, lag(page) OVER route AS earlier, lead(page) OVER route AS later,
        count(*) OVER (PARTITION BY row_no) AS length,
        bool_or(page = '{SEARCH_PAGE}') OVER (PARTITION BY row_no) AS searched
    FROM stops WINDOW route AS (PARTITION BY row_no ORDER BY place)
),
passes AS (
    SELECT version, row_no, page, length, searched, bool_or(earlier IS NULL) AS landed,
        bool_or(later IS NULL) AS exited, count(*) FILTER (earlier = later) AS turns
    FROM places GROUP BY ALL
)
SELECT version, page, count(*) AS sessions,
    (SELECT avg(stay) FROM steps WHERE version = p.version AND page = p.page) AS time_on_page_avg,
    avg(bounced::INT) FILTER (landed) AS bounce_rate, avg(exited::INT) AS exit_rate,
    avg(length) AS pages_per_session, avg(searched::INT) AS search_usage_pct,
    count(*) FILTER (len(goal_list) > 0) AS conversions, sum(turns)::BIGINT AS back_button_clicks
FROM passes p JOIN facts USING (version, row_no) GROUP BY p.version, p.page
"""


def renamed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renames by matching removed pages to added pages with similar transitions."""
    return renames.find_renamed_pages(load(spark, data_dir, "hits"), SHOP)


RENAMED_PAGES_SQL = f"""
WITH churn AS MATERIALIZED ({PAGE_CHURN_SQL}), moved AS MATERIALIZED ({PAGE_TRANSITIONS_SQL}),
ends AS (
    SELECT from_page AS page, to_page AS neighbour, 'out' AS direction, moves FROM moved
    UNION ALL SELECT to_page, from_page, 'in', moves FROM moved
),
links AS (
    SELECT *, sum(moves) OVER (PARTITION BY page) AS total
    FROM ends JOIN churn USING (page) WHERE neighbour NOT IN (SELECT page FROM churn)
),
scored AS (
    SELECT a.page AS v1_page, b.page AS v2_page, count(*) AS shared_links,
        sum(least(a.moves, b.moves)) / (a.total + b.total - sum(least(a.moves, b.moves)))
            AS similarity
    FROM links a JOIN links b USING (neighbour, direction)
    WHERE a.status = 'removed' AND b.status = 'added'
    GROUP BY a.page, b.page, a.total, b.total HAVING count(*) >= 3
)
FROM scored
QUALIFY row_number() OVER (PARTITION BY v1_page ORDER BY similarity DESC, v2_page) = 1
    AND row_number() OVER (PARTITION BY v2_page ORDER BY similarity DESC, v1_page) = 1
"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors reaching each funnel step: product, cart and completed checkout."""
    return navigation.funnel_progress(load(spark, data_dir, "hits"), CHECKOUT)


CHECKOUT_FUNNEL_SQL = f"""
WITH timed AS (
    SELECT version, client_id, ts::DATE AS day, (ts, watch_id) AS moment, url
    FROM hits WHERE client_id IS NOT NULL AND ts IS NOT NULL
),
one AS (FROM timed WHERE starts_with(url, '{CHECKOUT.first}')),
two AS (
    FROM timed t WHERE starts_with(url, '{CHECKOUT.second}') AND moment > (
        SELECT min(moment) FROM one
        WHERE version = t.version AND client_id = t.client_id AND day = t.day)
),
three AS (
    FROM timed t WHERE starts_with(url, '{CHECKOUT.third}') AND moment > (
        SELECT min(moment) FROM two
        WHERE version = t.version AND client_id = t.client_id AND day = t.day)
),
reached AS (
    SELECT version, client_id, day, 1 AS step FROM one
    UNION SELECT version, client_id, day, 2 FROM two
    UNION SELECT version, client_id, day, 3 FROM three
    UNION SELECT version, NULL, NULL, unnest([1, 2, 3]) FROM hits
)
SELECT *, journeys / nullif(lag(journeys) OVER (PARTITION BY version ORDER BY step), 0) * 100
    AS step_rate
FROM (SELECT version, step, count(client_id) AS journeys FROM reached GROUP BY ALL)
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by centrality in each version's navigation graph."""
    return graph.page_importance(load(spark, data_dir, "hits"))


def click_distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click distance from the home page over observed transitions."""
    return graph.click_distance(load(spark, data_dir, "hits"), HOME_PAGE)


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of completing checkout from each page."""
    return graph.reach_probability(load(spark, data_dir, "hits"), CHECKOUT.third)
