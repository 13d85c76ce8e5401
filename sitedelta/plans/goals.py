"""Query plans for goal statistics, version comparisons, catalog audits and reports."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.advice import Advisor
from sitedelta.jobs.comparisons import run_analysis_document, run_goal_comparison
from sitedelta.jobs.metrics import run_goal_metrics
from sitedelta.jobs.reports import goals_report, workbook_goals_report
from sitedelta.operators import catalog, compare, goal_paths, goals
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import load, load_logs, log_paths, table_path
from sitedelta.sources.scratch import scratch_folder
from sitedelta.sources.tables import write_table

GOAL_TEMPLATE = "The goal {goal_name} ({goal_description}) changed from version A to version B:\n{finding}"


def goal_stats_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occurrence count, mean steps and mean duration per goal and version."""
    return goals.goal_stats(load(spark, data_dir, "visits"))


GOAL_STATS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE}
SELECT version, goal_id, count(*) AS occurrences, avg(depth) AS avg_steps,
    avg(visit_duration) AS avg_duration_sec
FROM occurrences GROUP BY version, goal_id
"""


def goal_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean metrics per goal and version, and return the goals common to both versions."""
    return run_goal_metrics(
        spark, *log_paths(data_dir), scratch_folder(spark, "goal-metrics")
    )


COMMON_GOAL_STATS_SQL = f"""
SELECT goal_id, avg_steps, avg_duration_sec, version FROM ({GOAL_STATS_SQL})
WHERE version IN ('v1', 'v2')
QUALIFY count(goal_id) OVER (PARTITION BY goal_id) = 2
"""


def goal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the common goal stats, compare them between versions and flag significant changes."""
    output_dir = scratch_folder(spark, "goal-changes")
    stats_path = f"{output_dir}/goal_stats_common_v1_v2"
    write_table(goals.common_goal_stats(load(spark, data_dir, "visits")), stats_path)
    return run_goal_comparison(spark, stats_path, output_dir)


GOAL_CHANGES_SQL = f"""
WITH means AS ({sql.unpivot_metrics(f"({COMMON_GOAL_STATS_SQL})", "version, goal_id")})
SELECT goal_id, metric, a.value AS v1_value, b.value AS v2_value,
    CASE WHEN b.value IS NULL THEN NULL WHEN a.value = 0 THEN 100
        ELSE (b.value - a.value) / a.value * 100 END AS change_percent,
    coalesce(abs(change_percent) > 20, false) AS significant
FROM means a JOIN means b USING (goal_id, metric)
WHERE a.version = 'v1' AND b.version = 'v2'
"""


def goal_analysis_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the common goal stats and return a document of their schema, comparison and counts."""
    output_dir = scratch_folder(spark, "goal-analysis")
    stats_path = f"{output_dir}/goal_stats_common_v1_v2"
    write_table(goals.common_goal_stats(load(spark, data_dir, "visits")), stats_path)
    return run_analysis_document(spark, "goals", stats_path, output_dir)


def goal_comparison_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each common goal's comparison as nested JSON for prompts and downstream tools."""
    changes = compare.compare_goals(goal_stats_by_version(spark, data_dir))
    return compare.comparison_json(changes, ["goal_id"])


def goals_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of significantly changed goals, with names and advice for both metrics."""
    changes = compare.compare_goals(goal_stats_by_version(spark, data_dir))
    output_dir = scratch_folder(spark, "goal-report")
    return goals_report(
        changes, output_dir, Advisor(), table_path(data_dir, "goal_catalog")
    )


GOAL_REPORT_FIGURES_SQL = f"""
SELECT goal_id, goal_name, goal_description, metric,
    if(metric = 'avg_steps', 'steps', 'seconds') AS unit,
    v1_value AS version_a, v2_value AS version_b, change_percent AS relative_change
FROM ({GOAL_CHANGES_SQL})
LEFT JOIN (SELECT DISTINCT ON (goal_id) * FROM goal_catalog ORDER BY entry_id) USING (goal_id)
QUALIFY bool_or(significant) OVER (PARTITION BY goal_id)
"""


def workbook_goals_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the goal report directly from the visit log, using goal names from the workbooks."""
    visits, workbooks = (
        load(spark, data_dir, name) for name in ("visits", "goal_workbooks")
    )
    output_dir = scratch_folder(spark, "goal-report")
    return workbook_goals_report(
        visits, workbooks, output_dir, Advisor(template=GOAL_TEMPLATE)
    )


def steps_to_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hit count and elapsed seconds before each goal is first reached in a visit."""
    return goal_paths.steps_to_goal(
        *load_logs(spark, data_dir), load(spark, data_dir, "goal_hits")
    )


STEPS_TO_GOAL_SQL = f"""
WITH {sql.VISIT_FACTS_CTE}, {sql.VISIT_HITS_CTE},
times AS (SELECT version, watch_id, min(ts) AS hit_ts FROM hits GROUP BY ALL),
firsts AS (
    SELECT version, goal_id, place - 1 AS steps,
        if(hit_ts >= ts, epoch(hit_ts - ts), NULL) AS waited
    FROM listed JOIN goal_hits USING (version, watch_id) LEFT JOIN times USING (version, watch_id)
    WHERE goal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_no, goal_id ORDER BY place) = 1
)
SELECT version, goal_id, count(*) AS reached_visits, count(waited) AS timed_visits,
    avg(steps) AS avg_steps_before, median(steps) AS median_steps_before,
    avg(waited) AS avg_seconds_before, median(waited) AS median_seconds_before
FROM firsts GROUP BY version, goal_id
"""


def goals_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the goals reached in each version and count those common to both versions."""
    return goals.goals_per_version(load(spark, data_dir, "visits"))


GOALS_PER_VERSION_SQL = f"""
SELECT version, count(goal_id) AS goal_count,
    count(*) FILTER (goal_id IN (SELECT goal_id FROM ({COMMON_GOAL_STATS_SQL}))) AS common_count,
    coalesce(string_agg(goal_id::VARCHAR, ',' ORDER BY goal_id), '') AS goal_list
FROM (SELECT DISTINCT version FROM visits) LEFT JOIN ({GOAL_STATS_SQL}) USING (version)
GROUP BY version
"""


def goal_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reached goals missing from the catalog, and catalog goals that are never reached."""
    goal_catalog = load(spark, data_dir, "goal_catalog")
    return catalog.audit_catalog(load(spark, data_dir, "visits"), goal_catalog)


GOAL_CATALOG_AUDIT_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
reached AS (SELECT goal_id, count(*) AS n FROM occurrences GROUP BY goal_id),
listed AS (
    SELECT goal_id, first(goal_name ORDER BY entry_id) AS goal_name, count(*) AS n
    FROM goal_catalog GROUP BY goal_id
)
SELECT goal_id, goal_name, coalesce(reached.n, 0) AS occurrences,
    coalesce(listed.n, 0) AS catalog_entries,
    CASE WHEN listed.n IS NULL THEN 'undescribed' WHEN reached.n IS NULL THEN 'unreached'
        ELSE 'matched' END AS status
FROM reached FULL JOIN listed USING (goal_id) WHERE goal_id IS NOT NULL
"""


def goal_conversion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each goal's visit conversion rate between versions."""
    return goals.conversion_changes(load(spark, data_dir, "visits"))


GOAL_CONVERSION_CHANGES_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
counts AS (
    SELECT goal_id,
        count(DISTINCT visit_id) FILTER (version = 'v1') AS v1_reached,
        count(DISTINCT visit_id) FILTER (version = 'v2') AS v2_reached,
        (SELECT count(DISTINCT visit_id) FROM visits WHERE version = 'v1') AS n1,
        (SELECT count(DISTINCT visit_id) FROM visits WHERE version = 'v2') AS n2
    FROM occurrences WHERE goal_id IS NOT NULL AND version IN ('v1', 'v2') GROUP BY goal_id
)
SELECT goal_id, v1_reached, v2_reached,
    v1_reached / n1 * 100 AS v1_rate, v2_reached / n2 * 100 AS v2_rate,
    {sql.change("v1_rate", "v2_rate")} AS change_percent, abs(change_percent) > 20 AS significant
FROM counts WHERE n1 > 0 AND n2 > 0
"""


def goal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of goals reached in the same visit."""
    return goals.goal_pairs(load(spark, data_dir, "visits"))


GOAL_PAIRS_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
reached AS (
    SELECT *, count(*) OVER (PARTITION BY version, goal_id) AS n
    FROM (SELECT DISTINCT version, visit_id, goal_id FROM occurrences)
),
sizes AS (SELECT version, count(DISTINCT visit_id) AS size FROM visits GROUP BY version)
SELECT version, a.goal_id AS goal_a, b.goal_id AS goal_b, count(*) AS visits_both,
    a.n AS visits_a, b.n AS visits_b, count(*) * size / (a.n * b.n) AS lift
FROM reached a JOIN reached b USING (version, visit_id) JOIN sizes USING (version)
WHERE a.goal_id < b.goal_id
GROUP BY version, goal_a, goal_b, a.n, b.n, size
"""


def goal_steps_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each goal's mean step count by page."""
    return goal_paths.goal_steps_by_page(*load_logs(spark, data_dir))


GOAL_STEPS_BY_PAGE_SQL = f"""
WITH {sql.VISIT_FACTS_CTE},
taken AS (FROM occurrences WHERE goal_id IS NOT NULL AND depth IS NOT NULL),
goals AS (
    SELECT goal_id, count(*) FILTER (version = 'v1') AS n1, count(*) FILTER (version = 'v2') AS n2
    FROM taken GROUP BY goal_id HAVING n1 > 0 AND n2 > 0
),
pages AS (
    SELECT version, watch_id, {sql.page("min(url)")} AS page
    FROM hits WHERE regexp_matches(url, '^https?://') GROUP BY ALL
)
SELECT goal_id, coalesce(page, 'unknown') AS page,
    count(*) FILTER (version = 'v1') / n1 AS v1_steps,
    count(*) FILTER (version = 'v2') / n2 AS v2_steps, v2_steps - v1_steps AS step_change
FROM (SELECT version, goal_id, unnest(hit_list) AS watch_id FROM taken)
JOIN goals USING (goal_id) LEFT JOIN pages USING (version, watch_id)
WHERE version IN ('v1', 'v2') GROUP BY 1, 2, n1, n2
"""
