"""Query plans for page snapshot comparisons, reports and the overall version verdict."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.jobs.advice import Advisor
from sitedelta.jobs.reports import page_conclusion_report, page_report
from sitedelta.operators import clusters, profile, snapshots, verdict
from sitedelta.operators.annotate import offline_provider
from sitedelta.operators.calls import CallLimits
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.shop import load
from sitedelta.sources.scratch import scratch_folder
from sitedelta.sources.tables import write_table

# What-if scenario for v2, as (section, metric, scale factor) tuples.
SCENARIO = (
    ("product", "bounce_rate", 1.8),
    ("product", "time_on_page_avg", 0.6),
    ("product", "clicks", 0.7),
    ("checkout", "funnel_step_3", 0.4),
    ("checkout", "conversions", 0.45),
    ("catalog", "pages_per_session", 1.5),
    ("catalog", "search_usage_pct", 1.4),
)
PAGE_TEMPLATE = (
    "Page {page}: sessions {sessions_a} -> {sessions_b}, "
    'conversions {conversions_a} -> {conversions_b}. Reply as {{"analysis": []}}'
)

_PAGE_METRICS_CTE = (
    "measures AS (SELECT DISTINCT * EXCLUDE (page_id) FROM page_snapshots)"
)
_PAGE_CHANGES_CTE = (
    f"{_PAGE_METRICS_CTE}, changes AS ({sql.comparison('measures', 'page')})"
)


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "page_snapshots")


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's metrics between versions and flag changes above 20%."""
    return snapshots.compare_pages(_load_snapshots(spark, data_dir))


PAGE_CHANGES_SQL = f"""
WITH {_PAGE_CHANGES_CTE}
SELECT page, metric, v1_value AS version_a, v2_value AS version_b,
    change_percent / 100 AS relative_change, significant
FROM changes
"""


def page_comparison_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per metric, the pages compared and those with a significant increase or decrease."""
    return snapshots.count_page_changes(_load_snapshots(spark, data_dir))


PAGE_COMPARISON_COUNTS_SQL = f"""
WITH {_PAGE_CHANGES_CTE},
metrics AS (SELECT column_name AS metric FROM (DESCRIBE page_snapshots))
SELECT metric, count(change_percent) AS compared_pages,
    count(*) FILTER (significant) AS significant_pages,
    count(*) FILTER (change_percent > 20) AS risen_pages,
    count(*) FILTER (change_percent < -20) AS fallen_pages
FROM metrics LEFT JOIN changes USING (metric)
WHERE metric NOT IN ('page_id', 'page', 'version') GROUP BY metric
"""


def unusual_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose relative change in a metric is a z-score outlier across all pages."""
    return snapshots.find_outlier_changes(_load_snapshots(spark, data_dir))


UNUSUAL_PAGE_CHANGES_SQL = f"""
WITH {_PAGE_CHANGES_CTE},
moved AS (
    SELECT page, metric, (v2_value - v1_value) / abs(v1_value) AS x FROM changes WHERE v1_value <> 0
)
SELECT page, metric, x AS relative_change,
    (x - avg(x) OVER measure) / stddev_samp(x) OVER measure AS z_score
FROM moved WINDOW measure AS (PARTITION BY metric)
QUALIFY min(x) OVER measure < max(x) OVER measure AND abs(z_score) > 2
"""


def section_funnel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each section's funnel conversion and form abandonment rates between versions."""
    return snapshots.section_rate_changes(_load_snapshots(spark, data_dir))


SECTION_FUNNEL_CHANGES_SQL = f"""
WITH {_PAGE_METRICS_CTE},
parts AS (
    SELECT page, version, 'step_1' AS metric, funnel_step_1 AS x, sessions AS y FROM measures
    UNION ALL SELECT page, version, 'step_2', funnel_step_2, funnel_step_1 FROM measures
    UNION ALL SELECT page, version, 'step_3', funnel_step_3, funnel_step_2 FROM measures
    UNION ALL SELECT page, version, 'form_abandonment', form_abandoned, form_started FROM measures
),
rates AS (
    SELECT split_part(page, '/', 1) AS section, metric, version,
        sum(x) FILTER (y IS NOT NULL) / nullif(sum(y) FILTER (x IS NOT NULL), 0) AS rate
    FROM parts WHERE version IN ('v1', 'v2') GROUP BY ALL
)
SELECT section, metric, max(rate) FILTER (version = 'v1') AS v1_value,
    max(rate) FILTER (version = 'v2') AS v2_value,
    {sql.change("v1_value", "v2_value")} AS change_percent
FROM rates GROUP BY section, metric
"""


def page_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the what-if scenario to the snapshots, write them and return the adjusted metrics."""
    is_v2 = F.col("version") == "v2"
    rules = [
        snapshots.ScaleRule(
            is_v2 & (snapshots.page_section() == section), metric, factor
        )
        for section, metric, factor in SCENARIO
    ]
    adjusted_df = snapshots.scale_where(_load_snapshots(spark, data_dir), rules)
    saved_df = write_table(
        adjusted_df, f"{scratch_folder(spark, 'what-if')}/page_snapshots"
    )
    return saved_df.select("version", "page", *[rule.column for rule in rules])


PAGE_WHAT_IF_SQL = """
SELECT version, page,
    if(section = 'product', bounce_rate * 1.8e0, bounce_rate) AS bounce_rate,
    if(section = 'product', time_on_page_avg * 0.6e0, time_on_page_avg) AS time_on_page_avg,
    if(section = 'product', trunc(clicks * 0.7e0)::BIGINT, clicks) AS clicks,
    if(section = 'checkout', trunc(funnel_step_3 * 0.4e0)::BIGINT, funnel_step_3) AS funnel_step_3,
    if(section = 'checkout', trunc(conversions * 0.45e0)::BIGINT, conversions) AS conversions,
    if(section = 'catalog', pages_per_session * 1.5e0, pages_per_session) AS pages_per_session,
    if(section = 'catalog', search_usage_pct * 1.4e0, search_usage_pct) AS search_usage_pct
FROM (SELECT *, if(version = 'v2', split_part(page, '/', 1), NULL) AS section FROM page_snapshots)
"""


def page_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt template with the metrics of each compared page."""
    return snapshots.page_prompts(_load_snapshots(spark, data_dir), PAGE_TEMPLATE)


PAGE_PROMPTS_SQL = """
WITH texts AS (
    SELECT DISTINCT page, version, coalesce(sessions::VARCHAR, 'null') AS sessions,
        coalesce(conversions::VARCHAR, 'null') AS conversions
    FROM page_snapshots
)
SELECT page, printf('Page %s: sessions %s -> %s, conversions %s -> %s. Reply as {"analysis": []}',
    page, a.sessions, b.sessions, a.conversions, b.conversions) AS prompt
FROM texts a JOIN texts b USING (page) WHERE a.version = 'v1' AND b.version = 'v2'
"""


def records_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every snapshot row as a JSON record for prompts and downstream tools."""
    return profile.records_json(
        _load_snapshots(spark, data_dir), keys=["version", "page"]
    )


def page_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each changed page, using an offline provider that fails on FAQ pages."""
    advisor = Advisor(
        partial(offline_provider, ("faq/",)), limits=CallLimits(backoff_sec=0.02)
    )
    return page_report(
        page_changes(spark, data_dir), scratch_folder(spark, "page-report"), advisor
    )


PAGE_REPORT_FIGURES_SQL = f"""
SELECT * EXCLUDE (significant), if(starts_with(page, 'faq/'), 'failed', 'ok') AS status
FROM ({PAGE_CHANGES_SQL}) WHERE significant
"""


def page_conclusion_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the significant page changes with z-scores and insights, plus the winning version."""
    output_dir = scratch_folder(spark, "page-conclusion")
    return page_conclusion_report(
        _load_snapshots(spark, data_dir), output_dir, Advisor()
    )


SCORED_PAGE_FINDINGS_SQL = f"""
WITH peers AS (
    SELECT *, if(version_a <> 0, relative_change, NULL) AS x FROM ({PAGE_CHANGES_SQL})
)
SELECT page, metric, version_a, version_b, relative_change,
    CASE WHEN min(x) OVER measure < max(x) OVER measure
        THEN (x - avg(x) OVER measure) / stddev_samp(x) OVER measure END AS z_score
FROM peers WINDOW measure AS (PARTITION BY metric) QUALIFY significant
"""


def version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages that improved or regressed on each UX metric."""
    return verdict.build_scorecard(_load_snapshots(spark, data_dir))


def winning_version_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version with the better UX according to the scorecard, with the rationale."""
    return verdict.pick_winner(version_scorecard(spark, data_dir))


def page_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages by visitor behaviour to reveal those that change cluster between versions."""
    return clusters.behaviour_clusters(_load_snapshots(spark, data_dir))
