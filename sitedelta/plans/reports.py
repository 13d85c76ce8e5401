"""Query plans for validating model replies, flattening reports and classifying severity."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs import retries
from sitedelta.jobs.advice import Advisor
from sitedelta.jobs.findings import run_graded_findings
from sitedelta.jobs.intake import ingest_replies
from sitedelta.operators import findings
from sitedelta.operators.annotate import throttling_provider, unreliable_provider
from sitedelta.operators.calls import CallLimits
from sitedelta.plans import sql_parts as sql
from sitedelta.plans.goals import GOAL_CHANGES_SQL
from sitedelta.plans.shop import OFFLINE_LIMITS, load, log_paths
from sitedelta.plans.site import SITE_METRIC_CHANGES_SQL
from sitedelta.sources.scratch import scratch_folder

_REPORT_ITEMS_CTE = f"""
lists AS (
    SELECT *, json_extract({sql.json_of_type("body", "OBJECT")}, '$.analysis[*]') AS list
    FROM saved_reports
),
items AS (
    SELECT report_id, kind, saved_at, generate_subscripts(list, 1)::INT AS item_no,
        unnest(list) AS item
    FROM lists
)"""

_ITEM_FIELD_EXPRS = f"""
    {sql.json_value("item", "page", "VARCHAR")},
    {sql.json_value("item", "metric", "VARCHAR")},
    {sql.json_value("item", "unit", "VARCHAR")},
    {sql.json_value("item", "version_a", "DOUBLE")},
    {sql.json_value("item", "version_b", "DOUBLE")},
    {sql.json_value("item", "relative_change", "DOUBLE")},
    {sql.json_value("item", "insight", "VARCHAR")},
    {sql.json_value("item", "solution", "VARCHAR")}"""

GRADED_ITEMS_CTE = f"""
{_REPORT_ITEMS_CTE},
typed AS (SELECT * EXCLUDE (item), {_ITEM_FIELD_EXPRS} FROM items WHERE json_type(item) = 'OBJECT'),
graded AS (SELECT *, {sql.SEVERITY_EXPRS} FROM typed WHERE kind = 'metrics')"""


def logs_to_graded_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw logs to significant site and goal changes with severity."""
    return run_graded_findings(
        spark, *log_paths(data_dir), scratch_folder(spark, "findings")
    )


GRADED_FINDINGS_SQL = f"""
WITH changes AS (
    SELECT 'site' AS scope, 'site' AS subject, * FROM ({SITE_METRIC_CHANGES_SQL})
    UNION ALL SELECT 'goal', goal_id::VARCHAR, * EXCLUDE (goal_id) FROM ({GOAL_CHANGES_SQL})
),
findings AS (SELECT *, v1_value AS version_a, v2_value AS version_b FROM changes WHERE significant)
SELECT scope, subject, metric, version_a, version_b, magnitude, status, direction
FROM (SELECT *, {sql.SEVERITY_EXPRS} FROM findings)
"""


def reply_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw model replies, write the valid ones as reports and quarantine the rest."""
    return ingest_replies(
        load(spark, data_dir, "model_replies"), scratch_folder(spark, "replies")
    )


REPLY_STATUS_SQL = f"""
SELECT reply_id, kind,
    CASE WHEN reply IS NULL THEN 'missing' WHEN body IS NULL THEN 'invalid' ELSE 'ok' END AS status,
    len(json_extract(body, '$.analysis[*]')) AS item_count
FROM (SELECT *, {sql.json_of_type("reply", "OBJECT")} AS body FROM model_replies)
"""


_UNRELIABLE_ADVISOR = Advisor(
    unreliable_provider, retries.INSTRUCTIONS, retries.TEMPLATE, OFFLINE_LIMITS
)


def reply_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry every missing or invalid reply against an unreliable asynchronous provider."""
    replies = load(spark, data_dir, "model_replies")
    return retries.retry_replies(
        replies, scratch_folder(spark, "retries"), _UNRELIABLE_ADVISOR
    )


RETRY_OUTCOMES_SQL = f"""
SELECT reply_id, kind, coalesce(['timeout', 'error', 'invalid'][n + 1], 'ok') AS status,
    CASE WHEN n <= 5 THEN 3 WHEN n <= 9 THEN 2 ELSE 1 END AS attempts,
    CASE WHEN n > 2 THEN '{{"analysis":[],"id":' || reply_id || '}}' END AS new_reply
FROM (SELECT *, (reply_id % 20 + 20) % 20 AS n FROM ({REPLY_STATUS_SQL}) WHERE status <> 'ok')
"""


def repaired_reply_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry missing or invalid replies, then write all valid replies as reports."""
    replies = load(spark, data_dir, "model_replies")
    return retries.repair_replies(
        replies, scratch_folder(spark, "repairs"), _UNRELIABLE_ADVISOR
    )


REPAIRED_REPLIES_SQL = f"""
SELECT reply_id, first.kind, if(again.status = 'ok', 'ok', first.status) AS status,
    coalesce(len(json_extract(new_reply, '$.analysis[*]')), item_count) AS item_count,
    coalesce(attempts, 0) AS attempts
FROM ({REPLY_STATUS_SQL}) first LEFT JOIN ({RETRY_OUTCOMES_SQL}) again USING (reply_id)
"""


_THROTTLED_LIMITS = CallLimits(
    backoff_sec=0.01, bytes_per_second=10_000_000, free_refusals=20
)
_THROTTLED_ADVISOR = Advisor(
    throttling_provider, retries.INSTRUCTIONS, retries.TEMPLATE, _THROTTLED_LIMITS
)

_RETRY_PROMPTS_CTE = f"""
prompts AS (
    SELECT reply_id, kind, format(
        '{retries.TEMPLATE.format(reply_id="{0}", kind="{1}", reply="{2}")}',
        reply_id, kind, coalesce(reply, '')) AS prompt
    FROM model_replies
    WHERE reply_id IN (SELECT reply_id FROM ({REPLY_STATUS_SQL}) WHERE status <> 'ok')
)"""


def reply_retry_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the calls, bytes and seconds needed to retry the missing or invalid replies."""
    replies = load(spark, data_dir, "model_replies")
    return retries.estimate_retries(
        replies, scratch_folder(spark, "retries"), _THROTTLED_ADVISOR
    )


RETRY_ESTIMATE_SQL = f"""
WITH {_RETRY_PROMPTS_CTE}
SELECT kind, count(*) AS prompts, sum(size)::BIGINT AS bytes, max(size) AS longest_bytes,
    count(*) * {_THROTTLED_LIMITS.attempts + _THROTTLED_LIMITS.free_refusals} AS most_calls,
    sum(size) / {_THROTTLED_LIMITS.bytes_per_second} AS least_sec
FROM (SELECT kind, strlen(prompt || '{retries.INSTRUCTIONS}') AS size FROM prompts) GROUP BY kind
"""


def throttled_reply_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry all failed replies in one run against a provider with an undisclosed rate limit."""
    replies = load(spark, data_dir, "model_replies")
    results = retries.retry_replies(
        replies, scratch_folder(spark, "retries"), _THROTTLED_ADVISOR
    )
    return results.drop("attempts")


THROTTLED_OUTCOMES_SQL = f"""
WITH {_RETRY_PROMPTS_CTE}
SELECT reply_id, kind, if(length(prompt) > 2000, 'error', 'ok') AS status,
    CASE WHEN status = 'ok' THEN '{{"analysis":[],"id":' || reply_id || '}}' END AS new_reply
FROM prompts
"""


def report_severity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each finding in the saved site reports as minor, serious or critical."""
    return findings.severity_table(load(spark, data_dir, "saved_reports"))


SEVERITY_TABLE_SQL = f"""
WITH {GRADED_ITEMS_CTE}
SELECT report_id, item_no, metric, version_a, version_b, magnitude, direction, status FROM graded
"""


def report_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the metrics, significant changes and critical issues in each saved site report."""
    return findings.severity_summary(load(spark, data_dir, "saved_reports"))


SEVERITY_SUMMARY_SQL = f"""
WITH {GRADED_ITEMS_CTE}
SELECT report_id, coalesce(len(list), 0) AS total_metrics,
    count(*) FILTER (status = 'serious') AS significant_changes,
    count(*) FILTER (status = 'critical') AS critical_issues
FROM lists LEFT JOIN graded USING (report_id) WHERE lists.kind = 'metrics' GROUP BY ALL
"""


def report_metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the label, values and change of each site finding for display."""
    return findings.metric_cards(load(spark, data_dir, "saved_reports"))


METRIC_CARDS_SQL = rf"""
WITH {GRADED_ITEMS_CTE}
SELECT report_id, item_no,
    array_to_string(list_transform(
        regexp_extract_all(replace(metric, '_', ' '), '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS label,
    printf('%.2f', version_a) || coalesce(' ' || unit, '') AS text_a,
    printf('%.2f', version_b) || coalesce(' ' || unit, '') AS text_b,
    direction || printf('%.1f', magnitude) || '%' AS change_text
FROM graded WHERE metric IS NOT NULL AND direction IS NOT NULL
"""


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved site, goal and page reports into a single table of findings."""
    return findings.flatten_reports(load(spark, data_dir, "saved_reports"))


FLAT_FINDINGS_SQL = f"""
WITH {_REPORT_ITEMS_CTE},
goals AS (
    SELECT report_id, kind, item_no, json_extract(item, '$.metrics[*]') AS list,
        CASE WHEN json_type(item, '$.goal_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(item, '$.goal_id') END AS goal_id,
        {sql.json_value("item", "goal_name", "VARCHAR")}
    FROM items WHERE kind = 'goals'
),
findings AS (
    SELECT report_id, kind, item_no, generate_subscripts(list, 1)::INT AS inner_no, goal_id,
        goal_name, unnest(list) AS item
    FROM goals
    UNION ALL SELECT report_id, kind, item_no, 0, NULL, NULL, item FROM items WHERE kind <> 'goals'
)
SELECT * EXCLUDE (item), {_ITEM_FIELD_EXPRS} FROM findings WHERE json_type(item) = 'OBJECT'
"""


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved findings whose model-reported change differs from the recomputed change."""
    return findings.misreported_changes(load(spark, data_dir, "saved_reports"))


MISREPORTED_CHANGES_SQL = f"""
WITH {GRADED_ITEMS_CTE}
SELECT report_id, item_no, kind, metric,
    relative_change * if(kind = 'pages', 100, 1) AS stated_percent,
    {sql.change("version_a", "version_b")} AS true_percent
FROM typed WHERE kind IN ('metrics', 'pages') AND abs(stated_percent - true_percent) > 0.1e0
"""
