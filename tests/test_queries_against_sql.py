"""Check every built-in query that has a SQL equivalent against DuckDB's result."""

import pytest

from sitedelta.plans import (
    audience,
    clickstream,
    goals,
    logs,
    navigation,
    pages,
    releases,
    reports,
    segments,
    site,
    urls,
)
from tests.checks import assert_matches_sql

QUERY_SQL_PAIRS = [
    (site.site_metrics_job, site.SITE_METRICS_SQL),
    (site.site_metrics_with_goals, site.SITE_METRICS_WITH_GOALS_SQL),
    (site.key_metrics_table, site.KEY_METRICS_SQL),
    (site.site_metric_changes, site.SITE_METRIC_CHANGES_SQL),
    (urls.url_metrics_job, urls.URL_METRICS_SQL),
    (urls.url_metric_changes, urls.URL_METRIC_CHANGES_SQL),
    (urls.top_pages, urls.TOP_PAGES_SQL),
    (urls.page_churn, urls.PAGE_CHURN_SQL),
    (urls.section_traffic_rollup, urls.SECTION_TRAFFIC_ROLLUP_SQL),
    (urls.page_exit_rates, urls.PAGE_EXIT_RATES_SQL),
    (goals.goal_stats_by_version, goals.GOAL_STATS_SQL),
    (goals.goal_metrics_job, goals.COMMON_GOAL_STATS_SQL),
    (goals.goal_changes, goals.GOAL_CHANGES_SQL),
    (goals.goals_per_version, goals.GOALS_PER_VERSION_SQL),
    (goals.goal_catalog_audit, goals.GOAL_CATALOG_AUDIT_SQL),
    (goals.goal_conversion_changes, goals.GOAL_CONVERSION_CHANGES_SQL),
    (goals.goal_pairs, goals.GOAL_PAIRS_SQL),
    (goals.steps_to_goal, goals.STEPS_TO_GOAL_SQL),
    (pages.page_changes, pages.PAGE_CHANGES_SQL),
    (pages.page_comparison_counts, pages.PAGE_COMPARISON_COUNTS_SQL),
    (pages.unusual_page_changes, pages.UNUSUAL_PAGE_CHANGES_SQL),
    (pages.section_funnel_changes, pages.SECTION_FUNNEL_CHANGES_SQL),
    (pages.page_what_if, pages.PAGE_WHAT_IF_SQL),
    (pages.page_prompts, pages.PAGE_PROMPTS_SQL),
    (reports.logs_to_graded_findings, reports.GRADED_FINDINGS_SQL),
    (reports.reply_intake, reports.REPLY_STATUS_SQL),
    (reports.report_severity_table, reports.SEVERITY_TABLE_SQL),
    (reports.report_severity_summary, reports.SEVERITY_SUMMARY_SQL),
    (reports.report_metric_cards, reports.METRIC_CARDS_SQL),
    (reports.flatten_reports, reports.FLAT_FINDINGS_SQL),
    (reports.reported_change_audit, reports.MISREPORTED_CHANGES_SQL),
    (logs.visit_id_lists, logs.LIST_ELEMENTS_SQL),
    (logs.visit_list_quarantine, logs.LIST_PARSE_ERRORS_SQL),
    (logs.visit_hit_reconciliation, logs.UNMATCHED_HITS_SQL),
    (logs.visits_upsert, logs.LATEST_VISITS_SQL),
    (logs.daily_metrics_refresh, logs.DAILY_METRICS_SQL),
    (segments.campaign_metrics, segments.CAMPAIGN_METRICS_SQL),
    (segments.segment_changes, segments.SEGMENT_CHANGES_SQL),
    (segments.landing_bounce_significance, segments.BOUNCE_SIGNIFICANCE_SQL),
    (segments.bounce_change_attribution, segments.BOUNCE_ATTRIBUTION_SQL),
    (segments.depth_distribution, segments.DEPTH_DISTRIBUTION_SQL),
    (segments.daily_metric_alerts, segments.DAILY_ALERTS_SQL),
    (segments.metric_change_intervals, segments.CHANGE_INTERVALS_SQL),
    (audience.weekly_retention, audience.WEEKLY_RETENTION_SQL),
    (audience.heaviest_clients, audience.TOP_CLIENTS_BY_HITS_SQL),
    (audience.client_sessions, audience.CLIENT_SESSIONS_SQL),
    (audience.robot_filter_job, audience.TRAFFIC_BY_KIND_SQL),
    (navigation.page_snapshot_job, navigation.PAGE_SNAPSHOT_SQL),
    (navigation.renamed_pages, navigation.RENAMED_PAGES_SQL),
    (navigation.page_transitions, navigation.PAGE_TRANSITIONS_SQL),
    (navigation.time_on_page, navigation.TIME_ON_PAGE_SQL),
    (navigation.next_page_prediction, navigation.NEXT_PAGES_SQL),
    (navigation.top_visit_paths, navigation.TOP_PATHS_SQL),
    (navigation.checkout_funnel, navigation.CHECKOUT_FUNNEL_SQL),
    (releases.metrics_release_job, releases.RESTATED_FIGURES_SQL),
    (reports.reply_retry_job, reports.RETRY_OUTCOMES_SQL),
    (reports.repaired_reply_intake, reports.REPAIRED_REPLIES_SQL),
    (reports.reply_retry_estimate, reports.RETRY_ESTIMATE_SQL),
    (reports.throttled_reply_retry, reports.THROTTLED_OUTCOMES_SQL),
    (goals.goal_steps_by_page, goals.GOAL_STEPS_BY_PAGE_SQL),
    (audience.rolling_active_users, audience.ROLLING_USERS_SQL),
    (audience.weekly_user_flow, audience.WEEKLY_USER_FLOW_SQL),
    (clickstream.clickstream_table_job, clickstream.CLICKSTREAM_SQL),
    (clickstream.clickstream_page_moves, clickstream.PAGE_MOVES_SQL),
    (clickstream.pages_before_goals, clickstream.PAGES_BEFORE_GOALS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
