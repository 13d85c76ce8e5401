"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from sitedelta.operators import visits as visit_lists
from sitedelta.plans import audience, goals, navigation, segments, urls
from sitedelta.plans.shop import CHECKOUT
from tests.checks import assert_rows
from tests.samples import SHOP, START, make_df, goal_hit, hit, visit, write_tables

A, B, C = (f"{SHOP}/{name}" for name in "abc")
MONDAY, DAY = date(2024, 3, 4), 86400
BOUNCE, DEEP = "[1]", "[1,2]"


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path_factory.mktemp("rows"), **tables)
    )


def landings(version, url, bounce_count, non_bounce_count, **overrides):
    watch_id_lists = [BOUNCE] * bounce_count + [DEEP] * non_bounce_count
    return [
        visit(1, version, start_url=url, watch_ids=ids, **overrides)
        for ids in watch_id_lists
    ]


def make_hit_sequence(*urls, client=1, version="v1", start=0, pause=10):
    return [
        hit(n, url, start + n * pause, client, version) for n, url in enumerate(urls)
    ]


def test_campaign_metrics(run):
    rows = landings("v1", f"{A}?utm_source=Mail&utm_source=x", 1, 2, visit_duration=8)
    rows += landings("v1", f"{B}?a=1&utm_source=mail#f", 0, 1, goal_ids='["7"]')
    rows += landings("v1", f"{A}#?utm_source=hidden", 1, 0, goal_ids='["x"]')
    expected = [
        ("v1", "mail", 4, 25.0, 25.0, 6.0),
        ("v1", "(none)", 1, 100.0, 0.0, 0.0),
    ]
    assert_rows(run(segments.campaign_metrics, visits=rows), expected)


def test_segment_change_of_exactly_20_percent_is_not_significant(run):
    rows = (
        landings("v1", A, 0, 5)
        + landings("v2", A, 3, 3)
        + landings("v1", A, 1, 0, counter_id=2)
    )
    expected = [
        (None, "unknown", "total_visits", 5.0, 6.0, 20.0, False),
        (None, "unknown", "bounce_rate", 0.0, 50.0, 100.0, True),
        (None, "unknown", "session_duration_sec", 0.0, 0.0, 0.0, False),
    ]
    assert_rows(run(segments.segment_changes, visits=rows), expected)


def test_landing_bounce_significance(run):
    rows = (
        landings("v1", f"{A}?x", 2, 6)
        + landings("v2", A, 6, 2)
        + landings("v1", B, 1, 0)
    )
    rows += landings("v1", None, 1, 0) + landings("v2", "unknown", 2, 0)
    expected = [(A, 8, 2, 8, 6, 2.0, True), ("unknown", 1, 1, 2, 2, None, False)]
    assert_rows(run(segments.landing_bounce_significance, visits=rows), expected)


def test_bounce_change_attribution(run):
    v1_visits = landings("v1", A, 1, 1) + landings("v1", B, 2, 0)
    result_df = run(
        segments.bounce_change_attribution, visits=v1_visits + landings("v2", A, 1, 3)
    )
    assert_rows(result_df, [(A, 2, 4, 18.75, -18.75), (B, 2, 0, -50.0, 0.0)])
    assert run(segments.bounce_change_attribution, visits=v1_visits).isEmpty()


def test_depth_distribution(run):
    rows = [
        *landings("v1", A, 2, 1, goal_ids="[7]"),
        visit(watch_ids="[]"),
        visit(watch_ids="[1"),
    ]
    expected = [
        ("v1", 0, 1, 0, 4, 100.0),
        ("v1", 1, 2, 2, 3, 75.0),
        ("v1", 2, 1, 1, 1, 25.0),
    ]
    assert_rows(run(segments.depth_distribution, visits=rows), expected)


def test_alerts_flag_only_week_over_week_changes_above_20_percent(run):
    visits_per_day = {0: 5, 7: 6, 14: 3, 20: 30, 28: 30}
    rows = [
        visit(visit_date=MONDAY + timedelta(d))
        for d, n in visits_per_day.items()
        for _ in range(n)
    ]
    expected = [("v1", date(2024, 3, 18), "total_visits", 6.0, 3.0, -50.0)]
    assert_rows(run(segments.daily_metric_alerts, visits=rows), expected)


def test_metric_change_intervals(run):
    rows = landings("v1", A, 1, 1) + landings(
        "v2", A, 0, 2, is_new_user=1, visit_duration=5
    )
    expected = [
        ("bounce_rate", 50.0, 0.0, -148.0, 48.0),
        ("new_user_rate", 0.0, 100.0, 100.0, 100.0),
        ("session_duration_sec", 0.0, 5.0, 5.0, 5.0),
    ]
    assert_rows(run(segments.metric_change_intervals, visits=rows), expected)
    assert run(segments.metric_change_intervals, visits=rows[1:]).isEmpty()


def test_goal_lists_pairs_and_conversions(run):
    visit_goals = [
        (1, '[10,"9",10]'),
        (1, "[9]"),
        (2, '["010"]'),
        (3, "[-1]"),
        (4, None),
    ]
    rows = [visit(visit_id, goal_ids=goal_ids) for visit_id, goal_ids in visit_goals]
    rows += [visit(n, "v2", goal_ids="[10]" if n < 3 else "[]") for n in range(5)]
    rows += [visit(1, "v3")]
    expected_goals = [("v1", 2, 1, "9,10"), ("v2", 1, 1, "10"), ("v3", 0, 0, "")]
    assert_rows(run(goals.goals_per_version, visits=rows), expected_goals)
    assert_rows(run(goals.goal_pairs, visits=rows), [("v1", 9, 10, 1, 1, 2, 2.0)])
    expected_changes = [
        (9, 1, 0, 25.0, 0.0, -100.0, True),
        (10, 2, 3, 50.0, 60.0, 20.0, False),
    ]
    assert_rows(run(goals.goal_conversion_changes, visits=rows), expected_changes)
    assert run(goals.goal_conversion_changes, visits=rows[:5]).isEmpty()


def test_retention_and_top_clients_by_hits(run):
    # START is a Sunday, so the next day falls in a new week.
    rows = [
        hit(1, A),
        hit(2, B, DAY),
        hit(3, A, 0, 2),
        hit(3, A, 0, 2),
        hit(4, A, 0, None),
    ]
    expected_retention = [("v1", MONDAY, 0, 2, 2, 100.0), ("v1", MONDAY, 1, 1, 2, 50.0)]
    assert_rows(run(audience.weekly_retention, hits=rows), expected_retention)
    expected_top_clients = [("v1", 1, 1, 2, 2, 2, 40.0), ("v1", 2, 2, 2, 1, 1, 40.0)]
    assert_rows(run(audience.heaviest_clients, hits=rows), expected_top_clients)


def test_funnel_counts_only_ordered_steps_within_a_day(run):
    product, cart, confirmation = CHECKOUT
    rows = make_hit_sequence(
        product, A, cart, confirmation, pause=0
    ) + make_hit_sequence(confirmation, cart, product, client=2)
    rows += make_hit_sequence(
        product, confirmation, cart, client=3
    ) + make_hit_sequence(product, cart, client=4, pause=DAY)
    expected = [("v1", 1, 4, None), ("v1", 2, 2, 50.0), ("v1", 3, 1, 50.0)]
    expected += [("v2", step, 0, None) for step in (1, 2, 3)]
    assert_rows(
        run(navigation.checkout_funnel, hits=rows + make_hit_sequence(A, version="v2")),
        expected,
    )


def test_gap_equal_to_session_timeout_counts_as_page_transition(run):
    rows = (
        make_hit_sequence(A, C, pause=1800)
        + make_hit_sequence(A, B, client=2)
        + make_hit_sequence(B, C, client=3, pause=1801)
    )
    rows += make_hit_sequence(A, C, A, C, client=4, start=14 * DAY)
    assert_rows(
        run(navigation.next_page_prediction, hits=rows), [("v1", A, B, C, None)]
    )


def test_paths_and_page_snapshots(run):
    search_url = f"{SHOP}/search"
    hits = make_hit_sequence(A, f"{A}?again", f"{search_url}?q", A, "goal://x")
    watch_id_lists = ["[0,1,2,3]", '["0",9,2,1]', "[2]", "[0]", "[4]"]
    rows = [
        visit(watch_ids=ids, goal_ids='["x"]' if "3" in ids else "[]")
        for ids in watch_id_lists
    ]
    expected_paths = [
        ("v1", 1, f"{A} > {search_url} > {A}", 3, 2),
        ("v1", 2, A, 1, 1),
        ("v1", 3, search_url, 1, 1),
    ]
    assert_rows(run(navigation.top_visit_paths, visits=rows, hits=hits), expected_paths)
    expected_snapshots = [
        ("v1", A, 3, 10.0, 1 / 3, 1.0, 7 / 3, 2 / 3, 1, 0),
        ("v1", search_url, 3, 10.0, 1.0, 1 / 3, 7 / 3, 1.0, 1, 2),
    ]
    assert_rows(
        run(navigation.page_snapshot_job, visits=rows, hits=hits), expected_snapshots
    )


def test_churn_and_section_traffic(run):
    rows = [
        hit(1, A, page_view_id=1),
        hit(2, f"{B}?x"),
        hit(3, f"{B}#y", 0, None),
        hit(4, A),
    ]
    expected_churn = [(B, "removed", 2, 1, 50.0), (C, "added", 1, 1, 50.0)]
    assert_rows(
        run(urls.page_churn, hits=rows + make_hit_sequence(A, C, "x", version="v2")),
        expected_churn,
    )
    expected_rollup = [
        ("section", "v1", "shop.example.com", "a", 2, 1, 1),
        ("section", "v1", "shop.example.com", "b", 2, 0, 2),
        ("host", "v1", "shop.example.com", None, 4, 1, 2),
        ("section", "v1", "unknown", "unknown", 1, 0, 1),
        ("host", "v1", "unknown", None, 1, 0, 1),
        ("version", "v1", None, None, 5, 1, 2),
    ]
    assert_rows(run(urls.section_traffic_rollup, hits=[*rows, hit(5)]), expected_rollup)


def test_steps_to_goal(run):
    hits = [
        hit(2, second=30),
        hit(2, second=10.5),
        hit(3, second=-1),
        hit(4, second=100),
    ]
    goal_hits = [
        goal_hit(2, 7),
        goal_hit(2, 7),
        goal_hit(3, 7),
        goal_hit(4, 7),
        goal_hit(5, 8),
    ]
    watch_id_lists = ['["x",null,2,4]', "[3]", "[1,1,1,4,5]", "[1,1,1,1,1,1,1,3]", "[2"]
    rows = [visit(watch_ids=ids, ts=START) for ids in watch_id_lists]
    goal_hits.append(goal_hit(1, None))
    result_df = run(goals.steps_to_goal, visits=rows, hits=hits, goal_hits=goal_hits)
    expected = [
        ("v1", 7, 4, 2, 3.0, 2.5, 55.25, 55.25),
        ("v1", 8, 1, 0, 4.0, 4.0, None, None),
    ]
    assert_rows(result_df, expected)


def test_renamed_page_matches_only_best_candidate_with_ties_broken_by_url(run):
    old_url, competing_url, new_url, tied_url, low_overlap_url = (
        f"{SHOP}/{name}" for name in "old rival n1 n2 thin".split()
    )
    rows = make_hit_sequence(A, old_url, B, old_url, C) + make_hit_sequence(
        A, competing_url, B, competing_url, client=2
    )
    for client, page in enumerate([tied_url, new_url]):
        rows += make_hit_sequence(
            A, page, B, page, C, A, page, client=client, version="v2"
        )
    rows += make_hit_sequence(A, low_overlap_url, B, client=5, version="v2")
    assert_rows(run(navigation.renamed_pages, hits=rows), [(old_url, new_url, 4, 0.8)])


def test_visits_with_goal_requires_non_empty_json_array(spark):
    goal_id_values = ["[7]", "[null]", "[]", "[ ]", "{}", "null", "", "[7", None]
    visits_df = make_df(
        spark, "visits", [visit(goal_ids=value) for value in goal_id_values]
    )
    assert_rows(
        visit_lists.visits_with_goal(visits_df).select("goal_ids"),
        [("[7]",), ("[null]",)],
    )
