"""Test graph metrics against dense linear algebra and a reference breadth-first search."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitedelta.operators import graph, loops
from sitedelta.plans import navigation
from sitedelta.plans.shop import CHECKOUT, HOME_PAGE
from tests.checks import connect_duckdb
from tests.samples import SHOP, hit, write_tables


@pytest.fixture(scope="module")
def maze_dir(tmp_path_factory):
    """Write hits with a long crawl, bot cycles, an isolated page and a version with no home page."""
    chain = [f"{SHOP}/guide/{n}" for n in range(400)]
    walks = [
        [HOME_PAGE, *chain, CHECKOUT.third, chain[2]],
        [chain[4], *[f"{SHOP}/reload"] * 300, chain[5]],
        [chain[9], *[f"{SHOP}/ping", f"{SHOP}/pong"] * 3000],
        [chain[20], *[f"{SHOP}/{name}" for name in "abc"] * 3000, chain[390]],
        [f"{SHOP}/b"],
        [chain[30], chain[200], chain[199]],
        [f"{SHOP}/island"],
    ]
    rows = [
        hit(n, url, n, client)
        for client, walk in enumerate(walks)
        for n, url in enumerate(walk)
    ]
    rows += [hit(n, url, n, version="v2") for n, url in enumerate(chain[:3])]
    rows += [
        hit(1, None),
        hit(2, HOME_PAGE, None),
        hit(3, HOME_PAGE, client_id=None),
        *rows[:5],
    ]
    return write_tables(tmp_path_factory.mktemp("maze"), hits=rows)


@pytest.fixture(params=["shop", "maze", "empty"])
def graph_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def solve_each_version(data_dir, solver):
    """Run ``solver(pages, hits, moves)`` per version and key its values by (version, page)."""
    query = (
        f"WITH {navigation.PAGE_STEPS_CTE} SELECT version, page, next_page FROM steps"
    )
    steps = connect_duckdb(data_dir).execute(query).fetchall()
    values = {}
    for version in {step[0] for step in steps}:
        pages = sorted(
            {page for step_version, page, _ in steps if step_version == version}
        )
        index = {page: n for n, page in enumerate([*pages, None])}
        counts = np.zeros((len(pages), len(pages) + 1))
        for step_version, page, next_page in steps:
            if step_version == version:
                counts[index[page], index[next_page]] += 1
        solution = solver(np.array(pages), counts.sum(axis=1), counts[:, :-1])
        values |= {(version, page): value for page, value in zip(pages, solution)}
    return values


def collect_by_page(df):
    return {(row.version, row.page): row[-1] for row in df.collect()}


def shortest_distances(adjacency, is_source):
    distances = np.full(len(is_source), None)
    frontier = is_source
    level = 0
    while frontier.any():
        distances[frontier], level = level, level + 1
        frontier = (frontier @ adjacency > 0) & np.equal(distances, None)
    return distances


def test_page_importance_matches_exact_pagerank(spark, graph_dir):
    def solve_pagerank(pages, _, moves):
        size = len(pages)
        out_degree = moves.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            out_degree > 0, moves / np.maximum(out_degree, 1), 1 / size
        )
        return np.linalg.solve(
            np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
        )

    actual = collect_by_page(navigation.page_importance(spark, graph_dir))
    assert actual == pytest.approx(
        solve_each_version(graph_dir, solve_pagerank), rel=0.001
    )


def test_click_distance_converges_in_few_iterations_on_long_paths(spark, graph_dir):
    expected = solve_each_version(
        graph_dir, lambda pages, _, moves: shortest_distances(moves, pages == HOME_PAGE)
    )
    with mock.patch.object(graph, "_sweep", wraps=graph._sweep) as sweep_spy:
        assert (
            collect_by_page(navigation.click_distance_from_home(spark, graph_dir))
            == expected
        )
    assert sweep_spy.call_count <= 8


def absorption(pages, hits, moves):
    is_goal = pages == CHECKOUT.third
    transition_matrix = np.where(is_goal[:, None], 0, moves / hits[:, None])
    probs = np.linalg.solve(np.eye(len(pages)) - transition_matrix, is_goal)
    return np.where(
        np.equal(shortest_distances(moves.T, is_goal), None),
        0,
        np.where(is_goal, 1, probs),
    )


def test_reach_probability_matches_absorbing_markov_chain(spark, graph_dir):
    expected = solve_each_version(graph_dir, absorption)
    actual = collect_by_page(navigation.checkout_reach_probability(spark, graph_dir))
    assert actual == pytest.approx(expected, abs=0.001)
    assert all(actual[key] == 0 for key, value in expected.items() if value == 0)
    assert all(
        value == 1 for (_, page), value in actual.items() if page == CHECKOUT.third
    )


def make_cyclic_traffic(spark, version, num_bots, cycle_length, repeats):
    """Build hits for bots that each repeat their own cycle and check out, plus one exit per cycle."""
    num_steps = cycle_length * repeats + 2
    bot_id = F.floor(F.col("id") / num_steps)
    step = F.col("id") % num_steps
    is_exit = step == num_steps - 1
    page = F.format_string(
        f"{SHOP}/%d/%d", bot_id, F.when(is_exit, 0).otherwise(step % cycle_length)
    )
    return spark.range(num_bots * num_steps).select(
        F.lit(version).alias("version"),
        F.when(is_exit, -1 - bot_id).otherwise(bot_id).alias("client_id"),
        F.expr("TIMESTAMP_NTZ '2024-03-01 00:00:00'").alias("ts"),
        F.col("id").alias("watch_id"),
        F.when(step == num_steps - 2, CHECKOUT.third).otherwise(page).alias("url"),
    )


def test_long_cycles_and_many_short_cycles_converge_in_few_iterations(spark):
    hits = make_cyclic_traffic(spark, "ring", 1, 300, 300).union(
        make_cyclic_traffic(spark, "long", 1, 5000, 300)
    )
    hits = hits.union(make_cyclic_traffic(spark, "many", 1000, 2, 100))
    with (
        mock.patch.object(graph, "_sweep", wraps=graph._sweep) as sweep_spy,
        mock.patch.object(loops, "_choose", wraps=loops._choose) as contraction_spy,
    ):
        actual = collect_by_page(graph.reach_probability(hits, CHECKOUT.third))
    assert (
        sweep_spy.call_count <= 7
        and contraction_spy.call_count <= 30
        and len(actual) == 7303
    )
    for (version, page), prob in actual.items():
        # P(exit) = 1 / (repeats + 1) on a cycle's first page; P(checkout) = 1 / repeats on its last.
        later_page_prob = 0.5 + 0.5 / (100 if version == "many" else 300)
        expected = (
            1
            if page == CHECKOUT.third
            else 0.5 if page.endswith("/0") else later_page_prob
        )
        assert prob == pytest.approx(expected, abs=0.001)
