"""Graph metrics for pages, computed over the observed page transitions.

Each metric propagates values along the links until convergence. An iteration is one join and one
aggregation. After a sweep of several iterations, the values are checkpointed to truncate the
lineage and tested for convergence. There is no iteration limit: each loop ends when its result is
provably accurate enough.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.operators.loops import bypass_loops
from sitedelta.operators.navigation import page_steps
from sitedelta.operators.skew import HotKeys, salted_join, top_k
from sitedelta.sources.scratch import (
    IterationCheckpointer,
    broadcast_if_small,
    materialize,
)

STEPS_PER_SWEEP = 8
# Normal traffic converges quickly; after this many sweeps, bypass the loops and long paths of bots.
_SWEEPS_BEFORE_LOOP_BYPASS = 3
_BOUNDS = ("low", "high")


def _node_id(page: str) -> Column:
    """Hash the version and page to a 128-bit id, so that iterations avoid shuffling URLs."""
    return F.unhex(F.md5(F.concat_ws(":", F.length("version"), "version", page)))


def page_graph(hits: DataFrame) -> DataFrame:
    """Build and materialize the graph of all versions as a ``source`` to ``target`` edge list.

    A link between two pages holds their transition count in ``moves``. Each page also has a
    self-edge, flagged ``own`` and with 0 moves, that holds its name and totals and keeps the page
    present in every iteration.
    """
    page_key = ["version", "page"]
    steps = page_steps(hits).withColumn("stayed", F.col("next_page") == F.col("page"))
    counts = steps.groupingSets(
        [page_key, [*page_key, "next_page"]], *page_key, "next_page"
    ).agg(
        (F.grouping("next_page") == 1).alias("own"),
        F.count("*").alias("page_hits"),
        F.count("stayed").alias("moves_out"),
        F.count_if("stayed").alias("self_moves"),
    )
    is_self_edge = F.col("own")
    node_columns = [*page_key, "page_hits", "moves_out", "self_moves"]
    return materialize(
        counts.filter(is_self_edge | (F.col("next_page") != F.col("page"))).select(
            _node_id("page").alias("source"),
            F.when(is_self_edge, _node_id("page"))
            .otherwise(_node_id("next_page"))
            .alias("target"),
            F.when(is_self_edge, 0).otherwise(F.col("page_hits")).alias("moves"),
            "own",
            *[F.when(is_self_edge, F.col(name)).alias(name) for name in node_columns],
        )
    )


def _salt_links(links: DataFrame, hot: HotKeys) -> DataFrame:
    return hot.scatter(links) if hot else links


def _join_keys(hot: HotKeys) -> list[str]:
    return ["source", "lane"] if hot else ["source"]


def _sweep(
    links: DataFrame, hot: HotKeys, update: list[Column], values: DataFrame
) -> DataFrame:
    """Run one sweep, repeatedly applying the ``update`` aggregates to each node's inbound links."""
    node = F.col("target").alias("source")
    for _ in range(STEPS_PER_SWEEP):
        # A shuffle hash join avoids sorting the much larger links table in every iteration.
        build_side = (hot.copy(values) if hot else values).hint("shuffle_hash")
        values = links.join(build_side, _join_keys(hot)).groupBy(node).agg(*update)
    return values


@contextmanager
def _sweep_runner(
    links: DataFrame, hot: HotKeys, update: list[Column]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a sweep function over links that are partitioned once and cached.

    Lost partitions are recomputed from the materialized links.
    """
    partitioned_links = _salt_links(links, hot).repartition(*_join_keys(hot)).persist()
    try:
        partitioned_links.count()
        yield partial(_sweep, partitioned_links, hot, update)
    finally:
        partitioned_links.unpersist()


def page_importance(
    hits: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank per version, with every page within ``tolerance`` of its converged value.

    One random walk starts on every page and terminates instead of teleporting. Expected visit
    counts are proportional to the ranks, so normalization is only needed at the end. ``flow`` is
    the value a page sends along each outgoing transition. It increases monotonically, and its
    relative error is at most the last iteration's relative increase times the iteration count.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping must lie between 0 and 1")
    out_degree = F.greatest("moves_out", F.lit(1))
    flow = F.col("flow")
    links = page_graph(hits).withColumn(
        "gain", damping / (out_degree - damping * F.col("self_moves"))
    )
    pages = links.filter("own")
    hot = HotKeys.measure(links, ["source"])
    update = [
        (F.max("gain") * (1 + F.sum(F.col("moves") * flow))).alias("flow"),
        F.max(F.when(F.col("own"), flow)).alias("previous"),
    ]
    flows = pages.select("source", F.col("gain").alias("flow"))
    checkpointer = IterationCheckpointer()
    with _sweep_runner(
        links.select("source", "target", "moves", "own", "gain"), hot, update
    ) as run_sweep:
        for iterations in count(1 + STEPS_PER_SWEEP, STEPS_PER_SWEEP):
            flows = checkpointer.store(run_sweep(flows))
            if flows.filter(
                (flow - F.col("previous")) * iterations > flow * tolerance
            ).isEmpty():
                break
    visits = pages.join(flows, "source").select(
        "version", "page", (flow * out_degree).alias("visits")
    )
    totals = broadcast_if_small(
        visits.groupBy("version").agg(F.sum("visits").alias("total"))
    )
    importance = F.col("visits") / F.col("total")
    return visits.join(totals, "version").select(
        "version", "page", importance.alias("importance")
    )


def click_distance(hits: DataFrame, start_page: str) -> DataFrame:
    """Compute the shortest path length from ``start_page`` to each page; null if unreachable.

    Uses breadth-first search, pruning the outgoing links of visited pages after each sweep.
    Long searches, such as along a crawler's path, add shortcut links of increasing length.
    """
    graph = page_graph(hits)
    pages = graph.filter("own")
    hot = HotKeys.measure(graph, ["source"])
    links = graph.select(
        "source", "target", "moves", (~F.col("own")).cast("int").alias("clicks")
    )
    distance = F.col("distance")
    update = [
        F.min(distance + F.col("clicks")).alias("distance"),
        F.min(F.when(F.col("clicks") == 0, distance)).alias("previous"),
    ]
    frontier = pages.filter(F.col("page") == start_page).select(
        "source", F.lit(0).alias("distance")
    )
    sweep_results, shortcuts = [], None
    for iterations in count(STEPS_PER_SWEEP, STEPS_PER_SWEEP):
        sweep_results.append(
            materialize(_sweep(_salt_links(links, hot), hot, update, frontier))
        )
        # A visited page can be reached again and look new, but its self-edge has been pruned.
        improved = sweep_results[-1].filter(~distance.eqNullSafe(F.col("previous")))
        if improved.join(links.filter("clicks = 0"), "source", "semi").isEmpty():
            break
        frontier = sweep_results[-1].filter(distance >= iterations)
        if len(sweep_results) >= _SWEEPS_BEFORE_LOOP_BYPASS:
            shortcuts = _extend_routes(
                _top_inbound_links(links) if shortcuts is None else shortcuts
            )
            links = links.unionByName(shortcuts, allowMissingColumns=True)
        links = materialize(
            hot.join(links, sweep_results[-1].filter(distance < iterations), "anti")
        )
    reached = reduce(DataFrame.union, sweep_results)
    min_distances = reached.groupBy("source").agg(F.min(distance).alias("distance"))
    return pages.join(min_distances, "source", "left").select(
        "version", "page", distance.cast("int")
    )


def _top_inbound_links(links: DataFrame) -> DataFrame:
    """Return the most used inbound link for each page."""
    top_links = top_k(
        links.filter("clicks > 0"), ["target"], [F.desc("moves"), F.asc("source")], 1
    )
    return materialize(
        top_links.select("source", "target", F.col("clicks").cast("long"))
    )


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Extend one route per page backwards to eight times its length, using pointer doubling."""
    for _ in range(3):
        predecessors = routes.toDF("origin", "source", "earlier_clicks")
        clicks = F.col("earlier_clicks") + F.col("clicks")
        doubled = salted_join(routes, predecessors, ["source"]).filter(clicks < 2**31)
        routes = materialize(
            doubled.select("origin", "target", clicks).toDF(*routes.columns)
        )
    return routes


def reach_probability(
    hits: DataFrame, goal_page: str, tolerance: float = 0.001
) -> DataFrame:
    """Compute each page's probability of reaching ``goal_page`` under the observed transitions.

    ``low`` is the probability of having arrived within the iterations so far, and ``high`` adds
    the probability that the walk is still active. They bound the true value, and iteration stops
    when they are within ``tolerance``. Slow convergence means that walks are trapped in
    bot-generated loops, which are then bypassed.
    """
    graph = page_graph(hits)
    pages = graph.filter("own")
    is_goal = F.col("page") == goal_page
    exits = F.col("page_hits") - F.col("moves_out")
    chain = graph.select(
        F.col("target").alias("source"),
        F.col("source").alias("target"),
        F.when(F.col("own"), exits)
        .otherwise(F.col("moves"))
        .cast("double")
        .alias("weight"),
        is_goal.alias("goal"),
    )
    transition_weight = F.when(
        F.col("source") != F.col("target"), F.col("weight")
    ).otherwise(0)
    update = [
        F.when(F.bool_or("goal"), 1.0)
        .otherwise(F.sum(transition_weight * F.col(bound)) / F.sum("weight"))
        .alias(bound)
        for bound in _BOUNDS
    ]
    bounds = pages.select(
        "source", is_goal.cast("double").alias("low"), F.lit(1.0).alias("high")
    )
    gap = F.col("high") - F.col("low")
    max_gap = 1.0
    checkpointer = IterationCheckpointer()
    while True:
        with _sweep_runner(
            chain, HotKeys.measure(chain, ["source"]), update
        ) as run_sweep:
            for sweeps in count(1):
                bounds = checkpointer.store(run_sweep(bounds))
                previous_gap, max_gap = (
                    max_gap,
                    bounds.agg(F.max(gap)).first()[0] or 0.0,
                )
                if max_gap < tolerance or (
                    sweeps >= _SWEEPS_BEFORE_LOOP_BYPASS and max_gap > previous_gap / 2
                ):
                    break
        if max_gap < tolerance:
            probability = F.col("low").alias("reach_probability")
            return pages.join(bounds, "source").select(
                "version", "page", "page_hits", probability
            )
        chain = bypass_loops(chain, bounds.filter(gap >= tolerance).select("source"))
