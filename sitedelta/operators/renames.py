"""Rename detection that matches removed pages to added pages by their navigation links.

With a common menu, every removed page shares links with every added one, so a shared link alone
is not selective enough to generate candidate pairs. Instead, the pages of each link are sorted
along a Z-order curve so that those with similar weights are adjacent. Each page first scores a few
of its neighbours in that order, which gives a lower bound on its best similarity. A branch-and-bound
search then descends from large blocks to single pages, pruning every block whose upper bound is
below that lower bound. A best match is never pruned.
"""

from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.operators.compare import select_versions
from sitedelta.operators.navigation import count_moves, page_steps
from sitedelta.operators.skew import (
    HotKeys,
    grid_salted_join,
    join_lookup,
    running_totals,
    top_k,
)
from sitedelta.operators.urls import page_churn
from sitedelta.settings import V1_V2, Site, Versions
from sitedelta.sources.scratch import IterationCheckpointer, materialize

MIN_SHARED_LINKS = 3
_STATUS_BY_SIDE = {"v1": "removed", "v2": "added"}
_PAIR_KEY = ["v1_page", "v2_page"]
_AXES = range(8)
_NUM_NEIGHBOURS = 8
_NUM_SEEDS = 3
_FAN_OUT = 8


def _changed_page_links(hits: DataFrame, site: Site, versions: Versions) -> DataFrame:
    """Count transitions between each removed or added ``page`` and stable pages, by direction."""
    churn = materialize(page_churn(hits, site, versions).select("page", "status"))
    transitions = materialize(count_moves(page_steps(select_versions(hits, versions))))
    outbound = transitions.select("from_page", "to_page", F.lit("out"), "moves")
    inbound = transitions.select("to_page", "from_page", F.lit("in"), "moves")
    all_links = outbound.union(inbound).toDF("page", "neighbour", "direction", "moves")
    changed_links = join_lookup(all_links, churn, ["page"])
    stable_links = join_lookup(
        changed_links,
        churn.select(F.col("page").alias("neighbour")),
        ["neighbour"],
        "anti",
    )
    link = F.concat_ws(" ", "direction", "neighbour").alias("link")
    return materialize(stable_links.select("status", "page", link, "moves"))


def _candidate_links(links: DataFrame, min_shared: int) -> DataFrame:
    """Return links present on both sides, with the page's ``total`` and the link's pair count.

    Pages that are identical in those links are deduplicated. Only the one with the lowest total,
    with ties broken by page, can be a best match.
    """
    num_removed, num_added = (
        F.count_if(F.col("status") == status) for status in _STATUS_BY_SIDE.values()
    )
    pair_counts = (
        links.groupBy("link")
        .agg((num_removed * num_added).alias("pairs"))
        .filter(F.col("pairs") > 0)
    )
    links = join_lookup(links, pair_counts, ["link"], "left")
    hashes = (
        F.when(F.isnotnull("pairs"), F.xxhash64(F.lit(seed), "link", "moves"))
        for seed in (1, 2)
    )
    fingerprint = F.struct(*map(F.bit_xor, hashes)).alias("profile")
    deduplicated_pages = (
        links.groupBy("status", "page")
        .agg(
            fingerprint, F.sum("moves").alias("total"), F.count("pairs").alias("links")
        )
        .filter(F.col("links") >= min_shared)
        .groupBy("status", "profile")
        .agg(F.min(F.struct("total", "page")).alias("first"))
    )
    return materialize(
        join_lookup(links.dropna(), deduplicated_pages.select("first.*"), ["page"])
    )


def _build_prefix_entries(links: DataFrame, min_shared: int) -> DataFrame:
    """Build a prefix filter entry for each link that can be the rarest one shared with a match.

    ``w0`` and so on are the cumulative weights of that link and all more frequent ones, summed on
    a few axes; the most frequent links each get their own axis. The pages of a link are Z-ordered
    by interleaving the bits of those weights. ``place`` counts the preceding pages on the same
    side, and ``across`` those on the other side.
    """
    frequency_order = [F.desc("pairs"), F.asc("link")]
    hubs = (
        links.select("link", "pairs")
        .distinct()
        .orderBy(*frequency_order)
        .take(len(_AXES))
    )
    hub_axes = (
        F.when(F.col("link") == hub.link, axis) for axis, hub in enumerate(hubs)
    )
    axis = F.coalesce(*hub_axes, F.pmod(F.hash("link"), len(_AXES)))
    weights = {f"w{n}": F.when(axis == n, F.col("moves")).otherwise(0) for n in _AXES}
    hot_pages, hot_links = (HotKeys.measure(links, [key]) for key in ("page", "link"))
    cumulative_weights = running_totals(
        links, hot_pages, frequency_order, n=F.lit(1), **weights
    )

    def interleave_bits(bit: Column) -> Column:
        return reduce(add, (F.getbit(f"w{n}", bit) * (1 << n) for n in _AXES))

    z_order = F.transform(F.sequence(F.lit(39), F.lit(0)), interleave_bits)
    entries = cumulative_weights.filter(F.col("n") >= min_shared).withColumn(
        "curve", z_order
    )
    is_removed = F.col("status") == "removed"
    increments = {"so_far": F.lit(1), "removed": is_removed.cast("int")}
    ranked = running_totals(entries, hot_links, ["curve", "page"], **increments)
    side_rank = F.when(is_removed, F.col("removed")).otherwise(
        F.col("so_far") - F.col("removed")
    )
    positions = (side_rank - 1).alias("place"), (F.col("so_far") - side_rank).alias(
        "across"
    )
    return materialize(
        ranked.select("link", "status", "page", "total", *weights, *positions)
    )


def _summarize_blocks(entries: DataFrame, length: int) -> DataFrame:
    """Compute min/max statistics per block of ``length`` entries, keyed by the opposite status."""
    probe_status = (
        F.when(F.col("status") == "removed", "added")
        .otherwise("removed")
        .alias("status")
    )
    rarer_weight = F.col("total") - reduce(add, (F.col(f"w{n}") for n in _AXES))
    return entries.groupBy(
        "link", probe_status, F.floor(F.col("place") / length).alias("stretch")
    ).agg(
        F.min("page").alias("partner"),
        F.min(rarer_weight).alias("rarer"),
        *(F.min(f"w{n}").alias(f"low{n}") for n in _AXES),
        *(F.max(f"w{n}").alias(f"high{n}") for n in _AXES),
    )


def _similarity_upper_bound() -> Column:
    """Bound a page's similarity to any page in a block, assuming they share no rarer link."""
    max_intersection = reduce(add, (F.least(f"w{n}", f"high{n}") for n in _AXES))
    min_excess = reduce(
        add, (F.greatest(F.col(f"low{n}") - F.col(f"w{n}"), F.lit(0)) for n in _AXES)
    )
    return max_intersection / (F.col("total") + F.col("rarer") + min_excess)


def _scored(met: DataFrame, links: DataFrame, min_shared: int) -> DataFrame:
    """Compute the exact similarity of each ``page`` and ``partner`` with enough shared links."""

    def select_side(side: str) -> DataFrame:
        prefixed_cols = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("page", "moves", "total")
        )
        return links.filter(F.col("status") == _STATUS_BY_SIDE[side]).select(
            "link", *prefixed_cols
        )

    side_pages = (
        F.when(F.col("status") == status, F.col("page"))
        for status in _STATUS_BY_SIDE.values()
    )
    pairs = met.select(*(page.otherwise(F.col("partner")) for page in side_pages)).toDF(
        *_PAIR_KEY
    )
    with_v1_links = grid_salted_join(
        materialize(pairs.distinct()), select_side("v1"), ["v1_page"]
    )
    intersection = F.sum(F.least("v1_moves", "v2_moves"))
    similarity = intersection / (F.max("v1_total") + F.max("v2_total") - intersection)
    return materialize(
        join_lookup(with_v1_links, select_side("v2"), ["v2_page", "link"])
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("shared_links"), similarity.alias("similarity"))
        .filter(F.col("shared_links") >= min_shared)
    )


def _similarity_lower_bounds(
    entries: DataFrame, links: DataFrame, min_shared: int
) -> DataFrame:
    """Compute a lower bound on each page's best similarity from its most promising neighbours."""
    nearby_positions = F.sequence(
        F.col("across") - _NUM_NEIGHBOURS, F.col("across") + _NUM_NEIGHBOURS - 1
    )
    probes = entries.withColumn("stretch", F.explode(nearby_positions))
    candidates = join_lookup(
        probes, _summarize_blocks(entries, 1), ["link", "status", "stretch"]
    )
    seeds = top_k(
        candidates,
        ["page"],
        [_similarity_upper_bound().desc(), F.asc("partner")],
        _NUM_SEEDS,
    )
    scores = _scored(seeds, links, min_shared).withColumn(
        "page", F.explode(F.array(*_PAIR_KEY))
    )
    return scores.groupBy("page").agg(F.max("similarity").alias("floor"))


def _find_candidate_pairs(entries: DataFrame, lower_bounds: DataFrame) -> DataFrame:
    """Pair each page with every ``partner`` whose similarity may reach the page's lower bound."""
    (max_position,) = entries.agg(F.coalesce(F.max("place"), F.lit(0))).first()
    num_levels = next(level for level in count(1) if _FAN_OUT**level > max_position)
    probes = join_lookup(
        entries.drop("place", "across"), lower_bounds, ["page"], "left"
    ).fillna(0.0)
    candidates = probes.withColumn("stretch", F.lit(0).cast("long"))
    checkpointer = IterationCheckpointer()
    for level in reversed(range(num_levels)):
        blocks = _summarize_blocks(entries, _FAN_OUT**level)
        blocks = blocks.withColumn("parent", F.floor(F.col("stretch") / _FAN_OUT))
        candidates = candidates.select(
            *probes.columns, F.col("stretch").alias("parent")
        )
        candidates = join_lookup(candidates, blocks, ["link", "status", "parent"])
        candidates = candidates.filter(_similarity_upper_bound() >= F.col("floor"))
        candidates = checkpointer.store(
            candidates.select(*probes.columns, "stretch", "partner")
        )
    return candidates


def find_mutual_best_matches(
    links: DataFrame, min_shared: int = MIN_SHARED_LINKS
) -> DataFrame:
    """Find the pairs for ``find_renamed_pages`` from rows of ``status, page, link, moves``."""
    links = _candidate_links(links, min_shared)
    entries = _build_prefix_entries(links, min_shared)
    candidates = _find_candidate_pairs(
        entries, _similarity_lower_bounds(entries, links, min_shared)
    )
    scored = _scored(candidates, links, min_shared)
    best_for_v1, best_for_v2 = (
        top_k(scored, [page_col], [F.desc("similarity"), F.asc(match_col)], 1)
        for page_col, match_col in (_PAIR_KEY, _PAIR_KEY[::-1])
    )
    return best_for_v1.join(best_for_v2, _PAIR_KEY, "semi").select(*scored.columns)


def find_renamed_pages(
    hits: DataFrame,
    site: Site,
    versions: Versions = V1_V2,
    min_shared: int = MIN_SHARED_LINKS,
) -> DataFrame:
    """Find pairs of a removed and an added page that are each other's best match.

    Similarity is the weighted Jaccard index of their links, and they must share at least
    ``min_shared`` links. Ties go to the page that sorts first.
    """
    return find_mutual_best_matches(
        _changed_page_links(hits, site, versions), min_shared
    )
