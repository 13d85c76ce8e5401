"""Exact Jaccard self-join on word n-grams using prefix trees, with connected components.

1. Prune documents that provably have too many unique shingles to match, and collapse identical
   texts into one weighted equivalence class.
2. Sort each class's shingles in a global order, rarest first, so the first common shingle of two
   similar sets falls within a short prefix of both. Equal-sized sets that differ only in unique
   shingles, such as templated pages, are compared through a single representative (``leader``).
3. Assign each prefix shingle to one group and route each set to the groups of its prefix. A pair
   is counted exactly once, in the group of its first common shingle.
4. Split large groups into blocks. For each pair of blocks (a tile), build a trie from one and probe
   it with the other. Only link counts and a spanning forest are returned, never the pairs.
5. If link counts are not needed, first compare each block of a skewed group only with itself and
   adjacent blocks. The second pass skips comparisons within the large components already found.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.llm import arrays
from sitedelta.llm.batches import map_texts
from sitedelta.llm.components import component_roots
from sitedelta.llm.lookups import pack_rows, row_key, hash128
from sitedelta.llm.prefix_tree import PrefixTree, ProbeSets
from sitedelta.llm.shingles import (
    SHINGLE_BITS,
    compute_set_digests,
    find_unique_shingles,
    shingle_sets,
)
from sitedelta.operators.skew import join_lookup
from sitedelta.sources.scratch import materialize

# Minimum load of a set, in tokens. This bounds the number of sets per block.
_MIN_LOAD = 256
# Up to this many blocks, comparing against all blocks costs no more than against adjacent ones.
_FEW_BLOCKS = 3
_NO_CORE, _SETTLED = -2, -1


@dataclass(frozen=True)
class Similarity:
    """Shingle width in words, Jaccard similarity threshold in percent, and block size in tokens."""

    width: int = 5
    percent: int = 75
    block_tokens: int = 1 << 17

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive and the percentage between 1 and 100"
            )


def _min_overlap(config: Similarity) -> Column:
    return F.ceil(F.col("n_shingles") * config.percent / 100)


def _owner(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).try_cast("long"), F.xxhash64(doc_id)).alias("owner")


def _build_candidate_classes(
    docs: DataFrame, digests: DataFrame, config: Similarity
) -> DataFrame:
    """Return a ``set_id`` and a representative document for each distinct set that may match."""
    digests = digests.filter(F.col("n_shingles") > 0).withColumn(
        "owner", _owner("key.doc_id")
    )
    total_shingles = digests.agg(F.sum("n_shingles")).first()[0] or 0
    unique_shingles = find_unique_shingles(
        docs.select(_owner("doc_id"), "text"), config.width, total_shingles
    )
    owner_counts = (
        unique_shingles.unionByName(
            digests.select("owner", "n_shingles"), allowMissingColumns=True
        )
        .groupBy("owner")
        .agg(
            F.count_if(F.col("n_shingles").isNull()).alias("private"),
            F.count("n_shingles").alias("rows"),
            F.max("n_shingles").alias("n_shingles"),
        )
    )
    # Counts for an id shared by several rows cannot be used to prune any individual row.
    may_link = F.col("n_shingles") - F.col("private") >= _min_overlap(config)
    candidate_owners = owner_counts.filter(may_link | (F.col("rows") > 1)).select(
        "owner"
    )
    classes = (
        join_lookup(digests, candidate_owners, ["owner"], "semi")
        .groupBy("digest", "n_shingles")
        .agg(
            F.count("*").alias("weight"),
            F.min("key.doc_id").alias("first_id"),
            F.min("key").alias("key"),
        )
    )
    return materialize(classes.withColumn("set_id", F.monotonically_increasing_id()))


def _build_ordered_sets(
    docs: DataFrame, classes: DataFrame, config: Similarity
) -> DataFrame:
    """Return the ``tokens`` each class shares with others, rarest first, and its prefix length."""

    def build_shingles(texts: pa.Array) -> list[pa.Array]:
        return [shingle_sets(texts, config.width)]

    keyed_docs = docs.select(row_key().alias("key"), "text")
    texts = join_lookup(
        keyed_docs, classes.select("key", "set_id"), ["key"]
    ).dropDuplicates(["set_id"])
    schema = "shingles array<struct<shingle: long, check: int>>"
    join_keys = ["shingle", "check"]
    sets = materialize(map_texts(texts, lambda: build_shingles, schema, ["set_id"]))
    postings = sets.select("set_id", F.inline("shingles"))
    shared = postings.groupBy(*join_keys).count().filter(F.col("count") > 1)
    freq_bucket = F.shiftleft(F.ceil(2 * F.log2("count")), SHINGLE_BITS)
    tokens = shared.select(
        *join_keys, (freq_bucket + F.monotonically_increasing_id()).alias("token")
    )
    ordered_sets = (
        join_lookup(postings, tokens, join_keys)
        .select("set_id", "token")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .join(classes.select("set_id", "n_shingles", "weight"), "set_id")
        .withColumn("prefix", (F.size("tokens") - _min_overlap(config) + 1).cast("int"))
    )
    signature = hash128("n_shingles", "tokens")
    return materialize(
        ordered_sets.filter(F.col("prefix") > 0).withColumn("shape", signature)
    )


def _with_representatives(ordered_sets: DataFrame, config: Similarity) -> DataFrame:
    """Assign equivalent sets a representative (``leader``) and sum their weights.

    Equivalent sets have the same size and shared tokens, and so the same overlap with every other
    set. ``twin_links`` counts a set's links to the documents of its equivalent sets.
    """
    groups = ordered_sets.groupBy("shape").agg(
        F.min("set_id").alias("leader"),
        F.sum("weight").alias("pooled"),
        F.count("*").alias("n"),
    )
    joined = join_lookup(
        ordered_sets, groups.filter(F.col("n") > 1).drop("n"), ["shape"], "left"
    )
    total_weight = F.coalesce("pooled", "weight")
    overlap = F.size("tokens").cast("long")
    is_similar = 100 * overlap >= config.percent * (2 * F.col("n_shingles") - overlap)
    return joined.withColumns(
        {
            "leader": F.coalesce("leader", "set_id"),
            "twin_links": F.when(is_similar, total_weight - F.col("weight")).otherwise(
                0
            ),
            "weight": total_weight,
        }
    ).drop("shape", "pooled")


def _route_to_groups(leaders: DataFrame, config: Similarity) -> DataFrame:
    """Return each set's group keys (``anchor``) and the ``leading`` tokens that route it to each.

    A token's group key is the smallest ``set_id`` with that token in its prefix, so near-duplicates
    share a few groups instead of one per prefix token. A positional filter skips a token if the set
    has too few tokens from that position on to match even the smallest candidate set. This
    separates clusters that share only boilerplate.
    """
    prefixes = leaders.select(
        "set_id",
        F.greatest(F.size("tokens"), F.lit(_MIN_LOAD)).alias("load"),
        "n_shingles",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.posexplode(F.slice("tokens", 1, "prefix")).alias("skipped", "token"),
    )
    min_aggs = F.min("set_id").alias("anchor"), F.min("n_shingles").alias("shortest")
    anchors = prefixes.groupBy("token").agg(*min_aggs, F.count("*").alias("n"))
    n_remaining = F.col("n_tokens") - F.col("skipped")
    size_sum = F.col("n_shingles") + F.col("shortest")
    return materialize(
        join_lookup(prefixes, anchors.filter(F.col("n") > 1).drop("n"), ["token"])
        .filter((100 + config.percent) * n_remaining >= config.percent * size_sum)
        .repartition("set_id")
        .groupBy("anchor", "set_id", "load")
        .agg(F.collect_list("token").alias("leading"))
    )


def _num_blocks(load: Column, n_sets: Column, config: Similarity) -> Column:
    return F.least(F.ceil(load / config.block_tokens), n_sets)


def _block_range(start: Column, end: Column) -> Column:
    return F.when(start < end, F.array(start, end - 1))


def _assign_blocks(
    routes: DataFrame, config: Similarity, neighbours_only: bool
) -> DataFrame:
    """Add each route's ``block`` and the block ranges to compare it against (``meets``)."""
    block = F.col("block")
    n_blocks = F.col("blocks")
    is_skewed = F.col("crowded")
    required_blocks = _num_blocks(F.sum("load"), F.count("*"), config)
    large_groups = (
        routes.groupBy("anchor")
        .agg(required_blocks.alias("blocks"))
        .filter(n_blocks > 1)
    )
    radius = F.when(is_skewed, 1).otherwise(n_blocks)
    compare_range = _block_range(
        F.greatest(block - radius, F.lit(0)), F.least(block + radius + 1, n_blocks)
    )
    return (
        join_lookup(routes, large_groups, ["anchor"], "left")
        .withColumn("blocks", F.coalesce(n_blocks, F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("set_id"), n_blocks))
        .withColumn("crowded", (n_blocks > _FEW_BLOCKS) & F.lit(neighbours_only))
        .withColumn("meets", F.array(compare_range))
    )


def _find_cores(routes: DataFrame, leaders: DataFrame, config: Similarity) -> DataFrame:
    """Assign a ``core`` id to each component found so far that exceeds one block within a group.

    Components whose sets all share too few tokens with the other large components to link with
    them are treated as a single core.
    """
    large_components = routes.groupBy("anchor", "root").agg(F.sum("load").alias("load"))
    large_components = materialize(
        large_components.filter(F.col("load") > config.block_tokens).drop("load")
    )
    colocated_roots = large_components.withColumn(
        "n", F.count("*").over(Window.partitionBy("anchor"))
    )
    colocated_roots = colocated_roots.filter(F.col("n") > 1).select("root").distinct()
    if colocated_roots.isEmpty():
        return large_components.withColumn("core", F.col("root"))
    members = join_lookup(
        routes.select("set_id", "root").distinct(), colocated_roots, ["root"], "semi"
    )
    members = materialize(
        members.join(leaders.select("set_id", "n_shingles", "tokens"), "set_id")
    )
    (min_size,) = members.agg(F.min("n_shingles")).first()
    postings = members.withColumn("token", F.explode("tokens")).drop("tokens")
    token_flags = postings.groupBy("token").agg(
        (F.min("root") < F.max("root")).alias("in_several")
    )
    overlap_threshold = config.percent * (F.col("n_shingles") + min_size)
    merge_candidates = (
        join_lookup(postings, token_flags.filter("in_several"), ["token"], "semi")
        .groupBy("set_id", "root", "n_shingles")
        .count()
        .filter((100 + config.percent) * F.col("count") >= overlap_threshold)
    )
    core_ids = merge_candidates.select("root", F.col("root").alias("core")).distinct()
    return join_lookup(large_components, core_ids, ["root"], "left").fillna(
        _SETTLED, ["core"]
    )


def _reassign_blocks_by_core(
    skewed_routes: DataFrame, roots: DataFrame, leaders: DataFrame, config: Similarity
) -> DataFrame:
    """Reassign blocks so that every pair in a group is compared, except pairs in the same core.

    Comparisons within a core cannot merge any more components.
    """
    load, core, core_blocks, end, total = map(
        F.col, ("load", "core", "own", "end", "total")
    )
    routes = skewed_routes.select("anchor", "set_id", load, "leading").join(
        roots, "set_id", "left"
    )
    routes = materialize(routes.withColumn("root", F.coalesce("root", "set_id")))
    routes = join_lookup(
        routes, _find_cores(routes, leaders, config), ["anchor", "root"], "left"
    )
    routes = routes.fillna(_NO_CORE, ["core"])
    window = Window.partitionBy("anchor")
    layouts = (
        routes.groupBy("anchor", core)
        .agg(_num_blocks(F.sum(load), F.count("*"), config).alias("own"))
        .withColumns(
            {
                "end": F.sum(core_blocks).over(window.orderBy(core)),
                "total": F.sum(core_blocks).over(window),
            }
        )
        .filter((core == _NO_CORE) | (core_blocks < total))
    )
    lower_range = _block_range(
        F.lit(0), F.when(core == _NO_CORE, end).otherwise(end - core_blocks)
    )
    return join_lookup(routes, layouts, ["anchor", "core"]).withColumns(
        {
            "block": end - core_blocks + F.pmod(F.xxhash64("set_id"), core_blocks),
            "meets": F.array(lower_range, _block_range(end, total)),
        }
    )


def _tiles(leaders: DataFrame, placed: DataFrame) -> DataFrame:
    """Replicate each set once for every block pair it must be compared in."""
    other_blocks = F.transform(
        F.array_compact("meets"), lambda bounds: F.sequence(bounds[0], bounds[1])
    )
    return (
        placed.select("anchor", "set_id", "leading", "block", "meets")
        .join(leaders, "set_id")
        .withColumn("other", F.explode(F.flatten(other_blocks)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("prefix", "meets", "other")
    )


def join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the local root and linked document count of each matched set in a block pair."""
    ids, sizes, weights, blocks = (
        tile[name].to_numpy() for name in ("set_id", "n_shingles", "weight", "block")
    )
    build_rows, probe_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    if len(build_rows) and len(probe_rows):
        offsets, tokens = arrays.from_lists(tile["tokens"].combine_chunks())
        vocabulary, ranks = np.unique(tokens, return_inverse=True)
        sets = np.split(ranks, offsets[1:-1])
        is_leading = np.zeros(len(vocabulary), bool)
        is_leading[
            vocabulary.searchsorted(tile["leading"].combine_chunks().flatten())
        ] = True
        tree = PrefixTree([sets[row] for row in build_rows], sizes[build_rows])
        probes = ProbeSets(
            [sets[row] for row in probe_rows], sizes[probe_rows], is_leading
        )
        for build_index, probe_matches in tree.search(probes, percent):
            row, matches = build_rows[build_index], probe_rows[probe_matches]
            matches = matches[(matches < row) | (blocks[matches] != blocks[row])]
            link_counts[row] += weights[matches].sum()
            link_counts[matches] += weights[row]
            merged_roots = np.unique(np.append(roots[matches], roots[row]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"set_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _roots(forest: DataFrame) -> DataFrame:
    edges = forest.filter(F.col("set_id") != F.col("root")).select("set_id", "root")
    return component_roots(edges.toDF("node", "parent")).withColumnRenamed(
        "node", "set_id"
    )


def _link_similar_sets(
    sets: DataFrame, config: Similarity, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the representatives' tile join results and the ``root`` of each non-root set."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return join_tile(tile, config.percent)

    def find_links(placed: DataFrame) -> DataFrame:
        tiles = _tiles(leaders, placed).groupBy("anchor", "low", "high")
        return materialize(
            tiles.applyInArrow(process_tile, "set_id long, root long, links long")
        )

    leaders = sets.filter(F.col("leader") == F.col("set_id")).drop(
        "leader", "twin_links"
    )
    placed = _assign_blocks(
        _route_to_groups(leaders, config), config, neighbours_only=not count_links
    )
    forest = find_links(placed)
    skewed_routes = placed.filter("crowded")
    roots = _roots(forest)
    if skewed_routes.isEmpty():
        return forest, roots
    extra_links = find_links(
        _reassign_blocks_by_core(skewed_routes, roots, leaders, config)
    )
    if extra_links.isEmpty():
        return forest, roots
    return forest.union(extra_links), _roots(
        roots.unionByName(extra_links.drop("links"))
    )


def _assign_class_components(
    classes: DataFrame, sets: DataFrame, forest: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` of each class, keyed by ``digest``."""
    roots = roots.withColumnRenamed("set_id", "leader")
    link_counts = forest.groupBy(F.col("set_id").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    set_links = join_lookup(
        sets, link_counts.join(roots, "leader", "left"), ["leader"], "left"
    ).select(
        "set_id",
        F.coalesce("root", "leader").alias("root"),
        (F.col("twin_links") + F.coalesce("links", F.lit(0))).alias("links"),
    )
    class_roots = materialize(
        classes.join(set_links.filter(F.col("links") > 0), "set_id", "left").select(
            "digest",
            "first_id",
            F.coalesce("root", "set_id").alias("root"),
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    component_ids = class_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(class_roots, component_ids, ["root"]).select(
        "digest", "component_id", "n_links"
    )


def jaccard_components(
    docs: DataFrame, config: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every document.

    Documents are linked if their similarity is at or above the threshold. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. ``n_links`` counts the
    other rows linked to this one, including exact duplicates. Null or blank text has no shingles
    and no links. Rows with a null or duplicate id are compared like any other.

    Shingles are compared on 96 bits from two independent hashes. Exact duplicates and equal-sized
    sets that differ only in unique shingles take linear work. Counting links among n other
    near-duplicates is O(n^2), spread over bounded tasks. Disabling ``count_links`` omits
    ``n_links`` and finds the same components with linear work for such a cluster. Each text is
    held fully in memory, at about 100 bytes per word.
    """

    def compute_digests(texts: pa.Array) -> list:
        return compute_set_digests(texts, config.width)

    keyed_docs = docs.select(row_key().alias("key"), "text")
    hashed_docs = map_texts(
        keyed_docs, lambda: compute_digests, "n_shingles long, digest binary", ["key"]
    )
    digests = materialize(hashed_docs)
    classes = _build_candidate_classes(docs, digests, config)
    sets = _with_representatives(_build_ordered_sets(docs, classes, config), config)
    class_components = _assign_class_components(
        classes, sets, *_link_similar_sets(sets, config, count_links)
    )
    components = join_lookup(digests, class_components, ["digest"], "left").select(
        "key.doc_id",
        "n_shingles",
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep the documents with the smallest id in each component, preserving all columns.

    Rows that share such an id and the same text are deduplicated to the minimum row by column
    values; different texts under that id are all kept. Rows with a null id cannot be told apart
    and are always kept.
    """
    components = jaccard_components(docs, config, count_links=False)
    components = components.filter(F.col("doc_id").isNotNull())
    is_first = F.max(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = components.groupBy("doc_id").agg(is_first, F.count("*").alias("rows"))
    ids_to_dedupe = materialize(
        id_stats.filter(~F.col("is_first") | (F.col("rows") > 1))
    )
    rows = pack_rows(docs).withColumn("doc_id", F.col("key.doc_id"))
    deduplicated = join_lookup(
        rows, ids_to_dedupe.select("doc_id"), ["doc_id"], "anti"
    ).select("row")
    repeated_ids = ids_to_dedupe.filter("is_first").select("doc_id")
    if not repeated_ids.isEmpty():
        duplicates = join_lookup(rows, repeated_ids, ["doc_id"], "semi")
        deduplicated = deduplicated.union(
            duplicates.groupBy("key").agg(F.min("row")).drop("key")
        )
    return deduplicated.select("row.*")
