"""Build a trie of conversation prefixes and measure the bytes saved by prefix sharing.

A conversation is a sequence of slots: the root, its turns and an end marker. Slots are grouped into
fixed-length blocks, each keyed by a prefix hash (``name``) of that block and all preceding blocks.
Grouping by this hash merges conversations block by block, at all depths at once. Blocks are only
regrouped slot by slot where different blocks follow the same prefix (``stem``).

The trie is never traversed. In ascending id order, each conversation diverges from those with
smaller ids at a single fork. It saves the bytes before that fork and adds one leaf, unless it only
extends a branch. Subtree totals are therefore sums over the conversations at the subtree's root.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.llm.lookups import hash128
from sitedelta.operators.skew import HotKeys, join_lookup, running_totals
from sitedelta.sources.scratch import materialize

BLOCK_TURNS = 4

_ROOT, _TURN, _END = range(3)
_SUM_COLUMNS = ("n_convs", "n_children", "added_leaves", "shared_bytes")


@dataclass(frozen=True)
class PrefixTrie:
    """Trie ``nodes``, with ``endings`` mapping each ``member`` conversation to its terminal node.

    A node is keyed by its smallest member ``conv_id`` and its ``depth``, which also identify the
    turn containing its text. Each node has ``parent_conv_id``, ``n_convs`` and ``n_children``, plus
    the subtree totals ``n_leaves`` and ``saved_bytes``: the UTF-8 bytes that need not be stored or
    encoded again for each additional member. ``digests`` holds the ``turn_digest`` of every
    conversation at each depth, which ``trie_texts`` uses to look up a node's text.
    """

    nodes: DataFrame
    endings: DataFrame
    digests: DataFrame


def turn_digest() -> Column:
    """Return the MD5 digest of a turn's role and text, treating nulls as empty strings."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest")


def _build_slots(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each slot's ``depth``, ``digest`` and number of preceding text bytes (``before``)."""
    turn_slots_df = materialize(
        turns.dropna(subset=["conv_id"]).select(
            "conv_id",
            F.lit(_TURN).alias("kind"),
            "turn",
            turn_digest(),
            F.octet_length(F.coalesce("text", F.lit(""))).alias("bytes"),
            # Duplicates are interchangeable; a row id lets many of them be split across partitions.
            F.monotonically_increasing_id().alias("row"),
        )
    )
    ids_df = turn_slots_df.select("conv_id")
    if conversations is not None:
        ids_df = ids_df.union(conversations.select("conv_id").dropna())
    markers_df = ids_df.distinct().withColumn("kind", F.explode(F.lit([_ROOT, _END])))
    slots = turn_slots_df.unionByName(
        markers_df.withColumn("bytes", F.lit(0)), allowMissingColumns=True
    )
    hot_keys = HotKeys.measure(turn_slots_df, ["conv_id"])
    order_by = ["kind", "turn", "digest", "row"]
    return running_totals(
        slots, hot_keys, order_by, number=F.lit(1), so_far=F.col("bytes")
    ).select(
        "conv_id",
        (F.col("number") - 1).alias("depth"),
        "digest",
        (F.col("so_far") - F.col("bytes")).alias("before"),
        (F.col("kind") == _END).alias("is_end"),
    )


def _build_blocks(slots: DataFrame, block_turns: int) -> DataFrame:
    """Group ``slots`` into blocks with a prefix hash (``name``) and the previous one (``stem``).

    The prefix hash is based on a running sum of 128-bit block hashes, which include slot depths.
    Unlike a hash chain, a sum can be computed in parallel over parts of a very large conversation.
    """
    slot = F.struct("depth", "digest", "before", "is_end")
    blocks_df = materialize(
        slots.groupBy(
            "conv_id", (F.col("depth") - F.col("depth") % block_turns).alias("start")
        )
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
        .withColumn("own", hash128("slots"))
    )
    hash_halves = {half: F.col("own")[half].cast("decimal(28,0)") for half in "ab"}
    running_totals_df = running_totals(
        blocks_df, HotKeys.measure(blocks_df, ["conv_id"]), ["start"], **hash_halves
    )
    previous_sums = (
        (F.col(half) - value).alias(half) for half, value in hash_halves.items()
    )
    sums_df = running_totals_df.withColumns(
        {"name": F.struct(*hash_halves), "stem": F.struct(*previous_sums)}
    )
    prefix_hashes = (hash128(column).alias(column) for column in ("name", "stem"))
    return materialize(sums_df.select("conv_id", "start", "slots", *prefix_hashes))


def _deduplicate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Deduplicate by prefix hash, keeping the smallest ``conv_id``; flag blocks with siblings."""
    deduplicated_df = materialize(
        blocks_df.groupBy("name", "stem", "slots").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
        )
    )
    sibling_counts_df = (
        deduplicated_df.groupBy("stem").count().filter(F.col("count") > 1)
    )
    joined_df = join_lookup(deduplicated_df, sibling_counts_df, ["stem"], "left")
    return joined_df.withColumn("diverges", F.isnotnull("count")).drop("count")


def _explode_slots(blocks_df: DataFrame) -> DataFrame:
    """Return one row per ``slot``, with the hash of its preceding prefix as ``parent``."""
    exploded_df = blocks_df.select("*", F.posexplode("slots").alias("place", "slot"))
    exploded_df = exploded_df.withColumn("earlier", F.slice("slots", 1, "place"))
    return exploded_df.withColumn("parent", hash128("stem", "earlier")).drop(
        "slots", "earlier"
    )


def _paths(distinct: DataFrame) -> DataFrame:
    """Return each distinct conversation with its ``copies``, last block's ``name`` and fork."""
    conv_id, slot = F.col("conv_id"), F.col("slot")
    exploded_df = _explode_slots(distinct.filter("diverges"))
    branches_df = materialize(
        exploded_df.groupBy("parent", slot).agg(F.min(conv_id).alias("conv_id"))
    )
    parents_df = branches_df.groupBy("parent").agg(
        F.min(conv_id).alias("parent_conv_id"),
        F.min(F.when(~slot["is_end"], conv_id)).alias("first_to_go_on"),
        F.count("*").alias("branches"),
    )
    forks_df = (
        join_lookup(branches_df, parents_df.filter(F.col("branches") > 1), ["parent"])
        .filter(conv_id != F.col("parent_conv_id"))
        .select(
            conv_id,
            "parent_conv_id",
            slot["depth"].alias("fork_depth"),
            slot["before"].alias("fork_bytes"),
            (~slot["is_end"] & (conv_id != F.col("first_to_go_on")))
            .cast("long")
            .alias("leaf"),
        )
    )
    last_blocks_df = distinct.withColumn("end", F.element_at("slots", -1)).filter(
        "end.is_end"
    )
    paths_df = last_blocks_df.select(conv_id, "name", "copies", "end").join(
        forks_df, "conv_id", "left"
    )
    return materialize(paths_df.fillna(0, ["fork_depth", "fork_bytes", "leaf"]))


def _build_nodes(
    blocks_df: DataFrame, distinct: DataFrame, paths_df: DataFrame, block_turns: int
) -> DataFrame:
    copies, fork_depth, fork_bytes = (
        F.col(n) for n in ("copies", "fork_depth", "fork_bytes")
    )

    def adds_child(position: int) -> Column:
        return (F.col("start") + position + 1).between(
            fork_depth, F.col("end.depth") - 1
        )

    owner = F.struct("conv_id", "parent_conv_id", fork_depth, fork_bytes, "leaf")
    block_stats_df = (
        join_lookup(
            blocks_df.select("conv_id", "name", "start"),
            paths_df.drop("name"),
            ["conv_id"],
        )
        .groupBy("name")
        .agg(
            F.min(owner).alias("owner"),
            F.sum(copies).alias("n_convs"),
            F.array(*(F.count_if(adds_child(p)) for p in range(block_turns))).alias(
                "children"
            ),
            F.sum("leaf").alias("added_leaves"),
            F.sum(fork_bytes + (copies - 1) * F.col("end.before")).alias(
                "shared_bytes"
            ),
        )
    )
    block_slots_df = distinct.select("name", "stem", "slots", "diverges")
    exploded_df = (
        _explode_slots(
            materialize(block_stats_df.join(block_slots_df, "name").drop("name"))
        )
        .filter(~F.col("slot.is_end"))
        .withColumn("n_children", F.get("children", "place"))
    )
    regrouped = exploded_df.filter("diverges").groupBy("parent", "slot")
    regrouped = regrouped.agg(
        F.min("owner").alias("owner"), *(F.sum(n).alias(n) for n in _SUM_COLUMNS)
    )
    nodes_df = regrouped.union(
        exploded_df.filter(~F.col("diverges")).select(regrouped.columns)
    )

    depth = F.col("slot.depth")
    conv_id = F.col("owner.conv_id")
    parent = F.when(depth == F.col("owner.fork_depth"), F.col("owner.parent_conv_id"))
    excluded_bytes = F.col("owner.fork_bytes") + (F.col("n_convs") - 1) * F.col(
        "slot.before"
    )
    return nodes_df.select(
        conv_id,
        depth,
        parent.otherwise(conv_id).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (1 + F.col("added_leaves") - F.col("owner.leaf")).alias("n_leaves"),
        (F.col("shared_bytes") - excluded_bytes).alias("saved_bytes"),
    )


def _build_endings(blocks_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    ends_at_fork = F.col("fork_depth") == F.col("end.depth")
    conv_id = F.when(ends_at_fork, F.col("parent_conv_id")).otherwise(F.col("conv_id"))
    terminal_nodes_df = paths_df.select(
        "name", conv_id.alias("conv_id"), (F.col("end.depth") - 1).alias("depth")
    )
    members_df = blocks_df.select(F.col("conv_id").alias("member"), "name")
    return join_lookup(members_df, terminal_nodes_df, ["name"]).drop("name")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with one node per distinct prefix.

    ``conversations`` may supply additional ids; those without turns end at the root. If there are
    no conversations, there are no nodes, not even a root. ``block_turns`` only affects the plan.

    Turns are ordered by ``turn`` (nulls first), with ties broken by MD5 digest so the order is
    consistent across conversations. Duplicate rows are kept, and a null role or text is treated as
    empty. Rows with a null ``conv_id`` are dropped, and other columns are ignored. Texts of any
    length are read once and never shuffled. Very large conversations are split across tasks.
    """
    if block_turns < 1:
        raise ValueError("A block must hold at least one turn")
    blocks_df = _build_blocks(_build_slots(turns, conversations), block_turns)
    distinct = _deduplicate_blocks(blocks_df)
    paths_df = _paths(distinct)
    nodes_df = _build_nodes(blocks_df, distinct, paths_df, block_turns)
    digests_df = blocks_df.select("conv_id", F.inline("slots")).select(
        "conv_id", "depth", "digest"
    )
    return PrefixTrie(nodes_df, _build_endings(blocks_df, paths_df), digests_df)
