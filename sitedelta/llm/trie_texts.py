"""Store shared turns once in a prefix trie and reconstruct conversations from it.

Nodes with the same ``conv_id`` form a contiguous *branch* attached to a parent branch. A
conversation is therefore a few depth *ranges* of branches, which are resolved without reading text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitedelta.llm.conversation_trie import PrefixTrie, turn_digest
from sitedelta.operators.skew import HotKeys, join_lookup, salted_join
from sitedelta.sources.scratch import IterationCheckpointer, materialize

_NODE_KEY = ["conv_id", "depth"]
_DEPTHS_PER_CHUNK = 1024


def nodes_with_texts(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, given the trie's source ``turns``.

    Both are null only for the root; nulls in a turn become empty strings. Other columns are ignored.
    """
    join_keys = ["conv_id", "digest"]
    turn_texts = turns.select("conv_id", turn_digest(), "role", "text").fillna(
        "", ["role", "text"]
    )
    nodes = materialize(trie.nodes.join(trie.digests, _NODE_KEY))
    joined = HotKeys.measure(nodes, join_keys).join(
        nodes, turn_texts.dropDuplicates(join_keys), "left"
    )
    return joined.select(*trie.nodes.columns, "role", "text")


def _find_ancestor_ranges(branches: DataFrame) -> DataFrame:
    """Return the depth range (``low`` to ``high``) each branch inherits from each ancestor ``owner``.

    Pointer jumping doubles the reach per iteration, so a chain of 1,000 branches takes ten iterations.
    """
    parents = branches.select(F.col("conv_id").alias("up"), "low")
    children = branches.select("conv_id", "up", (F.col("low") - 1).alias("high"))
    range_ckpt = IterationCheckpointer()
    jump_ckpt = IterationCheckpointer()
    ranges = range_ckpt.store(
        join_lookup(children, parents, ["up"]).withColumnRenamed("up", "owner")
    )
    jumps = branches.select("conv_id", "up").dropna()
    while not jumps.isEmpty():
        new_ranges = join_lookup(
            jumps, ranges.withColumnRenamed("conv_id", "up"), ["up"]
        )
        ranges = range_ckpt.store(ranges.unionByName(new_ranges.drop("up")))
        next_jumps = join_lookup(jumps, jumps.toDF("up", "next"), ["up"])
        jumps = jump_ckpt.store(next_jumps.select("conv_id", F.col("next").alias("up")))
    return ranges


def expand_trie(nodes: DataFrame, endings: DataFrame) -> DataFrame:
    """Reconstruct ``conv_id, turn, role, text`` for each member of ``endings`` from nodes with text.

    Turns are numbered from 0 in trie order. Conversations without turns produce no rows. A salted
    join spreads nodes shared by many conversations across several tasks.
    """
    min_depth = F.min("depth").alias("low")
    parent = F.min_by("parent_conv_id", "depth").alias("up")
    branches = materialize(nodes.groupBy("conv_id").agg(min_depth, parent))
    end_nodes = materialize(endings.select("member", *_NODE_KEY))
    end_ranges = join_lookup(end_nodes, branches.drop("up"), ["conv_id"])
    end_ranges = end_ranges.withColumnsRenamed({"conv_id": "owner", "depth": "high"})
    ancestors = join_lookup(
        end_nodes, _find_ancestor_ranges(branches), ["conv_id"]
    ).select(end_ranges.columns)
    chunk_start = F.explode(F.sequence("low", "high", F.lit(_DEPTHS_PER_CHUNK)))
    depth = F.explode(
        F.sequence("first", F.least("high", F.col("first") + _DEPTHS_PER_CHUNK - 1))
    )
    path_nodes = end_ranges.union(ancestors).withColumn("first", chunk_start)
    path_nodes = path_nodes.select(
        "member", F.col("owner").alias("conv_id"), depth.alias("depth")
    )
    path_nodes = materialize(path_nodes.filter(F.col("depth") > 0))
    return salted_join(
        path_nodes, nodes.select(*_NODE_KEY, "role", "text"), _NODE_KEY
    ).select(
        F.col("member").alias("conv_id"),
        (F.col("depth") - 1).alias("turn"),
        "role",
        "text",
    )
