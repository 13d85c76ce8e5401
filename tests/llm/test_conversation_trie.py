"""Test the prefix trie against a sequential reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sitedelta.llm import conversation_trie
from sitedelta.llm.conversation_trie import build_prefix_trie
from sitedelta.llm.digests import id_list_digests
from sitedelta.llm.queries import trie_report
from sitedelta.llm.trie_texts import expand_trie, nodes_with_texts
from sitedelta.sources.scratch import materialize
from tests.checks import assert_rows
from tests.llm.corpus import reference_trie


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["kind", "digest", "depth", "run"], F.lit("extra"))
    )


def to_turn_rows(conversations):
    return [
        (c, n, *turn)
        for c, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]


def to_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        digest = hashlib.md5(f"{len(role)}:{role}:{text}".encode()).digest()
        conversations[conv_id].append((turn is not None, turn or 0, digest, role, text))
    conversations.pop(None, None)
    return {
        c: [turn[3:] for turn in sorted(conv_turns)]
        for c, conv_turns in conversations.items()
    }


def make_branching_conversations(count):
    """Generate conversations that duplicate, truncate, extend or fork each other at any depth."""
    rng, paths = random.Random(3), [[]]
    messages = [
        ("user", "a"),
        ("user", "é😀"),
        ("assistant", "a"),
        ("user:", "a"),
        ("user", ":a"),
    ]
    for _ in range(count):
        base_path = rng.choice(paths)
        prefix_len = rng.choice([len(base_path), rng.randint(0, len(base_path))])
        paths.append(
            base_path[:prefix_len] + rng.choices(messages, k=rng.choice([0, 1, 2, 9]))
        )
    return dict(zip(rng.sample(range(-50, 10_000), len(paths)), paths))


@pytest.mark.parametrize("block_turns", [1, 4])
def test_branching_trie_matches_reference_for_any_block_size(spark, block_turns):
    conversations = make_branching_conversations(400)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = build_prefix_trie(
        turns(spark, to_turn_rows(conversations)), ids, block_turns
    )
    assert {dtype for _, dtype in trie.nodes.dtypes} == {"bigint"}
    assert_rows(trie_report(trie), reference_trie(conversations))


def test_edge_case_turn_ordering_and_merging_match_reference(spark, rows):
    roles = ["assistant", "user", None, ""]
    turn_rows = [
        (doc_id and doc_id % 3, n % 7 or None, roles[n % 4], text)
        for n, (doc_id, text) in enumerate(rows)
    ]
    turn_rows += turn_rows[:4] + [
        (c + 10, n, role or "", text or "") for c, n, role, text in turn_rows if c
    ]
    assert_rows(
        trie_report(build_prefix_trie(turns(spark, turn_rows))),
        reference_trie(to_conversations(turn_rows)),
    )


def test_large_conversations_are_split_and_only_diverging_blocks_are_expanded(
    spark, as_if_large
):
    long_conv = [("user", f"turn {n}") for n in range(3000)]
    conversations = {
        5: long_conv,
        2: long_conv[:2001],
        9: [*long_conv[:1500], ("user", "other"), *long_conv[1500:]],
    }
    conversations |= {n: long_conv[:6] for n in range(100, 1100)}
    rows = to_turn_rows(conversations) + [(7, 0, "user", "again")] * 2000
    paths_fn = conversation_trie._paths
    with mock.patch.object(conversation_trie, "_paths", wraps=paths_fn) as paths_spy:
        trie = build_prefix_trie(turns(spark, rows))
    assert_rows(trie_report(trie), reference_trie(to_conversations(rows)))
    (distinct_blocks,) = paths_spy.call_args.args
    assert (
        distinct_blocks.filter("diverges").count() == 8
        and distinct_blocks.count() > 1500
    )


def test_expand_trie_reconstructs_all_conversations(spark, rows, as_if_large):
    turn_rows = [(-99, n % 7 or None, None, text) for n, (_, text) in enumerate(rows)]
    if rows:
        # Each conversation extends the previous one, like a log snapshotted after every turn.
        snapshots = {
            20_000 + n: [("user", f"turn {i}") for i in range(n)] for n in range(1, 12)
        }
        turn_rows += (
            to_turn_rows(make_branching_conversations(150) | snapshots)
            + [(-98, 0, "user", "again")] * 2100
        )
    turns_df = turns(spark, turn_rows)
    trie = build_prefix_trie(turns_df)
    nodes = materialize(nodes_with_texts(trie, turns_df))
    assert_rows(
        expand_trie(nodes, trie.endings), to_turn_rows(to_conversations(turn_rows))
    )
    n_bytes = F.when(F.col("depth") == 0, F.col("saved_bytes")).otherwise(
        F.octet_length("text")
    )
    assert (
        nodes.agg(F.sum(n_bytes)).first()
        == turns_df.agg(F.sum(F.octet_length("text"))).first()
    )


def test_long_id_list_is_hashed_in_numeric_order(spark):
    ids = spark.range(-9000, 30_000, 3).withColumn("odd", F.col("id") % 2 != 0)
    id_lists = {
        k: [str(n) for n in range(-9000, 30_000, 3) if n % 2 == k]
        for k in (True, False)
    }
    expected = [
        (k, hashlib.sha256(",".join(id_list).encode()).hexdigest())
        for k, id_list in id_lists.items()
    ]
    assert_rows(id_list_digests(ids, ["odd"], "id"), expected)
