"""Test the prefix tree, connected components and Jaccard join against brute-force results."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitedelta.llm import components, jaccard_join, queries, shingles
from sitedelta.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    jaccard_components,
)
from sitedelta.llm.prefix_tree import PrefixTree, ProbeSets
from sitedelta.sources.scratch import IterationCheckpointer
from tests.checks import assert_rows
from tests.llm.corpus import (
    brute_force_components,
    documents,
    edge_case_rows,
    prose,
    read_rows,
)

TOKENS = st.sets(st.sampled_from([0, 1, 2, 63, 64, 65, 127, 128, 299]), min_size=1)
SETS = st.lists(st.tuples(TOKENS, st.integers(0, 2)), min_size=1, max_size=12)


def apply_random_edits(text, rng, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"x{rng.randrange(9)}"], [words[pos], "y"]]
        )
    return " ".join(words)


def make_duplicate_clusters():
    """Build rows with near duplicates, chained edits, exact duplicates and shared boilerplate."""
    rng, chain = random.Random(5), [prose(11, 90)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    cluster = [
        apply_random_edits(prose(10, 120), rng, rng.randint(0, 5)) for _ in range(120)
    ]
    templated = [f"{prose(12, 60)} {prose(100 + n, n)}" for n in range(40)]
    # Variants that match directly, only through their shared template, or not at all.
    for seed, length, include_template in [
        (13, 2, False),
        (14, 12, True),
        (15, 12, False),
    ]:
        suffixes = (" ".join(f"{name}{k}" for k in range(length)) for name in "abb")
        templated += [f"{prose(seed, 60)} {suffix}" for suffix in suffixes]
        templated += [prose(seed, 60)] * include_template
    texts = [
        *chain,
        *cluster,
        *templated,
        *[cluster[0].upper()] * 3,
        *[cluster[1]] * 100,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@given(SETS, SETS, TOKENS, st.integers(1, 100))
@settings(deadline=None, max_examples=300)
def test_prefix_tree_finds_similar_pairs_whose_first_shared_token_is_leading(
    indexed_sets, probe_sets, leading_tokens, percent
):
    def to_arrays(sets):
        sizes = np.array([len(tokens) + n_unique for tokens, n_unique in sets])
        return [np.array(sorted(tokens)) for tokens, _ in sets], sizes

    probes = ProbeSets(
        *to_arrays(probe_sets), np.isin(np.arange(300), list(leading_tokens))
    )
    matches = PrefixTree(*to_arrays(indexed_sets)).search(probes, percent)
    assert sorted(
        (member, probe) for member, similar in matches for probe in similar
    ) == [
        (i, j)
        for i, (a, n_unique_a) in enumerate(indexed_sets)
        for j, (b, n_unique_b) in enumerate(probe_sets)
        if 100 * len(a & b) >= percent * (len(a | b) + n_unique_a + n_unique_b)
        if min(a & b) in leading_tokens
    ]


def test_components_converge_quickly_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 2000)]
    edges_df = spark.createDataFrame(edges, "node long, parent long")
    with mock.patch.object(
        IterationCheckpointer,
        "store",
        autospec=True,
        side_effect=IterationCheckpointer.store,
    ) as store_spy:
        actual = components.component_roots(edges_df)
    assert_rows(
        actual, [(n, 0) for n in range(1, 300)] + [(n, 1000) for n in range(1001, 2001)]
    )
    assert store_spy.call_count <= 20


def test_join_matches_brute_force_on_edge_cases(spark, rows):
    assert_rows(
        jaccard_components(documents(spark, rows)), brute_force_components(rows)
    )


def test_join_matches_brute_force_on_corpus(spark, shop_dir):
    expected = brute_force_components(
        read_rows(shop_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.near_duplicate_groups(spark, shop_dir), [row[:3] for row in expected]
    )


def test_splitting_groups_into_blocks_does_not_drop_or_duplicate_links(
    spark, as_if_large
):
    rows = make_duplicate_clusters()
    actual = jaccard_components(documents(spark, rows), Similarity(block_tokens=4000))
    assert_rows(actual, brute_force_components(rows))


def test_large_group_from_one_template_is_compared_once(spark):
    text_col = F.concat_ws(" ", F.lit(prose(1, 40)), "id", F.lit(prose(2, 40))).alias(
        "text"
    )
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), text_col)
    with mock.patch.object(
        jaccard_join, "_tiles", wraps=jaccard_join._tiles
    ) as tiles_spy:
        actual = jaccard_components(docs)
    assert tiles_spy.call_args.args[0].count() == 1
    assert_rows(
        actual.groupBy("component_id", "n_links").count(), [(0, 19_999, 20_000)]
    )


def test_finds_links_between_distant_blocks_with_link_counting_disabled(spark):
    rows = make_duplicate_clusters()
    with mock.patch.object(
        jaccard_join, "_roots", wraps=jaccard_join._roots
    ) as roots_spy:
        actual = jaccard_components(
            documents(spark, rows), Similarity(block_tokens=600), False
        )
    assert roots_spy.call_count == 2
    assert_rows(actual, [row[:3] for row in brute_force_components(rows)])


def test_near_duplicate_cluster_is_deduplicated_with_linear_work(spark):
    words = prose(7, 200).split(" ")
    texts = [
        " ".join(
            "x" if pos in edit_positions else word for pos, word in enumerate(words)
        )
        for edit_positions in combinations(range(5, 195, 5), 2)
    ]
    with mock.patch.object(
        jaccard_join, "_tiles", wraps=jaccard_join._tiles
    ) as tiles_spy:
        docs = documents(spark, list(enumerate(texts)))
        deduped_df = drop_near_duplicates(docs, Similarity(block_tokens=6000))
    assert_rows(deduped_df.select("doc_id"), [(0,)])
    routes = tiles_spy.call_args_list[0].args[1]
    n_tile_rows = sum(
        jaccard_join._tiles(*call.args).count() for call in tiles_spy.call_args_list
    )
    assert (
        routes.agg(F.max("blocks")).first()[0] > 25
        and n_tile_rows <= 3 * routes.count()
    )


def test_clusters_sharing_boilerplate_are_not_cross_compared(spark):
    texts = [
        " ".join(
            "x" if pos in edit_positions else word for pos, word in enumerate(words)
        )
        for words in (
            f"{prose(7, 330)} {prose(seed, 70)}".split(" ") for seed in (8, 9)
        )
        for edit_positions in combinations(range(5, 325, 12), 2)
    ]
    with mock.patch.object(
        jaccard_join, "_tiles", wraps=jaccard_join._tiles
    ) as tiles_spy:
        docs = documents(spark, list(enumerate(texts)))
        actual = jaccard_components(
            docs, Similarity(block_tokens=6000), count_links=False
        )
    assert_rows(actual.groupBy("component_id").count(), [(0, 351), (351, 351)])
    n_tile_rows = sum(
        jaccard_join._tiles(*call.args).count() for call in tiles_spy.call_args_list
    )
    assert n_tile_rows <= 3 * tiles_spy.call_args_list[0].args[1].count()


def test_primary_hash_collisions_create_no_false_links(spark, monkeypatch):
    def colliding_hashes(texts, width, n_hashes, original=shingles._shingle_hashes):
        offsets, primary_hashes, *check_hashes = original(texts, width, n_hashes)
        return [offsets, primary_hashes * np.uint64(0), *check_hashes]

    monkeypatch.setattr(shingles, "_shingle_hashes", colliding_hashes)
    texts = ["a", "b", " a", "a b c d e f", "a b c d e g", prose(1, 40), prose(2, 40)]
    rows = list(enumerate(texts))
    assert_rows(
        jaccard_components(documents(spark, rows)), brute_force_components(rows)
    )


def test_two_hop_and_direct_routing_find_same_unique_shingles(spark, monkeypatch):
    rows = [(n, f"{prose(1, 30)} {prose(n // 2 * 3, n)}") for n in range(200)]
    docs = documents(spark, rows).withColumn("owner", F.col("doc_id"))
    expected = shingles.find_unique_shingles(docs, 5, 0).collect()
    monkeypatch.setattr(shingles, "_MOST_ROUTES", 5)
    assert len(expected) > 30
    assert_rows(shingles.find_unique_shingles(docs, 5, 0), expected)


def test_custom_shingle_width_and_inclusive_threshold(spark):
    rows = list(
        enumerate(["a b c", "a b c d e", "a b c d e f g h i j", "q", "Q", "q r"])
    )
    actual = jaccard_components(documents(spark, rows), Similarity(width=2, percent=50))
    expected = [
        (0, 2, 0, 1),
        (1, 4, 0, 1),
        (2, 9, 2, 0),
        (3, 1, 3, 1),
        (4, 1, 3, 1),
        (5, 1, 5, 0),
    ]
    assert_rows(actual, expected)
    with pytest.raises(ValueError):
        Similarity(percent=0)


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    rows = edge_case_rows()
    expected = [
        row for row in dict.fromkeys(rows) if row[1] not in ("ONE", " two  words\n")
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, expected).collect(),
    )
