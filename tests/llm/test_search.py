"""Test BM25 search against brute-force scoring of every document. All text is synthetic."""

import math
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitedelta.llm import arrays, queries, search, signatures
from tests.checks import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    query_duckdb,
)

TEXTS = st.lists(
    st.tuples(st.sampled_from("abcdé"), st.integers(1, 30)), max_size=4
).map(lambda runs: "".join(f"{term}, " * count for term, count in runs))


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_bm25_scores(texts, query):
    term_freqs = [Counter(tokenize(text)) for text in texts]
    n_docs = sum(map(bool, term_freqs))
    n_terms = sum(tf.total() for tf in term_freqs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    query_tf = Counter(tokenize(query))
    for tf in term_freqs:
        length_norm = 75 + 25 * tf.total() * n_docs // max(n_terms, 1)
        yield sum(
            query_tf[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for term in query_tf.keys() & tf.keys()
        )


def reference_top_k(rows, items, k):
    for item_id, query in set(items):
        scores = zip(reference_bm25_scores([text for _, text in rows], query), rows)
        ranked = sorted(
            (-score, row[0] is None, row[0] or 0) for score, row in scores if score
        )
        for rank, (neg_score, is_null, doc_id) in enumerate(ranked[:k], start=1):
            yield item_id, rank, None if is_null else doc_id, -neg_score


def asked(spark, items):
    queries_df = spark.createDataFrame(items, "item_id long, text string")
    return queries_df.withColumns(
        dict.fromkeys(["query", "doc_id", "score"], F.lit("extra"))
    )


@given(st.lists(TEXTS, min_size=1, max_size=11), TEXTS)
@settings(deadline=None)
def test_scores_do_not_exceed_upper_bounds(texts, query):
    texts, query = [*texts, "a"], f"a {query}"
    offsets, terms = signatures.split_terms(pa.array(texts))
    lengths = np.diff(offsets)
    terms = terms.dictionary_encode()
    postings = signatures.Postings.of(
        arrays.row_indices(lengths), terms.indices.to_numpy()
    )
    with mock.patch.multiple(signatures, _NARROWEST=64, _WIDEST=64):
        _, doc_signatures = signatures.build_signatures(
            postings, terms.dictionary, len(texts)
        )
    doc_freqs = dict(zip(terms.dictionary.to_pylist(), np.bincount(postings.terms)))
    query_terms = [
        {"query": 0, "term": term, "repeats": count, "holders": doc_freqs[term]}
        for term, count in Counter(tokenize(query)).items()
        if term in doc_freqs
    ]
    stats = search.CorpusStats(np.count_nonzero(lengths), int(lengths.sum()))
    block = search.QueryBlock(pa.Table.from_pylist(query_terms), stats)
    slices = signatures.BitSlices(
        signatures.to_bit_slices(doc_signatures.to_pylist()), len(texts)
    )
    scores = block.scores(
        pa.array(texts), np.arange(len(texts)), np.zeros(len(texts), int)
    )
    assert scores.tolist() == list(reference_bm25_scores(texts, query))
    assert (next(block.bounds(slices, lengths)) >= scores).all()


def test_ranking_matches_brute_force_on_edge_case_documents_and_queries(spark, rows):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "a b_c"),
        (None, prose(4, 9)),
        (20, "unheard"),
    ]
    items.append((21, prose(1, 3000)))
    actual = search.search(documents(spark, rows), asked(spark, items), k=5)
    assert actual.dtypes == [
        *zip(actual.columns, ["bigint", "int", "bigint", "bigint"])
    ]
    assert_rows(actual, reference_top_k(rows, items, 5))


def test_saved_index_handles_query_blocks_and_many_duplicates(
    spark, tmp_path, as_if_large
):
    rows = [(n * 7919 % 9001, prose(n % 3 and n, 12)) for n in range(9001)]
    items = [(n, prose(n, 8)) for n in range(6)]
    docs = documents(spark, rows).select("doc_id", "text").coalesce(1)
    search.build_signature_index(docs).save(f"{tmp_path}/index")
    index = search.SignatureIndex.load(spark, f"{tmp_path}/index")
    with mock.patch.object(
        search, "_search_block", wraps=search._search_block
    ) as block_spy:
        actual = search.search(docs, asked(spark, items), index=index, block_bytes=4000)
    assert block_spy.call_count == 2
    assert_rows(actual, reference_top_k(rows, items, search.TOP_K))
    assert search.search(docs, asked(spark, []), index=index).isEmpty()


def test_combines_batch_indexes_and_rejects_stale_index(spark, tmp_path, rows):
    batches = {
        f"{tmp_path}/old": rows,
        f"{tmp_path}/new": [*rows[-3:], (1, prose(4, 30))],
    }
    for path, batch in batches.items():
        search.build_signature_index(documents(spark, batch)).save(path)
    all_rows = sum(batches.values(), [])
    items = [(1, prose(4, 9)), (2, prose(5, 9))]
    search_args = documents(spark, all_rows), asked(spark, items), 4
    with pytest.raises(ValueError, match="not of these documents"):
        search.search(
            *search_args, search.SignatureIndex.load(spark, f"{tmp_path}/old")
        )
    actual = search.search(*search_args, search.SignatureIndex.load(spark, *batches))
    assert_rows(actual, reference_top_k(all_rows, items, 4))


def test_corpus_ranking_is_exact_and_rescores_few_candidates(spark, large_shop_dir):
    with mock.patch.object(search, "_rescore", wraps=search._rescore) as rescore_spy:
        actual = queries.benchmark_search(spark, large_shop_dir)
    assert_rows(actual, query_duckdb(queries.BEST_MATCHES_SQL, large_shop_dir))
    (n_pairs,) = rescore_spy.call_args.args[1].agg(F.sum(F.size("queries"))).first()
    assert n_pairs < 3 * actual.count()


def test_reads_corpus_twice_regardless_of_block_count(spark, rows):
    docs = documents(spark, rows)
    items = [(n, prose(n, 9)) for n in range(6)]
    with (
        mock.patch.object(search, "_with_texts", wraps=search._with_texts) as fetch_spy,
        mock.patch.object(
            search, "_search_block", wraps=search._search_block
        ) as block_spy,
    ):
        actual = search.search(docs, asked(spark, items), k=3, block_bytes=2500)
    assert_rows(actual, reference_top_k(rows, items, 3))
    assert block_spy.call_count >= 3 or not rows
    assert sum(call.args[0] is docs for call in fetch_spy.mock_calls) == (
        2 if rows else 0
    )
