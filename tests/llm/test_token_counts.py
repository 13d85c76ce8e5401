"""Test token counts against a reference tokenizer and histogram statistics against plain Python."""

import math
import os
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from sitedelta.llm import queries, token_counts
from tests.checks import assert_rows
from tests.llm.corpus import documents, read_rows


@pytest.fixture(scope="module")
def length_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def reference_histogram(lengths):
    for length in set(lengths):
        longer = [other for other in lengths if other > length]
        cdf = 1 - len(longer) / len(lengths)
        retained_tokens = sum(min(n, length) for n in lengths)
        counts = lengths.count(length), len(longer), sum(longer)
        yield length, *counts, cdf, retained_tokens, len(lengths), sum(lengths)


def test_token_lengths_and_histogram_handle_edge_cases(spark, rows, length_of):
    lengths_df = token_counts.token_lengths(documents(spark, rows))
    assert_rows(lengths_df, [(doc_id, length_of(text)) for doc_id, text in rows])
    lengths = [length_of(text) for _, text in rows]
    assert_rows(token_counts.length_histogram(lengths_df), reference_histogram(lengths))


def test_long_whitespace_and_special_tokens_are_encoded_as_plain_text(spark, length_of):
    texts = [
        "<|endoftext|>",
        " " * 1_200_000 + "a",
        *("\n" * n + " a" for n in range(254, 259)),
    ]
    lengths_df = token_counts.token_lengths(documents(spark, list(enumerate(texts))))
    assert_rows(lengths_df, enumerate(map(length_of, texts)))


def test_corpus_histogram_matches_reference(spark, shop_dir, length_of):
    lengths = [length_of(text) for (text,) in read_rows(shop_dir, "documents", "text")]
    assert_rows(
        queries.token_length_histogram(spark, shop_dir), reference_histogram(lengths)
    )


def test_quantiles_and_truncated_totals_are_exact(spark):
    lengths = (
        [3] * 7 + [4] * 43 + [4095, 4096, 4097, 9000] + list(range(50_000, 50_046))
    )
    lengths_df = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    histogram = token_counts.length_histogram(lengths_df)
    quantiles = [0.0, 0.07, 0.071, 0.5, 0.505, 0.99, 1.0]
    ranks = [max(math.ceil(Fraction(str(q)) * len(lengths)), 1) for q in quantiles]
    expected = [(q, lengths[rank - 1]) for q, rank in zip(quantiles, ranks)]
    assert_rows(token_counts.length_quantiles(histogram, quantiles), expected)
    limits = [0, 2, 3, 100, 4096, 8192, 10**6]
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert_rows(token_counts.truncated_totals(histogram, limits), expected)
