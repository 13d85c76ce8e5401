"""Test text quality metrics against a Python reference, and host filtering on synthetic hosts."""

import math
from collections import Counter

import numpy as np
import pytest

from sitedelta.llm import queries
from sitedelta.llm.host_rules import MEASURES, apply_host_rules, fit_prior
from tests.checks import assert_rows
from tests.llm.corpus import documents, prose, read_rows, split_words

COLUMNS = ["doc_id", *MEASURES, "base_failed", "kept"]


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, failed, not failed


def test_edge_case_metrics_match_reference(spark, rows):
    result = apply_host_rules(documents(spark, rows))
    assert_rows(result.select(COLUMNS), [reference_metrics(*row) for row in rows])


def test_corpus_metrics_match_reference_without_python_udfs(
    spark, shop_dir, assert_no_python
):
    result = queries.host_quality_rules(spark, shop_dir)
    expected = [
        reference_metrics(*row)
        for row in read_rows(shop_dir, "documents", "doc_id", "text")
    ]
    assert_rows(result.select(COLUMNS), expected)
    assert_no_python(result)


def test_documents_exactly_at_thresholds_pass(spark):
    def make_text(n_repeated, n_words):
        return " ".join(
            ["go"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
        )

    rows = list(
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(25, 50), make_text(26, 50)]
        )
    )
    result = apply_host_rules(documents(spark, rows)).select("doc_id", "failed_rules")
    assert_rows(result, [(0, "too_short"), (1, ""), (2, ""), (3, "repetitive")])


def test_blocks_low_quality_host_but_not_host_with_small_sample(spark, as_if_large):
    host_counts = {f"site{n}.test": (36 + n % 3, 4 - n % 3) for n in range(30)}
    host_counts |= {
        "https://WWW.Spam.test:80/a": (2, 30),
        "spam.test": (1, 30),
        "new.test": (1, 2),
    }
    host_counts |= {"hub.test": (600, 50), None: (1, 40), " ": (1, 0)}
    valid_text = prose(7, 60)
    pairs = [
        (host, text)
        for host, (a, b) in host_counts.items()
        for text in [valid_text] * a + ["junk"] * b
    ]
    docs = documents(
        spark, list(enumerate(text for _, text in pairs)), [host for host, _ in pairs]
    )
    result = (
        apply_host_rules(docs)
        .filter("NOT base_failed")
        .select("host", "kept")
        .distinct()
    )
    other_hosts = [(f"site{n}.test", True) for n in range(30)] + [
        ("hub.test", True),
        (None, True),
    ]
    assert_rows(result, [("spam.test", False), ("new.test", True), *other_hosts])


def test_recovers_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    counts = list(zip(sizes.tolist(), failures.tolist()))
    prior = fit_prior(spark.createDataFrame(counts, "n_docs long, n_failed long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize(
    ("counts", "strength"),
    [
        ([(10**7, 10**6 + shift) for shift in (-20_000, 20_000)], 11_262),
        ([(100, 2), (100, 98), (100, 1), (100, 90)], 0.0),
        ([(100, 5), (100, 80), (100, 10), (100, 60)], 0.74),
        ([(50, 10), (50, 11)], math.inf),
        ([(50, 40)], math.inf),
    ],
)
def test_prior_strength_ranges_from_zero_to_infinity(spark, counts, strength):
    prior = fit_prior(spark.createDataFrame(counts, "n_docs long, n_failed long"))
    assert prior.strength == pytest.approx(strength, rel=0.02)


def test_blocks_only_outlier_host_in_low_quality_corpus(spark):
    host_counts = {f"site{n}": (18 + n % 3, 24 - n % 3) for n in range(25)}
    host_counts |= {"clean": (20, 0), "spam": (2, 120), "unlucky": (1, 4)}
    pairs = [
        (h, t)
        for h, (a, b) in host_counts.items()
        for t in [prose(7, 60)] * a + ["junk"] * b
    ]
    docs = documents(
        spark, list(enumerate(text for _, text in pairs)), [host for host, _ in pairs]
    )

    sizes = {host: sum(counts) for host, counts in host_counts.items()}
    mean = sum(n_failed for _, n_failed in host_counts.values()) / len(pairs)
    dof = len(host_counts) - 1
    chi_square = (
        sum(n * (host_counts[h][1] / n - mean) ** 2 for h, n in sizes.items())
        / mean
        / (1 - mean)
    )
    effective_size = len(pairs) - sum(n * n for n in sizes.values()) / len(pairs)
    strength = (effective_size - dof) / (chi_square - dof) - 1
    expected = []
    for host, (n_passed, n_failed) in host_counts.items():
        a, b = mean * strength + n_failed, (1 - mean) * strength + n_passed
        rate = a / (a + b)
        stddev = math.sqrt(a * b / (a + b + 1)) / (a + b)
        expected.append((host, rate, rate <= max(0.5, mean + 3 * stddev)))
    result = apply_host_rules(docs).filter("NOT base_failed")
    assert_rows(result.select("host", "host_failure_rate", "kept").distinct(), expected)
    assert mean > 0.55 and [host for host, _, is_kept in expected if not is_kept] == [
        "spam"
    ]
