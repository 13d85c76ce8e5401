"""Test the additive model on simulated features and the quality classifier on held-out labels."""

import math
import zlib
from itertools import combinations, product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitedelta.llm import quality, queries
from sitedelta.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from sitedelta.plans.shop import load
from tests.checks import assert_rows
from tests.llm.corpus import documents, prose, read_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_learning_an_interaction_requires_pairwise_terms():
    X = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((X[:, 1] > 0) ^ (X[:, 3] > 0)).astype(int)

    def accuracy(model):
        return ((model.probabilities(X[4000:]) >= 0.5) == labels[4000:]).mean()

    pairwise_model = fit_additive_model(
        X[:4000], labels[:4000], BoostingConfig(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.93
    )
    assert (
        accuracy(fit_additive_model(X[:4000], labels[:4000], BoostingConfig(pairs=0)))
        < 0.6
    )
    restored_model = AdditiveModel.from_json(pairwise_model.to_json())
    assert np.array_equal(
        restored_model.probabilities(X), pairwise_model.probabilities(X)
    )


def test_model_fits_non_monotonic_function():
    rng = np.random.default_rng(1)
    X = np.column_stack((rng.uniform(-3, 3, 30_000), np.ones(30_000)))
    true_probs = 1 / (1 + np.exp(-2 * np.cos(2 * X[:, 0])))
    model = fit_additive_model(X, rng.binomial(1, true_probs))
    assert np.abs(model.probabilities(X) - true_probs).mean() < 0.04


def test_features_match_hand_computed_values():
    blank, actual = quality.extract_text_features(
        pa.array([" ", "Ab1 go go go go\n#,\n#,"])
    )
    expected = [math.log(8), 15 / 7, 1, 0, 3 / 7, 4 / 7, 4 / 7, 1 / 5, 1 / 3, 7 / 3]
    assert actual == pytest.approx([*expected, 1 / 15, 1 / 15, 2 / 15, 2 / 15])
    assert len(actual) == len(quality.FEATURES) and not blank.any()


def test_held_out_recall_is_high_for_both_classes(spark, large_shop_dir):
    labels = dict(read_rows(large_shop_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, large_shop_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label in (0, 1):
        preds = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert preds.count(label) > 0.97 * len(preds)


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, shop_dir, tmp_path
):
    flipped = F.when(quality.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = load(spark, shop_dir, "labels").withColumn("quality", flipped)
    labels.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    docs = load(spark, shop_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    expected = queries.quality_scores(spark, shop_dir).collect()
    assert_rows(queries.quality_scores(spark, str(tmp_path)), expected)


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, rows):
    labels = [
        (1000, 0),
        (1011, 0),
        (1014, 1),
        (1015, 1),
        (1015, 1),
        (1013, None),
        (None, 1),
        (5, 0),
    ]
    docs = documents(spark, rows)
    model = quality.train_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    scores = [
        model.probabilities(quality.extract_text_features(pa.array([t or ""])))
        for _, t in rows
    ]
    expected = [(doc_id, float(score[0])) for (doc_id, _), score in zip(rows, scores)]
    scored = quality.score_quality(docs, model, docs.columns)
    assert_rows(scored.select("doc_id", "score"), expected)


def test_training_respects_row_limit(spark):
    docs = documents(spark, [(n, prose(n, 20)) for n in range(50)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(500)], LABEL_SCHEMA)
    with mock.patch.object(quality, "fit_additive_model") as fit_mock:
        quality.train_quality_model(docs, labels, 9)
    assert fit_mock.call_args.args[0].shape == (9, len(quality.FEATURES))


def test_single_class_labels_raise_or_fall_back_to_neutral_model(spark, caplog):
    docs = documents(spark, [(n, prose(n, 20)) for n in range(5)])
    labels = spark.createDataFrame([(n, n // 9) for n in range(10)], LABEL_SCHEMA)
    with pytest.raises(ValueError, match="All quality labels are 0"):
        quality.train_quality_model(docs, labels.filter("quality = 0"))
    for train_labels in (labels, labels.limit(0)):
        neutral_model = quality.train_quality_model(docs, train_labels)
        assert_rows(
            quality.score_quality(docs, neutral_model, keep=()).distinct(), [(0.5, 1)]
        )
    assert "none will be rejected" in caplog.text


def test_model_matches_reference_boosting_with_exhaustive_split_search():
    rng = np.random.default_rng(2)
    X = rng.integers(0, 5, (300, 3)).astype(float)
    labels = rng.binomial(1, 0.1 + 0.05 * X[:, 0] * X[:, 2])
    log_odds = np.full(len(labels), math.log((labels.sum() + 1) / (301 - labels.sum())))

    def find_best_tree(splits):
        probs, trees = 1 / (1 + np.exp(-log_odds)), []
        for leaves in splits:
            gain, steps = 0, np.zeros(len(labels))
            for in_leaf in (leaves == leaf for leaf in set(leaves)):
                gradient = (labels - probs)[in_leaf].sum()
                steps[in_leaf] = step = gradient / (
                    (probs * (1 - probs))[in_leaf].sum() + 1
                )
                gain += gradient * step
            trees.append((gain, steps))
        return max(trees, key=lambda tree: tree[0])

    def list_splits(i, j):
        return [
            2 * (X[:, i] > a) + (X[:, j] > b) for a, b in product(range(5), repeat=2)
        ]

    for feature in [0, 1, 2] * 4:
        log_odds += 0.3 * find_best_tree(list_splits(feature, feature))[1]
    pair = max(
        combinations(range(3), 2),
        key=lambda pair: find_best_tree(list_splits(*pair))[0],
    )
    for _ in range(3):
        log_odds += 0.3 * find_best_tree(list_splits(*pair))[1]
    config = BoostingConfig(cycles=4, pairs=1, pair_cycles=3, learning_rate=0.3)
    model = fit_additive_model(X, labels, config)
    assert model.probabilities(X) == pytest.approx(1 / (1 + np.exp(-log_odds)))
