"""Test sketches against exact counts and evaluate models on holdout visits."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitedelta.operators import models, sketches
from sitedelta.operators.tally import ObservedMetrics
from sitedelta.plans import estimates, pages
from sitedelta.plans.shop import load
from tests.checks import assert_rows, connect_duckdb
from tests.samples import make_df, visit


def query_exact_values(data_dir, sql, key_length):
    rows = connect_duckdb(data_dir).execute(sql).fetchall()
    return {row[:key_length]: row[key_length:] for row in rows}


def assert_counts_close(df, expected, rel_tol):
    actual = {row[:-2]: row[-2:] for row in df.collect()}
    assert actual.keys() == expected.keys()
    for key, (hits, clients) in expected.items():
        assert actual[key] == (hits, pytest.approx(clients, rel=rel_tol, abs=2))


def test_approx_unique_users_is_within_tolerance(spark, data_dir):
    sql = estimates.EXACT_USERS_BY_PERIOD_SQL
    actual = estimates.approx_unique_users(spark, data_dir)
    assert_counts_close(actual, query_exact_values(data_dir, sql, 3), 0.05)


def test_approx_page_reach_is_within_tolerance(spark, data_dir):
    sql = estimates.EXACT_PAGE_REACH_SQL
    actual = estimates.approx_page_reach(spark, data_dir)
    assert_counts_close(actual, query_exact_values(data_dir, sql, 2), 0.05)


def test_approx_goal_quantiles_are_within_rank_error(spark, data_dir):
    sql = estimates.GOAL_VALUES_SQL
    exact = query_exact_values(data_dir, sql, 3)
    rows = estimates.approx_goal_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in rows} == exact.keys()
    for row in rows:
        values = np.array(exact[row[:3]][0])
        assert row.value_count == len(values)
        for q, value in zip((0.5, 0.9, 0.99), row[-3:]):
            assert value in values
            assert (values < value).mean() <= q + 0.01 and (
                values <= value
            ).mean() >= q - 0.01


def test_approx_audience_overlap_is_within_tolerance(spark, data_dir):
    sql = estimates.EXACT_AUDIENCE_OVERLAP_SQL
    (actual,) = estimates.approx_audience_overlap(spark, data_dir).collect()
    assert tuple(actual) == pytest.approx(
        query_exact_values(data_dir, sql, 0)[()], rel=0.02, abs=2
    )


def test_audience_overlap_with_saturated_sketches(spark):
    v1_df = spark.range(1_000_000).withColumn("version", F.lit("v1"))
    v2_df = spark.range(900_000, 2_000_000).withColumn("version", F.lit("v2"))
    actual = sketches.audience_overlap(
        v1_df.union(v2_df).withColumnRenamed("id", "client_id")
    ).first()
    assert actual[:3] == pytest.approx((1_000_000, 1_100_000, 2_000_000), rel=0.02)
    assert actual.both_users == pytest.approx(100_000, abs=40_000)


def test_approx_heavy_urls_are_within_error_bounds(spark, data_dir):
    sql = estimates.EXACT_URL_VIEWS_SQL
    exact = query_exact_values(data_dir, sql, 2)
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_urls(spark, data_dir).collect()
    }
    assert {
        key for key, (views, total) in exact.items() if views >= 0.005 * total
    } <= actual.keys()
    for key, estimate in actual.items():
        views, total = exact[key]
        assert views >= 0.004 * total and estimate == (
            pytest.approx(views, abs=0.001 * total),
            total,
        )


def test_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    url = F.when(bucket < 50, "heavy").when(bucket < 89, "light").otherwise(F.hex("id"))
    columns = {"version": F.lit("v1"), "url": url, "page_view_id": F.col("id")}
    hits = spark.range(1_000_000).withColumns(columns)
    expected = ("v1", "heavy", pytest.approx(5000, abs=1000), 1_000_000)
    assert sketches.frequent_urls(hits).collect() == [expected]


@pytest.mark.parametrize(
    "query", [estimates.bounce_risk_model, estimates.goal_propensity_model]
)
def test_model_auc_and_calibration_on_holdout_visits(spark, large_shop_dir, query):
    scored = query(spark, large_shop_dir).toPandas()
    labels = scored.iloc[:, 2]
    auc = (scored.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.64
    assert scored.probability.mean() == pytest.approx(labels.mean(), abs=0.03)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (estimates.bounce_risk_model, "bounced"),
        (estimates.goal_propensity_model, "reached_goal"),
    ],
)
def test_models_score_holdout_period_of_each_version(spark, data_dir, query, outcome):
    sql = estimates.HOLDOUT_VISITS_SQL
    scored = query(spark, data_dir).where("probability > 0 AND probability < 1")
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql).select("version", "visit_id", outcome).fetchall()
    assert_rows(scored.drop("probability"), expected)


def test_scores_are_independent_of_holdout_labels_and_row_order(spark, shop_dir):
    visits = load(spark, shop_dir, "visits").where("version = 'v2'")
    (last_day,) = visits.agg(F.max("visit_date")).first()
    is_train = F.col("visit_date") <= last_day - timedelta(14)
    masked_df = visits.withColumn(
        "watch_ids", F.when(is_train, F.col("watch_ids"))
    ).repartition(3)
    expected = models.bounce_risk(visits).drop("bounced").collect()
    assert_rows(models.bounce_risk(masked_df).drop("bounced"), expected)


def test_probability_defaults_to_half_without_training_data(spark):
    visits = make_df(spark, "visits", [visit(1, visit_date=date(2024, 1, 1))])
    assert_rows(models.bounce_risk(visits), [("v1", 1, False, 0.5)])


@pytest.mark.parametrize(
    "query", [estimates.bounce_risk_model, pages.page_behaviour_clusters]
)
def test_models_score_after_observing_metrics_in_same_session(
    spark, awkward_dir, query
):
    observed = ObservedMetrics(spark.range(3), F.count("*").alias("rows"))
    observed.rows.collect()
    assert_rows(observed.totals(), [(3,)])
    assert query(spark, awkward_dir).dropna().collect()


def test_adjusted_effect_is_maximum_likelihood_estimate(spark, shop_dir):
    sql = estimates.BOUNCE_TERMS_SQL
    rows = np.array(
        connect_duckdb(shop_dir).execute(sql).fetchall(), dtype=bool
    ).astype(float)
    features, bounced = rows[:, :-1], rows[:, -1]
    fit = estimates.adjusted_version_effect(spark, shop_dir).toPandas()
    assert list(fit.term) == ["intercept", "v2", "new_user", "campaign", "home_landing"]
    assert list(fit.visits_with_term) == list(features.sum(axis=0))
    probabilities = 1 / (1 + np.exp(-features @ np.log(fit.odds_ratio)))
    assert np.abs(features.T @ (bounced - probabilities)).max() < 1e-6


def test_adjusted_effect_returns_all_terms_for_empty_input(spark, empty_dir):
    fit = estimates.adjusted_version_effect(spark, empty_dir)
    assert [row.visits_with_term for row in fit.collect()] == [0] * 5
