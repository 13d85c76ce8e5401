"""Logistic regression models for visit outcomes.

All features are categorical, so visits with identical features are pre-aggregated into counts.
The log is scanned once for training, and the fit iterates over those counts.
"""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.ids import list_length
from sitedelta.functions.measures import is_bounce
from sitedelta.functions.urls import (
    NO_CAMPAIGN,
    extract_campaign_source,
    extract_host,
    strip_query_and_fragment,
    extract_section,
)
from sitedelta.operators.compare import select_versions
from sitedelta.operators.holdout import HOLDOUT_DAYS, mark_holdout
from sitedelta.settings import V1_V2, Versions
from sitedelta.sources.scratch import batch_scratch, materialize

_NUM_HASHED_FEATURES = 2**12
_CELLS_PER_TASK = 200_000
# The inverse variance of a normal prior on each coefficient, which regularizes rare categories.
_PRIOR_PRECISION = 4.0
_PROBABILITY_DIGITS = 6
_NEWTON_STEPS = 100


def _landing_features() -> dict[str, Column]:
    """Build the categorical features known at landing time. Null is treated as a category."""
    url = F.col("start_url")
    host = extract_host(url)
    section = extract_section(url)
    source = extract_campaign_source(url)
    feature_parts = {
        "by_version": ["version"],
        "by_counter": ["counter_id"],
        "by_novelty": ["is_new_user"],
        "by_campaign": [source != NO_CAMPAIGN],
        "by_section": [host, section],
        "by_version_and_section": ["version", section],
    }
    return {name: F.concat_ws("/", *parts) for name, parts in feature_parts.items()}


def _fit_logistic_regression(
    counts: DataFrame, hasher: FeatureHasher
) -> LogisticRegressionModel:
    """Fit a weighted logistic regression to rows of features, ``label`` and ``count``.

    One featureless pseudo-observation per class keeps the fit finite when a class never occurs.
    Deterministic partitioning and sorting make the result reproducible.
    """
    pseudo_counts = counts.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS prior(label, count)"
    )
    counts = materialize(counts).unionByName(pseudo_counts, allowMissingColumns=True)
    num_rows, num_visits = counts.agg(F.count("*"), F.sum("count")).first()
    num_partitions = math.ceil(num_rows / _CELLS_PER_TASK)
    partitioned = counts.repartition(
        num_partitions, *counts.columns
    ).sortWithinPartitions(*counts.columns)
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_visits,
        standardization=False,
        tol=1e-5,
    )
    # A newly fitted model references its session through the training summary, and a session with
    # observed metrics cannot be serialized to executors. Saving and reloading drops the summary.
    with batch_scratch(counts.sparkSession) as scratch_dir:
        estimator.fit(hasher.transform(partitioned)).save(f"{scratch_dir}/model")
        return LogisticRegressionModel.load(f"{scratch_dir}/model")


def score_recent_visits(
    visits: DataFrame,
    outcome: Column,
    outcome_name: str,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train a model of ``outcome`` on earlier visits and score each version's holdout period."""
    features = _landing_features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    split_visits = mark_holdout(
        visits.dropna(subset=["visit_date"]), F.col("visit_date"), holdout_days
    )
    examples = split_visits.withColumns(features | {outcome_name: outcome})
    label = F.col(outcome_name).cast("double").alias("label")
    model = _fit_logistic_regression(
        examples.filter(~F.col("held_out")).groupBy(*features, label).count(), hasher
    )

    epsilon = 10.0**-_PROBABILITY_DIGITS
    probability = F.round(vector_to_array(F.col("probability"))[1], _PROBABILITY_DIGITS)
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    scored = model.transform(hasher.transform(examples.filter("held_out")))
    return scored.select(
        "version", "visit_id", outcome_name, clipped.alias("probability")
    )


def bounce_risk(visits: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each holdout visit's bounce label and the probability predicted at landing."""
    return score_recent_visits(visits, is_bounce(), "bounced", holdout_days)


def goal_propensity(visits: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each holdout visit's conversion label and the probability predicted at landing."""
    goal_ids = F.col("goal_ids")
    reached_goal = ((goal_ids != "[]") & (list_length(goal_ids) > 0)).eqNullSafe(True)
    return score_recent_visits(visits, reached_goal, "reached_goal", holdout_days)


def _fit_maximum_likelihood(
    design_matrix: np.ndarray, visits: np.ndarray, bounces: np.ndarray
) -> np.ndarray:
    """Fit grouped counts with Newton's method, capping the step size to avoid overshooting."""
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (
            design_matrix.T * (visits * probability * (1 - probability))
        ) @ design_matrix
        step = (
            np.linalg.pinv(hessian) @ design_matrix.T @ (bounces - visits * probability)
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def adjusted_version_effect(
    visits: DataFrame, home_page: str, versions: Versions = V1_V2
) -> DataFrame:
    """Estimate bounce odds ratios for the new version and its potential confounders.

    Four binary terms split the visits into at most 16 groups, whose counts are sufficient for an
    exact, unpenalised fit.
    """
    url = F.col("start_url")
    conditions = {
        "intercept": F.lit(True),
        "v2": F.col("version") == versions.other,
        "new_user": F.col("is_new_user").try_cast("int") == 1,
        "campaign": url.contains("utm_source="),
        "home_landing": strip_query_and_fragment(url) == home_page,
    }
    flags = [
        condition.eqNullSafe(True).alias(term) for term, condition in conditions.items()
    ]
    grouped = select_versions(visits, versions).groupBy(*flags)
    counts = sorted(
        grouped.agg(F.count("*"), F.sum(is_bounce().cast("long"))).collect()
    )
    table = np.array(counts, dtype=np.int64).reshape(-1, len(flags) + 2)
    design_matrix = table[:, :-2]
    visit_counts = table[:, -2]
    bounce_counts = table[:, -1]
    estimates = F.arrays_zip(
        F.lit(list(conditions)),
        F.lit(
            np.exp(_fit_maximum_likelihood(design_matrix, visit_counts, bounce_counts))
        ),
        F.lit(visit_counts @ design_matrix),
    )
    return visits.sparkSession.tvf.inline(estimates).toDF(
        "term", "odds_ratio", "visits_with_term"
    )
