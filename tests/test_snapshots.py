"""Tests for page snapshot scenarios, exports, profiling, version scoring and clustering."""

import json
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitedelta import Versions
from sitedelta.operators import clusters, profile, snapshots, verdict
from sitedelta.operators.snapshots import ScaleRule
from sitedelta.plans import logs, pages
from sitedelta.plans.shop import load
from tests.checks import assert_rows
from tests.samples import SNAPSHOT_COUNTS, SNAPSHOT_DOUBLES, make_df, snapshot


def table(spark, *rows):
    return make_df(spark, "page_snapshots", rows)


def test_scale_rules_compound_and_preserve_unmatched_rows(spark):
    df = spark.createDataFrame(
        [("a", -7), ("b", 2**62 + 1), (None, 3)], "page string, n long"
    )
    rules = [
        ScaleRule(F.col("page") == "a", "n", 0.5),
        ScaleRule(F.col("n") == -7, "n", 3),
    ]
    assert_rows(
        snapshots.scale_where(df, rules), [("a", -10), ("b", 2**62 + 1), (None, 3)]
    )
    with pytest.raises(ValueError, match="absent"):
        snapshots.scale_where(df, [ScaleRule(F.lit(True), "absent", 2)])


def test_prompt_placeholder_must_match_a_column(spark):
    with pytest.raises(ValueError, match="visits_a"):
        snapshots.page_prompts(table(spark), "{page}: {visits_a}")


def test_identical_changes_are_not_outliers(spark):
    rows = [
        snapshot(f"p{n}", v, clicks=c)
        for n in range(50)
        for v, c in (("v1", 10), ("v2", 11))
    ]
    assert snapshots.find_outlier_changes(table(spark, *rows)).isEmpty()


def test_json_export_round_trips_rows(spark, data_dir):
    def finite_or_none(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    rows = pq.read_table(f"{data_dir}/page_snapshots.parquet").to_pylist()
    records = [
        row.record for row in pages.records_json_export(spark, data_dir).collect()
    ]
    expected = Counter(
        repr({name: finite_or_none(value) for name, value in row.items()})
        for row in rows
    )
    assert Counter(repr(json.loads(record)) for record in records) == expected
    assert not any("\\u04" in record for record in records)


def test_profile_matches_source_files(spark, data_dir):
    expected = []
    for name in logs.REQUIRED_COLUMNS:
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
        versions = ",".join(sorted(set(arrow_table["version"].to_pylist())))
        expected += [
            (
                name,
                column,
                position,
                arrow_table[column].null_count,
                *arrow_table.shape,
                versions,
            )
            for position, column in enumerate(arrow_table.column_names, start=1)
        ]
    assert_rows(logs.table_profile(spark, data_dir).drop("data_type"), expected)


def test_profile_lists_missing_required_columns(spark):
    assert_rows(
        profile.table_profile(spark.range(3), "t", required=["id", "version"]),
        [
            ("t", "id", 1, "bigint", 0, 3, 1, ""),
            ("t", "version", None, "missing", None, 3, 1, ""),
        ],
    )


def test_verdict_weights_pages_by_traffic(spark):
    rows = [snapshot(page, "v1") for page in "ab"]
    rows += [snapshot(page, "v2", bounce_rate=0.1) for page in "ab"]
    rows += [snapshot("home", "v1", sessions=800)]
    rows += [snapshot("home", "v2", sessions=800, bounce_rate=0.9)]
    scorecard_df = verdict.build_scorecard(table(spark, *rows))
    assert ("bounce_rate", 2, 3, 2, 1, 0, -60.0) in scorecard_df.collect()
    reason = (
        "v1 gives the better experience. "
        "v2 loses most in bounce_rate (better on 2 pages, worse on 1)."
    )
    assert_rows(
        verdict.pick_winner(scorecard_df),
        [("v1", round(-120 / 19, 6), 2, 1, 0, reason)],
    )


def test_verdict_is_independent_of_baseline_version(spark, shop_dir):
    swapped = Versions("v2", "v1")
    scorecard_df = verdict.build_scorecard(
        load(spark, shop_dir, "page_snapshots"), versions=swapped
    )
    winner = pages.winning_version_verdict(spark, shop_dir).first().winning_version
    assert (
        verdict.pick_winner(scorecard_df, swapped).first().winning_version
        == winner
        != "tie"
    )


def test_verdict_signals_cover_every_measure():
    used_measures = {
        name for signal in verdict.SIGNALS for name in (signal.measure, signal.per)
    }
    assert used_measures == {None, *SNAPSHOT_COUNTS, *SNAPSHOT_DOUBLES}


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({"funnel_step_2": 10}, ("v1", 0)),
        ({"bounce_rate": 0.61}, ("v1", 0)),
        ({"clicks": 9}, ("tie", 1)),
    ],
)
def test_single_change_gives_same_verdict_for_either_baseline(spark, change, expected):
    df = table(spark, snapshot("a", "v1"), snapshot("a", "v2", **change))
    for versions in (Versions("v1", "v2"), Versions("v2", "v1")):
        result_df = verdict.pick_winner(
            verdict.build_scorecard(df, versions=versions), versions
        )
        assert_rows(result_df.select("winning_version", "neutral_findings"), [expected])


def test_verdict_is_tie_without_findings(spark, empty_dir):
    expected = [("tie", 0.0, 0, 0, 0, "Neither gives the better experience.")]
    assert_rows(pages.winning_version_verdict(spark, empty_dir), expected)


def test_clusters_are_compact_consistent_and_deterministic(spark, shop_dir):
    result_df = pages.page_behaviour_clusters(spark, shop_dir)
    source_pdf = (
        pq.read_table(f"{shop_dir}/page_snapshots.parquet")
        .to_pandas()
        .drop_duplicates()
    )
    merged_pdf = source_pdf.merge(
        result_df.toPandas(), on=["version", "page"], validate="1:1"
    )
    is_finite = np.isfinite(merged_pdf[list(clusters.BEHAVIOUR_FEATURES)]).all(axis=1)
    assert (
        len(merged_pdf) == len(source_pdf)
        and (merged_pdf.cluster_no.notna() == is_finite).all()
    )

    points = merged_pdf.loc[is_finite, list(clusters.BEHAVIOUR_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = merged_pdf.cluster_no[is_finite].to_numpy(int)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.allclose(assigned_distances, merged_pdf.distance[is_finite])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.35 * (points**2).sum()

    repartitioned_df = load(spark, shop_dir, "page_snapshots").repartition(5)
    assert_rows(clusters.behaviour_clusters(repartitioned_df), result_df.collect())


def test_clustering_handles_too_few_or_identical_pages(spark):
    invalid_row = snapshot("b", "v1", exit_rate=float("inf"))
    df = table(
        spark, snapshot("a", "v1"), snapshot("a", "v2"), invalid_row, invalid_row
    )
    expected = [("v1", "a", 0, 0.0), ("v2", "a", 0, 0.0), ("v1", "b", None, None)]
    assert_rows(clusters.behaviour_clusters(df), expected)
    assert_rows(clusters.behaviour_clusters(table(spark, invalid_row)), expected[2:])
