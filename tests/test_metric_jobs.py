"""Tests for the metric, comparison and end-to-end jobs using a small, hand-verifiable log."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitedelta import Site, Versions
from sitedelta.jobs import comparisons, findings, metrics
from sitedelta.operators import compare, site
from sitedelta.operators.findings import with_severity
from sitedelta.sources.logs import HITS, VISITS, load_exports
from sitedelta.sources.tables import read_table
from tests.checks import assert_rows
from tests.samples import SHOP, arrow_table, make_df, hit, snapshot, visit, write_tables

A, B, C = (f"{SHOP}/{name}" for name in "abc")
PROMO = "http://shop.example.com/promo"
FOREIGN = "https://other.example.org/x"
VISIT_ROWS = [
    visit(n, version, **dict(zip(metrics.GOAL_VISIT_COLUMNS, values)))
    for n, (version, *values) in enumerate(
        [
            ("v1", '["1"]', 1, 0, A, A, "[]"),
            ("v1", '["2","3","18446744073709551615"]', 0, 90, A, C, "[7,7,8]"),
            ("v1", '["x"]', 1, 30, PROMO, None, "[7]"),
            ("v1", "[]", 0, None, None, None, "[7]"),
            ("v1", None, 0, 10, FOREIGN, FOREIGN, None),
            ("v2", "[4,5]", 1, 60, B, A, "[7,9]"),
            ("v2", '["6"]', 0, 0, A, B, "[]"),
        ]
    )
]
HIT_ROWS = [
    hit(n, url, client_id=client_id, version=version, page_view_id=page_view_id)
    for n, (version, page_view_id, url, client_id) in enumerate(
        [
            ("v1", 1, A, 10),
            ("v1", 2, A, 11),
            ("v1", None, C, 11),
            ("v1", 4, C, 11),
            ("v1", 5, None, None),
            ("v1", 6, FOREIGN, 12),
            ("v2", 7, B, 10),
            ("v2", 8, A, 10),
            ("v2", 9, A, 13),
        ]
    )
]
FULL_METRICS = [
    (
        "v1",
        5,
        6,
        4,
        2,
        40.0,
        40.0,
        1.2,
        60.0,
        2,
        3,
        60.0,
        1.5,
        1.25,
        1.2,
        26.0,
        A,
        "unknown",
        4,
    ),
    ("v2", 2, 3, 2, 1, 50.0, 50.0, 1.5, 50.0, 1, 1, 50.0, 1.5, 1.0, 1.5, 30.0, A, A, 3),
]


@pytest.fixture
def logs(tmp_path):
    write_tables(tmp_path, visits=VISIT_ROWS, hits=HIT_ROWS)
    return str(tmp_path / "visits.parquet"), str(tmp_path / "hits.parquet")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def write_raw_export(path, log_spec, table):
    raw_table = table.select(list(log_spec.raw_names)).rename_columns(
        log_spec.raw_names
    )
    pq.write_table(raw_table.append_column("ym:undeclared", table["version"]), path)
    return str(path)


def table_for_version(name, rows, version):
    return arrow_table(name, [row for row in rows if row["version"] == version])


def test_site_job_writes_both_tables_and_is_idempotent(spark, logs, out):
    metrics.run_site_metrics(spark, *logs, out)
    Path(out, "full_metrics", "part-left-by-a-stop.parquet").write_text("half written")
    metrics.run_site_metrics(spark, *logs, out)
    assert_rows(read_table(spark, f"{out}/full_metrics"), FULL_METRICS)
    key_metrics = read_table(spark, f"{out}/advanced_metrics").collect()
    assert [row.metric for row in key_metrics] == list(site.KEY_METRICS)
    assert ("visits_per_user", 1.25, 1.0) in key_metrics


def test_site_job_reads_raw_exports_with_string_durations(spark, tmp_path, out):
    v1_table = table_for_version("visits", VISIT_ROWS, "v1").drop_columns(
        "visit_duration"
    )
    v1_table = v1_table.append_column(
        "visit_duration", pa.array(["NaN", "89.5", "30.5", "n/a", "10"])
    )
    visits = {
        "v1": write_raw_export(tmp_path / "old", VISITS, v1_table),
        "v2": write_raw_export(
            tmp_path / "new", VISITS, table_for_version("visits", VISIT_ROWS, "v2")
        ),
    }
    hits = {
        v: write_raw_export(tmp_path / v, HITS, table_for_version("hits", HIT_ROWS, v))
        for v in visits
    }
    assert_rows(metrics.run_site_metrics(spark, visits, hits, out), FULL_METRICS)


def test_jobs_reject_invalid_input_before_writing(spark, logs, out):
    visits_path, hits_path = logs
    with pytest.raises(FileNotFoundError):
        metrics.run_site_metrics(spark, visits_path, f"{hits_path}.absent", out)
    with pytest.raises(ValueError, match="page_view_id, url, client_id"):
        metrics.run_goal_metrics(spark, visits_path, visits_path, out)
    with pytest.raises(ValueError, match="goal_id, avg_steps, avg_duration_sec$"):
        comparisons.run_goal_comparison(spark, visits_path, out)
    assert not Path(out).exists()


def test_url_job_partitions_output_by_version(spark, logs, out):
    metrics.run_url_metrics(
        spark, *logs, out, Site(pattern="^https?://shop[.]"), top_n=3
    )
    assert_rows(
        read_table(spark, f"{out}/url_metrics/version=v1"),
        [(A, 2, 2, 1, 50.0, 1.0), (C, 2, 0, 0, 0.0, 0.0), (PROMO, 0, 1, 1, 100.0, 0.0)],
    )
    assert_rows(read_table(spark, f"{out}/full_metrics"), FULL_METRICS)


def test_goal_metrics_and_comparison_jobs(spark, logs, out):
    metrics.run_goal_metrics(spark, *logs, out)
    common_goals_path = f"{out}/goal_stats_common_v1_v2"
    expected = [(Decimal(7), 1.75, 70.0, "v1"), (Decimal(7), 2.0, 60.0, "v2")]
    assert_rows(read_table(spark, common_goals_path), expected)
    assert read_table(spark, f"{out}/goal_stats/version=v2").count() == 2
    totals = [
        row[:4] for row in sorted(read_table(spark, f"{out}/full_metrics").collect())
    ]
    assert totals == [("v1", 5, 2.0, 75.0), ("v2", 2, 2.0, 60.0)]

    comparisons.run_goal_comparison(spark, common_goals_path, out, threshold=14)
    assert_rows(read_table(spark, f"{out}/counts"), [(1, 1)])


def test_site_comparison_writes_counts_and_input_profile(spark, logs, out):
    metrics.run_site_metrics(spark, *logs, out)
    changes = comparisons.run_site_comparison(
        spark, f"{out}/full_metrics", out
    ).collect()
    assert ("visits_per_user", 1.25, 1.0, -20.0, False) in changes
    assert_rows(read_table(spark, f"{out}/counts"), [(16, 11)])
    profile = read_table(spark, f"{out}/profile").drop("table_name").collect()
    assert ("bounce_rate", 7, "double", 0, 2, 19, "v1,v2") in profile


def test_metric_changes_match_reference_values_exactly(spark):
    # Site metrics for two versions, with the expected percent change and severity.
    expected = [
        ("unique_users", 466010.0, 669032.0, 43.56601789661166, "serious"),
        ("new_users", 460069.0, 669254.0, 45.468179773034045, "serious"),
        (
            "new_user_rate",
            37.01505482233829,
            46.73975974126197,
            26.272296409121875,
            "minor",
        ),
        (
            "bounce_rate",
            7.550984613701239,
            9.687032299652273,
            28.288333180750787,
            "minor",
        ),
        ("visits_depth_1", 93853.0, 138706.0, 47.79069395757195, "serious"),
        (
            "hits_per_user",
            12.626274114289393,
            9.700124956653791,
            -23.17508024258734,
            "minor",
        ),
        ("top_pages_count", 1090504.0, 1946722.0, 78.51580553578896, "critical"),
    ]
    names, before, after, *_ = zip(*expected)
    df = spark.createDataFrame([("new", *after), ("old", *before)], ["version", *names])
    graded_df = with_severity(
        compare.as_findings(compare.compare_metrics(df, [], Versions("old", "new")))
    )
    assert graded_df.drop("significant", "magnitude", "direction").collect() == expected


def test_comparison_accepts_numeric_and_boolean_columns_with_any_name(spark):
    rows = [("v1", "a", True, Decimal("2.5")), ("v2", "b", False, Decimal("5"))]
    df = spark.createDataFrame(rows, ["version", "note", "on", "p.50"])
    expected = [("on", 1.0, 0.0, -100.0, True), ("p.50", 2.5, 5.0, 100.0, True)]
    assert_rows(compare.compare_metrics(df), expected)
    assert_rows(compare.compare_metrics(df, versions=Versions("v1", "v9")), [])
    assert_rows(site.key_metrics(df, ["absent"]), [("absent", 0.0, 0.0)])


def test_comparison_rejects_duplicate_keys(spark):
    rows = [(7, 1.0, 1.0, "v1")] * 2
    with pytest.raises(Exception, match='conflicting rows for the key {"goal_id":7}'):
        compare.compare_goals(
            spark.createDataFrame(rows, compare.GOAL_STATS_COLUMNS)
        ).count()


def test_page_comparison_allows_exact_duplicates_but_rejects_conflicts(
    spark, tmp_path, out
):
    rows = [snapshot("a", "v1"), snapshot("a", "v1"), snapshot("a", "v2", clicks=50)]
    make_df(spark, "page_snapshots", rows).write.parquet(f"{tmp_path}/pages")
    changes_df = comparisons.run_page_comparison(spark, f"{tmp_path}/pages", out)
    assert_rows(
        changes_df.filter("significant"), [("a", "clicks", 100.0, 50.0, -0.5, True)]
    )

    conflicting_df = make_df(
        spark, "page_snapshots", [snapshot("a", "v1", clicks=None)]
    )
    conflicting_df.write.parquet(f"{tmp_path}/pages", mode="append")
    with pytest.raises(Exception, match="conflicting rows"):
        comparisons.run_page_comparison(spark, f"{tmp_path}/pages", out)


def test_load_exports_overwrites_only_given_versions(spark, tmp_path, out):
    def export_hits(name, *ids):
        table = arrow_table("hits", map(hit, ids)).drop_columns("watch_id")
        uint64_table = table.append_column("watch_id", pa.array(ids, pa.uint64()))
        return write_raw_export(tmp_path / name, HITS, uint64_table)

    initial_exports = {
        "1.10": export_hits("a", 2**64 - 1),
        "b/я:1": export_hits("b", 1, 1),
    }
    load_exports(spark, HITS, initial_exports | {"c": export_hits("c", 5)}, out)
    with pytest.raises(FileNotFoundError):
        load_exports(
            spark, HITS, {"1.10": export_hits("d"), "c": f"{tmp_path}/absent"}, out
        )
    loaded_df = load_exports(
        spark, HITS, {"b/я:1": export_hits("e", 2), "c": export_hits("f")}, out
    )
    assert loaded_df.columns == [*HITS.raw_names, "version"]
    expected = [("1.10", Decimal(2**64 - 1)), ("b/я:1", Decimal(2))]
    assert_rows(loaded_df.select("version", "watch_id"), expected)


def test_load_exports_parses_timestamps_and_rejects_type_mismatches(
    spark, tmp_path, out
):
    def export_hits(name, column, values):
        table = arrow_table("hits", [hit(1), hit(2)]).drop_columns(column)
        return write_raw_export(
            tmp_path / name, HITS, table.append_column(column, pa.array(values))
        )

    string_ts_path = export_hits("a", "ts", ["2024-03-10 02:30:00", "soon"])
    loaded_df = load_exports(spark, HITS, {"v1": string_ts_path}, out)
    assert_rows(loaded_df.select("ts"), [(datetime(2024, 3, 10, 2, 30),), (None,)])
    with pytest.raises(ValueError, match="client_id"):
        load_exports(
            spark, HITS, {"v2": export_hits("b", "client_id", ["x", "y"])}, out
        )


def test_numeric_version_labels_are_read_as_strings(spark, out):
    make_df(spark, "hits", [hit(1, version="1.10")]).write.parquet(
        out, partitionBy="version"
    )
    assert read_table(spark, out).first().version == "1.10"


def test_pipeline_resumes_after_interruption(spark, logs, out, monkeypatch):
    def read_markers():
        paths = Path(out).glob(f"*/{findings.COMPLETION_MARKER}")
        return {path.parent.name: path.read_text() for path in paths}

    def fail_after_partial_write(_, path):
        Path(path).mkdir()
        Path(path, "part-0.json").write_text(
            '{"analysis": [{"goal_id": 1, "metrics": [{}]}]}'
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(findings, "_write_goal_reports", fail_after_partial_write)
        findings.run_graded_findings(spark, *logs, out)
    initial_markers = read_markers()
    assert "goal_changes" in initial_markers and "goal_reports" not in initial_markers

    resumed_rows = findings.run_graded_findings(spark, *logs, out).collect()
    assert initial_markers.items() <= read_markers().items()
    assert len(resumed_rows) == 11
    assert (
        "site",
        "site",
        "total_visits",
        5.0,
        2.0,
        60.0,
        "serious",
        "-",
    ) in resumed_rows

    low_threshold_df = findings.run_graded_findings(spark, *logs, out, threshold=14)
    assert low_threshold_df.filter("scope = 'goal' AND subject = '7'").count() == 2
    assert read_markers()["goal_metrics"] == initial_markers["goal_metrics"]
    assert read_markers()["goal_changes"] != initial_markers["goal_changes"]


def test_detects_modified_input_with_same_file_size(spark, tmp_path, out):
    def run_pipeline(duration_sec):
        rows = [
            visit(1, "v1", visit_duration=100),
            visit(2, "v2", visit_duration=duration_sec),
        ]
        write_tables(tmp_path)
        path = tmp_path / "visits.parquet"
        pq.write_table(arrow_table("visits", rows), path, compression="none")
        graded_df = findings.run_graded_findings(
            spark, str(path), f"{tmp_path}/hits.parquet", out
        )
        return path.stat().st_size, tuple(
            graded_df.select("version_b", "status", "direction").first()
        )

    size, finding = run_pipeline(200)
    assert finding == (200.0, "critical", "+") and run_pipeline(50) == (
        size,
        (50.0, "serious", "-"),
    )
