"""Tests for overwrites, releases, schema merging and observed metrics. Bad inputs are synthetic."""

import os
import uuid
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from sitedelta.jobs import comparisons, intake, metrics, refresh, releases
from sitedelta.operators import snapshots
from sitedelta.operators.profile import table_profile
from sitedelta.operators.tally import ObservedMetrics
from sitedelta.plans.shop import SHOP, load, log_paths, table_path
from sitedelta.sources import files, schemas
from sitedelta.sources.logs import VISITS, read_log
from sitedelta.sources.releases import Releases
from sitedelta.sources.reports import read_report, write_report
from sitedelta.sources.tables import read_table, write_table
from tests.checks import assert_rows
from tests.samples import arrow_table, make_df, hit, visit, write_tables


def make_failing_df(spark):
    return spark.range(9).select(
        F.when(F.col("id") < 8, "new").otherwise(F.raise_error("stop"))
    )


def make_failing_writer(table_name):
    def write(df, path, *args, **options):
        if path.endswith(table_name):
            raise InterruptedError
        return write_table(df, path, *args, **options)

    return write


def test_failed_write_preserves_previous_table_and_report(spark, tmp_path):
    write_table(spark.range(2), f"{tmp_path}/table")
    write_report(spark.range(1), f"{tmp_path}/report", ["id"])
    with pytest.raises(Exception, match="stop"):
        write_table(make_failing_df(spark), f"{tmp_path}/table")
    with pytest.raises(Exception, match="stop"):
        write_report(make_failing_df(spark).toDF("id"), f"{tmp_path}/report", ["id"])
    assert_rows(read_table(spark, f"{tmp_path}/table"), [(0,), (1,)])
    assert (
        '{"id":0}' in read_report(spark, f"{tmp_path}/report", "metrics").first().body
    )


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_interrupted_commit_leaves_complete_table(spark, tmp_path, renames):
    path = f"{tmp_path}/table"
    remaining_renames = iter(range(renames))

    def rename_or_interrupt(*args, original_rename=files.rename):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        original_rename(*args)

    initial_df = write_table(spark.range(1), path)
    with mock.patch.object(files, "rename", rename_or_interrupt), pytest.raises(
        InterruptedError
    ):
        write_table(initial_df.select((F.col("id") + 1).alias("id")), path)
    assert_rows(read_table(spark, path), [(renames // 2,)])
    assert_rows(write_table(spark.range(2, 3), path), [(2,)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/_replaced/table/*"),
        zip(range(renames // 2 + 1)),
    )


def test_job_interrupted_on_last_write_replaces_no_tables(spark, awkward_dir, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/full_metrics")
    with mock.patch.object(
        metrics, "write_table", make_failing_writer("advanced_metrics")
    ):
        with pytest.raises(InterruptedError):
            metrics.run_site_metrics(spark, *log_paths(awkward_dir), str(tmp_path))
    assert_rows(read_table(spark, f"{tmp_path}/full_metrics"), [(0,)])
    assert os.listdir(tmp_path) == ["full_metrics"]


@pytest.mark.parametrize(
    ("first", "last"), [("robots", "summary"), ("unreadable", "column_types")]
)
def test_ingestion_interrupted_on_last_write_replaces_no_tables(
    spark, empty_dir, tmp_path, first, last
):
    write_table(spark.range(1), f"{tmp_path}/{first}")
    with mock.patch.object(intake, "write_table", make_failing_writer(last)):
        with pytest.raises(InterruptedError):
            if first == "robots":
                intake.filter_robots(spark, *log_paths(empty_dir), str(tmp_path))
            else:
                intake.ingest_typed_cells(
                    load(spark, empty_dir, "goal_workbooks"), str(tmp_path)
                )
    assert_rows(read_table(spark, f"{tmp_path}/{first}"), [(0,)])
    assert os.listdir(tmp_path) == [first]


def test_release_is_atomic_idempotent_and_accepts_mixed_duration_types(spark, tmp_path):
    _, hits_path = log_paths(
        write_tables(tmp_path, hits=[hit(1, "https://shop.example.com/")])
    )
    (visits_dir := tmp_path / "visits").mkdir()
    pq.write_table(
        arrow_table("visits", [visit(visit_duration=10)]), visits_dir / "0.parquet"
    )
    job_args = (spark, str(visits_dir), hits_path, f"{tmp_path}/out", SHOP)
    output_dir = f"{tmp_path}/out"
    first_release = releases.publish_metrics(*job_args)
    store = Releases(spark, output_dir)

    late_visits = arrow_table("visits", [visit(2), visit(3)]).drop_columns(
        "visit_duration"
    )
    pq.write_table(
        late_visits.append_column("visit_duration", [["80", "n/a"]]),
        visits_dir / "1.parquet",
    )
    with mock.patch.object(releases, "write_table", make_failing_writer("url_metrics")):
        with pytest.raises(InterruptedError):
            releases.publish_metrics(*job_args)
    assert store.get() == first_release and store.obsolete_folders() == []

    second_release = releases.publish_metrics(*job_args)
    assert (
        second_release.number == 2
        and releases.publish_metrics(*job_args) == second_release
    )
    assert len(
        store.obsolete_folders()
    ) == 1 and first_release.location in store.obsolete_folders(1)
    changes_df = releases.compare_releases(store.get(1), second_release)
    duration_df = changes_df.filter("metric = 'session_duration_sec'").drop("metric")
    assert_rows(duration_df, [("full_metrics", "v1", "site", 10.0, 30.0, "restated")])


def test_slower_concurrent_publisher_fails(spark, tmp_path):
    store = Releases(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.get()
    with pytest.raises(FileExistsError), store.publishing("slow"):
        with store.publishing("fast"):
            pass
    assert store.get().made_from == "fast"


@pytest.mark.parametrize(
    ("types", "common"),
    [
        ("boolean int bigint", "bigint"),
        ("bigint decimal(20,0)", "decimal(20,0)"),
        ("int decimal(5,2)", "decimal(12,2)"),
        ("int float", "double"),
        ("bigint double", "string"),
        ("decimal(38,0) decimal(5,2)", "string"),
        ("date timestamp_ntz", "timestamp_ntz"),
        ("timestamp timestamp_ntz", None),
        ("array<int> string", None),
    ],
)
def test_common_type_widens_losslessly(types, common):
    assert schemas.common_type(set(types.split())) == common


@pytest.mark.parametrize("python_can_open", [True, False])
def test_files_with_different_schemas_merge_losslessly(
    spark, tmp_path, monkeypatch, python_can_open
):
    def stub_unreadable_footers(batches):
        return (
            batch.append_column("layout", pa.nulls(len(batch), "string"))
            for batch in batches
        )

    if not python_can_open:
        monkeypatch.setattr(schemas, "_footers", stub_unreadable_footers)
    columns_by_file = {
        "version=1.10/a [1] é.parquet": {
            "id": [-1],
            "seconds": [2**53 + 1],
            "day": [date.max],
        },
        "version=1.10/b.parquet": {
            "seconds": ["n/a"],
            "id": pa.array([2**64 - 1], pa.uint64()),
        },
        "version=2/c.parquet": {
            "id": [3],
            "day": [datetime(2024, 3, 10, 2, 30)],
            "new": [True],
        },
    }
    for name, columns in columns_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    assert_rows(
        read_table(spark, str(tmp_path)).select(
            "version", "id", "seconds", F.hour("day"), "new"
        ),
        [
            ("1.10", Decimal(-1), str(2**53 + 1), 0, None),
            ("1.10", Decimal(2**64 - 1), "n/a", None, None),
            ("2", Decimal(3), None, 2, True),
        ],
    )
    pq.write_table(pa.table({"id": [[1]]}), tmp_path / "version=2/d.parquet")
    with pytest.raises(ValueError, match=r"do not mix: id \(array<bigint> and"):
        read_table(spark, str(tmp_path))


def test_read_log_handles_mixed_integer_and_string_durations(spark, tmp_path):
    for file_no, durations in enumerate(
        [[7, None], ["1.5", "soon"], pa.array([-2], pa.int32())]
    ):
        pq.write_table(
            pa.table({"ym:s:visitDuration": durations}), tmp_path / f"{file_no}.parquet"
        )
    result_df = read_log(spark, VISITS, {"v1": str(tmp_path)}, ["visit_duration"]).drop(
        "version"
    )
    assert_rows(result_df, zip([7.0, None, 1.5, None, -2.0]))


def test_upsert_warns_on_corrected_export_and_rejects_type_mismatch(
    spark, tmp_path, caplog
):
    for seconds in (200, 50):
        export_df = make_df(spark, "visits", [visit(visit_duration=seconds)])
        assert (
            refresh.upsert_visits(export_df, str(tmp_path)).first().visit_duration
            == 200
        )
        assert ("2024-03-11/visits/v1" in caplog.text) == (seconds == 50)
    with pytest.raises(ValueError, match="visit_duration"):
        refresh.upsert_visits(
            export_df.withColumn("visit_duration", F.lit("9")), str(tmp_path)
        )


def test_counts_and_profile_add_no_scans_or_shuffles(spark, shop_dir, tmp_path):
    def count_spark_jobs(action):
        group_id = uuid.uuid4().hex
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
        action()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(tracker.getJobIdsForGroup(group_id))

    source_path = table_path(shop_dir, "page_snapshots")
    df = read_table(spark, source_path)
    changes_df = snapshots.compare_pages(df)
    assert count_spark_jobs(lambda: write_table(changes_df, f"{tmp_path}/alone")) == 2
    # Three extra jobs: one reads the Parquet footers, and two write the counts and profile tables.
    assert (
        count_spark_jobs(
            lambda: comparisons.run_page_comparison(spark, source_path, str(tmp_path))
        )
        == 5
    )
    page_counts = [
        changes_df.filter(c).select("page").distinct().count()
        for c in ("true", "significant")
    ]
    assert_rows(read_table(spark, f"{tmp_path}/counts"), [page_counts])
    assert_rows(
        read_table(spark, f"{tmp_path}/profile"),
        table_profile(df, source_path).collect(),
    )


def test_observed_metrics_are_recomputed_if_task_reports_twice(spark):
    observed = ObservedMetrics(spark.range(10), F.sum("id").alias("total"))
    observed.rows.collect()
    assert (
        "Aggregate" not in observed.totals()._jdf.queryExecution().analyzed().toString()
    )
    double_counted = {"total": 90, "tally_opens_partition": False}
    with mock.patch.object(Observation, "get", double_counted):
        assert_rows(observed.totals(), [(45,)])
    assert_rows(observed.totals(), [(45,)])
