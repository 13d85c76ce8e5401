"""Tests for incremental batch and streaming tables, including recovery from commit failures."""

import itertools
import os
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sitedelta.jobs import refresh
from sitedelta.operators import findings, goals, site, skew, urls
from sitedelta.plans import audience, logs
from sitedelta.plans.shop import SHOP, load, load_logs
from sitedelta.sources import files
from sitedelta.sources.incremental import IncrementalTable
from sitedelta.sources.logs import HITS, VISITS
from sitedelta.sources.reports import SAVED_REPORT_SCHEMA
from sitedelta.streaming import hits, redirects, totals
from sitedelta.streaming.arrivals import read_parquet_stream, result_table
from tests.checks import parse_id, assert_matches_sql, assert_rows, parse_list
from tests.samples import START, arrow_table, make_df, hit, visit

SCHEMAS = {
    "visits": VISITS.schema,
    "hits": HITS.schema,
    "saved_reports": SAVED_REPORT_SCHEMA,
}


@pytest.fixture
def despite_stops(monkeypatch):
    """Retry a job, injecting failures just before its second commit and after the next two."""
    create_text = files.create_text
    attempts = itertools.count(1)

    def flaky_create_text(*args):
        attempt = next(attempts)
        if attempt != 2:
            create_text(*args)
        if attempt in (2, 3, 4):
            raise InterruptedError

    def run_with_retries(job):
        for failure_count in range(4):
            try:
                result = job()
                assert failure_count > 0
                return result
            except (InterruptedError, StreamingQueryException) as error:
                assert "InterruptedError" in repr(error) + str(error)

    monkeypatch.setattr(files, "create_text", flaky_create_text)
    return run_with_retries


def write_input_file(directory, batch_id, table):
    directory.mkdir(exist_ok=True)
    pq.write_table(table, directory / f"{batch_id}.parquet")
    os.utime(directory / f"{batch_id}.parquet", (1000 + batch_id, 1000 + batch_id))


@pytest.fixture
def arriving(spark, awkward_dir, tmp_path):
    """Stream an edge-case table as one empty batch followed by three out-of-order batches."""

    def create_stream(name):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        write_input_file(tmp_path / name, 0, table.slice(0, 0))
        for i in range(3):
            write_input_file(
                tmp_path / name, i + 1, table.take(list(range(i, len(table), 3)))
            )
        return read_parquet_stream(
            spark, str(tmp_path / name), SCHEMAS[name], files_per_batch=1
        )

    return create_stream


@pytest.fixture
def streamed(spark, tmp_path, despite_stops):
    def run_stream(start_query, *args):
        despite_stops(lambda: start_query(*args, f"{tmp_path}/out").awaitTermination())
        return result_table(spark, f"{tmp_path}/out").read()

    return run_stream


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    parity = F.col("id") % 2
    table.commit(spark.range(4), "first", parity)
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.commit(failing_df, "second", parity, replace=["0", "1"])

    reopened = IncrementalTable(spark, str(tmp_path))
    assert reopened.progress == "first" and reopened.read().count() == 4
    reopened.commit(spark.range(11, 12), "second", parity, replace=["0"])
    assert_rows(reopened.read(), [(1,), (3,), (11,)])
    assert_rows(reopened.read_last(), [(11,)])
    assert [Path(folder).name for folder in reopened.obsolete_folders()][0] == "slice=0"
    active_files = reopened.read().inputFiles()
    assert not any(
        folder in path
        for folder in reopened.obsolete_folders()
        for path in active_files
    )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        IncrementalTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.commit(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.commit(spark.range(2))


def test_upsert_handles_restarts_and_out_of_order_batches(
    spark, awkward_dir, tmp_path, despite_stops
):
    visits_df = load(spark, awkward_dir, "visits")
    refresh.upsert_visits(visits_df.filter("export_date = '2024-03-20'"), str(tmp_path))
    current_df = despite_stops(
        lambda: refresh.upsert_visits(visits_df, str(tmp_path), 1)
    )
    assert_matches_sql(current_df, logs.LATEST_VISITS_SQL, awkward_dir)
    rerun_df = refresh.upsert_visits(visits_df, str(tmp_path))
    assert set(rerun_df.inputFiles()) == set(current_df.inputFiles())


def test_daily_metrics_handle_restarts_and_batch_size_changes(
    spark, awkward_dir, tmp_path, despite_stops
):
    tables = load_logs(spark, awkward_dir)
    batch_sizes = itertools.cycle([1, 2])
    daily_df = despite_stops(
        lambda: refresh.refresh_daily_metrics(*tables, str(tmp_path), next(batch_sizes))
    )
    assert_matches_sql(daily_df, logs.DAILY_METRICS_SQL, awkward_dir)
    assert_rows(
        refresh.refresh_daily_metrics(*tables, str(tmp_path)), daily_df.collect()
    )


def test_late_hit_rewrites_only_its_hourly_partition(spark, tmp_path):
    def process_new_files():
        stream = read_parquet_stream(spark, f"{tmp_path}/in", HITS.schema)
        totals.track_hourly_url_hits(
            stream, SHOP, f"{tmp_path}/out", None, 24
        ).awaitTermination()
        return result_table(spark, f"{tmp_path}/out")

    url = f"https://{SHOP.host}/"
    write_input_file(
        tmp_path / "in", 1, arrow_table("hits", [hit(1, url), hit(2, url, 7200)])
    )
    process_new_files()
    write_input_file(tmp_path / "in", 2, arrow_table("hits", [hit(3, url, 5)]))
    table = process_new_files()
    assert table.last_slices == {"2024-03-10_1"} and len(table.obsolete_folders()) == 1
    assert_rows(table.read().select("page_hits"), [(1,), (2,)])


def test_refresh_accepts_late_visits_but_rejects_changes_to_closed_export(
    spark, tmp_path
):
    def refresh_metrics(*rows):
        tables = make_df(spark, "visits", rows), make_df(spark, "hits", [hit(1)])
        daily_df = refresh.refresh_daily_metrics(*tables, str(tmp_path))
        return daily_df.select("version", "total_visits", "total_hits")

    versions = ["v1", "v1", "v2"]
    visits = [
        visit(n, version, visit_date=START.date()) for n, version in enumerate(versions)
    ]
    assert_rows(refresh_metrics(), [("v1", 0, 1)])
    assert_rows(refresh_metrics(*visits[:2]), [("v1", 2, 1)])
    assert_rows(refresh_metrics(*visits), [("v1", 2, 1), ("v2", 1, 0)])
    with pytest.raises(ValueError, match="2024-03-11/visits/v2"):
        refresh_metrics(*visits, visits[2])


def test_late_hit_without_visits_updates_daily_metrics(spark, tmp_path):
    tables = make_df(spark, "visits", []), make_df(
        spark, "hits", [hit(1), hit(2, export_day=5)]
    )
    daily_df = refresh.refresh_daily_metrics(
        *tables, str(tmp_path), exports_per_batch=1
    )
    assert_rows(daily_df.select("total_hits", "unique_users"), [(2, 1)])


def test_upsert_for_existing_date_rewrites_only_affected_files(spark, tmp_path):
    def upsert(rows):
        return refresh.upsert_visits(
            make_df(spark, "visits", rows), str(tmp_path), key_buckets=4
        )

    rows = [visit(n, export_day=n % 2, visit_duration=1) for n in range(80)]
    files_before = set(upsert(rows).inputFiles())
    rows.append(visit(0, visit_duration=9))
    assert (
        len(files_before) == 8
        and len(files_before - set(upsert(rows).inputFiles())) == 1
    )
    current_df = upsert([*rows, visit(0, "v2")]).select(
        "visit_id", "version", "visit_duration"
    )
    assert_rows(
        current_df,
        [(0, "v1", 9), (0, "v2", None), *((n, "v1", 1) for n in range(1, 80))],
    )


def test_appends_are_compacted(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    for batch_id in range(18):
        table.commit(spark.range(batch_id, batch_id + 1), batch_id, F.lit("one"))
    assert_rows(table.read(), [(batch_id,) for batch_id in range(18)])
    assert_rows(table.read_last(), [(17,)])
    assert len(table.read().inputFiles()) == 3


def test_late_hit_rewrites_sessions_only_for_its_day_and_bucket(spark, tmp_path):
    def process_batch(batch_id, rows):
        write_input_file(tmp_path / "in", batch_id, arrow_table("hits", rows))
        stream = read_parquet_stream(spark, f"{tmp_path}/in", HITS.schema)
        hits.track_sessions(stream, f"{tmp_path}/out").awaitTermination()
        return hits.read_current_sessions(spark, f"{tmp_path}/out")

    before_df = process_batch(
        1, [hit(n, "a", n % 3 * 86400, client_id=n % 20) for n in range(60)]
    )
    after_df = process_batch(2, [hit(99, "b", 86400 + 1800)])
    assert (len(before_df.inputFiles()), after_df.count()) == (6, 60)
    assert len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 1


def test_skewed_hit_id_is_salted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 1)
    tables = {
        "visits": [
            visit(n, watch_ids="[7]" if n else "[]", ts=START, start_url="a")
            for n in range(31)
        ],
        "hits": [hit(7, f"u{n}") for n in range(20)],
    }
    for name, rows in tables.items():
        write_input_file(tmp_path / name, 0, arrow_table(name, rows))
    streams = (
        read_parquet_stream(spark, f"{tmp_path}/{name}", SCHEMAS[name])
        for name in tables
    )
    scatter = skew.HotKeys.scatter
    with mock.patch.object(
        skew.HotKeys, "scatter", autospec=True, side_effect=scatter
    ) as spy:
        redirects.track_landing_redirects(
            *streams, f"{tmp_path}/out"
        ).awaitTermination()
    assert spy.call_count == 2 and all(call.args[0] for call in spy.call_args_list)
    actual_df = (
        result_table(spark, f"{tmp_path}/out").read().select("visit_id", "hit_url")
    )
    assert_rows(actual_df, [(n, f"u{url}") for n in range(1, 31) for url in range(20)])
    landings_df = IncrementalTable(spark, f"{tmp_path}/out/landings").read()
    assert landings_df.filter("visit_id = 0").isEmpty()


def test_polling_stream_processes_new_files_while_running(spark, tmp_path):
    write_input_file(
        tmp_path / "in",
        1,
        arrow_table("hits", [hit(1, "again", export_day=9), hit(2, "b")]),
    )
    stream = read_parquet_stream(spark, f"{tmp_path}/in", HITS.schema)
    query = hits.deduplicate_hits(stream, f"{tmp_path}/out", every="1 second")
    try:
        query.processAllAvailable()
        write_input_file(
            tmp_path / "upload", 2, arrow_table("hits", [hit(1, "first"), hit(2, "b")])
        )
        (tmp_path / "upload/2.parquet").rename(tmp_path / "in/2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        result_table(spark, f"{tmp_path}/out").read().select("url"),
        [("first",), ("b",)],
    )


def test_streaming_site_totals_match_batch(spark, awkward_dir, arriving, streamed):
    expected_df = site.visit_totals(load(spark, awkward_dir, "visits"))
    actual_df = streamed(totals.track_site_totals, arriving("visits"))
    assert_rows(actual_df.select(*expected_df.columns), expected_df.collect())


def test_streaming_goal_stats_match_batch(spark, awkward_dir, arriving, streamed):
    expected_df = goals.goal_stats(load(spark, awkward_dir, "visits")).dropna(
        subset=["goal_id"]
    )
    catalog_df = load(spark, awkward_dir, "goal_catalog")
    actual_df = streamed(totals.track_goal_stats, arriving("visits"), catalog_df)
    assert_rows(actual_df.drop("goal_name"), expected_df.collect())
    assert set(actual_df.select("goal_id", "goal_name").dropna().collect()) == {
        (8, " c ")
    }


def test_streaming_hourly_hits_match_batch(spark, awkward_dir, arriving, streamed):
    expected_df = urls.hourly_url_hits(load(spark, awkward_dir, "hits"), SHOP)
    assert_rows(
        streamed(totals.track_hourly_url_hits, arriving("hits"), SHOP),
        expected_df.collect(),
    )


def test_streaming_severity_counts_match_batch(spark, awkward_dir, arriving, streamed):
    expected_df = findings.daily_severity_counts(
        load(spark, awkward_dir, "saved_reports")
    )
    actual_df = streamed(totals.track_severity_counts, arriving("saved_reports"))
    assert_rows(actual_df, expected_df.collect())


def test_streaming_hits_are_deduplicated(spark, awkward_dir, arriving, streamed):
    def nulls_last(row):
        values = row.export_date, row.ts, row.url, row.client_id, row.page_view_id
        return [(value is None, value) for value in values]

    first_by_key = {}
    for row in sorted(load(spark, awkward_dir, "hits").collect(), key=nulls_last):
        first_by_key.setdefault((row.version, row.watch_id), row)
    assert_rows(
        streamed(hits.deduplicate_hits, arriving("hits")), first_by_key.values()
    )


def test_streaming_sessions_match_sql(spark, awkward_dir, arriving, streamed, tmp_path):
    streamed(hits.track_sessions, arriving("hits"))
    actual_df = hits.read_current_sessions(spark, f"{tmp_path}/out")
    assert_matches_sql(actual_df, audience.CLIENT_SESSIONS_SQL, awkward_dir)


def test_late_hit_merges_sessions_across_midnight(spark, tmp_path):
    midnight = 81_000
    batches = [
        [hit(1, None, midnight - 1800), hit(3, "c", midnight + 1800)],
        [hit(2, "b", midnight)],
        [hit(1, "a", midnight - 1800), hit(3, None, midnight + 1800)],
    ]
    for batch_id, rows in enumerate(batches):
        write_input_file(tmp_path / "in", batch_id, arrow_table("hits", rows))
    stream = read_parquet_stream(
        spark, f"{tmp_path}/in", HITS.schema, files_per_batch=1
    )
    hits.track_sessions(stream, f"{tmp_path}/out").awaitTermination()
    (session,) = hits.read_current_sessions(spark, f"{tmp_path}/out").collect()
    assert session[-4:] == (3600, 3, "a", "c")


def test_streaming_redirects_match_brute_force(spark, awkward_dir, arriving, streamed):
    visit_rows, hit_rows = (df.collect() for df in load_logs(spark, awkward_dir))
    expected = {
        (v.version, v.visit_id, h.watch_id, v.start_url, h.url)
        for v, h in itertools.product(visit_rows, hit_rows)
        if v.version == h.version and None not in (v.ts, h.ts, v.start_url, h.url)
        if 0 <= (h.ts - v.ts).total_seconds() <= 1800 and v.start_url != h.url
        if parse_id((parse_list(v.watch_ids) or [None])[0]) == str(h.watch_id)
    }
    actual_df = streamed(
        redirects.track_landing_redirects, arriving("visits"), arriving("hits")
    )
    assert expected
    assert_rows(actual_df, expected)
