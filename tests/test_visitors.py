"""Tests for the stored clickstream and daily user counts, using synthetic data."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitedelta.jobs.clickstream import build_clickstream, read_clickstream
from sitedelta.jobs.daily_users import DailyUsers
from sitedelta.operators import clickstream, skew, user_bitmaps
from sitedelta.plans import clickstream as plans
from sitedelta.plans.shop import log_paths, table_path
from sitedelta.sources.incremental import IncrementalTable
from tests.checks import assert_matches_sql, assert_rows
from tests.samples import make_df, goal_hit, hit, visit, write_tables

SECONDS_PER_DAY = 86_400


def logs(base_dir):
    return *log_paths(base_dir), table_path(base_dir, "goal_hits")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hit_gets_first_position_in_current_visit_with_lowest_id(spark, tmp_path):
    visits = [visit(1, watch_ids="[7]"), visit(1, export_day=1, watch_ids="[8]")]
    visits += [
        visit(3, watch_ids="[7]"),
        visit(2, watch_ids='["x","007",7]', start_url="s"),
    ]
    hits = [
        hit(7, "first", 5),
        hit(7, None, 0, export_day=1),
        hit(8, "u", None),
        hit(9, "v", 5),
    ]
    goal_hits = [goal_hit(7, goal_id) for goal_id in (10, 9, None, 10)]
    write_tables(
        tmp_path,
        visits=visits,
        hits=[*hits, hit(6, client_id=None)],
        goal_hits=goal_hits,
    )
    with pytest.raises(ValueError, match="goal_id"):
        build_clickstream(spark, *logs(tmp_path)[:2], logs(tmp_path)[1], str(tmp_path))
    for _ in range(2):
        build_clickstream(spark, *logs(tmp_path), str(tmp_path), buckets=2)
    columns = [
        "watch_id",
        "url",
        "client_hit_no",
        "visit_id",
        "step_no",
        "start_url",
        "goal_list",
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/clickstream").select(columns),
        [
            (Decimal(6), None, None, None, None, None, ""),
            (Decimal(7), "first", 1, 2, 2, "s", "9,10"),
            (Decimal(9), "v", 2, None, None, None, ""),
            (Decimal(8), "u", 3, 1, 1, None, ""),
        ],
    )


def test_regular_clients_avoid_shuffle_and_skewed_clients_are_split(
    spark, shop_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 1)
    monkeypatch.setattr(skew, "shares", lambda _: 100)
    monkeypatch.setattr(clickstream, "STRETCH_HITS", 3)
    writer_session = spark.newSession()
    writer_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    build_clickstream(writer_session, *logs(shop_dir), str(tmp_path))
    clicks = read_clickstream(spark.newSession(), f"{tmp_path}/clickstream")

    client_window = Window.partitionBy("client_id", "version").orderBy("client_hit_no")
    next_url_df = clicks.ordinary.withColumn(
        "next_url", F.lead("url").over(client_window)
    )
    assert not re.search("Exchange|Sort ", get_executed_plan(next_url_df))
    assert "Exchange" not in get_executed_plan(
        clicks.ordinary.groupBy("version", "client_id").count()
    )
    bucketed_plan = get_executed_plan(
        clicks.with_previous(F.lit(True), "url")
    ).partition("Bucketed: true")[0]
    assert "Window" in bucketed_plan and not re.search("Exchange|Sort ", bucketed_plan)

    skewed_df = clicks.split.dropna(subset="client_id")
    rows_per_file = skewed_df.groupBy("_metadata.file_path").count().collect()
    assert max(count for _, count in rows_per_file) < skewed_df.count() / 4
    assert_matches_sql(clicks.rows, plans.CLICKSTREAM_SQL, shop_dir)
    assert_matches_sql(clickstream.page_moves(clicks), plans.PAGE_MOVES_SQL, shop_dir)


def test_late_and_duplicate_hits_count_users_once_after_interrupted_commit(
    spark, tmp_path, monkeypatch
):
    def add_hits(*day_client_pairs):
        rows = [
            hit(1, second=day and day * SECONDS_PER_DAY, client_id=client)
            for day, client in day_client_pairs
        ]
        DailyUsers(spark, str(tmp_path)).add(make_df(spark, "hits", rows))

    def fail_on_bitmap_commit(
        table, rows, original_commit=IncrementalTable.commit, **options
    ):
        if table.path.endswith("bitmaps"):
            raise InterruptedError
        original_commit(table, rows, **options)

    add_hits((0, None), (0, -(2**63)), (1, 0), (9, 2**63 - 1), (None, 77))
    late_hits = [(1, None), (1, 1), (1, -1), (1, 0), (4, 1)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalTable, "commit", fail_on_bitmap_commit)
        add_hits(*late_hits)
    add_hits(*late_hits, (4, 5))
    users = DailyUsers(spark, str(tmp_path))
    for start_day, end_day, count in [
        (10, 10, 2),
        (11, 11, 4),
        (10, 14, 6),
        (12, 31, 3),
    ]:
        assert_rows(
            users.between(date(2024, 3, start_day), date(2024, 3, end_day)),
            [("v1", count)],
        )
    assert len(users.bitmaps(date(2024, 3, 12), date(2024, 3, 14)).inputFiles()) == 1
    assert users.between(date(2020, 1, 1), date(2020, 1, 2)).isEmpty()


def test_sparse_ids_use_few_bitmap_buckets_and_give_exact_rolling_counts(
    spark, tmp_path
):
    ts_expr = "make_timestamp_ntz(2024, 1, if(id < 40000, 1, 5), 0, 0, 0) AS ts"
    hits_df = spark.range(110_000).selectExpr(
        "xxhash64(id % 100000) client_id", ts_expr, "'v1' version"
    )
    users = DailyUsers(spark, str(tmp_path))
    users.add(hits_df.union(spark.sql("SELECT 0, TIMESTAMP_NTZ '2024-01-08', 'v1'")))
    assert users.bitmaps().select("bucket").distinct().count() == 4
    expected = [(40_000,) * 4, (70_000, *[100_000] * 3), (1, 70_001, 100_001, 100_001)]
    assert_rows(
        user_bitmaps.rolling_users(users.bitmaps()).drop("version", "metric_date"),
        expected,
    )
