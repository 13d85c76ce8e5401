"""Tests for large and skewed data: partition balance, broadcast size checks and query plans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitedelta.cli import discover_queries
from sitedelta.jobs import metrics
from sitedelta.operators import sieve, skew
from sitedelta.operators.skew import HotKeys
from sitedelta.plans import audience, goals, navigation
from sitedelta.sources import buckets, files, scratch, tables
from tests.checks import assert_matches_sql, assert_rows


@pytest.fixture
def skewed(spark):
    """Return rows where a third have key 0 and the same time; a sixth of those are duplicates."""
    row_id = F.col("id")
    return spark.range(60_000).select(
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 999).alias("key"),
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 7).alias("time"),
        F.when(row_id % 18 == 0, 300).otherwise(row_id).alias("item"),
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_overrepresented_keys_are_hot(spark, skewed):
    hot_keys = HotKeys.measure(skewed, ["key"])
    assert 20_000 <= skewed.filter(hot_keys.is_hot).count() < 21_000
    assert not HotKeys.measure(skewed.filter("key > 0"), ["key"])


def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed):
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew.salted_join(skewed, lookup_df.hint("merge"), ["key"])
    assert_rows(joined_df, skewed.join(lookup_df, "key").collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(size for _, size in partition_sizes) < 12_000


def test_hot_key_successors_match_plain_window(skewed):
    order_cols = ["time", "item"]
    next_row = F.lead(F.struct(*order_cols)).over(
        Window.partitionBy("key").orderBy(*order_cols)
    )
    result_df = skew.with_successor(
        skewed, ["key"], order_cols, HotKeys.measure(skewed, ["key"])
    )
    assert_rows(result_df, skewed.distinct().withColumn("next", next_row).collect())


def test_hot_null_key_running_totals_match_plain_window(skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    window = (
        Window.partitionBy("key")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hot_keys = HotKeys.measure(df, ["key"])
    result_df = skew.running_totals(
        df, hot_keys, ["item"], number=F.lit(1), total=F.col("item")
    )
    expected_df = df.select("*", F.count("*").over(window), F.sum("item").over(window))
    assert hot_keys and "run" in get_executed_plan(result_df)
    assert_rows(result_df, expected_df.collect())


def test_reopened_bucketed_table_needs_no_shuffle_or_sort(spark, skewed, tmp_path):
    path = f"{tmp_path}/it's here"
    buckets.write_buckets(skewed, path, 5, ["key"], ["item"])
    bucketed_df = buckets.read_bucketed_table(spark.newSession(), path)
    ranked_df = bucketed_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("item"))
    )
    assert not re.search("Exchange|Sort ", get_executed_plan(ranked_df))
    assert_rows(ranked_df.drop("rank"), skewed.collect())
    assert spark.read.parquet(path).count() == 60_000 and not spark.catalog.listTables()
    with pytest.raises(FileExistsError):
        buckets.write_buckets(skewed, path, 5, ["key"])


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_below_and_above_window_group_limit_threshold(spark, k):
    df = spark.range(50_000).withColumn("key", F.lit("a"))
    expected = [(n, "a", n + 1) for n in range(k)]
    assert_rows(skew.top_k(df, ["key"], [F.asc("id")], k), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (navigation.page_transitions, navigation.PAGE_TRANSITIONS_SQL),
        (navigation.time_on_page, navigation.TIME_ON_PAGE_SQL),
        (navigation.top_visit_paths, navigation.TOP_PATHS_SQL),
        (navigation.checkout_funnel, navigation.CHECKOUT_FUNNEL_SQL),
        (audience.robot_filter_job, audience.TRAFFIC_BY_KIND_SQL),
        (goals.steps_to_goal, goals.STEPS_TO_GOAL_SQL),
    ],
    ids=["transitions", "time", "paths", "funnel", "robots", "steps"],
)
def test_splitting_hot_keys_preserves_results(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 1)
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)


def test_splitting_high_degree_nodes_preserves_graph_search_results(
    spark, shop_dir, monkeypatch
):
    expected = navigation.click_distance_from_home(spark, shop_dir).collect()
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 1)
    monkeypatch.setattr(skew, "shares", lambda _: 100)
    assert_rows(navigation.click_distance_from_home(spark, shop_dir), expected)


def test_broadcast_hint_is_applied_only_within_size_limit(spark, monkeypatch):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(scratch.broadcast_if_small(spark.range(10)))
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 10)
    assert not has_broadcast_hint(scratch.broadcast_if_small(spark.range(10)))


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert "Range" not in get_executed_plan(materialized_df)


def test_checkpointer_deletes_previous_checkpoint_after_storing_next(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    checkpoint_files = first_df.inputFiles()
    assert_rows(
        checkpointer.store(first_df.select(F.col("id") + 1)), [(1,), (2,), (3,)]
    )
    assert not any(files.exists(spark, path) for path in checkpoint_files)


def test_range_and_bloom_prefilters_keep_all_batch_matches(spark):
    stored_df = scratch.materialize(
        spark.range(100_000).select(F.col("id").cast("decimal(20,0)"))
    )
    batch_df = stored_df.filter("id < 50 OR id > 99949")
    range_filtered_df = stored_df.filter(sieve.build_range_predicate(batch_df, "id"))
    assert "PushedFilters: [Or(" in get_executed_plan(range_filtered_df)
    for filtered_df in (
        range_filtered_df,
        sieve.bloom_prefilter(stored_df, batch_df, ["id"]),
    ):
        assert_rows(filtered_df, batch_df.collect())


@pytest.mark.parametrize(
    ("name", "column"),
    [("goal_metrics_job", "goal_ids"), ("url_metrics_job", "page_view_id")],
)
def test_job_scans_expensive_column_once(spark, shop_dir, monkeypatch, name, column):
    plans = []

    def record_plan_and_write(df, *args, **options):
        plans.append(get_executed_plan(df))
        return tables.write_table(df, *args, **options)

    for module in (metrics, scratch):
        monkeypatch.setattr(module, "write_table", record_plan_and_write)
    discover_queries()[name](spark, shop_dir)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    assert [
        sum(col in columns for columns in scans) for col in (column, "end_url")
    ] == [1, 1]


def test_batch_scratch_deletes_files_on_exit(spark):
    with scratch.batch_scratch(spark) as scratch_dir:
        scratch.broadcast_if_small(spark.range(3), scratch_dir)
        assert files.size_in_bytes(spark, scratch_dir) > 0
    assert not files.exists(spark, scratch_dir)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("top_pages", 1, 2),
        ("url_metric_changes", 2, 2),
        ("goal_stats_by_version", 1, 1),
        ("page_changes", 1, 1),
        ("page_exit_rates", 3, 1),
        ("visit_hit_reconciliation", 2, 1),
        ("time_on_page", 1, 3),
        ("flatten_reports", 1, 0),
        ("report_severity_summary", 1, 0),
        ("report_metric_cards", 1, 0),
    ],
)
def test_plans_are_jvm_only_with_expected_scan_and_shuffle_counts(
    spark, shop_dir, monkeypatch, name, scans, shuffles
):
    # Disable materialization so the plan includes the full upstream lineage.
    monkeypatch.setattr("sitedelta.operators.navigation.materialize", lambda df: df)
    plan = get_executed_plan(discover_queries()[name](spark, shop_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (scans, shuffles)


def test_site_filter_is_pushed_down_and_columns_are_pruned(spark, shop_dir, capsys):
    discover_queries()["url_metric_changes"](spark, shop_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(url,https://shop.example.com)" in plan
    assert "ReadSchema: struct<url:string,version:string>" in plan
