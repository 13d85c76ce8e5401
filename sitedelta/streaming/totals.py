"""Streaming aggregations that maintain running counts and averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitedelta.functions import measures
from sitedelta.operators.catalog import describe_goals
from sitedelta.operators.findings import daily_severity_counts
from sitedelta.operators.goals import goal_stats
from sitedelta.operators.site import visit_totals
from sitedelta.operators.urls import filter_site, hourly_url_hits
from sitedelta.settings import Site
from sitedelta.sources.incremental import (
    KEY_BUCKETS,
    IncrementalTable,
    daily,
    collect_partitions,
)
from sitedelta.sources.scratch import batch_scratch
from sitedelta.sources.tables import write_table
from sitedelta.streaming.arrivals import is_pending, result_table, start


def _write_aggregate_stream(
    totals: DataFrame, output: str, every: str | None
) -> StreamingQuery:
    """Overwrite the output table with a small streaming aggregate after each micro-batch.

    The number of state stores is fixed by the shuffle partition count when the query first starts.
    """
    table = result_table(totals.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_df, batch_id, replace=table.slices)

    return start(totals, output, process_batch, every, mode="complete")


def _upsert_counts(
    table: IncrementalTable,
    counts: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    batch_id: int,
) -> None:
    """Add a micro-batch's counts to the stored counts, rewriting only the affected partitions."""
    if not is_pending(table, batch_id):
        return
    with batch_scratch(table.spark) as scratch_dir:
        counts = write_table(counts, f"{scratch_dir}/counts")
        partitions = collect_partitions(counts, partition_expr)
        sum_exprs = [
            measures.total(name) for name in counts.columns if name not in keys
        ]
        merged = table.together_with(counts, partitions).groupBy(*keys).agg(*sum_exprs)
        table.commit(
            merged.select(*counts.columns), batch_id, partition_expr, replace=partitions
        )


def track_site_totals(
    visits: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains visit metrics per version."""
    rates = measures.visit_rates()
    totals = visit_totals(visits).select(
        "version",
        "total_visits",
        "visits_depth_1",
        "new_users",
        *[rates[name].alias(name) for name in ("bounce_rate", "new_user_rate")],
        "session_duration_sec",
    )
    return _write_aggregate_stream(totals, output, every)


def track_goal_stats(
    visits: DataFrame, catalog: DataFrame | None, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains goal statistics, with names from a static catalog."""
    stats = describe_goals(
        goal_stats(visits).filter(F.col("goal_id").isNotNull()), catalog
    )
    columns = [
        "version",
        "goal_id",
        "goal_name",
        "occurrences",
        "avg_steps",
        "avg_duration_sec",
    ]
    return _write_aggregate_stream(stats.select(*columns), output, every)


def track_hourly_url_hits(
    hits: DataFrame,
    site: Site,
    output: str,
    every: str | None = None,
    key_buckets: int = KEY_BUCKETS,
) -> StreamingQuery:
    """Start a streaming query that maintains hourly hit and view counts per site URL.

    Late hits count toward their event-time hour. Each day's hours are distributed across
    ``key_buckets`` partitions; with 24 buckets, a hit rewrites only the partition for its hour.
    """
    table = result_table(hits.sparkSession, output, key_buckets)
    hour = F.col("hour_start")
    partition_expr = F.concat_ws(
        "_", daily(hour), (F.hour(hour) % table.key_buckets).cast("string")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys = ["hour_start", "version", "url"]
        _upsert_counts(
            table, hourly_url_hits(batch_df, site), keys, partition_expr, batch_id
        )

    site_hits = filter_site(hits, "url", site).select(
        "version", "ts", "url", "page_view_id"
    )
    return start(site_hits, output, process_batch, every)


def track_severity_counts(
    reports: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Classify incoming site reports by severity and maintain daily counts per metric."""
    table = result_table(reports.sparkSession, output)
    keys = ["saved_date", "metric"]
    partition_expr = daily(F.col("saved_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_counts(
            table, daily_severity_counts(batch_df), keys, partition_expr, batch_id
        )

    return start(reports, output, process_batch, every)
