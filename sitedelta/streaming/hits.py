"""Deduplicate and sessionize a stream of hits that contains duplicates and redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitedelta.functions.clock import seconds
from sitedelta.jobs.upsert import append_with_new_flag, upsert
from sitedelta.operators import sessions
from sitedelta.operators.deliveries import hit_dedup_order
from sitedelta.operators.sieve import bloom_prefilter
from sitedelta.settings import SESSION_TIMEOUT_SEC
from sitedelta.sources.incremental import (
    KEY_BUCKETS,
    IncrementalTable,
    daily,
    collect_partitions,
)
from sitedelta.sources.scratch import batch_scratch, broadcast_if_small
from sitedelta.sources.tables import write_table
from sitedelta.streaming.arrivals import is_pending, result_table, start


def deduplicate_hits(
    hits: DataFrame,
    output: str,
    every: str | None = None,
    key_buckets: int = KEY_BUCKETS,
) -> StreamingQuery:
    """Deduplicate hits, keeping the first delivery no matter how late a duplicate arrives."""
    table = result_table(hits.sparkSession, output, key_buckets)
    dedup_order = hit_dedup_order()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(table, batch_id):
            upsert(table, batch_df, ["watch_id", "version"], dedup_order, batch_id)

    return start(hits, output, process_batch, every)


def track_sessions(
    hits: DataFrame,
    output: str,
    every: str | None = None,
    key_buckets: int = KEY_BUCKETS,
    timeout_sec: int = SESSION_TIMEOUT_SEC,
) -> StreamingQuery:
    """Incrementally sessionize each client's hits. A late hit can extend a session or merge two.

    Each batch is appended to ``<output>/hits`` with every hit flagged as new or duplicate, then
    merged with the adjacent stored sessions. Read the result with ``read_current_sessions``.
    """
    hits_table = IncrementalTable(hits.sparkSession, f"{output}/hits", key_buckets)
    spans_table = result_table(hits.sparkSession, output, key_buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_pending(hits_table, batch_id):
            batch_hits = sessions.distinct_hits(batch_df)
            append_with_new_flag(
                hits_table, batch_hits, sessions.HIT_KEY, "ts", batch_id
            )
        if is_pending(spans_table, batch_id):
            new_spans = sessions.hit_spans(
                hits_table.read_last(), F.col("is_new"), timeout_sec
            )
            _merge_sessions(spans_table, new_spans, timeout_sec, batch_id)

    return start(hits.select(*sessions.HIT_KEY, "url"), output, process_batch, every)


def _merge_sessions(
    spans_table: IncrementalTable, new_spans: DataFrame, timeout_sec: int, batch_id: int
) -> None:
    """Recompute only the sessions new hits can affect. Sessions are partitioned by last hit."""
    partitioning = spans_table.by_day_and_key(F.col("last_hit.ts"), "client_id")
    if not spans_table.slices:
        spans_table.commit(
            sessions.merge_spans(new_spans, timeout_sec), batch_id, partitioning
        )
        return
    with batch_scratch(spans_table.spark) as folder:
        new_spans = write_table(new_spans, f"{folder}/fresh")
        affected_spans = write_table(
            _find_sessions_within_timeout(spans_table, new_spans, timeout_sec),
            f"{folder}/near",
        )
        affected_partitions = collect_partitions(affected_spans, partitioning)
        session_key = [*sessions.CLIENT_KEY, "first_hit"]
        affected_keys = broadcast_if_small(affected_spans.select(*session_key), folder)
        unchanged_spans = spans_table.read(affected_partitions).join(
            affected_keys, session_key, "anti"
        )
        merged_spans = sessions.merge_spans(
            new_spans.unionByName(affected_spans), timeout_sec
        ).unionByName(unchanged_spans)
        spans_table.commit(
            merged_spans, batch_id, partitioning, replace=affected_partitions
        )


def _find_sessions_within_timeout(
    spans_table: IncrementalTable, new_spans: DataFrame, timeout_sec: int
) -> DataFrame:
    """Return stored sessions within the timeout of the time range of each client's new hits."""
    first_ts = F.col("first_hit.ts")
    last_ts = F.col("last_hit.ts")
    timeout = seconds(timeout_sec)
    window_start = F.min(first_ts) - timeout
    window_end = F.max(last_ts) + timeout
    first_day, end_ts = new_spans.agg(
        daily(window_start), window_end.cast("string")
    ).first()
    partitions = (
        name
        for name in spans_table.slices_in_buckets_of(new_spans, "client_id")
        if name >= first_day
    )
    candidate_spans = spans_table.read(partitions).filter(
        first_ts <= F.lit(end_ts).cast("timestamp_ntz")
    )
    client_windows = new_spans.groupBy(*sessions.CLIENT_KEY).agg(
        window_start.alias("opens"), window_end.alias("closes")
    )
    client_spans = bloom_prefilter(
        candidate_spans, new_spans, sessions.CLIENT_KEY
    ).join(client_windows, sessions.CLIENT_KEY)
    return client_spans.filter(
        (last_ts >= F.col("opens")) & (first_ts <= F.col("closes"))
    ).select(*new_spans.columns)


def read_current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions written by ``track_sessions`` so far, including open sessions."""
    return sessions.spans_to_sessions(result_table(spark, output).read())
