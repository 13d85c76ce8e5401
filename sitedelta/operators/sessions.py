"""Sessionization: group each client's hits into sessions using an inactivity timeout.

A span is a partial session: its first hit, last hit and hit count. Complete sessions are also
spans, so the same logic merges late-arriving hits with each other and with stored sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.functions.clock import interval_since_origin, seconds, time_slot
from sitedelta.settings import SESSION_TIMEOUT_SEC

CLIENT_KEY = ["client_id", "version"]
HIT_KEY = [*CLIENT_KEY, "ts", "watch_id"]


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits on ``HIT_KEY``, keeping the minimum URL and dropping rows with null keys."""
    return hits.dropna(subset=HIT_KEY).groupBy(*HIT_KEY).agg(F.min("url").alias("url"))


def hit_spans(
    hits: DataFrame, count_condition: Column, timeout_sec: int = SESSION_TIMEOUT_SEC
) -> DataFrame:
    """Aggregate deduplicated hits into spans over tumbling windows of ``timeout_sec``.

    A client's hits in one window always share a session, so a plain aggregate suffices and even a
    robot yields one row per window. ``hits_count`` includes only hits matching ``count_condition``.
    """
    hit = F.struct("ts", "watch_id", "url")
    by_slot = hits.groupBy(
        *CLIENT_KEY, time_slot(F.col("ts"), timeout_sec).alias("slot")
    )
    spans = by_slot.agg(
        F.min(hit).alias("first_hit"),
        F.max(hit).alias("last_hit"),
        F.count_if(count_condition).alias("hits_count"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, timeout_sec: int = SESSION_TIMEOUT_SEC) -> DataFrame:
    """Merge each client's spans that overlap or lie within the timeout of each other.

    If two spans have duplicates of the same hit as an endpoint, the smallest non-null URL is kept.
    """
    first = F.col("first_hit")
    last = F.col("last_hit")
    window = Window.partitionBy(*CLIENT_KEY).orderBy("start")
    max_prev_end = F.max(last.ts).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_sort_key = F.struct(first.ts, first.watch_id, first.url.isNull(), first.url)
    last_sort_key = F.struct(
        -interval_since_origin(last.ts), -last.watch_id, last.url.isNull(), last.url
    )
    return (
        spans.withColumn("start", first.ts)
        .withColumn("opens", F.col("start") - max_prev_end > seconds(timeout_sec))
        .withColumn("session_no", F.count_if("opens").over(window))
        .groupBy(*CLIENT_KEY, "session_no")
        .agg(
            F.min_by(first, first_sort_key).alias("first_hit"),
            F.min_by(last, last_sort_key).alias("last_hit"),
            F.sum("hits_count").alias("hits_count"),
        )
        .drop("session_no")
    )


def spans_to_sessions(spans: DataFrame) -> DataFrame:
    """Flatten merged spans into sessions with duration, hit count, and start/end times and URLs."""
    start = F.col("first_hit.ts")
    end = F.col("last_hit.ts")
    return spans.select(
        "version",
        "client_id",
        start.alias("session_start"),
        end.alias("session_end"),
        (end - start).cast("long").alias("duration_sec"),
        "hits_count",
        F.col("first_hit.url").alias("start_url"),
        F.col("last_hit.url").alias("end_url"),
    )


def client_sessions(
    hits: DataFrame, timeout_sec: int = SESSION_TIMEOUT_SEC
) -> DataFrame:
    """Sessionize a complete hit log."""
    spans = hit_spans(distinct_hits(hits), F.lit(True), timeout_sec)
    return spans_to_sessions(merge_spans(spans, timeout_sec))
