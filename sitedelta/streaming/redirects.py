"""Detect landing page redirects by joining incoming visits to their first hit.

A stream-stream join without a watermark would keep every hit in the state store indefinitely.
Instead, both sides are persisted in tables, and each batch joins only against its days and hit ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitedelta.functions.clock import seconds, slot_start_date, time_slot
from sitedelta.functions.ids import ID_TYPE, id_digits
from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators.sieve import bloom_prefilter, build_range_predicate
from sitedelta.operators.skew import grid_salted_join
from sitedelta.settings import SESSION_TIMEOUT_SEC
from sitedelta.sources.incremental import KEY_BUCKETS, IncrementalTable
from sitedelta.sources.scratch import batch_scratch
from sitedelta.sources.tables import write_table
from sitedelta.streaming.arrivals import is_pending, result_table, start

_JOIN_KEYS = ["digits", "version", "slot"]
_VISIT_KEYS = ["visit_id", "version"]


def _bucket_visits_by_time(visits: DataFrame, window_sec: int) -> DataFrame:
    """Explode each visit into the two time buckets that may contain its first hit."""
    time_bucket = time_slot(F.col("ts"), window_sec)
    landings = visits.select(
        "digits", "version", "visit_id", "ts", F.col("url").alias("start_url")
    )
    return landings.distinct().withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket + 1))
    )


def _bucket_hits_by_time(hits: DataFrame, window_sec: int) -> DataFrame:
    """Aggregate the first and last timestamp per hit, URL and time bucket.

    A visit's window is as wide as a bucket, so if it overlaps this range it contains an endpoint.
    """
    time_bucket = time_slot(F.col("ts"), window_sec).alias("slot")
    return hits.groupBy(
        "digits", "version", time_bucket, F.col("url").alias("hit_url")
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _detect_redirects(
    bucketed_visits: DataFrame, bucketed_hits: DataFrame, window_sec: int
) -> DataFrame:
    window_start = F.col("ts")
    window_end = F.col("ts") + seconds(window_sec)
    in_window = (F.col("last_ts") >= window_start) & (F.col("first_ts") <= window_end)
    watch_id = F.col("digits").cast(ID_TYPE).alias("watch_id")
    return (
        grid_salted_join(bucketed_visits, bucketed_hits, _JOIN_KEYS)
        .filter(in_window & (F.col("start_url") != F.col("hit_url")))
        .select("version", "visit_id", watch_id, "start_url", "hit_url")
    )


def _union_visits_and_hits(visits: DataFrame, hits: DataFrame) -> DataFrame:
    """Union visits and hits into one stream, where ``visit_id`` is null for hits."""
    first_hit_id = F.get(id_digits(F.col("watch_ids"), within_64_bits=False), 0)
    visit_events = visits.dropna(subset=["ts", "start_url"]).select(
        first_hit_id.alias("digits"),
        "version",
        "ts",
        F.col("start_url").alias("url"),
        "visit_id",
    )
    hit_events = hits.dropna(subset=["ts", "url"]).select(
        F.col("watch_id").cast("string").alias("digits"), "version", "ts", "url"
    )
    return visit_events.dropna(subset=["digits"]).unionByName(
        hit_events, allowMissingColumns=True
    )


def track_landing_redirects(
    visits: DataFrame,
    hits: DataFrame,
    output: str,
    every: str | None = None,
    key_buckets: int = KEY_BUCKETS,
    window_sec: int = SESSION_TIMEOUT_SEC,
) -> StreamingQuery:
    """Record visits whose first hit follows within the window but has a different URL.

    Each redirect is written once. Visits and hits may arrive in either order, with any delay.
    """
    spark = visits.sparkSession
    visits_table = IncrementalTable(spark, f"{output}/landings", key_buckets)
    hits_table = IncrementalTable(
        spark, f"{output}/sightings", visits_table.key_buckets
    )
    redirects_table = result_table(spark, output, key_buckets)
    partitioning = visits_table.by_day_and_key(
        slot_start_date(F.col("slot"), window_sec), "digits"
    )

    def commit_if_pending(
        table: IncrementalTable, df: DataFrame, batch_id: int
    ) -> None:
        if is_pending(table, batch_id):
            table.commit(df, batch_id, partitioning)

    def append_new_redirects(batch_id: int) -> None:
        new_visits = visits_table.read_last()
        candidate_hits = bloom_prefilter(
            hits_table.read(visits_table.last_slices), new_visits, _JOIN_KEYS
        )
        redirects = _detect_redirects(new_visits, candidate_hits, window_sec)
        with batch_scratch(spark) as folder:
            if redirects_table.exists:
                new_hits = hits_table.read_last()
                candidate_visits = bloom_prefilter(
                    visits_table.read(hits_table.last_slices), new_hits, _JOIN_KEYS
                )
                late_redirects = _detect_redirects(
                    candidate_visits, new_hits, window_sec
                )
                redirects = write_table(
                    redirects.union(late_redirects), f"{folder}/found"
                )
                existing_redirects = redirects_table.read(
                    redirects_table.slices_in_buckets_of(redirects, *_VISIT_KEYS)
                )
                existing_redirects = existing_redirects.filter(
                    build_range_predicate(redirects, "visit_id")
                )
                redirects = redirects.subtract(
                    bloom_prefilter(existing_redirects, redirects, _VISIT_KEYS)
                )
            visit_bucket = redirects_table.bucket(*_VISIT_KEYS)
            redirects_table.commit(
                redirects.distinct(), batch_id, visit_bucket, sort_by=_VISIT_KEYS
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_visit = F.col("visit_id").isNotNull()
        run_in_parallel(
            spark,
            lambda: commit_if_pending(
                visits_table,
                _bucket_visits_by_time(batch_df.filter(is_visit), window_sec),
                batch_id,
            ),
            lambda: commit_if_pending(
                hits_table,
                _bucket_hits_by_time(batch_df.filter(~is_visit), window_sec),
                batch_id,
            ),
        )
        if is_pending(redirects_table, batch_id):
            append_new_redirects(batch_id)

    return start(_union_visits_and_hits(visits, hits), output, process_batch, every)
