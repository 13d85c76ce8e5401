"""Append or upsert batches into an incremental table when keys recur across batches."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.operators.sieve import bloom_prefilter, build_range_predicate
from sitedelta.operators.skew import top_k
from sitedelta.sources.incremental import IncrementalTable, collect_partitions
from sitedelta.sources.scratch import batch_scratch, broadcast_if_small
from sitedelta.sources.tables import write_table


def append_with_new_flag(
    table: IncrementalTable,
    batch: DataFrame,
    keys: Sequence[str],
    time_key: str,
    progress: Any,
) -> None:
    """Append a batch with unique keys, setting ``is_new`` for keys not yet in the table.

    ``time_key`` is one of the keys, so a duplicate can only be in the partition with the same day
    and the same bucket of the first key. All other partitions are pruned.
    """
    partitioning = table.by_day_and_key(F.col(time_key), keys[0])
    if not table.slices:
        table.commit(batch.withColumn("is_new", F.lit(True)), progress, partitioning)
        return
    with batch_scratch(table.spark) as scratch_dir:
        batch = write_table(batch, f"{scratch_dir}/batch")
        existing = bloom_prefilter(
            table.read(collect_partitions(batch, partitioning)).filter("is_new"),
            batch,
            keys,
        )
        existing = existing.select(F.struct(*keys).alias("known_key"))
        joined = batch.join(existing, F.struct(*keys) == F.col("known_key"), "left")
        flagged = joined.select(*batch.columns, F.isnull("known_key").alias("is_new"))
        table.commit(flagged, progress, partitioning)


def upsert(
    table: IncrementalTable,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    progress: Any,
) -> None:
    """Merge a batch into the table, keeping the first row per key according to ``order_by``.

    The table is partitioned by ``export_date`` and key bucket, and sorted by the first key, which
    must be numeric. To find existing keys, only the key columns in the batch's buckets and id
    ranges are read, and a Bloom filter is applied before the join. Unmatched batch rows are
    appended, and a partition is rewritten only if one of its rows is superseded.
    """
    partitioning = table.by_day_and_key(F.col("export_date"), *keys)

    def deduplicate(df: DataFrame, *tie_breakers: Column) -> DataFrame:
        return top_k(df, keys, [*order_by, *tie_breakers], 1).drop("rank")

    if not table.slices:
        table.commit(deduplicate(batch), progress, partitioning, sort_by=keys)
        return

    keys = list(keys)
    with batch_scratch(table.spark) as scratch_dir:
        # After deduplication, keys are unique on both sides, so the joins below cannot be skewed.
        batch = write_table(deduplicate(batch), f"{scratch_dir}/candidates")
        bucket_rows = table.read(table.slices_in_buckets_of(batch, *keys))
        stored_keys = bucket_rows.filter(build_range_predicate(batch, keys[0])).select(
            *keys, "export_date"
        )
        matched_keys = bloom_prefilter(stored_keys, batch, keys).join(
            batch, keys, "semi"
        )
        matched_keys = broadcast_if_small(matched_keys, scratch_dir)

        existing = table.read(
            collect_partitions(matched_keys, partitioning)
        ).withColumn("stored", F.lit(True))
        combined = existing.unionByName(batch.withColumn("stored", F.lit(False)))
        resolved = deduplicate(
            combined.join(matched_keys, keys, "semi"), F.desc("stored")
        )
        updates = broadcast_if_small(
            resolved.filter(~F.col("stored")).drop("stored"), scratch_dir
        )

        stale_partitions = collect_partitions(
            matched_keys.join(updates, keys, "semi"), partitioning
        )
        unchanged = table.read(stale_partitions).join(updates, keys, "anti")
        inserts = batch.join(matched_keys, keys, "anti")
        merged = (
            inserts.unionByName(updates).unionByName(unchanged).select(*batch.columns)
        )
        table.commit(
            merged, progress, partitioning, replace=stale_partitions, sort_by=keys
        )
