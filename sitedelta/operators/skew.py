"""Ranking, joins and window operations that stay parallel under data skew.

Aggregates need no special handling, because Spark partially aggregates before the shuffle. Windows
and joins do: they send all rows of a key, such as a robot client or the home page, to one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitedelta.sources.scratch import materialize, materialize_and_check_size

HOT_KEY_MIN_ROWS = 10_000
_BUCKETS_PER_SHARE = 16
_SALTS_PER_SHARE = 4


def shares(spark: SparkSession) -> int:
    """Return the target partition count: the configured shuffle partitions, but at least 16."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16)


@dataclass(frozen=True)
class HotKeys:
    """The key hash buckets that hold more rows than an average partition, with their salt counts.

    Counting buckets instead of keys bounds the size of the statistics. The few other keys that
    share a bucket with a hot key are also treated as hot, which affects speed but not correctness.
    """

    keys: Sequence[str]
    bucket: Column
    lanes_by_bucket: dict[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per bucket in one pre-aggregated scan of ``keys``."""
        num_partitions = shares(df.sparkSession)
        bucket = F.pmod(F.xxhash64(*keys), num_partitions * _BUCKETS_PER_SHARE).cast(
            "int"
        )
        sizes = dict(df.groupBy(bucket).count().collect())
        threshold = max(sum(sizes.values()) / num_partitions, HOT_KEY_MIN_ROWS)
        salt_counts = {
            b: math.ceil(n / threshold * _SALTS_PER_SHARE)
            for b, n in sizes.items()
            if n > threshold
        }
        return cls(keys, bucket, salt_counts)

    def __bool__(self) -> bool:
        return bool(self.lanes_by_bucket)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot."""
        return self.bucket.isin(*self.lanes_by_bucket)

    @cached_property
    def _lanes(self) -> Column:
        buckets, salt_counts = zip(*self.lanes_by_bucket.items())
        lookup = F.map_from_arrays(F.lit(list(buckets)), F.lit(list(salt_counts)))
        return F.when(self.is_hot, lookup[self.bucket]).otherwise(1)

    def scatter(self, facts: DataFrame, salt_col: str = "lane") -> DataFrame:
        """Salt the skewed side using a row hash, so that task retries are deterministic."""
        salt = F.pmod(F.hash(*facts.columns), self._lanes) if self else F.lit(0)
        return facts.withColumn(salt_col, salt)

    def copy(self, lookup: DataFrame, salt_col: str = "lane") -> DataFrame:
        """Replicate each lookup row for every salt value of its key."""
        salts = F.explode(F.sequence(F.lit(0), self._lanes - 1)) if self else F.lit(0)
        return lookup.withColumn(salt_col, salts)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the skewed side to a lookup table with one row per key, salting hot keys.

        Only lookup rows with hot keys are replicated. The join key types must match.
        """
        if not self:
            return facts.join(lookup, list(self.keys), how)
        return (
            self.scatter(facts)
            .join(self.copy(lookup), [*self.keys, "lane"], how)
            .drop("lane")
        )


def salted_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a lookup table with one row per key, detecting and salting hot keys."""
    return HotKeys.measure(facts, keys).join(facts, lookup)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table is materialized and its size checked. A small one is broadcast; a large one
    uses a shuffle join with hot keys salted. The result is the same either way.
    """
    materialized, is_small = materialize_and_check_size(lookup)
    if is_small:
        return df.join(F.broadcast(materialized), list(keys), how)
    return HotKeys.measure(df, keys).join(df, materialized, how)


def grid_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with two-dimensional salting, for keys that may be hot on either or both sides."""
    left_hot = HotKeys.measure(left, keys)
    right_hot = HotKeys.measure(right, keys)
    left = right_hot.copy(left_hot.scatter(left, "left_lane"), "right_lane")
    right = left_hot.copy(right_hot.scatter(right, "right_lane"), "left_lane")
    return left.join(right, [*keys, "left_lane", "right_lane"]).drop(
        "left_lane", "right_lane"
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in the column ``rank``.

    Each task keeps only its local top ``k`` before the final shuffle by key. Spark does this
    automatically up to ``windowGroupLimitThreshold``; for larger ``k`` it is done explicitly here.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank, row_number).filter(F.col(rank) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(df, F.pmod(F.xxhash64(*df.columns), shares(spark)), *keys)
    return rank_and_limit(df, *keys)


def with_successor(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Return the distinct ``keys + order`` rows, each with its key's following row in ``next``.

    A non-skewed key uses a single window partition. Hot keys are range partitioned into evenly
    sized ranges, regardless of their distribution. Each range also gets a copy of the next range's
    first row, so that no successor is lost at a partition boundary.
    """
    df = df.select(*keys, *order)
    sort_key = F.struct(*order)
    ranges = df.withColumns({"run": F.lit(0), "borrowed": F.lit(False)})
    if hot_keys:
        ranges = ranges.filter(~hot_keys.is_hot).unionByName(
            _split_into_ranges(df.filter(hot_keys.is_hot), keys, order)
        )
    successor = F.lead(sort_key).over(Window.partitionBy(*keys, "run").orderBy(*order))
    differs_from_next = ~sort_key.eqNullSafe(F.col("next"))
    with_next = ranges.withColumn("next", successor).filter(
        differs_from_next & ~F.col("borrowed")
    )
    return with_next.drop("run", "borrowed")


def _split_into_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partitioned = df.distinct().repartitionByRange(
        shares(df.sparkSession), *keys, *order
    )
    # Range bounds differ between evaluations, so materialize the partition IDs before using them.
    ranges = materialize(partitioned.withColumn("run", F.spark_partition_id()))
    boundary_rows = (
        ranges.groupBy(*keys, "run")
        .agg(F.min(F.struct(*order)).alias("head"))
        .withColumn("run", F.lag("run").over(Window.partitionBy(*keys).orderBy("run")))
        .filter(F.col("run").isNotNull())
        .select(*keys, "head.*", "run", F.lit(True).alias("borrowed"))
    )
    return ranges.withColumn("borrowed", F.lit(False)).unionByName(boundary_rows)


def running_totals(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a per-key running total for each named amount, including the current row.

    An amount of 1 yields row numbers. Amounts must not be null; keys may be. Non-skewed keys use a
    plain window, and hot keys use ``range_partitioned_running_totals``.
    """
    if not hot_keys:
        return _with_cumulative_sums(df, hot_keys.keys, order, amounts)
    hot_totals = range_partitioned_running_totals(
        df.filter(hot_keys.is_hot), hot_keys.keys, order, **amounts
    )
    return _with_cumulative_sums(
        df.filter(~hot_keys.is_hot), hot_keys.keys, order, amounts
    ).unionByName(hot_totals)


def range_partitioned_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add per-key running totals, using range partitioning to scale to keys of any size.

    Each range is summed independently, then offset by the total of the key's preceding ranges.
    """
    partitioned = df.repartitionByRange(shares(df.sparkSession), *keys, *order)
    range_id = F.struct(
        F.struct(*keys).alias("key"), F.spark_partition_id().alias("number")
    )
    ranges = materialize(partitioned.withColumn("run", range_id))
    range_sums = ranges.groupBy("run").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window = Window.partitionBy("run.key").orderBy("run.number")
    preceding_sums = (
        (F.sum(name).over(window) - F.col(name)).alias(name) for name in amounts
    )
    offsets = range_sums.select("run", F.struct(*preceding_sums).alias("carried"))
    local_totals = _with_cumulative_sums(
        ranges.join(offsets, "run"), ["run"], order, amounts
    )
    totals = {
        name: (F.col(name) + F.col("carried")[name]).cast(
            local_totals.schema[name].dataType
        )
        for name in amounts
    }
    return local_totals.withColumns(totals).drop("run", "carried")


def _with_cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: dict[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )
