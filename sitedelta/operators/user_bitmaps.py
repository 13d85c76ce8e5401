"""Exact distinct user counts over any set of days, using mergeable bitmaps.

A bitmap covers one *bucket* of 32,768 consecutive user numbers. Buckets are disjoint, so each is
merged and counted independently and the counts are summed. Client ids are too sparse for this and
would need a whole bitmap each, so clients are assigned dense sequential numbers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.functions.clock import week_start
from sitedelta.operators.skew import join_lookup, range_partitioned_running_totals

UNKNOWN_USER = 1
BITMAP_KEY = ["bucket", "version", "metric_date"]
ROLLING_DAYS = (1, 7, 28)


def assign_user_numbers(new_clients: DataFrame, offset: int) -> DataFrame:
    """Assign each ``client_id`` a ``user_no`` above ``offset``, ordered by first-seen date."""
    keyed = new_clients.withColumn("everyone", F.lit(0))
    order_cols = ["metric_date", "client_id"]
    numbered = range_partitioned_running_totals(
        keyed, ["everyone"], order_cols, user_no=F.lit(1)
    )
    return numbered.select("client_id", (F.col("user_no") + offset).alias("user_no"))


def daily_bitmaps(activity: DataFrame, user_numbers: DataFrame) -> DataFrame:
    """Build a ``users`` bitmap per bucket, version and day from each version's distinct daily clients.

    Repartition before aggregating, or every task would shuffle a whole bitmap for a few set bits.
    """
    user_no = F.coalesce("user_no", F.lit(UNKNOWN_USER))
    position_cols = {
        "bucket": F.bitmap_bucket_number(user_no),
        "bit": F.bitmap_bit_position(user_no),
    }
    user_bits = activity.join(user_numbers, "client_id", "left").withColumns(
        position_cols
    )
    grouped = user_bits.repartition(*BITMAP_KEY).groupBy(*BITMAP_KEY)
    return grouped.agg(F.bitmap_construct_agg("bit").alias("users"))


def merge_bitmaps(bitmaps: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge the ``users`` bitmaps by bucket, version and any additional keys."""
    return bitmaps.groupBy("bucket", "version", *keys).agg(
        F.bitmap_or_agg("users").alias("users")
    )


def count_users(bitmaps: DataFrame) -> DataFrame:
    """Count ``unique_users`` per version across all days in ``bitmaps``."""
    unique_users = F.sum(F.bitmap_count("users")).alias("unique_users")
    return merge_bitmaps(bitmaps).groupBy("version").agg(unique_users)


def _count_users_in_ranges(
    bitmaps: DataFrame, date_col: str, ranges: dict[str, tuple[int, int]]
) -> DataFrame:
    """Count distinct users in each range of day offsets, for every version and active date.

    Each bucket is padded with a row per active date of its version, since its earlier users also
    count toward later ranges. A task holds one bitmap per calendar day, regardless of user count.
    """
    active_dates = bitmaps.groupBy("version").agg(F.collect_set(date_col).alias("days"))
    buckets = bitmaps.groupBy("bucket", "version").agg(F.min(date_col).alias("first"))
    date_spine = join_lookup(buckets, active_dates, ["version"]).withColumn(
        date_col, F.explode("days")
    )
    date_spine = date_spine.filter(F.col(date_col) >= F.col("first")).select(
        "bucket", "version", date_col
    )
    window = Window.partitionBy("bucket", "version").orderBy(F.unix_date(date_col))
    count_exprs = {
        name: F.bitmap_count(
            F.bitmap_or_agg("users").over(window.rangeBetween(*bounds))
        )
        for name, bounds in ranges.items()
    }
    bucket_counts = bitmaps.unionByName(
        date_spine, allowMissingColumns=True
    ).withColumns(count_exprs)
    sum_exprs = (F.sum(name).alias(name) for name in ranges)
    return (
        bucket_counts.filter(F.isnull("users"))
        .groupBy("version", date_col)
        .agg(*sum_exprs)
    )


def rolling_users(
    bitmaps: DataFrame, spans: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Count users over each trailing span of calendar days, and to date, for each day with hits."""
    ranges = {f"users_{days}d": (1 - days, 0) for days in spans}
    ranges["users_to_date"] = Window.unboundedPreceding, 0
    return _count_users_in_ranges(bitmaps, "metric_date", ranges)


def weekly_user_flow(bitmaps: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and lost users for each week with hits."""
    weekly_bitmaps = merge_bitmaps(
        bitmaps, week_start(F.col("metric_date")).alias("week")
    )
    unbounded = Window.unboundedPreceding
    ranges = {"now": (0, 0), "last": (-7, -7), "either": (-7, 0)}
    ranges |= {"so_far": (unbounded, 0), "before": (unbounded, -7)}
    current_week, prev_week, either_week, cumulative, prev_cumulative = map(
        F.col, ranges
    )
    return _count_users_in_ranges(weekly_bitmaps, "week", ranges).select(
        "version",
        "week",
        current_week.alias("active_users"),
        (cumulative - prev_cumulative).alias("new_users"),
        (current_week + prev_week - either_week).alias("retained_users"),
        (either_week - prev_week - cumulative + prev_cumulative).alias(
            "returned_users"
        ),
        (either_week - current_week).alias("lost_users"),
    )
