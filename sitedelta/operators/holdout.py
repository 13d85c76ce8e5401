"""Time-based split into training and holdout data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.sources.scratch import broadcast_if_small

HOLDOUT_DAYS = 14


def mark_holdout(
    df: DataFrame,
    date_col: Column,
    holdout_days: int = HOLDOUT_DAYS,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Add a ``held_out`` flag for rows in the last ``holdout_days`` days of their version.

    If ``df`` is expensive to compute, pass a cheaper table with the same dates as ``calendar``.
    """
    date_source = df if calendar is None else calendar
    max_dates = broadcast_if_small(
        date_source.groupBy("version").agg(F.max(date_col).alias("last_day"))
    )
    joined = df.join(max_dates, "version")
    return joined.withColumn(
        "held_out", F.datediff("last_day", date_col) < holdout_days
    ).drop("last_day")
