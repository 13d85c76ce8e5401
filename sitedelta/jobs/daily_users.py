"""Daily user bitmaps for counting distinct users over any date range without rescanning hits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.functions.clock import to_calendar_date
from sitedelta.operators import user_bitmaps
from sitedelta.operators.sieve import bloom_prefilter
from sitedelta.sources.incremental import IncrementalTable, daily, collect_partitions
from sitedelta.sources.scratch import batch_scratch
from sitedelta.sources.tables import require_columns, write_table


class DailyUsers:
    """Maintains the ``bitmaps`` table and the ``clients`` surrogate key table under a path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._clients = IncrementalTable(spark, f"{path}/clients")
        self._bitmaps = IncrementalTable(spark, f"{path}/bitmaps")

    def add(self, hits: DataFrame) -> None:
        """Merge the users in ``hits`` into the daily bitmaps, rewriting only the affected days.

        Hits may arrive arbitrarily late. The merge is idempotent, so hits can be replayed, for
        example after an interruption. Hits with a null timestamp are ignored, and all hits with a
        null client ID count as one user.
        """
        dated = require_columns(hits, ["ts", "client_id", "version"], "The hit table")
        dated = dated.dropna(subset=["ts"]).withColumn(
            "metric_date", to_calendar_date(F.col("ts"))
        )
        with batch_scratch(hits.sparkSession) as scratch_dir:
            activity = dated.select("client_id", "version", "metric_date").distinct()
            activity = write_table(activity, f"{scratch_dir}/activity")
            bitmaps = user_bitmaps.daily_bitmaps(
                activity, self._numbers_for(activity, scratch_dir)
            )
            partitioning = daily(F.col("metric_date"))
            affected_days = (
                self._bitmaps.slices
                and self._bitmaps.slices & collect_partitions(activity, partitioning)
            )
            if affected_days:
                combined = self._bitmaps.together_with(bitmaps, affected_days)
                bitmaps = user_bitmaps.merge_bitmaps(combined, "metric_date")
            self._bitmaps.commit(bitmaps, slicing=partitioning, replace=affected_days)

    def bitmaps(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read only the bitmap partitions from ``start_date`` to ``end_date``, inclusive."""
        days = (
            day
            for day in self._bitmaps.slices
            if f"{start_date}" <= day <= f"{end_date}"
        )
        return self._bitmaps.read(days)

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return exact ``unique_users`` for each version with users in the inclusive date range."""
        return user_bitmaps.count_users(self.bitmaps(start_date, end_date))

    def _numbers_for(self, activity: DataFrame, scratch_dir: str) -> DataFrame:
        """Return active clients' surrogate keys, committing new ones before a bitmap uses them."""
        new_clients = activity.dropna(subset=["client_id"]).groupBy("client_id")
        new_clients = new_clients.agg(F.min("metric_date").alias("metric_date"))
        existing = None
        if self._clients.exists:
            existing = bloom_prefilter(self._clients.read(), activity, ["client_id"])
            new_clients = new_clients.join(existing, "client_id", "anti")
        new_clients = write_table(new_clients, f"{scratch_dir}/newcomers")
        max_key = self._clients.progress or user_bitmaps.UNKNOWN_USER
        new_keys = user_bitmaps.assign_user_numbers(new_clients, max_key)
        self._clients.commit(new_keys, progress=max_key + new_clients.count())
        new_keys = self._clients.read_last()
        return new_keys if existing is None else new_keys.union(existing)
