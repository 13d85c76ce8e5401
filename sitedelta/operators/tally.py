"""Aggregate metrics collected with ``observe`` during another action, avoiding an extra scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_PARTITION_START_COLUMN = "tally_opens_partition"
_ROWS_PER_PARTITION = 1 << 33


class ObservedMetrics:
    """Named aggregates over ``table``. Run one action over all of ``rows``, then call ``totals``.

    Spark double-counts a task's metrics when it retries a stage after losing an executor. Each task
    therefore also reports its partition id, and the aggregates are recomputed if an id is repeated.
    """

    def __init__(self, table: DataFrame, *aggregates: Column) -> None:
        self._recount = table.agg(*aggregates)
        self._observation = Observation()
        is_partition_start = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
        tagged = table.withColumn(
            _PARTITION_START_COLUMN, F.when(is_partition_start, F.spark_partition_id())
        )
        is_exact = (
            F.count(_PARTITION_START_COLUMN)
            == F.size(F.collect_set(_PARTITION_START_COLUMN))
        ).alias(_PARTITION_START_COLUMN)
        self.rows = tagged.observe(self._observation, *aggregates, is_exact).drop(
            _PARTITION_START_COLUMN
        )

    def totals(self) -> DataFrame:
        """Return the aggregates as a single row, rescanning only if a task was counted twice."""
        observed = self._observation.get
        if not observed.get(_PARTITION_START_COLUMN):
            return self._recount
        values = (
            F.lit(observed[f.name]).cast(f.dataType).alias(f.name)
            for f in self._recount.schema
        )
        return self._recount.sparkSession.range(1, numPartitions=1).select(*values)
