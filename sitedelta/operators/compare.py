"""Compare any metrics table between two versions.

A table has a ``version`` column, some key columns and one row per version and key. Versions are
paired with a single aggregation rather than a self-join, so the table is computed once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from sitedelta.functions.changes import goal_change, is_significant, metric_change
from sitedelta.functions.json_text import KEEP_NULLS, to_json_record
from sitedelta.functions.measures import to_double
from sitedelta.operators.tally import ObservedMetrics
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions
from sitedelta.sources.tables import require_columns

GOAL_STATS_COLUMNS = ("goal_id", "avg_steps", "avg_duration_sec", "version")


def select_versions(table: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Filter the table to the given versions."""
    return table.filter(F.col("version").isin(*labels))


def numeric_metrics(table: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns, excluding the keys and ``version``."""
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in (*keys, "version")
    ]


def pair_versions(
    table: DataFrame,
    keys: Sequence[str],
    value: Column,
    versions: Versions = V1_V2,
    allow_copies: bool = False,
) -> DataFrame:
    """Pivot ``value`` into ``a`` (base version) and ``b`` (other version) for keys that have both.

    Null keys match each other. A duplicate key within a version fails the job, unless
    ``allow_copies`` is set and the rows are exact duplicates.
    """
    value_aggs, has_conflict = [], F.lit(False)
    for side, label in zip("ab", versions):
        in_version = F.col("version") == label
        value_aggs.append(F.any_value(F.when(in_version, value), True).alias(side))
        row = F.when(in_version, F.struct(*[f"`{name}`" for name in table.columns]))
        has_conflict |= (
            F.min(row) != F.max(row) if allow_copies else F.count_if(in_version) > 1
        )
    message = F.concat(
        F.lit("A version holds conflicting rows for the key "), to_json_record(*keys)
    )
    is_paired = F.col("a").isNotNull() & F.col("b").isNotNull()
    return (
        select_versions(table, versions)
        .groupBy(*keys)
        .agg(*value_aggs, has_conflict.alias("clash"))
        .filter(F.when(F.col("clash"), F.raise_error(message)).otherwise(is_paired))
        .drop("clash")
    )


def pair_metric_versions(
    table: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    versions: Versions = V1_V2,
    allow_copies: bool = False,
) -> DataFrame:
    """Unpivot ``metrics`` to ``keys, metric, v1_value, v2_value``; non-finite values are null."""
    values = F.array(*[F.expr(f"double(`{name}`)") for name in metrics])
    return (
        pair_versions(table, keys, values, versions, allow_copies)
        .select(
            *keys,
            F.inline(F.arrays_zip(F.lit(list(metrics)).alias("metric"), "a", "b")),
        )
        .select(
            *keys,
            "metric",
            to_double(F.col("a")).alias("v1_value"),
            to_double(F.col("b")).alias("v2_value"),
        )
    )


def pair_goal_versions(stats: DataFrame, versions: Versions = V1_V2) -> DataFrame:
    """Pair the mean steps and duration of goals in both versions, excluding null goal ids."""
    require_columns(stats, GOAL_STATS_COLUMNS, "The goal statistics table")
    valid_stats = stats.filter(F.col("goal_id").isNotNull())
    return pair_metric_versions(
        valid_stats, ["goal_id"], ["avg_steps", "avg_duration_sec"], versions
    )


def with_change(
    pairs: DataFrame,
    threshold: float = SIGNIFICANT_PERCENT,
    change_fn: Callable[[Column, Column], Column] = metric_change,
) -> DataFrame:
    """Add ``change_percent`` and the ``significant`` flag."""
    changes = pairs.withColumn(
        "change_percent", change_fn(F.col("v1_value"), F.col("v2_value"))
    )
    return changes.withColumn(
        "significant", is_significant(F.col("change_percent"), threshold)
    )


def compare_metrics(
    table: DataFrame,
    keys: Sequence[str] = (),
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Compute the change in each numeric column per key, or site-wide if there are no keys."""
    require_columns(table, [*keys, "version"], "The metrics table")
    pairs = pair_metric_versions(table, keys, numeric_metrics(table, keys), versions)
    return with_change(pairs, threshold)


def compare_goals(
    stats: DataFrame, versions: Versions = V1_V2, threshold: float = SIGNIFICANT_PERCENT
) -> DataFrame:
    """Compute the change in mean steps and duration for each goal present in both versions."""
    return with_change(pair_goal_versions(stats, versions), threshold, goal_change)


def significant_metrics(changes: DataFrame) -> DataFrame:
    """Keep only the changes flagged as significant."""
    return changes.filter("significant").drop("significant")


def significant_goals(changes: DataFrame) -> DataFrame:
    """Return both metrics for each goal with at least one significant change."""
    any_significant = F.bool_or("significant").over(Window.partitionBy("goal_id"))
    return significant_metrics(changes.withColumn("significant", any_significant))


def comparison_counts(changes: DataFrame, key: str) -> ObservedMetrics:
    """Return observed counts of the ``compared`` and ``significant`` distinct values of ``key``.

    The comparison is already partitioned by key, so flagging each key's first row adds no shuffle.
    """
    is_first_row = (
        F.row_number().over(Window.partitionBy(key).orderBy(F.desc("significant"))) == 1
    )
    compared = F.count_if("leads").alias("compared")
    significant = F.count_if(F.col("leads") & F.col("significant")).alias("significant")
    return ObservedMetrics(
        changes.withColumn("leads", is_first_row), compared, significant
    )


def comparison_json(changes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Serialize each key's changes as JSON: ``metric -> {v1_value, v2_value, change_percent}``."""
    entry = F.struct("metric", F.struct("v1_value", "v2_value", "change_percent"))
    by_metric = F.map_from_entries(F.sort_array(F.collect_list(entry)))
    return changes.groupBy(*keys).agg(
        F.to_json(by_metric, KEEP_NULLS).alias("comparison"),
        F.count_if("significant").cast("int").alias("significant_metrics"),
    )


def as_findings(changes: DataFrame) -> DataFrame:
    """Rename the comparison columns to match the report schema."""
    return changes.withColumnsRenamed(
        {
            "v1_value": "version_a",
            "v2_value": "version_b",
            "change_percent": "relative_change",
        }
    )
