"""Serialize a version comparison as a single JSON document for prompts and tools.

Each document describes an aggregated table with one row per version, or two rows per common goal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.json_text import to_json_record
from sitedelta.operators.compare import (
    GOAL_STATS_COLUMNS,
    compare_goals,
    compare_metrics,
)
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions
from sitedelta.sources.tables import missing_columns


def _aliased_columns(**values: Column | object) -> list[Column]:
    return [F.lit(value).alias(name) for name, value in values.items()]


def _named_struct(**values: Column | object) -> Column:
    return F.struct(*_aliased_columns(**values))


def _collect_sorted_map(
    key: Column, value: Column, condition: Column | bool = True
) -> Column:
    """Aggregate the rows matching ``condition`` into a map sorted by key."""
    entry = F.when(F.lit(condition), F.struct(key.alias("key"), value.alias("value")))
    entries = F.array_sort(
        F.collect_list(entry),
        lambda a, b: F.when(a["key"] < b["key"], -1)
        .when(a["key"] > b["key"], 1)
        .otherwise(0),
    )
    return F.map_from_entries(entries)


def _metric_summary_fields() -> list[Column]:
    metric = F.col("metric")
    values = F.struct("v1_value", "v2_value", "change_percent")
    significant = _collect_sorted_map(metric, values, F.col("significant"))
    return _aliased_columns(
        compared=_collect_sorted_map(metric, values), significant=significant
    )


def _table_metadata_fields(
    df: DataFrame, source: str, **extra_fields: Column | object
) -> list[Column]:
    names, types = (F.lit(list(part)) for part in zip(*df.dtypes))
    data_types = F.map_from_arrays(names, types)
    size = {"total_rows": F.col("total_rows"), "total_columns": len(df.columns)}
    return _aliased_columns(
        data_structure=_named_struct(**size, **extra_fields),
        data_info=_named_struct(
            source_file=source, columns_available=names, data_types=data_types
        ),
    )


def _with_table_stats(
    changes: DataFrame, df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add the row count and the given aggregates of ``df`` to the single row of ``changes``."""
    summary = df.agg(_named_struct(total_rows=F.count("*"), **aggregates)).scalar()
    return changes.withColumn("table", summary).select("*", "table.*")


def site_document(
    metrics: DataFrame,
    source: str,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Summarize a metrics table's size and schema as JSON, with a comparison if it has both versions."""
    changes = compare_metrics(metrics, [], versions, threshold).agg(
        *_metric_summary_fields()
    )
    summary = _with_table_stats(
        changes, metrics, found=F.sort_array(F.collect_set("version"))
    )
    has_both = F.array_contains("found", versions.base) & F.array_contains(
        "found", versions.other
    )
    metadata = _table_metadata_fields(metrics, source, versions_found=F.col("found"))
    comparison = _aliased_columns(
        metrics_comparison=F.col("compared"),
        significant_changes_20pct=F.col("significant"),
    )
    counts = _aliased_columns(
        total_metrics=F.when(has_both, F.size("compared").cast("long")),
        significant_changes_count=F.when(has_both, F.size("significant").cast("long")),
    )
    full_json = to_json_record(*metadata, *comparison, *counts)
    metadata_json = to_json_record(*metadata)
    document = F.when(has_both, full_json).otherwise(metadata_json).alias("document")
    return summary.select(document, "total_rows", *counts)


def goal_document(
    stats: DataFrame,
    source: str,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Summarize goal statistics as JSON. If columns are missing, an error replaces the comparison."""
    metadata = _table_metadata_fields(stats, source, columns=stats.columns)
    if missing_columns(stats, GOAL_STATS_COLUMNS):
        error = f"Found the columns {stats.columns}, but {list(GOAL_STATS_COLUMNS)} are required"
        document = to_json_record(*metadata, *_aliased_columns(error=error))
        null_long = F.lit(None).cast("long")
        counts = _aliased_columns(
            total_goals=null_long, significant_goals_count=null_long
        )
        row_count_df = stats.agg(F.count("*").alias("total_rows"))
        return row_count_df.select(document.alias("document"), "total_rows", *counts)

    def collect_goal_ids(version: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("version") == version, F.col("goal_id")))
        )

    goal_id = F.col("goal_id").cast("string")
    significant = F.col("significant")
    by_goal = (
        compare_goals(stats, versions, threshold)
        .groupBy("goal_id")
        .agg(*_metric_summary_fields())
    )
    changes = by_goal.agg(
        _collect_sorted_map(goal_id, F.col("compared")).alias("goals_comparison"),
        _collect_sorted_map(goal_id, significant, F.size(significant) > 0).alias(
            "significant_goals"
        ),
    )
    v1_ids, v2_ids = map(collect_goal_ids, versions)
    versions_info = _named_struct(
        v1_goals_count=F.size(v1_ids),
        v2_goals_count=F.size(v2_ids),
        v1_goal_ids=v1_ids,
        v2_goal_ids=v2_ids,
    )
    counts = _aliased_columns(
        total_goals=F.size("goals_comparison").cast("long"),
        significant_goals_count=F.size("significant_goals").cast("long"),
    )
    document = to_json_record(*metadata, "versions_info", *changes.columns, *counts)
    summary = _with_table_stats(changes, stats, versions_info=versions_info)
    return summary.select(document.alias("document"), "total_rows", *counts)
