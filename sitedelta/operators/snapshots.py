"""Page snapshots: tables of precomputed metrics with one row per page and version.

A snapshot may be delivered more than once, so identical rows are deduplicated.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.changes import metric_change
from sitedelta.functions.prompts import extract_placeholders, render_prompt
from sitedelta.operators.compare import (
    as_findings,
    numeric_metrics,
    pair_metric_versions,
    pair_versions,
    select_versions,
    with_change,
)
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions
from sitedelta.sources.tables import require_columns

# Maps each rate name to its (numerator, denominator) columns.
FUNNEL_RATES = {
    "step_1": ("funnel_step_1", "sessions"),
    "step_2": ("funnel_step_2", "funnel_step_1"),
    "step_3": ("funnel_step_3", "funnel_step_2"),
    "form_abandonment": ("form_abandoned", "form_started"),
}


class ScaleRule(NamedTuple):
    """Multiply ``column`` by ``factor`` on the rows where ``condition`` holds."""

    condition: Column
    column: str
    factor: float


def page_section() -> Column:
    """Return the page's section: its name up to the first slash."""
    return F.substring_index("page", "/", 1)


def _measure_columns(snapshots: DataFrame) -> list[str]:
    return numeric_metrics(snapshots, keys=["page", "page_id"])


def _paired_measures(snapshots: DataFrame, versions: Versions) -> DataFrame:
    require_columns(snapshots, ["page", "version"], "The snapshot table")
    metric_cols = _measure_columns(snapshots)
    return pair_metric_versions(
        snapshots, ["page"], metric_cols, versions, allow_copies=True
    )


def compare_pages(
    snapshots: DataFrame,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Compare each metric for pages in both versions; ``relative_change`` is a fraction."""
    findings = as_findings(
        with_change(_paired_measures(snapshots, versions), threshold)
    )
    return findings.withColumn("relative_change", F.col("relative_change") / 100)


def count_page_changes(
    snapshots: DataFrame,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Count the pages compared per metric, and those with a significant increase or decrease."""
    all_metrics = snapshots.sparkSession.tvf.explode(
        F.lit(_measure_columns(snapshots))
    ).toDF("metric")
    change = F.col("relative_change")
    is_significant = F.col("significant")
    return (
        compare_pages(snapshots, versions, threshold)
        .unionByName(all_metrics, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            F.count(change).alias("compared_pages"),
            F.count_if(is_significant).alias("significant_pages"),
            F.count_if(is_significant & (change > 0)).alias("risen_pages"),
            F.count_if(is_significant & (change < 0)).alias("fallen_pages"),
        )
    )


def _relative_change() -> Column:
    return F.try_divide(F.col("version_b") - F.col("version_a"), F.abs("version_a"))


def with_z_scores(findings: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add the ``z_score`` of each relative change against the same metric in ``reference_df``.

    The score is null if the baseline is 0 or the metric has fewer than two distinct changes.
    """
    change = _relative_change()
    # Identical values can yield a nonzero stddev from floating-point error, so check the range.
    stddev = F.when(F.min(change) < F.max(change), F.stddev_samp(change))
    stats = reference_df.groupBy("metric").agg(
        F.avg(change).alias("mean"), stddev.alias("deviation")
    )
    z_score = F.try_divide(change - F.col("mean"), F.col("deviation")).alias("z_score")
    # Safe to broadcast: the stats have one row per metric, regardless of the number of pages.
    return findings.join(F.broadcast(stats), "metric").select(
        *findings.columns, z_score
    )


def find_outlier_changes(
    snapshots: DataFrame, versions: Versions = V1_V2, z_threshold: float = 2.0
) -> DataFrame:
    """Find changes more than ``z_threshold`` standard deviations from the metric's mean change."""
    changes = as_findings(_paired_measures(snapshots, versions))
    outliers = with_z_scores(changes, changes).filter(F.abs("z_score") > z_threshold)
    return outliers.select(
        "page", "metric", _relative_change().alias("relative_change"), "z_score"
    )


def section_rate_changes(
    snapshots: DataFrame,
    rates: Mapping[str, tuple[str, str]] = FUNNEL_RATES,
    versions: Versions = V1_V2,
) -> DataFrame:
    """Compute pooled rates and their change per section, including pages in only one version."""

    def pooled_rate(numerator: str, denominator: str, version: str) -> Column:
        is_valid = (
            (F.col("version") == version)
            & F.isnotnull(numerator)
            & F.isnotnull(denominator)
        )
        return F.try_divide(
            F.sum(F.when(is_valid, F.col(numerator).cast("double"))),
            F.sum(F.when(is_valid, F.col(denominator).cast("double"))),
        )

    count_cols = sorted({name for pair in rates.values() for name in pair})
    pages = (
        select_versions(snapshots, versions)
        .select("page", "version", *count_cols)
        .distinct()
    )
    rate_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            pooled_rate(*pair, versions.base).alias("v1_value"),
            pooled_rate(*pair, versions.other).alias("v2_value"),
        )
        for name, pair in rates.items()
    ]
    return (
        pages.groupBy(page_section().alias("section"))
        .agg(F.array(*rate_structs).alias("rates"))
        .select("section", F.inline("rates"))
        .withColumn(
            "change_percent", metric_change(F.col("v1_value"), F.col("v2_value"))
        )
    )


def scale_where(df: DataFrame, rules: Sequence[ScaleRule]) -> DataFrame:
    """Apply the scaling rules, preserving column types; integers are truncated toward zero.

    Conditions are evaluated on the original values. If several rules match the same row and
    column, their factors are multiplied.
    """
    require_columns(df, [rule.column for rule in rules], "The table to adjust")
    factors: dict[str, Column] = {}
    for condition, column, factor in rules:
        factors[column] = F.when(condition, float(factor)).otherwise(1.0) * factors.get(
            column, 1.0
        )

    def scale_column(column: str, factor: Column) -> Column:
        product = (F.col(column) * factor).cast(df.schema[column].dataType)
        return F.when(factor == 1, F.col(column)).otherwise(product)

    return df.withColumns(
        {column: scale_column(column, factor) for column, factor in factors.items()}
    )


def page_prompts(
    snapshots: DataFrame, template: str, versions: Versions = V1_V2
) -> DataFrame:
    """Fill the template's ``{page}``, ``{column_a}`` and ``{column_b}`` for each paired page."""
    candidate_cols = {name[:-2] for name in extract_placeholders(template)} | {
        "page",
        "version",
    }
    selected_cols = [column for column in snapshots.columns if column in candidate_cols]
    values = {
        f"{column}_{side}": F.col(side)[column]
        for column in selected_cols
        for side in "ab"
    }
    prompt = render_prompt(template, values | {"page": F.col("page")})
    projected = snapshots.select(*selected_cols)
    paired = pair_versions(
        projected, ["page"], F.struct(*selected_cols), versions, allow_copies=True
    )
    return paired.select("page", prompt.alias("prompt"))
