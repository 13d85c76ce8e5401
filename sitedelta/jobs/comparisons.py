"""Jobs that read a metric table, compare its versions and write the result.

Each comparison writes three tables under ``output``: the ``changes``, their ``counts`` and a
``profile`` of the source table. The last two are collected as observed metrics while ``changes``
is written.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators import analysis, compare, snapshots
from sitedelta.operators.profile import profile_aggregates, table_profile
from sitedelta.operators.tally import ObservedMetrics
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions
from sitedelta.sources.staging import replacing_in
from sitedelta.sources.tables import read_table, read_back, write_table


def _write_comparison(
    compare_fn: Callable[[DataFrame], DataFrame],
    key: str,
    df: DataFrame,
    name: str,
    output: str,
) -> DataFrame:
    observed_input = ObservedMetrics(df, *profile_aggregates(df))
    changes = compare_fn(observed_input.rows)
    observed_output = compare.comparison_counts(changes, key)
    with replacing_in(df.sparkSession, output) as staging_dir:
        write_table(
            observed_output.rows.select(changes.columns), f"{staging_dir}/changes"
        )
        profile = table_profile(df, name, totals=observed_input.totals())
        run_in_parallel(
            df.sparkSession,
            lambda: write_table(observed_output.totals(), f"{staging_dir}/counts"),
            lambda: write_table(profile, f"{staging_dir}/profile"),
        )
    return read_back(changes, f"{output}/changes")


def run_site_comparison(
    spark: SparkSession,
    source: str,
    output: str,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Compare every numeric column of a saved ``full_metrics`` table."""
    df = read_table(spark, source, ["version"])
    compare_fn = partial(
        compare.compare_metrics, versions=versions, threshold=threshold
    )
    return _write_comparison(compare_fn, "metric", df, source, output)


def run_goal_comparison(
    spark: SparkSession,
    source: str,
    output: str,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Compare the means of every goal in a saved goal statistics table."""
    df = read_table(spark, source, compare.GOAL_STATS_COLUMNS)
    compare_fn = partial(compare.compare_goals, versions=versions, threshold=threshold)
    return _write_comparison(compare_fn, "goal_id", df, source, output)


def run_page_comparison(
    spark: SparkSession,
    source: str,
    output: str,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Compare every metric of every page in a saved page snapshot table."""
    df = read_table(spark, source, ["page", "version"])
    compare_fn = partial(
        snapshots.compare_pages, versions=versions, threshold=threshold
    )
    return _write_comparison(compare_fn, "page", df, source, output)


def run_analysis_document(
    spark: SparkSession,
    subject: str,
    source: str,
    output: str,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Overwrite ``document`` with the full analysis of a saved ``site`` or ``goals`` table."""
    build_document = {"site": analysis.site_document, "goals": analysis.goal_document}[
        subject
    ]
    document = build_document(read_table(spark, source), source, versions, threshold)
    return write_table(document, f"{output}/document")
