"""Build reports with generated advice from comparisons, and dashboard tables from those reports.

Each report caches provider responses in ``<output>/replies`` and overwrites ``<output>/report``.
A finding whose call failed stays in the report without advice and is retried on the next run.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.functions.display import metric_unit
from sitedelta.jobs.advice import Advisor, generate_advice
from sitedelta.jobs.intake import build_goal_catalog
from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators.catalog import (
    describe_goals,
    merge_goal_sheets,
    unreadable_workbooks,
)
from sitedelta.operators.compare import (
    as_findings,
    compare_goals,
    significant_goals,
    significant_metrics,
)
from sitedelta.operators.findings import metric_cards, severity_summary, severity_table
from sitedelta.operators.goals import goal_stats
from sitedelta.operators.snapshots import compare_pages, with_z_scores
from sitedelta.operators.verdict import build_scorecard, pick_winner
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions
from sitedelta.sources.reports import nest_findings, write_report, write_reports
from sitedelta.sources.scratch import materialize
from sitedelta.sources.staging import replacing_in
from sitedelta.sources.tables import read_table, read_back, write_table
from sitedelta.sources.workbooks import list_workbooks, read_workbooks

log = logging.getLogger(__name__)

_GOAL_COLUMNS = ["goal_id", "goal_name", "goal_description"]


def _with_units(changes: DataFrame, *subject_columns: str) -> DataFrame:
    unit = metric_unit(F.col("metric")).alias("unit")
    value_columns = ["version_a", "version_b", "relative_change"]
    return as_findings(changes).select(*subject_columns, "metric", unit, *value_columns)


def metrics_report(changes: DataFrame, output: str, advisor: Advisor) -> DataFrame:
    """Write the significant rows of a site comparison as one document and return them."""
    findings = _with_units(significant_metrics(changes))
    report = generate_advice(findings, advisor, f"{output}/replies").drop("status")
    write_report(report, f"{output}/report", order=["metric"])
    return report


def _read_catalog(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet or workbook catalog eagerly, so that read errors cannot surface later."""
    try:
        if not path.endswith(".xlsx"):
            return materialize(read_table(spark, path, _GOAL_COLUMNS))
        sheet_rows = materialize(read_workbooks(list_workbooks(spark, path)))
        if unreadable := unreadable_workbooks(sheet_rows).first():
            raise ValueError(unreadable.error)
        return merge_goal_sheets(sheet_rows)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "Goals stay unnamed, as the catalogue at %s cannot be read: %s", path, error
        )
        return None


def goals_report(
    changes: DataFrame, output: str, advisor: Advisor, catalog: str | None = None
) -> DataFrame:
    """Write both metrics of each significantly changed goal, nested by goal; return flat rows."""
    catalog_df = _read_catalog(changes.sparkSession, catalog) if catalog else None
    return _write_goals_report(
        describe_goals(significant_goals(changes), catalog_df),
        _GOAL_COLUMNS,
        output,
        advisor,
    )


def workbook_goals_report(
    visits: DataFrame,
    workbooks: DataFrame,
    output: str,
    advisor: Advisor,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Build the goal report from the raw visit log and the teams' workbooks.

    Also writes the merged ``catalog`` and lists ``unreadable`` files, which do not fail the job.
    """
    catalog_df, changes = run_in_parallel(
        visits.sparkSession,
        lambda: build_goal_catalog(workbooks, output),
        lambda: materialize(compare_goals(goal_stats(visits), versions, threshold)),
    )
    goal_changes = significant_goals(changes).join(catalog_df, "goal_id", "left")
    return _write_goals_report(
        goal_changes, [*_GOAL_COLUMNS, "workbook_id"], output, advisor
    )


def _write_goals_report(
    goal_changes: DataFrame, goal_columns: list[str], output: str, advisor: Advisor
) -> DataFrame:
    report = generate_advice(
        _with_units(goal_changes, *goal_columns), advisor, f"{output}/replies"
    ).drop("status")
    write_report(
        nest_findings(report, goal_columns, "metrics"),
        f"{output}/report",
        order=["goal_id"],
    )
    return report


def page_report(page_changes: DataFrame, output: str, advisor: Advisor) -> DataFrame:
    """Write the significant rows of a page comparison, one document per page, and return them."""
    findings = significant_metrics(page_changes)
    report = generate_advice(findings, advisor, f"{output}/replies").drop("solution")
    write_reports(report, f"{output}/report", keys=["page"])
    return report


def page_conclusion_report(
    snapshots: DataFrame,
    output: str,
    advisor: Advisor,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Report each significant page change with its z-score, along with the winning version.

    The report has one line per page and one for the conclusion, all replaced in a single write.
    """
    changes = compare_pages(snapshots, versions, threshold)
    verdict = pick_winner(
        build_scorecard(snapshots, versions=versions, threshold=threshold), versions
    )
    advice, conclusion = run_in_parallel(
        snapshots.sparkSession,
        lambda: generate_advice(
            significant_metrics(changes), advisor, f"{output}/replies"
        ),
        lambda: verdict.select("winning_version", "reason").first().asDict(),
    )
    # Z-scores depend on all other pages; omit them from prompts so cached replies stay reusable.
    scored = with_z_scores(advice, changes).withColumn("significant", F.lit(True))
    findings = materialize(scored.select(*changes.columns, "z_score", "insight"))
    write_reports(findings, f"{output}/report", keys=["page"], conclusion=conclusion)
    report = findings.withColumns(
        {name: F.lit(text) for name, text in conclusion.items()}
    )
    return report.drop("significant")


def publish_dashboard(reports: DataFrame, output: str) -> DataFrame:
    """Overwrite ``findings``, ``cards`` and ``summary`` from site reports; return the summary."""
    with replacing_in(reports.sparkSession, output) as staging_dir:
        write_table(severity_table(reports), f"{staging_dir}/findings")
        write_table(metric_cards(reports), f"{staging_dir}/cards")
        summary = write_table(severity_summary(reports), f"{staging_dir}/summary")
    return read_back(summary, f"{output}/summary")
