"""Restartable pipeline from raw logs to findings graded by severity."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.jobs.metrics import GOAL_VISIT_COLUMNS, HIT_COLUMNS
from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators.compare import (
    as_findings,
    compare_goals,
    compare_metrics,
    significant_metrics,
)
from sitedelta.operators.findings import flatten_reports, with_severity
from sitedelta.operators.goals import goal_stats
from sitedelta.operators.site import site_metrics
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Versions
from sitedelta.sources import files
from sitedelta.sources.logs import HITS, VISITS, LogSource, read_log
from sitedelta.sources.reports import nest_findings, read_report, write_reports
from sitedelta.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_FINISHED"


class Stage(NamedTuple):
    """A completed stage's output path and a token that changes on every rebuild."""

    path: str
    token: str


def run_stage(
    spark: SparkSession,
    path: str,
    inputs: object,
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], object] = write_table,
) -> Stage:
    """Build the output at ``path``, unless it was already completed with the same ``inputs``.

    The completion marker is written last, inside the output directory, so an overwrite removes it
    and a partially written output never has one.
    """
    marker_path = f"{path}/{COMPLETION_MARKER}"
    if files.exists(spark, marker_path):
        marker = json.loads(files.read_text(spark, marker_path))
        if marker["inputs"] == repr(inputs):
            log.info("Reusing %s", path)
            return Stage(path, marker["token"])
    write(build(), path)
    token = uuid.uuid4().hex
    files.create_text(
        spark, marker_path, json.dumps({"inputs": repr(inputs), "token": token})
    )
    return Stage(path, token)


def run_graded_findings(
    spark: SparkSession,
    visits: LogSource,
    hits: LogSource,
    output: str,
    versions: Versions = V1_V2,
    threshold: float = SIGNIFICANT_PERCENT,
) -> DataFrame:
    """Grade significant site and goal metric changes, writing every stage under ``output``.

    A restart reuses completed stages. A stage is rebuilt after a change to its settings, an
    upstream stage, or the path, size or modification time of any log file.
    """
    visits_df = read_log(spark, VISITS, visits, GOAL_VISIT_COLUMNS)
    hits_df = read_log(spark, HITS, hits, HIT_COLUMNS)
    fingerprints = [_fingerprint_source(spark, source) for source in (visits, hits)]
    settings = {"versions": versions, "threshold": float(threshold)}

    def build_report(
        scope: str, df: DataFrame, compare_fn: Callable, write: Callable
    ) -> Stage:
        metrics_stage = run_stage(
            spark, f"{output}/{scope}_metrics", fingerprints, lambda: df
        )
        changes_stage = run_stage(
            spark,
            f"{output}/{scope}_changes",
            (metrics_stage.token, settings),
            lambda: compare_fn(read_table(spark, metrics_stage.path), **settings),
        )
        return run_stage(
            spark,
            f"{output}/{scope}_reports",
            changes_stage.token,
            lambda: as_findings(
                significant_metrics(read_table(spark, changes_stage.path))
            ),
            write,
        )

    site_stage, goal_stage = run_in_parallel(
        spark,
        lambda: build_report(
            "site", site_metrics(visits_df, hits_df), compare_metrics, write_reports
        ),
        lambda: build_report(
            "goal", goal_stats(visits_df), compare_goals, _write_goal_reports
        ),
    )
    graded_stage = run_stage(
        spark,
        f"{output}/graded_findings",
        (site_stage.token, goal_stage.token),
        lambda: _grade_saved_reports(spark, site_stage.path, goal_stage.path),
    )
    return read_table(spark, graded_stage.path)


def _fingerprint_source(spark: SparkSession, source: LogSource) -> list[tuple]:
    paths = {None: source} if isinstance(source, str) else source
    return sorted(
        (label, path, files.fingerprint(spark, path)) for label, path in paths.items()
    )


def _write_goal_reports(findings: DataFrame, path: str) -> None:
    write_reports(
        nest_findings(findings, ["goal_id"], "metrics"), path, keys=["goal_id"]
    )


def _grade_saved_reports(
    spark: SparkSession, site_reports: str, goal_reports: str
) -> DataFrame:
    reports = read_report(
        spark, site_reports, "metrics", one_per_line=True
    ).unionByName(read_report(spark, goal_reports, "goals", one_per_line=True))
    return with_severity(flatten_reports(reports)).select(
        F.when(F.col("kind") == "goals", "goal").otherwise("site").alias("scope"),
        F.coalesce("goal_id", F.lit("site")).alias("subject"),
        "metric",
        "version_a",
        "version_b",
        "magnitude",
        "status",
        "direction",
    )
