"""Report files: UTF-8 JSON documents of the form ``{"analysis": [finding, ...]}``."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.functions.json_text import to_json_record
from sitedelta.sources import files
from sitedelta.sources.staging import resolve_committed_path, replacing
from sitedelta.sources.tables import write_lines

SAVED_REPORT_SCHEMA = (
    "report_id bigint, kind string, saved_at timestamp_ntz, body string"
)
DOCUMENT_NAME = "report.json"


def read_report(
    spark: SparkSession, path: str, kind: str, one_per_line: bool = False
) -> DataFrame:
    """Read report files as ``report_id, kind, body``, the input schema for grading.

    By default, each file is one multiline report identified by its path. With ``one_per_line``,
    each line is a report and the id also includes a hash of the line.
    """
    report_id = F.col("_metadata.file_path")
    if one_per_line:
        report_id = F.concat_ws("#", report_id, F.md5("value"))
    return spark.read.text(
        resolve_committed_path(spark, path), wholetext=not one_per_line
    ).select(
        report_id.alias("report_id"),
        F.lit(kind).alias("kind"),
        F.col("value").alias("body"),
    )


def nest_findings(
    findings: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Collect the non-key columns into a sorted array per key, with one struct per metric."""
    finding_struct = F.struct(
        *[column for column in findings.columns if column not in keys]
    )
    return findings.groupBy(*keys).agg(
        F.sort_array(F.collect_list(finding_struct)).alias(output_col)
    )


def write_reports(
    findings: DataFrame,
    path: str,
    keys: Sequence[str] = (),
    conclusion: Mapping[str, str] | None = None,
) -> None:
    """Overwrite ``path`` with one report per key, written in parallel as JSON Lines.

    A key, such as a page, has at most one finding per metric. Findings keep their key fields. If
    given, ``conclusion`` is written as an extra line with no findings.
    """
    analysis = F.sort_array(F.collect_list(F.struct(*findings.columns))).alias(
        "analysis"
    )
    lines = findings.groupBy(*keys).agg(analysis).select(to_json_record("*"))
    if conclusion is not None:
        line = json.dumps(
            {"analysis": [], "conclusion": dict(conclusion)}, ensure_ascii=False
        )
        lines = lines.union(
            findings.sparkSession.range(1, numPartitions=1).select(F.lit(line))
        )
    write_lines(lines, path)


def write_report(findings: DataFrame, path: str, order: Sequence[str]) -> None:
    """Overwrite ``path`` with a folder containing all findings in a single ``report.json``.

    A single task writes the file, but it streams the findings line by line and never holds the
    array in memory. Use ``write_reports`` when the number of findings scales with the site.
    """
    spark = findings.sparkSession
    finding_lines = findings.select(
        F.lit(1).alias("part"),
        F.struct(*order).alias("place"),
        to_json_record("*").alias("line"),
    )
    envelope = spark.sql(
        """VALUES (0, '{"analysis": ['), (2, ']}') AS frame(part, line)"""
    )
    lines = finding_lines.unionByName(envelope, allowMissingColumns=True)
    needs_comma = (F.col("part") == 1) & (F.col("line_no") > 1)
    document = (
        lines.repartition(1)
        .sortWithinPartitions("part", "place")
        .withColumn("line_no", F.monotonically_increasing_id())
        .select(F.concat(F.when(needs_comma, ",").otherwise(""), "line"))
    )
    with replacing(spark, path) as target:
        document.write.text(target, compression="none")
        (part_file,) = [
            name for name in files.list_names(spark, target) if name.startswith("part-")
        ]
        files.rename(spark, f"{target}/{part_file}", f"{target}/{DOCUMENT_NAME}")
