"""Ingestion jobs that write valid records and quarantine the rest for review."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators import catalog, robots, sheets
from sitedelta.operators.findings import validate_replies
from sitedelta.operators.sheet_table import SheetField, sheet_table
from sitedelta.operators.visits import has_invalid_list, find_invalid_lists
from sitedelta.sources.logs import HITS, VISITS, LogSource, read_full_log
from sitedelta.sources.scratch import materialize
from sitedelta.sources.staging import replacing_in
from sitedelta.sources.tables import read_back, write_lines, write_table
from sitedelta.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)


def quarantine_visits(
    visits: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Write each visit whole to ``visits/lists=clean`` or ``visits/lists=quarantine``.

    Both folders come from one pass and one commit, so they always add up to the input. With
    ``strict``, a list that is no JSON array stops the job. Returns the faults.
    """
    status = F.when(has_invalid_list(strict), "quarantine").otherwise("clean")
    written = write_table(
        visits.withColumn("lists", status), f"{output}/visits", split_by="lists"
    )
    return find_invalid_lists(written.filter(F.col("lists") == "quarantine"))


def filter_robots(
    spark: SparkSession,
    visits: LogSource,
    hits: LogSource,
    output: str,
    limit: int = robots.MAX_HITS_PER_MINUTE,
) -> DataFrame:
    """Partition both logs into bot and non-bot traffic and return metrics per traffic type.

    Full rows are written to ``<log>/rows=kept`` or ``<log>/rows=robot`` in one pass and one commit,
    so the partitions always reconcile with the input. Visits are enriched with ``client_id``, and
    ``robots`` lists the clients that sent more than ``limit`` hits in a minute. Existing tables are
    replaced only after all new tables are written.
    """
    visits_df = read_full_log(
        spark, VISITS, visits, ("visit_id", "watch_ids", "visit_duration")
    )
    hits_df = read_full_log(spark, HITS, hits, ("watch_id", "ts", "client_id"))
    with replacing_in(spark, output) as staging_dir:
        summary = _write_by_traffic_type(visits_df, hits_df, staging_dir, limit)
    return read_back(summary, f"{output}/summary")


def _write_by_traffic_type(
    visits: DataFrame, hits: DataFrame, output: str, limit: int
) -> DataFrame:
    robots_df = write_table(robots.find_robots(hits, limit), f"{output}/robots")

    def write_partitioned(df: DataFrame, name: str) -> DataFrame:
        classified = robots.with_traffic_type(df.drop("traffic", "rows"), robots_df)
        partition = F.when(F.col("traffic") == "robot", "robot").otherwise("kept")
        written = write_table(
            classified.withColumn("rows", partition), f"{output}/{name}", "rows"
        )
        for value in ("kept", "robot"):
            written.drop("rows").limit(0).write.parquet(
                f"{output}/{name}/rows={value}", "ignore"
            )
        return written

    written_logs = run_in_parallel(
        hits.sparkSession,
        lambda: write_partitioned(robots.with_client(visits, hits), "visits"),
        lambda: write_partitioned(hits, "hits"),
    )
    return write_table(robots.traffic_summary(*written_logs), f"{output}/summary")


def ingest_replies(replies: DataFrame, output: str) -> DataFrame:
    """Validate replies, overwrite ``reports`` and ``rejected``, and return each reply's status.

    Reports are written one per line, partitioned by kind.
    """
    is_ok = F.col("status") == "ok"
    raw_if_rejected = F.when(~is_ok, F.col("reply"))
    validated = materialize(
        validate_replies(replies).withColumn("reply", raw_if_rejected)
    )
    rejected = validated.filter(~is_ok).select("reply_id", "kind", "status", "reply")
    with replacing_in(replies.sparkSession, output) as staging_dir:
        write_lines(
            validated.filter(is_ok).select("kind", "report"),
            f"{staging_dir}/reports",
            "kind",
        )
        write_table(rejected, f"{staging_dir}/rejected")
    return validated.select("reply_id", "kind", "status", "item_count")


@contextmanager
def _workbook_ingestion(
    workbooks: DataFrame, output: str
) -> Iterator[tuple[DataFrame, str]]:
    """Yield sheet rows and a staging directory whose tables are published with ``unreadable``."""
    rows = materialize(read_workbooks(workbooks))
    with replacing_in(rows.sparkSession, output) as staging_dir:
        num_unreadable = write_table(
            catalog.unreadable_workbooks(rows), f"{staging_dir}/unreadable"
        ).count()
        yield rows, staging_dir
    if num_unreadable:
        log.warning(
            "%d workbooks cannot be read; see %s/unreadable", num_unreadable, output
        )


def ingest_workbooks(workbooks: DataFrame, output: str) -> DataFrame:
    """Overwrite ``cells`` with all cells of all sheets and ``unreadable`` with the bad files."""
    with _workbook_ingestion(workbooks, output) as (rows, staging_dir):
        cells = write_table(catalog.workbook_cells(rows), f"{staging_dir}/cells")
    return read_back(cells, f"{output}/cells")


def export_workbook_records(workbooks: DataFrame, output: str) -> DataFrame:
    """Overwrite ``records`` with all rows of all sheets and ``unreadable`` with the bad files."""
    with _workbook_ingestion(workbooks, output) as (rows, staging_dir):
        records = write_table(sheets.workbook_records(rows), f"{staging_dir}/records")
    return read_back(records, f"{output}/records")


def ingest_typed_cells(workbooks: DataFrame, output: str) -> DataFrame:
    """Overwrite ``typed_cells``, ``column_types`` and ``unreadable``; return ``typed_cells``."""
    with _workbook_ingestion(workbooks, output) as (rows, staging_dir):
        cells = write_table(sheets.typed_cells(rows), f"{staging_dir}/typed_cells")
        write_table(sheets.column_types(cells), f"{staging_dir}/column_types")
    return read_back(cells, f"{output}/typed_cells")


def load_sheet_table(
    workbooks: DataFrame, fields: Sequence[SheetField], output: str
) -> DataFrame:
    """Overwrite ``sheet_table`` (the declared fields of all sheets) and ``unreadable``."""
    with _workbook_ingestion(workbooks, output) as (rows, staging_dir):
        table = write_table(sheet_table(rows, fields), f"{staging_dir}/sheet_table")
    return read_back(table, f"{output}/sheet_table")


def build_goal_catalog(workbooks: DataFrame, output: str) -> DataFrame:
    """Overwrite ``catalog`` with the merged goal sheets and ``unreadable`` with the bad files."""
    with _workbook_ingestion(workbooks, output) as (rows, staging_dir):
        merged = write_table(catalog.merge_goal_sheets(rows), f"{staging_dir}/catalog")
    return read_back(merged, f"{output}/catalog")
