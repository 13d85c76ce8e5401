"""Queries over the workbooks that teams use to define and track their goals."""

from pyspark.sql import DataFrame, SparkSession

from sitedelta.jobs.intake import (
    build_goal_catalog,
    export_workbook_records,
    ingest_typed_cells,
    ingest_workbooks,
    load_sheet_table,
)
from sitedelta.operators.sheet_table import SheetField
from sitedelta.operators.sheets import column_types, typed_cells
from sitedelta.plans.shop import load
from sitedelta.sources.scratch import scratch_folder
from sitedelta.sources.workbooks import read_workbooks

TRACKED_FIELDS = (
    SheetField("goal_id", "decimal(20,0)", "Номер цели"),
    SheetField("goal_name", "string", "Название цели"),
    SheetField("tracked_date", "date", "Дата"),
    SheetField("planned", "bigint", "План"),
    SheetField("actual", "bigint", "Факт"),
    SheetField("share", "double", "Доля, %"),
    SheetField("is_active", "boolean", "Активна"),
    SheetField("updated_at", "timestamp_ntz", "Обновлено"),
)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all workbook sheets into one table of cells with their column headers."""
    workbooks = load(spark, data_dir, "goal_workbooks")
    return ingest_workbooks(workbooks, scratch_folder(spark, "workbooks"))


def workbook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sheet row as a JSON record keyed by header, for prompts and other tools."""
    workbooks = load(spark, data_dir, "goal_workbooks")
    return export_workbook_records(workbooks, scratch_folder(spark, "workbook-records"))


def workbook_goal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all goal sheets into one catalog with a single name and description per goal."""
    workbooks = load(spark, data_dir, "goal_workbooks")
    return build_goal_catalog(workbooks, scratch_folder(spark, "goal-catalog"))


def tracking_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tracking sheet row as JSON with native numbers, booleans and ISO dates."""
    workbooks = load(spark, data_dir, "tracking_workbooks")
    return export_workbook_records(workbooks, scratch_folder(spark, "tracking-records"))


def tracking_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tracking sheet cell with its kind and its value in the matching typed column."""
    workbooks = load(spark, data_dir, "tracking_workbooks")
    return ingest_typed_cells(workbooks, scratch_folder(spark, "tracking-cells"))


def tracking_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each tracking sheet column and count the cells that do not match it."""
    return column_types(
        typed_cells(read_workbooks(load(spark, data_dir, "tracking_workbooks")))
    )


def tracking_sheet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all teams' targets and actuals per goal into a typed table, flagging invalid values."""
    workbooks = load(spark, data_dir, "tracking_workbooks")
    return load_sheet_table(
        workbooks, TRACKED_FIELDS, scratch_folder(spark, "tracking-table")
    )
