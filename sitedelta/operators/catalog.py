"""Build the goal catalogue from workbooks, join it to goals and reconcile it with the logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.ids import to_uint64
from sitedelta.operators.visits import explode_goals

# The column headers of a goal sheet.
GOAL_NUMBER_HEADER = "Номер цели"
GOAL_NAME_HEADER = "Название цели"
GOAL_DESCRIPTION_HEADER = "Описание"


def workbook_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return each non-empty cell with its header; an unreadable workbook gives one row of nulls."""
    data_or_error_rows = sheet_rows.filter(F.isnotnull("row_no") | F.isnotnull("error"))
    cells = data_or_error_rows.select(
        "*", F.explode_outer("cells").alias("column_no", "cell_value")
    )
    return cells.select(
        "workbook_id",
        "sheet",
        "row_no",
        "column_no",
        F.try_element_at("headers", "column_no").alias("header"),
        "cell_value",
        F.col("error").isNull().alias("readable"),
    )


def unreadable_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return the id, path and error of each workbook that could not be read."""
    return sheet_rows.filter(F.col("error").isNotNull()).select(
        "workbook_id", "file_path", "error"
    )


def _cell_by_header(header: Column | str) -> Column:
    """Look up a cell by header in any column order, using the leftmost of duplicate headers."""
    column_numbers = F.map_keys(F.map_filter("headers", lambda _, text: text == header))
    return F.try_element_at("cells", F.array_min(column_numbers))


def merge_goal_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return each goal's name and description from its first entry in its latest workbook."""
    entry = F.struct(
        _cell_by_header(GOAL_NAME_HEADER).alias("goal_name"),
        _cell_by_header(GOAL_DESCRIPTION_HEADER).alias("goal_description"),
        "workbook_id",
    )
    priority = F.struct("workbook_id", -F.col("sheet_no"), -F.col("row_no"))
    return (
        sheet_rows.withColumn(
            "goal_id", to_uint64(F.trim(_cell_by_header(GOAL_NUMBER_HEADER)))
        )
        .filter(F.col("goal_id").isNotNull())
        .groupBy("goal_id")
        .agg(F.max_by(entry, priority).alias("entry"), F.count("*").alias("entries"))
        .select("goal_id", "entry.*", "entries")
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row per goal, with its first entry's name and description and its entry count.

    A catalogue merged from workbooks is already unique by goal and needs no ``entry_id``.
    """
    entry = F.struct("goal_name", "goal_description")
    first_entry = (
        F.min_by(entry, "entry_id") if "entry_id" in catalog.columns else F.min(entry)
    )
    return (
        catalog.filter(F.col("goal_id").isNotNull())
        .groupBy("goal_id")
        .agg(first_entry.alias("texts"), F.count("*").alias("catalog_entries"))
        .select("goal_id", "texts.*", "catalog_entries")
    )


def describe_goals(goals: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Add ``goal_name`` and ``goal_description``; both are null for goals not in the catalogue."""
    if catalog is None:
        null_string = F.lit(None).cast("string")
        return goals.withColumns(
            {"goal_name": null_string, "goal_description": null_string}
        )
    return goals.join(
        deduplicate_catalog(catalog).drop("catalog_entries"), "goal_id", "left"
    )


def audit_catalog(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each reached or catalogued goal as ``matched``, ``undescribed`` or ``unreached``."""
    reached_goals = explode_goals(visits).filter(F.col("goal_id").isNotNull())
    occurrences = reached_goals.groupBy("goal_id").agg(
        F.count("*").alias("occurrences")
    )
    status = (
        F.when(F.col("catalog_entries") == 0, "undescribed")
        .when(F.col("occurrences") == 0, "unreached")
        .otherwise("matched")
    )
    return (
        occurrences.join(deduplicate_catalog(catalog), "goal_id", "full")
        .fillna(0, ["occurrences", "catalog_entries"])
        .select(
            "goal_id",
            "goal_name",
            "occurrences",
            "catalog_entries",
            status.alias("status"),
        )
    )
