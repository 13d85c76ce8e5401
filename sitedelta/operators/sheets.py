"""Convert spreadsheet rows to JSON records, typed cells and column profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.sources.cell_types import CELL_KINDS

_COLUMN_KEY = ["workbook_id", "sheet_no", "sheet", "column_no", "column_name"]


def _cell_as_json(column_no: Column) -> Column:
    typed_cell = F.try_element_at("typed", column_no)
    return (
        F.when(
            typed_cell.isNull(), F.try_element_at("cells", column_no).cast("variant")
        )
        .when(
            typed_cell["kind"].isin("number", "boolean"),
            F.parse_json(typed_cell["value"]),
        )
        .when(typed_cell["kind"] != "error", typed_cell["value"].cast("variant"))
    )


def workbook_records(sheet_rows: DataFrame) -> DataFrame:
    """Serialize each sheet row as a JSON ``record`` keyed by the sheet's ``columns``.

    Numbers and booleans use native JSON types, dates and times are ISO 8601 strings, and text is
    never coerced. Empty cells and errors such as ``#N/A`` are null. A sheet without rows yields one
    row with a null record, and an unreadable workbook yields one row with its ``error``.
    """
    names = F.map_values("columns")
    values = F.transform(F.map_keys("columns"), _cell_as_json)
    record = F.when(F.isnotnull("row_no"), F.to_json(F.map_from_arrays(names, values)))
    columns_json = F.to_json(names).alias("columns")
    records = sheet_rows.withColumn("record", record)
    return records.select(
        "workbook_id", "sheet", columns_json, "row_no", "record", "error"
    )


def typed_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell with its ``kind``, ``cell_text`` and typed value."""
    column_no = F.col("column_no")
    kind = F.col("kind")
    text = F.col("cell_text")
    typed_cell = F.try_element_at("typed", column_no)
    cells = sheet_rows.select(
        "*", F.explode("cells").alias("column_no", "stored")
    ).withColumns(
        {
            "column_name": F.element_at("columns", column_no),
            "kind": F.coalesce(typed_cell["kind"], F.lit("text")),
            "cell_text": F.coalesce(typed_cell["value"], "stored"),
        }
    )
    return cells.select(
        *_COLUMN_KEY,
        "row_no",
        kind,
        text,
        F.when(kind == "number", text.try_cast("double")).alias("number_value"),
        F.when(kind == "boolean", text == "true").alias("boolean_value"),
        F.when(kind.isin("date", "datetime"), text.try_cast("timestamp_ntz")).alias(
            "time_value"
        ),
    )


def column_types(cells: DataFrame) -> DataFrame:
    """Profile each sheet column in ``typed_cells``: dominant kind, mismatch count and value ranges.

    Dates and datetimes count as one kind. Ties are broken by the order of ``CELL_KINDS``.
    Mismatched cells, such as numbers entered as text, can make a column's sum incorrect.
    """
    kinds = [kind for kind in CELL_KINDS if kind != "datetime"]
    kind = F.replace("kind", F.lit("datetime"), F.lit("date"))
    stats = {
        "min_number": F.min("number_value"),
        "max_number": F.max("number_value"),
        "sum_number": F.sum("number_value"),
        "first_time": F.min("time_value"),
        "last_time": F.max("time_value"),
    }
    profiles = cells.groupBy(*_COLUMN_KEY).agg(
        F.count("*").alias("cells"),
        F.array(*(F.count_if(kind == name) for name in kinds)).alias("by_kind"),
        *(expr.alias(name) for name, expr in stats.items()),
    )
    max_count = F.array_max("by_kind")
    dominant_kind = F.element_at(
        F.lit(kinds), F.array_position("by_kind", max_count).cast("int")
    )
    mismatch_count = (F.col("cells") - max_count).alias("other_cells")
    return profiles.select(
        *_COLUMN_KEY, dominant_kind.alias("usual_kind"), "cells", mismatch_count, *stats
    )
