"""Parse manually maintained sheets with any column order into one table with a declared schema."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_LOCATION_COLUMNS = ("workbook_id", "sheet_no", "sheet", "row_no")
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# For each type, the pattern a cell must match to be cast without truncation or ambiguity.
_TYPE_PATTERNS = {
    "string": "(?s).*",
    "boolean": "(?i)true|false",
    r"int|bigint|decimal\([0-9]+,0\)": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "date": f"{_DATE_PATTERN}(T00:00:00)?",
    "timestamp_ntz": f"{_DATE_PATTERN}([T ][0-9:.]+)?",
}


@dataclass(frozen=True)
class SheetField:
    """An output column: its ``name``, its Spark ``type`` and its ``header`` in the sheets."""

    name: str
    type: str
    header: str

    @property
    def spelling(self) -> str:
        """The regex that matches valid cell text for this field's type."""
        for type_pattern, value_pattern in _TYPE_PATTERNS.items():
            if re.fullmatch(type_pattern, self.type):
                return rf"\A(?:{value_pattern})\z"
        raise ValueError(f"A sheet column cannot be read as {self.type}")


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def _find_column_no(field: SheetField) -> Column:
    def find_first(headers_col: str, target: Column) -> Column:
        return F.array_min(
            F.map_keys(F.map_filter(headers_col, lambda _, text: text == target))
        )

    header = F.lit(field.header)
    return F.coalesce(
        find_first("headers", header),
        find_first("folded", F.lower(_normalize_whitespace(header))),
    )


def _parse_cell(field: SheetField, column_no: Column) -> Column:
    typed_cell = F.try_element_at("typed", column_no)
    raw_text = F.coalesce(typed_cell["value"], F.try_element_at("cells", column_no))
    text = (
        raw_text
        if field.type == "string"
        else F.nullif(_normalize_whitespace(raw_text), F.lit(""))
    )
    is_valid = ~typed_cell["kind"].eqNullSafe("error") & text.rlike(field.spelling)
    value = F.when(is_valid, text.try_cast(field.type))
    return F.struct(value.alias("value"), F.when(value.isNull(), text).alias("misfit"))


def sheet_table(sheet_rows: DataFrame, fields: Sequence[SheetField]) -> DataFrame:
    """Parse ``fields`` from every row of the sheets that contain the first field's header.

    Exact header matches take precedence; otherwise case and whitespace are normalized. If several
    columns match, the leftmost is used. Missing columns and blank cells become null. Text that is
    valid for the field's type is cast to it. Invalid cells, such as ``#N/A`` or 1.5 for an integer,
    become null and are recorded in ``misfits``, a JSON object keyed by field name that is null for
    valid rows.
    """
    names = [
        *_ROW_LOCATION_COLUMNS,
        *(field.name.lower() for field in fields),
        "misfits",
    ]
    if not fields or len(set(names)) < len(names):
        raise ValueError(
            f"Give one or more fields of new, different names, not {names}"
        )
    normalized_headers = F.transform_values(
        "headers", lambda _, text: F.lower(_normalize_whitespace(text))
    )
    resolved = sheet_rows.dropna(subset=["row_no"]).withColumn(
        "folded", normalized_headers
    )
    resolved = resolved.withColumn("found", F.array(*map(_find_column_no, fields)))
    positions, parsed = F.col("found"), F.col("read")
    cells = F.struct(
        *(
            _parse_cell(field, positions[i]).alias(field.name)
            for i, field in enumerate(fields)
        )
    )
    values, invalid_values = (
        [parsed[field.name][part].alias(field.name) for field in fields]
        for part in ("value", "misfit")
    )
    invalid_json = F.to_json(F.struct(*invalid_values), {"ignoreNullFields": "true"})
    parsed_rows = resolved.filter(positions[0].isNotNull()).withColumn("read", cells)
    return parsed_rows.select(
        *_ROW_LOCATION_COLUMNS,
        *values,
        F.nullif(invalid_json, F.lit("{}")).alias("misfits"),
    )
