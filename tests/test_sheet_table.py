"""Tests for combining worksheets into one typed table. The sample workbooks are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from sitedelta import cli
from sitedelta.operators.sheet_table import SheetField, sheet_table
from sitedelta.plans import workbooks
from sitedelta.plans.shop import load
from sitedelta.sources.tables import read_table
from sitedelta.sources.workbooks import read_workbooks
from tests.checks import assert_rows
from tests.samples import sheet, make_workbook

PARSERS = {
    "decimal(20,0)": lambda text: Decimal(int(text)),
    "string": str,
    "date": date.fromisoformat,
    "bigint": int,
    "double": float,
    "boolean": lambda text: bool(["false", "true"].index(text.lower())),
    "timestamp_ntz": datetime.fromisoformat,
}


def test_matches_columns_by_header_without_truncating_values(spark, tmp_path):
    sheet_a = sheet(
        ["ID", "id", "Due\nday", "done"],
        [9, 1, "2024-03-10", "TRUE"],
        [9, " 007 ", "2024-02-30", 1],
        [9, 1.5, 45361, " "],
        [9, 2**31, "2024-03-10T02:30:00"],
    )
    sheet_b = (
        sheet(["note", " Id ", "iD"], [" a ", 2, 3])
        + '<row><c t="e"><v>#N/A</v></c></row>'
    )
    sheets = {
        "A": sheet_a,
        "B": sheet_b,
        "Other": sheet(["done"], ["true"]),
        "Head": sheet(["id"]),
    }
    (tmp_path / "plans.xlsx").write_bytes(make_workbook(sheets))
    fields = [
        "found:int:id",
        "due:date:due day",
        "read:boolean:done",
        "cells:string:note",
    ]
    cli.main(
        [
            "workbook-table",
            f"--input={tmp_path}",
            f"--output={tmp_path}",
            "--fields",
            *fields,
        ]
    )
    assert_rows(
        read_table(spark, f"{tmp_path}/sheet_table").drop("workbook_id", "sheet_no"),
        [
            ("A", 2, 1, date(2024, 3, 10), True, None, None),
            ("A", 3, 7, None, None, None, '{"due":"2024-02-30","read":"1"}'),
            ("A", 4, None, None, None, None, '{"found":"1.5","due":"45361"}'),
            (
                "A",
                5,
                None,
                None,
                None,
                None,
                '{"found":"2147483648","due":"2024-03-10T02:30:00"}',
            ),
            ("B", 2, 2, None, None, " a ", None),
            ("B", 3, None, None, None, None, '{"cells":"#N/A"}'),
        ],
    )


@pytest.mark.parametrize(
    "fields", [[], [("sheet", "string", "a")], [("a", "decimal(5,2)", "a")]]
)
def test_rejects_invalid_field_definitions(spark, empty_dir, fields):
    df = read_workbooks(load(spark, empty_dir, "tracking_workbooks"))
    with pytest.raises(ValueError):
        sheet_table(df, [SheetField(*field) for field in fields])


def find_column(headers, header):
    matches = (
        n
        for n, text in headers.items()
        if text.lower().split() == header.lower().split()
    )
    return min(matches, key=lambda n: (headers[n] != header, n), default=None)


def reference_row(row, fields):
    values, invalid_values = dict.fromkeys(fields), {}
    for field in fields:
        column_no = find_column(row.headers, field.header)
        kind, text = (row.typed or {}).get(
            column_no, ("text", row.cells.get(column_no, ""))
        )
        text = text if field.type == "string" else text.strip()
        try:
            values[field] = (
                PARSERS[field.type](text) if text and kind != "error" else None
            )
        except ValueError:
            pass
        if text and values[field] is None:
            invalid_values[field.name] = text
    errors_json = (
        json.dumps(invalid_values, ensure_ascii=False, separators=(",", ":"))
        if invalid_values
        else None
    )
    return (
        row.workbook_id,
        row.sheet_no,
        row.sheet,
        row.row_no,
        *values.values(),
        errors_json,
    )


def test_tracking_sheet_table_matches_python_reference(spark, data_dir):
    fields = workbooks.TRACKED_FIELDS
    df = read_workbooks(load(spark, data_dir, "tracking_workbooks")).dropna(
        subset="row_no"
    )
    tracked_rows = [
        row for row in df.collect() if find_column(row.headers, fields[0].header)
    ]
    result_df = workbooks.tracking_sheet_table(spark, data_dir)
    assert result_df.dtypes[4:-1] == [(field.name, field.type) for field in fields]
    assert_rows(result_df, [reference_row(row, fields) for row in tracked_rows])
