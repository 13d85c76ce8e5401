"""Tests for reading spreadsheet files. The corrupt files are synthetic."""

import io
import json
import os
import re
import zipfile
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sitedelta.jobs import intake
from sitedelta.operators import catalog
from sitedelta.plans import workbooks
from sitedelta.sources.cell_types import shown_as
from sitedelta.sources.tables import read_table
from sitedelta.sources.workbooks import list_workbooks, read_workbooks
from tests.checks import assert_rows, connect_duckdb
from tests.samples import make_df, sheet, make_workbook

NUMBER = "Номер цели"
NAME = "Название цели"
DESCRIPTION = "Описание"


def files(spark, *contents):
    rows = [
        {"workbook_id": n, "file_path": f"{n}.xlsx", "content": content}
        for n, content in enumerate(contents)
    ]
    return make_df(spark, "goal_workbooks", rows)


def test_preserves_cell_position_and_text(spark):
    shared_strings = (
        "<si><t>Имя</t></si>"
        '<si><r><t xml:space="preserve"> a &amp; </t></r><r><t>б\n</t></r><rPh><t>x</t></rPh></si>'
    )
    sheet_xml = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c><v>2024</v></c></row>'
        '<row r="4"><c r="B4" t="s"><v>1</v></c><c><v>1.5E3</v></c><c r="AA4"><v>0.25</v></c></row>'
        '<row><c><v>18446744073709551615</v></c><c t="inlineStr"><is><t/></is></c></row>'
    )
    content = make_workbook(
        {"Empty": "", "A &amp; B": sheet_xml, "Head": sheet(["only"])}, shared_strings
    )
    assert_rows(
        catalog.workbook_cells(read_workbooks(files(spark, content))),
        [
            (0, "A & B", 4, 2, "Имя", " a & б\n", True),
            (0, "A & B", 4, 3, "2024", "1500", True),
            (0, "A & B", 4, 27, None, "0.25", True),
            (0, "A & B", 5, 1, None, "18446744073709551615", True),
        ],
    )


def test_unreadable_file_yields_one_row_and_is_reported(spark, tmp_path):
    valid_sheet = sheet(["h"], ["v"])
    corrupt_files = [
        b"",
        b"plain text",
        make_workbook({"S": valid_sheet})[:-30],
        make_workbook({"S": valid_sheet, "Broken": "<row>"}),
        make_workbook({"S": '<row r="2"><c t="s"><v>5</v></c></row>'}),
        make_workbook({"S": '<row r="99999999999"><c><v>5</v></c></row>'}),
    ]
    cells_df = intake.ingest_workbooks(
        files(spark, *corrupt_files, make_workbook({"S": valid_sheet})), str(tmp_path)
    )
    unreadable_rows = [(n, None, None, None, None, None, False) for n in range(6)]
    assert_rows(cells_df, [*unreadable_rows, (6, "S", 2, 1, "h", "v", True)])
    unreadable_df = read_table(spark, f"{tmp_path}/unreadable").select("file_path")
    assert_rows(unreadable_df, [(f"{n}.xlsx",) for n in range(6)])


def test_catalog_keeps_first_entry_from_latest_workbook(spark, tmp_path):
    older_workbook = make_workbook(
        {"S": sheet([NUMBER, NAME, DESCRIPTION], [7, "old", "text"], [8, " a ", "b"])}
    )
    newer_workbook = make_workbook(
        {
            "Unrelated": sheet([f"{NUMBER} ", NAME], [7, "no goal sheet"]),
            "Z": sheet(
                [NAME, NUMBER, NAME],
                [None, " 007 ", "right"],
                ["later", 7],
                ["x", "7a"],
            ),
            "A": sheet(
                [NUMBER, NAME], [7, "later tab"], [2**64, "too big"], [-1, "negative"]
            ),
        }
    )
    catalog_df = intake.build_goal_catalog(
        files(spark, older_workbook, newer_workbook, b""), str(tmp_path)
    )
    assert_rows(
        catalog_df, [(Decimal(7), None, None, 1, 4), (Decimal(8), " a ", "b", 0, 1)]
    )


def test_record_export_includes_every_cell_sheet_and_file(spark, tmp_path):
    populated_sheet = sheet(["я", "я#3", "я"], [1, None, 3, "headerless"])
    content = make_workbook({"S": populated_sheet, "Bare": sheet(["a"]), "Empty": ""})
    records_df = intake.export_workbook_records(
        files(spark, content, b""), str(tmp_path)
    )
    expected_record = '{"я":1,"я#3":null,"я#3#3":3,"#4":"headerless"}'
    assert_rows(
        records_df,
        [
            (0, "S", '["я","я#3","я#3#3","#4"]', 2, expected_record, None),
            (0, "Bare", '["a"]', None, None, None),
            (0, "Empty", "[]", None, None, None),
            (1, None, None, None, None, "BadZipFile: File is not a zip file"),
        ],
    )
    assert read_table(spark, f"{tmp_path}/unreadable").count() == 1


def test_workbooks_are_ranked_by_modification_time(spark, tmp_path):
    (tmp_path / "team").mkdir()
    for mtime_offset, name in enumerate(["z", "team/a", "m"]):
        path = tmp_path / f"{name}.xlsx"
        path.write_bytes(make_workbook({"S": sheet([NUMBER, NAME], [7, name])}))
        os.utime(path, (1_700_000_000 + mtime_offset,) * 2)
    catalog_df = catalog.merge_goal_sheets(
        read_workbooks(list_workbooks(spark, str(tmp_path)))
    )
    assert_rows(catalog_df.select("goal_name", "entries"), [("m", 3)])


def test_ingested_cells_are_complete_and_match_records_and_catalog(spark, shop_dir):
    def count_expected_cells(content):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            return 1
        archive = zipfile.ZipFile(io.BytesIO(content))
        xml = "".join(archive.read(name).decode() for name in archive.namelist())
        return len(re.findall(r'<c r="[A-Z]+(?!1")\d+"[^>/]*>', xml))

    contents = (
        connect_duckdb(shop_dir)
        .execute("SELECT content FROM goal_workbooks")
        .fetchall()
    )
    cells = workbooks.workbook_ingest(spark, shop_dir).collect()
    assert len(cells) == sum(count_expected_cells(content) for (content,) in contents)
    records = workbooks.workbook_records(spark, shop_dir).collect()
    values = [
        cell for row in records for cell in json.loads(row.record or "{}").values()
    ]
    values = [str(cell) for cell in values if cell is not None]
    assert sorted(values) == sorted(cell.cell_value for cell in cells if cell.readable)
    assert sum(bool(row.error) for row in records) == sum(
        not cell.readable for cell in cells
    )

    workbook_ids_by_goal = {}
    for cell in cells:
        if cell.header == NUMBER and re.fullmatch(" *[0-9]+ *", cell.cell_value):
            workbook_ids_by_goal.setdefault(Decimal(cell.cell_value), []).append(
                cell.workbook_id
            )
    catalog_df = workbooks.workbook_goal_catalog(spark, shop_dir)
    expected = [
        (goal_id, max(ids), len(ids)) for goal_id, ids in workbook_ids_by_goal.items()
    ]
    assert_rows(catalog_df.select("goal_id", "workbook_id", "entries"), expected)


@pytest.mark.parametrize(
    ("kind", "codes"),
    {
        "date": [r"dd\.mm\.yyyy", r'[$-419]d\ mmmm\ yyyy\ "г.";@', "MMM"],
        "datetime": [r"YYYY\-MM\-DD\ HH:MM:SS"],
        "time": ["h:mm AM/PM", "mm:ss"],
        "number": [
            "General",
            '0.0 "days"',
            r"0\ \s",
            r"0.00;[Red]\-0.00",
            "[h]:mm",
            "0.0E+00_m",
        ],
    }.items(),
)
def test_date_format_detection_uses_only_placeholders(kind, codes):
    assert set(map(shown_as, codes)) == {kind}


STYLES = (
    '<numFmts><numFmt numFmtId="170" formatCode="0 &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>'
    + "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 22, 170, 21))
    + "</cellXfs>"
)
# (cell XML, expected value[, expected value in the 1904 date system, if different])
TYPED_CELLS = [
    ("<c><v>18446744073709551615</v></c>", 2**64 - 1),
    ("<c><v>-1.2999999999999999E-05</v></c>", -1.3e-05),
    ("<c><v>1.5E3</v></c>", 1500),
    ('<c t="b"><f>FALSE()</f><v>0</v></c>', False),
    ('<c t="b"><v>1</v></c>', True),
    ('<c t="str" s="1"><f>A1</f><v>12</v></c>', "12"),
    ('<c t="inlineStr"><is><t>true</t></is></c>', "true"),
    ('<c t="e"><v>#N/A</v></c>', None),
    ('<c s="1"/>', None),
    ('<c s="3"><v>45361</v></c>', 45361),
    ('<c s="1"><v>-3</v></c>', -3),
    ('<c s="1"><v>1E9</v></c>', 10**9),
    ('<c s="4"><v>0.75</v></c>', "18:00:00"),
    ('<c t="d"><v>2024-03-10T00:00:00</v></c>', "2024-03-10"),
    ('<c s="1"><v>59</v></c>', "1900-02-28", "1904-02-29"),
    ('<c s="1"><v>45361</v></c>', "2024-03-10", "2028-03-11"),
    (
        '<c s="2"><v>45361.104166666664</v></c>',
        "2024-03-10T02:30:00",
        "2028-03-11T02:30:00",
    ),
]


def test_records_preserve_numbers_booleans_and_dates_in_both_date_systems(
    spark, tmp_path
):
    sheet_xml = (
        sheet(range(len(TYPED_CELLS)))
        + f"<row>{''.join(c[0] for c in TYPED_CELLS)}</row>"
    )
    contents = [
        make_workbook({"S": sheet_xml}, "", STYLES, props)
        for props in ("", '<workbookPr date1904="1"/>')
    ]
    contents.append(make_workbook({"S": sheet_xml}, styles="<cut off"))
    records_df = intake.export_workbook_records(files(spark, *contents), str(tmp_path))
    actual = [
        [*json.loads(row.record).values()]
        for row in records_df.orderBy("workbook_id").collect()
    ]
    assert repr(actual[:2]) == repr(
        [[cell[index] for cell in TYPED_CELLS] for index in (1, -1)]
    )
    assert actual[2][-2] == 45361


def test_column_profile_reports_most_common_type_and_mismatch_count(spark, tmp_path):
    date_rows_xml = '<row><c/><c s="1"><v>45361</v></c></row><row><c/><c s="2"><v>45361.125</v></c></row>'
    sheet_xml = sheet(["sum", "day"], [1.5, "soon"], [-4], ["7"]) + date_rows_xml
    intake.ingest_typed_cells(
        files(spark, make_workbook({"S": sheet_xml}, "", STYLES)), str(tmp_path)
    )
    time_range = datetime(2024, 3, 10), datetime(2024, 3, 10, 3)
    assert_rows(
        read_table(spark, f"{tmp_path}/column_types"),
        [
            (0, 1, "S", 1, "sum", "number", 3, 1, -4.0, 1.5, -2.5, None, None),
            (0, 1, "S", 2, "day", "date", 3, 1, None, None, None, *time_range),
        ],
    )


def test_tracking_cells_records_and_column_profiles_match_source_types(spark, data_dir):
    source_type_counts = Counter()
    for content in pq.read_table(f"{data_dir}/tracking_workbooks.parquet")[
        "content"
    ].to_pylist():
        if zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            xml = "".join(archive.read(name).decode() for name in archive.namelist())
            cell_attrs = re.findall(
                r'<c r="[A-Z]+(?!1")\d+"([^>/]*)>(?:<f>[^<]*</f>)?<v>[^<]', xml
            )
            source_type_counts.update(
                re.search(r' t="(\w+)"|$', attrs)[1] or "n" for attrs in cell_attrs
            )
    kind_counts = Counter(
        row.kind for row in workbooks.tracking_sheet_cells(spark, data_dir).collect()
    )
    numeric_count = (
        kind_counts["number"]
        + kind_counts["date"]
        + kind_counts["datetime"]
        + kind_counts["time"]
    )
    assert [numeric_count, kind_counts["boolean"], kind_counts["error"]] == [
        source_type_counts[code] for code in "nbe"
    ]
    records = (
        workbooks.tracking_sheet_records(spark, data_dir)
        .dropna(subset="record")
        .collect()
    )
    json_type_counts = Counter(
        type(value) for row in records for value in json.loads(row.record).values()
    )
    assert (
        json_type_counts[int] + json_type_counts[float],
        json_type_counts[bool],
    ) == (kind_counts["number"], kind_counts["boolean"])
    profiles = workbooks.tracking_column_types(spark, data_dir).collect()
    assert sum(profile.cells for profile in profiles) == kind_counts.total()
    assert all(
        2020 < profile.first_time.year < 2026
        for profile in profiles
        if profile.first_time
    )
