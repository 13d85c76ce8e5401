"""Sample tables for tests. All rows, including the malformed strings, are synthetic."""

import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

SHOP = "https://shop.example.com"
# Just before a DST gap: New York clocks skipped from 02:00 to 03:00 on this date.
START = datetime(2024, 3, 10, 1, 30)

_ID = pa.decimal128(20, 0)
_TIME = pa.timestamp("us")
_EXPORT_METADATA_FIELDS = {"version": "string", "export_date": "date32"}
SNAPSHOT_COUNTS = (
    "sessions clicks conversions back_button_clicks form_started form_abandoned field_errors "
    "field_focuses funnel_step_1 funnel_step_2 funnel_step_3"
).split()
SNAPSHOT_DOUBLES = (
    "bounce_rate exit_rate scroll_25 scroll_50 scroll_75 scroll_100 search_usage_pct "
    "pages_per_session time_on_page_avg time_to_first_click time_to_complete_form"
).split()
SCHEMAS = {
    "visits": {
        "visit_id": "int64",
        "counter_id": "int64",
        "watch_ids": "string",
        "is_new_user": "int32",
        "visit_date": "date32",
        "ts": _TIME,
        "ts_utc": _TIME,
        "visit_duration": "int64",
        "start_url": "string",
        "end_url": "string",
        "goal_ids": "string",
        **_EXPORT_METADATA_FIELDS,
    },
    "hits": {
        "watch_id": _ID,
        "page_view_id": "int64",
        "url": "string",
        "ts": _TIME,
        "client_id": "int64",
        **_EXPORT_METADATA_FIELDS,
    },
    "page_snapshots": {
        "page_id": "int64",
        "page": "string",
        **dict.fromkeys(SNAPSHOT_COUNTS, "int64"),
        **dict.fromkeys(SNAPSHOT_DOUBLES, "double"),
        "version": "string",
    },
    "model_replies": {"reply_id": "int64", "kind": "string", "reply": "string"},
    "saved_reports": {
        "report_id": "int64",
        "kind": "string",
        "saved_at": _TIME,
        "body": "string",
    },
    "goal_workbooks": {
        "workbook_id": "int64",
        "file_path": "string",
        "content": "binary",
    },
    "tracking_workbooks": {
        "workbook_id": "int64",
        "file_path": "string",
        "content": "binary",
    },
    "goal_catalog": {
        "entry_id": "int64",
        "goal_id": _ID,
        "goal_name": "string",
        "goal_description": "string",
    },
    "goal_hits": {
        "reach_id": "int64",
        "watch_id": _ID,
        "goal_id": _ID,
        **_EXPORT_METADATA_FIELDS,
    },
}

EDGE_CASE_LISTS = [
    None,
    "",
    " ",
    "[]",
    " [\n] ",
    "{}",
    "null",
    "7",
    '"[7]"',
    "[7",
    "[7,]",
    "[7]]",
    "[7] x",
    "[7],[8]",
    "['7']",
    "[07]",
    "[NaN]",
    "[null]",
    '["007"]',
    '[" 7"]',
    '["7\\n"]',
    '["\\u0037"]',
    '["7,8"]',
    '["٧"]',
    "[[7,8]]",
    '[{"a":7,"a":8}]',
    '\t[ 7 , "8" ,7]\r\n',
    '[7.0,1e3,"1e3",-1,true,"x",""]',
    '[0,18446744073709551615,"18446744073709551616"]',
]
EDGE_CASE_URLS = [
    None,
    "",
    "unknown",
    "goal://shop.example.com/7",
    f"{SHOP}",
    f"{SHOP}/",
    f"{SHOP}/?utm_source=Mail&utm_source=other",
    f"{SHOP}/?x_utm_source=a&utm_source=",
    f"{SHOP}/#top?utm_source=hidden",
    f"{SHOP}/news?a=1?utm_source=no&utm_source=Почта #b",
    f"{SHOP}/product/1",
    f"{SHOP}/product/1?page=2",
    f"{SHOP}/product/ёж 😀",
    f"{SHOP}/product/ёж ～",
    f"{SHOP}/checkout/cart",
    f"{SHOP}/checkout/done",
    f"{SHOP}.evil.test/x",
    f" {SHOP}/",
    "http://shop.example.com:8080/a/",
    "https://SHOP.example.com/A",
    "HTTPS://shop.example.com/",
]
EDGE_CASE_FINDINGS = [
    None,
    7,
    [{"metric": "nested"}],
    '{"metric": "inside a string", "version_a": 1, "version_b": 9}',
    {},
    {"metric": "visits_depth_2plus", "unit": "шт.", "version_a": 100, "version_b": 130},
    {
        "metric": "ДОЛЯ_2х o'k",
        "unit": "",
        "version_a": 2.675,
        "version_b": 0.125,
        "page": "p",
    },
    {"metric": "edge", "version_a": 100, "version_b": 170, "relative_change": 70.0},
    {"metric": "edge", "version_a": 100, "version_b": 171, "relative_change": 0.71},
    {
        "metric": "zero",
        "version_a": 0,
        "version_b": 5,
        "relative_change": 0,
        "insight": " a\nb ",
    },
    {
        "metric": "negative",
        "unit": 5,
        "version_a": -10,
        "version_b": -5,
        "relative_change": -50,
    },
    {"metric": "huge", "version_a": 1e-9, "version_b": 1e23, "Metric": "other"},
    {"metric": 5, "version_a": "1.5", "version_b": 2, "solution": {"text": "x"}},
    {"metric": None, "version_a": True, "version_b": [2], "relative_change": 1},
]


def visit(visit_id=1, version="v1", export_day=0, **columns):
    """Build a visits row. Unspecified columns are null."""
    export_date = date(2024, 3, 11) + timedelta(export_day)
    return {
        "visit_id": visit_id,
        "version": version,
        "export_date": export_date,
        **columns,
    }


def hit(
    watch_id, url=None, second=0, client_id=1, version="v1", export_day=0, **columns
):
    """Build a hits row timestamped ``second`` seconds after ``START``."""
    return {
        "watch_id": Decimal(watch_id),
        "url": url,
        "ts": None if second is None else START + timedelta(seconds=second),
        "client_id": client_id,
        "version": version,
        "export_date": date(2024, 3, 11) + timedelta(export_day),
        **columns,
    }


def goal_hit(watch_id, goal_id, version="v1"):
    """Build a goal_hits row."""
    goal_id = goal_id and Decimal(goal_id)
    return {"watch_id": Decimal(watch_id), "goal_id": goal_id, "version": version}


def snapshot(page, version, **metrics):
    """Build a page_snapshots row. Counts default to 100 and other metrics to 0.5."""
    defaults = dict.fromkeys(SNAPSHOT_COUNTS, 100) | dict.fromkeys(
        SNAPSHOT_DOUBLES, 0.5
    )
    return {"page_id": 1, "page": page, "version": version, **defaults, **metrics}


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows)).coalesce(2)


def write_tables(folder, **rows_by_table):
    """Write all standard tables as Parquet. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_workbook(sheets, shared_strings="", styles=None, settings=""):
    """Build .xlsx bytes from a mapping of sheet names to row XML."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = settings + "".join(
        f'<sheet name="{n}" r:id="r{i}"/>' for i, n in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="{"/xl/" * (i % 2)}worksheets/{i}.xml"/>'
        for i in range(len(sheets))
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as xlsx:
        xlsx.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="{rels_ns}">{body}</workbook>',
        )
        xlsx.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        xlsx.writestr("xl/sharedStrings.xml", f"<sst {xmlns}>{shared_strings}</sst>")
        if styles is not None:
            xlsx.writestr("xl/styles.xml", f"<styleSheet {xmlns}>{styles}</styleSheet>")
        for i, rows in enumerate(sheets.values()):
            xlsx.writestr(
                f"xl/worksheets/{i}.xml", f"<worksheet {xmlns}>{rows}</worksheet>"
            )
    return buffer.getvalue()


def sheet(*rows):
    """Render rows of strings and numbers as worksheet XML. ``None`` becomes an empty cell."""

    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)


def _edge_case_logs(choice):
    watch_ids = [*range(40), 2**63, 2**64 - 1]
    offsets = [0, 0, 0.25, 1, 600, 1799.75, 1800, 1800.5, 1801, 3600, 5400, 7201, 81000]

    def random_offset_sec():
        return choice(
            [None] + [choice([0, 0, 0, 7, 14, 30]) * 86400 + choice(offsets)] * 12
        )

    def random_id_list(ids):
        valid = json.dumps(
            [choice([int, str])(choice(ids)) for _ in range(choice([1, 1, 2, 5]))]
        )
        return choice([valid, valid.replace(" ", ""), choice(EDGE_CASE_LISTS)])

    hits = [
        hit(
            choice(watch_ids + [900 + n] * 4),
            choice(EDGE_CASE_URLS),
            random_offset_sec(),
            client_id=choice([None, 1, 1, 1, *range(2, 9), -(2**63)]),
            version=choice(["v1", "v2"] * 4 + ["hits only"]),
            export_day=choice([0, 1, 9, 40]),
            page_view_id=choice([None, n, n]),
        )
        for n in range(900)
    ]
    visits = []
    for _ in range(400):
        ts = hit(0, second=random_offset_sec())["ts"]
        visits.append(
            visit(
                choice(range(150)),
                version=choice(["v1"] * 3 + ["v2"] * 5 + ["1.10"]),
                export_day=choice([0, 1, 9, 40]),
                counter_id=choice([None, 1, 2]),
                watch_ids=random_id_list(watch_ids + [500]),
                is_new_user=choice([None, 0, 0, 1, 1, 2]),
                visit_date=ts and ts.date(),
                ts=ts,
                visit_duration=choice([None, 0, -30, 5, 90, 4000]),
                start_url=choice(EDGE_CASE_URLS + [f"{SHOP}/promo"]),
                end_url=choice(EDGE_CASE_URLS),
                goal_ids=random_id_list([7, 8, 9, 10, 2**63]),
            )
        )
    hits.append(hit(800, f"{SHOP}/gone", client_id=None))
    visits += [
        visit(200, "v1", goal_ids="[20, 21]", watch_ids="[]"),
        visit(200, "v2", goal_ids="[20]", watch_ids="[]", visit_duration=3),
        *[visit(201, "1.10", goal_ids="[22]", visit_duration=2**63 - 1)] * 2,
    ]
    return {"visits": visits + visits[:40], "hits": hits + hits[:90]}


def _edge_case_snapshots(choice):
    sections = [
        "product/",
        "product/a/",
        "catalog/",
        "checkout/",
        "faq/",
        "Faq/",
        '{page} "я" ',
    ]
    rows = [
        snapshot(
            page,
            version,
            **{
                name: choice([None, 0, -7, 10, 12, 13, 100, 900])
                for name in SNAPSHOT_COUNTS
            },
            **{
                name: choice(
                    [
                        choice([None, float("nan"), float("inf")]),
                        *[0.0, 3.0, 3.6, -0.5] * 4,
                    ]
                )
                for name in SNAPSHOT_DOUBLES
            },
        )
        for page in [
            "",
            "product",
            *[f"{section}{n}" for section in sections for n in range(5)],
        ]
        for version in choice(
            [["v1", "v2"]] * 4 + [["v1"], ["v2", "v3"], ["v1", "v2", "v3"]]
        )
    ]
    return rows + rows[:9]


def _edge_case_documents():
    goals = [
        {"goal_id": goal_id, "goal_name": name, "metrics": EDGE_CASE_FINDINGS}
        for goal_id, name in [
            (2**64 - 1, "Заказ"),
            (" 07", 7),
            (1.0, None),
            (True, "x"),
        ]
    ]
    valid = [
        json.dumps({"analysis": EDGE_CASE_FINDINGS, "extra": "ё😀"}, indent=2),
        json.dumps({"analysis": [None, *goals, {"metrics": {}}]}, ensure_ascii=False),
        '\n {"analysis": []}\t',
        "{}",
        '{"Analysis": [1]}',
        '{"analysis": null}',
        '{"analysis": "[1]"}',
        '{"analysis": {"analysis": [1]}}',
        '{"x": 1, "x": 2, "analysis": [{"y": 1, "y": 2, "metric": "m", "version_a": 4}, 3]}',
    ]
    report = '{"analysis": [{"metric": "m", "version_a": 1, "version_b": 3}]}'
    invalid = [
        "",
        report[:-1],
        f"{report}}}",
        f"{report}]",
        f"{report}, {report}",
        f"{report} Done.",
        f"```json\n{report}\n```",
        f"[{report}]",
        report.replace('"', "'"),
        report.replace("}]", "},]"),
        report.replace("3", "NaN"),
        report.replace('"m"', '"m\tm"'),
    ]
    return valid + invalid


def edge_case_tables():
    """Build small tables covering nulls, duplicates, ties, boundary values and extra versions."""
    choice = random.Random(7).choice
    documents = [
        (k, text)
        for k in ("metrics", "goals", "pages")
        for text in _edge_case_documents()
    ]
    saved_reports = [*documents, ("Metrics", documents[0][1]), documents[0]]
    catalog_entries = [(7, None), (7, "b"), (8, " c "), (None, "d"), (99, "e")]
    goal_sheet = sheet(["Номер цели", "Название цели"], [7, "Заказ"], ["x", "Нет"])
    return {
        **_edge_case_logs(choice),
        "page_snapshots": _edge_case_snapshots(choice),
        "model_replies": [
            {"reply_id": n, "kind": kind, "reply": text}
            for n, (kind, text) in enumerate([*documents, ("metrics", None)])
        ],
        "saved_reports": [
            {
                "report_id": n,
                "kind": kind,
                "body": text,
                "saved_at": START if n % 5 < 4 else None,
            }
            for n, (kind, text) in enumerate(saved_reports)
        ],
        "goal_workbooks": [
            {
                "workbook_id": 1,
                "file_path": "a.xlsx",
                "content": make_workbook({"Цели": goal_sheet}),
            },
            {"workbook_id": 2, "file_path": "b.xlsx", "content": b""},
        ],
        "goal_catalog": [
            {"entry_id": n, "goal_id": goal_id and Decimal(goal_id), "goal_name": name}
            for n, (goal_id, name) in enumerate(catalog_entries)
        ],
        "goal_hits": [
            goal_hit(
                choice([*range(12), 500, 2**64 - 1]),
                choice([None, 7, 8, 2**63]),
                version,
            )
            for version in ["v1", "v2", "1.10"] * 12
        ],
    }
