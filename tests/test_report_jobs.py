"""Tests for reports, provider calls and ingestion. All replies, valid or not, are synthetic."""

import json
import random
from decimal import Decimal
from pathlib import Path

import pytest

from sitedelta.jobs import advice, intake, reports
from sitedelta.jobs.advice import Advisor
from sitedelta.operators import findings
from sitedelta.operators.calls import CallLimits
from sitedelta.plans import goals, pages, site
from sitedelta.sources.incremental import IncrementalTable
from sitedelta.sources.reports import read_report
from sitedelta.sources.tables import read_table
from tests.checks import assert_matches_sql, assert_rows, connect_duckdb
from tests.samples import make_df, sheet, visit, make_workbook

CHANGE_SCHEMA = "metric string, v1_value double, v2_value double, change_percent double, significant boolean"


def site_changes(spark, *metrics):
    return spark.createDataFrame(
        [(name, 1.0, 2.0, 100.0, True) for name in metrics], CHANGE_SCHEMA
    )


def goal_changes(spark):
    rows = [
        (Decimal(2**64 - 1), "avg_steps", 4.0, 2.0, -50.0, True),
        (Decimal(2**64 - 1), "avg_duration_sec", None, 2.0, None, False),
        (Decimal(8), "avg_steps", 4.0, 4.0, 0.0, False),
    ]
    return spark.createDataFrame(rows, f"goal_id decimal(20,0), {CHANGE_SCHEMA}")


def make_scripted_advisor(call_log, responses=(), **options):
    """Build an advisor that logs prompts and returns scripted responses (``None`` times out)."""
    responses = dict(responses)

    def provider(instructions, prompt):
        with open(call_log, "a") as log_file:
            log_file.write(f"{prompt}\n")
        item = {
            "insight": f"{instructions} {prompt}",
            "solution": "Исправить",
            "version_a": 99,
        }
        if responses.get(prompt, "") is None:
            raise TimeoutError("too slow")
        return responses.get(prompt, json.dumps({"analysis": [item]}))

    return Advisor(
        lambda: provider, instructions="Почему", template="{metric}", **options
    )


def calls(call_log):
    return sorted(Path(call_log).read_text().split())


def read_output_lines(folder):
    return [
        line
        for path in Path(folder).glob("part-*")
        for line in path.read_text().splitlines()
    ]


def test_site_report_is_single_document_readable_by_dashboard(spark, tmp_path):
    changes_df = site_changes(spark, "total_hits", "bounce_rate")
    reports.metrics_report(
        changes_df, str(tmp_path), make_scripted_advisor(tmp_path / "calls")
    )
    text = (tmp_path / "report/report.json").read_text()
    assert "Исправить" in text
    assert json.loads(text)["analysis"][0] == {
        "metric": "bounce_rate",
        "unit": "percent",
        "version_a": 1.0,
        "version_b": 2.0,
        "relative_change": 100.0,
        "insight": "Почему bounce_rate",
        "solution": "Исправить",
    }
    report_df = read_report(spark, f"{tmp_path}/report", "metrics")
    summary_df = reports.publish_dashboard(report_df, f"{tmp_path}/dashboard")
    assert_rows(summary_df.drop("report_id"), [(2, 0, 2)])
    cards = read_table(spark, f"{tmp_path}/dashboard/cards").drop("report_id").collect()
    assert (2, "Total Hits", "1.00 count", "2.00 count", "+100.0%") in cards

    reports.metrics_report(
        site_changes(spark), str(tmp_path), make_scripted_advisor(tmp_path / "calls")
    )
    assert json.loads((tmp_path / "report/report.json").read_text()) == {"analysis": []}


def test_failures_are_stored_and_rerun_retries_only_unanswered_findings(
    spark, tmp_path, caplog
):
    findings_df = site_changes(spark, "fine", "down", "prose")
    replies_path = f"{tmp_path}/replies"
    responses = {"down": None, "prose": '{"analysis": []} Enjoy!'}
    flaky_advisor = make_scripted_advisor(
        tmp_path / "first", responses, limits=CallLimits(backoff_sec=0)
    )
    result_df = advice.generate_advice(findings_df, flaky_advisor, replies_path).select(
        "metric", "status"
    )
    assert_rows(result_df, [("fine", "ok"), ("down", "failed"), ("prose", "failed")])
    assert calls(tmp_path / "first") == [*["down"] * 3, "fine", *["prose"] * 3]
    assert "2 findings got no usable reply" in caplog.text
    errors = dict(
        IncrementalTable(spark, replies_path).read().select("prompt", "error").collect()
    )
    assert (
        errors["down"] == "TimeoutError: too slow"
        and "not a JSON report" in errors["prose"]
    )

    result_df = advice.generate_advice(
        findings_df, make_scripted_advisor(tmp_path / "second"), replies_path
    )
    assert calls(tmp_path / "second") == ["down"]
    assert result_df.count() == 3 and result_df.filter("status = 'ok'").count() == 2


def test_interruption_between_batches_does_not_repeat_calls(
    spark, tmp_path, monkeypatch
):
    metric_names = [f"m{n:02}" for n in range(20)]
    findings_df = site_changes(spark, *metric_names)
    replies_path = f"{tmp_path}/replies"
    advisor = make_scripted_advisor(
        tmp_path / "calls", wave_size=7, limits=CallLimits(open_calls=3)
    )
    original_commit = IncrementalTable.commit

    def commit_and_interrupt(table, df):
        original_commit(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalTable, "commit", commit_and_interrupt)
        advice.generate_advice(findings_df, advisor, replies_path)
    assert 0 < len(calls(tmp_path / "calls")) < 20
    assert (
        advice.generate_advice(findings_df, advisor, replies_path)
        .filter("status = 'ok'")
        .count()
        == 20
    )
    assert calls(tmp_path / "calls") == metric_names


def test_goal_report_nests_both_metrics_under_workbook_goal_name(spark, tmp_path):
    goal_sheet = sheet(
        ["Описание", "Номер цели", "Название цели"], ["Оплата", 2**64 - 1, "Заказ"]
    )
    (tmp_path / "goals.xlsx").write_bytes(make_workbook({"Цели": goal_sheet}))
    reports.goals_report(
        goal_changes(spark), str(tmp_path), Advisor(), f"{tmp_path}/goals.xlsx"
    )
    (goal,) = json.loads((tmp_path / "report/report.json").read_text())["analysis"]
    assert (goal["goal_id"], goal["goal_name"]) == (2**64 - 1, "Заказ")
    units = {
        item["metric"]: (item["unit"], item["version_a"]) for item in goal["metrics"]
    }
    assert units == {"avg_steps": ("steps", 4.0), "avg_duration_sec": ("seconds", None)}
    assert (
        "Оплата" in IncrementalTable(spark, f"{tmp_path}/replies").read().first().prompt
    )


@pytest.mark.parametrize(
    "name", ["absent.parquet", "absent.xlsx", "junk.parquet", "junk.xlsx"]
)
def test_goal_report_tolerates_missing_or_corrupt_catalog(
    spark, tmp_path, caplog, name
):
    (tmp_path / name.replace("absent", "junk")).write_text("not a catalogue")
    catalog_path = f"{tmp_path}/{name}"
    result_df = reports.goals_report(
        goal_changes(spark), str(tmp_path), Advisor(), catalog_path
    )
    assert [row.goal_name for row in result_df.collect()] == [None, None]
    assert "Goals stay unnamed" in caplog.text


def test_page_report_has_one_document_per_page(spark, tmp_path):
    rows = [(page, metric, 1.0, 2.0, 1.0, True) for page, metric in ["ax", "ay", "яx"]]
    columns = [
        "page",
        "metric",
        "version_a",
        "version_b",
        "relative_change",
        "significant",
    ]
    reports.page_report(spark.createDataFrame(rows, columns), str(tmp_path), Advisor())
    documents = [json.loads(line) for line in read_output_lines(tmp_path / "report")]
    metrics = {
        doc["page"]: [item["metric"] for item in doc["analysis"]] for doc in documents
    }
    assert metrics == {"a": ["x", "y"], "я": ["x"]}


@pytest.mark.parametrize(
    ("query", "statement", "advised"),
    [
        (
            site.metrics_report_job,
            site.SITE_REPORT_FIGURES_SQL,
            "insight > '' AND solution > ''",
        ),
        (
            goals.goals_report_job,
            goals.GOAL_REPORT_FIGURES_SQL,
            "insight > '' AND solution > ''",
        ),
        (
            pages.page_report_job,
            pages.PAGE_REPORT_FIGURES_SQL,
            "if(status = 'ok', insight > '', insight IS NULL)",
        ),
    ],
    ids=["site", "goals", "pages"],
)
def test_reports_contain_significant_changes(
    spark, data_dir, query, statement, advised
):
    report_df = query(spark, data_dir).filter(advised)
    assert_matches_sql(report_df.drop("insight", "solution"), statement, data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (goals.goal_comparison_json, goals.GOAL_CHANGES_SQL),
        (site.site_comparison_json, site.SITE_METRIC_CHANGES_SQL),
    ],
    ids=["goals", "site"],
)
def test_parsed_comparison_json_matches_reference_sql(
    spark, data_dir, query, statement
):
    json_rows = query(spark, data_dir).collect()
    parsed = {
        (*key, metric): [
            values[name] for name in ("v1_value", "v2_value", "change_percent")
        ]
        for *key, comparison, _ in json_rows
        for metric, values in json.loads(comparison).items()
    }
    changes = connect_duckdb(data_dir).execute(statement).fetchall()
    assert parsed == {
        row[:-4]: [value and pytest.approx(value, rel=1e-9) for value in row[-4:-1]]
        for row in changes
    }
    assert sum(row.significant_metrics for row in json_rows) == sum(
        row[-1] for row in changes
    )


def test_ingestion_saves_valid_replies_intact_and_overwrites_previous_output(
    spark, tmp_path
):
    def ingest(*replies):
        rows = [
            {"reply_id": n, "kind": k, "reply": text}
            for n, (k, text) in enumerate(replies)
        ]
        return intake.ingest_replies(
            make_df(spark, "model_replies", rows), str(tmp_path)
        )

    ingest(("goals", "{}"), ("goals", "{"))
    document = {
        "analysis": [{"id": 2**64 - 1, "x": None}],
        "conclusion": {"reason": "ё😀\n"},
    }
    ingest(
        ("pages", json.dumps(document, indent=1)),
        ("pages", None),
        ("pages", "Sure! {}"),
    )
    (saved_json,) = read_output_lines(tmp_path / "reports/kind=pages")
    assert json.loads(saved_json) == document and "ё😀" in saved_json
    assert not (tmp_path / "reports/kind=goals").exists()
    rejected = [(1, "pages", "missing", None), (2, "pages", "invalid", "Sure! {}")]
    assert_rows(read_table(spark, f"{tmp_path}/rejected"), rejected)


class IntegerLiteral(str):
    """The source text of a JSON integer literal."""


def reference_flat_findings(kind, text):
    """Yield a report's flattened findings, using Python's JSON parser as the reference."""

    def enumerate_objects(parent, name):
        items = parent.get(name) if isinstance(parent, dict) else None
        numbered = enumerate(items if isinstance(items, list) else [], start=1)
        return [
            (position, item) for position, item in numbered if isinstance(item, dict)
        ]

    def get_field(item, name, *types):
        value = item.get(name)
        if type(value) in types:
            return (
                float(value)
                if float in types
                else value.encode(errors="replace").decode()
            )

    try:
        document = json.loads(text, parse_constant=int, parse_int=IntegerLiteral)
    except ValueError:
        return
    for item_no, item in enumerate_objects(document, "analysis"):
        goal_id = (
            get_field(item, "goal_id", str, IntegerLiteral) if kind == "goals" else None
        )
        for inner_no, finding in (
            enumerate_objects(item, "metrics") if kind == "goals" else [(0, item)]
        ):
            text_fields = get_field(finding, "metric", str), get_field(
                finding, "unit", str
            )
            yield item_no, inner_no, goal_id, *text_fields, get_field(
                finding, "version_b", float, IntegerLiteral
            )


def test_numeric_goal_id_must_be_integer_literal(spark):
    ids = {
        "9" * 39: "9" * 39,
        "-7": "-7",
        f"{2**64 - 1}.0": None,
        "12.0": None,
        "1e3": None,
    }
    goals_json = ",".join(
        f'{{"goal\\u005Fid" : {token} , "metrics": [{{}}]}}' for token in ids
    )
    report = {
        "report_id": 1,
        "kind": "goals",
        "body": f'{{"analysis": [{goals_json}]}}',
    }
    result_df = findings.flatten_reports(make_df(spark, "saved_reports", [report]))
    assert_rows(
        result_df.select("item_no", "goal_id"), enumerate(ids.values(), start=1)
    )


def test_fuzzed_documents_match_strict_parser_without_raising(spark):
    def reference_validate(text):
        try:
            document = json.loads(text, parse_constant=int)
        except ValueError:
            return "invalid", None
        if not isinstance(document, dict):
            return "invalid", None
        items = document.get("analysis")
        return "ok", len(items) if isinstance(items, list) else 0

    double_encoded = json.dumps('{"metric": "hidden", "version_a": 1, "version_b": 9}')
    texts = [
        '{"analysis": [{"metric": "m\\ud83d", "version_a": 1e999, "version_b": -0.0}, [1], "x"]}',
        '{"analysis": [{"metric": {"a": 1, "a": 2}, "unit": "я", "version_a": 1, "version_b": 2}]}',
        '{"analysis": [{"goal_id": 1, "metrics": [{"metric": "a", "metric": "b"}, {}]}], "x": 1}',
        '{"analysis": {"a": 1, "a": 2}, "page": {"b": [1], "b": [2]}}',
        '{"page": {"b": 1, "b": 2}, "analysis": [1, 2]}',
        f'{{"x": 1, "x": 2, "analysis": [{double_encoded}, {{"metrics": [{double_encoded}, {{"unit": "{{"}}]}}]}}',
    ]
    choice = random.Random(3).choice
    for text in texts * 150:
        position = choice(range(len(text)))
        replacement = choice(["", *" ,:\"'[]{}0-.e\\\0\n"])
        texts.append(text[:position] + replacement + text[position + choice([0, 1]) :])
    rows = [
        (n, n, choice(["metrics", "goals"]), text, text) for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, ["reply_id", "report_id", "kind", "reply", "body"])
    validated_df = findings.validate_replies(df).select("reply", "status", "item_count")
    assert_rows(validated_df, [(text, *reference_validate(text)) for text in texts])
    expected = [
        (n, *finding)
        for n, _, kind, text, _ in rows
        for finding in reference_flat_findings(kind, text)
    ]
    columns = [
        "report_id",
        "item_no",
        "inner_no",
        "goal_id",
        "metric",
        "unit",
        "version_b",
    ]
    assert_rows(findings.flatten_reports(df).select(columns), expected)
    assert findings.metric_cards(df).filter("label = 'Hidden'").isEmpty()


def test_union_of_clean_and_quarantined_visits_equals_input(
    spark, awkward_dir, tmp_path
):
    visits_df = read_table(spark, f"{awkward_dir}/visits.parquet")
    intake.quarantine_visits(visits_df, f"{tmp_path}/a")
    clean_df = read_table(spark, f"{tmp_path}/a/visits/lists=clean")
    quarantined_df = read_table(spark, f"{tmp_path}/a/visits/lists=quarantine")
    assert_rows(clean_df.union(quarantined_df), visits_df.collect())
    assert intake.quarantine_visits(clean_df, f"{tmp_path}/b", strict=True).isEmpty()


def test_strict_quarantine_raises_only_on_invalid_json_array(spark, tmp_path):
    bad_element_df = make_df(spark, "visits", [visit(4, goal_ids='["x"]')])
    assert (
        intake.quarantine_visits(bad_element_df, f"{tmp_path}/a", strict=True).count()
        == 1
    )
    truncated_df = make_df(spark, "visits", [visit(5, goal_ids="[1")])
    with pytest.raises(Exception, match="visit 5 is not a JSON array"):
        intake.quarantine_visits(truncated_df, f"{tmp_path}/b", strict=True)
