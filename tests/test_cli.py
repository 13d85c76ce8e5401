"""End-to-end CLI tests, from raw logs to dashboard tables."""

import json

import pytest

from sitedelta import cli
from sitedelta.sources.incremental import IncrementalTable
from sitedelta.sources.tables import read_table
from sitedelta.streaming.arrivals import result_table
from tests.samples import sheet, make_workbook

OFFLINE_PROVIDER = "sitedelta.operators.annotate:offline_provider"


def run(command):
    cli.main(command.split())


def test_pipeline_runs_from_logs_to_dashboard(spark, shop_dir, tmp_path):
    log_args = f"--visits {shop_dir}/visits.parquet --hits {shop_dir}/hits.parquet"
    run(f"url-metrics {log_args} --site shop.example.com --top 5 --output {tmp_path}")
    run(
        f"compare site --input {tmp_path}/full_metrics --threshold 30 --output {tmp_path}"
    )
    run(
        f"report site --input {tmp_path}/changes --provider {OFFLINE_PROVIDER} --output {tmp_path}"
    )
    run(f"dashboard --input {tmp_path}/report --output {tmp_path}")

    assert read_table(spark, f"{tmp_path}/url_metrics").count() == 10
    analysis = json.loads((tmp_path / "report/report.json").read_text())["analysis"]
    summary = read_table(spark, f"{tmp_path}/summary").first()
    assert len(analysis) == summary.significant_changes + summary.critical_issues > 0


def test_report_uses_goal_names_from_workbook_directory(spark, awkward_dir, tmp_path):
    goal_sheet = sheet(["Номер цели", "Название цели"], [20, "Заказ"])
    (tmp_path / "goals.xlsx").write_bytes(make_workbook({"Цели": goal_sheet}))
    log_args = (
        f"--visits {awkward_dir}/visits.parquet --hits {awkward_dir}/hits.parquet"
    )
    report_args = f"--provider {OFFLINE_PROVIDER} --catalog {tmp_path}/catalog"
    for command in (
        f"workbook-cells --input {tmp_path}",
        f"goal-catalog --input {tmp_path}",
        f"goal-metrics {log_args}",
        f"compare goals --input {tmp_path}/goal_stats_common_v1_v2",
        f"report goals --input {tmp_path}/changes {report_args}",
    ):
        run(f"{command} --output {tmp_path}")
    assert read_table(spark, f"{tmp_path}/cells").count() == 2
    analysis = json.loads((tmp_path / "report/report.json").read_text())["analysis"]
    assert {goal["goal_id"]: goal["goal_name"] for goal in analysis}[20] == "Заказ"


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("upsert-visits --visit-files {data}/visits*", "visits"),
        (
            "refresh-daily --visit-files {data}/visits* --hit-files {data}/hits*",
            "metrics",
        ),
        ("stream-totals --visit-files {data}/visits*", "result"),
        (
            "stream-goals --visit-files {data}/visits* --catalog {data}/goal_catalog*",
            "result",
        ),
        ("stream-hourly --hit-files {data}/hits* --site ^https://", "result"),
        ("stream-dedup --hit-files {data}/hits*", "result"),
        ("stream-sessions --hit-files {data}/hits*", "result"),
        (
            "stream-redirects --visit-files {data}/visits* --hit-files {data}/hits*",
            "result",
        ),
        ("stream-severity --input {data}/saved_reports*", "result"),
    ],
    ids=lambda value: value.split()[0],
)
def test_incremental_commands_populate_output_tables(
    spark, awkward_dir, tmp_path, command, table
):
    run(f"{command.format(data=awkward_dir)} --output {tmp_path}")
    assert not IncrementalTable(spark, f"{tmp_path}/{table}").read().isEmpty()


def test_stream_processes_available_data_and_terminates(spark, shop_dir, tmp_path):
    run(f"stream-totals --visit-files {shop_dir}/visits* --output {tmp_path}")
    assert result_table(spark, str(tmp_path)).read().count() == 2


def test_predefined_query_runs_by_name(spark, shop_dir, tmp_path):
    run(f"query top_pages --input {shop_dir} --output {tmp_path}")
    assert read_table(spark, f"{tmp_path}/top_pages").count() == 20


def test_any_table_can_be_profiled_and_exported(spark, shop_dir, tmp_path):
    run(
        f"profile --input {shop_dir}/goal_catalog.parquet --required owner --output {tmp_path}"
    )
    run(f"records --input {tmp_path}/profile --output {tmp_path}")
    records = [
        json.loads(line) for (line,) in spark.read.text(f"{tmp_path}/records").collect()
    ]
    assert [row["column_name"] for row in records if row["column_no"] is None] == [
        "owner"
    ]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(f"compare site --input {tmp_path}/absent --output {tmp_path}/out")
    assert "No Parquet table at" in capsys.readouterr().err


def test_log_arguments_accept_table_path_or_per_version_paths():
    command = "site-metrics --visits v1=/a/d=1,v2=/b --hits /logs/day=1 --output /out"
    args = cli.build_parser().parse_args(command.split())
    assert (args.visits, args.hits) == ({"v1": "/a/d=1", "v2": "/b"}, "/logs/day=1")


def test_release_path_user_and_retry_commands_persist_results(
    spark, awkward_dir, tmp_path
):
    visits, hits, goals = (
        f"{awkward_dir}/{n}.parquet" for n in ("visits", "hits", "goal_hits")
    )
    release_command = f"release --visits {visits} --hits {hits} --site shop.example.com"
    provider = "sitedelta.operators.annotate:unreliable_provider --timeout-sec 0.1 --attempts 1"
    for command in (
        f"{release_command} --top 1",
        f"{release_command} --top 2",
        "restore-release",
        f"release-changes --input {tmp_path}",
        f"clickstream --visit-files {visits} --hit-files {hits} --goal-hit-files {goals}",
        f"paths goals --input {tmp_path}/clickstream",
        f"add-users --hits {hits}",
        f"active-users total --input {tmp_path} --last-day 2024-03-12",
        f"retry-replies --input {awkward_dir}/model_replies.parquet --provider {provider}",
    ):
        run(f"{command} --output {tmp_path}")
    changes = read_table(spark, f"{tmp_path}/release_changes")
    assert {row.status for row in changes.collect()} == {"kept", "removed"}
    for name in ("pages_before_goals", "count_users"):
        assert not read_table(spark, f"{tmp_path}/{name}").isEmpty()
    outcomes = IncrementalTable(spark, f"{tmp_path}/outcomes").read()
    assert {row.attempts for row in outcomes.collect()} == {1}
