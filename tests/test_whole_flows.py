"""End-to-end tests from raw sources to documents, reports and cleaned logs, on synthetic data."""

import json

import pytest

from sitedelta import cli
from sitedelta.jobs import comparisons, intake, metrics, reports
from sitedelta.jobs.advice import Advisor
from sitedelta.operators import analysis
from sitedelta.plans import goals, pages, site, workbooks
from sitedelta.plans.shop import SEARCH_PAGE, load, log_paths
from sitedelta.sources.tables import read_table
from tests.checks import assert_matches_sql, assert_rows, connect_duckdb
from tests.samples import make_df, hit, snapshot, visit, write_tables

OFFLINE_PROVIDER = "sitedelta.operators.annotate:offline_provider"


def index_by_metric(changes):
    fields = ("v1_value", "v2_value", "change_percent")
    return {
        row[-5]: {
            field: x and pytest.approx(x, rel=1e-9)
            for field, x in zip(fields, row[-4:-1])
        }
        for row in changes
    }


def read_json_lines(directory):
    texts = (path.read_text() for path in directory.glob("part-*"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_site_document_contains_full_comparison(spark, data_dir):
    (row,) = site.site_analysis_document(spark, data_dir).collect()
    document = json.loads(row.document)
    expected_metrics = connect_duckdb(data_dir).sql(site.SITE_METRICS_SQL)
    versions = sorted(version for version, *_ in expected_metrics.fetchall())
    structure = {
        "total_rows": len(versions),
        "total_columns": 19,
        "versions_found": versions,
    }
    assert document.pop("data_structure") == structure
    data_info = document.pop("data_info")
    assert (
        data_info["columns_available"]
        == list(data_info["data_types"])
        == expected_metrics.columns
    )
    changes = connect_duckdb(data_dir).execute(site.SITE_METRIC_CHANGES_SQL).fetchall()
    significant_changes = [change for change in changes if change[-1]]
    expected = {
        "metrics_comparison": index_by_metric(changes),
        "significant_changes_20pct": index_by_metric(significant_changes),
        "total_metrics": len(changes),
        "significant_changes_count": len(significant_changes),
    }
    assert document == (expected if changes else {})
    assert row[1:] == (len(versions), *map(document.get, list(expected)[2:]))


def test_goal_document_contains_full_comparison(spark, data_dir):
    def index_by_goal(rows):
        return {
            str(goal_id): index_by_metric(row for row in rows if row[0] == goal_id)
            for goal_id, *_ in rows
        }

    (row,) = goals.goal_analysis_document(spark, data_dir).collect()
    changes = connect_duckdb(data_dir).execute(goals.GOAL_CHANGES_SQL).fetchall()
    goal_ids = sorted({int(change[0]) for change in changes})
    significant_goals = index_by_goal([change for change in changes if change[-1]])
    document = json.loads(row.document)
    columns = document.pop("data_info")["columns_available"]
    version_info = {"goals_count": len(goal_ids), "goal_ids": goal_ids}
    assert document == {
        "data_structure": {
            "total_rows": 2 * len(goal_ids),
            "total_columns": 4,
            "columns": columns,
        },
        "versions_info": {
            f"{v}_{name}": version_info[name]
            for name in version_info
            for v in ("v1", "v2")
        },
        "goals_comparison": index_by_goal(changes),
        "significant_goals": significant_goals,
        "total_goals": len(goal_ids),
        "significant_goals_count": len(significant_goals),
    }
    assert row[1:] == (2 * len(goal_ids), len(goal_ids), len(significant_goals))


def test_document_requires_input_table_and_reports_missing_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        comparisons.run_analysis_document(
            spark, "site", f"{tmp_path}/absent", str(tmp_path)
        )
    document = json.loads(analysis.goal_document(spark.range(3), "t").first().document)
    assert list(document) == ["data_structure", "data_info", "error"]
    assert "'id'" in document["error"] and "'avg_steps'" in document["error"]


def test_goal_report_is_enriched_from_workbook_catalog(spark, data_dir):
    report_df = goals.workbook_goals_report_job(spark, data_dir)
    report_df = report_df.filter("insight > '' AND solution > ''")
    projection = "* EXCLUDE (goal_name, goal_description)"
    metrics_sql = f"SELECT {projection} FROM ({goals.GOAL_REPORT_FIGURES_SQL})"
    catalog_columns = report_df.columns[1:4]
    assert_matches_sql(
        report_df.drop(*catalog_columns, "insight", "solution"), metrics_sql, data_dir
    )
    catalog_df = workbooks.workbook_goal_catalog(spark, data_dir)
    catalog_by_goal = {row[0]: row[1:4] for row in catalog_df.collect()}
    assert all(
        row[1:4] == catalog_by_goal.get(row.goal_id, (None,) * 3)
        for row in report_df.collect()
    )


def test_goal_report_is_saved_when_no_workbook_is_readable(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "broken.xlsx").write_text("no spreadsheet")
    source_args = f"--visits {awkward_dir}/visits.parquet --workbooks {tmp_path}"
    cli.main(
        f"workbook-report {source_args} --provider {OFFLINE_PROVIDER} --output {tmp_path}/out".split()
    )
    saved_goals = json.loads((tmp_path / "out/report/report.json").read_text())[
        "analysis"
    ]
    assert saved_goals and all(
        goal["goal_name"] is None and len(goal["metrics"]) == 2 for goal in saved_goals
    )
    assert read_table(spark, f"{tmp_path}/out/unreadable").count() == 1


def test_page_findings_include_z_scores_and_verdict(spark, data_dir):
    report_df = pages.page_conclusion_report_job(spark, data_dir).filter("insight > ''")
    assert_matches_sql(
        report_df.select(report_df.columns[:6]),
        pages.SCORED_PAGE_FINDINGS_SQL,
        data_dir,
    )
    verdict_df = pages.winning_version_verdict(spark, data_dir).select(
        "winning_version", "reason"
    )
    assert report_df.select(verdict_df.columns).subtract(verdict_df).isEmpty()


def test_rerun_overwrites_findings_and_conclusion(spark, tmp_path):
    def run_and_read_report(advisor, **v2_overrides):
        snapshots_df = make_df(
            spark,
            "page_snapshots",
            [snapshot("я", "v1"), snapshot("я", "v2", **v2_overrides)],
        )
        reports.page_conclusion_report(snapshots_df, str(tmp_path), advisor)
        records = read_json_lines(tmp_path / "report")
        (conclusion,) = [
            record["conclusion"] for record in records if "conclusion" in record
        ]
        return [
            finding for record in records for finding in record["analysis"]
        ], conclusion["winning_version"]

    (finding,), winner = run_and_read_report(
        Advisor(lambda: lambda *_: "no JSON"), bounce_rate=0.1
    )
    assert (finding["significant"], finding["z_score"], finding["insight"]) == (
        True,
        None,
        None,
    )
    assert winner == "v2"
    assert run_and_read_report(Advisor()) == ([], "tie")


def test_cli_builds_page_comparison_and_conclusion_from_logs(
    spark, awkward_dir, tmp_path
):
    log_args = "--visits {} --hits {}".format(*log_paths(awkward_dir))
    for command in (
        f"page-snapshots {log_args} --search-page {SEARCH_PAGE}",
        f"compare pages --input {tmp_path}/page_snapshots",
        f"conclude --input {tmp_path}/page_snapshots --provider {OFFLINE_PROVIDER}",
    ):
        cli.main(f"{command} --output {tmp_path}".split())
    finding_count = sum(
        len(record["analysis"]) for record in read_json_lines(tmp_path / "report")
    )
    assert (
        finding_count
        == read_table(spark, f"{tmp_path}/changes").filter("significant").count()
        > 0
    )


def test_robot_traffic_is_partitioned_out_and_remaining_rows_feed_metrics(
    spark, tmp_path
):
    hits = [hit(n, second=n, client_id=5) for n in range(21)]
    hits += [hit(100 + n, second=n + 40, client_id=6) for n in range(21)] * 2
    visits = [visit(1, watch_ids="[100,3]"), visit(2, watch_ids='["100"]'), visit(3)]
    input_dir = write_tables(tmp_path, visits=visits, hits=hits)
    output_dir = f"{tmp_path}/out"
    assert_rows(
        intake.filter_robots(spark, *log_paths(input_dir), output_dir),
        [
            ("v1", "robot", 1, 21, 1, 0.0, 21.0, 0.0),
            ("v1", "human", 1, 42, 1, 100.0, 42.0, 0.0),
            ("v1", "unknown", 0, 0, 1, 0.0, 0.0, 0.0),
        ],
    )
    assert_rows(read_table(spark, f"{output_dir}/robots"), [("v1", 5, 21)])
    labeled_visits_df = read_table(spark, f"{output_dir}/visits").select(
        "visit_id", "client_id", "rows"
    )
    assert_rows(labeled_visits_df, [(1, 5, "robot"), (2, 6, "kept"), (3, None, "kept")])
    input_hits_df = load(spark, input_dir, "hits")
    assert_rows(
        read_table(spark, f"{output_dir}/hits").select(input_hits_df.columns),
        input_hits_df.collect(),
    )
    filtered_paths = (f"{output_dir}/{log}/rows=kept" for log in ("visits", "hits"))
    assert metrics.run_site_metrics(spark, *filtered_paths, output_dir).first()[:3] == (
        "v1",
        2,
        42,
    )

    intake.filter_robots(spark, *log_paths(input_dir), output_dir, limit=21)
    assert read_table(spark, f"{output_dir}/hits/rows=robot").isEmpty()
