"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import tempfile
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitedelta import plans
from sitedelta.jobs import (
    advice,
    comparisons,
    findings,
    intake,
    metrics,
    refresh,
    reports,
    retries,
)
from sitedelta.jobs.clickstream import build_clickstream, read_clickstream
from sitedelta.jobs.daily_users import DailyUsers
from sitedelta.jobs.releases import compare_releases, publish_metrics
from sitedelta.operators.calls import CallLimits
from sitedelta.operators.clickstream import page_moves, pages_before_goals
from sitedelta.operators.profile import records_json, table_profile
from sitedelta.operators.robots import MAX_HITS_PER_MINUTE
from sitedelta.operators.sheet_table import SheetField
from sitedelta.operators.urls import TOP_URLS
from sitedelta.operators.user_bitmaps import (
    count_users,
    rolling_users,
    weekly_user_flow,
)
from sitedelta.settings import SIGNIFICANT_PERCENT, V1_V2, Site, Versions
from sitedelta.sources import scratch
from sitedelta.sources.incremental import KEY_BUCKETS
from sitedelta.sources.logs import HITS, VISITS, LogSource, load_exports, read_log
from sitedelta.sources.releases import Releases
from sitedelta.sources.reports import SAVED_REPORT_SCHEMA, read_report
from sitedelta.sources.staging import rollback_incomplete_commits
from sitedelta.sources.tables import read_table, write_lines, write_table
from sitedelta.sources.workbooks import list_workbooks
from sitedelta.streaming import deliveries, hits, redirects, totals
from sitedelta.streaming.arrivals import read_parquet_stream

Command = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``sitedelta.plans``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            types = list(getattr(member, "__annotations__", {}).values())
            if types == [SparkSession, str, DataFrame] and not name.startswith("_"):
                queries[name] = member
    return queries


def _exports(text: str) -> dict[str, str]:
    return dict(part.split("=", 1) for part in text.split(","))


def _log_source(text: str) -> LogSource:
    label, separator, _ = text.partition("=")
    return _exports(text) if separator and "/" not in label else text


def _versions(text: str) -> Versions:
    return Versions(*text.split(","))


def _site(text: str) -> Site:
    return Site(pattern=text) if text.startswith("^") else Site(host=text)


def _sheet_field(text: str) -> SheetField:
    return SheetField(*text.split(":", 2))


def _file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").rstrip("\n")


_LOG_HELP = "a table with a version column, or raw exports as v1=PATH,v2=PATH"
_LOGS = {"visits": VISITS, "hits": HITS}
_PATH_ANALYSES = {"moves": page_moves, "goals": pages_before_goals}
_USER_COUNTS = {
    "total": count_users,
    "rolling": rolling_users,
    "flow": weekly_user_flow,
}
_ARGUMENTS = {
    "analysis": {"choices": list(_PATH_ANALYSES)},
    "count": {"choices": list(_USER_COUNTS)},
    "log": {"choices": list(_LOGS)},
    "subject": {"choices": ["site", "goals", "pages"]},
    "table": {"choices": ["site", "goals"]},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "listed below",
    },
    "--input": {"required": True, "help": "where to read"},
    "--output": {"required": True, "help": "where to write"},
    "--exports": {"required": True, "type": _exports, "help": "v1=PATH,v2=PATH"},
    "--visits": {"required": True, "type": _log_source, "help": _LOG_HELP},
    "--hits": {"required": True, "type": _log_source, "help": _LOG_HELP},
    "--visit-files": {"required": True, "help": "the folder of delivered visits"},
    "--hit-files": {"required": True, "help": "the folder of delivered hits"},
    "--versions": {
        "type": _versions,
        "default": V1_V2,
        "help": "BASE,OTHER (default v1,v2)",
    },
    "--threshold": {
        "type": float,
        "default": SIGNIFICANT_PERCENT,
        "help": "in percent",
    },
    "--site": {
        "required": True,
        "type": _site,
        "help": "a host, or a regex starting with ^",
    },
    "--top": {
        "type": int,
        "default": TOP_URLS,
        "help": "URLs to keep for each version",
    },
    "--catalog": {"help": "the goal catalogue"},
    "--workbooks": {
        "required": True,
        "help": "a folder with .xlsx files of goal descriptions",
    },
    "--fields": {
        "required": True,
        "nargs": "+",
        "type": _sheet_field,
        "help": "NAME:TYPE:HEADER",
    },
    "--search-page": {"required": True, "help": "the URL of the site's search"},
    "--hits-per-minute": {
        "type": int,
        "default": MAX_HITS_PER_MINUTE,
        "help": "robots send more",
    },
    "--provider": {
        "required": True,
        "type": pkgutil.resolve_name,
        "help": "MODULE:FACTORY; sitedelta.operators.annotate:offline_provider makes a dry run",
    },
    "--instructions": {
        "type": _file_text,
        "metavar": "FILE",
        "help": "sent with every prompt",
    },
    "--template": {
        "type": _file_text,
        "metavar": "FILE",
        "help": "filled for every finding",
    },
    "--open-calls": {
        "type": int,
        "default": CallLimits.open_calls,
        "help": "in the whole job",
    },
    "--calls-per-second": {
        "type": float,
        "help": "in the whole job; unlimited by default",
    },
    "--timeout-sec": {
        "type": float,
        "default": CallLimits.timeout_sec,
        "help": "for one call",
    },
    "--attempts": {
        "type": int,
        "default": CallLimits.attempts,
        "help": "calls for one prompt",
    },
    "--backoff-sec": {
        "type": float,
        "default": CallLimits.backoff_sec,
        "help": "the first pause",
    },
    "--longest-hold-sec": {
        "type": float,
        "default": CallLimits.longest_hold_sec,
        "help": "the longest wait that a refusal may ask for",
    },
    "--outage-after": {
        "type": int,
        "help": "stop once a task has had so many failures in a row",
    },
    "--bytes-per-second": {
        "type": float,
        "help": "of instructions and prompts, in the whole job",
    },
    "--free-refusals": {
        "type": int,
        "default": CallLimits.free_refusals,
        "help": "HTTP 429 answers to one prompt that lower the pace and cost no attempt",
    },
    "--passes": {
        "type": int,
        "default": 1,
        "help": "runs in which one reply may be asked for",
    },
    "--max-delay-days": {
        "type": int,
        "help": "leave out the rows that were delivered later",
    },
    "--release": {
        "type": int,
        "help": "its number; by default the one before the current",
    },
    "--goal-hit-files": {"required": True, "help": "the folder of delivered goal hits"},
    "--buckets": {"type": int, "help": "by default as many as the shuffle partitions"},
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "metavar": "YYYY-MM-DD",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": date.max,
        "metavar": "YYYY-MM-DD",
    },
    "--one-per-line": {
        "action": "store_true",
        "help": "each line is a report, not each file",
    },
    "--required": {"nargs": "*", "default": [], "help": "columns to report if absent"},
    "--strict": {
        "action": "store_true",
        "help": "stop on a list that is no JSON array",
    },
    "--exports-per-batch": {"type": int, "default": refresh.EXPORTS_PER_BATCH},
    "--files-per-batch": {"type": int},
    "--key-buckets": {
        "type": int,
        "default": KEY_BUCKETS,
        "help": "slices per day of a new table",
    },
    "--every": {
        "help": "poll at this interval, such as '5 minutes'; otherwise catch up and end"
    },
}
_STREAM_ARGUMENTS = ("--output", "--files-per-batch", "--every")
_LIMITS = [field.name for field in fields(CallLimits)]
_LIMIT_ARGUMENTS = [f"--{name.replace('_', '-')}" for name in _LIMITS]
_ADVISOR_ARGUMENTS = ("--provider", "--instructions", "--template", *_LIMIT_ARGUMENTS)
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


@_register_command("log", "--exports", "--output")
def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw per-version exports into one labelled table."""
    return load_exports(spark, _LOGS[args.log], args.exports, args.output)


@_register_command("--input", "--output", "--required")
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a table's size, versions, columns and missing values."""
    profile_df = table_profile(read_table(spark, args.input), args.input, args.required)
    return write_table(profile_df, f"{args.output}/profile")


@_register_command("--input", "--output")
def records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a table as JSON Lines."""
    path = f"{args.output}/records"
    write_lines(records_json(read_table(spark, args.input)), path)
    return spark.read.text(path)


@_register_command("--input", "--output", "--strict")
def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split visits into valid rows and quarantined rows with a malformed ID list."""
    return intake.quarantine_visits(
        read_table(spark, args.input), args.output, args.strict
    )


@_register_command("--visits", "--hits", "--output", "--hits-per-minute")
def filter_robots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter bot traffic from the visit and hit logs, writing the bot rows separately."""
    return intake.filter_robots(
        spark, args.visits, args.hits, args.output, args.hits_per_minute
    )


@_register_command("--visits", "--hits", "--output", "--versions")
def site_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and write site-wide metrics for each version."""
    return metrics.run_site_metrics(
        spark, args.visits, args.hits, args.output, args.versions
    )


@_register_command("--visits", "--hits", "--output", "--site", "--top", "--versions")
def url_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and write site-wide metrics and metrics for the top URLs."""
    return metrics.run_url_metrics(
        spark, args.visits, args.hits, args.output, args.site, args.top, args.versions
    )


@_register_command("--visits", "--hits", "--output", "--versions")
def goal_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and write site-wide metrics and per-goal statistics."""
    return metrics.run_goal_metrics(
        spark, args.visits, args.hits, args.output, args.versions
    )


@_register_command(
    "--visits",
    "--hits",
    "--output",
    "--site",
    "--top",
    "--versions",
    "--max-delay-days",
)
def release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the site, URL and goal metrics together as the next release."""
    settings = args.site, args.top, args.versions, args.max_delay_days
    new_release = publish_metrics(spark, args.visits, args.hits, args.output, *settings)
    return new_release.table("full_metrics")


def _resolve_baseline_release(args: Namespace, releases: Releases) -> int:
    return args.release or releases.latest_number() - 1


@_register_command("--input", "--output", "--release")
def release_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the metrics that differ between the current release and an earlier one."""
    releases = Releases(spark, args.input)
    changes_df = compare_releases(
        releases.get(_resolve_baseline_release(args, releases)), releases.get()
    )
    return write_table(changes_df, f"{args.output}/release_changes")


@_register_command("--output", "--release")
def restore_release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back to an earlier release."""
    releases = Releases(spark, args.output)
    return releases.restore(_resolve_baseline_release(args, releases)).table(
        "full_metrics"
    )


@_register_command("--output")
def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back incomplete commits left by a job that was killed while replacing tables."""
    return spark.createDataFrame(
        zip(rollback_incomplete_commits(spark, args.output)), "output string"
    )


@_register_command(
    "--visit-files", "--hit-files", "--goal-hit-files", "--output", "--buckets"
)
def clickstream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write hits joined to their visits and goals, bucketed and sorted by client."""
    log_paths = args.visit_files, args.hit_files, args.goal_hit_files
    return build_clickstream(spark, *log_paths, args.output, args.buckets).rows


@_register_command("analysis", "--input", "--output")
def paths(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute page transitions, or the pages preceding goals, from a stored clickstream."""
    analysis_fn = _PATH_ANALYSES[args.analysis]
    result_df = analysis_fn(read_clickstream(spark, args.input))
    return write_table(result_df, f"{args.output}/{analysis_fn.__name__}")


@_register_command("--hits", "--output")
def add_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge users from new or late-arriving hits into the stored daily bitmaps."""
    users = DailyUsers(spark, args.output)
    users.add(read_log(spark, HITS, args.hits, ("ts", "client_id")))
    return users.bitmaps().drop("users")


@_register_command("count", "--input", "--output", "--first-day", "--last-day")
def active_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute exact distinct user counts from the daily bitmaps for a date range."""
    count_fn = _USER_COUNTS[args.count]
    counts_df = count_fn(
        DailyUsers(spark, args.input).bitmaps(args.first_day, args.last_day)
    )
    return write_table(counts_df, f"{args.output}/{count_fn.__name__}")


@_register_command("--visits", "--hits", "--output", "--search-page")
def page_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and write per-page metrics for each version."""
    return metrics.run_page_snapshots(
        spark, args.visits, args.hits, args.output, args.search_page
    )


@_register_command("subject", "--input", "--output", "--versions", "--threshold")
def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare versions in a stored table of site metrics, goal statistics or page snapshots."""
    run_comparison = {
        "site": comparisons.run_site_comparison,
        "goals": comparisons.run_goal_comparison,
        "pages": comparisons.run_page_comparison,
    }[args.subject]
    return run_comparison(spark, args.input, args.output, args.versions, args.threshold)


@_register_command("table", "--input", "--output", "--versions", "--threshold")
def document(spark: SparkSession, args: Namespace) -> DataFrame:
    """Describe and compare stored site metrics or goal statistics in one JSON document."""
    return comparisons.run_analysis_document(
        spark, args.table, args.input, args.output, args.versions, args.threshold
    )


def _build_advisor(
    args: Namespace,
    instructions: str = advice.INSTRUCTIONS,
    template: str = advice.TEMPLATE,
) -> advice.Advisor:
    limits = CallLimits(*(getattr(args, name) for name in _LIMITS))
    prompt_config = args.instructions or instructions, args.template or template
    return advice.Advisor(args.provider, *prompt_config, limits)


@_register_command("subject", "--input", "--output", *_ADVISOR_ARGUMENTS, "--catalog")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate recommendations for significant stored changes and write the report."""
    changes_df = read_table(spark, args.input, ["metric", "significant"])
    if args.subject == "goals":
        return reports.goals_report(
            changes_df, args.output, _build_advisor(args), args.catalog
        )
    write_report = (
        reports.metrics_report if args.subject == "site" else reports.page_report
    )
    return write_report(changes_df, args.output, _build_advisor(args))


@_register_command(
    "--visits",
    "--workbooks",
    "--output",
    *_ADVISOR_ARGUMENTS,
    "--versions",
    "--threshold",
)
def workbook_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the goal report directly from the visit log, using goal names from workbooks."""
    visits_df = read_log(
        spark, VISITS, args.visits, ("watch_ids", "visit_duration", "goal_ids")
    )
    workbooks = list_workbooks(spark, args.workbooks)
    return reports.workbook_goals_report(
        visits_df,
        workbooks,
        args.output,
        _build_advisor(args),
        args.versions,
        args.threshold,
    )


@_register_command(
    "--input", "--output", *_ADVISOR_ARGUMENTS, "--versions", "--threshold"
)
def conclude(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a report on stored page snapshots with z-scores and the winning version."""
    snapshots_df = read_table(spark, args.input, ["page", "version", "sessions"])
    return reports.page_conclusion_report(
        snapshots_df, args.output, _build_advisor(args), args.versions, args.threshold
    )


@_register_command("--input", "--output", "--one-per-line")
def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify findings in saved site reports by severity and write the dashboard tables."""
    reports_df = read_report(spark, args.input, "metrics", args.one_per_line)
    return reports.publish_dashboard(reports_df, args.output)


@_register_command("--visits", "--hits", "--output", "--versions", "--threshold")
def graded_findings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the pipeline from logs to severity-graded findings, reusing completed stages."""
    return findings.run_graded_findings(
        spark, args.visits, args.hits, args.output, args.versions, args.threshold
    )


@_register_command("--input", "--output")
def replies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save valid model replies as reports and quarantine the rest."""
    raw_df = read_table(spark, args.input, ["reply_id", "kind", "reply"])
    return intake.ingest_replies(raw_df, args.output)


@_register_command("--input", "--output", *_ADVISOR_ARGUMENTS, "--passes")
def estimate_retries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what retry-replies would send with the same options, without calling the provider."""
    advisor = _build_advisor(args, retries.INSTRUCTIONS, retries.TEMPLATE)
    raw_df = read_table(spark, args.input)
    return retries.estimate_retries(raw_df, args.output, advisor, args.passes)


@_register_command("--input", "--output", *_ADVISOR_ARGUMENTS, "--passes")
def retry_replies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retry the provider request for every missing or invalid model reply."""
    advisor = _build_advisor(args, retries.INSTRUCTIONS, retries.TEMPLATE)
    return retries.retry_replies(
        read_table(spark, args.input), args.output, advisor, args.passes
    )


@_register_command("--input", "--output", *_ADVISOR_ARGUMENTS, "--passes")
def repair_replies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retry invalid model replies, then save all valid replies as reports."""
    advisor = _build_advisor(args, retries.INSTRUCTIONS, retries.TEMPLATE)
    return retries.repair_replies(
        read_table(spark, args.input), args.output, advisor, args.passes
    )


@_register_command("--input", "--output")
def workbook_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export each row of all .xlsx files under a directory as a typed JSON record."""
    return intake.export_workbook_records(
        list_workbooks(spark, args.input), args.output
    )


@_register_command("--input", "--output")
def workbook_values(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest typed cells from all .xlsx files under a directory and profile their columns."""
    return intake.ingest_typed_cells(list_workbooks(spark, args.input), args.output)


@_register_command("--input", "--output", "--fields")
def workbook_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load selected columns of all .xlsx files under a directory using a declared schema."""
    return intake.load_sheet_table(
        list_workbooks(spark, args.input), args.fields, args.output
    )


@_register_command("--input", "--output")
def workbook_cells(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest all .xlsx files under a directory into one table of cells."""
    return intake.ingest_workbooks(list_workbooks(spark, args.input), args.output)


@_register_command("--input", "--output")
def goal_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the goal sheets of all .xlsx files under a directory into one catalog."""
    return intake.build_goal_catalog(list_workbooks(spark, args.input), args.output)


@_register_command("--visit-files", "--output", "--exports-per-batch", "--key-buckets")
def upsert_visits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new exports into the current visits table."""
    exports_df = read_table(spark, args.visit_files, ["export_date"])
    return refresh.upsert_visits(
        exports_df, args.output, args.exports_per_batch, args.key_buckets
    )


@_register_command(
    "--visit-files", "--hit-files", "--output", "--exports-per-batch", "--key-buckets"
)
def refresh_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally refresh the daily site metrics table from new exports."""
    logs = [
        read_table(spark, path, ["export_date"])
        for path in (args.visit_files, args.hit_files)
    ]
    return refresh.refresh_daily_metrics(
        *logs, args.output, args.exports_per_batch, args.key_buckets
    )


@_register_command("log", "--input", *_STREAM_ARGUMENTS)
def stream_conform(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Conform incoming files of any schema to the canonical schema for downstream streams."""
    log = _LOGS[args.log]
    trigger_options = (args.files_per_batch, args.every)
    return deliveries.conform_deliveries(
        spark, args.input, log.schema, args.output, log.identity, *trigger_options
    )


def _read_visit_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(
        spark, args.visit_files, VISITS.schema, args.files_per_batch
    )


def _read_hit_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(spark, args.hit_files, HITS.schema, args.files_per_batch)


@_register_command("--visit-files", *_STREAM_ARGUMENTS)
def stream_totals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update visit metrics for each version."""
    return totals.track_site_totals(
        _read_visit_stream(spark, args), args.output, args.every
    )


@_register_command("--visit-files", "--catalog", *_STREAM_ARGUMENTS)
def stream_goals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update per-goal statistics."""
    catalog_df = read_table(spark, args.catalog) if args.catalog else None
    return totals.track_goal_stats(
        _read_visit_stream(spark, args), catalog_df, args.output, args.every
    )


@_register_command("--hit-files", "--site", "--key-buckets", *_STREAM_ARGUMENTS)
def stream_hourly(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update hourly hit and view counts for each site URL."""
    return totals.track_hourly_url_hits(
        _read_hit_stream(spark, args),
        args.site,
        args.output,
        args.every,
        args.key_buckets,
    )


@_register_command("--hit-files", "--key-buckets", *_STREAM_ARGUMENTS)
def stream_dedup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a deduplicated table of hits."""
    hit_stream = _read_hit_stream(spark, args)
    return hits.deduplicate_hits(hit_stream, args.output, args.every, args.key_buckets)


@_register_command("--hit-files", "--key-buckets", *_STREAM_ARGUMENTS)
def stream_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally sessionize hits by client."""
    hit_stream = _read_hit_stream(spark, args)
    return hits.track_sessions(hit_stream, args.output, args.every, args.key_buckets)


@_register_command("--visit-files", "--hit-files", "--key-buckets", *_STREAM_ARGUMENTS)
def stream_redirects(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of landing URLs that redirect to another URL."""
    streams = _read_visit_stream(spark, args), _read_hit_stream(spark, args)
    return redirects.track_landing_redirects(
        *streams, args.output, args.every, args.key_buckets
    )


@_register_command("--input", *_STREAM_ARGUMENTS)
def stream_severity(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain daily counts of findings by severity from incoming reports."""
    report_stream = read_parquet_stream(
        spark, args.input, SAVED_REPORT_SCHEMA, args.files_per_batch
    )
    return totals.track_severity_counts(report_stream, args.output, args.every)


@_register_command("name", "--input", "--output")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of standard tables and write it to OUTPUT/NAME."""
    result_df = discover_queries()[args.name](spark, args.input)
    return write_table(result_df, f"{args.output}/{args.name}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        "sitedelta", description="Compare two versions of a website."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        help_text = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(name, help=help_text, description=help_text)
        subcommand.set_defaults(run=command)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])

    query_help = [
        f"{name}\n    {fn.__doc__}" for name, fn in sorted(discover_queries().items())
    ]
    subcommands.choices["query"].epilog = "\n".join(query_help)
    subcommands.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and show the first rows of a batch job's result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("sitedelta").setLevel(logging.INFO)
    scratch.default_local_folder = tempfile.gettempdir()
    spark = SparkSession.builder.appName(f"sitedelta {args.run.__name__}").getOrCreate()
    try:
        result = args.run(spark, args)
    except (ConnectionError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"sitedelta: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(truncate=60)
