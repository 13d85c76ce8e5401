"""Publish site, URL and goal metrics as a single release, and diff releases."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.jobs.metrics import (
    GOAL_VISIT_COLUMNS,
    HIT_COLUMNS,
    common_goals_table_name,
)
from sitedelta.jobs.parallel import run_in_parallel
from sitedelta.operators import goals, site, urls
from sitedelta.operators.deliveries import is_on_time
from sitedelta.operators.restatements import diff_metrics
from sitedelta.settings import V1_V2, Site, Versions
from sitedelta.sources import files
from sitedelta.sources.logs import HITS, VISITS, LogSpec, LogSource, read_log
from sitedelta.sources.releases import Release, Releases
from sitedelta.sources.scratch import materialize
from sitedelta.sources.tables import write_table

log = logging.getLogger(__name__)

_SUBJECT_COLUMNS = ("url", "goal_id")


def _fingerprint_source(spark: SparkSession, source: LogSource) -> dict[str, str]:
    paths = source if isinstance(source, Mapping) else {"": source}
    return {label: files.fingerprint(spark, path) for label, path in paths.items()}


def _build_metric_tables(
    visits: DataFrame, hits: DataFrame, website: Site, top_n: int, versions: Versions
) -> dict[str, DataFrame]:
    aggs = (
        site.log_totals(visits, hits),
        urls.url_counts(visits, hits),
        goals.goal_sums(visits),
    )
    branches = (partial(materialize, df) for df in aggs)
    totals, url_counts, sums = run_in_parallel(visits.sparkSession, *branches)
    common_goals = goals.keep_common_goals(goals.goal_means(sums), versions)
    return {
        "full_metrics": site.with_goal_totals(
            site.site_metrics_from_totals(totals, url_counts), sums
        ),
        "url_metrics": urls.url_metrics(url_counts, website, top_n),
        common_goals_table_name(versions): common_goals,
    }


def publish_metrics(
    spark: SparkSession,
    visits: LogSource,
    hits: LogSource,
    output: str,
    website: Site,
    top_n: int = urls.TOP_URLS,
    versions: Versions = V1_V2,
    max_delay_days: int | None = None,
) -> Release:
    """Publish ``full_metrics``, ``url_metrics`` and the common goals as the next release.

    Setting ``max_delay_days`` produces a preliminary release from rows exported within that many
    days. This requires labelled tables, as raw exports have no ``export_date``. If the current
    release has the same input files and settings, it is returned and nothing is written, so the job
    is safe to rerun after an interruption at any point.
    """

    def read_source(
        spec: LogSpec, source: LogSource, columns: Sequence[str]
    ) -> DataFrame:
        if max_delay_days is None:
            return read_log(spark, spec, source, columns)
        if isinstance(source, Mapping):
            raise ValueError("Raw exports do not say when their rows were delivered")
        df = read_log(spark, spec, source, (*columns, "ts", "export_date"))
        return df.filter(is_on_time(max_delay_days))

    def read_inputs() -> tuple[DataFrame, DataFrame]:
        return read_source(VISITS, visits, GOAL_VISIT_COLUMNS), read_source(
            HITS, hits, HIT_COLUMNS
        )

    # Log files are listed again after fingerprinting, so the fingerprint never covers unread files.
    read_inputs()
    lineage = {
        "logs": [_fingerprint_source(spark, source) for source in (visits, hits)],
        "settings": [website.host, website.pattern, top_n, *versions, max_delay_days],
    }
    releases = Releases(spark, output)
    if releases.latest_number() and (current := releases.get()).made_from == lineage:
        log.info("Release %d at %s is up to date", current.number, output)
        return current
    with releases.publishing(lineage) as release_dir:
        tables = _build_metric_tables(*read_inputs(), website, top_n, versions)
        run_in_parallel(
            spark,
            *(
                partial(write_table, df, f"{release_dir}/{name}")
                for name, df in tables.items()
            ),
        )
    return releases.get()


def compare_releases(old: Release, new: Release) -> DataFrame:
    """Diff two releases, returning every metric value with its ``table_name`` and ``status``."""
    table_names = [
        set(files.list_names(release.spark, release.location)) for release in (old, new)
    ]

    def diff_table(name: str) -> DataFrame:
        before, after = (
            r.table(name) if name in names else None
            for r, names in zip((old, new), table_names)
        )
        empty_df = (after if before is None else before).limit(0)
        key = next(
            (column for column in _SUBJECT_COLUMNS if column in empty_df.columns), None
        )
        snapshots = (empty_df if df is None else df for df in (before, after))
        return diff_metrics(*snapshots, key).select(
            F.lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(diff_table, sorted(set.union(*table_names))))
