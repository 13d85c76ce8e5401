"""Incrementally refresh tables from daily exports.

An export is the set of rows for one log, version and ``export_date``. Each table records a checksum
for every applied export in the same atomic commit as its rows. Logs and versions can therefore
arrive in any order, and a job applies only new exports, whether it reads the full log or just
recent days, including after an interruption.
"""

import logging
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions import measures
from sitedelta.functions.clock import to_calendar_date
from sitedelta.jobs.upsert import append_with_new_flag, upsert
from sitedelta.operators.deliveries import VISIT_KEY, visit_dedup_order
from sitedelta.sources.incremental import (
    KEY_BUCKETS,
    IncrementalTable,
    daily,
    collect_partitions,
)

log = logging.getLogger(__name__)

EXPORTS_PER_BATCH = 45

# Export checksums, keyed by <date>/<log>/<version>.
Checksums = dict[str, str]

_VISIT_COLUMNS = ("visit_date", "watch_ids", "is_new_user", "visit_duration")
_HIT_COLUMNS = ("ts", "client_id")
_DAY_KEYS = ["version", "metric_date"]
_CLIENT_DAY_KEYS = ["client_id", *_DAY_KEYS]
_DAILY_SUM_COLUMNS = (
    "total_visits",
    "total_hits",
    "unique_users",
    "new_users",
    "visits_depth_1",
    "seconds",
)


def _get_applied_checksums(table: IncrementalTable) -> Checksums:
    return table.progress or {}


def _export_name(log_name: str) -> Column:
    return F.concat_ws(
        "/", F.col("export_date").cast("string"), F.lit(log_name), "version"
    )


def _parse_export_date(export: str) -> date:
    return date.fromisoformat(export.partition("/")[0])


def _compute_checksums(df: DataFrame, log_name: str, *columns: str) -> Checksums:
    row_hash = F.xxhash64(*columns, F.array(*map(F.isnull, columns))).cast(
        "decimal(28,0)"
    )
    sums = df.groupBy(_export_name(log_name)).agg(F.count("*"), F.sum(row_hash))
    return {export: f"{count}:{hash_sum}" for export, count, hash_sum in sums.collect()}


def _filter_exports(df: DataFrame, log_name: str, exports: Iterable[str]) -> DataFrame:
    date_filter = F.col("export_date").isin(
        sorted(set(map(_parse_export_date, exports)))
    )
    return df.filter(date_filter & _export_name(log_name).isin(sorted(exports)))


def _pending_batches(
    table: IncrementalTable, incoming: Checksums, batch_size: int
) -> Iterator[Checksums]:
    """Yield new and changed exports in batches of ``batch_size`` dates.

    Empty logs yield one empty batch if the table does not exist yet.
    """
    pending = dict(incoming.items() - _get_applied_checksums(table).items())
    dates = sorted(set(map(_parse_export_date, pending)))
    for start in range(0, len(dates), batch_size):
        batch_dates = dates[start : start + batch_size]
        yield {
            export: checksum
            for export, checksum in pending.items()
            if _parse_export_date(export) in batch_dates
        }
    if not table.exists:
        yield {}


def upsert_visits(
    visits: DataFrame,
    output: str,
    exports_per_batch: int = EXPORTS_PER_BATCH,
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Upsert the latest record for each visit into ``<output>/visits`` and return that table.

    Duplicates are resolved by latest export, then longest visit, then the greater value in the
    first remaining column that differs. This is a total order, so batch order does not matter, and
    a changed export is simply reapplied as an additional delivery.
    """
    table = IncrementalTable(visits.sparkSession, f"{output}/visits", key_buckets)
    if table.exists and (mismatched := set(table.read([]).dtypes) - set(visits.dtypes)):
        raise ValueError(
            f"The exports lack the columns or types of {output}: {sorted(mismatched)}"
        )
    order = visit_dedup_order(visits.columns)
    incoming = _compute_checksums(visits, "visits", *visits.columns)
    applied = _get_applied_checksums(table)
    if changed := sorted(
        name for name in incoming.keys() & applied if incoming[name] != applied[name]
    ):
        log.warning(
            "These exports have changed and are applied as further deliveries, so a visit that "
            "was removed or shortened in them keeps its earlier form: %s",
            ", ".join(changed),
        )
    for batch in _pending_batches(table, incoming, exports_per_batch):
        upsert(
            table,
            _filter_exports(visits, "visits", batch),
            VISIT_KEY,
            order,
            _get_applied_checksums(table) | batch,
        )
    return table.read()


def refresh_daily_metrics(
    visits: DataFrame,
    hits: DataFrame,
    output: str,
    exports_per_batch: int = EXPORTS_PER_BATCH,
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Update the site metrics per version and day in ``<output>/metrics`` and return them.

    Distinct user counts are not additive across batches, so ``<output>/clients`` tracks the clients
    seen on each day. Each batch first appends its hit counts per client and day there, flagging
    clients not yet seen on that day, then merges its sums into the affected days. Sums cannot be
    retracted, so the job fails before writing if an export has changed since it was applied.
    """
    clients = IncrementalTable(visits.sparkSession, f"{output}/clients", key_buckets)
    metrics = IncrementalTable(visits.sparkSession, f"{output}/metrics")
    incoming = _compute_checksums(
        visits, "visits", *_VISIT_COLUMNS
    ) | _compute_checksums(hits, "hits", *_HIT_COLUMNS)
    applied = _get_applied_checksums(clients)
    unmerged = applied.keys() - _get_applied_checksums(metrics).keys()
    to_verify = unmerged | (applied.keys() & incoming.keys())
    if changed := sorted(
        export for export in to_verify if incoming.get(export) != applied[export]
    ):
        raise ValueError(
            f"These exports differ from what {output} was given: {', '.join(changed)}. "
            "Deliver late rows under a later export date, or rebuild into a new folder."
        )
    if unmerged:
        _merge_daily_metrics(metrics, clients, visits)
    for batch in _pending_batches(metrics, incoming, exports_per_batch):
        dated = _filter_exports(hits, "hits", batch).withColumn(
            "metric_date", to_calendar_date(F.col("ts"))
        )
        activity = (
            dated.dropna(subset=["ts"])
            .groupBy(*_CLIENT_DAY_KEYS)
            .agg(measures.total_hits())
        )
        append_with_new_flag(
            clients,
            activity,
            _CLIENT_DAY_KEYS,
            "metric_date",
            _get_applied_checksums(clients) | batch,
        )
        _merge_daily_metrics(metrics, clients, visits)
    return metrics.read().drop("visits_depth_1", "seconds")


def _merge_daily_metrics(
    metrics: IncrementalTable, clients: IncrementalTable, visits: DataFrame
) -> None:
    """Merge the single batch that is committed to ``clients`` but not yet to ``metrics``."""
    batch = _filter_exports(
        visits,
        "visits",
        _get_applied_checksums(clients).keys() - _get_applied_checksums(metrics).keys(),
    )
    dated = batch.dropna(subset=["visit_date"]).withColumnRenamed(
        "visit_date", "metric_date"
    )
    visit_sums = dated.groupBy(*_DAY_KEYS).agg(
        measures.total_visits(),
        measures.new_users(),
        measures.count_bounces(),
        F.sum(measures.visit_duration()).alias("seconds"),
    )
    first_seen = F.col("is_new").cast("long").alias("unique_users")
    hit_sums = clients.read_last().select(*_DAY_KEYS, "total_hits", first_seen)

    partitioning = daily(F.col("metric_date"))
    affected_days = collect_partitions(dated, partitioning) | clients.last_days
    merged = (
        metrics.together_with(
            visit_sums.unionByName(hit_sums, allowMissingColumns=True), affected_days
        )
        .groupBy(*_DAY_KEYS)
        .agg(*map(measures.total, _DAILY_SUM_COLUMNS))
        .withColumn("bounce_rate", measures.percent("visits_depth_1", "total_visits"))
        .withColumn(
            "session_duration_sec", measures.safe_ratio("seconds", "total_visits")
        )
    )
    metrics.commit(merged, clients.progress, partitioning, replace=affected_days)
