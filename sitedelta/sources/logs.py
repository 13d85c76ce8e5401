"""Read and load visit and hit logs from raw per-version exports or version-labelled tables."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.functions.measures import visit_duration
from sitedelta.sources import files
from sitedelta.sources.staging import replacing_in
from sitedelta.sources.tables import read_table

# The path of a version-labelled table, or a mapping from version label to raw export path.
LogSource = str | Mapping[str, str]


class LogColumnSpec(NamedTuple):
    """A column's canonical name, raw export name and expected data type."""

    name: str
    raw_name: str
    data_type: str


@dataclass(frozen=True)
class LogSpec:
    """Column definitions for one log type."""

    columns: tuple[LogColumnSpec, ...]

    @property
    def raw_names(self) -> dict[str, str]:
        """Mapping from canonical column names to raw export names."""
        return {column.name: column.raw_name for column in self.columns}

    @property
    def identity(self) -> tuple[str, ...]:
        """The key columns required to identify an incoming row."""
        return self.columns[0].name, "version", "export_date"

    @property
    def schema(self) -> str:
        """The DDL schema of incoming files, including the version and export date columns."""
        fields = [f"{column.name} {column.data_type}" for column in self.columns]
        return ", ".join([*fields, "version string", "export_date date"])


# Raw names are the field names of the web-analytics service's log export.
VISITS = LogSpec(
    (
        LogColumnSpec("visit_id", "ym:s:visitID", "bigint"),
        LogColumnSpec("counter_id", "ym:s:counterID", "bigint"),
        LogColumnSpec("watch_ids", "ym:s:watchIDs", "string"),
        LogColumnSpec("is_new_user", "ym:s:isNewUser", "int"),
        LogColumnSpec("visit_date", "ym:s:date", "date"),
        LogColumnSpec("ts", "ym:s:dateTime", "timestamp_ntz"),
        LogColumnSpec("ts_utc", "ym:s:dateTimeUTC", "timestamp_ntz"),
        LogColumnSpec("visit_duration", "ym:s:visitDuration", "bigint"),
        LogColumnSpec("start_url", "ym:s:startURL", "string"),
        LogColumnSpec("end_url", "ym:s:endURL", "string"),
        LogColumnSpec("goal_ids", "ym:s:goalsID", "string"),
    )
)
HITS = LogSpec(
    (
        LogColumnSpec("watch_id", "ym:pv:watchID", "decimal(20,0)"),
        LogColumnSpec("page_view_id", "ym:pv:pageViewID", "bigint"),
        LogColumnSpec("url", "ym:pv:URL", "string"),
        LogColumnSpec("ts", "ym:pv:dateTime", "timestamp_ntz"),
        LogColumnSpec("client_id", "ym:pv:clientID", "bigint"),
    )
)


def scan_export(
    spark: SparkSession, spec: LogSpec, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read some or all declared columns of a raw export, renamed to their canonical names.

    Source types are preserved so that IDs do not lose precision. Only durations, dates and
    timestamps stored as strings are parsed; unparseable values become null.
    """
    names = list(columns or spec.raw_names)
    raw_names = [spec.raw_names[name] for name in names]
    return parse_string_columns(
        read_table(spark, path, raw_names).select(*raw_names).toDF(*names), spec
    )


def parse_string_columns(df: DataFrame, spec: LogSpec) -> DataFrame:
    """Parse duration, date and timestamp columns stored as strings in some or all files."""
    parse_exprs = {"visit_duration": visit_duration()} | {
        column.name: F.col(column.name).try_cast(column.data_type)
        for column in spec.columns
        if column.data_type in ("date", "timestamp_ntz")
    }
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in parse_exprs
    ]
    return df.withColumns({name: parse_exprs[name] for name in string_cols})


def tag_version(df: DataFrame, label: str) -> DataFrame:
    """Add a constant ``version`` column with the given label."""
    return df.withColumn("version", F.lit(label))


def union_versions(*dfs: DataFrame) -> DataFrame:
    """Union the per-version DataFrames so that a single query plan covers all versions."""
    return reduce(DataFrame.unionByName, dfs)


def read_versions(
    spark: SparkSession,
    spec: LogSpec,
    exports: Mapping[str, str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read each version's raw export into one DataFrame with a ``version`` column."""
    if not exports or not all(exports):
        raise ValueError(
            "Give at least one export, each under a non-empty version label"
        )
    version_dfs = [
        tag_version(scan_export(spark, spec, path, columns), label)
        for label, path in exports.items()
    ]
    return union_versions(*version_dfs)


def read_log(
    spark: SparkSession, spec: LogSpec, source: LogSource, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns and ``version`` from a version-labelled table or raw exports."""
    if isinstance(source, Mapping):
        return read_versions(spark, spec, source, columns)
    return parse_string_columns(
        read_full_log(spark, spec, source, columns).select(*columns, "version"), spec
    )


def read_full_log(
    spark: SparkSession, spec: LogSpec, source: LogSource, required: Sequence[str]
) -> DataFrame:
    """Read a version-labelled table unchanged, or all declared columns of raw exports."""
    if isinstance(source, Mapping):
        return read_versions(spark, spec, source)
    return read_table(spark, source, [*required, "version"])


def load_exports(
    spark: SparkSession, spec: LogSpec, exports: Mapping[str, str], table_path: str
) -> DataFrame:
    """Write raw exports to a table partitioned by version and return the full table.

    Each export overwrites its version's partition, even if the export is empty, but only after
    all exports have been staged. Other partitions are left unchanged.
    """
    df = read_versions(spark, spec, exports)
    folders = {label: _version_partition_folder(label) for label in exports}
    for retained_folder in set(files.list_names(spark, table_path)) - set(
        folders.values()
    ):
        if retained_folder.startswith("version="):
            existing_df = read_table(spark, f"{table_path}/{retained_folder}")
            if mismatches := set(existing_df.dtypes) - set(df.dtypes):
                raise ValueError(
                    f"The exports differ in type from {retained_folder}: {sorted(mismatches)}"
                )
    with replacing_in(spark, table_path) as staging_dir:
        for label, folder in folders.items():
            version_df = df.filter(F.col("version") == label).drop("version")
            version_df.write.parquet(f"{staging_dir}/{folder}")
    return spark.read.schema(df.schema).parquet(table_path)


def _version_partition_folder(label: str) -> str:
    """Return the escaped partition directory name that Spark decodes to this label."""
    escaped = re.sub(
        r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", label
    )
    return f"version={escaped}"
