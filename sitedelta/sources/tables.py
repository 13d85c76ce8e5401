"""Read and write plain Parquet tables."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sitedelta.sources.schemas import read_with_merged_schema
from sitedelta.sources.staging import (
    resolve_committed_path,
    replacing,
    require_committed,
)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from ``df``."""
    return [name for name in required if name not in df.columns]


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` listing every missing required column."""
    if missing := missing_columns(df, required):
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
    return df


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet table, failing fast if the table or a required column is missing.

    File schemas may differ: columns missing from a file are null, and types are widened losslessly.
    """
    try:
        df = read_with_merged_schema(
            spark, require_committed(spark, resolve_committed_path(spark, path))
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No Parquet table at {path}") from error
        raise
    return require_columns(df, required, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the data written to ``path`` using the schema and column order of ``df``."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        stored_df if stored_df.columns == df.columns else stored_df.select(*df.columns)
    )


def write_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a Parquet table and return a DataFrame backed by it to avoid recomputation.

    An existing table stays in place until the write completes. If ``split_by`` is given, the
    output is partitioned by that column.
    """
    with replacing(df.sparkSession, path) as target:
        df.write.parquet(target, partitionBy=split_by)
    return read_back(df, path)


def write_lines(lines: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write a string column as text files, overwriting and partitioning like ``write_table``."""
    with replacing(lines.sparkSession, path) as target:
        lines.write.save(target, "text", partitionBy=split_by)
