"""Table profiling and JSON record export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.functions.json_text import to_json_record
from sitedelta.functions.measures import to_double
from sitedelta.sources.tables import missing_columns

_FLOAT_TYPES = ("float", "double")


def profile_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregate expressions needed to profile a table."""
    version = (
        F.col("version") if "version" in df.columns else F.lit(None).cast("string")
    )
    return [
        F.count("*").alias("total_rows"),
        F.array(*[F.count(f"`{column}`") for column in df.columns]).alias("filled"),
        F.array_join(F.sort_array(F.collect_set(version)), ",").alias("versions_found"),
    ]


def table_profile(
    df: DataFrame,
    table_name: str,
    required: Sequence[str] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per column with its type and null count, plus the table's size and versions.

    This takes one scan, or none if ``totals`` holds precomputed ``profile_aggregates``. A missing
    required column also gets a row, with the type ``missing`` and a null column number.
    """
    missing = missing_columns(df, required)
    totals = df.agg(*profile_aggregates(df)) if totals is None else totals
    column_stats = F.arrays_zip(
        F.lit(df.columns + missing),
        F.sequence(F.lit(1), F.lit(len(df.columns))),
        F.lit([dtype for _, dtype in df.dtypes] + ["missing"] * len(missing)),
        "filled",
    )
    exploded_stats = F.inline(column_stats).alias(
        "column_name", "column_no", "data_type", "filled_rows"
    )
    return totals.select("*", exploded_stats).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "column_no",
        "data_type",
        (F.col("total_rows") - F.col("filled_rows")).alias("null_rows"),
        "total_rows",
        F.lit(len(df.columns)).alias("total_columns"),
        "versions_found",
    )


def records_json(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Serialize each row to a JSON ``record`` of all columns; NaN and infinities become null."""
    finite_cols = {
        name: to_double(F.col(name))
        for name, dtype in df.dtypes
        if dtype in _FLOAT_TYPES
    }
    return df.withColumns(finite_cols).select(
        *keys, to_json_record("*").alias("record")
    )
