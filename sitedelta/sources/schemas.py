"""Schema evolution for Parquet files written by different versions of an exporter.

By default, Spark infers the schema from a single file, so it misses columns that exist only in
other files and fails mid-job on a type mismatch. This module inspects every footer, scans files
with the same schema together, and losslessly widens the results to common types.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sitedelta.sources import files

# Pickle the footer reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INTEGER_DIGITS = {"boolean": 1, "tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
_DOUBLE_COMPATIBLE_TYPES = {"boolean", "tinyint", "smallint", "int", "float", "double"}
_STRING_COMPATIBLE_TYPES = {
    *_INTEGER_DIGITS,
    "float",
    "double",
    "date",
    "timestamp_ntz",
    "binary",
    "string",
}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")
_FOOTER_THREADS = 32


def common_type(types: set[str]) -> str | None:
    """Return the narrowest type that all ``types`` can be cast to losslessly, or ``None``.

    Falls back to string when no numeric type is wide enough, such as for bigint and double.
    Differing nested types have no common type, nor do timestamps with and without a time zone.
    """
    if len(types) == 1:
        return min(types)
    if types <= _INTEGER_DIGITS.keys():
        return max(types, key=_INTEGER_DIGITS.get)
    if types <= _DOUBLE_COMPATIBLE_TYPES:
        return "double"
    if types == {"date", "timestamp_ntz"}:
        return "timestamp_ntz"
    decimal_specs = {dtype: (digits, 0) for dtype, digits in _INTEGER_DIGITS.items()}
    decimal_specs |= {
        m[0]: (int(m[1]), int(m[2])) for m in map(_DECIMAL.fullmatch, types) if m
    }
    if types <= decimal_specs.keys():
        scale = max(decimal_specs[dtype][1] for dtype in types)
        precision = scale + max(
            decimal_specs[dtype][0] - decimal_specs[dtype][1] for dtype in types
        )
        if precision <= 38:
            return f"decimal({precision},{scale})"
    return (
        "string" if types <= _STRING_COMPATIBLE_TYPES | decimal_specs.keys() else None
    )


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_schema_signature(uri: str) -> str | None:
        try:
            file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            columns = pq.read_metadata(path, filesystem=file_system).schema
        except (OSError, pa.ArrowException):
            return None
        return repr([(c.path, c.physical_type, str(c.logical_type)) for c in columns])

    for batch in batches:
        signatures = pa.array(
            map(read_schema_signature, batch["uri"].to_pylist()), pa.string()
        )
        yield batch.append_column("layout", signatures)


def scan_by_schema(
    spark: SparkSession, path: str, uris: Sequence[str]
) -> tuple[list[DataFrame], list[str]]:
    """Return one DataFrame per distinct schema in ``uris``, and the files with corrupt footers.

    Footers are read on the executors. Only files that cannot be opened there from Python fall
    back to per-file schema inference in Spark.
    """

    def to_escaped_path(uri: str) -> str:
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))

    def resolve_schema_signature(row: tuple[str, str | None]) -> str | None:
        try:
            return row[1] or spark.read.parquet(to_escaped_path(row[0])).schema.json()
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_READ_FILE_FOOTER" not in str(error):
                raise
            return None

    if not uris:
        return [], []
    num_partitions = min(len(uris), 4 * spark.sparkContext.defaultParallelism)
    uris_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(num_partitions)
    footers = sorted(
        uris_df.mapInArrow(_footers, "uri string, layout string").collect()
    )
    uris_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        for (uri, _), signature in zip(
            footers, pool.map(resolve_schema_signature, footers)
        ):
            uris_by_schema[signature].append(uri)
    corrupt_uris = uris_by_schema.pop(None, [])
    options = {"basePath": path} if files.exists(spark, path) else {}
    return [
        _scan(spark, [*map(to_escaped_path, group)], **options)
        for group in uris_by_schema.values()
    ], corrupt_uris


def _scan(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    df = spark.read.options(**options).parquet(*paths)
    if dict(df.dtypes).get("version", "string") != "string":
        # Partition values such as version=1.10 are strings, but Spark has inferred a numeric type.
        version_field = StructField("version", StringType())
        fields = [
            version_field if field.name == version_field.name else field
            for field in df.schema
        ]
        df = spark.read.options(**options).schema(StructType(fields)).parquet(*paths)
    return df


def union_lossless(dfs: Sequence[DataFrame], source: str) -> DataFrame:
    """Union by name, casting each column to its ``common_type``. Missing columns become null."""
    types_by_column = defaultdict(set)
    for name, dtype in (column for df in dfs for column in df.dtypes):
        types_by_column[name].add(dtype)
    target_types = {
        name: common_type(dtypes) for name, dtypes in types_by_column.items()
    }
    if conflicts := [
        f"{n} ({' and '.join(sorted(types_by_column[n]))})"
        for n in target_types
        if not target_types[n]
    ]:
        raise ValueError(
            f"{source} holds columns in types that do not mix: {', '.join(conflicts)}"
        )

    def align_schema(df: DataFrame) -> DataFrame:
        exprs = {
            n: F.col(f"`{n}`") if n in df.columns else F.lit(None) for n in target_types
        }
        return df.select(
            *(expr.cast(target_types[n]).alias(n) for n, expr in exprs.items())
        )

    return reduce(DataFrame.union, map(align_schema, dfs))


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files at ``path`` as one DataFrame, in a single scan if types match."""
    try:
        return _scan(spark, [path], mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    uris = spark.read.schema("unread int").parquet(path).inputFiles()
    scans, corrupt_uris = scan_by_schema(spark, path, uris)
    if corrupt_uris:
        raise ValueError(
            f"{path} holds {len(corrupt_uris)} damaged files, such as {corrupt_uris[0]}"
        )
    return union_lossless(scans, path)
