"""Bucketed, sorted tables that let downstream jobs avoid a shuffle.

Spark reads bucketing metadata only from its catalog, which may not persist across sessions. The
layout is therefore saved in a sidecar file and registered again on read. Other readers see the
directory as a plain Parquet table.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sitedelta.sources import files

_LAYOUT_FILE = "_layout.json"
_OUTPUT_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop it on exit. An external table's files are kept."""
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    rows: DataFrame,
    path: str,
    buckets: int,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> None:
    """Write rows to a new path, one file per hash bucket, sorted by ``keys`` and ``order``."""
    spark = rows.sparkSession
    sort_cols = [*keys, *order]
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    with _temp_external_table(spark) as table_name:
        writer = (
            rows.repartition(buckets, *keys)
            .write.bucketBy(buckets, *keys)
            .sortBy(*sort_cols)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    layout = {
        "columns": rows.dtypes,
        "buckets": buckets,
        "keys": list(keys),
        "sorting": sort_cols,
    }
    files.create_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))


def read_bucketed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table so that joins, windows and aggregations on its keys avoid a shuffle.

    Enables bucketed scan output ordering unless the session already configures it. This also
    avoids the sort and does not affect results.
    """
    if not files.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        raise FileNotFoundError(f"No bucketed table at {path}")
    layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    if spark.conf.get(_OUTPUT_ORDERING_CONF, None) is None:
        spark.conf.set(_OUTPUT_ORDERING_CONF, True)
    columns = ", ".join(f"`{name}` {dtype}" for name, dtype in layout["columns"])
    keys, sort_cols = (
        ", ".join(f"`{c}`" for c in layout[field]) for field in ("keys", "sorting")
    )
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet CLUSTERED BY ({keys}) "
            f"SORTED BY ({sort_cols}) INTO {layout['buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
