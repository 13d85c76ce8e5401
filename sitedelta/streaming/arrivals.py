"""Helpers for reading file streams and writing them to incremental tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitedelta.sources.incremental import KEY_BUCKETS, IncrementalTable


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def result_table(
    spark: SparkSession, output: str, key_buckets: int = KEY_BUCKETS
) -> IncrementalTable:
    """Return the result table of the streaming job that writes to ``output``."""
    return IncrementalTable(spark, f"{output}/result", key_buckets)


def is_pending(table: IncrementalTable, batch_id: int) -> bool:
    """Return whether the batch is uncommitted, since Spark can replay the last one on restart."""
    return not table.exists or table.progress < batch_id


def start(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
