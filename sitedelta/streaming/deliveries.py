"""An ingestion stream that conforms exported files to the fixed schema downstream streams need.

A type mismatch or corrupt file would fail those streams at the same batch on every restart. This
stream consumes only the file paths, inspects the footers, and reads each file with its own schema.
"""

import logging
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sitedelta.sources import files
from sitedelta.sources.conform import conform_to_schema
from sitedelta.sources.schemas import scan_by_schema
from sitedelta.sources.tables import write_table
from sitedelta.streaming.arrivals import start

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def delivered(output: str, table: str = "rows") -> str:
    """Return a glob for streaming or batch reads of an output table across committed batches."""
    return f"{output}/batches/*/{table}"


def conform_deliveries(
    spark: SparkSession,
    folder: str,
    schema: str,
    output: str,
    required: Sequence[str] = (),
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Conform Parquet files arriving in ``folder`` to ``schema``, regardless of source schema.

    Each batch commits three tables exactly once, in a single rename. ``rows`` contains all rows
    that have their ``required`` columns, with nulls for values that cannot be cast losslessly.
    ``misfits`` quarantines the original form of every row that lost a value or was rejected.
    ``damaged`` lists files with corrupt footers. Each file is processed only once, so it must
    appear atomically, and a repaired file needs a new name.
    """
    target_schema = StructType.fromDDL(schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{output}/batches/{batch_id:010d}"
        if files.exists(spark, batch_path):
            return
        scans, corrupt_uris = scan_by_schema(
            spark, folder, [uri for (uri,) in batch_df.collect()]
        )
        with files.TempFolder(spark, output, "_staging") as staging_folder:
            scans = scans or [
                write_table(
                    spark.createDataFrame([], target_schema), f"{staging_folder}/empty"
                )
            ]
            conformed_df = reduce(
                DataFrame.union,
                (conform_to_schema(df, target_schema, required) for df in scans),
            )
            corrupt_files_df = spark.createDataFrame(
                pa.table({"file": pa.array(corrupt_uris, pa.string())})
            )
            write_table(corrupt_files_df, f"{staging_folder}/batch/damaged")
            write_table(
                conformed_df.filter("kept").select("row.*"),
                f"{staging_folder}/batch/rows",
            )
            invalid_df = conformed_df.filter(F.col("misfits") != "").drop("row")
            invalid_count = write_table(
                invalid_df, f"{staging_folder}/batch/misfits"
            ).count()
            files.rename(spark, f"{staging_folder}/batch", batch_path)
        if invalid_count or corrupt_uris:
            log.warning(
                "%s has %d misfits and %d damaged files",
                batch_path,
                invalid_count,
                len(corrupt_uris),
            )

    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH
    )
    file_stream = reader.load(
        folder, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    )
    return start(
        file_stream.select("_metadata.file_path"), output, process_batch, every
    )
