"""Incremental line deduplication with Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitedelta.llm.line_dedup import MIN_KEY_LENGTH, LineRuns, deduplicate_batch
from sitedelta.sources import files
from sitedelta.sources.scratch import passing_steps
from sitedelta.streaming.arrivals import start


def deduplicate_stream(
    docs: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    buckets: int | None = None,
    min_length: int = MIN_KEY_LENGTH,
) -> StreamingQuery:
    """Deduplicate the lines of a document stream against all previously seen lines.

    Edge cases are handled as in ``deduplicate_lines``, and a line is kept in the first micro-batch
    that contains it. Each batch is added to the run store and then published by one atomic rename,
    so a failure neither loses nor duplicates documents. Scratch tables are freed after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        target_path = f"{output_dir}/batches/{batch_id:010d}"
        if files.exists(spark, target_path):
            return
        with passing_steps(spark), files.TempFolder(
            spark, output_dir, "_staging"
        ) as staging_dir:
            runs = LineRuns(spark, f"{output_dir}/runs", buckets)
            deduped = deduplicate_batch(batch_df, runs, str(batch_id), min_length)
            deduped.write.parquet(f"{staging_dir}/batch")
            files.rename(spark, f"{staging_dir}/batch", target_path)

    return start(docs, output_dir, process_batch, trigger_interval)


def read_deduplicated_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the documents from all committed batches."""
    return spark.read.parquet(f"{output_dir}/batches/*")
