"""Materialize intermediate results to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.sources import files
from sitedelta.sources.tables import write_table

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024

# Applications may set a local fallback folder for local sessions with no checkpoint directory.
default_local_folder: str | None = None

_batch_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_folder", default=None
)


def _default_scratch_root(spark: SparkSession) -> str:
    if folder := _batch_scratch_folder.get():
        return folder
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return default_local_folder or spark.conf.get("spark.sql.warehouse.dir")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return files.TempFolder(spark, _default_scratch_root(spark), purpose).location


def batch_scratch(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a scratch folder scoped to a ``with`` block, so streams do not accumulate files."""
    return files.TempFolder(spark, _default_scratch_root(spark), "batch")


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, remove all scratch data that this thread materialized within the block."""
    with batch_scratch(spark) as folder:
        token = _batch_scratch_folder.set(folder)
        try:
            yield
        finally:
            _batch_scratch_folder.reset(token)


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    The result is written as Parquet, so downstream steps benefit from column pruning and
    accurate size statistics.
    """
    return write_table(df, f"{scratch_folder(df.sparkSession, 'step')}/rows", split_by)


class IterationCheckpointer:
    """Checkpoints loop state, deleting each checkpoint once the next is successfully written."""

    def __init__(self) -> None:
        self._held: files.TempFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but invalidates the DataFrame returned by the previous call."""
        folder = files.TempFolder(
            df.sparkSession, _default_scratch_root(df.sparkSession), "step"
        )
        materialized_df = write_table(df, f"{folder.location}/rows")
        if self._held:
            self._held.remove()
        self._held = folder
        return materialized_df


def materialize_and_check_size(
    df: DataFrame, folder: str | None = None
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    path = f"{folder or scratch_folder(df.sparkSession, 'lookup')}/{uuid.uuid4().hex}"
    materialized_df = write_table(df, path)
    return (
        materialized_df,
        files.size_in_bytes(df.sparkSession, path) <= BROADCAST_LIMIT_BYTES,
    )


def broadcast_if_small(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the size limit."""
    materialized_df, is_small = materialize_and_check_size(df, folder)
    return F.broadcast(materialized_df) if is_small else materialized_df
