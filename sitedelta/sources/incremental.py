"""A Parquet table with atomic batch commits that update individual partitions (slices).

Overwriting partitions in place would leave the table corrupt and its contents unknown if the job
failed midway. Instead, each batch writes to a new directory and then adds a small manifest that
lists the active directories of every partition and records the job's progress. Readers use the
latest manifest and never see a partial batch. Concurrent writers are not supported.

A partition is usually one day and one hash bucket of a key, so a batch leaves most files untouched.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitedelta.functions.clock import to_calendar_date
from sitedelta.sources import files

KEY_BUCKETS = 2
_FOLDERS_PER_MERGE = 4


def daily(timestamp: Column) -> Column:
    """Return the daily partition name for a timestamp or date. Names sort chronologically."""
    return F.coalesce(to_calendar_date(timestamp).cast("string"), F.lit("undated"))


def collect_partitions(df: DataFrame, slicing: Column) -> set[str]:
    """Collect the distinct partition names. The result is bounded by the day and bucket counts."""
    return {name for (name,) in df.select(slicing).distinct().collect()}


class IncrementalTable:
    """A snapshot of the table at ``path`` as of its last commit. The table need not exist yet.

    ``key_buckets`` applies only to new tables; an existing table keeps its original bucket count.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_buckets: int = KEY_BUCKETS
    ) -> None:
        self.spark = spark
        self.path = path
        self._manifest = {
            "number": 0,
            "progress": None,
            "last_folder": None,
            "slices": {},
        }
        names = [
            n
            for n in files.list_names(spark, f"{path}/_manifests")
            if n.endswith(".json")
        ]
        if names:
            self._manifest = json.loads(
                files.read_text(spark, f"{path}/_manifests/{names[-1]}")
            )
        self.key_buckets = self._manifest.get("key_buckets", key_buckets)

    def bucket(self, *keys: str) -> Column:
        """Return the hash bucket for the key columns."""
        return F.pmod(F.xxhash64(*keys), self.key_buckets).cast("string")

    def by_day_and_key(self, timestamp: Column, *keys: str) -> Column:
        """Return partition names of the form ``<day>_<bucket>``."""
        return F.concat_ws("_", daily(timestamp), self.bucket(*keys))

    @property
    def exists(self) -> bool:
        """Whether any batch has been committed."""
        return self._manifest["number"] > 0

    @property
    def progress(self) -> Any:
        """The progress marker recorded with the last commit, or ``None``."""
        return self._manifest["progress"]

    @property
    def slices(self) -> set[str]:
        """The names of the partitions that contain data."""
        return set(self._manifest["slices"])

    @property
    def last_slices(self) -> set[str]:
        """The partitions written by the last batch."""
        last_folder = self._manifest["last_folder"]
        return {
            name
            for name, folders in self._manifest["slices"].items()
            if last_folder in folders
        }

    @property
    def last_days(self) -> set[str]:
        """The dates of the partitions written by the last batch."""
        return {name.partition("_")[0] for name in self.last_slices}

    def slices_in_buckets_of(self, df: DataFrame, *keys: str) -> set[str]:
        """Return the partitions, across all days, that may contain the keys in ``df``."""
        buckets = collect_partitions(df, self.bucket(*keys))
        return {name for name in self.slices if name.rpartition("_")[2] in buckets}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        return self._scan(
            (folder, name)
            for name in (self.slices if partitions is None else partitions)
            for folder in self._manifest["slices"].get(name, {})
        )

    def read_last(self) -> DataFrame:
        """Read the rows written by the last batch."""
        return self._scan(
            (self._manifest["last_folder"], name) for name in self.last_slices
        )

    def together_with(self, df: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Union ``df`` with any existing rows in the given partitions, projected to its columns."""
        if not self.exists:
            return df
        return df.unionByName(self.read(partitions).select(*df.columns))

    def commit(
        self,
        df: DataFrame,
        progress: Any = None,
        slicing: Column | None = None,
        replace: Iterable[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Atomically clear the ``replace`` partitions, append ``df`` and record ``progress``.

        Files are sorted by ``sort_by`` to enable data skipping for range filters. When a partition
        has four directories at the same compaction level, they are compacted into one. Directories
        per partition and write amplification therefore grow logarithmically with the batch count.
        """
        batch_number = self._manifest["number"] + 1
        folder = f"batch-{batch_number:010d}-{uuid.uuid4().hex[:8]}"
        self._write(df, folder, slicing, sort_by)

        partitions = {
            name: dict(self._manifest["slices"][name])
            for name in self.slices - set(replace)
        }
        compacted_folder = f"{folder}-merged"
        to_compact = []
        for name, levels in partitions.items():
            level, folder_count = Counter(levels.values()).most_common(1)[0]
            if folder_count >= _FOLDERS_PER_MERGE:
                to_compact += [
                    (old_folder, name)
                    for old_folder in levels
                    if levels[old_folder] == level
                ]
                partitions[name] = {
                    old_folder: n for old_folder, n in levels.items() if n != level
                }
                partitions[name][compacted_folder] = level + 1
        if to_compact:
            self._write(self._scan(to_compact), compacted_folder, slicing, sort_by)

        for name in self._slices_in(folder):
            partitions.setdefault(name, {})[folder] = 0
        manifest = {
            "number": batch_number,
            "progress": progress,
            "last_folder": folder,
            "key_buckets": self.key_buckets,
            "slices": partitions,
            "schema": df.schema.jsonValue(),
        }
        manifest_path = f"{self.path}/_manifests/{batch_number:010d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(manifest))
        self._manifest = manifest

    def obsolete_folders(self) -> list[str]:
        """List replaced and orphaned directories for a retention job to delete after reads end."""
        next_batch = f"batch-{self._manifest['number'] + 1:010d}"
        return [
            self._location(folder, name)
            for folder in files.list_names(self.spark, self.path)
            if folder.startswith("batch-") and folder < next_batch
            for name in self._slices_in(folder)
            if folder not in self._manifest["slices"].get(name, {})
        ]

    def _write(
        self, df: DataFrame, folder: str, slicing: Column | None, sort_by: Sequence[str]
    ) -> None:
        if slicing is None:
            df.write.parquet(self._location(folder, "all"))
        else:
            partitioned_df = df.withColumn("slice", slicing).hint("rebalance", "slice")
            sorted_df = partitioned_df.sortWithinPartitions("slice", *sort_by)
            sorted_df.write.parquet(f"{self.path}/{folder}", partitionBy="slice")

    def _location(self, folder: str, partition: str) -> str:
        return f"{self.path}/{folder}/slice={partition}"

    def _slices_in(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [
            name.removeprefix("slice=") for name in names if name.startswith("slice=")
        ]

    def _scan(self, parts: Iterable[tuple[str, str]]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No batch has finished at {self.path}")
        schema = StructType.fromJson(self._manifest["schema"])
        if locations := sorted(self._location(*part) for part in parts):
            return self.spark.read.schema(schema).parquet(
                *locations, recursiveFileLookup=True
            )
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(*null_cols)
