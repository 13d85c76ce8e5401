"""Cross-document line deduplication using only built-in Spark functions.

The hash of every line seen so far is stored in one of a few sorted runs. Each batch of documents
is reduced to its distinct hashes, which are merge-anti-joined with each run; the remaining hashes
are written as a new run. When a level is full, its runs are compacted into one run on the next
level, as in an LSM tree. Both the number of runs joined per batch and the number of rewrites per
hash therefore grow logarithmically with the number of batches.

All runs use the same hash bucketing, so they need no shuffle or sort when joined.
"""

import json
import uuid
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.llm.lookups import checksum, pack_rows, row_key, hash128
from sitedelta.operators.skew import join_lookup, shares
from sitedelta.sources import files
from sitedelta.sources.buckets import read_bucketed_table, write_buckets
from sitedelta.sources.scratch import materialize, scratch_folder

MIN_KEY_LENGTH = 10
BATCHES = 8
RUNS_PER_LEVEL = 3

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["a", "b"]


def _ascii_lower(text: Column) -> Column:
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def hash_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``key``, ``line_no`` and both hash halves for lines of at least ``min_length``."""
    return (
        docs.select(row_key().alias("key"), F.split("text", "\n").alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(_ASCII_WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .select(
            "key",
            "line_no",
            *(hash128("line")[name].alias(name) for name in _HASH_COLUMNS),
        )
    )


def _merge_anti_join(hashes: DataFrame, run: DataFrame) -> DataFrame:
    # Spark would push a plain anti join below the aggregate and shuffle every copy of a line.
    joined = hashes.join(run.drop("owner").hint("merge"), _HASH_COLUMNS, "left")
    return joined.filter(F.isnull("batch")).drop("batch")


class LineRuns:
    """A persistent index at ``path`` mapping each line hash to the document that keeps the line.

    Each batch writes its run to a new directory and then commits a small manifest, so a failure at
    any point leaves the previous state intact. Concurrent writers are not supported. ``buckets``
    applies only to a new index and defaults to the number of shuffle partitions; choose it for the
    expected final size of the corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        runs_per_level: int = RUNS_PER_LEVEL,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs")
        self.spark = spark
        self.path = path
        self.runs_per_level = runs_per_level
        self._state = {
            "buckets": buckets or shares(spark),
            "batches": [],
            "levels": [[]],
        }
        names = [
            n
            for n in files.list_names(spark, f"{path}/_manifests")
            if n.endswith(".json")
        ]
        if names:
            self._state = json.loads(
                files.read_text(spark, f"{path}/_manifests/{names[-1]}")
            )

    @property
    def levels(self) -> list[list[str]]:
        """The run directories on each level, from the smallest runs to the largest."""
        return [list(level) for level in self._state["levels"]]

    def owners(self, batch: str | None = None) -> DataFrame:
        """Return each hash with its ``owner``, optionally only those first seen in ``batch``."""
        runs = self._stacked(reduce(add, self.levels))
        if batch is not None:
            runs = runs.filter(F.col("batch") == self._state["batches"].index(batch))
        return runs.drop("batch")

    def add(self, lines: DataFrame, batch: str, content: str | None = None) -> None:
        """Add the line hashes of a named batch to the index.

        Re-adding a batch name is a no-op, or raises ``ValueError`` if its ``content`` differs.
        """
        contents = {batch: content} | self._state.get("contents", {})
        if contents[batch] != content:
            raise ValueError(
                f"Batch {batch!r} was added at {self.path} with other documents"
            )
        if batch in self._state["batches"]:
            return
        levels = self._compacted()
        batch_index = len(self._state["batches"])
        distinct_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
            F.min("key.doc_id").alias("owner")
        )
        unseen = distinct_hashes.repartition(self._state["buckets"], *_HASH_COLUMNS)
        for run in reversed(reduce(add, levels)):
            unseen = _merge_anti_join(
                unseen, read_bucketed_table(self.spark, f"{self.path}/{run}")
            )
        levels[0].append(self._write(unseen.withColumn("batch", F.lit(batch_index))))
        batches = [*self._state["batches"], batch]
        state = self._state | {
            "batches": batches,
            "contents": contents,
            "levels": levels,
        }
        manifest_path = f"{self.path}/_manifests/{batch_index:010d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(state))
        self._state = state

    def obsolete_runs(self) -> list[str]:
        """List compacted and orphaned runs for a retention job to delete while no batch runs."""
        names = set(files.list_names(self.spark, self.path)) - set(
            reduce(add, self.levels)
        )
        return [
            f"{self.path}/{name}" for name in sorted(names) if name.startswith("run-")
        ]

    def _compacted(self) -> list[list[str]]:
        levels, promoted = [], []
        for level in self.levels:
            level += promoted
            is_full = len(level) >= self.runs_per_level
            promoted = [self._write(self._stacked(level))] if is_full else []
            levels.append([] if is_full else level)
        return [*levels, promoted] if promoted else levels

    def _stacked(self, runs: list[str]) -> DataFrame:
        if not runs:
            raise FileNotFoundError(f"No batch has been added at {self.path}")
        paths = [f"{self.path}/{run}" for run in runs]
        return self.spark.read.schema(
            read_bucketed_table(self.spark, paths[0]).schema
        ).parquet(*paths)

    def _write(self, hashes: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        write_buckets(
            hashes, f"{self.path}/{name}", self._state["buckets"], _HASH_COLUMNS
        )
        return name


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    """Remove from each document the lines it does not own.

    The join key combines the hash and the document id, so very common lines do not cause skew.
    """
    keyed = lines.withColumn("owner", F.struct(F.col("key.doc_id").alias("owner")))
    duplicates = keyed.join(
        owners.withColumn("owner", F.struct("owner")), [*_HASH_COLUMNS, "owner"], "anti"
    )
    lines_to_drop = duplicates.groupBy("key").agg(
        F.collect_set("line_no").alias("dropped")
    )
    text = F.col("row.text")
    all_lines = F.col("lines")
    dropped = F.col("dropped")
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), dropped)
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda i: F.get(all_lines, i)), "\n"
    )
    row = F.col("row").withField(
        "text", F.when(dropped.isNull(), text).otherwise(deduped_text)
    )
    return (
        join_lookup(
            pack_rows(docs.drop("n_lines", "n_dropped")), lines_to_drop, ["key"], "left"
        )
        .withColumn("lines", F.split(F.coalesce(text, F.lit("")), "\n"))
        .select(
            row.alias("row"),
            F.size(all_lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        )
        .select("row.*", "n_lines", "n_dropped")
    )


def deduplicate_batch(
    docs: DataFrame, runs: LineRuns, batch: str, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate an incremental batch as in ``deduplicate_lines`` and add it to ``runs``.

    A line is kept in the first batch that contains it, regardless of the ids in later batches.
    Retrying the same batch under the same name returns the same rows. Reusing a name for different
    documents raises an error, since they would lose all their new lines.
    """
    lines = materialize(hash_lines(docs, min_length))
    runs.add(lines, batch, checksum(lines))
    return _drop_duplicate_lines(docs, lines, runs.owners(batch))


def deduplicate_lines(
    docs: DataFrame, min_length: int = MIN_KEY_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Drop lines that occur in a document with a smaller id, adding ``n_lines`` and ``n_dropped``.

    Lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing A to Z.
    Normalised lines under ``min_length`` code points are always kept, as are repeats within the
    document that owns a line. The integer ids are split into ``batches`` ascending ranges, which
    does not affect the result. Lines are hashed once and texts are shuffled at most once; each text
    is held fully in memory and processed in linear time.

    A null or empty text counts as one empty line and is unchanged. Rows that share an id are
    treated as one document. So are rows with a null id, which are ordered last. All other columns
    are preserved, but existing ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch")
    quantiles = [i / batches for i in range(1, batches + 1)]
    (bounds,) = docs.agg(F.percentile_approx("doc_id", quantiles)).first()
    bounds, doc_id = sorted(set((bounds or [])[:-1])), F.col("key.doc_id")
    batch_index = sum(
        ((doc_id.isNull() | (doc_id > end)).cast("int") for end in bounds), F.lit(0)
    )
    lines = materialize(
        hash_lines(docs, min_length).withColumn("batch", batch_index), split_by="batch"
    )
    runs = LineRuns(docs.sparkSession, scratch_folder(docs.sparkSession, "line-runs"))
    for batch in range(len(bounds) + 1):
        runs.add(lines.filter(F.col("batch") == batch), str(batch))
    return _drop_duplicate_lines(docs, lines, runs.owners())
