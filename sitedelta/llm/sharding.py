"""Split documents into shards of nearly equal byte size using histogram sort.

Each document gets a sort key. Each pass builds an exact global histogram of bytes per key range,
then subdivides the bins where a splitter is still outside the tolerance. These passes read only
keys and sizes; the documents themselves are shuffled once, at the end.

A large group of duplicate texts leaves no room for a splitter inside it. Such groups are assigned
to shards first, and the splitters distribute the remaining bytes to balance the load.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.operators.skew import shares
from sitedelta.sources.scratch import materialize

_KEY_BITS = 63
_ID_BITS = 23
_BITS_PER_PASS = 8
_RANGES_PER_TASK = 4


class KeyRange(NamedTuple):
    """A histogram bin: the minimum key, maximum key and total bytes of its documents."""

    low: int
    high: int
    size: int


@dataclass(frozen=True)
class Splitters:
    """Key ranges, each described by its start key, its shard and the slot of its first document.

    A shard can have several ranges, so parallelism is independent of the number of shards.
    """

    keys: list[int]
    shards: list[int]
    slots: list[int]
    passes: int


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus eight bytes for the id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def sort_key(seed: int = 0) -> Column:
    """Combine text and id hashes into a pseudorandom key that keeps duplicate texts adjacent."""
    text_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "text"), 64 - _KEY_BITS + _ID_BITS
    )
    return F.shiftleft(text_hash, _ID_BITS) + F.pmod(
        F.xxhash64("doc_id"), 1 << _ID_BITS
    )


def _compute_range_stats(keyed_df: DataFrame, shift: int) -> list[KeyRange]:
    histogram = keyed_df.groupBy(F.shiftright("key", shift)).agg(
        F.min("key"), F.max("key"), F.sum("size")
    )
    return [KeyRange(*row[1:]) for row in histogram.collect()]


def _is_splittable(key_range: KeyRange, max_unsplit_bytes: float) -> bool:
    is_single_text = key_range.low >> _ID_BITS == key_range.high >> _ID_BITS
    return key_range.low < key_range.high and not (
        is_single_text and key_range.size <= max_unsplit_bytes
    )


def _refine_boundaries(
    keyed_df: DataFrame,
    targets: list[float],
    max_error: float,
    max_unsplit_bytes: float = 0,
) -> tuple[list[int], int]:
    """Return boundary keys near the cumulative byte targets, and the number of passes taken.

    The data collected to the driver scales with the number of targets, not of documents.
    """
    shift = _KEY_BITS - (16 * len(targets)).bit_length()
    bins, passes = sorted(_compute_range_stats(keyed_df, shift)), 1
    while bins:
        byte_offsets = [0, *accumulate(key_range.size for key_range in bins)]
        boundaries, bins_to_split = [], set()
        for target in targets:
            idx = min(bisect_right(byte_offsets, target), len(bins)) - 1
            split_idx = (
                idx
                if target - byte_offsets[idx] <= byte_offsets[idx + 1] - target
                else idx + 1
            )
            boundaries += [
                key_range.low for key_range in bins[split_idx : split_idx + 1]
            ]
            if abs(byte_offsets[split_idx] - target) > max_error and _is_splittable(
                bins[idx], max_unsplit_bytes
            ):
                bins_to_split.add(bins[idx])
        if not bins_to_split:
            return boundaries, passes
        to_refine_df = keyed_df.filter(
            F.shiftright("key", shift).isin([b.low >> shift for b in bins_to_split])
        )
        shift, passes = (
            max(shift - _BITS_PER_PASS, _ID_BITS if shift > _ID_BITS else 0),
            passes + 1,
        )
        bins = sorted(
            [*set(bins) - bins_to_split, *_compute_range_stats(to_refine_df, shift)]
        )
    return [], passes


def _assign_groups_to_shards(
    group_sizes: list[tuple[int, int]], n_shards: int
) -> tuple[dict[int, int], list[int]]:
    """Assign groups, largest first, to the least-loaded shard. Return the assignments and loads."""
    assignments = {}
    loads = [(0, shard) for shard in range(n_shards)]
    for text_hash, size in sorted(group_sizes, key=lambda group: (-group[1], group[0])):
        load, assignments[text_hash] = loads[0]
        heapq.heapreplace(loads, (load + size, assignments[text_hash]))
    return assignments, [load for load, _ in sorted(loads, key=lambda entry: entry[1])]


def _compute_shard_deficits(loads: list[int], total_bytes: int) -> list[float]:
    """Return the bytes each shard needs to reach a common target load, or 0 if already above it."""
    remaining_bytes = total_bytes - sum(loads)
    prefix_sums = accumulate(sorted(loads))
    target_load = min(
        (remaining_bytes + assigned) / count
        for count, assigned in enumerate(prefix_sums, start=1)
    )
    return [max(target_load - load, 0) for load in loads]


def find_splitters(keyed_df: DataFrame, n_shards: int, tolerance: float) -> Splitters:
    """Refine a histogram of ``size`` by ``key`` until the splitters are within ``tolerance``.

    Shard boundaries depend only on the data. Shards are then subdivided into ranges to match the
    session's parallelism, which does not change any document's assignment.
    """
    total_bytes, max_doc_bytes = keyed_df.agg(F.sum("size"), F.max("size")).first()
    if total_bytes is None:
        return Splitters([0], [0], [0], 0)
    mean_load = total_bytes / n_shards
    text_hash = F.shiftright("key", _ID_BITS)
    max_deviation = max(2 * tolerance * mean_load, max_doc_bytes)
    groups = keyed_df.groupBy(text_hash).agg(F.sum("size").alias("size"))
    large_groups = groups.filter(
        (F.col("size") > max_deviation) & (F.col("size") <= mean_load)
    ).collect()
    assignments, loads = _assign_groups_to_shards(large_groups, n_shards)
    targets = list(accumulate(_compute_shard_deficits(loads, total_bytes)))[:-1]
    boundaries, passes = _refine_boundaries(
        keyed_df.filter(~text_hash.isin(list(assignments))),
        targets,
        tolerance * mean_load,
        max_deviation,
    )

    n_ranges = _RANGES_PER_TASK * shares(keyed_df.sparkSession)
    range_targets = [
        total_bytes * range_id / n_ranges for range_id in range(1, n_ranges)
    ]
    group_boundaries = {
        group + offset << _ID_BITS for group in assignments for offset in (0, 1)
    } - {1 << _KEY_BITS}
    keys = sorted(
        {
            0,
            *boundaries,
            *group_boundaries,
            *_refine_boundaries(keyed_df, range_targets, total_bytes / n_ranges / 2)[0],
        }
    )
    shard_ids = [
        assignments.get(key >> _ID_BITS, bisect_right(boundaries, key)) for key in keys
    ]
    rows_per_range = dict(
        keyed_df.groupBy(_find_range_index(F.col("key"), keys)).count().collect()
    )
    slots, rows_per_shard = [], Counter()
    for range_id, shard in enumerate(shard_ids):
        slots.append(rows_per_shard[shard])
        rows_per_shard[shard] += rows_per_range.get(range_id, 0)
    return Splitters(keys, shard_ids, slots, passes)


def _array_literal(values: list[int]) -> Column:
    """Build an array that is sent to Spark as one string and constant-folded during planning."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _find_range_index(key: Column, start_keys: list[int]) -> Column:
    """Binary search the sorted ``start_keys`` for the index of the last one that is <= ``key``."""

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(_array_literal(start_keys), idx + step) <= key, idx + step
        ).otherwise(idx)

    steps = [1 << bit for bit in reversed(range(len(start_keys).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Append ``size``, ``shard`` and ``slot`` (zero-based position in the shard) to each document.

    Duplicate texts share a shard unless their total exceeds the mean shard size, in which case they
    are split by id. A shard deviates from the mean by at most twice the tolerance or the size of
    the largest document, whichever is greater, unless large duplicate groups make up so much of the
    corpus that they alone overfill a shard. There are at most ``n_shards / (2 * tolerance)`` such
    groups. The result does not depend on the Spark session's configuration.

    Null and empty texts count as eight bytes. Rows with the same id and text get consecutive slots
    in one shard. With fewer documents than shards, some shards are empty. Input columns with the
    same name as an appended column are replaced.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance must be positive"
        )
    keyed_df = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("row"),
        sort_key(seed).alias("key"),
        document_size().alias("size"),
    )
    splitters = find_splitters(materialize(keyed_df.drop("row")), n_shards, tolerance)
    offset_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "row.doc_id"))
        - 1
    )
    return keyed_df.withColumn(
        "range", _find_range_index(F.col("key"), splitters.keys)
    ).select(
        "row.*",
        "size",
        F.get(_array_literal(splitters.shards), "range").cast("int").alias("shard"),
        (F.get(_array_literal(splitters.slots), "range") + offset_in_range).alias(
            "slot"
        ),
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.002
) -> None:
    """Write the documents to a new Parquet table partitioned by shard."""
    sharded_df = shard_documents(docs, n_shards, tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
