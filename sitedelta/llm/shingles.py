"""Word n-gram (shingle) sets, and an exact prefilter for documents with no near-duplicates."""

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitedelta.llm import arrays
from sitedelta.llm.batches import map_batches, iter_text_chunks
from sitedelta.llm.words import split_on_whitespace, utf8_bytes
from sitedelta.operators.skew import shares

SHINGLE_BITS = 56
_ROWS_PER_SORT = 1 << 64 - SHINGLE_BITS
_BUCKET_ENTRIES = 1 << 20
_CHUNK_BYTES = 4 << 20
_MOST_ROUTES = 4096


def _shingle_hashes(texts: pa.Array, width: int, n_hashes: int) -> list[np.ndarray]:
    """Return per-text offsets and independent 64-bit hashes of each ``width``-word shingle.

    ASCII letters are lowercased. A non-empty text with fewer words becomes a single shingle.
    """
    data, bounds = utf8_bytes(pc.ascii_lower(texts))
    words = split_on_whitespace(data, bounds)
    n_words = words.counts()
    text_starts = words.offsets[:-1]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    offsets = arrays.lengths_to_offsets(counts)
    shingle_starts = arrays.concat_ranges(text_starts, counts)
    is_short = (n_words > 0) & (n_words < width)
    extra_hashes = (
        arrays.hash_slices(data, words.starts, words.ends, seed)
        for seed in range(1, n_hashes)
    )
    result = [offsets]
    for word_hashes in (words.hashes, *extra_hashes):
        padded = np.concatenate((word_hashes, np.zeros(width, np.uint64)))
        result.append(arrays.hash_windows(padded, width)[shingle_starts])
        short_text_hashes = arrays.hash_slices(
            word_hashes, text_starts[is_short], words.offsets[1:][is_short]
        )
        result[-1][offsets[:-1][is_short]] = arrays.mix64(short_text_hashes)
    return result


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles as 96-bit hashes: ``shingle`` plus ``check``."""
    offsets, hashes, checks = _shingle_hashes(texts, width, 2)
    rows = arrays.row_indices(np.diff(offsets))
    checks = checks.astype(np.int32)
    keys = hashes + rows.view(np.uint64)
    order = keys.argsort()
    is_first = arrays.is_run_start(keys[order])
    collisions = order[~(is_first & np.roll(is_first, -1))]
    collisions = collisions[
        np.lexsort((checks[collisions], hashes[collisions], rows[collisions]))
    ]
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[collisions] = arrays.is_run_start(
        checks[collisions], hashes[collisions], rows[collisions]
    )
    fields = hashes[is_distinct].view(np.int64), checks[is_distinct]
    offsets = arrays.lengths_to_offsets(arrays.row_sums(is_distinct, offsets))
    return arrays.to_list_array(
        offsets, pa.StructArray.from_arrays(fields, ["shingle", "check"])
    )


def _fingerprint_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and each text's sorted, distinct 56-bit shingle hashes, which may collide."""
    offsets, hashes = _shingle_hashes(texts, width, 1)
    rows = arrays.row_indices(np.diff(offsets))
    # Pack the row index into the unused high bits so that one sort orders many sets.
    keys = rows.view(np.uint64) << SHINGLE_BITS | hashes >> 64 - SHINGLE_BITS
    for start, end in pairwise([*offsets[::_ROWS_PER_SORT], len(keys)]):
        keys[start:end].sort()
    is_distinct = arrays.is_run_start(keys, rows)
    shingles = keys[is_distinct].view(np.int64) & (1 << SHINGLE_BITS) - 1
    return arrays.lengths_to_offsets(arrays.row_sums(is_distinct, offsets)), shingles


def compute_set_digests(texts: pa.Array, width: int) -> list:
    """Return each text's shingle set size and a 128-bit digest. Equal digests imply equal sets."""
    lowercased = pc.ascii_lower(texts).view(pa.binary()).to_pylist()
    digests = [hashlib.blake2b(text, digest_size=16).digest() for text in lowercased]
    return [shingle_sets(texts, width).value_lengths().to_numpy(), digests]


def _pack_by_route(
    keys: np.ndarray, owners: np.ndarray, buckets_per_route: int
) -> pa.RecordBatch:
    """Pack (bucket, fingerprint) keys into one row per route, with at most two copies of each."""
    order = keys.argsort()
    keep_mask = arrays.is_run_start(keys[order])
    keep_mask[1:] |= keep_mask[:-1].copy()
    keys, owners = keys[order[keep_mask]], owners[order[keep_mask]]
    routes = (keys >> 32) // buckets_per_route
    route_starts = np.flatnonzero(arrays.is_run_start(routes))
    fingerprints = keys if buckets_per_route > 1 else keys.astype(np.int32)
    offsets = [*route_starts, len(keys)]
    list_columns = (
        arrays.to_list_array(offsets, values) for values in (fingerprints, owners)
    )
    return pa.record_batch(
        [routes[route_starts], *list_columns], ["route", "prints", "owners"]
    )


def _entries(packed: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (pc.list_flatten(packed[name]).to_numpy() for name in ("prints", "owners"))


def find_unique_shingles(docs: DataFrame, width: int, total_shingles: int) -> DataFrame:
    """Return one ``owner`` row for each shingle guaranteed to occur in no other input row.

    Only shingles with an even hash are checked, which halves the shuffle and is enough to rule out
    a typical document as a near-duplicate. Unchecked shingles and those whose truncated
    fingerprints collide count as shared, so no near-duplicate pair is missed. Each chunk of texts
    emits a fingerprint at most twice, which keeps boilerplate from skewing its bucket.

    With very many buckets, a chunk has little data for each, so the shuffle runs in two stages.
    """
    n_buckets = max(
        math.ceil(total_shingles / 2 / _BUCKET_ENTRIES), 4 * shares(docs.sparkSession)
    )
    buckets_per_route = math.ceil(n_buckets / _MOST_ROUTES)

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            offsets, shingles = _fingerprint_sets(texts, width)
            sampled_indices = np.flatnonzero(shingles & 1 == 0)
            shingles = shingles[sampled_indices]
            keys = (shingles >> 33) % n_buckets << 32 | shingles >> 1 & 0xFFFFFFFF
            owners = np.repeat(rows["owner"].to_numpy(), np.diff(offsets))[
                sampled_indices
            ]
            yield _pack_by_route(keys, owners, buckets_per_route)

    def repack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_by_route(*_entries(batch), 1) for batch in batches)

    def find_singleton_owners(bucket: pa.Table) -> pa.Table:
        fingerprints, owners = _entries(bucket)
        order = fingerprints.argsort()
        is_first = arrays.is_run_start(fingerprints[order])
        return pa.table(
            {"owner": np.sort(owners[order[is_first & np.append(is_first[1:], True)]])}
        )

    format_schema = "route long, prints array<{}>, owners array<long>".format
    texts = docs.select("owner", "text")
    if buckets_per_route == 1:
        bucketed_df = map_batches(texts, emit_fingerprints, format_schema("int"))
    else:
        routed_df = map_batches(
            texts, emit_fingerprints, format_schema("long")
        ).repartition("route")
        bucketed_df = map_batches(routed_df, repack_by_bucket, format_schema("int"))
    return bucketed_df.groupBy("route").applyInArrow(
        find_singleton_owners, "owner long"
    )
