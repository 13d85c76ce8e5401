"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each position where any column's value changes."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list array, treating null rows as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each ``values[start:end]`` to 64 bits in 8-byte blocks. ``seed`` must be 0 to 7."""
    data = np.concatenate((values.view(np.uint8), np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    sizes = (ends - starts) * values.itemsize
    counts = (sizes + 7) >> 3
    byte_offsets = concat_ranges(0, counts) << 3
    blocks = uint64_view[np.repeat(starts * values.itemsize, counts) + byte_offsets]
    blocks &= _BYTE_MASKS[np.minimum(np.repeat(sizes, counts) - byte_offsets, 8)]
    blocks += (byte_offsets + 1 + seed).view(np.uint64) * _GOLDEN_GAMMA
    return row_sums(
        mix64(blocks), lengths_to_offsets(counts), np.uint64
    ) + sizes.astype(np.uint64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` hashes, indexed by its start."""
    count = max(len(hashes) - width + 1, 0)
    windows = np.full(count, width, np.uint64)
    for shift in range(width):
        windows += hashes[shift : shift + count]
        windows *= _GOLDEN_GAMMA
        windows ^= windows >> 32
    return windows


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each sliding window of ``width`` values that fits within a row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
