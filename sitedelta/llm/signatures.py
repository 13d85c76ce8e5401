"""Bit-sliced Bloom filter signatures of documents (based on Goodwin et al., SIGIR 2017).

Each term sets a few bits in its document's signature, plus a few more for each term frequency level
it reaches. Documents of similar size share a segment, in which *slice* ``i`` holds bit ``i`` of all
their signatures. The bitwise AND of a term's slices for a level matches every document in which the
term reaches that frequency, plus a few false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitedelta.llm import arrays
from sitedelta.llm.words import utf8_bytes

# Minimum term frequency for each level.
TERM_FREQUENCY_LEVELS = np.array([1, 2, 3, 5, 9, 20])
_NUM_HASHES = 4
_MIN_BITS_PER_ENTRY = 12
_NARROWEST, _WIDEST = 1 << 8, 1 << 24
_SEGMENT_BITS, _SEGMENT_DOCS = 1 << 23, 1 << 12
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the texts and return per-text offsets and the flattened terms.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only ASCII is lowercased.
    """
    data, bounds = utf8_bytes(pc.ascii_lower(texts))
    in_term = _IS_TERM_BYTE[data]
    edges = np.flatnonzero(np.diff(in_term, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    buffers = pa.py_buffer(arrays.lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[in_term]
    )
    return starts.searchsorted(bounds), pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    )


@dataclass(frozen=True)
class Postings:
    """Term frequencies for each (row, term id) pair, sorted by row and term id."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, terms: np.ndarray) -> "Postings":
        """Build postings by counting the occurrences of each (row, term id) pair."""
        pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
        return cls(pairs >> 32, pairs & 0xFFFFFFFF, counts)


def hash_bit_positions(terms: pa.Array) -> np.ndarray:
    """Return hashes by (level, hash function, term); low bits index a signature of any width."""
    data, bounds = utf8_bytes(terms.cast(pa.string()))
    hashes = arrays.hash_slices(data, bounds[:-1], bounds[1:])
    salts = np.arange(
        len(TERM_FREQUENCY_LEVELS) * _NUM_HASHES, dtype=np.uint64
    ).reshape(len(TERM_FREQUENCY_LEVELS), _NUM_HASHES, 1)
    return (arrays.mix64(hashes + arrays.mix64(salts)) >> 33).astype(np.int32)


def build_signatures(
    postings: Postings, vocabulary: pa.Array, n_rows: int
) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """Return the bit width and Bloom filter signature of each row.

    Widths are powers of two chosen to keep the bits per entry roughly constant across text lengths.
    A text that exceeds the capacity of the widest signature only gets looser score bounds.
    """
    n_levels = TERM_FREQUENCY_LEVELS.searchsorted(postings.counts, "right")
    required_bits = np.bincount(postings.rows, n_levels, n_rows) * _MIN_BITS_PER_ENTRY
    widths = 1 << np.ceil(np.log2(required_bits.clip(_NARROWEST, _WIDEST))).astype(
        np.int64
    )
    offsets = arrays.lengths_to_offsets(widths)
    bits = np.zeros(offsets[-1], bool)
    for level, hashes in enumerate(
        hash_bit_positions(vocabulary) if len(vocabulary) else ()
    ):
        rows = postings.rows[n_levels > level]
        terms = postings.terms[n_levels > level]
        bits[offsets[rows] + (hashes[:, terms] & widths[rows] - 1)] = True
    buffers = [None, pa.py_buffer(offsets // 8), pa.py_buffer(np.packbits(bits))]
    return widths, pa.Array.from_buffers(pa.large_binary(), n_rows, buffers)


def segment_capacity(width: int) -> int:
    """Return the number of signatures of this width per segment, targeting at most about 1 MB."""
    return min(max(_SEGMENT_BITS // width, 8), _SEGMENT_DOCS)


def to_bit_slices(signatures: list[bytes]) -> bytes:
    """Transpose equal-width signatures into bit slices, each padded to a byte boundary."""
    by_document = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        len(signatures), -1
    )
    slices = np.empty((by_document.shape[1], 8, (len(signatures) + 7) // 8), np.uint8)
    by_byte = np.ascontiguousarray(by_document.T)
    for bit in range(8):
        slices[:, bit] = np.packbits(by_byte & 0x80 >> bit, axis=1)
    return slices.tobytes()


class BitSlices:
    """The bit-sliced signatures of one segment."""

    def __init__(self, buffer: bytes, n_documents: int):
        self.n_documents = n_documents
        self._slices = np.frombuffer(buffer, np.uint8).reshape(
            -1, (n_documents + 7) // 8
        )

    def may_reach(self, bit_positions: np.ndarray) -> np.ndarray:
        """Return a (level, term, document) mask: 1 if the frequency may reach the level, else 0."""
        matches = np.bitwise_and.reduce(
            self._slices[bit_positions & len(self._slices) - 1], axis=1
        )
        for lower, higher in zip(matches, matches[1:]):
            higher &= lower
        return np.unpackbits(matches, axis=2, count=self.n_documents)
