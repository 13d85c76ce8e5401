"""Vectorized word splitting and hashing for text batches, with no per-word Python loop."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitedelta.llm.arrays import hash_slices, lengths_to_offsets, row_indices


@dataclass(frozen=True)
class Words:
    """The words of a text batch, in order. Words ``offsets[i]:offsets[i + 1]`` belong to text ``i``.

    ``starts`` and ``ends`` index into the source array of bytes or code points.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls, units: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Find the maximal runs of bytes or code points where ``word_mask`` is true."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        return cls(
            starts,
            ends,
            hash_slices(units, starts, ends),
            np.searchsorted(starts, bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return row_indices(self.counts())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text offsets, with a newline after each text."""
    terminated = pc.binary_join_element_wise(texts, "", "\n")
    bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds


def code_points(texts: list[str], closing: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and text offsets, with ``closing`` after each text."""
    joined = closing.join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + len(closing) for text in texts]
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_on_whitespace(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split bytes into words on ASCII whitespace, without normalization."""
    return Words.find(data, bounds, ~is_whitespace(data))


def _normalize_char(character: str) -> int:
    is_part_of_word = unicodedata.category(character)[0] in "LMN"
    return ord(character.lower()[0]) if is_part_of_word else 0


def folded(codepoints: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep marks and digits, and map all other code points to 0."""
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(unique_codepoints[-1] + 1, np.uint32)
    lookup[unique_codepoints] = [
        _normalize_char(chr(codepoint)) for codepoint in unique_codepoints
    ]
    return lookup[codepoints]
