"""Detect license texts and notices regardless of line wrapping, case or minor rewording.

Winnowed template fingerprints (Schleimer, Wilkerson and Aiken, SIGMOD 2003) are stored in an
inverted index. Each hit gives a candidate template and start offset. A banded local alignment
around that offset then measures template coverage and identifies inserted words.
License ids in SPDX tags are extracted verbatim.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sitedelta.llm import arrays
from sitedelta.llm.batches import ID, map_texts
from sitedelta.llm.license_templates import (
    QUALIFIERS,
    SPELLING_VARIANTS,
    TEMPLATES,
    LicenseTemplate,
)
from sitedelta.llm.words import Words, code_points, folded

MIN_COVERAGE = 0.8
_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
_MIN_FINGERPRINT_SHARE = 0.2
_MATCH, _PENALTY = 2, 1
_PREFILTER_BITS = 20
_SPDX_ID = r"[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?"
_SPDX_TAG = re.compile(
    rf"SPDX-License-Identifier:[ \t(]*+({_SPDX_ID}(?:[ )]++(?:AND|OR|WITH)[ (]++{_SPDX_ID})*+)"
)
_SPDX_TERM = re.compile(rf"(?:AND|OR)[ (]|WITH[ (]++{_SPDX_ID}|({_SPDX_ID})")
_MATCH_COLUMNS = (
    "matches array<struct<license: string, coverage: double, start: long, end: long>>"
)


class Alignment(NamedTuple):
    """A local alignment's score and the positions of matched words in the template and text."""

    score: int
    in_template: list[int]
    in_text: list[int]

    def coverage(self, template_length: int) -> float:
        """Return the matched word count divided by the sum of template and inserted words."""
        n_inserted = np.maximum(
            np.diff(self.in_text) - np.diff(self.in_template), 0
        ).sum()
        return len(self.in_text) / (template_length + n_inserted)


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first: int
    last: int


def _tokenize_words(texts: list[str]) -> tuple[Words, np.ndarray]:
    chars, bounds = code_points(texts)
    letters = folded(chars)
    is_digit = (chars >= ord("0")) & (chars <= ord("9"))
    letters[1:-1][is_digit[:-2] & is_digit[2:] & (chars[1:-1] == ord("."))] = ord(".")
    return Words.find(letters, bounds, letters != 0), bounds


class SpellingNormalizer:
    """Splits texts into words, and makes one and the same word of all its known spellings."""

    def __init__(self):
        variants = _tokenize_words(
            [variant for group in SPELLING_VARIANTS.values() for variant in group]
        )[0]
        phrases = arrays.hash_slices(
            variants.hashes, variants.offsets[:-1], variants.offsets[1:]
        )
        canonical = np.repeat(
            _tokenize_words([*SPELLING_VARIANTS])[0].hashes,
            [*map(len, SPELLING_VARIANTS.values())],
        )
        self.phrases, first_indices = np.unique(phrases, return_index=True)
        self.meanings = canonical[first_indices]
        self.longest = variants.counts().max()
        self.may_open = np.zeros(1 << 16, bool)
        self.may_open[variants.hashes[variants.offsets[:-1]] >> 48] = True

    def __call__(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        words, bounds = _tokenize_words(texts)
        hashes = words.hashes.copy()
        ends = words.ends.copy()
        keep_mask = np.ones(len(words.ends), bool)
        candidate_starts = np.flatnonzero(self.may_open[hashes >> 48])
        n_remaining = (
            words.offsets[words.offsets.searchsorted(candidate_starts, "right")]
            - candidate_starts
        )
        for width in range(1, self.longest + 1):
            positions = candidate_starts[n_remaining >= width]
            phrases = arrays.hash_slices(words.hashes, positions, positions + width)
            entries = self.phrases.searchsorted(phrases) % len(self.phrases)
            positions, entries = (
                values[self.phrases[entries] == phrases]
                for values in (positions, entries)
            )
            hashes[positions], ends[positions] = (
                self.meanings[entries],
                words.ends[positions + width - 1],
            )
            keep_mask[positions[:, None] + np.arange(1, width)] = False
        starts = words.starts[keep_mask]
        return (
            Words(
                starts, ends[keep_mask], hashes[keep_mask], starts.searchsorted(bounds)
            ),
            bounds,
        )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment with word ``i`` within ``band`` of ``text[diagonal + i]``."""
    indices = range(len(template))
    if diagonal >= 0 and np.array_equal(
        text[diagonal : diagonal + len(template)], template
    ):
        return Alignment(
            _MATCH * len(template), list(indices), [diagonal + i for i in indices]
        )
    positions = np.arange(diagonal - band, diagonal + band + len(template))
    band_words, in_bounds = text.take(positions, mode="clip"), (positions >= 0) & (
        positions < len(text)
    )
    band_words, in_bounds = (
        sliding_window_view(values, 2 * band + 1) for values in (band_words, in_bounds)
    )
    match_scores = np.where(
        in_bounds & (band_words == template[:, None]),
        np.int8(_MATCH),
        np.int8(-_PENALTY),
    )
    gap_penalties = _PENALTY * np.arange(2 * band + 1, dtype=np.int32)
    scores = np.zeros((len(template) + 1, 2 * band + 2), np.int32)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] - _PENALTY), 0
        )
        row[:-1] = (
            np.maximum.accumulate(candidate_scores + gap_penalties) - gap_penalties
        )

    i, j = np.unravel_index(scores.argmax(), scores.shape)
    in_template, in_text = [], []
    while scores[i, j] > 0:
        if scores[i, j] == scores[i - 1, j] + match_scores[i - 1, j]:
            i -= 1
            if match_scores[i, j] == _MATCH:
                in_template.append(i)
                in_text.append(positions[i + j])
        elif scores[i, j] == scores[i - 1, j + 1] - _PENALTY:
            i, j = i - 1, j + 1
        else:
            j -= 1
    return Alignment(int(scores.max()), in_template[::-1], in_text[::-1])


def _count_common_words(template: np.ndarray, text: np.ndarray) -> int:
    """Return the size of the multiset intersection of the template and text words."""
    (words, counts), text = np.unique(template, return_counts=True), np.sort(text)
    return np.minimum(
        counts, text.searchsorted(words, "right") - text.searchsorted(words)
    ).sum()


def _find_spdx_tags(text: str) -> Iterator[tuple]:
    for tag in _SPDX_TAG.finditer(text):
        terms = _SPDX_TERM.finditer(text, *tag.span(1))
        yield from ((term[1], 1.0, *term.span()) for term in terms if term[1])


class TemplateIndex:
    """Tokenized templates and a sorted inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.licenses = [template.license for template in templates]
        self.split = SpellingNormalizer()
        self.words = [self.split([template.text])[0].hashes for template in templates]
        self.decisive = [
            set(self.split([t.decisive])[0].hashes.tolist()) for t in templates
        ]
        self.qualifiers, (self.denial,) = (
            self.split([s])[0].hashes for s in (QUALIFIERS, "not")
        )
        self.min_coverage = min_coverage
        if min(map(len, self.words), default=0) < _NGRAM_SIZE:
            raise ValueError(
                f"There must be templates, each of at least {_NGRAM_SIZE} words"
            )
        ngrams = [arrays.hash_windows(words, _NGRAM_SIZE) for words in self.words]
        # Use a smaller window for short notices so that they retain enough fingerprints.
        selected = [
            winnow(hashes, min(_WINNOW_WINDOW, 1 + len(hashes) // 12))
            for hashes in ngrams
        ]
        self.n_fingerprints = np.array([len(positions) for positions in selected])
        fingerprints = np.concatenate(
            [hashes[positions] for hashes, positions in zip(ngrams, selected)]
        )
        order = fingerprints.argsort()
        self.fingerprints = fingerprints[order]
        self.templates = arrays.row_indices(self.n_fingerprints)[order]
        self.places = np.concatenate(selected)[order]

    def _hits(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the text index, template index and diagonal of every hit, sorted by those keys."""
        ngrams = arrays.hash_windows(words.hashes, _NGRAM_SIZE)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.fingerprints >> 64 - _PREFILTER_BITS] = True
        positions = np.flatnonzero(prefilter[ngrams >> 64 - _PREFILTER_BITS])
        low, high = (
            self.fingerprints.searchsorted(ngrams[positions], s)
            for s in ("left", "right")
        )
        entries, positions = arrays.concat_ranges(low, high - low), np.repeat(
            positions, high - low
        )
        rows = words.offsets.searchsorted(positions, "right") - 1
        hits = rows, self.templates[entries], positions - self.places[entries]
        order = np.lexsort(hits[::-1])
        return tuple(column[order] for column in hits)

    def accepts(self, number: int, text: np.ndarray, alignment: Alignment) -> bool:
        """Check for sufficient coverage, all required words, and no added qualifier or negation."""
        template, (_, in_template, in_text) = self.words[number], alignment
        if alignment.coverage(len(template)) < self.min_coverage:
            return False
        unmatched_words = np.delete(
            text[in_text[0] : in_text[-1] + 1], np.subtract(in_text, in_text[0])
        )
        return (
            self.decisive[number].issubset(template[in_template].tolist())
            and not np.isin(unmatched_words, self.qualifiers).any()
            and self.denial not in text[: in_text[0]][-1 - min(in_template[0], 1) :]
        )

    def _confirm(
        self, number: int, text: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[_Match]:
        """Align a template once per band with enough hits, in descending order of diagonal hits.

        A band is skipped if its unmatched words cannot reach the minimum coverage.
        """
        template = self.words[number]
        is_unmatched = np.ones(len(text), bool)
        band = max(2, len(template) // 5)
        diagonals, hit_counts = np.unique(diagonals, return_counts=True)
        low, high = (
            diagonals.searchsorted(diagonals + offset) for offset in (-band, band + 1)
        )
        cum_hits = arrays.lengths_to_offsets(hit_counts)
        is_candidate = (
            cum_hits[high] - cum_hits[low]
            >= _MIN_FINGERPRINT_SHARE * self.n_fingerprints[number]
        )
        for i in filter(
            is_candidate.item, (-hit_counts).argsort(kind="stable").tolist()
        ):
            diagonal, is_candidate[low[i] : high[i]] = int(diagonals[i]), False
            band_slice = slice(max(diagonal - band, 0), diagonal + band + len(template))
            unmatched_words = text[band_slice][is_unmatched[band_slice]]
            if (
                _count_common_words(template, unmatched_words) / len(template)
                < self.min_coverage
            ):
                continue
            if self.accepts(
                number, text, alignment := align(template, text, diagonal, band)
            ):
                first = alignment.in_text[0]
                last = alignment.in_text[-1]
                is_unmatched[first : last + 1] = False
                coverage = alignment.coverage(len(template))
                yield _Match(
                    alignment.score, coverage, self.licenses[number], first, last
                )

    def scan(self, batch: pa.Array) -> list[list[list[tuple]]]:
        """Return a single column of license matches per text. Duplicate texts are scanned once."""
        batch = batch.dictionary_encode()
        texts = batch.dictionary.to_pylist()
        words, bounds = self.split(texts)
        rows, templates, diagonals = self._hits(words)
        confirmed = []
        for low, high in pairwise(
            [*np.flatnonzero(arrays.is_run_start(rows, templates)), len(rows)]
        ):
            start, end = words.offsets[rows[low] : rows[low] + 2]
            text = words.hashes[start:end]
            matches = self._confirm(templates[low], text, diagonals[low:high] - start)
            confirmed += [(match, rows[low]) for match in matches]

        matches_by_text = [list(_find_spdx_tags(text)) for text in texts]
        is_matched = np.zeros(len(words.hashes), bool)
        for match, row in sorted(confirmed, reverse=True):
            first, last = words.offsets[row] + (match.first, match.last)
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                span = words.starts[first] - bounds[row], words.ends[last] - bounds[row]
                matches_by_text[row].append((match.license, match.coverage, *span))
        return [
            [
                sorted(matches_by_text[i], key=itemgetter(2))
                for i in batch.indices.to_pylist()
            ]
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    keep: Sequence[str] = ID,
) -> DataFrame:
    """Return each document's ``matches`` as ``(license, coverage, start, end)``, sorted by start.

    Coverage is the fraction of template words matched in order, penalized for insertions. Spans
    are end-exclusive code point offsets. A passage does not match a template if it adds a qualifier
    such as "NonCommercial" or follows "not". Every occurrence of a repeated notice is reported.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then the
    license name that sorts last. Null and empty texts have no matches.

    Each text is held fully in memory, at about 20 bytes per character. Aligning an edited copy of
    the longest license takes about 100 MB and 0.1 seconds.
    """
    index = TemplateIndex(templates, min_coverage)
    return map_texts(docs, lambda: index.scan, _MATCH_COLUMNS, keep)
