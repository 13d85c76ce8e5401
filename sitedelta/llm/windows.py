"""Hashed token windows (n-grams) used to match benchmark items against documents."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sitedelta.llm import arrays, slots

_SLOTS_FIELD = "slots: array<struct<at: long, kind: tinyint, value: long>>"
ITEM_COLUMNS = f"""forms array<struct<view: int, form: long, shape: long, template: long,
    n_tokens: int, n_words: double, width: int,
    windows: array<struct<hash: long, at: long, {_SLOTS_FIELD}>>>>"""
DOCUMENT_COLUMNS = f"windows array<struct<hash: long, at: long, start: long, end: long, {_SLOTS_FIELD}>>"
# The Bloom filter sets three bits in a single 64-bit word per window.
BLOOM_FILTER_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class MatchConfig:
    """Contamination thresholds: a match needs ``min_words`` or ``min_coverage`` of item-specific text.

    A passage shared by more than ``max_sharers`` distinct items, such as an instruction, is treated
    as boilerplate. A template window needs ``min_literals`` non-slot words. An item shorter than
    ``min_phrase_words`` would match throughout a corpus, so it must match a whole line.
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.85
    min_words: int = 13
    min_coverage: float = 0.6
    max_sharers: int = 2
    min_phrase_words: int = 2


class _View:
    """Tokens and canonical hashes for a batch of texts in one matching view."""

    def __init__(self, texts: slots.Templates, view: int):
        self.view, self.bounds = view, texts.bounds
        self.tokens, self.kinds = texts.tokens(view)
        self.hashes = slots.hash_canonical_tokens(self.tokens, self.kinds, view)

    def windows(self, width: int, config: MatchConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return window start indices and hashes, skipping template windows with too few literals."""
        starts = arrays.window_starts(self.tokens.offsets, width)
        if self.view == slots.TEMPLATE:
            cum_literals = arrays.lengths_to_offsets(self.kinds == slots.LITERAL)
            starts = starts[
                cum_literals[starts + width] - cum_literals[starts]
                >= config.min_literals
            ]
        return starts, arrays.hash_windows(self.hashes, width)[starts]

    def describe(self, starts: np.ndarray, hashes: np.ndarray, width: int) -> pa.Table:
        """Build a table with each window's text index, hash, position and slot values."""
        tokens = self.tokens
        rows = tokens.offsets.searchsorted(starts, "right") - 1
        slot_indices = np.flatnonzero(self.kinds >= slots.NUMBER)
        low = slot_indices.searchsorted(starts)
        high = slot_indices.searchsorted(starts + width)
        window_slots = slot_indices[arrays.concat_ranges(low, high - low)]
        slot_positions = window_slots - np.repeat(tokens.offsets[rows], high - low)
        values = (
            slot_positions,
            self.kinds[window_slots],
            tokens.hashes[window_slots].view(np.int64),
        )
        values = pa.StructArray.from_arrays(values, ["at", "kind", "value"])
        return pa.table(
            {
                "row": rows,
                "hash": hashes.view(np.int64),
                "at": starts - tokens.offsets[rows],
                "start": tokens.starts[starts] - self.bounds[rows],
                "end": tokens.ends[starts + width - 1] - self.bounds[rows],
                "slots": arrays.to_list_array(
                    arrays.lengths_to_offsets(high - low), values
                ),
            }
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's *shape* and *form* hashes. The form also encodes which slots are equal."""
        offsets = self.tokens.offsets
        form_hashes = self.hashes.copy()
        for low, high in pairwise(offsets):
            slot_indices = low + np.flatnonzero(self.kinds[low:high] >= slots.NUMBER)
            _, first_indices, inverse = np.unique(
                self.tokens.hashes[slot_indices], True, True
            )
            form_hashes[slot_indices] += first_indices[inverse].astype(np.uint64)
        bounds = offsets[:-1], offsets[1:]
        return tuple(
            arrays.hash_slices(h, *bounds).view(np.int64)
            for h in (self.hashes, form_hashes)
        )


def _group_by_text(tables: Sequence[pa.Table], n_texts: int) -> pa.ListArray:
    table = pa.concat_tables(tables).sort_by("row")
    offsets = table["row"].to_numpy().searchsorted(np.arange(n_texts + 1))
    columns = [column.combine_chunks() for column in table.columns[1:]]
    return arrays.to_list_array(
        offsets, pa.StructArray.from_arrays(columns, table.column_names[1:])
    )


def item_forms(items: slots.Templates, config: MatchConfig) -> list[list[dict]]:
    """Return the searchable views of each item, with all their windows.

    An item shorter than the window size is one window. ``template`` is its template-view form hash.
    """
    lengths = items.lengths()
    views = [_View(items, view) for view in range(3)]
    results = [[] for _ in lengths]
    templates = views[slots.TEMPLATE].digests()[1]
    for item_view in views:
        counts, (shapes, forms) = item_view.tokens.counts(), item_view.digests()
        is_searchable = (lengths < config.min_phrase_words) == (
            item_view.view == slots.LINES
        )
        widths = np.minimum(counts, config.window) * is_searchable
        for width in np.unique(widths[widths > 0]).tolist():
            starts, hashes = item_view.windows(width, config)
            width_mask = widths[item_view.tokens.rows()[starts]] == width
            window_table = item_view.describe(
                starts[width_mask], hashes[width_mask], width
            )
            for row, windows in enumerate(
                _group_by_text([window_table], len(results)).to_pylist()
            ):
                digests = {
                    "form": forms[row],
                    "shape": shapes[row],
                    "template": templates[row],
                }
                sizes = {
                    "n_tokens": counts[row],
                    "n_words": lengths[row],
                    "width": width,
                }
                if windows:
                    results[row].append(
                        {"view": item_view.view, **digests, **sizes, "windows": windows}
                    )
    return results


def document_windows(
    texts: slots.Templates,
    widths: Mapping[int, list[int]],
    config: MatchConfig,
    bloom: np.ndarray,
) -> pa.ListArray:
    """Return each text's windows that pass the Bloom filter, using the given widths per view."""

    def iter_candidate_windows() -> Iterator[pa.Table]:
        for text_view in (_View(texts, view) for view in widths):
            for width in widths[text_view.view]:
                starts, hashes = text_view.windows(width, config)
                for shift in BLOOM_FILTER_SHIFTS:
                    bloom_words = bloom[hashes.view(np.int64) & len(bloom) - 1]
                    is_bit_set = bloom_words >> (hashes >> shift & 63) & 1 == 1
                    starts = starts[is_bit_set]
                    hashes = hashes[is_bit_set]
                yield text_view.describe(starts, hashes, width)

    return _group_by_text(list(iter_candidate_windows()), len(texts.bounds) - 1)
