"""Priority-based byte-pair encoding (BPE): the highest-scoring adjacent pair is merged first.

Ties go to the leftmost pair. Short symbol sequences store their merge candidates as matrix rows
and are merged together in vectorised steps; each long sequence uses a heap.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from sitedelta.llm.arrays import lengths_to_offsets, row_sums

_NEVER = np.iinfo(np.int32).max
_REMOVED = -1
_MAX_LOCKSTEP_LENGTH = 40


@dataclass(frozen=True)
class Merges:
    """A BPE merge table of sorted symbol pairs, merged symbols and ranks (lowest merges first)."""

    pairs: np.ndarray
    results: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rules: dict[tuple[int, int], tuple[int, float]]) -> "Merges":
        """Build from ``(left, right): (result, score)``, appending a sentinel for unknown pairs."""
        entries = sorted(
            (left << 32 | right, *value) for (left, right), value in rules.items()
        )
        pairs, results, scores = zip(
            *entries, (np.iinfo(np.int64).max, _REMOVED, -np.inf)
        )
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].astype(np.int32)
        ranks[-1] = _NEVER
        return cls(np.array(pairs), np.array(results, np.int32), ranks)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 if it is absent."""
        keys = left.astype(np.int64) << 32 | right
        entries = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[entries] == keys, entries, -1).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each sequence until no rule applies; return the new symbols and offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(symbols), _REMOVED, np.int32)
        is_long = lengths > _MAX_LOCKSTEP_LENGTH
        for start, length in zip(starts[is_long], lengths[is_long]):
            merged[start : start + length] = self._merge_by_heap(
                symbols[start : start + length]
            )
        self._merge_in_step(symbols, starts[~is_long], lengths[~is_long], merged)
        keep_mask = merged != _REMOVED
        return merged[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))

    def _merge_in_step(self, symbols, starts, lengths, merged) -> None:
        """Process sequences by descending length; each merge moves one to the next length group."""
        max_width = int(lengths.max(initial=1))
        seq_starts = starts[:0]
        seqs = np.empty((0, max_width), np.int32)
        candidates = seqs[:, 1:]
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_seqs = symbols[new_starts[:, None] + np.arange(width)]
            seq_starts = np.concatenate((seq_starts, new_starts))
            seqs = np.concatenate((seqs, new_seqs))
            candidates = np.concatenate(
                (candidates, self.find(new_seqs[:, :-1], new_seqs[:, 1:]))
            )
            ranks = self.ranks[candidates]
            can_merge = ranks.min(axis=1, initial=_NEVER) < _NEVER
            merged[seq_starts[~can_merge, None] + np.arange(width)] = seqs[~can_merge]
            if width > 1:
                seq_starts = seq_starts[can_merge]
                merge_pos = ranks[can_merge].argmin(axis=1)
                seqs, candidates = self._merge_once(
                    seqs[can_merge], candidates[can_merge], merge_pos
                )

    def _merge_once(self, seqs, candidates, merge_pos) -> tuple[np.ndarray, np.ndarray]:
        count, width = candidates.shape
        rows = np.arange(count)
        seqs[rows, merge_pos + 1] = self.results[candidates[rows, merge_pos]]
        keep_mask = np.arange(width + 1) != merge_pos[:, None]
        seqs = seqs[keep_mask].reshape(count, width)
        candidates = candidates[keep_mask[:, :-1]].reshape(count, width - 1)
        for left in (merge_pos - 1, merge_pos):
            in_bounds = (left >= 0) & (left < width - 1)
            row, col = rows[in_bounds], left[in_bounds]
            candidates[row, col] = self.find(seqs[row, col], seqs[row, col + 1])
        return seqs, candidates

    def _merge_by_heap(self, seq: np.ndarray) -> list[int]:
        symbols = [*seq.tolist(), _REMOVED]
        prev_pos = list(range(-1, len(seq)))
        next_pos = list(range(1, len(seq) + 2))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            entry = self.pairs.searchsorted(pair)
            if self.pairs[entry] == pair:
                heapq.heappush(heap, (self.ranks.item(entry), left, pair, entry))

        for left in range(len(seq) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, pair, entry = heapq.heappop(heap)
            right = next_pos[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self.results.item(entry), _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols[:-1]
