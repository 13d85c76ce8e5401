"""A trie of sorted sets that runs Jaccard similarity search for many probes in one traversal."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from sitedelta.llm import arrays


def _build_bitsets(
    rows: np.ndarray, tokens: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    bits = np.zeros(shape, np.uint64)
    np.bitwise_or.at(
        bits, (rows, tokens >> 6), np.uint64(1) << (tokens & 63).astype(np.uint64)
    )
    return bits


class ProbeSets:
    """Query sets stored as one bitset per row. Tokens are ranks below ``len(is_leading)``.

    A pair is eligible only if its first common token is flagged in ``is_leading``.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, is_leading: np.ndarray
    ):
        lengths = [len(tokens) for tokens in sets]
        rows = arrays.row_indices(lengths)
        tokens = np.concatenate(sets)
        n_words = len(is_leading) // 64 + 1
        self.sizes = sizes
        self._bits = _build_bitsets(rows, tokens, (len(sets), n_words))
        self._leading = _build_bitsets(0, np.flatnonzero(is_leading), (1, n_words))[0]
        self._entries = rows << 32 | tokens
        self._ends = np.cumsum(lengths)

    def meet(
        self, active: np.ndarray, edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's overlap with ``edge`` and whether its first match is leading."""
        word_starts = np.flatnonzero(arrays.is_run_start(edge >> 6))
        word_indices = edge[word_starts] >> 6
        mask = np.bitwise_or.reduceat(
            np.uint64(1) << (edge & 63).astype(np.uint64), word_starts
        )
        intersection = self._bits[active[:, None], word_indices] & mask
        first_nonzero = (intersection != 0).argmax(axis=1)
        word = intersection[np.arange(len(active)), first_nonzero]
        is_leading = word & -word & self._leading[word_indices[first_nonzero]] != 0
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64), is_leading

    def remaining(self, active: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens ranked after ``token`` in each active probe."""
        return self._ends[active] - self._entries.searchsorted(
            active << 32 | token, "right"
        )


@dataclass
class _Node:
    """A trie node with the edge tokens shared by its subtree and size bounds for pruning."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    member: int
    children: list["_Node"] = field(default_factory=list)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class PrefixTree:
    """A path-compressed trie of ascending token lists, with one leaf for each list.

    ``sizes`` are the full set sizes, including tokens omitted because they occur in no other set.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        lcp = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)],
            np.int64,
        )
        lengths = np.array([len(sets[i]) for i in order])
        sizes = sizes[order]
        roots: list[_Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, low, high, start = stack.pop()
            depth = lcp[low : high - 1].min(initial=lengths[low])
            edge = sets[order[low]][start:depth]
            remaining = lengths[low:high].max() - depth
            siblings.append(
                node := _Node(edge, remaining, sizes[low:high].min(), order[low])
            )
            if high - low > 1:
                splits = low + 1 + np.flatnonzero(lcp[low : high - 1] == depth)
                stack += [
                    (node.children, *span, depth)
                    for span in pairwise([low, *splits, high])
                ]
        self._root = roots[0]

    def search(
        self, probes: ProbeSets, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index and the probes with Jaccard similarity of at least ``percent``.

        The overlap along an edge is computed once for its whole subtree. A probe is pruned when it
        cannot reach the threshold even if all remaining tokens of the probe or the subtree match.
        """
        all_probes = np.arange(len(probes.sizes))
        stack = [(self._root, all_probes, np.zeros_like(all_probes))]
        while stack:
            node, active, overlap = stack.pop()
            eligible, remaining = True, node.longest_rest
            if len(node.edge):
                matches, is_leading = probes.meet(active, node.edge)
                eligible, overlap = (overlap > 0) | (
                    matches == 0
                ) | is_leading, overlap + matches
                remaining = remaining and np.minimum(
                    remaining, probes.remaining(active, node.edge[-1])
                )
            min_size_sum = probes.sizes[active] + node.smallest_size
            viable = eligible & (
                (100 + percent) * (overlap + remaining) >= percent * min_size_sum
            )
            active, overlap = active[viable], overlap[viable]
            if len(active) and node.children:
                stack += [(child, active, overlap) for child in node.children]
            elif len(active):
                yield node.member, active
