"""Tokenize text into three views: words, a template with typed placeholders, and lines."""

from dataclasses import dataclass

import numpy as np

from sitedelta.llm import arrays
from sitedelta.llm.words import Words, code_points, folded

WORDS, TEMPLATE, LINES = range(3)
LITERAL, PRONOUN, NUMBER, NAME, UNIT = range(5)
_UNIT_AFTER_NUMBER = 5

# English words whose token kind cannot be inferred from their spelling. The literals often start a
# sentence, so they are capitalized but are not names. Pronouns are masked as they vary with names.
_LEXICON = {
    LITERAL: """a after all an and are as at before but by calculate can compute did do does during
        each every find for from given how if in is it of on or since so suppose that the then there
        these they this to was we what when where which while who why with you""",
    PRONOUN: "he her hers herself him himself his she",
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    UNIT: "foot feet inch inches percent celsius fahrenheit mm cm km mg kg ml mph kph "
    + " ".join(
        f"{unit} {unit}s"
        for unit in """millimeter millimetre centimeter centimetre meter metre kilometer kilometre
        yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre
        pint quart gallon second minute hour day week month year cent dollar euro degree""".split()
    ),
    _UNIT_AFTER_NUMBER: "m ft yd mi g oz lb lbs l s sec min h hr usd eur gbp",
}
# Unicode blocks of scripts written without spaces, as (start, end, words per character):
# Thai through Myanmar, Khmer, kana, and CJK ideographs.
_UNSPACED_SCRIPT_BLOCKS = (
    (0x0E00, 0x10A0, 0.25),
    (0x1780, 0x1800, 0.25),
    (0x3040, 0x3100, 0.5),
    (0x3400, 0xA000, 0.5),
    (0xF900, 0xFB00, 0.5),
    (0xFF66, 0xFFA0, 0.5),
    (0x20000, 0x40000, 0.5),
)
_BLOCK_EDGES = np.array(
    [edge for block in _UNSPACED_SCRIPT_BLOCKS for edge in block[:2]]
)
_BLOCK_WORD_WEIGHTS = np.array(
    [1.0, *(weight for block in _UNSPACED_SCRIPT_BLOCKS for weight in (block[2], 1.0))]
)


def _word_weight(codepoints: np.ndarray) -> np.ndarray:
    return _BLOCK_WORD_WEIGHTS[_BLOCK_EDGES.searchsorted(codepoints, "right")]


def _merge_words(words: Words, is_continuation: np.ndarray) -> tuple[Words, np.ndarray]:
    """Merge continuations into the preceding word. Return tokens and their first word indices."""
    is_start = np.append(~is_continuation, True)
    is_start[words.offsets] = True
    boundaries = np.flatnonzero(is_start)
    starts, ends = boundaries[:-1], boundaries[1:]
    hashes = words.hashes[starts]
    is_multiword = ends - starts > 1
    hashes[is_multiword] = arrays.hash_slices(
        words.hashes, starts[is_multiword], ends[is_multiword]
    )
    offsets = starts.searchsorted(words.offsets)
    return Words(words.starts[starts], words.ends[ends - 1], hashes, offsets), starts


@dataclass(frozen=True)
class Templates:
    """A batch of tokenized texts: lowercased words, their kinds, and the original code points."""

    words: Words
    kinds: np.ndarray
    points: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return each text's word count; characters of unspaced scripts count as partial words."""
        weights = _word_weight(self.points[self.words.starts])
        return arrays.row_sums(weights, self.words.offsets, np.float64)

    def tokens(self, view: int) -> tuple[Words, np.ndarray]:
        """Return a view's tokens and their kinds. Only the template view has non-literal tokens.

        In that view, consecutive names or numbers joined by one space or hyphen form one token.
        """
        words = self.words
        is_continuation = np.zeros(len(self.kinds), bool)
        if view == TEMPLATE:
            is_mergeable = (self.kinds[1:] == self.kinds[:-1]) & np.isin(
                self.kinds[1:], (NUMBER, NAME)
            )
            prev_indices = np.flatnonzero(
                is_mergeable & (words.starts[1:] == words.ends[:-1] + 1)
            )
            is_continuation[prev_indices + 1] = np.isin(
                self.points[words.ends[prev_indices]], (ord(" "), ord("-"))
            )
            words, start_indices = _merge_words(words, is_continuation)
            return words, self.kinds[start_indices]
        if view == LINES:
            line_numbers = np.flatnonzero(self.points == ord("\n")).searchsorted(
                words.starts
            )
            words, _ = _merge_words(words, ~arrays.is_run_start(line_numbers))
        return words, np.full(len(words.hashes), LITERAL, np.int8)


def hash_canonical_tokens(tokens: Words, kinds: np.ndarray, view: int) -> np.ndarray:
    """Return each token's literal or placeholder hash, salted by view to keep views distinct."""
    placeholders = arrays.mix64(np.arange(UNIT + 1, dtype=np.uint64))
    return np.where(kinds == LITERAL, tokens.hashes, placeholders[kinds]) + np.uint64(
        view
    )


def _is_digit(codepoints: np.ndarray) -> np.ndarray:
    return (codepoints >= ord("0")) & (codepoints <= ord("9"))


def _tokenize(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    codepoints, bounds = code_points(texts)
    normalized = folded(codepoints)
    is_digit = _is_digit(codepoints)
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    digit_separators = between_digits[
        np.isin(codepoints[between_digits], (ord("."), ord(",")))
    ]
    normalized[digit_separators] = codepoints[digit_separators]
    in_word = normalized != 0
    unspaced_indices = np.flatnonzero(normalized >= _BLOCK_EDGES[0])
    unspaced_indices = unspaced_indices[_word_weight(normalized[unspaced_indices]) < 1]
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[unspaced_indices] = is_boundary[unspaced_indices + 1] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    hashes = arrays.hash_slices(normalized, starts, ends)
    return (
        Words(starts, ends, hashes, starts.searchsorted(bounds)),
        codepoints,
        normalized,
        bounds,
    )


class Canonicaliser:
    """Classify words by lexicon, else as numbers (leading digit) or names (title case)."""

    def __init__(self):
        words = _tokenize(list(_LEXICON.values()))[0]
        order = words.hashes.argsort()
        self.known = words.hashes[order]
        self.kinds = np.repeat(np.array(list(_LEXICON), np.int8), words.counts())[order]

    def __call__(self, texts: list[str]) -> Templates:
        words, codepoints, normalized, bounds = _tokenize(texts)
        first, last = words.starts, words.ends - 1
        kinds = np.full(len(first), LITERAL, np.int8)
        kinds[
            (codepoints[first] != normalized[first])
            & (codepoints[last] == normalized[last])
        ] = NAME
        kinds[_is_digit(codepoints[first])] = NUMBER
        lexicon_indices = self.known.searchsorted(words.hashes) % len(self.known)
        in_lexicon = self.known[lexicon_indices] == words.hashes
        kinds[in_lexicon] = self.kinds[lexicon_indices[in_lexicon]]
        ambiguous_units = np.flatnonzero(kinds == _UNIT_AFTER_NUMBER)
        follows_number = (kinds[ambiguous_units - 1] == NUMBER) & ~np.isin(
            ambiguous_units, words.offsets
        )
        kinds[ambiguous_units] = np.where(follows_number, UNIT, LITERAL)
        return Templates(words, kinds, codepoints, bounds)
