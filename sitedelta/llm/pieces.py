"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

No piece can span two characters that are never adjacent in the vocabulary. Each batch of texts is
therefore split at those boundaries, BPE merges run once per distinct segment, and the results are
reassembled per text. The sentencepiece library parses the model file and validates the output.
"""

import codecs
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitedelta.llm import arrays
from sitedelta.llm.agenda import Merges
from sitedelta.llm.batches import ID, TextFunction, map_batches, map_texts
from sitedelta.llm.vocabularies import PIECE_MODEL_FILE, read_vocabulary
from sitedelta.llm.words import code_points

SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_CHUNK_BYTES = 2 << 20
# Detects non-BPE models and any normalisation other than marking spaces.
_PROBE_TEXT = " A  ﬁne\u00a0probe:\tunbelievably hyperparameterised 1234 \U0001f9ea\n"
# Control ids decode to no text but end a byte sequence. Their sentinel is a byte UTF-8 never uses.
_CONTROL_BYTE = 0xFF


class PieceCodec:
    """Encoder and decoder for one vocabulary. Requires byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        normal_ids = [
            i for i in range(self.size) if not any(check(i) for check in special_checks)
        ]
        piece_to_id = dict(zip(sp.id_to_piece(normal_ids), normal_ids))
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self.byte_ids = np.array(sp.piece_to_id(byte_pieces), np.int32)

        # Out-of-vocabulary characters use symbols above the id range until byte fallback runs.
        alphabet = sorted(set("".join(piece_to_id)))
        symbols = {
            character: self.size + ord(character) for character in alphabet
        } | piece_to_id
        self.alphabet = np.array([ord(character) for character in alphabet])
        self.alphabet_symbols = np.array([symbols[character] for character in alphabet])
        bigrams = {
            (ord(a), ord(b)) for piece in piece_to_id for a, b in pairwise(piece)
        }
        self.neighbours = np.array(sorted(bigrams)).reshape(-1, 2)
        self.merges = Merges.of(
            {
                (symbols[piece[:split]], symbols[piece[split:]]): (
                    piece_id,
                    sp.get_score(piece_id),
                )
                for piece, piece_id in piece_to_id.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            }
        )

        surfaces = [bytes([_CONTROL_BYTE])] * self.size
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([min(byte, _CONTROL_BYTE - 1)])
        surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        start_surfaces = surfaces.copy()
        for piece, piece_id in piece_to_id.items():
            surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
            start_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        self.is_visible = np.array(
            [_CONTROL_BYTE not in surface for surface in surfaces]
        )
        self.surfaces = pa.array(surfaces + start_surfaces, pa.binary())

        if self.encode([_PROBE_TEXT]).to_pylist() != [sp.encode(_PROBE_TEXT)]:
            raise ValueError(
                "The model must be BPE with byte fallback and no normalisation"
            )
        # Rebuilding the lookup tables in each task is faster than shipping them to executors.
        del self._lookups

    @cached_property
    def _lookups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbol and index of each code point, and an adjacency matrix over those indices."""
        char_to_symbol = np.arange(
            self.size, self.size + _NUM_CODE_POINTS, dtype=np.int32
        )
        char_to_symbol[self.alphabet] = self.alphabet_symbols
        bigram_chars = np.unique(self.neighbours)
        char_to_index = np.zeros(_NUM_CODE_POINTS, np.int32)
        char_to_index[bigram_chars] = np.arange(1, len(bigram_chars) + 1)
        adjacency = np.zeros((len(bigram_chars) + 1, len(bigram_chars) + 1), bool)
        adjacency[tuple(char_to_index[self.neighbours.T])] = True
        return char_to_symbol, char_to_index, adjacency

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        char_to_symbol, char_to_index, adjacency = self._lookups
        chars, bounds = code_points([text and f" {text}" for text in texts], closing="")
        chars = np.where(chars == ord(" "), np.uint32(ord(SPACE_MARKER)), chars)
        char_indices = char_to_index.take(chars)
        is_split = np.ones(len(chars) + 1, bool)
        is_split[1:-1] = ~adjacency.take(
            char_indices[:-1] * len(adjacency) + char_indices[1:]
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(splits * chars.itemsize), pa.py_buffer(chars)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        segments = segments.dictionary_encode()
        unique_indices = np.empty(len(segments.dictionary), np.int64)
        unique_indices[segments.indices.to_numpy()] = np.arange(len(segments))
        lengths = splits[unique_indices + 1] - splits[unique_indices]
        symbols = char_to_symbol[
            chars[arrays.concat_ranges(splits[unique_indices], lengths)]
        ]

        encoded = self._with_bytes(
            *self.merges.apply(symbols, arrays.lengths_to_offsets(lengths))
        )
        offsets, ids = arrays.from_lists(encoded.take(segments.indices))
        return arrays.to_list_array(offsets[np.searchsorted(splits, bounds)], ids)

    def _with_bytes(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        is_unknown = symbols >= self.size
        chars = (symbols[is_unknown] - self.size).astype("<u4")
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars, side="right"
        )
        ids = np.repeat(symbols, widths)
        utf8 = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(is_unknown, widths)] = self.byte_ids[utf8]
        return arrays.to_list_array(arrays.lengths_to_offsets(widths)[offsets], ids)

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        offsets, ids = arrays.from_lists(encoded)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"Ids must lie between 0 and {self.size - 1}")
        ids, visible = ids.copy(), np.flatnonzero(self.is_visible[ids])
        first_visible = np.append(visible, len(ids))[visible.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self.size
        joined = pc.binary_join(
            arrays.to_list_array(offsets, self.surfaces.take(ids)), b""
        )
        codecs.register_error("replace-each-byte", _replace_one_byte)
        return [data.decode(errors="replace-each-byte") for data in joined.to_pylist()]


def _replace_one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return (
        "" if error.object[error.start] == _CONTROL_BYTE else "\ufffd"
    ), error.start + 1


def validate_batch(
    sp: sentencepiece.SentencePieceProcessor,
    texts: list[str],
    encoded: pa.ListArray,
    decoded: list[str] | None = None,
) -> None:
    """Raise ``ValueError`` if the token ids or decoded texts differ from sentencepiece's output."""
    expected = sp.encode(texts, out_type="numpy", num_threads=1)
    offsets, ids = arrays.from_lists(encoded)
    if not all(map(np.array_equal, expected, np.split(ids, offsets[1:-1]))):
        raise ValueError("The ids differ from those of the sentencepiece library")
    if decoded is not None and decoded != [
        sp.decode(token_ids) or "" for token_ids in expected
    ]:
        raise ValueError(
            "The decoded texts differ from those of the sentencepiece library"
        )


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    decode: bool = False,
    check: bool = True,
    keep: Sequence[str] = ID,
) -> DataFrame:
    """Encode each full text as token ``ids``, adding the ``decoded`` text if ``decode`` is set.

    Null and empty texts produce no ids and decode to an empty string. With ``check``, any mismatch
    with sentencepiece fails the job; this triples the cost, so disable it for a trusted model.
    Each text is held fully in memory, in several arrays with one entry per character.
    """
    model = read_vocabulary(model_path, PIECE_MODEL_FILE)
    codec = PieceCodec(model)

    def make_encoder() -> TextFunction:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model) if check else None

        def encode(chunk: pa.Array) -> list:
            texts = chunk.to_pylist()
            encoded = codec.encode(texts)
            decoded = codec.decode(encoded) if decode else None
            if check:
                validate_batch(sp, texts, encoded, decoded)
            return [encoded, decoded] if decode else [encoded]

        return encode

    output_schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return map_texts(docs, make_encoder, output_schema, keep, _CHUNK_BYTES)


def decode_documents(
    encoded: DataFrame, model_path: str | None = None, keep: Sequence[str] = ID
) -> DataFrame:
    """Decode each row's token ``ids`` into a ``text`` column.

    Null lists, null ids and control ids produce no text, and each invalid UTF-8 byte becomes
    U+FFFD. An id outside the vocabulary fails the job, since it indicates the wrong model.
    """
    codec = PieceCodec(read_vocabulary(model_path, PIECE_MODEL_FILE))
    keep_cols = [name for name in keep if name not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(codec.decode(batch["ids"]), pa.string())
            yield batch.select(keep_cols).append_column("text", texts)

    schema = StructType([*encoded.select(*keep_cols).schema]).add("text", "string")
    return map_batches(
        encoded.select(*keep_cols, F.array_compact("ids").alias("ids")), decode, schema
    )
