"""Format conversations as token sequences with a loss mask.

Each turn is rendered as ``<turn>role<says>text</turn>``. Role and text are tokenized separately and
the three markers are inserted as special token ids, so no token crosses a mask boundary and input
text cannot inject a marker. Literal markers are backslash-escaped to keep the output unambiguous.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitedelta.llm import arrays
from sitedelta.llm.batches import map_rows, iter_text_chunks
from sitedelta.llm.vocabularies import make_byte_tokenizer_factory
from sitedelta.operators.skew import join_lookup, range_partitioned_running_totals
from sitedelta.sources.scratch import materialize

MARKERS = OPENING, BODY, CLOSING = "<turn>", "<says>", "</turn>"
SEQUENCE_TOKENS = 8192
BLOCK_TURNS = 1024

_MARKER_LOOKAHEAD = rf"(?=\\*+(?:{'|'.join(marker[1:] for marker in MARKERS)}))"
_TO_ESCAPE = re.compile(f"<{_MARKER_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_MARKER_LOOKAHEAD}")
_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 3
_TOKEN_COLUMNS = "input_ids array<int>, loss_mask array<boolean>"
_SEQUENCE_COLUMNS = f"part long, whole boolean, {_TOKEN_COLUMNS}"
_AUDIT_COLUMNS = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, loss_tokens long"""


def escape(text: str) -> str:
    """Insert a backslash after the ``<`` of every marker, including already escaped markers."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPED.sub("<", text)


def _tokenize_turns(
    tokenizer: tiktoken.Encoding, roles: list[str], texts: list[str], trained_role: str
) -> list[np.ndarray]:
    """Return a two-row array for each turn: token ids in row 0 and the loss mask in row 1."""
    opening, body, closing = (
        [tokenizer.encode_single_token(marker)] for marker in MARKERS
    )
    role_tokens = {role: tokenizer.encode_ordinary(escape(role)) for role in set(roles)}
    segments = []
    for role, text in zip(roles, texts):
        segments += (
            opening,
            role_tokens[role],
            body,
            tokenizer.encode_ordinary(escape(text)),
            closing,
        )
    offsets, ids = arrays.from_lists(pa.array(segments, pa.list_(pa.int32())))
    trained_indices = np.flatnonzero([role == trained_role for role in roles])
    trained_indices = trained_indices * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[offsets[trained_indices]] += 1
    mask_deltas[offsets[trained_indices + 1]] -= 1
    tokens = np.stack((ids, mask_deltas.cumsum(dtype=np.int8)))
    return np.split(tokens, offsets[_SEGMENTS_PER_TURN:-1:_SEGMENTS_PER_TURN], axis=1)


def _split_into_sequences(
    turns: Iterable[np.ndarray], max_length: int
) -> Iterator[tuple[np.ndarray, bool]]:
    """Concatenate turns and yield ``(sequence, is_last)`` chunks of up to ``max_length`` tokens."""
    buffer, size = [], 0
    for tokens in turns:
        buffer.append(tokens)
        size += tokens.shape[1]
        if size > max_length:
            *full_sequences, remainder = np.split(
                np.hstack(buffer), range(max_length, size, max_length), axis=1
            )
            yield from ((sequence, False) for sequence in full_sequences)
            buffer, size = [remainder], remainder.shape[1]
    yield np.hstack(buffer), True


def _map_conversation_rows(
    df: DataFrame,
    make_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    columns_ddl: str,
) -> DataFrame:
    """Stream each partition through ``make_rows``, producing ``conv_id`` plus ``columns_ddl``."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns_ddl)])
    return map_rows(df, make_rows, schema)


def _split_by_prefix_sums(
    encoded_df: DataFrame, order_by: list, max_length: int
) -> DataFrame:
    """Build sequences from tokenized turns that are distributed across tasks.

    A running token count determines which sequences each turn overlaps. Turns are sliced at the
    sequence boundaries, and the slices are grouped by sequence.
    """
    size = F.size("input_ids")
    start = F.col("start")
    part = F.col("part")
    # Duplicate turns are interchangeable; a row id lets many duplicates be split across partitions.
    numbered_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )
    offsets_df = range_partitioned_running_totals(
        numbered_df, ["conv_id"], [*order_by, "row"], end=size
    )
    parts = F.sequence(
        F.expr(f"start div {max_length}"), F.expr(f"(end - 1) div {max_length}")
    )
    slice_offset = F.greatest(part * max_length - start, F.lit(0))
    slice_length = F.least((part + 1) * max_length - start, size) - slice_offset
    token_columns = StructType.fromDDL(_TOKEN_COLUMNS).names
    slices = (
        F.slice(name, (slice_offset + 1).cast("int"), slice_length.cast("int"))
        for name in token_columns
    )
    turn_slice = F.struct(
        start, *(values.alias(name) for name, values in zip(token_columns, slices))
    )
    sequences_df = (
        offsets_df.withColumn("start", F.col("end") - size)
        .withColumn("part", F.explode(parts))
        .groupBy("conv_id", part)
        .agg(F.sort_array(F.collect_list(turn_slice)).alias("pieces"))
    )
    tokens = (F.flatten(F.col("pieces")[name]).alias(name) for name in token_columns)
    return sequences_df.select("conv_id", part, F.lit(False).alias("whole"), *tokens)


def format_conversations(
    turns: DataFrame,
    ranks_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    trained_role: str = "assistant",
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Tokenize each conversation into sequences of ``input_ids`` and ``loss_mask``.

    Nothing is truncated: a conversation that exceeds one sequence has ``whole`` set to false and
    continues in the next ``part``. Every part except the last is full. The mask covers exactly the
    text of ``trained_role``. Typical conversations need one shuffle. Those with more turns than
    both ``block_turns`` and a sequence's capacity are split across tasks, with identical output.

    Turns are ordered by ``turn`` (nulls last), role and text. Duplicate rows are kept. A null role
    or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    if sequence_tokens < 1 or block_turns < 1:
        raise ValueError(
            "A sequence must hold at least one token, and a block one turn"
        )
    get_tokenizer = make_byte_tokenizer_factory(turns.sparkSession, ranks_path, MARKERS)

    def iter_tokenized_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, texts in iter_text_chunks(batches):
            columns = [
                *(column.to_pylist() for column in rows.columns[:-1]),
                texts.to_pylist(),
            ]
            yield from zip(
                *columns, _tokenize_turns(get_tokenizer(), *columns[-2:], trained_role)
            )

    def encode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (*turn, ids, mask == 1)
            for *turn, (ids, mask) in iter_tokenized_turns(batches)
        )

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conv_turns in groupby(
            iter_tokenized_turns(batches), itemgetter(0)
        ):
            sequences = _split_into_sequences(
                map(itemgetter(-1), conv_turns), sequence_tokens
            )
            for part, ((ids, mask), is_last) in enumerate(sequences):
                yield conv_id, part, part == 0 and is_last, ids, mask == 1

    def format_by_conversation(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("conv_id").sortWithinPartitions("conv_id", *order_by)
        return _map_conversation_rows(
            sorted_df.select("conv_id", "role", "text"),
            build_sequences,
            _SEQUENCE_COLUMNS,
        )

    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    filled_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    turns = turns.select("conv_id", "turn", *filled_columns)
    keyed_df = turns.withColumn("conversation", F.struct("conv_id"))
    is_long = F.col("count") > max(block_turns, sequence_tokens // len(MARKERS))
    hot_keys_df = materialize(
        keyed_df.groupBy("conversation").count().filter(is_long).drop("count")
    )
    if hot_keys_df.isEmpty():
        return format_by_conversation(turns)
    skewed_df, regular_df = (
        join_lookup(keyed_df, hot_keys_df, ["conversation"], how)
        for how in ("semi", "anti")
    )
    schema = StructType([*turns.schema, *StructType.fromDDL(_TOKEN_COLUMNS)])
    encoded_df = map_rows(skewed_df.select(turns.columns), encode_turns, schema)
    return format_by_conversation(regular_df).union(
        _split_by_prefix_sums(encoded_df, order_by, sequence_tokens)
    )


def _iter_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *metadata, ids, mask = batch.columns
        token_arrays = (
            np.split(values, offsets[1:-1])
            for offsets, values in map(arrays.from_lists, (ids, mask))
        )
        yield from zip(*(column.to_pylist() for column in metadata), *token_arrays)


def _audit_conversation(
    tokenizer: tiktoken.Encoding, sequences: Iterable[tuple]
) -> tuple:
    """Decode one conversation and compute its counts and digests, buffering one turn at a time."""
    closing_id = tokenizer.encode_single_token(CLOSING)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts, buffer = np.zeros(5, np.int64), []
    for *_, part_ids, part_mask in sequences:
        turn_boundaries = np.flatnonzero(part_ids == closing_id) + 1
        *closed_segments, remainder = np.split(
            np.stack((part_ids, part_mask)), turn_boundaries, axis=1
        )
        for segment in closed_segments:
            (ids, mask), buffer = np.hstack([*buffer, segment]), []
            rendered = tokenizer.decode(ids.tolist())
            role, text = (
                rendered.removeprefix(OPENING).removesuffix(CLOSING).split(BODY)
            )
            loss_text = unescape(tokenizer.decode(ids[mask == 1].tolist()))
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            loss_hash.update(loss_text.encode())
            counts += (1, len(loss_text), len(rendered), len(ids), mask.sum())
        buffer.append(remainder)
    n_turns, loss_chars, *sizes = counts.tolist()
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *sizes


def audit_conversations(
    sequences: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Compute counts and SHA-256 digests of decoded sequences for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text selected by the loss mask. Single-sequence conversations need no
    shuffle. The rest are repartitioned by ``conv_id`` and each is streamed through one task,
    because a digest must be computed sequentially.
    """
    get_tokenizer = make_byte_tokenizer_factory(
        sequences.sparkSession, ranks_path, MARKERS
    )

    def audit_single_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *metadata, is_whole, ids, mask in _iter_sequences(batches):
            if is_whole:
                yield *metadata, is_whole, None, None, _audit_conversation(
                    get_tokenizer(), [(ids, mask)]
                )
            else:
                yield *metadata, is_whole, ids, mask, None

    def audit_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, conv_sequences in groupby(_iter_sequences(batches), itemgetter(0)):
            yield conv_id, *_audit_conversation(get_tokenizer(), conv_sequences)

    sequences = sequences.select(
        "conv_id", *StructType.fromDDL(_SEQUENCE_COLUMNS).names
    )
    columns_ddl = f"{_SEQUENCE_COLUMNS}, audit struct<{_AUDIT_COLUMNS}>"
    first_pass_df = materialize(
        _map_conversation_rows(sequences, audit_single_part, columns_ddl)
    )
    parts_df = first_pass_df.filter("NOT whole").drop("audit").repartition("conv_id")
    parts_df = parts_df.sortWithinPartitions("conv_id", "part")
    multipart_audit_df = _map_conversation_rows(
        parts_df, audit_multipart, _AUDIT_COLUMNS
    )
    return (
        first_pass_df.filter("whole")
        .select("conv_id", "audit.*")
        .union(multipart_audit_df)
    )
