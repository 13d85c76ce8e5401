"""Load vocabulary files for public tokenizers."""

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import tiktoken
from pyspark.sql import SparkSession

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Standard byte-level pre-tokenization. Consuming whitespace in blocks matches the same text and
# keeps the regex stack small on very long whitespace runs.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the TOKENIZER_DIR directory.

    The file is read on the driver, so executors do not need a copy.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def make_byte_tokenizer_factory(
    spark: SparkSession, ranks_path: str | None = None, reserved: Sequence[str] = ()
) -> Callable[[], tiktoken.Encoding]:
    """Return a factory that builds a byte-level BPE tokenizer from a rank file, once per process.

    The ``reserved`` special tokens are assigned consecutive IDs after the vocabulary, in order.
    """
    vocab_broadcast = spark.sparkContext.broadcast(
        {"file": read_vocabulary(ranks_path, BYTE_RANKS_FILE)}
    )

    def get_tokenizer() -> tiktoken.Encoding:
        cache = vocab_broadcast.value
        if "encoding" not in cache:
            lines = map(bytes.split, cache["file"].splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            special_tokens = {
                text: idx for idx, text in enumerate(reserved, max(ranks.values()) + 1)
            }
            cache["encoding"] = tiktoken.Encoding(
                "corpus",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )
        return cache["encoding"]

    return get_tokenizer
