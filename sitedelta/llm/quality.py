"""A document quality classifier based only on surface statistics of the full text."""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitedelta.llm import arrays
from sitedelta.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from sitedelta.llm.batches import ID, map_texts
from sitedelta.llm.words import Words, split_on_whitespace, utf8_bytes
from sitedelta.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 50_000

_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:?",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "words_per_line",
    *(f"{name}_share" for name in _BYTE_CLASSES),
)


def _count_repeats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of duplicate hashes and the highest hash frequency for each text."""
    rows = arrays.row_indices(counts)
    row_bits = len(counts).bit_length()
    keys = np.sort(rows.view(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    run_starts = np.flatnonzero(arrays.is_run_start(keys))
    max_frequency = np.zeros(len(counts), np.int64)
    np.maximum.at(
        max_frequency, rows[run_starts], np.diff(run_starts, append=len(keys))
    )
    return counts - np.bincount(rows[run_starts], minlength=len(counts)), max_frequency


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    data, bounds = utf8_bytes(texts)
    words = split_on_whitespace(data, bounds)
    lines = Words.find(data, bounds, data != 0x0A)
    word_lengths = words.ends - words.starts
    n_words = words.counts()
    n_trigrams = np.maximum(n_words - 2, 0)
    trigrams = arrays.hash_windows(words.hashes, 3)[
        arrays.window_starts(words.offsets, 3)
    ]
    n_repeated_words, top_word_count = _count_repeats(words.hashes, n_words)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(word_values, words.offsets)

    def count_bytes(charset: bytes) -> np.ndarray:
        in_charset = np.isin(np.arange(256), list(charset))
        return np.diff(np.searchsorted(np.flatnonzero(in_charset.take(data)), bounds))

    ratios = (
        (np.log1p(n_words), 1),
        (sum_per_text(word_lengths), n_words),
        (sum_per_text(word_lengths <= 3), n_words),
        (sum_per_text(word_lengths >= 12), n_words),
        (n_words - n_repeated_words, n_words),
        (top_word_count, n_words),
        (sum_per_text(~arrays.is_run_start(words.hashes, words.rows())), n_words),
        (_count_repeats(trigrams, n_trigrams)[0], n_trigrams),
        (_count_repeats(lines.hashes, lines.counts())[0], lines.counts()),
        (n_words, lines.counts()),
        *(
            (count_bytes(charset), sum_per_text(word_lengths))
            for charset in _BYTE_CLASSES.values()
        ),
    )
    return np.column_stack([num / np.maximum(denom, 1) for num, denom in ratios])


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return [arrays.to_list_array(offsets, extract_text_features(texts).ravel())]


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier for ``labels.quality`` on at most ``max_rows`` labelled documents.

    Documents are sampled by id hash, so the model is independent of row order. ``max_rows`` caps
    both the broadcast labels and the feature rows collected to the driver. Labels other than 0 and
    1, or without a matching document, are ignored. Conflicting labels for an id resolve to the
    lower one, and duplicate rows count once.

    A single-class model would reject or accept everything, so a label table with only one class
    raises ``ValueError``. If only the given documents lack a class, or there are no labels, a
    warning is logged and every score is 0.5, which accepts all documents.
    """

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)

    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = F.broadcast(materialize(sample_by_hash(doc_labels)))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_df = map_texts(
        labelled,
        lambda: _extract_feature_lists,
        "features array<double>",
        doc_labels.columns,
    )
    sample = sample_by_hash(features_df.distinct()).toArrow()
    classes = sample["label"].unique()
    if len(classes) == 1 and valid_labels.select("quality").distinct().count() == 1:
        raise ValueError(
            f"All quality labels are {classes[0]}; the classifier needs both 0 and 1"
        )
    if len(classes) < 2:
        log.warning(
            "The documents do not have both quality labels, so none will be rejected"
        )
        return AdditiveModel(0.0, ())
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, sample["label"].to_numpy(), boosting_config)


def score_quality(
    docs: DataFrame, model: AdditiveModel, keep: Sequence[str] = ID
) -> DataFrame:
    """Compute each document's ``score`` (0 to 1) and ``predicted`` label (1 if ``score >= 0.5``).

    Null, empty and blank texts are scored with an all-zero feature vector. Each text is held fully
    in memory, in a few arrays of its length, and its words are sorted.
    """

    def score(texts: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(extract_text_features(texts))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, lambda: score, "score double, predicted int", keep)
