"""Prefilter a large stored table by a batch's keys before any shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_RANGES = 32
_MAX_BLOOM_WORDS = 1 << 21
_BIT_SHIFTS = (46, 52, 58)


def build_range_predicate(batch: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges that cover all the batch's numeric values in ``column``.

    It is pushed down to the Parquet scan, which skips files and pages outside all ranges.
    """
    value = F.col(column)
    low, high = batch.agg(F.min(value), F.max(value)).first()
    if low is None:
        return F.lit(False)
    bucket = F.floor(
        (value.cast("double") - float(low)) / float(high - low + 1) * _NUM_RANGES
    )
    ranges = (
        batch.dropna(subset=[column])
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    data_type = batch.schema[column].dataType
    bounds = ([F.lit(bound).cast(data_type) for bound in row[1:]] for row in ranges)
    return reduce(or_, (value.between(*pair) for pair in bounds))


def bloom_prefilter(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter stored rows with a Bloom filter of the batch's keys; false positives are possible.

    The filter is a table of at most 2^21 64-bit words, regardless of batch size.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, _MAX_BLOOM_WORDS).alias("filter_word")
    offsets = (
        (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
        for shift in _BIT_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = batch.groupBy(word_index).agg(F.bit_or(mask).alias("filter_bits"))
    joined = stored.select("*", word_index).join(
        F.broadcast(bloom_filter), "filter_word"
    )
    return joined.filter(F.col("filter_bits").bitwiseAND(mask) == mask).select(
        *stored.columns
    )
