"""Detect benchmark questions in a corpus, even when numbers, names and units have changed.

Documents and items are normalized to templates with typed placeholders, and their token windows are
joined by hash. Windows at the same offset form a passage, which counts only if its slots were
substituted consistently: a name must have the same replacement throughout. Windows are also joined
as plain lowercase words to catch copies with different capitalization.

Items that are identical in a view (template or words) share one *form*. Candidate pairs come only
from windows covering a form's distinctive (``own``) tokens. Widely shared windows are then looked
up at the same offset. Boilerplate, such as an instruction that starts every item, therefore
generates no candidate pairs and is not a leak by itself.
"""

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.llm import slots, windows
from sitedelta.llm.batches import map_texts
from sitedelta.llm.lookups import pack_rows, row_key
from sitedelta.llm.windows import MatchConfig
from sitedelta.operators.skew import join_lookup
from sitedelta.sources.scratch import materialize

log = logging.getLogger(__name__)

# The Bloom filter takes 0.5 to 32 MiB.
_FEWEST_FILTER_WORDS = 1 << 16
_MOST_FILTER_WORDS = 1 << 22


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    canonicalise = slots.Canonicaliser()

    def extract_forms(texts: pa.Array) -> list:
        return [windows.item_forms(canonicalise(texts.to_pylist()), matching)]

    distinct_df = benchmark.select("item_id", "text").distinct()
    return map_texts(
        distinct_df, lambda: extract_forms, windows.ITEM_COLUMNS, ["item_id"], 1 << 16
    )


def unsearchable_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``item_id`` of items that cannot match because they have no letters or digits."""
    return (
        _prepare_benchmark_items(benchmark, matching)
        .filter(F.size("forms") == 0)
        .select("item_id")
    )


def _group_by_form(items_df: DataFrame) -> DataFrame:
    """Return one row per form, with its item count and smallest ``item_id`` (nulls last)."""
    exploded_df = items_df.select("item_id", F.explode("forms").alias("own"))
    first_item = F.min(
        F.struct(F.isnull("item_id").alias("unnamed"), "item_id", "own")
    ).alias("first")
    grouped_df = exploded_df.groupBy("own.form").agg(
        F.count("*").alias("n_items"), first_item
    )
    return materialize(grouped_df.select("n_items", "first.item_id", "first.own.*"))


def _covered_positions(start: Column) -> Column:
    return F.sequence(start, start + F.col("width") - 1)


def _build_benchmark_windows(forms: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each form's windows with the distinctive token positions (``own``) they cover.

    A position's frequency is that of the most widely shared window covering it. If all positions
    in a form are common, the least frequent ones are treated as distinctive.
    """
    windows_df = forms.select("form", "shape", "width", F.inline("windows"))
    frequencies_df = windows_df.groupBy("hash").agg(
        F.count_distinct("shape").alias("sharers")
    )
    position_frequency = F.max("sharers").over(Window.partitionBy("form", "place"))
    min_frequency = F.min("commonness").over(Window.partitionBy("form"))
    is_distinctive = F.col("commonness") <= F.greatest(
        min_frequency, F.lit(matching.max_sharers)
    )
    return materialize(
        join_lookup(windows_df, frequencies_df, ["hash"])
        .repartition("form")
        .withColumn("place", F.explode(_covered_positions(F.col("at"))))
        .withColumn("commonness", position_frequency)
        .withColumn("own", F.when(is_distinctive, F.col("place")))
        .groupBy("form", "width", "hash", "at", "slots")
        .agg(F.collect_list("own").alias("own"))
    )


def _build_bloom_filter(asked: DataFrame) -> np.ndarray:
    """Build a size-bounded Bloom filter to prune windows before the join (no false negatives)."""
    size = min(
        max(1 << asked.count().bit_length(), _FEWEST_FILTER_WORDS), _MOST_FILTER_WORDS
    )
    bit_positions = (
        (F.shiftrightunsigned("hash", n) % 64).cast("int")
        for n in windows.BLOOM_FILTER_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    word_masks = asked.groupBy(F.pmod("hash", size)).agg(F.bit_or(mask)).toArrow()
    bloom = np.zeros(size, np.int64)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom.view(np.uint64)


def _find_candidate_windows(
    docs: DataFrame, forms: DataFrame, asked: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the document windows that pass the benchmark's Bloom filter."""
    widths = dict(forms.groupBy("view").agg(F.collect_set("width")).collect())
    widths = widths or {slots.WORDS: [matching.window]}
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(asked))
    canonicalise = slots.Canonicaliser()

    def extract_windows(texts: pa.Array) -> list:
        templates = canonicalise(texts.to_pylist())
        return [windows.document_windows(templates, widths, matching, bloom.value)]

    keyed_df = docs.select(row_key().alias("key"), "text")
    windows_df = map_texts(
        keyed_df, lambda: extract_windows, windows.DOCUMENT_COLUMNS, ["key"]
    )
    return materialize(windows_df.select("key", F.inline("windows")))


def _match_windows(found: DataFrame, asked: DataFrame) -> DataFrame:
    """Join document and benchmark windows at each ``offset`` where a distinctive window matches."""
    asked = asked.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    seeds_df = join_lookup(found, asked.filter(F.size("own") > 0), ["hash"])
    seeds_df = materialize(
        seeds_df.withColumn("offset", F.col("at") - F.col("item_at"))
    )
    passages_df = seeds_df.select("key", "form", "offset").distinct()
    expected_df = join_lookup(passages_df, asked.filter(F.size("own") == 0), ["form"])
    expected_df = expected_df.withColumn("at", F.col("offset") + F.col("item_at"))
    return seeds_df.unionByName(expected_df.join(found, ["key", "at", "hash"]))


def _substitution_consistency(pairs: Column) -> Column:
    """Return the fraction of slots remaining after subtracting substitution conflicts.

    Each additional replacement for the same value is a conflict. Different names or units that
    share a replacement also conflict, but different numbers may map to the same value.
    """

    def count_distinct(min_kind: int, *fields: str) -> Column:
        filtered_pairs = F.filter(pairs, lambda pair: pair["kind"] >= min_kind)
        hashes = F.transform(
            filtered_pairs, lambda pair: F.xxhash64(*(pair[name] for name in fields))
        )
        return F.size(F.array_distinct(hashes))

    one_to_many = count_distinct(slots.NUMBER, "value", "found") - count_distinct(
        slots.NUMBER, "value"
    )
    many_to_one = count_distinct(slots.NAME, "value", "found") - count_distinct(
        slots.NAME, "found"
    )
    return 1 - (one_to_many + many_to_one) / F.greatest(
        count_distinct(slots.NUMBER, "at"), F.lit(1)
    )


def _leaks(
    matches: DataFrame, forms: DataFrame, asked: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return one row per pair of document ``key`` and form that meets the match thresholds."""

    def collect_union(values: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(values)))

    def estimate_words(count_column: str) -> Column:
        return F.col(count_column) * F.col("n_words") / F.col("n_tokens")

    def meets_threshold(count_column: str, total_tokens: Column) -> Column:
        coverage = F.try_divide(count_column, total_tokens)
        return (estimate_words(count_column) >= matching.min_words) | (
            coverage >= matching.min_coverage
        )

    substitutions = F.zip_with(
        "item_slots", "slots", lambda a, b: a.withField("found", b["value"])
    )
    span = F.min("start").alias("start"), F.max("end").alias("end")
    match_stats_df = (
        matches.groupBy("key", "form", "offset")
        .agg(
            F.flatten(F.collect_set(substitutions)).alias("pairs"),
            collect_union(_covered_positions(F.col("item_at"))).alias("matched"),
            collect_union("own").alias("own"),
            *span,
        )
        .filter(_substitution_consistency(F.col("pairs")) >= matching.min_consistency)
        .groupBy("key", "form")
        .agg(
            *(F.size(collect_union(name)).alias(name) for name in ("matched", "own")),
            *span,
        )
    )
    n_common = F.size(
        collect_union(F.array_except(_covered_positions(F.col("at")), "own"))
    ).alias("n_common")
    form_sizes_df = forms.drop("windows").join(
        asked.groupBy("form").agg(n_common), "form"
    )
    has_distinctive_match = meets_threshold(
        "own", F.col("n_tokens") - F.col("n_common")
    )
    # A few distinctive words are weak evidence unless enough of the full item also matches.
    has_context = (F.col("own") >= matching.window) | meets_threshold(
        "matched", F.col("n_tokens")
    )
    return (
        join_lookup(materialize(match_stats_df), form_sizes_df, ["form"])
        .filter(has_distinctive_match & has_context)
        .withColumn("matched_words", F.ceil(estimate_words("matched")).cast("int"))
        .withColumn("coverage", F.col("matched") / F.col("n_tokens"))
        .withColumn("reparameterised", F.col("view") == slots.TEMPLATE)
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per contaminated document ``key``, with the number of leaked items.

    Each row describes the item with the highest coverage: ``item_id``, ``matched_words``,
    ``coverage``, whether the passage was ``reparameterised``, and its ``start`` and ``end`` in code
    points. Items shorter than a window must match in full. Scripts without spaces are tokenized by
    character. Unsearchable items, such as nulls, are counted in a warning. Duplicate rows in either
    input count once. Each text is held fully in memory, at about 50 bytes per character.
    """
    items_df = materialize(_prepare_benchmark_items(benchmark, matching))
    if n_unsearchable := items_df.filter(F.size("forms") == 0).count():
        log.warning(
            "%d benchmark items have no letter or digit; see unsearchable_items",
            n_unsearchable,
        )
    forms = _group_by_form(items_df)
    item_windows_df = _build_benchmark_windows(forms, matching)
    leaks_df = _leaks(
        _match_windows(
            _find_candidate_windows(docs, forms, item_windows_df, matching),
            item_windows_df,
        ),
        forms,
        item_windows_df,
        matching,
    )
    leak = F.struct(
        "item_id", "matched_words", "coverage", "reparameterised", "start", "end"
    )
    sort_key = F.struct(
        -F.col("coverage"), "reparameterised", F.isnull("item_id"), leak.alias("leak")
    )
    # A verbatim match also matches its template, so avoid counting the item in both views.
    view_filters = F.col("reparameterised"), ~F.col("reparameterised")
    counts_by_view = (
        F.sum(F.when(view_filter, F.col("n_items"))) for view_filter in view_filters
    )
    return (
        leaks_df.groupBy("key", "template")
        .agg(
            F.greatest(*counts_by_view).alias("n_items"), F.min(sort_key).alias("worst")
        )
        .groupBy("key")
        .agg(F.sum("n_items").alias("n_items"), F.min("worst").alias("worst"))
        .select("key", "n_items", "worst.leak.*")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, leaked item count and highest-coverage item.

    Ties prefer a verbatim match, then the smaller item id. Clean documents, including null and
    empty texts, have a zero count and null match columns. Each row is evaluated on its own text,
    even if its id is null or duplicated.
    """
    leaks_df = find_leaks(docs, benchmark, matching)
    keys_df = materialize(docs.select(row_key().alias("key")))
    return join_lookup(keys_df, leaks_df, ["key"], "left").select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *leaks_df.drop("key", "n_items").columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    contaminated_keys_df = find_leaks(docs, benchmark, matching).select("key")
    return join_lookup(pack_rows(docs), contaminated_keys_df, ["key"], "anti").select(
        "row.*"
    )
