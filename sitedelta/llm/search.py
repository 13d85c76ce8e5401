"""Exact BM25 search that tokenizes only a few candidate documents per query.

1. Encode each document as a Bloom filter signature, stored in bit-sliced segments.
2. Compute an upper bound on every document's score from weighted sums of the query's bit slices.
3. Score the documents with the highest bounds (the seeds) exactly. Their k-th best score is the
   pruning threshold: a lower bound on the k-th best score in the corpus.
4. Rescore every document whose upper bound reaches the threshold; no other can be in the top k.
   Bloom filter false positives therefore cost time but never change the results.

Scores are integers, so they do not depend on summation order.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitedelta.llm import arrays, signatures
from sitedelta.llm.batches import map_batches, map_texts, iter_text_chunks
from sitedelta.llm.lookups import checksum, row_key
from sitedelta.llm.signatures import (
    TERM_FREQUENCY_LEVELS,
    Postings,
    BitSlices,
    split_terms,
)
from sitedelta.operators.sieve import bloom_prefilter
from sitedelta.operators.skew import join_lookup, shares, top_k
from sitedelta.sources.scratch import (
    materialize,
    scratch_folder,
    materialize_and_check_size,
)
from sitedelta.sources.tables import write_table

TOP_K = 20
QUERY_BLOCK_BYTES = 4 << 20

_CHUNK_BYTES = 2 << 20
_BYTES_PER_QUERY_TERM = 128
_TERMS_PER_BATCH = 256
_SEEDS_PER_RESULT = 2
_MAX_IMPACT = 1_000_000
# Impact upper bounds are quantized (rounded up) to this step size so that they fit in a byte.
_IMPACT_STEP = 4000


@dataclass(frozen=True)
class CorpusStats:
    """Non-empty document count and total token count, used for BM25 with k1=1.2 and b=0.25."""

    documents: int
    terms: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return length norms: 100 for an average-length document, higher for longer ones."""
        relative_lengths = (
            25 * n * self.documents // self.terms for n in lengths.tolist()
        )
        return 75 + np.fromiter(relative_lengths, np.int64, len(lengths))

    def weight(self, holders: int) -> int:
        """Return the IDF, scaled by 1000, of a term with document frequency ``holders``."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def compute_impact_scores(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Compute the BM25 term frequency component, scaled to saturate at one million."""
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + 12 * norms)


@dataclass(frozen=True)
class SignatureIndex:
    """Signature ``segments`` and partial document frequencies (``holders``) to sum by term."""

    segments: DataFrame
    holders: DataFrame

    def save(self, path: str) -> None:
        """Write the index to a new directory for later searches over the same documents."""
        doc_freqs = self.holders.groupBy("term").agg(F.sum("holders").alias("holders"))
        doc_freqs.sortWithinPartitions("term").write.parquet(f"{path}/holders")
        self.segments.write.parquet(f"{path}/segments")

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> "SignatureIndex":
        """Load and combine the indexes that ``save`` wrote to the given paths.

        Signatures are independent of each other, so a growing corpus can be indexed incrementally.
        """
        table_paths = (
            [f"{path}/{name}" for path in paths] for name in ("segments", "holders")
        )
        return cls(*(spark.read.parquet(*folders) for folders in table_paths))

    def is_of(self, docs: DataFrame) -> bool:
        """Return whether the index covers exactly these ids and texts, including duplicates."""
        return checksum(self.segments.select(F.explode("keys"))) == checksum(
            _select_keyed_texts(docs)[["key"]]
        )

    def corpus(self) -> CorpusStats:
        """Compute corpus statistics over all indexed documents."""
        lengths = self.segments.select(F.explode("lengths").alias("n")).where(
            F.col("n") > 0
        )
        return CorpusStats(
            *lengths.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("key"), "text")


def _build_index_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, pa.Array]]:
    """Yield each chunk's document frequencies, and segments of signatures buffered by width."""

    def to_list_row(values: pa.Array | np.ndarray) -> pa.Array:
        return arrays.to_list_array(np.array([0, len(values)]), values)

    def build_segment(signature_table: pa.Table) -> dict[str, pa.Array]:
        columns = {
            f"{name}s": to_list_row(signature_table[name].combine_chunks())
            for name in ("key", "length")
        }
        return columns | {
            "slices": pa.array(
                [signatures.to_bit_slices(signature_table["signature"].to_pylist())]
            )
        }

    buffers_by_width = defaultdict(list)
    for rows, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        offsets, terms = split_terms(texts)
        lengths = np.diff(offsets)
        terms = terms.dictionary_encode()
        postings = Postings.of(arrays.row_indices(lengths), terms.indices.to_numpy())
        doc_freqs = np.bincount(postings.terms)
        yield {
            "terms": to_list_row(terms.dictionary),
            "holders": to_list_row(doc_freqs),
        }
        widths, doc_signatures = signatures.build_signatures(
            postings, terms.dictionary, len(texts)
        )
        doc_signatures = pa.table(
            {"key": rows["key"], "length": lengths, "signature": doc_signatures}
        )
        for width in np.unique(widths).tolist():
            buffered = pa.concat_tables(
                [
                    *buffers_by_width.pop(width, []),
                    doc_signatures.filter(widths == width),
                ]
            )
            while len(buffered) > (capacity := signatures.segment_capacity(width)):
                yield build_segment(buffered[:capacity])
                buffered = buffered[capacity:]
            buffers_by_width[width].append(buffered)
    yield from (build_segment(buffered) for (buffered,) in buffers_by_width.values())


def build_signature_index(docs: DataFrame) -> SignatureIndex:
    """Build signatures and count document frequencies in a single pass without a shuffle."""
    keyed_df = _select_keyed_texts(docs)
    schema = StructType.fromDDL(
        f"keys array<{keyed_df.dtypes[0][1]}>, lengths array<long>, slices binary, "
        "terms array<string>, holders array<int>"
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _build_index_rows(batches):
            columns = [
                row.get(field.name, pa.nulls(1)).cast(field.type)
                for field in arrow_schema
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    index_df = materialize(map_batches(keyed_df, index_partition, schema))
    doc_freqs = index_df.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    segments = index_df.select("keys", "lengths", "slices").dropna(subset=["lengths"])
    return SignatureIndex(segments, doc_freqs)


class QueryBlock:
    """A batch of queries. Entries ``offsets[q]:offsets[q + 1]`` are the weighted terms of ``q``."""

    def __init__(self, query_terms: pa.Table, corpus: CorpusStats):
        query_terms = query_terms.sort_by("query")
        self.corpus = corpus
        self.queries, term_counts = np.unique(
            query_terms["query"].to_numpy(), return_counts=True
        )
        self.offsets = arrays.lengths_to_offsets(term_counts)
        terms = query_terms["term"].combine_chunks().dictionary_encode()
        self.vocabulary = terms.dictionary
        self.terms = terms.indices.to_numpy()
        self.places = signatures.hash_bit_positions(self.vocabulary)[:, :, self.terms]
        idf_weights = [
            corpus.weight(doc_freq) for doc_freq in query_terms["holders"].to_pylist()
        ]
        self.weights = query_terms["repeats"].to_numpy() * idf_weights

    def _spans(self) -> Iterator[list[slice]]:
        """Yield, for each query, slices that split its terms into batches of bounded size."""
        for start, end in pairwise(self.offsets.tolist()):
            yield [
                slice(*endpoints)
                for endpoints in pairwise([*range(start, end, _TERMS_PER_BATCH), end])
            ]

    def bounds(self, slices: BitSlices, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each query, an upper bound on the score of each document in a segment.

        Each term is assumed to have the maximum frequency of the highest level it may reach.
        """
        max_impacts = compute_impact_scores(
            TERM_FREQUENCY_LEVELS[1:, None] - 1, self.corpus.norms(lengths)
        )
        max_impacts = np.vstack((max_impacts, np.full(len(lengths), _MAX_IMPACT)))
        increments = np.diff(-(-max_impacts // _IMPACT_STEP), axis=0, prepend=0).astype(
            np.uint8
        )[:, None]
        for spans in self._spans():
            quantized_bounds = 0
            for span in spans:
                matches = slices.may_reach(self.places[:, :, span])
                matches *= increments
                quantized_bounds += self.weights[span].astype(float) @ matches.sum(
                    axis=0, dtype=np.uint8
                )
            yield quantized_bounds.astype(np.int64) * _IMPACT_STEP

    def scores(
        self, texts: pa.Array, rows: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute the exact BM25 score for each (text row, query index) pair."""
        offsets, terms = split_terms(texts)
        terms = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
        postings = Postings.of(
            arrays.row_indices(np.diff(offsets))[terms >= 0], terms[terms >= 0]
        )
        posting_keys = np.append(
            postings.rows << 32 | postings.terms, np.iinfo(np.int64).max
        )
        impacts = np.append(
            compute_impact_scores(
                postings.counts, self.corpus.norms(np.diff(offsets))[postings.rows]
            ),
            0,
        )
        term_counts = np.diff(self.offsets)[queries]
        scores = np.zeros(len(rows), np.int64)
        batch_ids = arrays.lengths_to_offsets(term_counts)[:-1] // _TERMS_PER_BATCH**2
        for start, end in pairwise(
            [*np.flatnonzero(arrays.is_run_start(batch_ids)), len(rows)]
        ):
            batch_term_counts = term_counts[start:end]
            entries = arrays.concat_ranges(
                self.offsets[queries[start:end]], batch_term_counts
            )
            lookup_keys = (
                np.repeat(rows[start:end], batch_term_counts) << 32
                | self.terms[entries]
            )
            positions = posting_keys.searchsorted(lookup_keys)
            term_scores = (
                self.weights[entries]
                * impacts[positions]
                * (posting_keys[positions] == lookup_keys)
            )
            scores[start:end] = arrays.row_sums(
                term_scores, arrays.lengths_to_offsets(batch_term_counts)
            )
        return scores


class _BroadcastQueryBlock(NamedTuple):
    """A broadcast query block. Only its query ids stay in driver memory."""

    queries: np.ndarray
    shared: Broadcast


def _build_query_blocks(
    queries_df: DataFrame, index: SignatureIndex, size: int
) -> Iterator[QueryBlock]:
    """Hash-partition the queries that have an indexed term into blocks of about ``size`` bytes."""

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        offsets, terms = split_terms(texts)
        return [arrays.to_list_array(offsets, terms.cast(pa.string()))]

    terms = map_texts(queries_df, lambda: tokenize, "terms array<string>", ["query"])
    terms = terms.select("query", F.explode("terms").alias("term"))
    terms = materialize(
        terms.groupBy("query", "term").agg(F.count("*").alias("repeats"))
    )
    doc_freqs = join_lookup(
        index.holders, terms.select("term").distinct(), ["term"], "semi"
    )
    doc_freqs = doc_freqs.groupBy("term").agg(F.sum("holders").alias("holders"))
    query_terms = join_lookup(terms, doc_freqs, ["term"])
    (total_bytes,) = query_terms.agg(
        F.sum(F.octet_length("term") + _BYTES_PER_QUERY_TERM)
    ).first()
    n_blocks = math.ceil((total_bytes or 0) / size)
    corpus = index.corpus()
    for block_id in range(n_blocks):
        block = query_terms.where(
            F.pmod(F.xxhash64("query"), n_blocks) == block_id
        ).toArrow()
        if len(block):
            yield QueryBlock(block, corpus)


def _iter_segment_bounds(
    batches: Iterator[pa.RecordBatch], block: QueryBlock
) -> Iterator[tuple]:
    """Yield each segment's document keys and their per-query score upper bounds."""
    for batch in batches:
        for keys, lengths, slices in zip(
            batch["keys"], batch["lengths"], batch["slices"]
        ):
            slices = BitSlices(slices.as_buffer(), len(keys))
            yield keys.values, block.bounds(slices, lengths.values.to_numpy())


def _local_top_k(
    found: Iterable[pa.Table], k: int, *tiebreakers: str
) -> list[pa.RecordBatch]:
    """Return the top ``k`` rows by ``score`` for each ``query`` within a single task."""
    sort_keys = [
        ("query", "ascending"),
        ("score", "descending"),
        *((col, "ascending") for col in tiebreakers),
    ]
    running_top_k = []
    for table in found:
        table = pa.concat_tables([*running_top_k, table]).sort_by(sort_keys)
        queries = table["query"].to_numpy()
        running_top_k = [
            table.filter(np.arange(len(table)) - queries.searchsorted(queries) < k)
        ]
    return [batch for table in running_top_k for batch in table.to_batches()]


def _merge_top_k(partial_df: DataFrame, k: int, tiebreaker: str) -> DataFrame:
    """Merge per-task top-k rows in two stages, salted so no task receives all of a query's rows."""
    sort_keys = [F.desc("score"), F.asc_nulls_last(tiebreaker)]
    salt = F.spark_partition_id() % math.isqrt(shares(partial_df.sparkSession))
    salted_top_k = top_k(
        partial_df.withColumn("lane", salt), ["query", "lane"], sort_keys, k
    )
    return top_k(salted_top_k.drop("lane"), ["query"], sort_keys, k)


def _select_seed_docs(index: SignatureIndex, block: Broadcast, count: int) -> DataFrame:
    """Select each query's top ``count`` documents by upper bound, as ``key, queries`` rows."""

    def select_top_bounds(keys: pa.Array, bounds: Iterator[np.ndarray]) -> pa.Table:
        selected = []
        for query, query_bounds in enumerate(bounds):
            rows = query_bounds.argpartition(max(len(query_bounds) - count, 0))[-count:]
            selected.append(
                np.stack((np.full_like(rows, query), query_bounds[rows], rows))
            )
        queries, scores, rows = np.hstack(selected)
        return pa.table({"query": queries, "score": scores, "key": keys.take(rows)})

    def select_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _local_top_k(
            (select_top_bounds(*s) for s in _iter_segment_bounds(batches, block.value)),
            count,
        )

    schema = f"query long, score long, key {_key_type(index)}"
    seeds = _merge_top_k(
        map_batches(index.segments, select_partition_seeds, schema), count, "key"
    )
    return seeds.groupBy("key").agg(F.collect_set("query").alias("queries"))


def _select_candidate_docs(
    index: SignatureIndex, block: Broadcast, thresholds: np.ndarray
) -> DataFrame:
    """Select documents whose upper bound reaches a query's threshold, as ``key, queries`` rows."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bounds in _iter_segment_bounds(batches, block.value):
            candidate_bits = np.array(
                [
                    np.packbits(bound >= threshold)
                    for bound, threshold in zip(bounds, thresholds)
                ]
            )
            for byte_offset in range(0, candidate_bits.shape[1], 32):
                rows, queries = np.unpackbits(
                    candidate_bits[:, byte_offset : byte_offset + 32], axis=1
                ).T.nonzero()
                rows, query_counts = np.unique(rows, return_counts=True)
                query_lists = arrays.to_list_array(
                    arrays.lengths_to_offsets(query_counts), queries
                )
                yield pa.record_batch(
                    [keys.take(8 * byte_offset + rows), query_lists], ["key", "queries"]
                )

    schema = f"key {_key_type(index)}, queries array<long>"
    # Safe to deduplicate: rows with the same key have the same text, so any row's bounds apply.
    return map_batches(index.segments, filter_partition, schema).dropDuplicates(["key"])


def _key_type(index: SignatureIndex) -> str:
    return index.segments.schema["keys"].dataType.elementType.simpleString()


def _with_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    chosen, can_broadcast = materialize_and_check_size(chosen)
    if can_broadcast:
        return _select_keyed_texts(docs).join(F.broadcast(chosen), "key")
    return bloom_prefilter(_select_keyed_texts(docs), chosen, ["key"]).join(
        chosen, "key"
    )


def _fetch_block_docs(
    docs: DataFrame, choices: list[DataFrame]
) -> list[tuple[DataFrame, DataFrame]]:
    """Return a (documents to read texts from, selected keys) pair for each query block.

    Multiple blocks share a single corpus scan, which materializes the texts partitioned by block.
    """
    if len(choices) < 2:
        return [(docs, selected_df) for selected_df in choices]
    folder = scratch_folder(docs.sparkSession, "choices")
    choices = [
        write_table(selected_df, f"{folder}/block={n}")
        for n, selected_df in enumerate(choices)
    ]
    block_keys = docs.sparkSession.read.parquet(folder).select("key", "block")
    texts = _with_texts(docs, block_keys).select("key.doc_id", "text", "block")
    texts = materialize(texts.hint("rebalance", "block"), split_by="block")
    return [
        (texts.where(F.col("block") == n), selected_df)
        for n, selected_df in enumerate(choices)
    ]


def _rescore(docs: DataFrame, chosen: DataFrame, block: Broadcast, k: int) -> DataFrame:
    """Score the selected documents exactly and return the top ``k`` for each query."""

    def score_chunk(rows: pa.RecordBatch, texts: pa.Array) -> pa.Table:
        offsets, queries = arrays.from_lists(rows["queries"])
        row_indices = arrays.row_indices(np.diff(offsets))
        scores = block.value.scores(texts, row_indices, queries)
        columns = {
            "query": queries,
            "score": scores,
            "doc_id": rows["doc_id"].take(row_indices),
        }
        return pa.table(columns).filter(scores > 0)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _local_top_k(
            (score_chunk(*chunk) for chunk in iter_text_chunks(batches)), k, "doc_id"
        )

    texts = _with_texts(docs, chosen).select("key.doc_id", "text", "queries")
    schema = f"query long, score long, doc_id {texts.dtypes[0][1]}"
    return _merge_top_k(map_batches(texts, score_partition, schema), k, "doc_id")


def _compute_score_thresholds(
    docs: DataFrame, seeds: DataFrame, block: _BroadcastQueryBlock, k: int
) -> np.ndarray:
    """Return each query's k-th best seed score, or 1 if fewer than ``k`` seeds match."""
    ranked_seeds = _rescore(docs, seeds, block.shared, k)
    thresholds = np.ones(len(block.queries), np.int64)
    for query, score in (
        ranked_seeds.where(F.col("rank") == k).select("query", "score").collect()
    ):
        thresholds[query] = score
    return thresholds


def _search_block(
    docs: DataFrame, candidates: DataFrame, block: _BroadcastQueryBlock, k: int
) -> DataFrame:
    results = _rescore(docs, candidates, block.shared, k)
    query_id_lookup = pa.table(
        {"query": np.arange(len(block.queries)), "number": block.queries}
    )
    results = results.join(
        F.broadcast(docs.sparkSession.createDataFrame(query_id_lookup)), "query"
    )
    return materialize(
        results.select(F.col("number").alias("query"), "rank", "doc_id", "score")
    )


def _search_blocks(
    docs: DataFrame, index: SignatureIndex, blocks: Iterable[QueryBlock], k: int
) -> list[DataFrame]:
    """Return each block's results. Each phase covers all blocks, so texts are read only twice."""
    broadcast = docs.sparkSession.sparkContext.broadcast
    broadcasts = [
        _BroadcastQueryBlock(block.queries, broadcast(block)) for block in blocks
    ]
    seeds = [
        _select_seed_docs(index, block.shared, _SEEDS_PER_RESULT * k)
        for block in broadcasts
    ]
    thresholds = [
        _compute_score_thresholds(*inputs, block, k)
        for inputs, block in zip(_fetch_block_docs(docs, seeds), broadcasts)
    ]
    candidates = [
        _select_candidate_docs(index, block.shared, min_scores)
        for min_scores, block in zip(thresholds, broadcasts)
    ]
    return [
        _search_block(*inputs, block, k)
        for inputs, block in zip(_fetch_block_docs(docs, candidates), broadcasts)
    ]


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    index: SignatureIndex | None = None,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents per query ``text``.

    The ``index`` is built if omitted, and rejected if it does not match ``docs``. Queries are
    collected and broadcast one block of about ``block_bytes`` at a time. Each text is fully loaded
    while its terms are counted, which takes about 30 bytes of memory per input byte.

    Only positive scores are returned, so null or empty documents and queries match nothing. Ties
    are broken by ascending ``doc_id``, nulls last. Duplicate rows in ``docs`` are counted and
    returned as separate documents. Queries are deduplicated by id and text; different texts with
    the same id, or a null id, are ranked separately. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for")
    if index and not index.is_of(docs):
        raise ValueError(
            "The index is not of these documents, so it would miss some results"
        )
    index = index or build_signature_index(docs)
    unique_queries = queries.select("item_id", "text").distinct()
    unique_queries = materialize(
        unique_queries.withColumn("query", F.monotonically_increasing_id())
    )
    zero = F.lit(0).cast("long")
    schema_df = docs.select(
        zero.alias("query"), F.lit(0).alias("rank"), "doc_id", zero.alias("score")
    )
    block_results = _search_blocks(
        docs, index, _build_query_blocks(unique_queries, index, block_bytes), k
    )
    results = reduce(DataFrame.union, block_results, schema_df.limit(0))
    return results.join(unique_queries, "query").select(
        "item_id", "rank", "doc_id", "score"
    )
