"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitedelta.llm.additive_model import AdditiveModel
from sitedelta.llm.conversation_trie import PrefixTrie
from sitedelta.llm.credentials import BASE_KINDS, find_credentials
from sitedelta.llm.decontamination import flag_contamination
from sitedelta.llm.digests import EMPTY_SHA256, id_list_digests
from sitedelta.llm.host_rules import apply_host_rules
from sitedelta.llm.jaccard_join import jaccard_components
from sitedelta.llm.licenses import scan_licenses
from sitedelta.llm.line_dedup import deduplicate_lines
from sitedelta.llm.pieces import encode_documents
from sitedelta.llm.quality import is_held_out, score_quality, train_quality_model
from sitedelta.llm.search import search
from sitedelta.llm.sharding import shard_documents
from sitedelta.llm.token_counts import length_histogram, token_lengths
from sitedelta.plans.shop import load

NUM_SHARDS = 24


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules at both document and host level."""
    return apply_host_rules(load(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size, and checksum its text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, load(spark, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and flag those in the holdout set."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the amount retained at each length cutoff."""
    return length_histogram(token_lengths(load(spark, data_dir, "documents"), keep=()))


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's detected licenses, their spans and the highest match coverage."""
    matches = F.col("matches")
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_components(load(spark, data_dir, "documents"), count_links=False)


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credential spans in each document, with counts and a digest of the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_credentials(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return encode_documents(load(spark, data_dir, "documents"), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node with a digest of the conversations ending there. Bytes count as tokens."""
    join_keys = ["conv_id", "depth"]
    report = trie.nodes.join(
        id_list_digests(trie.endings, join_keys, "member"), join_keys, "left"
    )
    report = report.fillna(EMPTY_SHA256, ["sha256"])
    return report.withColumnsRenamed(
        {"saved_bytes": "saved_tokens", "sha256": "ends_sha256"}
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item and return the top 20."""
    return search(*(load(spark, data_dir, name) for name in ("documents", "benchmark")))


_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS_SQL = rf"""unnest(regexp_extract_all(
    {_ASCII_LOWER_SQL.format("text")}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BEST_MATCHES_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * docs // terms))))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in an earlier document and compute a digest of the remaining text."""
    deduped = deduplicate_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", text_digest)


LINE_DEDUP_SQL = rf"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(every, 1) AS line_no, unnest(every) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS every FROM documents)
),
keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
