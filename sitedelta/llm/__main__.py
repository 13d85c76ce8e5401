"""Command-line interface for the corpus operators: ``python -m sitedelta.llm --help``."""

import argparse
import tempfile
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitedelta.llm import (
    chat,
    credentials,
    decontamination,
    host_rules,
    jaccard_join,
    licenses,
)
from sitedelta.llm import line_dedup, pieces, quality, search, sharding, token_counts
from sitedelta.llm.conversation_trie import build_prefix_trie
from sitedelta.llm.line_stream import deduplicate_stream
from sitedelta.llm.trie_texts import expand_trie, nodes_with_texts
from sitedelta.sources import scratch
from sitedelta.sources.files import fingerprint
from sitedelta.sources.tables import read_table
from sitedelta.streaming.arrivals import read_parquet_stream


def rules(docs: DataFrame, args: Namespace) -> DataFrame:
    """Evaluate documents and their hosts against the quality rules."""
    return host_rules.apply_host_rules(docs, source=args.source)


def shard(docs: DataFrame, args: Namespace) -> DataFrame:
    """Shuffle documents into shards of roughly equal byte size, one directory per shard."""
    return sharding.shard_documents(docs, args.shards).sortWithinPartitions(
        "shard", "slot"
    )


def score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality model on the labels and score every document."""
    model = quality.train_quality_model(
        docs, read_table(docs.sparkSession, args.labels)
    )
    return quality.score_quality(docs, model, keep=docs.columns)


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute the exact histogram of document lengths in tokens."""
    return token_counts.length_histogram(
        token_counts.token_lengths(docs, args.vocabulary, ())
    )


def length_quantiles(histogram: DataFrame, args: Namespace) -> DataFrame:
    """Compute document length quantiles from a stored histogram."""
    return token_counts.length_quantiles(histogram, args.shares)


def context_limits(histogram: DataFrame, args: Namespace) -> DataFrame:
    """Compute truncated and retained totals for each context limit from a stored histogram."""
    return token_counts.truncated_totals(histogram, args.limits)


def find_licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Locate license texts and notices."""
    return licenses.scan_licenses(docs)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return decontamination.drop_contaminated(
        docs, read_table(docs.sparkSession, args.benchmark)
    )


def deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.Similarity(percent=args.percent)
    )


def format_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Convert conversations into token sequences with a loss mask."""
    return chat.format_conversations(turns, args.vocabulary)


def redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials with a redaction marker."""
    return credentials.redact_credentials(docs)


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode documents with a SentencePiece model."""
    return pieces.encode_documents(docs, args.vocabulary)


def chat_trie(turns: DataFrame, args: Namespace) -> DataFrame:
    """Build a conversation prefix trie: nodes with their texts, and conversation endings."""
    trie = build_prefix_trie(turns)
    nodes = nodes_with_texts(trie, turns).withColumn("part", F.lit("nodes"))
    endings = trie.endings.withColumn("part", F.lit("endings"))
    return nodes.unionByName(endings, allowMissingColumns=True)


def expand_chats(trie: DataFrame, args: Namespace) -> DataFrame:
    """Reconstruct all conversations from a stored trie."""
    return expand_trie(
        *(trie.filter(trie["part"] == part) for part in ("nodes", "endings"))
    )


def index(docs: DataFrame, args: Namespace) -> search.SignatureIndex:
    """Build a signature index for a batch of documents, for reuse in later searches."""
    return search.build_signature_index(docs)


def rank(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the top-ranked documents for each query."""
    stored_index = args.index and search.SignatureIndex.load(
        docs.sparkSession, *args.index
    )
    return search.search(
        docs, read_table(docs.sparkSession, args.queries), args.top, stored_index
    )


def drop_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop lines that already appear in an earlier document or batch."""
    if args.runs is None:
        return line_dedup.deduplicate_lines(docs)
    run_store = line_dedup.LineRuns(docs.sparkSession, args.runs)
    return line_dedup.deduplicate_batch(
        docs, run_store, fingerprint(docs.sparkSession, args.input)
    )


def stream_lines(docs: DataFrame, args: Namespace) -> StreamingQuery:
    """Deduplicate lines as files arrive in a directory; reuse the output path to resume."""
    stream = read_parquet_stream(
        docs.sparkSession, args.input, docs.schema, args.files_per_batch
    )
    return deduplicate_stream(stream, args.output, args.every, args.buckets)


_VOCABULARY_ARGUMENT = {
    "--vocabulary": {"help": "the tokenizer's file; by default from TOKENIZER_DIR"}
}
_COMMANDS = {
    rules: {
        "--source": {"default": "source", "help": "the column with the host or URL"}
    },
    shard: {"--shards": {"type": int, "required": True}},
    score: {"--labels": {"required": True, "help": "a table of doc_id and quality"}},
    count_tokens: _VOCABULARY_ARGUMENT,
    length_quantiles: {"--shares": {"type": float, "nargs": "+", "required": True}},
    context_limits: {"--limits": {"type": int, "nargs": "+", "required": True}},
    find_licenses: {},
    decontaminate: {
        "--benchmark": {"required": True, "help": "a table of item_id and text"}
    },
    deduplicate: {
        "--percent": {"type": int, "default": jaccard_join.Similarity.percent}
    },
    format_chats: _VOCABULARY_ARGUMENT,
    redact: {},
    encode: _VOCABULARY_ARGUMENT,
    chat_trie: {},
    expand_chats: {},
    index: {},
    rank: {
        "--queries": {"required": True, "help": "a table of item_id and text"},
        "--top": {"type": int, "default": search.TOP_K},
        "--index": {
            "nargs": "+",
            "help": "the stored indexes of all batches of the input",
        },
    },
    drop_lines: {
        "--runs": {"help": "the folder that remembers the lines of earlier batches"}
    },
    stream_lines: {
        "--files-per-batch": {"type": int},
        "--every": {"help": "poll at this interval; otherwise catch up and end"},
        "--buckets": {
            "type": int,
            "help": "files of a run; by default the shuffle partitions",
        },
    },
}
_PARTITION_BY = {shard: "shard", chat_trie: "part"}


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one operator to a Parquet table and write the result to a new table."""
    parser = argparse.ArgumentParser(
        "sitedelta.llm", description="Prepare a text corpus."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        subcommand.add_argument("--input", required=True, help="the table to read")
        subcommand.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for name, settings in options.items():
            subcommand.add_argument(name, **settings)
    args = parser.parse_args(argv)
    scratch.default_local_folder = tempfile.gettempdir()
    spark = SparkSession.builder.appName(
        f"sitedelta.llm {args.run.__name__}"
    ).getOrCreate()
    required_column = (
        "docs_longer" if args.run in (length_quantiles, context_limits) else "text"
    )
    result = args.run(read_table(spark, args.input, [required_column]), args)
    if isinstance(result, search.SignatureIndex):
        result.save(args.output)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.write.parquet(args.output, partitionBy=_PARTITION_BY.get(args.run))


if __name__ == "__main__":
    main()
