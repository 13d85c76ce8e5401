"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    " two  words\n",
    "a b c d",
    "a b c d e",
    "É é\u00a0x\u2028y \x85z \x1cw 😀 ▁ İ ß \ufeff\x00",
    "line\nline\n\n \n \nline\r\nline",
    "go " * 400,
    "x" * 70_000,
    "#*$%&|<> " * 60,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = """key row size shard slot range host words windows score predicted n_tokens ids decoded
    spans part start end matches digest owner component_id n_shingles features label wide
    a b lines dropped batch n_lines query queries rank""".split()


def prose(seed, n_words):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba do fi gu ka le mo nu pa ré si to vü za".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows():
    """Return edge-case and very long texts, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), prose(2, 80)], start=1000)
    )
    return [
        *rows,
        rows[-1],
        (1003, prose(3, 60)),
        (None, prose(4, 70)),
        (None, prose(5, 70)),
    ]


def document_table(rows, sources=None, clashing=True):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in COLLIDING_COLUMNS
        if clashing
    }
    return pa.table(columns | extra_columns)


def documents(spark, rows, sources=None):
    """Build a three-partition DataFrame of ``(doc_id, text)`` rows plus ``COLLIDING_COLUMNS``."""
    return spark.createDataFrame(document_table(rows, sources)).repartition(3)


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def query_duckdb(query, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).fetchall()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def reference_trie(conversations):
    """Yield the expected report row per trie node, given ``{conv_id: [(role, text), ...]}``."""
    node_ids = {}
    members = defaultdict(list)
    endings = defaultdict(list)
    depths = {0: 0}
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        members[node].append(conv_id)
        for depth, turn in enumerate(turns, start=1):
            node = node_ids.setdefault((node, *turn), len(node_ids) + 1)
            members[node].append(conv_id)
            depths[node] = depth
        endings[node].append(str(conv_id))
    edges = {0: (None, "", "")} | {node: edge for edge, node in node_ids.items()}
    child_stats = defaultdict(list)
    for node in sorted(members, reverse=True):
        (parent, _, text), conv_ids = edges[node], members[node]
        n_leaves = sum(count for count, _ in child_stats[node]) or 1
        saved_bytes = (len(conv_ids) - 1) * len(text.encode()) + sum(
            n_bytes for _, n_bytes in child_stats[node]
        )
        child_stats[parent].append((n_leaves, saved_bytes))
        digest = hashlib.sha256(",".join(endings[node]).encode()).hexdigest()
        parent_conv_id = None if parent is None else members[parent][0]
        yield conv_ids[0], depths[node], parent_conv_id, len(conv_ids), len(
            child_stats[node]
        ), n_leaves, saved_bytes, digest


def word_shingles(text, width=5):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width=5, threshold_pct=75):
    """Compute ``(doc_id, n_shingles, component_id, n_links)`` by all-pairs Jaccard similarity."""
    shingle_sets = [word_shingles(text, width) for _, text in rows]
    labels, degrees = list(range(len(rows))), [0] * len(rows)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if 100 * min(len(left), len(right)) < threshold_pct * max(
                len(left), len(right), 1
            ):
                continue
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    labeled_ids = sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    )
    component_ids = {label: doc_id for doc_id, label in reversed(labeled_ids)}
    return [
        (doc_id, len(shingles), component_ids.get(label), n_links)
        for (doc_id, _), shingles, label, n_links in zip(
            rows, shingle_sets, labels, degrees
        )
    ]
