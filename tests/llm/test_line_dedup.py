"""Test line deduplication against a keep-first reference implementation. All text is synthetic."""

import math
import random
import re
from unittest import mock

import pytest

from sitedelta.llm import line_dedup, queries
from sitedelta.llm.line_dedup import LineRuns, deduplicate_batch, deduplicate_lines
from sitedelta.sources import files
from tests.checks import assert_rows
from tests.llm.corpus import ascii_lower, documents, prose, query_duckdb

LINES = [
    *[
        "Share this page",
        " \tSHARE this page\r",
        "share  this page",
        "",
        " " * 12,
        "nine char",
    ],
    *[
        "ten chars!",
        "😀" * 9,
        "😀" * 10,
        "Été en France",
        "été en France",
        "ÉTé EN FRANCE",
    ],
    *[
        "\u00a0Share this page",
        *(prose(seed, 4).replace("\n", "") for seed in range(40)),
    ],
]


def pages(count, first_id=0):
    rng = random.Random(first_id)
    ids = range(first_id, first_id + count)
    return [
        (doc_id, "\n".join(rng.choices(LINES, k=rng.randint(1, 6)))) for doc_id in ids
    ]


def reference_line_dedup(*batches):
    """Return the expected ``(doc_id, text, n_lines, n_dropped)`` rows for the last batch."""
    first_seen = {}
    for batch_id, rows in enumerate(batches):
        result = []
        for doc_id, text in sorted(
            rows, key=lambda row: math.inf if row[0] is None else row[0]
        ):
            lines, source = (text or "").split("\n"), (batch_id, doc_id)
            keys = (ascii_lower(line).strip(" \t\n\x0b\x0c\r") for line in lines)
            keep_mask = (
                len(key) < 10 or first_seen.setdefault(key, source) == source
                for key in keys
            )
            retained = [line for line, keep in zip(lines, keep_mask) if keep]
            result.append(
                (
                    doc_id,
                    text and "\n".join(retained),
                    len(lines),
                    len(lines) - len(retained),
                )
            )
    return result


def outcome(df):
    return df.select("doc_id", "text", "n_lines", "n_dropped")


def test_edge_case_rows_drop_lines_seen_in_lower_doc_ids(spark, rows, as_if_large):
    extra = pages(15 * len(rows), -100)
    extra += [
        (None, "only without an id\nShare this page"),
        (None, "ONLY without an id"),
    ] * 2
    extra += [
        (2**62, "\n".join(LINES * 2000)),
        (7, "a second text of one id\n" * 3),
        *extra[:5],
    ]
    rows = rows + extra if rows else []
    docs = documents(spark, rows)
    actual = deduplicate_lines(docs, batches=5)
    assert actual.columns == [
        *(c for c in docs.columns if c != "n_lines"),
        "n_lines",
        "n_dropped",
    ]
    assert_rows(outcome(actual), reference_line_dedup(rows))


def test_corpus_dedup_uses_sort_merge_joins_without_shuffling_runs(
    spark, shop_dir, assert_no_python
):
    with mock.patch.object(
        line_dedup, "write_buckets", wraps=line_dedup.write_buckets
    ) as write_spy:
        actual = queries.repeated_lines(spark, shop_dir)
    assert_rows(actual, query_duckdb(queries.LINE_DEDUP_SQL, shop_dir))
    assert actual.filter("n_dropped > 0").count() > 50
    assert_no_python(actual)
    plans = [
        c.args[0]._jdf.queryExecution().executedPlan().toString()
        for c in write_spy.mock_calls
    ]
    plan_markers = ["SortMergeJoin", "Bucketed: true", "Exchange", "- Sort "]
    assert len(plans) == line_dedup.BATCHES + 2 and not re.search(
        "Python|Arrow", "".join(plans)
    )
    assert [plans[-1].count(marker) for marker in plan_markers] == [3, 3, 2, 1]
    assert plans[-1].rindex("Exchange") < plans[-1].index("partial_min")


def test_incremental_dedup_compacts_runs_and_recovers_from_interruption(
    spark, tmp_path
):
    def process_batch(batch_id):
        store = LineRuns(spark, str(tmp_path), buckets=3, runs_per_level=2)
        actual = deduplicate_batch(
            documents(spark, batches[batch_id]), store, f"day {batch_id}"
        )
        assert_rows(outcome(actual), reference_line_dedup(*batches[: batch_id + 1]))
        return store

    batches = [pages(5, -10 * batch_id) for batch_id in range(5)]
    level_sizes = [[*map(len, process_batch(batch_id).levels)] for batch_id in range(4)]
    assert level_sizes == [[1], [2], [1, 1], [2, 1]]

    def fail_on_manifest_write(spark, location, text, create=files.create_text):
        if "_manifests" in location:
            raise KeyboardInterrupt
        create(spark, location, text)

    with mock.patch.object(files, "create_text", fail_on_manifest_write):
        with pytest.raises(KeyboardInterrupt):
            process_batch(4)
    assert [*map(len, process_batch(4).levels)] == [1, 0, 1]
    store = process_batch(1)
    assert len(store.obsolete_runs()) == 9
    assert store.owners().count() == store.owners().select("a", "b").distinct().count()


def test_rejects_reused_batch_name_with_different_documents(spark, tmp_path):
    def process_batch(text):
        store = LineRuns(spark, str(tmp_path), buckets=2)
        return deduplicate_batch(documents(spark, [(1, text)]), store, "today")

    assert_rows(
        outcome(process_batch("the first delivery")), [(1, "the first delivery", 1, 0)]
    )
    with pytest.raises(ValueError, match="other documents"):
        process_batch("a corrected delivery")
