"""Test that shards are complete, balanced, contiguous and independent of input partitioning."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from sitedelta.llm import queries, sharding
from tests.checks import assert_rows
from tests.llm.corpus import documents, prose, read_rows


def row_size_bytes(text):
    return len((text or "").encode()) + 8


def assert_balanced_and_contiguous(sharded, n_shards, tolerance=0.002):
    rows = sharded.select("shard", "slot", "size").collect()
    mean_size = sum(row.size for row in rows) / n_shards
    max_deviation = max([2 * tolerance * mean_size, *(row.size for row in rows)])
    assert {row.shard for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max_deviation


@pytest.mark.parametrize("shards", [1, 40])
def test_sharding_preserves_edge_case_rows(spark, rows, shards):
    sharded = sharding.shard_documents(documents(spark, rows), shards)
    expected = [
        (doc_id, text, row_size_bytes(text), "extra", "extra") for doc_id, text in rows
    ]
    assert_rows(sharded.select("doc_id", "text", "size", "key", "range"), expected)
    assert_balanced_and_contiguous(sharded, shards)


def test_corpus_is_shuffled_once_and_duplicates_are_colocated(spark, large_shop_dir):
    sharded = queries.balanced_shards(spark, large_shop_dir)
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "split(" not in plan
    rows = read_rows(large_shop_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, row_size_bytes(text), zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_rows(sharded.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_contiguous(sharded, queries.NUM_SHARDS)
    shards_by_content = defaultdict(list)
    for row in sharded.collect():
        shards_by_content[row.text_crc32, row.size].append(row.shard)
    assert all(len(set(shard_ids)) == 1 for shard_ids in shards_by_content.values())


def test_splitter_refinement_balances_skewed_duplicate_group(spark):
    docs = documents(spark, [(n, prose(n if n % 2 else 0, 10)) for n in range(6000)])
    keyed = docs.select(
        sharding.sort_key().alias("key"), sharding.document_size().alias("size")
    )
    assert 3 < sharding.find_splitters(keyed, 12, 0.002).passes <= 9
    sharded = sharding.shard_documents(docs, 12)
    assert_balanced_and_contiguous(sharded, 12)
    assignment_columns = ["doc_id", "shard", "slot"]
    resharded = sharding.shard_documents(docs.repartition(7), 12)
    assert_rows(
        resharded.select(assignment_columns),
        sharded.select(assignment_columns).collect(),
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    rows = [(n, prose(n, 10)) for n in range(100)]
    sharding.write_shards(documents(spark, rows), f"{tmp_path}/out", 3)
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        f"shard={n}" for n in range(3)
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text"), rows)


@pytest.mark.parametrize("copies", [[2] * 1200, [90, 80, 70, 30, 30] + [1] * 2200])
def test_duplicate_groups_that_fit_are_colocated_in_balanced_shards(spark, copies):
    texts = [
        f"text {group_id:04}"
        for group_id, count in enumerate(copies)
        for _ in range(count)
    ]
    sharded = sharding.shard_documents(documents(spark, list(enumerate(texts))), 24)
    assert sharded.select("text", "shard").distinct().count() == len(copies)
    assert_balanced_and_contiguous(sharded, 24)


def test_tight_tolerance_matches_global_cumulative_sum_boundaries(spark):
    docs = documents(spark, [(n, prose(n, 3 + n % 40)) for n in range(3000)])
    rows = sorted(
        docs.select(sharding.sort_key(), "doc_id", sharding.document_size()).collect()
    )
    end_offsets = list(accumulate(row[2] for row in rows))
    shard_counts = Counter()
    expected = []
    for (_, doc_id, size), end in zip(rows, end_offsets):
        shard = int((end - size / 2) * 7 / end_offsets[-1])
        expected.append((doc_id, shard, shard_counts[shard]))
        shard_counts[shard] += 1
    assert_rows(
        sharding.shard_documents(docs, 7, 1e-9).select("doc_id", "shard", "slot"),
        expected,
    )


def test_shard_assignment_is_independent_of_shuffle_partition_count(spark):
    def get_assignments(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        docs = session.range(20_000).selectExpr(
            "id doc_id", "repeat(id % 9000, id % 7) text"
        )
        return sharding.shard_documents(docs, 24).select("doc_id", "shard", "slot")

    assert_rows(get_assignments(211), get_assignments(4).collect())
