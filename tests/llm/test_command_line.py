"""End-to-end tests that chain CLI commands. The texts and the secret are synthetic."""

import pyarrow.parquet as pq

from sitedelta.llm.__main__ import main
from sitedelta.llm.pieces import decode_documents
from tests.checks import assert_rows
from tests.llm.corpus import document_table


def test_documents_are_redacted_sharded_and_encoded(spark, tmp_path):
    source = f"{tmp_path}/documents.parquet"
    pq.write_table(document_table([(1, "a token=madeup b"), (2, "plain")]), source)
    for step, command in enumerate(["redact", "shard --shards 2", "encode"]):
        main(f"{command} --input {source} --output {tmp_path}/{step}".split())
        source = f"{tmp_path}/{step}"
    assert_rows(
        decode_documents(spark.read.parquet(source)),
        [(1, "a [REDACTED] b"), (2, "plain")],
    )


def test_computes_quantiles_and_context_limits_from_saved_histogram(spark, tmp_path):
    rows = [(1, "one two three\nfour"), (2, "One two three\nfive")]
    pq.write_table(document_table(rows), tmp_path / "documents")
    for command, source in [
        (f"drop-lines --runs {tmp_path}/runs", "documents"),
        ("count-tokens", "drop-lines"),
        ("length-quantiles --shares 0.5 1", "count-tokens"),
        ("context-limits --limits 2", "count-tokens"),
    ]:
        output = tmp_path / command.split()[0]
        main(f"{command} --input {tmp_path}/{source} --output {output}".split())
    assert_rows(
        spark.read.parquet(f"{tmp_path}/length-quantiles"), [(0.5, 1), (1.0, 5)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/context-limits"), [(2, 1, 3)])


def test_expands_saved_trie_into_original_conversations(spark, shop_dir, tmp_path):
    source = f"{shop_dir}/conversations.parquet"
    main(f"chat-trie --input {source} --output {tmp_path}/tree".split())
    main(f"expand-chats --input {tmp_path}/tree --output {tmp_path}/turns".split())
    turn_expr = "row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1"
    expected = (
        spark.read.parquet(source)
        .selectExpr("conv_id", turn_expr, "role", "text")
        .fillna("")
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/turns"), expected.collect())


def test_ranks_documents_using_saved_index(spark, tmp_path):
    docs, queries, index = (f"{tmp_path}/{name}" for name in ("docs", "asked", "index"))
    pq.write_table(document_table([(1, "one two"), (2, "three")]), docs)
    spark.sql("SELECT 7 AS item_id, 'Three' AS text").write.parquet(queries)
    main(f"index --input {docs} --output {index}".split())
    main(
        f"rank --input {docs} --queries {queries} --index {index} --output {tmp_path}/best".split()
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/best").drop("score"), [(7, 1, 2)])
