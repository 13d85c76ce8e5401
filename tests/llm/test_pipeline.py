"""Test the corpus pipeline end to end. All text, including the embedded secret, is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sitedelta.llm.pieces import decode_documents
from sitedelta.sources.scratch import materialize
from tests.checks import assert_rows
from tests.llm.corpus import document_table, documents, edge_case_rows, prose

QUESTION = prose(900, 30)


def write_folder(data_dir, rows, labels=()):
    labels_table = pa.table(
        [[doc_id for doc_id, _ in labels], [label for _, label in labels]],
        schema=pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    )
    pq.write_table(document_table(rows, clashing=False), data_dir / "documents.parquet")
    pq.write_table(labels_table, data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, prose(n, 100 + n)) for n in range(60)]
    noisy = [(n, prose(n, 100).replace(" ", "$$$ ")) for n in range(60, 90)]
    injected = [
        (100, clean[3][1]),
        (101, f"{clean[4][1]} and more"),
        (102, f"{prose(102, 60)} {QUESTION} {prose(103, 60)}"),
        (103, f"{prose(104, 130)} token=madeup {prose(105, 20)}"),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)]
    encoded = corpus_pipeline.run(
        spark, write_folder(tmp_path, clean + noisy + injected, labels)
    )
    redacted = injected[3][1].replace("token=madeup", "[REDACTED]")
    assert_rows(decode_documents(encoded), [*clean, (103, redacted)])
    assert encoded.filter("NOT round_trip OR n_tokens != size(ids)").isEmpty()


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir, docs = write_folder(tmp_path, []), documents(spark, edge_case_rows())
    extra_columns = {name: docs.text for name in docs.columns[5:]}
    expected = [
        row
        for row in dict.fromkeys(edge_case_rows())
        if row[1] not in ("ONE", " two  words\n")
    ]
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes[:5]
        docs = filtered_df.withColumns(dict.fromkeys(extra_columns, filtered_df.lang))
    assert_rows(
        filtered_df, documents(spark, expected).select(filtered_df.columns).collect()
    )
    assert encode(spark, docs, data_dir).count() == len(expected)


def test_trained_quality_filter_handles_edge_case_rows(spark, tmp_path):
    clean = [(n, prose(n, 20 + n**2)) for n in range(60)]
    noisy = [
        (n, [None, " ", "one", "go " * n, "#*$%& " * n][n % 5]) for n in range(100, 160)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id, _ in clean + noisy]
    docs = documents(spark, clean + noisy + edge_case_rows())
    stage = corpus_pipeline.keep_good_quality
    actual = (
        stage(spark, docs, write_folder(tmp_path, [], labels))
        .select("doc_id", "text")
        .collect()
    )
    assert all(
        actual.count(row) == edge_case_rows().count(row)
        for row in edge_case_rows()[-6:]
    )
    assert not any(text in (None, "", "one", "go " * 400) for _, text in actual)
    with pytest.raises(ValueError, match="both 0 and 1"):
        stage(spark, docs, write_folder(tmp_path, [], labels[60:]))


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).isEmpty()
