"""Test streaming line deduplication against a keep-first reference. All text is synthetic."""

import os
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sitedelta.llm.__main__ import main
from sitedelta.llm.line_stream import read_deduplicated_documents
from sitedelta.sources import files, scratch
from tests.checks import assert_rows
from tests.llm.corpus import edge_case_rows
from tests.llm.test_line_dedup import reference_line_dedup, outcome, pages

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "batch": pa.string()})


def test_restarted_stream_processes_each_document_exactly_once(spark, tmp_path):
    batches = [pages(12, 100), [], [*pages(12, -50), *edge_case_rows()]]
    (input_dir := tmp_path / "arrivals").mkdir()
    options = (
        f"--input {input_dir} --output {tmp_path}/out --files-per-batch 1 --buckets 2"
    )

    def write_batch(batch_id):
        rows = [{"doc_id": doc_id, "text": text} for doc_id, text in batches[batch_id]]
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMA), input_dir / f"{batch_id}.parquet"
        )

    def fail_before_publish(spark, location, target, rename=files.rename):
        if "/batches/" in target:
            raise InterruptedError
        rename(spark, location, target)

    write_batch(0)
    with mock.patch.object(files, "rename", fail_before_publish):
        with pytest.raises(StreamingQueryException):
            main(["stream-lines", *options.split()])
    assert (
        os.listdir(tmp_path / "out/runs/_manifests")
        and not (tmp_path / "out/batches").exists()
    )

    write_batch(1)
    write_batch(2)
    with mock.patch.object(
        scratch, "write_table", wraps=scratch.write_table
    ) as write_spy:
        main(["stream-lines", *options.split()])
    actual = read_deduplicated_documents(spark, f"{tmp_path}/out")
    assert actual.columns == [*SCHEMA.names, "n_lines", "n_dropped"]
    assert_rows(
        outcome(actual),
        reference_line_dedup(batches[0]) + reference_line_dedup(*batches),
    )
    assert [files.exists(spark, call.args[1]) for call in write_spy.mock_calls] == [
        False
    ] * 6
