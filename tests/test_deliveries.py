"""Test file ingestion under schema drift. The invalid values and corrupt files are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sitedelta.cli import main
from sitedelta.sources import files
from sitedelta.sources.conform import cast_lossless
from sitedelta.sources.tables import read_table
from sitedelta.streaming.arrivals import result_table
from sitedelta.streaming.deliveries import conform_deliveries, delivered
from tests.checks import assert_rows
from tests.samples import arrow_table, visit


@pytest.mark.parametrize(
    ("given", "wanted", "expected"),
    [
        ("'18446744073709551615'", "decimal(20,0)", Decimal(2**64 - 1)),
        ("'1.5'", "decimal(20,0)", None),
        ("' 12.0 '", "bigint", 12),
        ("'n/a'", "bigint", None),
        ("9223372036854775808", "bigint", None),
        ("3000000000L", "int", None),
        ("true", "int", 1),
        ("7D", "bigint", 7),
        ("7.5D", "bigint", None),
        ("1e17D", "decimal(20,0)", None),
        ("double('nan')", "bigint", None),
        ("'2024-03-10 02:30:00'", "timestamp_ntz", datetime(2024, 3, 10, 2, 30)),
        ("'2024-03-10T02:30:00+03:00'", "timestamp_ntz", None),
        ("timestamp_ltz'2024-03-10'", "timestamp_ntz", None),
        ("'2024-03-10'", "date", date(2024, 3, 10)),
        ("timestamp_ntz'2024-03-10 02:30:00'", "date", None),
        ("date'2024-03-10'", "bigint", None),
        ("binary('é')", "string", "é"),
        ("x'ff'", "string", None),
        ("array(1)", "string", None),
    ],
)
def test_cast_lossless_returns_exact_value_or_null(spark, given, wanted, expected):
    df = spark.sql(f"SELECT {given} AS value")
    cast_col = cast_lossless(
        F.col("value"), df.schema[0].dataType, DataType.fromDDL(wanted)
    )
    assert df.select(cast_col.alias("value")).dtypes == [("value", wanted)]
    assert_rows(df.select(cast_col), [(expected,)])


def test_streaming_totals_tolerate_schema_drift_and_corrupt_file(spark, tmp_path):
    def refresh_totals():
        main(f"stream-conform visits --input {input_dir} --output {out_dir}".split())
        main(
            f"stream-totals --visit-files {delivered(out_dir)} --output {tmp_path}/totals".split()
        )
        totals_df = result_table(spark, f"{tmp_path}/totals").read()
        return totals_df.select("version", "total_visits", "session_duration_sec")

    (input_dir := tmp_path / "arrived").mkdir()
    out_dir = f"{tmp_path}/out"
    pq.write_table(
        arrow_table("visits", [visit(visit_duration=10)]), input_dir / "0.parquet"
    )
    assert_rows(refresh_totals(), [("v1", 1, 10.0)])

    drifted = {
        "Visit_ID": ["2", "3", "4", "x"],
        "visit_duration": ["70", "n/a", "", "9"],
    }
    drifted |= {
        "version": ["v1"] * 4,
        "export_date": ["2024-03-11"] * 4,
        "row": [1, 2, 3, 4],
    }
    pq.write_table(pa.table(drifted), input_dir / "1 [é] 5%.parquet")
    (input_dir / "2.parquet").write_bytes((input_dir / "0.parquet").read_bytes()[:-9])
    assert_rows(refresh_totals(), [("v1", 4, 20.0)])
    bad_rows = read_table(spark, delivered(out_dir, "misfits")).collect()
    actual = {
        (row.misfits, row.kept, json.loads(row.delivered)["row"]) for row in bad_rows
    }
    assert (
        actual == {("visit_duration", True, 2), ("visit_id", False, 4)}
        and len(bad_rows) == 2
    )
    (corrupt_entry,) = read_table(spark, delivered(out_dir, "damaged")).collect()
    assert corrupt_entry.file.endswith("/2.parquet")


@pytest.mark.parametrize("after_the_rename", [False, True])
def test_interrupted_batch_is_written_exactly_once(spark, tmp_path, after_the_rename):
    def run_stream():
        job_args = f"{tmp_path}/in", "id long, version string", f"{tmp_path}/out"
        conform_deliveries(spark, *job_args, files_per_batch=1).awaitTermination()

    def fail_on_rename(*args, rename=files.rename):
        if after_the_rename:
            rename(*args)
        raise RuntimeError("stopped")

    (partition_dir := tmp_path / "in/version=1.10").mkdir(parents=True)
    pq.write_table(pa.table({"id": [1]}), partition_dir / "0.parquet")
    pq.write_table(pa.table({"id": ["2"]}), partition_dir / "1.parquet")
    (partition_dir / "2.parquet").write_text("This is no Parquet file.")
    with mock.patch.object(files, "rename", fail_on_rename):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stream()
    run_stream()
    assert_rows(
        read_table(spark, delivered(f"{tmp_path}/out")), [(1, "1.10"), (2, "1.10")]
    )
