"""Helpers for comparing results against expected rows, DuckDB and Python's JSON parser."""

import json
import math
import re
from pathlib import Path

import duckdb

TABLES = (
    "visits",
    "hits",
    "page_snapshots",
    "model_replies",
    "saved_reports",
    "goal_workbooks",
    "goal_catalog",
    "goal_hits",
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return conn


def parse_list(text):
    """Parse a strict JSON array, keeping numbers as strings. Return None for any other input."""
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else None


def parse_id(element):
    is_digits = isinstance(element, str) and re.fullmatch("[0-9]+", element)
    return str(int(element)) if is_digits and int(element) < 2**64 else None


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df, expected):
    """Assert row equality, ignoring order and comparing floats with a 1e-9 relative tolerance."""
    actual = sorted(
        map(tuple, df.collect()), key=lambda row: (_sort_key(row), repr(row))
    )
    expected = sorted(map(tuple, expected), key=lambda row: (_sort_key(row), repr(row)))
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as conn:
        result = conn.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        schema = list(zip(result.columns, types))
        assert df.dtypes == schema, f"{df.dtypes} != {schema}"
        assert_rows(df, result.fetchall())
