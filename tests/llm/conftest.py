"""Shared inputs for corpus operator tests, and fixtures to inspect or control query plans."""

import pytest

from sitedelta.operators import skew
from sitedelta.sources import scratch, tables
from tests.llm.corpus import edge_case_rows


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def as_if_large(monkeypatch):
    """Simulate large inputs by forcing shuffle joins and hot-key salting for all lookup tables."""
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 1)


@pytest.fixture
def assert_no_python(monkeypatch):
    """Assert that no final or materialized intermediate plan has Python or Cartesian operators."""
    materialized_dfs = []

    def write_table_spy(df, *args):
        materialized_dfs.append(df)
        return tables.write_table(df, *args)

    def check_plans(result):
        assert materialized_dfs
        for df in [*materialized_dfs, result]:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not any(
                node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian")
            )

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    return check_plans
