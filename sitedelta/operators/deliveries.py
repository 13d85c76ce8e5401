"""Rules for deduplication and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitedelta.functions.clock import to_calendar_date

VISIT_KEY = ["visit_id", "version"]
HIT_RANKING = ("export_date", "ts", "url", "client_id", "page_view_id")


def visit_dedup_order(columns: Sequence[str]) -> list[Column]:
    """Return a total order for duplicate visits: latest export, longest, then all other columns."""
    priority_cols = ["export_date", "visit_duration"]
    sort_cols = priority_cols + [
        name for name in columns if name not in VISIT_KEY + priority_cols
    ]
    return [F.desc_nulls_last(name) for name in sort_cols]


def hit_dedup_order() -> list[Column]:
    """Return a total order for duplicate hits, earliest export first."""
    return [F.asc_nulls_last(name) for name in HIT_RANKING]


def is_on_time(max_delay_days: int) -> Column:
    """Check that a row was exported at most ``max_delay_days`` after ``ts``; null dates pass."""
    delay_days = F.datediff("export_date", to_calendar_date(F.col("ts")))
    return F.coalesce(delay_days <= max_delay_days, F.lit(True))
