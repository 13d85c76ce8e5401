"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` first convert to the session time zone,
which shifts timestamps around daylight-saving transitions. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {count:d} SECOND")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def interval_since_origin(ts: Column) -> Column:
    """Return the interval since 0001-01-01 00:00:00."""
    return ts - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def time_slot(ts: Column, width_sec: int) -> Column:
    """Return the index of the ``width_sec``-second tumbling window containing the timestamp."""
    return F.floor(interval_since_origin(ts).cast("long") / width_sec)


def slot_start_date(slot: Column, width_sec: int) -> Column:
    """Return the start date of the window with the given ``time_slot`` index."""
    return F.date_add(
        F.expr("DATE '0001-01-01'"), F.floor(slot * width_sec / 86400).cast("int")
    )


def to_calendar_date(ts: Column) -> Column:
    """Cast a timestamp to a date."""
    return ts.cast("date")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(ts).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(ts)
    )


def week_start(moment: Column) -> Column:
    """Return the Monday of the week containing a timestamp or date."""
    return F.trunc(to_calendar_date(moment), "week")
