"""Canonical traffic metric definitions, shared by all jobs, segments and streams.

The aggregates read the log columns directly and are already aliased, so any number of them can be
computed in one ``agg`` with a single scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitedelta.functions.ids import has_one_element


def to_double(value: Column) -> Column:
    """Cast a number or numeric string to a double; return null if unparseable or not finite."""
    number = value.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``safe_ratio`` as a percentage."""
    return safe_ratio(numerator, denominator) * 100


def total(name: str) -> Column:
    """Sum a column, keeping its name and defaulting to 0 if there are no non-null values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def is_bounce() -> Column:
    """Return whether the visit has exactly one hit. Empty and malformed lists are not bounces."""
    return has_one_element(F.col("watch_ids"))


def visit_duration() -> Column:
    """Return the visit duration in seconds, whether stored as a number or a string."""
    return to_double(F.col("visit_duration"))


def total_visits() -> Column:
    """Count visit rows, including duplicates."""
    return F.count("*").alias("total_visits")


def new_users() -> Column:
    """Count first-time visits."""
    return F.coalesce(F.sum(F.col("is_new_user").try_cast("long")), F.lit(0)).alias(
        "new_users"
    )


def count_bounces() -> Column:
    """Count visits with exactly one hit."""
    return F.sum(is_bounce().cast("long")).alias("visits_depth_1")


def bounce_rate() -> Column:
    """Aggregate bounces as a percentage of all visits."""
    return percent(count_bounces(), total_visits()).alias("bounce_rate")


def avg_session_duration() -> Column:
    """Average the visit duration in seconds, treating missing durations as 0."""
    return safe_ratio(F.sum(visit_duration()), total_visits()).alias(
        "session_duration_sec"
    )


def total_hits() -> Column:
    """Count hit rows, including duplicates."""
    return F.count("*").alias("total_hits")


def views() -> Column:
    """Count page views, excluding goal events and other hit types."""
    return F.count("page_view_id").alias("views")


def unique_users() -> Column:
    """Count distinct clients exactly, treating all null client IDs as one additional client."""
    has_anonymous = (F.count("*") > F.count("client_id")).cast("long")
    return (F.count_distinct("client_id") + has_anonymous).alias("unique_users")


def visit_rates() -> dict[str, Column]:
    """Return ``new_users`` and the two visit depth counts as percentages of ``total_visits``."""
    deep_visits_rate = percent("visits_depth_2plus", "total_visits")
    return {
        "new_user_rate": percent("new_users", "total_visits"),
        "bounce_rate": percent("visits_depth_1", "total_visits"),
        "user_engagement": deep_visits_rate,
        "deep_visits_rate": deep_visits_rate,
    }


def traffic_ratios() -> dict[str, Column]:
    """Return the ratios between ``total_hits``, ``total_visits`` and ``unique_users``."""
    pages_per_visit = safe_ratio("total_hits", "total_visits")
    return {
        "pages_per_visit": pages_per_visit,
        "avg_pages": pages_per_visit,
        "hits_per_user": safe_ratio("total_hits", "unique_users"),
        "visits_per_user": safe_ratio("total_visits", "unique_users"),
    }


def url_ratios() -> dict[str, Column]:
    """Return a URL's bounce rate and hits per visit, relative to the visits that land on it."""
    return {
        "bounce_rate": percent("page_bounces", "page_visits"),
        "avg_pages_per_visit": safe_ratio("page_hits", "page_visits"),
    }
