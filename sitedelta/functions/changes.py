"""Expressions that measure and classify the change from a baseline ``a`` to a new value ``b``.

The formulas differ for zero and negative baselines. Floating-point rounding can push a value across
a threshold, so each formula's order of operations must be preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitedelta.settings import SIGNIFICANT_PERCENT

# Severity lower bounds in percent: inclusive for serious, exclusive for critical.
SERIOUS_THRESHOLD = 30
CRITICAL_THRESHOLD = 70


def metric_change(a: Column, b: Column) -> Column:
    """Return the percent change relative to ``|a|``. A zero baseline gives 100, or 0 for 0 to 0."""
    change_from_zero = F.when(b == 0, 0.0).when(b != 0, 100.0)
    return F.when(a == 0, change_from_zero).otherwise(
        F.try_divide(b - a, F.abs(a)) * 100
    )


def symmetric_change(a: Column, b: Column) -> Column:
    """Return the percent change relative to ``min(|a|, |b|)``; swapping the inputs negates it."""
    return F.when(F.abs(a) <= F.abs(b), metric_change(a, b)).otherwise(
        -metric_change(b, a)
    )


def goal_change(a: Column, b: Column) -> Column:
    """Return the percent change relative to the signed ``a``. A zero baseline always gives 100."""
    return F.when((a == 0) & b.isNotNull(), 100.0).otherwise(
        F.try_divide(b - a, a) * 100
    )


def change_magnitude(a: Column, b: Column) -> Column:
    """Return the absolute percent change, or null for a zero baseline."""
    return F.nanvl(F.abs(100 - F.try_divide(b * 100, a)), F.lit(None))


def change_sign(a: Column, b: Column) -> Column:
    """Return ``+`` for an increase, ``-`` for a decrease or no change, or null for null input."""
    return F.when(b > a, "+").when(b <= a, "-")


def is_significant(change: Column, threshold: float = SIGNIFICANT_PERCENT) -> Column:
    """Return whether the absolute percent change strictly exceeds the threshold. Never null."""
    return ~F.isnan(change) & F.coalesce(F.abs(change) > threshold, F.lit(False))


def severity(magnitude: Column) -> Column:
    """Classify a magnitude as ``critical``, ``serious`` or ``minor``, or ``undefined`` if null."""
    return (
        F.when(magnitude.isNull(), "undefined")
        .when(magnitude > CRITICAL_THRESHOLD, "critical")
        .when(magnitude >= SERIOUS_THRESHOLD, "serious")
        .otherwise("minor")
    )
