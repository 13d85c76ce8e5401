"""Display formatting for labels, units and rounded numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric names by unit; unlisted metrics are counts.
UNITS = {
    "percent": ("new_user_rate", "bounce_rate", "deep_visits_rate", "user_engagement"),
    "seconds": ("session_duration_sec", "avg_duration_sec", "goal_avg_duration_sec"),
    "steps": ("avg_steps", "goal_avg_steps"),
}

_LIMB_DIGITS = 18
_LIMBS = 18


def metric_unit(metric: Column) -> Column:
    """Return a metric's unit of measurement."""
    units = [F.when(metric.isin(*names), unit) for unit, names in UNITS.items()]
    return F.coalesce(*units, F.lit("count"))


def metric_label(metric: Column) -> Column:
    """Underscores as spaces and each run of letters capitalised: ``Visits Depth 2Plus``."""

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(
        F.translate(metric, "_", " "), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    return F.array_join(F.transform(tokens, capitalise), "")


def _large_double_digits(magnitude: Column) -> Column:
    """Return the exact decimal digits of a double too large for a long.

    Repeatedly doubles the mantissa using multi-precision arithmetic on decimal limbs.
    """
    base = 10**_LIMB_DIGITS
    exponent = F.floor(F.log2(magnitude)) - 55
    mantissa = (magnitude / F.pow(2.0, exponent)).cast("long")

    def multiply_by_two(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, i: Column) -> Column:
            return limb * 2 % base + F.when(
                F.get(limbs, i + 1) * 2 >= base, 1
            ).otherwise(0)

        return F.transform(limbs, double_with_carry)

    initial_limbs = F.concat(
        F.array_repeat(F.lit(0).cast("long"), _LIMBS - 1), F.array(mantissa)
    )
    limbs = F.aggregate(F.sequence(F.lit(1), exponent), initial_limbs, multiply_by_two)
    padded = F.transform(
        limbs, lambda limb: F.lpad(limb.cast("string"), _LIMB_DIGITS, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))


def format_fixed_point(value: Column, places: int) -> Column:
    """Format a double to ``places`` decimals, rounding its exact binary value half to even.

    ``bround`` and ``format_string`` round the shortest decimal representation instead, so they turn
    2.675, which is stored as 2.67499..., into 2.68.
    """
    magnitude = F.abs(value)
    fraction = F.format_number(magnitude % 1, places).cast(
        f"decimal({places + 1},{places})"
    )
    digits = (
        F.when(magnitude < 2.0**63, (F.floor(magnitude) + fraction).cast("string"))
        .when(
            magnitude < float("inf"),
            F.concat(_large_double_digits(magnitude), F.lit("." + "0" * places)),
        )
        .otherwise(magnitude.cast("string"))
    )
    return F.concat(F.when(value < 0, "-").otherwise(""), digits)


def format_value(value: Column, unit: Column) -> Column:
    """Format a value with two decimals and its unit, if any: ``12.50 seconds``."""
    return F.concat(
        format_fixed_point(value, 2), F.coalesce(F.concat(F.lit(" "), unit), F.lit(""))
    )


def format_change(sign: Column, magnitude: Column) -> Column:
    """Format a signed percentage with one decimal: ``-33.3%``."""
    return F.concat(sign, format_fixed_point(magnitude, 1), F.lit("%"))
