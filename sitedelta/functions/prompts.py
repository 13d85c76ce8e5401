"""Prompt templates rendered from each row's column values."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_placeholders(template: str) -> set[str]:
    """Return the placeholder names in the template."""
    return {name for _, name, _, _ in Formatter().parse(template) if name is not None}


def render_prompt(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` with its value cast to a string, or ``null`` for a null value.

    Doubled braces escape a literal brace. Values are inserted verbatim, so braces inside them are
    never expanded.
    """
    if unknown := extract_placeholders(template) - values.keys():
        raise ValueError(f"The template names no such columns: {sorted(unknown)}")
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        if format_spec or conversion:
            raise ValueError(f"Placeholder {name!r} must be a bare column name")
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(F.coalesce(values[name].cast("string"), F.lit("null")))
    return F.concat(*parts)
