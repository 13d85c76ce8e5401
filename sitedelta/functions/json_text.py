"""Strict JSON parsing: exactly one RFC 8259 value, with field types preserved.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
parsed as ``[text, sentinel]``, where the sentinel is a hash of the text. The sentinel is the second
element only if the text was a single complete value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}

# Rejects single-quoted strings and unescaped control characters, which get_json_object accepts.
_STANDARD_STRINGS = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\[^'])*+")*+\z"""


def _wrap_with_sentinel(text: Column) -> tuple[Column, Column]:
    sentinel = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), sentinel


def is_json(text: Column) -> Column:
    """Return whether the text is one JSON value, ignoring surrounding whitespace. Never null."""
    wrapped, sentinel = _wrap_with_sentinel(text)
    return F.get_json_object(wrapped, "$[1]").eqNullSafe(sentinel) & text.rlike(
        _STANDARD_STRINGS
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is a single JSON object. Never null."""
    return text.rlike(r"\A\s*\{") & is_json(text)


def parse_json(text: Column) -> Column:
    """Parse text as a variant; return null unless it is one JSON value without duplicate keys."""
    wrapped, sentinel = _wrap_with_sentinel(text)

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(sentinel_matches, F.variant_get(pair, "$[0]", "variant"))

    # Transform a one-element array so the text is parsed once even though the result is used twice.
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap)[0]


def is_object(value: Column) -> Column:
    """Return whether a variant is an object, by trying to cast it to an arbitrary struct."""
    return value.try_cast("struct<any_field: int>").isNotNull()


def _get_field(item: Column, name: str) -> Column:
    return F.try_variant_get(item, f"$.{name}", "variant")


def get_array_field(item: Column, name: str) -> Column:
    """Return an array field's elements as variants, or null if it is missing or not an array."""
    return F.try_variant_get(item, f"$.{name}", "array<variant>")


def text_field(item: Column, name: str) -> Column:
    """Return a string field, or null if it is missing or has another type."""
    value = _get_field(item, name)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_field(item: Column, name: str) -> Column:
    """Return a numeric field as a double, or null if it is missing, quoted or has another type."""
    value = _get_field(item, name)
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def quote_integers(text: Column, name: str) -> Column:
    """Quote the integer values of all fields called ``name`` in JSON text.

    Parsing loses the original literal: large numbers are rounded, and 12.0 can be mistaken for 12.
    """
    key_pattern = "".join(
        rf"(?:\x{{{ord(char):x}}}|\\u(?i:{ord(char):04x}))" for char in name
    )
    field_pattern = rf'("{key_pattern}"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+))(?=\s*+[,}}])'
    return F.regexp_replace(text, field_pattern, '$1"$2"')


def blank_string_values(text: Column) -> Column:
    """Replace every string value in JSON text with an empty string, preserving keys."""
    content_pattern = r'(?:[^"\\]++|\\.)*+'
    return F.regexp_replace(
        text, rf'("{content_pattern}"(?=\s*+:))|("){content_pattern}(")', "$1$2$3"
    )


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns as a single-line JSON object, with nulls kept and non-ASCII unescaped."""
    return F.to_json(F.struct(*columns), KEEP_NULLS)
