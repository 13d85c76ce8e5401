"""Parse a visit's hit and goal lists: JSON arrays of unsigned 64-bit IDs, stored as strings.

Nearly every list is a flat array of IDs. A regex fast path detects, counts and splits those at less
than half the cost of JSON parsing. All other inputs fall back to the strict parser.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitedelta.functions.json_text import is_json

ID_TYPE = "decimal(20,0)"

# Numbers without leading zeros that are guaranteed to be below 2^64 = 18446744073709551616.
_NUMBER = r"(?:1[0-7][0-9]{18}|18[0-3][0-9]{17}|184[0-3][0-9]{16}|[1-9][0-9]{0,18}+)"
_ELEMENT = rf'(?:"{_NUMBER}"|{_NUMBER})'
_PLAIN_LIST = rf"\A\[{_ELEMENT}(?:, ?{_ELEMENT})*+\]\z"
_HAS_SECOND_ELEMENT = r'\A\[(?:"[0-9]++"|[0-9]++),'


def parse_id_list(text: Column) -> Column:
    """Parse a JSON array into an array of strings; return null for any other input."""
    # The parser drops the sign of -0, which would then be accepted as a valid ID.
    sanitized = F.replace(text, F.lit("-0"), F.lit("-1"))
    return F.when(is_json(text), F.from_json(sanitized, "array<string>"))


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(ID_TYPE))


def to_uint64(text: Column) -> Column:
    """Parse ASCII digits as an exact value below 2^64; return null for any other input."""
    value = _parse_id(text)
    return F.when(value < F.lit(Decimal(2**64)), value)


def id_digits(text: Column, within_64_bits: bool = True) -> Column:
    """Extract IDs as digit strings without leading zeros, with null for each invalid element.

    Returns null if the text is not a JSON array. Digit strings hash and sort much faster than
    20-digit decimals, so large joins use them as join keys and cast to ``ID_TYPE`` afterwards.
    """
    to_id = to_uint64 if within_64_bits else _parse_id
    return (
        F.when(text == "[]", F.array())
        .when(text.rlike(_PLAIN_LIST), F.regexp_extract_all(text, F.lit("[0-9]+"), 0))
        .otherwise(
            F.transform(
                parse_id_list(text), lambda element: to_id(element).cast("string")
            )
        )
    )


def list_length(text: Column) -> Column:
    """Count the elements, including invalid IDs; return null if the text is not a JSON array."""
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    # Unlike from_json, these functions do not break whole-stage code generation.
    parsed_length = F.when(is_json(text), F.json_array_length(text))
    return F.when(text.rlike(_PLAIN_LIST), comma_count + 1).otherwise(parsed_length)


def has_one_element(text: Column) -> Column:
    """Return whether the text is a JSON array with exactly one element. Never null."""
    return F.when(text.rlike(_HAS_SECOND_ELEMENT), False).otherwise(
        list_length(text).eqNullSafe(1)
    )


def has_id(text: Column) -> Column:
    """Return whether the text is a JSON array with at least one valid ID. Never null."""
    return F.array_max(id_digits(text)).isNotNull()


def list_fault(text: Column) -> Column:
    """Return ``not_an_array`` or ``bad_element``, or null if the list is valid or missing."""
    has_bad_element = F.exists(
        parse_id_list(text), lambda element: to_uint64(element).isNull()
    )
    needs_parsing = ~text.isin("", "[]") & ~text.rlike(_PLAIN_LIST)
    error = F.when(has_bad_element.isNull(), "not_an_array").when(
        has_bad_element, "bad_element"
    )
    return F.when(needs_parsing, error)
