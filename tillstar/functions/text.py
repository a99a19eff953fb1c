"""Strict parsers that convert staged text to typed values, returning null for invalid input.

Spark's casts alone are too permissive for a warehouse: they accept tabs, non-ASCII digits, time
zone suffixes and partial dates. Each parser validates the format, then the cast checks the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, length, lit, octet_length, when

BLANK_CHARACTERS = " \t\r\n"

# In Java regexes, \d matches only ASCII digits.
_INTEGER_PATTERN = r"[+-]?+\d++"
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d)?+"


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    # Blank strings sort before "!", so the comparison skips the trim for nearly all values.
    return text.isNull() | ((text < "!") & (btrim(text, lit(BLANK_CHARACTERS)) == ""))


def blank_to_null(text: Column) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(~is_blank(text), text)


def is_within_length(text: Column, max_length: int) -> Column:
    """Check for at most ``max_length`` code points, trying the cheaper byte count first."""
    return (octet_length(text) <= max_length) | (length(text) <= max_length)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse digits with an optional sign: ``036`` becomes 36 and ``12.0`` becomes null."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number in plain or scientific notation, rounding half away from zero."""
    is_plain = _matches_pattern(text, _DECIMAL_PATTERN)
    is_scientific = _matches_pattern(text, f"{_DECIMAL_PATTERN}[eE]{_INTEGER_PATTERN}")
    # The decimal cast would spend minutes expanding 1e-99999999, and treats 0e99 as an overflow.
    is_zero = text.try_cast("double") == 0
    valid_text = when(is_plain, text).when(
        is_scientific, when(is_zero, "0").otherwise(text)
    )
    return valid_text.try_cast(data_type)


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def read_time(text: Column) -> Column:
    """Parse a date with an optional ``HH:MM`` or ``HH:MM:SS`` as a ``timestamp_ntz``."""
    is_well_formed = _matches_pattern(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?+")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+{pattern} *+\z")
