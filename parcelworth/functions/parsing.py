"""Strict parsers for dates and numbers that arrive as strings in the source data.

Each parser returns null for malformed input and never raises, regardless of the session's ANSI mode
or time zone. Use `is_unparseable` to distinguish parse failures from null inputs.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, when

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Formats used in the extracts: 2024/3/31 23:30:00+00, 2024-03-31 00:00:00, 2024-03-31, -12.5, 007.
SLASH_DATE_PATTERN = rf"{_YEAR_PATTERN}/\d\d?/\d\d? {_TIME_PATTERN}\+00"
DASH_TIMESTAMP_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN}"
ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"
INTEGER_PATTERN = r"-?\d{1,18}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. A trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def slash_date(text: Column) -> Column:
    """The day written in `2024/03/31 23:30:00+00`. The `+00` is plain text and shifts nothing."""
    date_str = replace(substring_index(text, " ", 1), lit("/"), lit("-"))
    return when(is_full_match(text, SLASH_DATE_PATTERN), date_str.try_cast("date"))


def dash_timestamp_date(text: Column) -> Column:
    """The day written in `2024-03-31 00:00:00`."""
    return when(
        is_full_match(text, DASH_TIMESTAMP_PATTERN),
        substring_index(text, " ", 1).try_cast("date"),
    )


def iso_date(text: Column) -> Column:
    """Parse an ISO date such as `2024-03-31`."""
    return when(is_full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))


def is_unparseable(text: Column, parsed: Column) -> Column:
    """Check whether a non-null input failed to parse."""
    return text.isNotNull() & parsed.isNull()
