"""Composite join keys for tax lots and street addresses."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    left,
    length,
    lit,
    lower,
    nvl,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    trim,
    try_element_at,
    when,
)

from parcelworth.functions.parsing import is_full_match

# Street types and their postal abbreviations.
STREET_TYPES = {
    "street": "st",
    "road": "rd",
    "avenue": "ave",
    "drive": "dr",
    "lane": "ln",
    "court": "ct",
}

# Widths of block and lot in a lot key. The lot table stores keys as doubles, which hold 15 digits.
BLOCK_DIGITS = 5
LOT_DIGITS = 4
MAX_KEY_DIGITS = 15


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad with zeros after any leading sign. Unlike `lpad`, this never truncates."""
    text = value.cast("string")
    sign_width = (text.startswith("-") | text.startswith("+")).cast("int")
    zeros = repeat(lit("0"), width - length(text))
    return overlay(text, zeros, sign_width + 1, 0)


def concat_null_propagating(*parts: Column, separator: str = "") -> Column:
    """Concatenate parts as strings. Unlike `concat_ws`, return null if any part is null."""
    interleaved = [
        col for part in parts for col in (lit(separator), part.cast("string"))
    ]
    return concat(*interleaved[1:])


def lot_key(borough: Column, block: Column, lot: Column) -> Column:
    """Build a borough-block-lot key: (3, 42, 7) gives 3000420007. Null if a part has non-digits."""
    all_digits = is_full_match(
        concat_null_propagating(borough, block, lot, separator="/"), r"\d+/\d+/\d+"
    )
    key = concat_null_propagating(
        borough, zero_pad(block, BLOCK_DIGITS), zero_pad(lot, LOT_DIGITS)
    )
    return when(all_digits & (length(key) <= MAX_KEY_DIGITS), key.try_cast("bigint"))


def address_key(*parts: Column) -> Column:
    """Build a lowercase, space-separated join key from address parts, without trimming them."""
    return lower(concat_null_propagating(*parts, separator=" "))


def house_number(text: Column) -> Column:
    """Parse the leading digits as an integer: `12A` and `0012` both give 12."""
    return regexp_extract(text, r"\A\d+", 0).try_cast("bigint")


def tidy_street(street: Column) -> Column:
    """Lowercase a street name, remove periods and extra spaces, and abbreviate the street type."""
    cleaned = trim(regexp_replace(replace(lower(street), lit(".")), " +", " "))
    last_word = substring_index(cleaned, " ", -1)
    abbreviations = create_map(*map(lit, chain(*STREET_TYPES.items())))
    prefix = left(cleaned, length(cleaned) - length(last_word))
    return concat(prefix, nvl(try_element_at(abbreviations, last_word), last_word))
