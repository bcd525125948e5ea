"""Column helpers for missing values, flags, date conversions and the error metric."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    nullif,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

_MICROSECONDS_PER_DAY = 86_400_000_000


def zero_to_null(value: Column) -> Column:
    """Replace 0 with null. Assessors use 0 as a sentinel for an unknown year."""
    return nullif(value, lit(0))


def yes_flag(text: Column) -> Column:
    """Return true for exactly `Y`, null for null and false otherwise."""
    return text == "Y"


def number_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def to_decimal_amount(dollars: Column) -> Column:
    """Cast a dollar amount to decimal so that sums do not depend on row order."""
    return dollars.cast("decimal(28,10)")


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match `condition`, returning 0 if none match."""
    return F.sum(when(condition, amount).otherwise(0))


def epoch_days(day: Column) -> Column:
    """Convert a date to days since 1970-01-01, the encoding used for model features."""
    return unix_date(day).cast("double")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = floor(unix_micros(instant).cast("decimal(20,0)") / _MICROSECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def price_tier(price: Column, width: int = 250_000) -> Column:
    """Round the price down to a multiple of `width` and return it as an integer string."""
    return (floor(price / width) * width).cast("string")


def relative_error(price: Column, estimate: Column) -> Column:
    """Return `|price - estimate| / price`, or null if the price is 0. Its mean is the MAPE."""
    return try_divide(F.abs(price - estimate), price)
