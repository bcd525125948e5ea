from datetime import UTC, date, datetime

import pytest

from parcelworth.functions import keys, parsing, values
from tests.support.rows import apply

NAN, INFINITY = float("nan"), float("inf")


def check(spark, func, cases: dict, input_types: str = "string") -> None:
    assert dict(zip(cases, apply(spark, func, list(cases), input_types))) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_slash_date_parses_strictly_without_time_zone_conversion(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    invalid_inputs = [
        "2023/02/29 00:00:00+00",
        "0000/01/01 00:00:00+00",
        "2024/03/31 24:00:00+00",
        "2024/03/31 00:00:60+00",
        "2024/03/31 0:00:00+00",
        "2024/03/31 00:00:00+01",
        "2024/03/31 00:00:00+00\n",
        "２０２４/03/31 00:00:00+00",
        "2024/03/31",
        "",
        None,
    ]
    valid_cases = {
        "2024/03/31 23:30:00+00": date(2024, 3, 31),
        "2024/2/9 00:00:00+00": date(2024, 2, 9),
    }
    check(spark, parsing.slash_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_dash_separated_dates_require_exact_format(spark):
    leap_day = date(2024, 2, 29)
    cases = {
        "2024-02-29 12:00:00": leap_day,
        "2024-2-29 12:00:00": None,
        "2024-02-29": None,
    }
    check(spark, parsing.dash_timestamp_date, cases)
    check(
        spark,
        parsing.iso_date,
        {"2024-02-29": leap_day, "2024-02-30": None, "2024-02": None},
    )


def test_plain_decimal(spark):
    invalid_inputs = ["1e5", "+1", " 1", "1.", ".5", "1,000", "NaN", "1d", ""]
    check(
        spark,
        parsing.plain_decimal,
        {"007": 7.0, "-1.50": -1.5} | dict.fromkeys(invalid_inputs),
    )


def test_contains_any_matches_literal_substrings(spark):
    cases = {"1": True, "1A": True, "2.": True, "2B": False, "4": False, None: None}
    check(spark, lambda col: parsing.contains_any(col, ["1", "2."]), cases)


def test_zero_pad_never_truncates_and_keeps_leading_sign(spark):
    cases = {"42": "00042", "123456": "123456", "-12": "-0012", "": "00000", None: None}
    check(spark, lambda col: keys.zero_pad(col, 5), cases)
    check(spark, lambda col: keys.zero_pad(col, 4), {7: "0007"}, "int")


def test_lot_key(spark):
    cases = {
        ("3", "42", "7"): 3000420007,
        ("3", "123456", "7"): 31234560007,
        ("3", "1234567890", "7"): 312345678900007,
        ("3", "12345678901", "7"): None,
        ("3", "42.0", "7"): None,
        ("3", "4/2", "7"): None,
        ("3", "", "7"): None,
        ("-3", "42", "7"): None,
        (None, "42", "7"): None,
    }
    check(spark, keys.lot_key, cases, "string string string")


def test_address_key_is_null_if_any_component_is_null(spark):
    cases = {
        ("ALBANY", 12, "CAÑON St "): "albany 12 cañon st ",
        ("Albany", 5, None): None,
    }
    check(spark, keys.address_key, cases, "string int string")


def test_house_number(spark):
    cases = {"12A": 12, "0012": 12, "A12": None, " 1": None, "9" * 30: None}
    check(spark, keys.house_number, cases)


def test_tidy_street_abbreviates_only_whole_word_suffix(spark):
    cases = {
        "  MAIN   Street. ": "main st",
        "Court Avenue": "court ave",
        "Harcourt": "harcourt",
        "Lane": "ln",
        "Château Rd": "château rd",
        " . ": "",
        None: None,
    }
    check(spark, keys.tidy_street, cases)


def test_sentinel_values_and_flags(spark):
    check(spark, values.zero_to_null, {0: None, 1950: 1950, None: None}, "bigint")
    check(
        spark,
        values.yes_flag,
        {"Y": True, "y": False, "N": False, "0": False, None: None},
    )
    numbers = [1.0, NAN, -INFINITY, None]
    assert apply(spark, values.number_or_null, numbers, "double") == [
        1.0,
        None,
        -INFINITY,
        None,
    ]
    assert apply(spark, values.is_finite, numbers, "double") == [
        True,
        False,
        False,
        None,
    ]


def test_date_conversions_are_time_zone_independent(spark):
    check(
        spark,
        values.epoch_days,
        {date(1970, 1, 2): 1.0, date(1969, 12, 31): -1.0},
        "date",
    )
    timestamps = [
        datetime(year, 7, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    check(spark, values.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp")


def test_relative_error(spark):
    cases = {
        (200_000.0, 250_000.0): 0.25,
        (200_000.0, 150_000.0): 0.25,
        (0.0, 1.0): None,
    }
    check(spark, values.relative_error, cases, "double double")
