from datetime import date

from parcelworth.functions.parsing import iso_date, plain_decimal
from parcelworth.operators.cleaning import MARKET_BAND, parse_or_reject, percentile_band
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows


def test_market_band_bounds_are_exclusive(spark):
    prices = [0.0, 100_000.0, 100_001.0, 1_999_999.0, 2_000_000.0, float("nan"), None]
    sales_df = create_small_dataframe(
        spark, [(price,) for price in prices], "price double"
    )
    assert_same_rows(
        MARKET_BAND.keep(sales_df, "price"), [(100_001.0,), (1_999_999.0,)]
    )


def test_percentile_band_drops_all_values_equal_to_a_bound(spark):
    sales_df = create_small_dataframe(
        spark, [(price,) for price in [0, 0, 0, 5, 6, 9, 9]], "price int"
    )
    assert_same_rows(
        percentile_band(sales_df, "price").keep(sales_df, "price"), [(5.0,), (6.0,)]
    )


def test_parse_or_reject_quarantines_raw_malformed_rows_and_keeps_nulls(spark):
    rows = [("1", "2024-01-31"), (None, None), ("$1", "soon"), ("1", "")]
    raw_df = create_small_dataframe(spark, rows, "price string, day string")
    accepted_df, rejected_df = parse_or_reject(
        raw_df, {"price": plain_decimal, "day": iso_date}
    )
    assert_same_rows(accepted_df, [(1.0, date(2024, 1, 31)), (None, None)])
    assert_same_rows(
        rejected_df, [("$1", "soon", "unreadable price"), ("1", "", "unreadable day")]
    )
