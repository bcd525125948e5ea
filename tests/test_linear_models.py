from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from parcelworth.models.linear import fit_log_linear
from parcelworth.models.repeat_sales import yearly_price_index
from parcelworth.plans import prices, yardsticks
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows


def test_recovers_coefficients_from_noise_free_prices(spark):
    terms = {"rooms": col("id") % 7, "far_out": F.pow("id", 3) + 1e9}
    price = exp(3 + 0.9 * terms["rooms"] - 4e-6 * (terms["far_out"] - 1e9))
    fit = fit_log_linear(spark.range(150), when(col("id") > 0, price), terms)
    expected = {"intercept": 4003, "rooms": 0.9, "far_out": -4e-6}
    assert fit.row_count == 149 and fit.coefficients == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize("second", ["0.1D", "2 * id + 1", "NULL"])
def test_fit_returns_none_for_collinear_or_null_terms(spark, second):
    terms = {"first": col("id"), "second": expr(second)}
    assert fit_log_linear(spark.range(50), col("id") + 1, terms) is None


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_fairfax_fit_minimizes_tweedie_loss(spark, request, tables):
    tables = request.getfixturevalue(tables)
    sales = tables.frame("prepared_fairfax_sales").dropna(
        subset=["saledt", "fixbath", "sfla"]
    )
    sales = sales[sales.sfla > 0]
    years = [
        (sale_date.date() - date(2020, 1, 1)).days / 365.25
        for sale_date in sales.saledt
    ]
    design_matrix = np.column_stack(
        [np.ones(len(sales)), np.log(sales.sfla), sales.fixbath, years]
    )

    fit = yardsticks.tweedie_linear_fit(spark, tables.path).collect()
    assert [row.term for row in fit] == ["intercept", "log_area", "baths", "years"]
    assert {row.row_count for row in fit} == {len(sales)}
    sqrt_mu = np.exp(design_matrix.astype(float) @ [row.coefficient for row in fit] / 2)
    assert (
        np.abs((sqrt_mu - sales.price.to_numpy() / sqrt_mu) @ design_matrix).max()
        < 1e-10 * sqrt_mu.sum()
    )


def test_price_index_excludes_years_not_connected_to_base_year(spark):
    rows = [
        ("a", 2001, 50.0),
        ("a", 2001, 200.0),
        ("a", 2005, 150.0),
        ("b", 2003, 100.0),
        ("b", 2005, 300.0),
        ("c", 2002, 100.0),
        ("c", 2004, 900.0),
        ("d", 1999, 100.0),
    ]
    dated_rows = [(parcel, date(year, 6, 1), price) for parcel, year, price in rows]
    sales = create_small_dataframe(
        spark, dated_rows, "parcel string, day date, price double"
    )
    expected = [(2001, 100.0, 1), (2003, 50.0, 1), (2005, 150.0, 2)]
    assert_same_rows(yearly_price_index(sales, "parcel", "day", "price"), expected)
    assert yearly_price_index(sales.limit(2), "parcel", "day", "price").isEmpty()


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_price_index_matches_least_squares_over_all_pairs(spark, request, tables):
    tables = request.getfixturevalue(tables)
    sales = tables.frame("dated_parcel_sales")
    log_means = (
        np.log(sales.price)
        .groupby([sales.parid, sales.sale_date.dt.year])
        .mean()
        .reset_index()
    )
    pairs = log_means.join(
        log_means.groupby("parid").shift(), rsuffix="_before"
    ).dropna()
    prev_year_dummies = pd.get_dummies(pairs.sale_date_before, dtype=int)
    design_matrix = pd.get_dummies(pairs.sale_date, dtype=int).sub(
        prev_year_dummies, fill_value=0
    )
    log_levels = [
        0,
        *np.linalg.lstsq(design_matrix.iloc[:, 1:], pairs.price - pairs.price_before)[
            0
        ],
    ]
    expected = [
        (
            int(year),
            float(100 * np.exp(log_level)),
            int(design_matrix[year].abs().sum()),
        )
        for year, log_level in zip(design_matrix, log_levels)
    ]
    assert_same_rows(prices.repeat_sales_index(spark, tables.path), expected)
