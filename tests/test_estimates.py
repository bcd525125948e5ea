"""Tests that approximate aggregation jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from parcelworth.operators.sketches import MAX_SKETCH_PARTITIONS
from parcelworth.plans import features, linkage, prices
from parcelworth.regions import fairfax
from tests.support.rows import get_executed_plan


@pytest.fixture(params=["medium", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(
    estimate: float, values: np.ndarray, quantile: float, error: float
) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_yearly_price_band_is_within_error_bound(spark, tables):
    sales = tables.frame("verified_fairfax_sales").dropna(subset="day")
    sales = sales[np.isfinite(sales.price)]
    yearly_bands = prices.yearly_price_band_approx(spark, tables.path).collect()
    assert sum(band.sale_count for band in yearly_bands) == len(sales)
    for sale_year, sale_count, *estimates in yearly_bands:
        year_prices = sales.price[sales.day.dt.year == sale_year].to_numpy()
        assert sale_count == len(year_prices)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert_is_quantile(estimate, year_prices, quantile, error=0.0002)


def test_bin_edges_are_within_error_bound(spark, tables):
    sales = tables.frame("prepared_fairfax_sales")
    train_sales = sales[sales.saledt <= sales.saledt.max() - pd.DateOffset(months=1)]
    values = {
        name: train_sales[name].dropna().to_numpy(float)
        for name in fairfax.SPEC.numerics
    }
    edges = features.predictor_bin_edges(spark, tables.path).collect()
    expected_keys = {
        (name, edge_no)
        for name in values
        if len(values[name])
        for edge_no in range(1, 256)
    }
    assert sorted(edge[:2] for edge in edges) == sorted(expected_keys)
    for name, edge_no, value_count, edge in edges:
        assert value_count == len(values[name])
        assert_is_quantile(edge, values[name], edge_no / 256, error=0.0005)


def test_distinct_parcel_count_is_within_error_bound(spark, tables):
    profiles = linkage.join_key_profile_approx(spark, tables.path).collect()
    assert len(profiles) == 9
    for table, row_count, null_keys, distinct_keys in profiles:
        keys = tables.arrow(table)[linkage.PARCEL_KEYS[table]]
        assert (row_count, null_keys) == (len(keys), keys.null_count)
        assert distinct_keys == pytest.approx(len(keys.drop_null().unique()), rel=0.015)


def test_sketch_partitions_are_capped_without_blocking_predicate_pushdown(
    spark, small, configure
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_executed_plan(prices.yearly_price_band_approx(spark, small.path))
    assert f"Coalesce {MAX_SKETCH_PARTITIONS}" in plan
    assert "EqualTo(saleval_desc" in plan and "parid" not in plan
