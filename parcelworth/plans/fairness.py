"""Jobs that measure valuation error and bias by price tier and by geographic area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    log2,
    regr_slope,
    when,
)

from parcelworth.functions.values import is_finite, price_tier
from parcelworth.models.settings import FULL_SIZE, BoostingSettings
from parcelworth.operators.columns import unpivot_values
from parcelworth.operators.ranking import exact_quantiles
from parcelworth.plans.backtests import run_region_backtest
from parcelworth.plans.prices import FEET_PER_MILE
from parcelworth.regions import fairfax, wake
from parcelworth.sources.extracts import Extracts, Input

_MAX_ABS_COORDINATE = 1e15


def valuation_ratio_study(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Compare the Wake assessor's and the model's value-to-price ratios by price tier.

    Reports the standard assessment equity metrics: the `median_ratio`, the coefficient of
    dispersion `cod`, the price-related differential `prd` and, for the tier `all`, the
    price-related bias `prb`. A `prd` above 1 or a negative `prb` means low-priced homes are
    overvalued.
    """
    run = run_region_backtest(
        wake.REGION, Extracts.of(spark, data_dir), output_dir, settings
    )
    value_columns = {"assessor": col("total_value"), "model": col("predictions")}
    price = col(wake.SPEC.price)
    value = col("value")
    median = col("median_ratio")
    tiers = explode(array(lit("all"), price_tier(price))).alias("price_tier")
    valuations = (
        run.write_errors()
        .filter(is_finite(value_columns["assessor"]) & (value_columns["assessor"] > 0))
        .select(price, unpivot_values(value_columns, "valuer", "value"))
        .select("*", tiers)
    )
    group_keys = ["price_tier", "valuer"]
    ratio = value / price
    # The price band spans only a few tiers, so the medians are small enough to broadcast.
    medians = broadcast(
        exact_quantiles(valuations, group_keys, ratio, {"median_ratio": 0.5})
    )

    deviation = (ratio - median) / median
    log_value_proxy = log2((value / median + price) / 2)
    has_slope = (col("price_tier") == "all") & (
        F.min(log_value_proxy) < F.max(log_value_proxy)
    )
    metrics = {
        "median_ratio": F.max(median),
        "cod": 100 * avg(F.abs(deviation)),
        "prd": avg(ratio) * F.sum(price) / F.sum(value),
        "prb": when(has_slope, regr_slope(deviation, log_value_proxy)),
    }
    metrics_by_valuer = (
        valuations.join(medians, group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rows"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )
    pivot_columns = [
        F.max(when(col("valuer") == valuer, col(name))).alias(f"{valuer}_{name}")
        for valuer in value_columns
        for name in metrics
    ]
    return metrics_by_valuer.groupBy("price_tier").agg(
        F.max("rows").alias("row_count"), *pivot_columns
    )


def error_by_neighbourhood(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    cell_size: float = FEET_PER_MILE,
) -> DataFrame:
    """Compute the Fairfax backtest's MAPE and bias per square grid cell.

    A positive bias means overvaluation. Homes without valid coordinates are grouped into one cell
    with null `cell_x` and `cell_y`.
    """
    run = run_region_backtest(
        fairfax.REGION, Extracts.of(spark, data_dir), output_dir, settings
    )
    x = col("x")
    y = col("y")
    price = col("price")
    in_range = (F.abs(x) <= _MAX_ABS_COORDINATE) & (F.abs(y) <= _MAX_ABS_COORDINATE)
    has_valid_coords = in_range & ((x != 0) | (y != 0))
    cell_keys = [
        when(has_valid_coords, floor(col(axis) / cell_size)).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    return (
        run.backtest.errors()
        .groupBy(*cell_keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("parid").alias("parcel_count"),
            avg(price).alias("mean_price"),
            avg("error").alias("mape"),
            avg((col("predictions") - price) / price).alias("bias"),
        )
    )
