"""Baseline valuations used to benchmark the gradient-boosted trees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_diff,
    lit,
    log,
    try_divide,
    when,
)

from parcelworth.functions.values import is_finite, relative_error, sum_if
from parcelworth.models.linear import fit_log_linear
from parcelworth.operators.columns import unpivot_values
from parcelworth.operators.folds import (
    NINE_MONTH_FOLDS,
    TEST,
    TRAIN,
    RollingFolds,
    get_latest_date,
)
from parcelworth.operators.ranking import exact_quantiles
from parcelworth.plans.preparation import union_common_sales
from parcelworth.regions import fairfax, wake
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import materialize
from parcelworth.sources.tables import create_small_dataframe

TREND_ORIGIN = "2020-01-01"
DAYS_PER_YEAR = 365.25


def baseline_backtest(
    spark: SparkSession, data_dir: Input, folds: RollingFolds = NINE_MONTH_FOLDS
) -> DataFrame:
    """Compute the MAPE per region and fold of always predicting the mean training price."""
    sales = union_common_sales(Extracts.of(spark, data_dir)).select(
        "region", "sale_date", "price"
    )
    sales = materialize(sales.filter(col("sale_date").isNotNull()))
    # Both broadcast tables have at most one row per region and fold, regardless of data volume.
    latest_dates = sales.groupBy("region").agg(F.max("sale_date").alias("latest"))
    price_counts = (
        sales.join(broadcast(latest_dates), "region")
        .withColumn("day", folds.merge_old_days(col("sale_date"), col("latest")))
        .groupBy("region", "latest", "day", "price")
        .agg(count("*").alias("rows"))
    )
    fold_prices = folds.assign(price_counts, "day", col("latest"))
    keys = ["region", "fold"]
    means = fold_prices.groupBy(*keys).agg(
        _weighted_mean(TRAIN, col("price")).alias("prediction")
    )
    error = relative_error(col("price"), col("prediction"))
    return (
        fold_prices.join(broadcast(means), keys)
        .groupBy(*keys)
        .agg(
            _weighted_sum(TRAIN, lit(1)).alias("train_rows"),
            _weighted_sum(TEST, lit(1)).alias("test_rows"),
            F.max("prediction").alias("prediction"),
            _weighted_mean(TRAIN, error).alias("train_mape"),
            _weighted_mean(TEST, error).alias("test_mape"),
        )
        .filter("train_rows > 0 AND test_rows > 0")
    )


def _weighted_sum(dataset: str, value: Column) -> Column:
    return sum_if(col("dataset") == dataset, col("rows") * value)


def _weighted_mean(dataset: str, value: Column) -> Column:
    return try_divide(_weighted_sum(dataset, value), _weighted_sum(dataset, lit(1)))


def assessed_value_accuracy(
    spark: SparkSession, data_dir: Input, folds: RollingFolds = NINE_MONTH_FOLDS
) -> DataFrame:
    """Evaluate Wake assessed values against the sale prices in each fold's test month."""
    sales = wake.prepare(Extracts.of(spark, data_dir)).sales
    sales = materialize(sales.select("sale_date", "totsalprice", "total_value"))
    test_sales = folds.test_rows(
        sales, "sale_date", get_latest_date(sales, "sale_date")
    )
    price = col("totsalprice")
    total_value = col("total_value")
    assessed = when(is_finite(total_value) & (total_value > 0), total_value)
    metrics = {
        "median_error": relative_error(price, assessed),
        "median_ratio": assessed / price,
    }

    fold_stats = test_sales.groupBy("fold").agg(
        count("*").alias("test_rows"),
        count(assessed).alias("scored_rows"),
        avg(relative_error(price, assessed)).alias("mape"),
    )
    unpivoted = test_sales.select("fold", unpivot_values(metrics, "measure", "value"))
    medians = exact_quantiles(
        unpivoted, ["fold", "measure"], col("value"), {"median": 0.5}
    )
    pivoted_medians = (
        medians.groupBy("fold").pivot("measure", list(metrics)).max("median")
    )
    return fold_stats.join(pivoted_medians, "fold", "left")


def tweedie_linear_fit(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Fit an interpretable log-linear model of Fairfax prices on living area, baths and time.

    Uses the same Tweedie loss as the boosted trees. Returns an empty DataFrame if the coefficients
    are not identifiable, for example because the terms are collinear.
    """
    sales = fairfax.prepare(Extracts.of(spark, data_dir)).sales.filter(col("sfla") > 0)
    terms = {
        "log_area": log("sfla"),
        "baths": col("fixbath"),
        "years": date_diff("saledt", lit(TREND_ORIGIN).cast("date")) / DAYS_PER_YEAR,
    }
    fit = fit_log_linear(sales, col("price"), terms)
    rows = [(*term, fit.row_count) for term in fit.coefficients.items()] if fit else []
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, row_count bigint"
    )
