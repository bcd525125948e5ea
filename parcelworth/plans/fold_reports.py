"""Jobs that build and validate the rolling folds before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from parcelworth.functions.values import sum_if
from parcelworth.operators.folds import NINE_MONTH_FOLDS, RollingFolds, get_latest_date
from parcelworth.plans.preparation import union_common_sales
from parcelworth.regions import dc, fairfax, wake
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import materialize


def sale_date_bounds(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Report each region's earliest and latest prepared sale dates and its null date count.

    All folds are anchored to the latest date, so use this report to catch a stale extract or a
    mistyped future date early.
    """
    sale_date = col("sale_date")
    return (
        union_common_sales(Extracts.of(spark, data_dir))
        .groupBy("region")
        .agg(
            F.min(sale_date).alias("first_date"),
            F.max(sale_date).alias("last_date"),
            count(sale_date).alias("dated_rows"),
            count_if(sale_date.isNull()).alias("undated_rows"),
        )
    )


def rolling_folds(
    spark: SparkSession, data_dir: Input, folds: RollingFolds = NINE_MONTH_FOLDS
) -> DataFrame:
    """Assign prepared Wake sales to each fold's training and test sets, with the fold's bounds."""
    sales = wake.prepare(Extracts.of(spark, data_dir)).sales
    sales = materialize(sales.select(*wake.KEY, "sale_date"))
    latest_date = get_latest_date(sales, "sale_date")
    fold = col("fold")
    return folds.assign(sales, "sale_date", latest_date).select(
        "fold",
        "dataset",
        *sales.columns,
        folds.train_end(fold, latest_date).alias("train_end"),
        folds.test_end(fold, latest_date).alias("test_end"),
    )


def fold_summary(
    spark: SparkSession, data_dir: Input, folds: RollingFolds = NINE_MONTH_FOLDS
) -> DataFrame:
    """Report the row count and date range of each DC fold's training and test sets."""
    sale_dates = materialize(
        dc.prepare(Extracts.of(spark, data_dir)).sales.select("saledate")
    )
    return folds.summary(
        sale_dates, "saledate", get_latest_date(sale_dates, "saledate")
    )


def fold_leakage_audit(
    spark: SparkSession, data_dir: Input, folds: RollingFolds = NINE_MONTH_FOLDS
) -> DataFrame:
    """Count each Fairfax fold's test rows that overlap training or whose parcel sold earlier."""
    # Pre-aggregate to one row per parcel and day, which bounds key skew by the number of days.
    daily_parcel_counts = materialize(
        fairfax.prepare(Extracts.of(spark, data_dir))
        .sales.groupBy("parid", "saledt")
        .agg(count("*").alias("rows"), count_distinct("sale_id").alias("sales"))
    )
    latest_date = get_latest_date(daily_parcel_counts, "saledt")
    first_sale_dates = daily_parcel_counts.groupBy("parid").agg(
        F.min("saledt").alias("first_sold")
    )
    return (
        folds.test_rows(daily_parcel_counts, "saledt", latest_date)
        .join(first_sale_dates, "parid")
        .withColumn("train_end", folds.train_end(col("fold"), latest_date))
        .groupBy("fold", "train_end")
        .agg(
            F.sum("rows").alias("test_rows"),
            F.sum("sales").alias("test_sales"),
            sum_if(expr("saledt <= train_end"), col("rows")).alias("rows_in_both"),
            sum_if(expr("first_sold < train_end"), col("rows")).alias(
                "rows_known_parcel"
            ),
        )
    )
