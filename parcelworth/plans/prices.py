"""Price analysis jobs: price bands, trends, a repeat-sales index and comparable sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    desc,
    lit,
    percentile_approx,
    trunc,
    year,
)

from parcelworth.functions.parsing import slash_date
from parcelworth.functions.values import is_finite, number_or_null
from parcelworth.models.repeat_sales import yearly_price_index
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand, percentile_band
from parcelworth.operators.folds import get_latest_date
from parcelworth.operators.joins import join_on
from parcelworth.operators.nearest import SITE_COLUMNS, find_nearest_targets
from parcelworth.operators.ranking import exact_quantiles, top_per_group
from parcelworth.operators.sketches import coalesce_for_sketching
from parcelworth.plans.preparation import union_common_sales
from parcelworth.regions import fairfax, nyc
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import materialize, materialize_parquet

FEET_PER_MILE = 5280.0


def price_band_percentile(
    spark: SparkSession, data_dir: Input, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Return lot-matched NYC residential sales priced strictly between two of their quantiles."""
    extracts = Extracts.of(spark, data_dir)
    sales = nyc.read_residential_sales(extracts, [*nyc.IDENTIFIERS, "sale_price"])
    matched_sales = nyc.join_prices_to_lots(sales, nyc.read_lots(extracts))
    band = percentile_band(matched_sales, "sale_price", low, high)
    bounds = {"low_price": lit(band.low), "high_price": lit(band.high)}
    return band.keep(matched_sales, "sale_price").withColumns(bounds)


def yearly_price_band_approx(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Approximate the yearly 5th, 50th and 95th percentiles of verified Fairfax prices in one pass.

    Each percentile is an observed price with a rank error of at most 0.02% of that year's sales.
    """
    quantiles = percentile_approx("price", [0.05, 0.5, 0.95], accuracy=5_000)
    quantile_names = ("low_price", "median_price", "high_price")
    return (
        coalesce_for_sketching(_read_verified_prices(Extracts.of(spark, data_dir)))
        .filter(col("sale_year").isNotNull() & is_finite(col("price")))
        .groupBy("sale_year")
        .agg(
            F.count("*").alias("sale_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(quantile_names)),
        )
    )


def fixed_band_loss_by_year(
    spark: SparkSession, data_dir: Input, band: PriceBand = MARKET_BAND
) -> DataFrame:
    """Count the verified Fairfax sales below, within and above the price band for each year."""
    price = col("price")
    return (
        _read_verified_prices(Extracts.of(spark, data_dir))
        .groupBy("sale_year")
        .agg(
            F.count("*").alias("sale_count"),
            count_if(price.isNull()).alias("no_price"),
            count_if(price <= band.low).alias("too_low"),
            count_if(price >= band.high).alias("too_high"),
            count_if(band.holds(price)).alias("in_band"),
        )
        .withColumn("kept_share", col("in_band") / col("sale_count"))
    )


def _read_verified_prices(extracts: Extracts) -> DataFrame:
    verified_sales = fairfax.read_sales(extracts).filter(fairfax.is_verified())
    return verified_sales.select(
        year(slash_date(col("saledt"))).alias("sale_year"),
        number_or_null(col("price")).alias("price"),
    )


def monthly_price_trend(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Aggregate prepared sales by region and month: count, date range, median price, YoY change."""
    sales = union_common_sales(Extracts.of(spark, data_dir)).filter(
        col("sale_date").isNotNull()
    )
    month = trunc("sale_date", "month").alias("sale_month")
    sales = materialize(sales.select("region", month, "sale_date", "price"))
    keys = ["region", "sale_month"]
    volumes = sales.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    medians = exact_quantiles(sales, keys, col("price"), {"median_price": 0.5})
    month_index = 12 * year("sale_month") + F.month("sale_month")
    prior_year_window = (
        Window.partitionBy("region").orderBy(month_index).rangeBetween(-12, -12)
    )
    yoy_change = col("median_price") / F.max("median_price").over(prior_year_window) - 1
    return volumes.join(medians, keys).withColumn("yearly_change", yoy_change)


def repeat_sales_index(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Compute a yearly Fairfax price index from parcels that sold more than once."""
    sales = fairfax.dated_parcel_sales(fairfax.read_sales(Extracts.of(spark, data_dir)))
    return yearly_price_index(sales, "parid", "sale_date", "price")


def comparable_sales(
    spark: SparkSession,
    data_dir: Input,
    count: int = 5,
    radius: float = FEET_PER_MILE,
    months: int = 12,
) -> DataFrame:
    """Find the nearest recent sales with the same bedroom count for each sold Fairfax home.

    The candidates are each parcel's latest sale within the last `months` months. Sales of a home's
    own parcel are excluded from its comparables.
    """
    sales = fairfax.prepare(Extracts.of(spark, data_dir)).sales
    columns = [*fairfax.KEY, "parid", "saledt", "price", "rmbed", "x", "y"]
    sales = materialize_parquet(sales.select(columns), "sales")
    x, y = col("x"), col("y")
    has_valid_coords = is_finite(x) & is_finite(y) & ((x != 0) | (y != 0))
    geocoded = sales.filter(has_valid_coords & col("rmbed").isNotNull())
    geocoded = geocoded.withColumnRenamed("rmbed", "group")

    recent = geocoded.filter(
        col("saledt") >= add_months(get_latest_date(sales, "saledt"), -months)
    )
    newest_first = [desc("saledt"), desc("sale_id"), "point_id", "dwelling_id"]
    comp_exprs = [
        f"{name} AS comp_{name}" for name in ("parid", "sale_id", "saledt", "price")
    ]
    candidates = top_per_group(recent, ["parid"], newest_first, 1).selectExpr(
        *SITE_COLUMNS, *comp_exprs
    )

    home_key = ["point_id", "dwelling_id"]
    homes = materialize_parquet(
        geocoded.select(*home_key, "parid", *SITE_COLUMNS).distinct(), "homes"
    )
    # Fetch one extra neighbor, since the results may include the home's own parcel.
    neighbors = find_nearest_targets(
        homes, candidates, "comp_sale_id", count + 1, radius
    )
    comps = join_on(homes, neighbors, on=SITE_COLUMNS, few_matches=True).filter(
        "parid <> comp_parid"
    )
    return top_per_group(comps, home_key, ["distance", "comp_sale_id"], count).select(
        *home_key, "place", "comp_sale_id", "comp_saledt", "comp_price", "distance"
    )
