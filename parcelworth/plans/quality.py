"""Data quality jobs that validate extracts before a long run and profile the preparation steps."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from parcelworth.functions.parsing import is_unparseable, slash_date
from parcelworth.functions.values import number_or_null
from parcelworth.operators.cleaning import MARKET_BAND
from parcelworth.operators.columns import unpivot_values, require_columns
from parcelworth.operators.joins import count_by_key
from parcelworth.operators.unions import union_by_name
from parcelworth.regions import dc, fairfax
from parcelworth.session import run_concurrently
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import resolve_output_dir
from parcelworth.sources.tables import write_table

# The parcel, date and price columns of each sales extract.
SALE_EXTRACTS = {
    "dc_houses": ("ssl", "saledate", "price"),
    "dc_condos": ("ssl", "saledate", "price"),
    "fairfax_sales": ("parid", "saledt", "price"),
    "wake_parcels": ("pin_num", "sale_date", "totsalprice"),
}

# The DC columns that filters and flags compare by exact string match.
FILTER_COLUMNS = {
    "dc_houses": ("qualified", "ac"),
    "dc_condos": ("qualified", "ac"),
    "dc_address_points": ("residential_type",),
}


def validate_sale_extracts(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Return one row per missing or invalid parcel key, date or price in the sale extracts.

    Invalid rows are written in full to `quarantine/<extract>` with an added `problems` column.
    """
    extracts = Extracts.of(spark, data_dir)
    quarantine_dir = resolve_output_dir(spark, output_dir, "quarantine")

    def quarantine_invalid_rows(name: str, columns: tuple[str, str, str]) -> DataFrame:
        raw_df = extracts.raw(name)
        require_columns(raw_df, ["objectid", *columns], name)
        quarantined = write_table(
            _find_invalid_rows(raw_df, *map(col, columns)), f"{quarantine_dir}/{name}"
        )
        source_cols = lit(name).alias("source_table"), col("objectid").cast("bigint")
        return quarantined.select(*source_cols, inline("problems"))

    tasks = [
        partial(quarantine_invalid_rows, *entry) for entry in SALE_EXTRACTS.items()
    ]
    return union_by_name(run_concurrently(spark, *tasks))


def _find_invalid_rows(
    df: DataFrame, parcel: Column, date: Column, price: Column
) -> DataFrame:
    null_string = lit(None).cast("string")
    checks = {
        "no_parcel": (parcel.isNull() | (parcel == ""), null_string),
        "padded_parcel": (parcel.startswith(" ") | parcel.endswith(" "), parcel),
        "no_date": (date.isNull(), null_string),
        "bad_date": (is_unparseable(date, slash_date(date)), date),
        "no_price": (number_or_null(price.try_cast("double")).isNull(), null_string),
    }
    violations = [
        when(
            condition,
            struct(lit(problem).alias("problem"), raw_value.alias("raw_value")),
        )
        for problem, (condition, raw_value) in checks.items()
    ]
    invalid_df = df.filter(coalesce(*violations).isNotNull())
    return invalid_df.withColumn("problems", array_compact(array(*violations)))


def preparation_funnel(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Count the Fairfax rows, sales and parcels remaining after each preparation step.

    All totals are derived from per-parcel counts, so each extract is read only once.
    """
    extracts = Extracts.of(spark, data_dir)
    date = col("saledt")
    is_verified = fairfax.is_verified()
    in_band = is_verified & MARKET_BAND.holds(col("price"))
    parcel_counts = (
        fairfax.read_sales(extracts)
        .groupBy("parid")
        .agg(
            F.count("*").alias("recorded"),
            count_if(is_verified).alias("verified"),
            count_if(in_band).alias("in_band"),
            count_if(in_band & ~is_unparseable(date, slash_date(date))).alias(
                "readable"
            ),
        )
        .join(
            count_by_key(fairfax.read_points(extracts), "parid", "points"),
            "parid",
            "left",
        )
        .join(
            count_by_key(fairfax.read_dwellings(extracts), "parid", "dwellings"),
            "parid",
            "left",
        )
    )
    # Step name -> (count of a parcel's sales passing the filters so far, join fan-out per sale).
    steps = {
        "read": ("recorded", "1"),
        "verified": ("verified", "1"),
        "with_point": ("verified", "points"),
        "with_dwelling": ("verified", "points * dwellings"),
        "in_band": ("in_band", "points * dwellings"),
        "date_checked": ("readable", "points * dwellings"),
    }
    step_totals = [
        _funnel_step(step_no, step_name, col(count_col), expr(rows_per_sale))
        for step_no, (step_name, (count_col, rows_per_sale)) in enumerate(
            steps.items(), 1
        )
    ]
    return parcel_counts.agg(array(*step_totals).alias("steps")).select(inline("steps"))


def _funnel_step(
    step_no: int, step_name: str, sale_count: Column, rows_per_sale: Column
) -> Column:
    row_count = sale_count * rows_per_sale
    return struct(
        lit(step_no).alias("step_no"),
        lit(step_name).alias("step_name"),
        zeroifnull(F.sum(row_count)).alias("row_count"),
        zeroifnull(F.sum(when(row_count > 0, sale_count))).alias("sale_count"),
        F.count(when(row_count > 0, col("parid"))).alias("parcel_count"),
    )


def top_validity_codes(
    spark: SparkSession, data_dir: Input, count: int = 10
) -> DataFrame:
    """Return the most frequent Fairfax sale validity descriptions, sorted by ascending count."""
    return (
        Extracts.of(spark, data_dir)
        .table("fairfax_sales", ["saleval_desc"])
        .groupBy("saleval_desc")
        .agg(F.count("*").alias("sale_count"))
        .orderBy(desc("sale_count"), asc_nulls_first("saleval_desc"))
        .limit(count)
        .orderBy("sale_count", desc_nulls_last("saleval_desc"))
    )


def filter_code_counts(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Count each value of the DC filter and flag columns to reveal spellings the filters miss."""
    extracts = Extracts.of(spark, data_dir)
    code_dfs = [
        extracts.table(table, columns).select(
            lit(table).alias("source_table"),
            unpivot_values(
                {name: col(name) for name in columns}, "column_name", "code"
            ),
        )
        for table, columns in FILTER_COLUMNS.items()
    ]
    keys = ["source_table", "column_name"]
    counts = (
        union_by_name(code_dfs)
        .groupBy(*keys, "code")
        .agg(F.count("*").alias("row_count"))
    )
    # Safe to broadcast: one row per column, regardless of data volume.
    totals = counts.groupBy(*keys).agg(F.sum("row_count").alias("total"))
    return counts.join(broadcast(totals), keys).select(
        *counts.columns, (col("row_count") / col("total")).alias("share")
    )


def repeated_sale_records(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Find duplicate Fairfax sale records with the same parcel, date and price."""
    sales = fairfax.read_sales(Extracts.of(spark, data_dir), "recorded_at")
    return (
        fairfax.dated_parcel_sales(sales)
        .groupBy("parid", "sale_date", "price")
        .agg(
            F.count("*").alias("record_count"),
            F.min("sale_id").alias("first_id"),
            F.min("recorded_at").alias("first_recorded"),
            F.max("recorded_at").alias("last_recorded"),
        )
        .filter(col("record_count") > 1)
    )


def predictor_profile(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Profile each numeric DC predictor for houses and condos: nulls, zeros, range and mean."""
    predictors = {name: number_or_null(col(name)) for name in dc.SPEC.numerics}
    value = col("value")
    return (
        dc.prepare(Extracts.of(spark, data_dir))
        .sales.select("kind", unpivot_values(predictors, "predictor", "value"))
        .groupBy("kind", "predictor")
        .agg(
            F.count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing_count"),
            count_if(value == 0).alias("zero_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )
    )
