"""Fairfax County: all recorded transfers, joined to address points and dwellings by parcel ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from parcelworth.functions.parsing import slash_date
from parcelworth.functions.values import utc_date
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand, parse_or_reject
from parcelworth.operators.columns import rename_columns, select_columns
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.folds import get_latest_date
from parcelworth.operators.joins import JoinSource, join_on
from parcelworth.regions.base import REJECTED_ROWS, PreparedSales, Region
from parcelworth.sources.extracts import Extracts

# The `saleval_desc` value that marks a market sale in the source data.
VERIFIED = "Valid and verified sale"

SALE_COLUMNS = ("objectid", "parid", "saledt", "price", "saleval_desc")
KEY = ("sale_id", "point_id", "dwelling_id")

SPEC = FeatureSpec(
    price="price",
    date="saledt",
    numerics=(
        "x y yrblt effyr yrremod rmbed fixbath fixhalf recromarea wbfp_pf bsmtcar sfla"
    ).split(),
    categoricals="grade_desc bsmt_desc cdu_desc extwall_desc heat_desc roof".split(),
    row_order=KEY,
)

PREPARED_SCHEMA = (
    "sale_id bigint, point_id bigint, dwelling_id bigint, parid string, saledt date, price double,"
    " x double, y double, yrblt bigint, effyr bigint, yrremod bigint, rmbed bigint, fixbath bigint,"
    " fixhalf bigint, recromarea bigint, wbfp_pf bigint, bsmtcar bigint, sfla bigint,"
    " grade_desc string, bsmt_desc string, cdu_desc string, extwall_desc string, heat_desc string,"
    " roof string"
)


def read_sales(extracts: Extracts, *extra_columns: str) -> DataFrame:
    return extracts.table("fairfax_sales", [*SALE_COLUMNS, *extra_columns])


def read_sales_with_latest_flag(extracts: Extracts) -> tuple[DataFrame, Column]:
    """Return the sales and a predicate for rows recorded in the extract's latest calendar month."""
    month = trunc(utc_date(col("recorded_at")), "month")
    sales = read_sales(extracts, "recorded_at").withColumn("recorded_month", month)
    return sales, col("recorded_month") == get_latest_date(sales, "recorded_month")


def read_points(extracts: Extracts) -> DataFrame:
    column_mapping = {"objectid": "point_id", "parcel_identification_number": "parid"}
    return rename_columns(extracts.table("fairfax_address_points"), column_mapping)


def read_dwellings(extracts: Extracts) -> DataFrame:
    column_mapping = {"objectid": "dwelling_id", "user13_desc": "roof"}
    return rename_columns(extracts.table("fairfax_dwellings"), column_mapping)


def is_verified() -> Column:
    return col("saleval_desc") == VERIFIED


def prepare(extracts: Extracts, band: PriceBand = MARKET_BAND) -> PreparedSales:
    sales = read_sales(extracts)
    return prepare_tables(sales, read_points(extracts), read_dwellings(extracts), band)


def prepare_tables(
    sales: DataFrame,
    points: JoinSource,
    dwellings: JoinSource,
    band: PriceBand = MARKET_BAND,
) -> PreparedSales:
    """Join verified sales within the price band to their parcel's address points and dwellings.

    Rows are not deduplicated: a parcel with two points and two dwellings yields four rows per sale.
    """
    accepted, rejected = _parse_market_sales(sales, band)
    joined = join_on(accepted, points, dwellings, on="parid")
    columns = [*KEY, "parid", SPEC.date, SPEC.price, *SPEC.numerics, *SPEC.categoricals]
    return PreparedSales(select_columns(joined, columns), {REJECTED_ROWS: rejected})


def dated_parcel_sales(sales: DataFrame, band: PriceBand = MARKET_BAND) -> DataFrame:
    """Return verified sales within the price band that have a non-null `parid` and `sale_date`.

    Supports both batch and streaming DataFrames.
    """
    accepted, _ = _parse_market_sales(sales, band)
    return rename_columns(
        accepted.dropna(subset=["parid", "saledt"]), {"saledt": "sale_date"}
    )


def _parse_market_sales(
    sales: DataFrame, band: PriceBand
) -> tuple[DataFrame, DataFrame]:
    market_sales = band.keep(sales.filter(is_verified()), SPEC.price)
    accepted, rejected = parse_or_reject(market_sales, {SPEC.date: slash_date})
    return rename_columns(accepted, {"objectid": "sale_id"}), rejected


REGION = Region("fairfax", prepare, SPEC, (*KEY, "parid"), "parid")
