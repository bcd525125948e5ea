"""New York State: sales from many ragged CSV files, geocoded by street address."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelworth.functions.keys import address_key
from parcelworth.functions.parsing import iso_date, plain_decimal
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand, parse_or_reject
from parcelworth.operators.columns import (
    column,
    with_columns_no_pushdown,
    rename_columns,
    require_columns,
    select_columns,
)
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.joins import JoinSource, join_on
from parcelworth.regions.base import REJECTED_ROWS, SKIPPED_FILES, PreparedSales, Region
from parcelworth.sources.extracts import Extracts
from parcelworth.sources.files import FileSource, skipped_files
from parcelworth.sources.ragged_csv import decode_csv_files, records_to_columns
from parcelworth.sources.storage import materialize_parquet

# Naming convention, encoding and expected header of the publisher's sales files.
SALE_FILES = FileSource("nys", ".CSV")
ENCODING = "iso-8859-1"
HEADER = (
    "swis_code,county_name,street_nbr,street_name,prop_class,total_av,sale_date,sale_price,remarks"
).split(",")

KEY = ("file_path", "row_no", "point_id")
LOCATION_COLUMNS = ("point_id", "latitude", "longitude")

# The files have few property attributes, so this spec is only a baseline for callers to customize.
SPEC = FeatureSpec(
    price="sale_price",
    date="sale_date",
    numerics=("latitude", "longitude", "total_av"),
    categoricals=("prop_class", "county_name"),
    row_order=KEY,
)


def decode(files: DataFrame) -> DataFrame:
    return decode_csv_files(files, HEADER, ENCODING)


def read_files(extracts: Extracts) -> DataFrame:
    return decode(extracts.files(SALE_FILES))


def extract_sales_with_join_key(decoded: DataFrame) -> DataFrame:
    """Return the records of valid files as string columns, with an address-based `joinkey`."""
    join_key = address_key(*map(col, ("county_name", "street_nbr", "street_name")))
    return with_columns_no_pushdown(
        records_to_columns(decoded, HEADER), {"joinkey": join_key}
    )


def read_points(extracts: Extracts) -> DataFrame:
    """Read the address points and add an address-based `joinkey`."""
    join_key = address_key(
        *map(col, ("countyname", "addressnumber", "streetname", "posttype"))
    )
    points = extracts.table("nys_address_points")
    return rename_columns(points, {"objectid": "point_id"}).withColumn(
        "joinkey", join_key
    )


def read_locations(extracts: Extracts) -> DataFrame:
    """Read only the address point columns that `geocode` needs."""
    return read_points(extracts).select("joinkey", *LOCATION_COLUMNS)


def geocode(
    sales: DataFrame, locations: JoinSource, keep_unmatched: bool = False
) -> DataFrame:
    """Join sales to address points on the exact address key, returning one row per match."""
    geocoded = join_on(
        sales, locations, on="joinkey", how="left" if keep_unmatched else "inner"
    )
    return select_columns(geocoded, [*sales.columns, *LOCATION_COLUMNS])


def prepare(extracts: Extracts) -> PreparedSales:
    """Return all sales that match an address point, without parsing or price filtering."""
    locations = read_locations(extracts)
    decoded = materialize_parquet(read_files(extracts), "state-files")
    return PreparedSales(
        geocode(extract_sales_with_join_key(decoded), locations),
        {SKIPPED_FILES: skipped_files(decoded)},
    )


def prepare_for_model(
    extracts: Extracts, band: PriceBand = MARKET_BAND, spec: FeatureSpec = SPEC
) -> PreparedSales:
    """Parse the string columns in `spec` and keep sales with a date and a price within `band`.

    Numeric predictor values that are not plain decimal numbers become null.
    """
    geocoded = prepare(extracts)
    require_columns(geocoded.sales, [spec.price, *spec.predictors], "the state sales")
    parsed, rejected = parse_or_reject(
        geocoded.sales, {spec.price: plain_decimal, spec.date: iso_date}
    )
    string_columns = [
        name
        for name, type_ in parsed.dtypes
        if name in spec.numerics and type_ == "string"
    ]
    sales = band.keep(parsed, spec.price).filter(column(spec.date).isNotNull())
    sales = sales.withColumns(
        {name: plain_decimal(column(name)) for name in string_columns}
    )
    return PreparedSales(sales, {**geocoded.unusable, REJECTED_ROWS: rejected})


def region_with_spec(spec: FeatureSpec) -> Region:
    """Build a New York State region whose model trains on the columns in `spec`."""
    return Region("nys", partial(prepare_for_model, spec=spec), spec, KEY, "joinkey")


REGION = region_with_spec(SPEC)
