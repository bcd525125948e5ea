"""Wake County: parcels with their assessed values and most recent sale."""

from pyspark.sql import DataFrame

from parcelworth.functions.parsing import slash_date
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand, parse_or_reject
from parcelworth.operators.columns import rename_columns, select_columns
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.joins import join_on
from parcelworth.regions.base import REJECTED_ROWS, PreparedSales, Region
from parcelworth.sources.extracts import Extracts

KEY = ("parcel_id", "point_id")

SPEC = FeatureSpec(
    price="totsalprice",
    date="sale_date",
    numerics="latitude longitude bldg_val land_val total_value year_built".split(),
    categoricals=["deisgn_styl"],
    row_order=KEY,
)


def prepare(extracts: Extracts, band: PriceBand = MARKET_BAND) -> PreparedSales:
    parcels = extracts.table("wake_parcels")
    points = extracts.table("wake_address_points")
    return prepare_tables(parcels, points, band)


def prepare_tables(
    parcels: DataFrame, points: DataFrame, band: PriceBand = MARKET_BAND
) -> PreparedSales:
    """Return parcels whose last sale price is within `band`, one row per address point."""
    sales, rejected = parse_or_reject(
        band.keep(parcels, SPEC.price), {SPEC.date: slash_date}
    )
    return PreparedSales(geocode_parcels(sales, points), {REJECTED_ROWS: rejected})


def geocode_parcels(parcels: DataFrame, points: DataFrame) -> DataFrame:
    """Join parcels, sold or not, to their address points, returning one row per match."""
    geocoded = join_on(
        rename_columns(parcels, {"objectid": "parcel_id"}),
        rename_columns(points, {"objectid": "point_id"}),
        on="pin_num",
    )
    columns = [
        *KEY,
        "pin_num",
        SPEC.date,
        SPEC.price,
        *SPEC.numerics,
        *SPEC.categoricals,
    ]
    return select_columns(geocoded, columns)


REGION = Region("wake", prepare, SPEC, KEY, "pin_num")
