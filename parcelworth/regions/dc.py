"""Washington DC: houses and condominium units, each with its most recent sale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from parcelworth.functions.parsing import slash_date
from parcelworth.functions.values import yes_flag, zero_to_null
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand, parse_or_reject
from parcelworth.operators.columns import (
    rename_columns,
    select_columns,
    select_common_columns,
)
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.joins import join_on
from parcelworth.operators.unions import union_by_name
from parcelworth.regions.base import REJECTED_ROWS, PreparedSales, Region
from parcelworth.sources.extracts import Extracts

# Codes used in the source data for a market sale and a residential address.
QUALIFIED = "Q"
RESIDENTIAL = "RESIDENTIAL"

SPEC = FeatureSpec(
    price="price",
    date="saledate",
    numerics=(
        "latitude longitude bathrm hf_bathrm rooms bedrm ayb yr_rmdl eyb stories gba grade cndtn"
        " kitchens fireplaces landarea num_units"
    ).split(),
    categoricals="heat roof extwall intwall ac usecode".split(),
    row_order=("kind <> 'house'", "objectid"),
)

_SALE_COLUMNS = (
    "kind objectid ssl address residential_type qualified saledate price".split()
)


def prepare(extracts: Extracts, band: PriceBand = MARKET_BAND) -> PreparedSales:
    table_names = (
        "dc_houses",
        "dc_condos",
        "dc_address_points",
        "dc_residential_units",
    )
    return prepare_tables(*map(extracts.table, table_names), band)


def prepare_tables(
    houses: DataFrame,
    condos: DataFrame,
    points: DataFrame,
    units: DataFrame,
    band: PriceBand = MARKET_BAND,
) -> PreparedSales:
    """Return qualified sales within the price band, one row per matching address point.

    Houses join directly to address points. Condos join through their unit's building address, and
    only to residential points. House-only columns are null for condos.
    """
    houses, rejected_houses = _parse_market_sales(houses, "house", band)
    condos, rejected_condos = _parse_market_sales(condos, "condo", band)
    houses = join_on(houses, points, on="ssl")
    condos = select_common_columns(_geocode_condos(condos, units, points), houses)
    homes = union_by_name([houses, condos], fill_missing=True, widen=True).withColumns(
        {
            "ayb": zero_to_null(col("ayb")),
            "eyb": zero_to_null(col("eyb")),
            "ac": yes_flag(col("ac")),
        }
    )
    rejected = union_by_name(
        [rejected_houses, rejected_condos], fill_missing=True, widen=True
    )
    sales = select_columns(homes, [*_SALE_COLUMNS, *SPEC.numerics, *SPEC.categoricals])
    return PreparedSales(sales, {REJECTED_ROWS: rejected})


def _parse_market_sales(
    homes: DataFrame, kind: str, band: PriceBand
) -> tuple[DataFrame, DataFrame]:
    qualified = homes.filter(col("qualified") == QUALIFIED).withColumn(
        "kind", lit(kind)
    )
    return parse_or_reject(band.keep(qualified, SPEC.price), {SPEC.date: slash_date})


def _geocode_condos(
    condos: DataFrame, units: DataFrame, points: DataFrame
) -> DataFrame:
    units = rename_columns(units, {"condo_ssl": "ssl", "full_address": "address"})
    buildings = points.filter(col("residential_type") == RESIDENTIAL)
    buildings = rename_columns(buildings, {"address": "primary_address"})
    condo_units = join_on(condos, units, on="ssl")
    geocoded = join_on(condo_units, buildings, on="primary_address", compute_once=True)
    return rename_columns(geocoded, {"living_gba": "gba"})


REGION = Region(
    "dc", prepare, SPEC, ("kind", "objectid", "ssl", "latitude", "longitude"), "ssl"
)
