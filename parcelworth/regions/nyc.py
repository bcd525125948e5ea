"""New York City: sales from Excel workbooks, joined to tax lots on borough, block and lot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from parcelworth.functions.keys import lot_key
from parcelworth.functions.parsing import (
    contains_any,
    dash_timestamp_date,
    plain_decimal,
)
from parcelworth.functions.values import zero_to_null
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand, parse_or_reject
from parcelworth.operators.columns import with_columns_no_pushdown, select_columns
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.joins import JoinSource, count_by_key, join_on
from parcelworth.operators.unions import union_by_name
from parcelworth.regions.base import REJECTED_ROWS, SKIPPED_FILES, PreparedSales, Region
from parcelworth.sources.extracts import Extracts
from parcelworth.sources.files import FileSource, skipped_files
from parcelworth.sources.storage import materialize, materialize_parquet
from parcelworth.sources.workbooks import (
    decode_workbooks,
    flag_missing_headers,
    rows_to_columns,
    require_headers,
)

WORKBOOKS = FileSource("nyc", ".xlsx")

# The header row marker and the residential tax classes. Subclasses such as 2B also match.
HEADER_MARKER = "BOROUGH"
RESIDENTIAL_TAX_CLASSES = ("1", "2")

# Mapping from source headers to column names.
COLUMNS = {
    "BOROUGH": "borough",
    "NEIGHBORHOOD": "neighborhood",
    "BLOCK": "block",
    "LOT": "lot",
    "UNIT NUMBER": "unit_number",
    "GROSS SQUARE FEET": "gross_square_feet",
    "TAX CLASS AT TIME OF SALE": "tax_class",
    "SALE PRICE": "sale_price",
    "SALE DATE": "sale_date",
}
OPTIONAL_HEADERS = ("NEIGHBORHOOD", "UNIT NUMBER", "GROSS SQUARE FEET")
REQUIRED_HEADERS = tuple(name for name in COLUMNS if name not in OPTIONAL_HEADERS)

SPEC = FeatureSpec(
    price="sale_price",
    date="sale_date",
    numerics=("yearbuilt", "yearalter1", "yearalter2"),
    categoricals=("landuse", "ltdheight", "bldgclass"),
    row_order=("file_path", "row_no", "landuse", "ltdheight", "bldgclass"),
)

IDENTIFIERS = ("file_path", "row_no", "bbl")


def decode(files: DataFrame) -> DataFrame:
    return decode_workbooks(files, HEADER_MARKER)


def read_workbooks(extracts: Extracts) -> DataFrame:
    return decode(extracts.files(WORKBOOKS))


def read_lots(extracts: Extracts, *columns: str) -> DataFrame:
    """Read the tax lots whose `bbl` is a whole number, casting that key to bigint."""
    join_key = col("bbl").try_cast("bigint")
    lots = extracts.table("nyc_tax_lots", ["bbl", *columns])
    return lots.filter(join_key == col("bbl")).withColumn("bbl", join_key)


def extract_residential_sales(decoded: DataFrame) -> DataFrame:
    """Extract residential sales at any price as unparsed strings and add the `bbl` join key."""
    sales = rows_to_columns(decoded, COLUMNS)
    residential = sales.filter(contains_any(col("tax_class"), RESIDENTIAL_TAX_CLASSES))
    return with_columns_no_pushdown(
        residential, {"bbl": lot_key(col("borough"), col("block"), col("lot"))}
    )


def read_residential_sales(extracts: Extracts, columns: Sequence[str]) -> DataFrame:
    """Read `columns` of the residential sales, materialized so workbooks are decoded only once."""
    return materialize(
        select_columns(extract_residential_sales(read_workbooks(extracts)), columns)
    )


def count_lots(extracts: Extracts) -> DataFrame:
    """Return the number of tax lots per `bbl` in a `lots` column."""
    return count_by_key(read_lots(extracts), "bbl", "lots")


def lot_coverage(sales: DataFrame, lot_counts: JoinSource) -> DataFrame:
    """Count sales, sales with no matching tax lot, and distinct source files per borough."""
    return (
        join_on(sales, lot_counts, on="bbl", how="left", few_matches=True)
        .groupBy("borough")
        .agg(
            count("*").alias("sale_count"),
            count_if(col("lots").isNull()).alias("unmatched_count"),
            count_distinct("file_path").alias("file_count"),
        )
    )


def join_prices_to_lots(sales: DataFrame, lots: DataFrame) -> DataFrame:
    """Materialize one row per residential sale and matching tax lot. Unparseable prices are null."""
    price = plain_decimal(col(SPEC.price)).alias(SPEC.price)
    matched = join_on(
        sales.select(*IDENTIFIERS, SPEC.price), lots.select("bbl"), on="bbl"
    )
    return materialize(matched.select(*IDENTIFIERS, price))


def prepare(extracts: Extracts, band: PriceBand = MARKET_BAND) -> PreparedSales:
    lots = read_lots(extracts, *SPEC.numerics, *SPEC.categoricals)
    return prepare_tables(
        materialize_parquet(read_workbooks(extracts), "workbooks"), lots, band
    )


def prepare_tables(
    decoded: DataFrame, lots: DataFrame, band: PriceBand = MARKET_BAND
) -> PreparedSales:
    """Return residential sales within the price band, one row per matching tax lot."""
    require_headers(decoded, REQUIRED_HEADERS)
    priced_sales, rejected_prices = parse_or_reject(
        extract_residential_sales(decoded), {SPEC.price: plain_decimal}
    )
    valid_sales, rejected_dates = parse_or_reject(
        band.keep(priced_sales, SPEC.price), {SPEC.date: dash_timestamp_date}
    )
    lots = lots.withColumns(
        {year_col: zero_to_null(col(year_col)) for year_col in SPEC.numerics}
    )
    columns = [*IDENTIFIERS, SPEC.date, SPEC.price, *SPEC.numerics, *SPEC.categoricals]
    quarantine_tables = {
        REJECTED_ROWS: union_by_name([rejected_prices, rejected_dates], widen=True),
        SKIPPED_FILES: skipped_files(flag_missing_headers(decoded, REQUIRED_HEADERS)),
    }
    return PreparedSales(
        select_columns(join_on(valid_sales, lots, on="bbl"), columns), quarantine_tables
    )


REGION = Region("nyc", prepare, SPEC, IDENTIFIERS, "bbl")
