"""Jobs that audit joins for unmatched sales and fan-out, and fuzzy match some unmatched sales.

The audits join per-key counts instead of raw rows, so a key that would fan out to millions of
rows produces only one.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    lower,
    when,
    xxhash64,
)

from parcelworth.functions.keys import (
    house_number,
    concat_null_propagating,
    tidy_street,
)
from parcelworth.operators.cleaning import MARKET_BAND
from parcelworth.operators.columns import with_columns_no_pushdown
from parcelworth.operators.joins import (
    count_by_key,
    join_on,
    with_match_count,
    filter_unmatched,
)
from parcelworth.operators.ranking import top_per_group
from parcelworth.operators.sketches import coalesce_for_sketching
from parcelworth.operators.spelling import find_one_edit_pairs
from parcelworth.operators.unions import union_by_name
from parcelworth.regions import dc, fairfax, nyc, nys
from parcelworth.session import run_concurrently
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import materialize

PARCEL_KEYS = {
    "dc_houses": "ssl",
    "dc_condos": "ssl",
    "dc_address_points": "ssl",
    "dc_residential_units": "condo_ssl",
    "fairfax_sales": "parid",
    "fairfax_address_points": "parcel_identification_number",
    "fairfax_dwellings": "parid",
    "wake_parcels": "pin_num",
    "wake_address_points": "pin_num",
}

_ADDRESS_COLUMNS = ["number", "street", "county"]


def lot_lookup(
    spark: SparkSession,
    data_dir: Input,
    borough: int = 5,
    block: int = 5742,
    lot: int = 1008,
) -> DataFrame:
    """Look up tax lots by borough, block and lot, for debugging an unmatched sale."""
    columns = ["bbl", "borocode", "block", "lot", "address"]
    lots = Extracts.of(spark, data_dir).table(
        "nyc_tax_lots", [*columns, *nyc.SPEC.numerics, *nyc.SPEC.categoricals]
    )
    return lots.filter(
        (lots.borocode == borough) & (lots.block == block) & (lots.lot == lot)
    )


def unmatched_lot_sales(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return NYC residential sales that match no tax lot and are thus excluded from the model."""
    extracts = Extracts.of(spark, data_dir)
    columns = [
        "file_path",
        "row_no",
        "borough",
        "block",
        "lot",
        "bbl",
        "sale_price",
        "sale_date",
    ]
    sales = nyc.read_residential_sales(extracts, columns)
    return filter_unmatched(sales, nyc.read_lots(extracts), "bbl").select(*columns)


def lot_match_coverage(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Count total and unmatched residential sales for each borough that has unmatched sales."""
    extracts = Extracts.of(spark, data_dir)
    sales = nyc.read_residential_sales(extracts, ["file_path", "borough", "bbl"])
    return (
        nyc.lot_coverage(sales, nyc.count_lots(extracts))
        .filter(col("borough").isNotNull() & (col("unmatched_count") > 0))
        .drop("file_count")
        .orderBy("borough")
    )


def condo_link_audit(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Report each DC condo's join status from unit to building to residential address point."""
    extracts = Extracts.of(spark, data_dir)
    building_counts = (
        extracts.table("dc_address_points", ["address", "residential_type"])
        .groupBy(col("address").alias("primary_address"))
        .agg(
            count("*").alias("points"),
            count_if(col("residential_type") == dc.RESIDENTIAL).alias("residential"),
        )
    )
    units = extracts.table("dc_residential_units", ["condo_ssl", "primary_address"])
    match_counts = (
        join_on(units, building_counts, on="primary_address", how="left")
        .groupBy(col("condo_ssl").alias("ssl"))
        .agg(
            count("*").alias("unit_count"),
            F.sum("points").alias("point_count"),
            F.sum("residential").alias("residential_count"),
        )
    )
    count_columns = ["unit_count", "point_count", "residential_count"]
    status = (
        when(col("unit_count") == 0, "no_unit")
        .when(col("point_count") == 0, "no_point")
        .when(col("residential_count") == 0, "not_residential")
        .when(col("residential_count") == 1, "linked")
        .otherwise("multiplied")
    )
    condos = extracts.table("dc_condos", ["objectid", "ssl"]).distinct()
    return (
        join_on(condos, match_counts, on="ssl", how="left")
        .fillna(0, count_columns)
        .select("objectid", "ssl", *count_columns, status.alias("status"))
    )


def address_match_coverage(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Count NYS sales per county with no join key or with zero, one or many exact matches."""
    extracts = Extracts.of(spark, data_dir)
    sales = materialize(
        nys.extract_sales_with_join_key(nys.read_files(extracts)).select(
            "county_name", "joinkey"
        )
    )
    has_key = col("joinkey").isNotNull()
    match_count = col("points")
    return (
        with_match_count(sales, nys.read_points(extracts), "joinkey", "points")
        .groupBy(lower("county_name").alias("county"))
        .agg(
            count("*").alias("sale_count"),
            count_if(~has_key).alias("no_key"),
            count_if(has_key & (match_count == 0)).alias("no_match"),
            count_if(match_count == 1).alias("one_match"),
            count_if(match_count > 1).alias("many_matches"),
        )
    )


def tolerant_address_match(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Fuzzy match NYS sales that fail the exact join due to whitespace, abbreviations or a typo.

    County and house number must match, and the normalized street names must be within an edit
    distance of one. The address point with the fewest `edits` is chosen, with ties broken by the
    smallest ID.

    Street names are compared once per distinct street in a county, and points are deduplicated by
    address beforehand, so a sale is never compared with every point on its street.
    """
    extracts = Extracts.of(spark, data_dir)
    sale_key = ["file_path", "row_no"]
    point_columns = ["point_id", "latitude", "longitude"]
    points = nys.read_points(extracts)
    sales = nys.extract_sales_with_join_key(nys.read_files(extracts))
    sales = materialize(
        sales.select(*sale_key, "joinkey", "county_name", "street_nbr", "street_name")
    )
    unmatched = filter_unmatched(sales, points, "joinkey")
    number = house_number(col("street_nbr"))
    unmatched = materialize(
        _normalize_addresses(
            unmatched, sale_key, col("county_name"), number, col("street_name")
        )
    )

    street_name = col("streetname")
    street_type = col("posttype")
    street = coalesce(
        concat_null_propagating(street_name, street_type, separator=" "), street_name
    )
    points = _normalize_addresses(
        points, point_columns, col("countyname"), col("addressnumber"), street
    )
    points = materialize(
        top_per_group(points, _ADDRESS_COLUMNS, ["point_id"], 1).drop("place")
    )

    street_matches = find_one_edit_pairs(unmatched, points, "county", "street")
    corrected = join_on(
        unmatched, street_matches, on=["county", "street"], few_matches=True
    )
    corrected = materialize(corrected.withColumn("street", col("known_text")))
    candidates = join_on(corrected, points, on=_ADDRESS_COLUMNS, few_matches=True)
    best_matches = top_per_group(candidates, sale_key, ["edits", "point_id"], 1)
    return best_matches.select(*sale_key, "point_id", "edits", "latitude", "longitude")


def _normalize_addresses(
    df: DataFrame,
    keep_columns: list[str],
    county: Column,
    number: Column,
    street: Column,
) -> DataFrame:
    address_exprs = {
        "county": lower(county),
        "number": number,
        "street": tidy_street(street),
    }
    normalized = with_columns_no_pushdown(df, address_exprs).select(
        *keep_columns, *address_exprs
    )
    return normalized.dropna(subset=_ADDRESS_COLUMNS).filter(col("street") != "")


def join_fanout_audit(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Find Fairfax parcels with several points or dwellings, which overweight sales in training."""
    extracts = Extracts.of(spark, data_dir)
    sales = MARKET_BAND.keep(
        fairfax.read_sales(extracts).filter(fairfax.is_verified()), "price"
    )
    return (
        count_by_key(sales, "parid", "sale_count")
        .join(
            count_by_key(fairfax.read_points(extracts), "parid", "point_count"), "parid"
        )
        .join(
            count_by_key(fairfax.read_dwellings(extracts), "parid", "dwelling_count"),
            "parid",
        )
        .withColumn("joined_rows", expr("sale_count * point_count * dwelling_count"))
        .withColumn("extra_rows", col("joined_rows") - col("sale_count"))
        .filter(col("extra_rows") > 0)
    )


def join_key_profile_approx(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Report each extract's row count, null parcel key count and approximate distinct key count.

    The distinct count uses a HyperLogLog sketch with a standard error of about 0.4%, which avoids
    shuffling the keys.
    """
    extracts = Extracts.of(spark, data_dir)

    def profile_join_key(table: str, key: str) -> DataFrame:
        # Hash the key first, because the sketch ignores empty strings.
        key_hash = when(col(key).isNotNull(), xxhash64(key))
        return coalesce_for_sketching(extracts.table(table, [key])).agg(
            lit(table).alias("source_table"),
            count("*").alias("row_count"),
            count_if(col(key).isNull()).alias("null_keys"),
            hll_sketch_estimate(hll_sketch_agg(key_hash, 16)).alias("distinct_keys"),
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(profile_join_key, *entry) for entry in PARCEL_KEYS.items())
        )
    )
