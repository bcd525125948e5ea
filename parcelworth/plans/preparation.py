"""Jobs that transform raw extracts into geocoded market sales and maintain the sales tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, year
from pyspark.sql.types import StructType

from parcelworth.operators.cleaning import MARKET_BAND, PriceBand
from parcelworth.operators.unions import union_by_name
from parcelworth.regions import MODELLED_REGIONS, REGIONS, dc, fairfax, nyc, nys, wake
from parcelworth.regions.base import REJECTED_ROWS, report
from parcelworth.session import run_concurrently
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import materialize, resolve_output_dir
from parcelworth.sources.tables import append_new_rows, read_table, write_table

# Source column names for (year built, living area) in each region.
_COMMON_COLUMNS = {
    "dc": ("ayb", "gba"),
    "fairfax": ("yrblt", "sfla"),
    "nyc": ("yearbuilt", None),
    "wake": ("year_built", None),
}


def prepare_dc(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Return qualified DC house and condo sales in the price band, geocoded and cleaned.

    Sales with an unparseable date are quarantined in `dc/rejected_rows`.
    """
    region_dir = resolve_output_dir(spark, output_dir, "dc")
    return dc.prepare(Extracts.of(spark, data_dir), band).set_aside(region_dir)


def prepare_fairfax(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Return verified Fairfax sales in the price band, joined to address points and dwellings.

    Sales with an unparseable date are quarantined in `fairfax/rejected_rows`.
    """
    region_dir = resolve_output_dir(spark, output_dir, "fairfax")
    return fairfax.prepare(Extracts.of(spark, data_dir), band).set_aside(region_dir)


def prepare_nyc(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Return the NYC workbooks' residential sales in the price band, joined to tax lots.

    Sales with an unparseable price or date are quarantined in `nyc/rejected_rows`. Workbooks that
    are corrupt, have no header or lack a required column are listed in `nyc/skipped_files`.
    """
    region_dir = resolve_output_dir(spark, output_dir, "nyc")
    return nyc.prepare(Extracts.of(spark, data_dir), band).set_aside(region_dir)


def prepare_nys(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Return NYS sales as strings, each joined to every exactly matching address point.

    Files that are empty or have an unexpected header are listed in `nys/skipped_files`.
    """
    region_dir = resolve_output_dir(spark, output_dir, "nys")
    return nys.prepare(Extracts.of(spark, data_dir)).set_aside(region_dir)


def prepare_wake(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Return Wake parcels whose last sale is in the price band, joined to address points.

    Sales with an unparseable date are quarantined in `wake/rejected_rows`.
    """
    region_dir = resolve_output_dir(spark, output_dir, "wake")
    return wake.prepare(Extracts.of(spark, data_dir), band).set_aside(region_dir)


def common_sales(extracts: Extracts, name: str) -> DataFrame:
    """Return one region's prepared sales in the schema shared by all regions."""
    region = REGIONS[name]
    year_built, living_area = _COMMON_COLUMNS[name]
    return region.prepare(extracts, MARKET_BAND).sales.select(
        lit(name).alias("region"),
        col(region.parcel).cast("string").alias("parcel"),
        col(region.spec.date).alias("sale_date"),
        col(region.spec.price).alias("price"),
        col(year_built).alias("year_built"),
        (col(living_area) if living_area else lit(None))
        .cast("bigint")
        .alias("living_area"),
    )


def union_common_sales(extracts: Extracts) -> DataFrame:
    """Union `common_sales` across all modelled regions."""
    tasks = [partial(common_sales, extracts, name) for name in MODELLED_REGIONS]
    return union_by_name(run_concurrently(extracts.spark, *tasks))


def stack_regions(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    regions: Sequence[str] = MODELLED_REGIONS,
) -> DataFrame:
    """Write the regions' prepared sales to `sales_by_region` and return the full table.

    The table is partitioned by region. Rerunning a region overwrites only its partition.
    """
    extracts = Extracts.of(spark, data_dir)
    table_path = resolve_output_dir(spark, output_dir, "sales_by_region")

    def write_partition(name: str) -> StructType:
        sales = common_sales(extracts, name)
        write_table(sales.drop("region"), f"{table_path}/region={name}")
        return sales.schema

    schemas = run_concurrently(
        spark, *(partial(write_partition, name) for name in dict.fromkeys(regions))
    )
    return read_table(spark, table_path, schemas[0])


def merge_prepared_sales(sales: DataFrame, table_path: str) -> DataFrame:
    """Append prepared Fairfax sales not already in the table and return the inserted rows."""
    return append_new_rows(_with_sale_year(sales), table_path, fairfax.KEY, "sale_year")


def merge_late_sales(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Merge the Fairfax sales recorded in the latest month into a table of all earlier sales.

    The target table is `fairfax/prepared_sales`. Returns row counts per sale month before and
    after the merge, showing how far back the late-arriving data goes.
    """
    extracts = Extracts.of(spark, data_dir)
    region_dir = resolve_output_dir(spark, output_dir, "fairfax")
    table_path = f"{region_dir}/prepared_sales"
    sales, in_latest_batch = fairfax.read_sales_with_latest_flag(extracts)
    lookup_tables = fairfax.read_points(extracts), fairfax.read_dwellings(extracts)
    history = fairfax.prepare_tables(sales.filter(~in_latest_batch), *lookup_tables)
    latest_batch = fairfax.prepare_tables(sales.filter(in_latest_batch), *lookup_tables)
    rejected = union_by_name(
        [batch.unusable[REJECTED_ROWS] for batch in (history, latest_batch)]
    )
    report(rejected, f"{region_dir}/{REJECTED_ROWS}")

    existing_sales = write_table(
        _with_sale_year(history.sales), table_path, "sale_year"
    )
    counts_before = materialize(_count_rows_by_month(existing_sales, "rows_before"))
    counts_added = _count_rows_by_month(
        merge_prepared_sales(latest_batch.sales, table_path), "rows_added"
    )
    counts_after = _count_rows_by_month(
        read_table(spark, table_path, existing_sales.schema), "rows_after"
    )
    count_columns = ("rows_before", "rows_added", "rows_after")
    return (
        union_by_name([counts_before, counts_added, counts_after], fill_missing=True)
        .groupBy("sale_month")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns))
    )


def _with_sale_year(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_year", year("saledt"))


def _count_rows_by_month(sales: DataFrame, count_column: str) -> DataFrame:
    month = trunc("saledt", "month").alias("sale_month")
    return sales.groupBy(month).agg(count("*").alias(count_column))
