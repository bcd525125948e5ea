"""Jobs that ingest and validate source workbooks and CSV files, and export CSV."""

from pyspark.sql import DataFrame, SparkSession

from parcelworth.operators.columns import select_columns
from parcelworth.regions import nyc, nys
from parcelworth.regions.base import SKIPPED_FILES, report
from parcelworth.sources import ragged_csv, workbooks
from parcelworth.sources.csv_tables import (
    cast_columns,
    profile_column_types,
    read_csv,
    write_csv,
)
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.files import skipped_files
from parcelworth.sources.storage import resolve_output_dir, materialize_parquet
from parcelworth.sources.tables import write_table

EXPORT_CHECK_COLUMNS = ("objectid", "propdesc", "totsalprice", "year_built", "pin_num")


def read_workbook_rows(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Return the cell text of every NYC workbook row, with its file path and row number.

    Corrupt workbooks produce no rows and are listed in `nyc/skipped_files`.
    """
    decoded = materialize_parquet(
        nyc.read_workbooks(Extracts.of(spark, data_dir)), "workbooks"
    )
    corrupt_files = skipped_files(decoded).filter(f"status = '{workbooks.UNREADABLE}'")
    report(corrupt_files, resolve_output_dir(spark, output_dir, "nyc", SKIPPED_FILES))
    return workbooks.sheet_rows(decoded)


def workbook_header_report(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Report each NYC workbook's status, header position and column names."""
    return workbooks.header_report(nyc.read_workbooks(Extracts.of(spark, data_dir)))


def stack_workbook_sales(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Union all workbook data rows by column name and write them to `nyc/raw_sales` as strings.

    Only the standard columns are returned. The table stores any others in the `other_columns`
    map. Unusable files are listed in `nyc/skipped_files`.
    """
    region_dir = resolve_output_dir(spark, output_dir, "nyc")
    decoded = materialize_parquet(
        nyc.read_workbooks(Extracts.of(spark, data_dir)), "workbooks"
    )
    report(skipped_files(decoded), f"{region_dir}/{SKIPPED_FILES}")
    raw_sales = write_table(
        workbooks.rows_to_columns_with_extras(decoded, nyc.COLUMNS),
        f"{region_dir}/raw_sales",
    )
    return raw_sales.select("file_path", "row_no", *nyc.COLUMNS.values())


def load_state_sale_files(
    spark: SparkSession, data_dir: Input, output_dir: str | None = None
) -> DataFrame:
    """Load the New York State sales files into `nys/raw_sales` as string columns.

    Files that are empty or have an unexpected header are listed in `nys/skipped_files`.
    """
    region_dir = resolve_output_dir(spark, output_dir, "nys")
    decoded = materialize_parquet(
        nys.read_files(Extracts.of(spark, data_dir)), "state-files"
    )
    report(skipped_files(decoded), f"{region_dir}/{SKIPPED_FILES}")
    return write_table(
        ragged_csv.records_to_columns(decoded, nys.HEADER), f"{region_dir}/raw_sales"
    )


def state_file_audit(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Report each NYS file's header status, ragged records and the file it duplicates, if any."""
    files = Extracts.of(spark, data_dir).files(nys.SALE_FILES)
    record_stats = ragged_csv.record_report(nys.decode(files))
    return record_stats.join(ragged_csv.find_duplicate_files(files), "file_path")


def infer_csv_column_types(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Infer the column types of the NYS files from all records, without sampling."""
    records = ragged_csv.records_to_columns(
        nys.read_files(Extracts.of(spark, data_dir)), nys.HEADER
    )
    return profile_column_types(records.select(*nys.HEADER))


def csv_export_round_trip(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    columns: tuple[str, ...] = EXPORT_CHECK_COLUMNS,
) -> DataFrame:
    """Export the Wake parcels to `wake/parcel_export.csv` and read `columns` back by name."""
    path = resolve_output_dir(spark, output_dir, "wake", "parcel_export.csv")
    parcels = Extracts.of(spark, data_dir).raw("wake_parcels")
    write_csv(parcels, path)
    csv_df = read_csv(spark, path, columns)
    return cast_columns(csv_df, dict(select_columns(parcels, columns).dtypes))
