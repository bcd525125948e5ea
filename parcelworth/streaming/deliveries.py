"""Streaming jobs for city and state source files. Each file is processed exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworth.operators.joins import Lookup
from parcelworth.regions import nyc, nys
from parcelworth.regions.base import SKIPPED_FILES, report
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.files import FileSource, skipped_files
from parcelworth.sources.storage import cached, resolve_output_dir
from parcelworth.sources.tables import read_table, write_table
from parcelworth.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_batch,
    batch_path,
    run_stream,
)

GEOCODED_SCHEMA = (
    "file_path string, row_no int, joinkey string, sale_date string, sale_price string,"
    " point_id bigint, latitude double, longitude double"
)
COVERAGE_SCHEMA = (
    "borough string, sale_count bigint, unmatched_count bigint, file_count bigint"
)

# Standalone zero-byte files never appear in a micro-batch, so they are reported under this
# sentinel batch number each time a stream starts.
NO_BATCH = -1


def stream_state_file_geocoding(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Geocode state sales as their files arrive, and append them to `geocoding/sales`.

    A sale with no matching address is kept as one row with a null point. Unusable files are
    reported in `geocoding/skipped_files`.
    """
    extracts = Extracts.of(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "geocoding")

    def geocode_batch(decoded_df: DataFrame, batch_no: int) -> None:
        columns = ["file_path", "row_no", "joinkey", "sale_date", "sale_price"]
        geocoded_df = nys.geocode(
            nys.extract_sales_with_join_key(decoded_df).select(columns),
            locations,
            keep_unmatched=True,
        )
        append_batch(geocoded_df, f"{folder}/sales", batch_no)

    with Lookup(nys.read_locations(extracts), "joinkey") as locations:
        _run_file_stream(
            extracts, nys.SALE_FILES, nys.decode, geocode_batch, folder, pace
        )
    return read_table(spark, f"{folder}/sales", GEOCODED_SCHEMA)


def stream_workbook_coverage(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-borough residential sale and unmatched lot counts in `lot_coverage/boroughs`.

    Each file belongs to exactly one batch, so the counts are additive and need no streaming state.
    Unusable workbooks are reported in `lot_coverage/skipped_files`.
    """
    extracts = Extracts.of(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "lot_coverage")

    def update_coverage(decoded_df: DataFrame, batch_no: int) -> None:
        coverage_df = nyc.lot_coverage(
            nyc.extract_residential_sales(decoded_df), lot_counts
        )
        append_batch(coverage_df, f"{folder}/batches", batch_no)
        batches_df = read_table(spark, f"{folder}/batches", COVERAGE_SCHEMA)
        sum_exprs = [
            F.sum(name).alias(name) for name in batches_df.columns if name != "borough"
        ]
        write_table(batches_df.groupBy("borough").agg(*sum_exprs), f"{folder}/boroughs")

    with Lookup(nyc.count_lots(extracts), "bbl") as lot_counts:
        _run_file_stream(
            extracts, nyc.WORKBOOKS, nyc.decode, update_coverage, folder, pace
        )
    return read_table(spark, f"{folder}/boroughs", COVERAGE_SCHEMA)


def _run_file_stream(
    extracts: Extracts,
    source: FileSource,
    decode: Callable[[DataFrame], DataFrame],
    process_rows: Callable[[DataFrame, int], None],
    folder: str,
    pace: Pace,
) -> None:
    """Decode each batch of files once, pass the rows to `process_rows` and report skipped files."""

    def report_skipped_files(decoded_df: DataFrame, batch_no: int) -> None:
        report(
            skipped_files(decoded_df), batch_path(f"{folder}/{SKIPPED_FILES}", batch_no)
        )

    def process_batch(files_df: DataFrame, batch_no: int) -> None:
        with cached(decode(files_df)) as decoded_df:
            process_rows(decoded_df, batch_no)
            report_skipped_files(decoded_df, batch_no)

    if source_dir := extracts.loose_folder(source):
        report_skipped_files(
            decode(source.empty_files(extracts.spark, source_dir)), NO_BATCH
        )
    run_stream(
        extracts.file_stream(source, pace.files_per_batch), process_batch, folder, pace
    )
