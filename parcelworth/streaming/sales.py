"""Streaming jobs for Fairfax sales, which can arrive late, out of order or duplicated.

No job uses a watermark, because sales recorded years late must still be included.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trunc

from parcelworth.functions.values import to_decimal_amount, relative_error
from parcelworth.models.backtest import LATEST_FOLD
from parcelworth.models.settings import FULL_SIZE, BoostingSettings
from parcelworth.operators.folds import LATEST_MONTH_FOLD
from parcelworth.operators.joins import Lookup
from parcelworth.plans.backtests import run_region_backtest, load_saved_model
from parcelworth.regions import fairfax
from parcelworth.regions.base import REJECTED_ROWS, report
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.layered_tables import LayeredTable
from parcelworth.sources.storage import (
    exists,
    resolve_output_dir,
    publish_bytes,
    read_text,
)
from parcelworth.sources.tables import read_table, create_small_dataframe, write_table
from parcelworth.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_batch,
    batch_path,
    run_stream,
)

SCORED_SCHEMA = (
    "sale_id bigint, point_id bigint, dwelling_id bigint, saledt date, price double,"
    " predictions double, error double"
)


def _read_sales_stream(extracts: Extracts, pace: Pace) -> DataFrame:
    return extracts.table_stream(
        "fairfax_sales", fairfax.SALE_COLUMNS, pace.files_per_batch
    )


@contextmanager
def _prepare_home_lookups(extracts: Extracts) -> Iterator[tuple[Lookup, Lookup]]:
    """Build the address point and dwelling lookups once, for reuse across micro-batches."""
    with (
        Lookup(fairfax.read_points(extracts), "parid") as points,
        Lookup(fairfax.read_dwellings(extracts), "parid") as dwellings,
    ):
        yield points, dwellings


def stream_prepare_fairfax(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Prepare Fairfax sales as they are recorded, and append them to `prepared_stream/sales`.

    Sales with an unparseable date are written to `prepared_stream/rejected_rows`.
    """
    extracts = Extracts.of(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "prepared_stream")

    def prepare_batch(sales: DataFrame, batch_no: int) -> None:
        prepared = fairfax.prepare_tables(sales, *lookups)
        append_batch(prepared.sales, f"{folder}/sales", batch_no)
        report(
            prepared.unusable[REJECTED_ROWS],
            batch_path(f"{folder}/{REJECTED_ROWS}", batch_no),
        )

    with _prepare_home_lookups(extracts) as lookups:
        run_stream(_read_sales_stream(extracts, pace), prepare_batch, folder, pace)
    return read_table(spark, f"{folder}/sales", fairfax.PREPARED_SCHEMA)


def stream_latest_sale_upsert(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each parcel's latest valid sale and its sale count into `latest_sales/parcels`.

    State is stored in the output table itself. It is a `LayeredTable`, so the cost of an upsert is
    roughly proportional to the batch size.
    """
    folder = resolve_output_dir(spark, output_dir, "latest_sales")
    sales = fairfax.dated_parcel_sales(
        _read_sales_stream(Extracts.of(spark, data_dir), pace)
    ).select(
        "parid",
        "sale_id",
        "sale_date",
        "price",
        lit(1).cast("bigint").alias("sale_count"),
    )
    table = LayeredTable(spark, f"{folder}/parcels", sales.schema, latest_per_parcel)
    run_stream(sales, table.upsert, folder, pace)
    return table.read()


def latest_per_parcel(sales: DataFrame) -> DataFrame:
    """Return the latest sale and total sale count for each parcel.

    The input may mix previously aggregated rows and new sales in any order.
    """
    return (
        sales.groupBy("parid")
        .agg(
            F.max(struct("sale_date", "sale_id", "price")).alias("latest"),
            F.sum("sale_count").alias("sale_count"),
        )
        .select("parid", "latest.*", "sale_count")
    )


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the monthly count and mean price of deduplicated sales in `monthly_sales/months`.

    A duplicate can arrive at any time, so the state store retains one key per distinct sale.
    """
    folder = resolve_output_dir(spark, output_dir, "monthly_sales")
    sales = fairfax.dated_parcel_sales(
        _read_sales_stream(Extracts.of(spark, data_dir), pace)
    )
    monthly_df = (
        sales.select("parid", "sale_date", "price")
        .dropDuplicates()
        .groupBy(trunc("sale_date", "month").alias("sale_month"))
        .agg(
            count("*").alias("sale_count"),
            (F.sum(to_decimal_amount(col("price"))).cast("double") / count("*")).alias(
                "mean_price"
            ),
            F.max("sale_date").alias("last_date"),
        )
    )
    table_path = f"{folder}/months"
    run_stream(
        monthly_df,
        lambda batch_df, _: write_table(batch_df, table_path),
        folder,
        pace,
        "complete",
    )
    return read_table(spark, table_path, monthly_df.schema)


def stream_score_new_sales(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score sales dated after the model's training cutoff, and append them to `monitoring/errors`.

    The first run trains and saves the model. Later runs reuse it, so all prediction errors in the
    table come from the same model.
    """
    extracts = Extracts.of(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "monitoring")
    training_cutoff = _ensure_model_trained(extracts, folder, settings)
    if training_cutoff is None:
        return create_small_dataframe(spark, [], SCORED_SCHEMA)
    predictions = load_saved_model(spark, f"{folder}/{fairfax.REGION.name}").predict()

    def score_batch(sales: DataFrame, batch_no: int) -> None:
        scored_df = (
            fairfax.prepare_tables(sales, *lookups)
            .sales.filter(col("saledt") > lit(training_cutoff).cast("date"))
            .select(*fairfax.KEY, "saledt", "price", predictions.alias("predictions"))
            .withColumn("error", relative_error(col("price"), col("predictions")))
        )
        append_batch(scored_df, f"{folder}/errors", batch_no)

    with _prepare_home_lookups(extracts) as lookups:
        run_stream(_read_sales_stream(extracts, pace), score_batch, folder, pace)
    return read_table(spark, f"{folder}/errors", SCORED_SCHEMA)


def _ensure_model_trained(
    extracts: Extracts, folder: str, settings: BoostingSettings
) -> str | None:
    """Train a model under `folder` if needed, and return its training cutoff date.

    Return None if no model can be trained yet.
    """
    spark = extracts.spark
    cutoff_path = f"{folder}/trained_until.txt"
    if not exists(spark, cutoff_path):
        backtest = run_region_backtest(
            fairfax.REGION, extracts, folder, settings, LATEST_MONTH_FOLD
        ).backtest
        if not backtest.models:
            return None
        cutoff = LATEST_MONTH_FOLD.train_end(LATEST_FOLD, backtest.data.latest)
        publish_bytes(
            spark,
            cutoff_path,
            spark.range(1).select(cutoff.cast("string")).first()[0].encode(),
        )
    return read_text(spark, cutoff_path)
