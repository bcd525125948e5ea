"""End-to-end pipelines from a region's raw extracts to its models, errors and nowcast."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, count, lit

from parcelworth.models.backtest import (
    LATEST_FOLD,
    Backtest,
    model_folder,
    run_backtest,
)
from parcelworth.models.model import ValuationModel
from parcelworth.models.settings import FULL_SIZE, FULL_SIZE_PIPELINED, BoostingSettings
from parcelworth.models.store import load_model
from parcelworth.operators.cleaning import MARKET_BAND, PriceBand, percentile_band
from parcelworth.operators.columns import select_columns
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.folds import NINE_MONTH_FOLDS, RollingFolds
from parcelworth.regions import (
    MODELLED_REGIONS,
    dc,
    fairfax,
    resolve_regions,
    nyc,
    nys,
    wake,
)
from parcelworth.regions.base import Region
from parcelworth.session import run_concurrently
from parcelworth.sources.csv_tables import write_csv
from parcelworth.sources.extracts import Extracts, Input
from parcelworth.sources.storage import (
    resolve_output_dir,
    publish_bytes,
    read_text,
    materialize_parquet,
)
from parcelworth.sources.tables import read_table, create_small_dataframe, write_table

LEAK_FREE_FOLDS = RollingFolds(disjoint=True, validation_months=1)


@dataclass(frozen=True)
class RegionRun:
    """A region's trained backtest and output directory. Every write overwrites prior output."""

    region: Region
    backtest: Backtest
    folder: str

    def write_errors(self) -> DataFrame:
        """Write test-set sales with predictions and errors to the `errors` table and return it."""
        return write_table(
            self.backtest.errors(), f"{self.folder}/errors", partition_by="fold"
        )

    def export_errors(self) -> DataFrame:
        """Run `write_errors` and also export `<region>_errors.csv` with the encoded predictors."""
        errors = self.write_errors()
        region = self.region
        encoder = self.backtest.data.encoder
        columns = [
            "fold",
            *region.identifiers,
            "predictions",
            "error",
            *region.spec.categoricals,
        ]
        write_csv(
            encoder.feature_table(errors, columns),
            f"{self.folder}/{region.name}_errors.csv",
        )
        return errors

    def export_nowcast(self) -> DataFrame:
        """Write the nowcast to `<region>_nowcast_predictions.csv`, and return it."""
        nowcast = self.backtest.nowcast()
        write_csv(nowcast, f"{self.folder}/{self.region.name}_nowcast_predictions.csv")
        return nowcast

    def write_reports(self) -> None:
        """Write the `fold_summary` (fold sizes and dates) and `learning_curves` tables."""
        write_table(self.backtest.data.summary(), f"{self.folder}/fold_summary")
        write_table(self.backtest.learning_curves(), f"{self.folder}/learning_curves")

    def publish(self, with_nowcast: bool) -> DataFrame:
        """Write all outputs and return each test-set sale's IDs, price, prediction and error."""
        write_tasks = [self.export_errors, self.write_reports]
        if with_nowcast:
            write_tasks.append(self.export_nowcast)
        errors, *_ = run_concurrently(
            self.backtest.data.sales.sparkSession, *write_tasks
        )
        spec = self.region.spec
        columns = [
            "fold",
            *self.region.identifiers,
            spec.date,
            spec.price,
            "predictions",
            "error",
        ]
        return select_columns(errors, columns)


def run_region_backtest(
    region: Region,
    extracts: Extracts,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    folds: RollingFolds = NINE_MONTH_FOLDS,
    band: PriceBand = MARKET_BAND,
    each_fold: Callable[[Backtest], None] | None = None,
) -> RegionRun:
    """Prepare a region's sales and train one model per fold, saved in `<region>/models`.

    Saved models are reused if they were trained on the same sales with the same settings.
    """
    region_dir = resolve_output_dir(extracts.spark, output_dir, region.name)
    prepared = region.prepare(extracts, band)
    training_args = settings, folds, model_dir(region_dir), each_fold
    backtest, _ = run_concurrently(
        extracts.spark,
        partial(run_backtest, prepared.sales, region.spec, *training_args),
        partial(prepared.set_aside, region_dir),
    )
    return RegionRun(region, backtest, region_dir)


def load_saved_model(
    spark: SparkSession, region_folder: str, fold: int = LATEST_FOLD
) -> ValuationModel:
    """Load a model saved by `run_region_backtest` from a region's output directory."""
    return load_model(spark, model_folder(model_dir(region_folder), fold))


def model_dir(region_folder: str) -> str:
    return f"{region_folder}/models"


def dc_valuation_run(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Backtest DC over nine months and write its models, errors, reports and nowcast."""
    run = run_region_backtest(
        dc.REGION, Extracts.of(spark, data_dir), output_dir, settings, band=band
    )
    return run.publish(with_nowcast=True)


def fairfax_valuation_run(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Backtest Fairfax over nine months and write its models, errors, reports and nowcast."""
    run = run_region_backtest(
        fairfax.REGION, Extracts.of(spark, data_dir), output_dir, settings, band=band
    )
    return run.publish(with_nowcast=True)


def nyc_backtest_run(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Backtest New York City over nine months and write its models, errors and reports."""
    run = run_region_backtest(
        nyc.REGION, Extracts.of(spark, data_dir), output_dir, settings, band=band
    )
    return run.publish(with_nowcast=False)


def wake_backtest_run(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Backtest Wake over nine months and write its models, errors and reports."""
    run = run_region_backtest(
        wake.REGION, Extracts.of(spark, data_dir), output_dir, settings, band=band
    )
    return run.publish(with_nowcast=False)


def custom_region_backtest(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    price: str = nys.SPEC.price,
    date: str = nys.SPEC.date,
    numerics: Sequence[str] = nys.SPEC.numerics,
    categoricals: Sequence[str] = nys.SPEC.categoricals,
) -> DataFrame:
    """Backtest New York State sales using caller-specified columns.

    A feature spec with a missing or duplicate column is rejected.
    """
    region = nys.region_with_spec(
        FeatureSpec(price, date, numerics, categoricals, row_order=nys.KEY)
    )
    run = run_region_backtest(
        region, Extracts.of(spark, data_dir), output_dir, settings
    )
    return run.publish(with_nowcast=False)


def leak_free_backtest(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
) -> DataFrame:
    """Backtest Fairfax without target leakage: no test price can influence its own prediction.

    Test months are disjoint, the preceding month is the validation set for early stopping, and
    scoring uses only the trees up to the best round. Each fold's bin edges and category levels are
    fitted on its own training rows. Outputs are written to `fairfax_leak_free`.
    """
    region = replace(fairfax.REGION, name="fairfax_leak_free")
    settings = replace(settings, use_best_round=True)
    run = run_region_backtest(
        region, Extracts.of(spark, data_dir), output_dir, settings, LEAK_FREE_FOLDS
    )
    errors = run.publish(with_nowcast=False)
    return errors.select(
        *fairfax.KEY, "fold", "saledt", "price", "predictions", "error"
    )


def run_all_regions(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    regions: Sequence[str] = MODELLED_REGIONS,
    folds: RollingFolds = NINE_MONTH_FOLDS,
    band: PriceBand = MARKET_BAND,
) -> DataFrame:
    """Backtest several regions concurrently and report each fold's row counts and test MAPE.

    Each fold's model and errors are written per region as soon as the fold completes. To resume an
    interrupted run, rerun with the same `output_dir`: completed folds are left unchanged and
    incomplete folds resume from their last checkpoint.
    """
    extracts, output_dir = Extracts.of(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )

    def evaluate_region(region: Region) -> list[tuple]:
        errors_path = f"{output_dir}/{region.name}/errors"
        commit_fold = partial(_write_fold_errors, errors_path)
        run = run_region_backtest(
            region, extracts, output_dir, settings, folds, band, each_fold=commit_fold
        )
        errors = read_table(spark, errors_path, "fold int, error double")
        fold_metrics = errors.groupBy("fold").agg(count("*"), avg("error"))
        return [
            (
                region.name,
                fold,
                run.backtest.models[fold].train_rows,
                test_rows,
                test_mape,
            )
            for fold, test_rows, test_mape in sorted(fold_metrics.collect())
            if fold in run.backtest.models
        ]

    region_metrics = run_concurrently(
        spark,
        *(partial(evaluate_region, region) for region in resolve_regions(regions)),
    )
    schema = (
        "region string, fold int, train_rows bigint, test_rows bigint, test_mape double"
    )
    return create_small_dataframe(
        spark, [row for rows in region_metrics for row in rows], schema
    )


def _write_fold_errors(table: str, one_fold: Backtest) -> None:
    """Write a fold's errors partition unless it is complete and its input fingerprint matches."""
    spark, ((fold, model),) = one_fold.data.sales.sparkSession, one_fold.models.items()
    partition_dir = f"{table}/fold={fold}"
    fingerprint = model.fingerprint
    if one_fold.data.folds.validation_months:
        # With a validation set the model never sees its test rows, so its fingerprint omits them.
        fingerprint += str(
            one_fold.errors().selectExpr("sum(CAST(hash(*) AS DECIMAL))").first()[0]
        )
    if read_text(spark, f"{partition_dir}/_source") != fingerprint:
        write_table(one_fold.errors().drop("fold"), partition_dir)
        publish_bytes(spark, f"{partition_dir}/_source", fingerprint.encode())


def full_size_backtest(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    pipelines: int = FULL_SIZE_PIPELINED.pipelines,
) -> DataFrame:
    """Backtest DC with full-size settings and join each error to its fold's training statistics."""
    settings = replace(FULL_SIZE, pipelines=pipelines)
    run = run_region_backtest(
        dc.REGION, Extracts.of(spark, data_dir), output_dir, settings
    )
    errors = run.publish(with_nowcast=False).drop("ssl", "latitude", "longitude")
    return errors.join(broadcast(run.backtest.fold_models()), "fold")


def percentile_band_backtest(
    spark: SparkSession,
    data_dir: Input,
    output_dir: str | None = None,
    settings: BoostingSettings = FULL_SIZE,
    low: float = 0.05,
    high: float = 0.95,
) -> DataFrame:
    """Backtest NYC on sales priced strictly between the `low` and `high` NYC price quantiles.

    Nominal prices within that band are kept. Outputs are written to `nyc_percentile_band`.
    """
    extracts = Extracts.of(spark, data_dir)
    spec = nyc.SPEC
    decoded = materialize_parquet(nyc.read_workbooks(extracts), "workbooks")
    lots = nyc.read_lots(extracts, *spec.numerics, *spec.categoricals)
    prices = nyc.join_prices_to_lots(nyc.extract_residential_sales(decoded), lots)
    band = percentile_band(prices, spec.price, low, high)
    prepared = nyc.prepare_tables(decoded, lots, band)
    region = replace(
        nyc.REGION, name="nyc_percentile_band", prepare=lambda *_: prepared
    )
    run = run_region_backtest(region, extracts, output_dir, settings)
    errors = run.publish(with_nowcast=False).join(
        broadcast(run.backtest.fold_models()), "fold"
    )
    bounds = lit(band.low).alias("low_price"), lit(band.high).alias("high_price")
    sale_columns = [*nyc.IDENTIFIERS, spec.date, spec.price]
    return errors.select(
        "fold", *sale_columns, *bounds, "train_rows", "predictions", "error"
    )
