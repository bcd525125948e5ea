"""Rolling backtests that measure valuation error for each recent month."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from parcelworth.functions.values import relative_error
from parcelworth.models.binning import Binning, find_cuts
from parcelworth.models.model import (
    ValuationModel,
    group_models_for_broadcast,
    predict_by_key,
)
from parcelworth.models.settings import FULL_SIZE, BoostingSettings
from parcelworth.models.training import FitSpec, train_models
from parcelworth.operators.columns import column, drop_columns, quoted
from parcelworth.operators.encoding import CategoryEncoder
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.folds import (
    NINE_MONTH_FOLDS,
    TEST,
    TRAIN,
    VALIDATION,
    RollingFolds,
    get_latest_date,
)
from parcelworth.operators.unions import union_by_name
from parcelworth.session import run_concurrently
from parcelworth.sources.storage import materialize_parquet
from parcelworth.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

LATEST_FOLD = 1


@dataclass(frozen=True)
class FoldedSales:
    """Materialised sales, split into folds, with category levels and bins fitted for training."""

    sales: DataFrame
    spec: FeatureSpec
    folds: RollingFolds
    latest: Column
    set_sizes: Sequence[Row]
    binnings: Mapping[int, Binning]

    @property
    def encoder(self) -> CategoryEncoder:
        """The encoder for the latest fold, whose levels include those of every other fold."""
        return CategoryEncoder(self.spec, self.binnings[LATEST_FOLD].levels)

    @property
    def usable_folds(self) -> list[int]:
        """The folds whose datasets are all non-empty."""
        incomplete_folds = {
            dataset.fold for dataset in self.set_sizes if not dataset.row_count
        }
        return [
            fold
            for fold in range(1, self.folds.count + 1)
            if fold not in incomplete_folds
        ]

    def fit(
        self, fold: int, settings: BoostingSettings, model_dir: str | None = None
    ) -> FitSpec:
        """Build a fold's `FitSpec`. Early stopping uses the validation set, or else the test set."""
        split_filters = self.folds.sets(fold, column(self.spec.date), self.latest)
        fold_dir = model_dir and model_folder(model_dir, fold)
        eval_filter = split_filters.get(VALIDATION, split_filters[TEST])
        return FitSpec(
            settings, self.binnings[fold], split_filters[TRAIN], eval_filter, fold_dir
        )

    def summary(self) -> DataFrame:
        schema = "fold int, dataset string, row_count bigint, first_date date, last_date date"
        return create_small_dataframe(self.sales.sparkSession, self.set_sizes, schema)


def model_folder(model_dir: str, fold: int) -> str:
    return f"{model_dir}/fold_{fold}"


def prepare_folds(
    sales: DataFrame, spec: FeatureSpec, folds: RollingFolds, settings: BoostingSettings
) -> FoldedSales:
    """Materialise the sales and compute each fold's cut points and category levels.

    Folds with a validation month fit both on their own training rows to prevent leakage from later
    sales; the earliest sale's level is dropped as the reference level. Other folds share levels
    fitted on all rows and cut points fitted on the latest fold's training rows.
    """
    spec.check(sales)
    # Every later step reads these rows, so rebalance the partitions once up front.
    sales = materialize_parquet(sales.hint("rebalance"), "sales")
    latest_date = get_latest_date(sales, spec.date)
    fold_ids = range(1, folds.count + 1)
    train_dfs = [
        sales.filter(folds.sets(fold, column(spec.date), latest_date)[TRAIN])
        for fold in (fold_ids if folds.validation_months else [LATEST_FOLD])
    ]
    encoder_dfs, encoder_spec = [sales], spec
    if folds.validation_months:
        date_order = map(quoted, (spec.date, *spec.categoricals))
        encoder_dfs, encoder_spec = train_dfs, replace(spec, row_order=date_order)

    set_sizes, *results = run_concurrently(
        sales.sparkSession,
        lambda: sorted(folds.summary(sales, spec.date, latest_date).collect()),
        *(partial(find_cuts, df, spec, settings.max_bins) for df in train_dfs),
        *(partial(CategoryEncoder.fit, df, encoder_spec) for df in encoder_dfs),
    )
    for dataset in set_sizes:
        log.log(
            logging.INFO if dataset.row_count else logging.WARNING,
            "Fold %d has a %s set of %d rows, dated %s to %s",
            *dataset,
        )
    cuts = results[: len(train_dfs)]
    encoders = results[len(train_dfs) :]
    binnings = [
        Binning(fold_cuts, encoder.levels) for fold_cuts, encoder in zip(cuts, encoders)
    ]
    return FoldedSales(
        sales, spec, folds, latest_date, set_sizes, dict(zip(fold_ids, cycle(binnings)))
    )


@dataclass(frozen=True)
class Backtest:
    """Backtest results: one model per usable fold, and the tables derived from them."""

    data: FoldedSales
    models: dict[int, ValuationModel]

    def errors(self) -> DataFrame:
        """Return each fold's test rows with `fold`, that fold's `predictions` and their `error`."""
        data, fold = self.data, col("fold")
        test_df = data.folds.test_rows(data.sales, data.spec.date, data.latest)
        scored_dfs = [
            test_df.filter(fold.isin(*models)).withColumn(
                "predictions", predict_by_key(models, fold)
            )
            for models in group_models_for_broadcast(self.models)
        ]
        error = relative_error(column(data.spec.price), col("predictions"))
        return union_by_name(scored_dfs).withColumn("error", error)

    def dated_for_nowcast(self, df: DataFrame) -> DataFrame:
        """Add the latest sale date as `nowcast_date`. Empty if the latest fold has no model."""
        has_model = lit(LATEST_FOLD in self.models)
        return df.filter(has_model).withColumn("nowcast_date", self.data.latest)

    def newest_prediction(self, as_of: Column | None = None) -> Column:
        latest_models = {
            fold: model for fold, model in self.models.items() if fold == LATEST_FOLD
        }
        return predict_by_key(latest_models, lit(LATEST_FOLD), as_of)

    def nowcast(self) -> DataFrame:
        """Score every sale at its own date with the latest model, dropping the price column."""
        df = drop_columns(
            self.dated_for_nowcast(self.data.sales), [self.data.spec.price]
        )
        return df.withColumn("nowcast_prediction", self.newest_prediction())

    def fold_models(self) -> DataFrame:
        """Summarise each fold: training row count, best round and MAPE, rounds and max depth."""
        folds = [
            (
                fold,
                model.train_rows,
                model.best_round,
                min(model.eval_mapes),
                model.rounds,
                model.depth,
            )
            for fold, model in self.models.items()
        ]
        schema = "fold int, train_rows bigint, best_round int, best_mape double, rounds int, deepest int"
        return create_small_dataframe(self.data.sales.sparkSession, folds, schema)

    def learning_curves(self) -> DataFrame:
        """Return the MAPE at each reported round, per fold and dataset (`train` or `eval`)."""
        curves = [
            (
                fold,
                dataset,
                row_count,
                model.settings.report_period,
                model.reported_rounds,
                [mapes[round_index] for round_index in model.reported_rounds],
            )
            for fold, model in self.models.items()
            for dataset, row_count, mapes in (
                ("train", model.train_rows, model.train_mapes),
                ("eval", model.eval_rows, model.eval_mapes),
            )
        ]
        schema = (
            "fold int, dataset string, row_count bigint, report_period int,"
            " rounds array<int>, mapes array<double>"
        )
        return create_small_dataframe(self.data.sales.sparkSession, curves, schema)


def run_backtest(
    sales: DataFrame,
    spec: FeatureSpec,
    settings: BoostingSettings = FULL_SIZE,
    folds: RollingFolds = NINE_MONTH_FOLDS,
    model_dir: str | None = None,
    each_fold: Callable[[Backtest], None] | None = None,
) -> Backtest:
    """Train one model per fold on any sales table described by `spec`.

    If `model_dir` is set, the models are saved there and an interrupted run resumes from them. As
    soon as a fold finishes, the `each_fold` callback receives a backtest of just that fold.
    """
    data = prepare_folds(sales, spec, folds, settings)

    def on_fold_finished(fold: int, model: ValuationModel) -> None:
        if each_fold:
            each_fold(Backtest(data, {fold: model}))

    fit_specs = {
        fold: replace(
            data.fit(fold, settings, model_dir),
            when_finished=partial(on_fold_finished, fold),
        )
        for fold in data.usable_folds
    }
    return Backtest(data, train_models(data.sales, spec, fit_specs))
