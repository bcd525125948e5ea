"""End-to-end backtest tests covering test set membership and accuracy on held-out months."""

import csv
from dataclasses import replace
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit, when

from parcelworth.models import passes, store
from parcelworth.models.backtest import run_backtest
from parcelworth.models.settings import QUICK
from parcelworth.operators.columns import MissingColumnsError
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.folds import RollingFolds
from parcelworth.plans import backtests, fairness, releases, valuations
from parcelworth.regions import REGIONS, dc, fairfax
from parcelworth.sources.extracts import Extracts
from tests.support.folds import PREPARED_QUERIES, expected_test_rows, mape
from tests.support.rows import assert_same_rows

TINY_SETTINGS = replace(QUICK, max_depth=2, max_rounds=3, patience=1)

BACKTEST_JOBS = {
    "dc": backtests.dc_valuation_run,
    "fairfax": backtests.fairfax_valuation_run,
    "nyc": backtests.nyc_backtest_run,
    "nys": backtests.custom_region_backtest,
    "wake": backtests.wake_backtest_run,
}


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    """Return a shared output directory, so jobs reuse models and each region is trained once."""
    return str(tmp_path_factory.mktemp("runs"))


def read_stored_errors(output_dir: str, region: str) -> pd.DataFrame:
    return pd.read_parquet(f"{output_dir}/{region}/errors").astype({"fold": int})


def read_csv_rows(directory: str) -> list[dict]:
    part_files = Path(directory).glob("part-*")
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.mark.parametrize("name", BACKTEST_JOBS)
def test_backtest_scores_expected_rows_and_beats_mean_baseline(
    spark, medium, output, name
):
    region = REGIONS[name]
    errors = BACKTEST_JOBS[name](spark, medium.path, output, QUICK).toPandas()
    expected = expected_test_rows(medium, name)
    price_col = region.spec.price
    key_cols = ["fold", *region.identifiers, price_col]
    assert_same_rows(errors[key_cols], expected[key_cols])

    assert errors.predictions.between(1, 1e7).all()
    assert list(errors.error) == list(
        (errors[price_col] - errors.predictions).abs() / errors[price_col]
    )
    assert errors.error.mean() < 0.5 * mape(expected[price_col], expected.mean_price)


def test_models_over_combined_broadcast_limit_score_in_batches(
    spark, medium, output, monkeypatch
):
    run = backtests.run_region_backtest(
        REGIONS["wake"], Extracts(spark, medium.path), output, QUICK
    )
    unbatched_errors = run.backtest.errors().collect()
    max_model_bytes = max(model.scoring_bytes for model in run.backtest.models.values())
    monkeypatch.setattr("parcelworth.models.model.BROADCAST_BYTES", max_model_bytes)
    assert_same_rows(run.backtest.errors(), unbatched_errors, tolerance=0)

    monkeypatch.setattr("parcelworth.models.model.BROADCAST_BYTES", 1)
    with pytest.raises(ValueError, match="too large to broadcast"):
        run.backtest.newest_prediction()


def test_rerun_overwrites_outputs(spark, medium, output):
    for _ in range(2):
        errors = backtests.dc_valuation_run(
            spark, medium.path, output, QUICK
        ).toPandas()
    exported = read_csv_rows(f"{output}/dc/dc_errors.csv")
    assert sorted(float(row["error"]) for row in exported) == sorted(errors.error)
    assert exported[0].keys() > {*dc.SPEC.predictors, "price", "predictions", "heat_13"}

    nowcast = read_csv_rows(f"{output}/dc/dc_nowcast_predictions.csv")
    assert (
        len(nowcast) == len(medium.frame(PREPARED_QUERIES["dc"]))
        and "price" not in nowcast[0]
    )
    assert len(list(Path(output).glob("dc/models/fold_*/current"))) == 9
    summary_df = spark.read.parquet(f"{output}/dc/fold_summary")
    assert_same_rows(summary_df, medium.expected("dc_fold_sizes").fetchall())


@pytest.mark.parametrize(
    "name, job",
    [("dc", valuations.dc_nowcast), ("fairfax", valuations.fairfax_nowcast)],
)
def test_nowcast_uses_latest_fold_model(spark, medium, output, name, job):
    region = REGIONS[name]
    prepared = medium.expected(PREPARED_QUERIES[name])
    nowcast_df = job(spark, medium.path, settings=QUICK)
    expected = prepared.select(f"* EXCLUDE price, max({region.spec.date}) OVER ()")
    assert_same_rows(nowcast_df.drop("nowcast_prediction"), expected.fetchall())

    latest_fold_df = BACKTEST_JOBS[name](spark, medium.path, output, QUICK).where(
        "fold = 1"
    )
    nowcast_rows = set(
        nowcast_df.select(*region.identifiers, "nowcast_prediction").collect()
    )
    assert (
        set(latest_fold_df.select(*region.identifiers, "predictions").collect())
        < nowcast_rows
    )


def test_revaluation_gives_one_current_value_per_home(spark, medium, output):
    values = valuations.revalue_as_of(spark, medium.path, output, QUICK).toPandas()
    distinct_counts = values.groupby(["point_id", "dwelling_id"]).nunique()
    assert distinct_counts.value_now.max() == 1 < distinct_counts.value_at_sale.max()
    sold_today = values[values.saledt == values.nowcast_date]
    assert len(sold_today) and (sold_today.value_now == sold_today.value_at_sale).all()

    test_rows = expected_test_rows(medium, "fairfax").merge(
        values, on=list(fairfax.KEY)
    )
    assert mape(test_rows.price, test_rows.value_now) < 0.5 * mape(
        test_rows.price, test_rows.mean_price
    )


def test_loaded_model_values_every_parcel_with_an_address_point(spark, medium, output):
    values = valuations.value_all_parcels(spark, medium.path, output, QUICK).toPandas()
    matched_parcels = medium.database.sql(
        "SELECT w.objectid, p.objectid FROM wake_parcels w"
        " JOIN wake_address_points p USING (pin_num)"
    )
    assert_same_rows(values[["parcel_id", "point_id"]], matched_parcels)
    assert values.value_now.between(1, 1e7).all()
    test_rows = expected_test_rows(medium, "wake").merge(
        values, on=["parcel_id", "point_id"]
    )
    price = test_rows.totsalprice
    assert mape(price, test_rows.value_now) < 0.5 * mape(price, test_rows.mean_price)


def test_prediction_intervals_are_calibrated_on_earlier_folds(spark, medium, output):
    intervals = valuations.valuation_intervals(
        spark, medium.path, output, QUICK
    ).toPandas()
    errors = read_stored_errors(output, "fairfax")
    earlier_folds = errors[errors.fold > 1]
    low_ratio, high_ratio = (earlier_folds.price / earlier_folds.predictions).quantile(
        [0.1, 0.9]
    )
    assert len(intervals) == (errors.fold == 1).sum()
    assert list(intervals.low_value) == pytest.approx(
        list(intervals.predictions * low_ratio)
    )
    assert list(intervals.high_value) == pytest.approx(
        list(intervals.predictions * high_ratio)
    )
    assert (
        intervals.covered
        == intervals.price.between(intervals.low_value, intervals.high_value)
    ).all()
    assert 0.7 < intervals.covered.mean() < 0.9


def test_leak_free_backtest_scores_each_sale_once(spark, medium):
    errors = backtests.leak_free_backtest(spark, medium.path, settings=QUICK).toPandas()
    expected = expected_test_rows(medium, "fairfax").query("saledt > train_end")
    key_cols = [*fairfax.KEY, "fold"]
    assert_same_rows(errors[key_cols], expected[key_cols])
    assert errors.error.mean() < 0.5 * mape(expected.price, expected.mean_price)


def test_held_out_prices_do_not_leak_into_fold_predictions(spark, small, tmp_path):
    before = backtests.leak_free_backtest(
        spark, small.path, settings=TINY_SETTINGS
    ).toPandas()
    sales = small.arrow("fairfax_sales")
    test_mask = (
        pd.Series(sales["objectid"]).isin(before.sale_id[before.fold == 4]).to_numpy()
    )
    prices = pc.if_else(test_mask, 1_900_000.0, sales["price"])
    perturbed = small.with_tables(
        tmp_path, fairfax_sales=sales.set_column(3, "price", prices)
    )
    after = backtests.leak_free_backtest(
        spark, perturbed.path, settings=TINY_SETTINGS
    ).toPandas()

    joined = before.merge(after, on=[*fairfax.KEY, "fold"])
    unchanged_by_fold = (
        (joined.predictions_x == joined.predictions_y).groupby(joined.fold).all()
    )
    assert unchanged_by_fold[4] and not unchanged_by_fold[1]


def test_future_features_do_not_leak_into_fold_predictions(spark, medium):
    sales_df = fairfax.prepare(Extracts(spark, medium.path)).sales
    folds = replace(backtests.LEAK_FREE_FOLDS, count=4)

    def evaluate_oldest_fold(df):
        backtest = run_backtest(df, fairfax.SPEC, replace(QUICK, max_rounds=3), folds)
        return backtest.data.binnings[4], backtest.errors().where("fold = 4").collect()

    binning, errors = evaluate_oldest_fold(sales_df)
    is_future = col("saledt") > max(row.saledt for row in errors)
    perturbations = {name: col(name) + 100 for name in fairfax.SPEC.numerics}
    perturbations |= {name: lit("new") for name in fairfax.SPEC.categoricals}
    perturbed_cols = {
        name: when(is_future, expr).otherwise(col(name))
        for name, expr in perturbations.items()
    }
    perturbed_binning, perturbed_errors = evaluate_oldest_fold(
        sales_df.withColumns(perturbed_cols)
    )
    assert perturbed_binning == binning
    assert_same_rows(perturbed_errors, errors, tolerance=0)


def test_ratio_study_matches_reference_formulas(spark, medium, output):
    study = fairness.valuation_ratio_study(spark, medium.path, output, QUICK).collect()
    errors = read_stored_errors(output, "wake").query("total_value > 0")

    def compute_metrics(tier: str, value: pd.Series, price: pd.Series) -> list:
        ratio = value / price
        median = (value / price).median()
        slope = None
        if tier == "all":
            slope = np.polyfit(
                np.log2((value / median + price) / 2), ratio / median - 1, 1
            )[0]
        dispersion = 100 * (ratio / median - 1).abs().mean()
        return [median, dispersion, ratio.mean() * price.sum() / value.sum(), slope]

    tiers = (errors.totsalprice // 250_000 * 250_000).astype(int).astype(str)
    expected = [
        (
            tier,
            len(group),
            *compute_metrics(tier, group.total_value, group.totsalprice),
            *compute_metrics(tier, group.predictions, group.totsalprice),
        )
        for tier, group in [("all", errors), *errors.groupby(tiers)]
    ]
    assert_same_rows(study, expected)


def test_backtest_errors_are_aggregated_by_grid_cell(spark, medium, output):
    cells = fairness.error_by_neighbourhood(spark, medium.path, output, QUICK).collect()
    backtests.fairfax_valuation_run(spark, medium.path, output, QUICK)
    errors = medium.database.from_df(read_stored_errors(output, "fairfax"))
    cell_sql = ", ".join(
        f"if(abs(x) + abs(y) > 0, floor({axis} / 5280), NULL)::BIGINT" for axis in "xy"
    )
    means_sql = "avg(price), avg(error), avg(predictions / price - 1)"
    assert_same_rows(
        cells,
        errors.aggregate(f"{cell_sql}, count(*), count(DISTINCT parid), {means_sql}"),
    )


def test_feature_effects_are_additive_and_centered_on_training_rows(
    spark, medium, output
):
    explanations = valuations.explain_valuations(
        spark, medium.path, output, QUICK
    ).toPandas()
    joined = explanations.merge(
        medium.frame(PREPARED_QUERIES["fairfax"]), on=list(fairfax.KEY), how="outer"
    )
    effects = joined[[f"{name}_effect" for name in fairfax.SPEC.predictors]]
    assert np.allclose(
        joined.base_value * np.exp(effects.sum(axis=1)), joined.nowcast_prediction
    )
    train_mask = joined.saledt <= joined.saledt.max() - pd.DateOffset(months=1)
    assert effects[train_mask].mean().abs().max() < 1e-9
    assert joined.sfla.astype(float).corr(joined.sfla_effect) > 0.5


def test_percentile_band_replaces_fixed_price_band(spark, medium):
    errors = backtests.percentile_band_backtest(
        spark, medium.path, settings=QUICK
    ).toPandas()
    in_band = medium.frame("sales_in_percentile_band")
    sale_cols = list(in_band.columns[:-2])
    bound_cols = list(in_band.columns[-2:])
    assert len(errors.merge(in_band[sale_cols].drop_duplicates())) == len(errors)
    assert_same_rows(
        errors[bound_cols].drop_duplicates(), in_band[bound_cols].drop_duplicates()
    )
    assert not errors.sale_price.between(100_000, 2_000_000, "neither").all()
    assert errors.groupby("fold").train_rows.max().is_monotonic_decreasing
    baseline_errors = (in_band.sale_price.mean() / errors.sale_price - 1).abs()
    assert (
        errors.fold.nunique() == 9
        and errors.error.median() < 0.7 * baseline_errors.median()
    )


def test_backtest_reports_training_metrics_per_fold(spark, small, monkeypatch):
    monkeypatch.setattr(backtests, "FULL_SIZE", TINY_SETTINGS)
    errors = backtests.full_size_backtest(spark, small.path, pipelines=1).toPandas()
    key_cols = ["fold", "kind", "objectid", "price"]
    assert_same_rows(errors[key_cols], expected_test_rows(small, "dc")[key_cols])
    assert (
        errors.rounds
        == np.minimum(
            errors.best_round + TINY_SETTINGS.patience, TINY_SETTINGS.max_rounds
        )
    ).all()
    assert (
        errors.best_mape <= errors.groupby("fold").error.transform("mean") + 1e-9
    ).all()
    assert (errors.deepest == TINY_SETTINGS.max_depth).all()


def test_release_publishing_is_atomic_and_idempotent(
    spark, small, tmp_path, monkeypatch
):
    releases_dir = tmp_path / "fairfax" / "releases"
    original_write_table = releases.write_table

    def revalue() -> pd.DataFrame:
        return releases.monthly_revaluation(
            spark, small.path, str(tmp_path), TINY_SETTINGS
        ).toPandas()

    def fail_on_second_release(df, path):
        original_write_table(df, path)
        if list(releases_dir.glob("*/release.json")):
            raise SimulatedFailure

    def snapshot_release_files() -> set[tuple]:
        committed_dirs = [
            marker.parent for marker in releases_dir.glob("*/release.json")
        ]
        return {
            (file, file.stat().st_mtime_ns)
            for directory in committed_dirs
            for file in directory.rglob("*")
        }

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(releases, "write_table", fail_on_second_release)
        revalue()
    files_after_failure = snapshot_release_files()
    assert not (releases_dir / "current").exists()
    values = revalue()
    files_after_retry = snapshot_release_files()
    assert_same_rows(revalue(), values)
    assert files_after_failure < files_after_retry == snapshot_release_files()

    current = pd.read_parquet(
        releases_dir / (releases_dir / "current").read_text() / "values"
    )
    assert_same_rows(current, values[[*releases.HOME_KEY, "new_value"]])
    homes = small.database.sql(
        "SELECT p.objectid, d.objectid, parid FROM fairfax_dwellings d"
        " JOIN fairfax_address_points p ON parid = parcel_identification_number"
    )
    assert_same_rows(values[releases.HOME_KEY], homes)
    assert (values.promoted == (values.new_mape <= values.old_mape)).all()


def test_custom_feature_spec_is_validated_and_applied(spark, small):
    def run(**spec_kwargs):
        return backtests.custom_region_backtest(
            spark, small.path, settings=TINY_SETTINGS, **spec_kwargs
        )

    assert (
        run(numerics=["street_nbr"], categoricals=[]).where("predictions > 0").count()
    )
    with pytest.raises(MissingColumnsError, match="acres"):
        run(numerics=["acres"])
    with pytest.raises(ValueError, match="more than once: total_av"):
        run(categoricals=["total_av"])


@pytest.mark.parametrize(
    "folds", [RollingFolds(2), RollingFolds(2, True, validation_months=1)]
)
def test_backtest_supports_arbitrary_sales_schema(spark, folds):
    sales_df = spark.range(400).selectExpr(
        "date_add(DATE '2023-01-01', CAST(id AS INT)) AS `SALE DATE`",
        "id % 4 AS `sq. ft`",
        "id % 3 = 0 AS `level_value`",
        "200000 * (1 + id % 4) AS `SALE PRICE`",
    )
    spec = FeatureSpec("SALE PRICE", "SALE DATE", ["sq. ft"], ["level_value"])
    backtest = run_backtest(
        sales_df, spec, replace(TINY_SETTINGS, learning_rate=1), folds
    )
    errors = backtest.errors().toPandas()
    assert set(errors.fold) == {1, 2} and errors.error.max() < 0.001
    assert backtest.nowcast().where("nowcast_prediction > 0").count() == 400


class SimulatedFailure(Exception):
    pass


def test_run_all_regions_refits_only_unfinished_folds_after_failure(
    spark, odd, tmp_path, monkeypatch
):
    original_save_model = store.save_model
    original_init = passes.TrainingRows.__init__
    wake_save_counter = count()

    def fail_on_fourth_wake_save(session, model, folder, growth):
        if "wake" in folder and next(wake_save_counter) >= 3:
            raise SimulatedFailure
        original_save_model(session, model, folder, growth)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(store, "save_model", fail_on_fourth_wake_save)
        backtests.run_all_regions(spark, odd.path, str(tmp_path), TINY_SETTINGS)

    def snapshot_error_files() -> set[tuple]:
        return {
            (file, file.stat().st_mtime_ns)
            for file in tmp_path.glob("*/errors/*/part-*")
        }

    files_after_failure = snapshot_error_files()
    trained_model_counts = []
    assert pd.read_parquet(tmp_path / "wake" / "errors").fold.nunique() == 3

    def record_model_count(self, *args, roles, **kwargs):
        trained_model_counts.append(len(roles))
        original_init(self, *args, roles=roles, **kwargs)

    monkeypatch.setattr(passes.TrainingRows, "__init__", record_model_count)
    report = backtests.run_all_regions(
        spark, odd.path, str(tmp_path), TINY_SETTINGS
    ).collect()
    expected_sizes = [row[:4] for row in odd.expected("mean_price_errors").fetchall()]
    assert_same_rows([row[:4] for row in report], expected_sizes)
    assert trained_model_counts == [sum(row.region == "wake" for row in report) - 3]
    assert files_after_failure < snapshot_error_files()
    for row in report:
        errors = pd.read_parquet(
            tmp_path / row.region / "errors", columns=["fold", "error"]
        )
        assert row.test_mape == pytest.approx(
            errors.error[errors.fold == row.fold].mean()
        )
