"""Test the distributed trainer against a brute-force reference and check its invariants."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, when

from parcelworth.models import histograms, passes, store, training
from parcelworth.models.binning import Binning, find_cuts
from parcelworth.models.estimator import TweedieTreesRegressor
from parcelworth.models.exact_splits import boost_with_exact_splits
from parcelworth.models.settings import FULL_SIZE, BoostingSettings
from parcelworth.models.training import FitSpec, train_models
from parcelworth.operators.encoding import CategoryEncoder
from parcelworth.operators.features import FeatureSpec
from parcelworth.sources.storage import get_checkpoint_dir
from parcelworth.sources.tables import create_small_dataframe
from tests.support.brute_force import boosted_predictions

SPEC = FeatureSpec(
    "price", None, ["area", "rooms", "never"], ["style"], row_order=["id"]
)
SEQUENTIAL = BoostingSettings(max_depth=3, learning_rate=0.3, max_rounds=4, pipelines=0)
PIPELINED = replace(SEQUENTIAL, pipelines=1)


@pytest.fixture(scope="module")
def homes(spark):
    """Synthetic sales priced by area and style, with nulls, NaN, infinity and duplicates."""
    rng, rows = np.random.default_rng(5), []
    for i in range(240):
        area = float(rng.integers(5, 40))
        style = ["plain", "grand", "Grand", None][i % 4]
        price = 20_000 * area * (1.6 if style == "grand" else 1) * rng.uniform(0.9, 1.1)
        area = {3: None, 7: float("nan"), 11: float("inf")}.get(i % 23, area)
        rooms = None if price > 900_000 else int(rng.integers(1, 5))
        rows.append((i, round(price, 2), area, rooms, None, style))
    rows += [(240 + i, *rows[0][1:]) for i in range(20)]
    schema = "id int, price double, area double, rooms int, never double, style string"
    return create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def binning(homes):
    return Binning(find_cuts(homes, SPEC, 256), CategoryEncoder.fit(homes, SPEC).levels)


def train(homes, binning, settings, **fit_kwargs):
    fit_kwargs.setdefault("train", lit(True))
    return train_models(homes, SPEC, {0: FitSpec(settings, binning, **fit_kwargs)})[0]


def predictions(homes, model) -> np.ndarray:
    return np.array(homes.orderBy("id").select(model.predict()).collect()).ravel()


def brute_force_predictions(homes, settings, with_style: bool = True) -> np.ndarray:
    rows = homes.orderBy("id").collect()
    levels = ("Grand", "grand", None) if with_style else ()
    features = [
        [row.area, row.rooms, *(row.style == level for level in levels)] for row in rows
    ]
    prices = np.array([row.price for row in rows])
    return boosted_predictions(np.array(features, float), prices, settings)


def trees_equal(actual, expected) -> bool:
    return np.concatenate(actual).tobytes() == np.concatenate(expected).tobytes()


def test_stump_matches_hand_computed_values(spark, tmp_path):
    rows = list(
        zip([1, 2, 3, 4, None], [200_000, 300_000, 700_000, 800_000, 1_000_000])
    )
    sales_df = create_small_dataframe(spark, rows, "x int, price int")
    settings = BoostingSettings(max_depth=1, learning_rate=1, max_rounds=1)
    fitted = TweedieTreesRegressor(FeatureSpec("price", None, ["x"]), settings).fit(
        sales_df
    )
    predicted = [row.prediction for row in fitted.transform(sales_df).collect()]
    assert predicted == pytest.approx([263_525.47] * 2 + [830_803.91] * 3)
    assert fitted.valuation.train_mape == pytest.approx(0.166755, abs=1e-6)

    store.save_model(spark, fitted.valuation, str(tmp_path))
    root, left, right = store.read_trees(spark, str(tmp_path)).collect()
    assert (root.predictor, root.threshold, root.missing_left) == ("x", 3.0, False)
    assert root.gain == pytest.approx(1037.663423)
    assert (left.leaf_value, right.leaf_value) == pytest.approx(
        (-0.822780, 0.325464), abs=1e-6
    )


@pytest.mark.parametrize(
    "settings",
    [
        SEQUENTIAL,
        replace(SEQUENTIAL, max_depth=8, max_rounds=2),
        replace(SEQUENTIAL, variance_power=1.2, l2=50_000, min_child_weight=900_000),
        replace(PIPELINED, max_rounds=6),
        replace(PIPELINED, learning_rate=0.1, max_rounds=20, pipelines=6),
    ],
)
def test_predictions_match_brute_force(homes, binning, settings):
    model = train(homes, binning, settings)
    assert predictions(homes, model) == pytest.approx(
        brute_force_predictions(homes, settings), rel=1e-9
    )


@pytest.mark.parametrize("dense_bins", [0, 5])
def test_sparse_and_dense_histograms_produce_identical_trees(
    homes, binning, monkeypatch, dense_bins
):
    expected = train(homes, binning, PIPELINED)
    monkeypatch.setattr(histograms, "DENSE_BINS", dense_bins)
    assert trees_equal(train(homes, binning, PIPELINED).trees, expected.trees)


@pytest.mark.parametrize("streets", [1_300, 70_000])
def test_predicts_rare_levels_of_high_cardinality_categorical(spark, streets):
    common_df = spark.range(3 * streets).selectExpr(
        f"concat('s', id % {streets})", "200000"
    )
    rare_df = spark.range(4).selectExpr("concat('z', id % 2)", "1500000")
    sales_df = common_df.union(rare_df).toDF("street", "price")
    settings = BoostingSettings(max_depth=2, learning_rate=1, max_rounds=4, pipelines=0)
    regressor = TweedieTreesRegressor(
        FeatureSpec("price", None, [], ["street"]), settings
    )
    scored_df = (
        regressor.fit(sales_df)
        .transform(sales_df)
        .select("price", "prediction")
        .distinct()
    )
    assert all(
        pred == pytest.approx(price, rel=0.01) for price, pred in scored_df.collect()
    )


def test_exact_boosting_matches_brute_force(homes):
    settings = replace(SEQUENTIAL, max_depth=2, max_rounds=2)
    scored = (
        boost_with_exact_splits(homes, replace(SPEC, categoricals=[]), settings)
        .orderBy("id")
        .collect()
    )
    expected = brute_force_predictions(homes, settings, with_style=False)
    assert [row.predictions for row in scored] == pytest.approx(expected, rel=1e-9)


def test_exact_boosting_finds_threshold_in_high_cardinality_feature(spark):
    sales_df = spark.range(70_000).withColumn(
        "price", expr("IF(id < 12345, 200000, 500000)")
    )
    settings = replace(SEQUENTIAL, max_depth=1, max_rounds=1)
    scored_df = boost_with_exact_splits(
        sales_df, FeatureSpec("price", None, ["id"]), settings
    )
    assert scored_df.select("price", "predictions").distinct().count() == 2


@pytest.mark.parametrize("rate, rounds, pipelines", [(0.3, 12, 1), (0.01, 24, 4)])
def test_pipelined_accuracy_is_close_to_sequential(
    homes, binning, rate, rounds, pipelines
):
    settings = replace(SEQUENTIAL, max_depth=2, learning_rate=rate, max_rounds=rounds)
    sequential = train(homes, binning, settings)
    pipelined = train(homes, binning, replace(settings, pipelines=pipelines))
    mape_drops = [
        sequential.train_mapes[0] - model.train_mape
        for model in (sequential, pipelined)
    ]
    assert pipelined.rounds == rounds and mape_drops[1] == pytest.approx(
        mape_drops[0], rel=0.05
    )

    prices = np.array(homes.orderBy("id").select("price").collect()).ravel()
    mape = np.mean(np.abs(prices - predictions(homes, pipelined)) / prices)
    assert pipelined.train_mape == pytest.approx(mape, abs=1e-10)


def test_trees_are_invariant_to_partitioning_margin_checkpoints_and_cache_eviction(
    spark, homes, binning, configure, monkeypatch
):
    settings = replace(PIPELINED, learning_rate=0.02, max_rounds=8, pipelines=2)
    expected = train(homes, binning, settings)

    original_run_pass = passes.TrainingRows.run_pass

    def clear_cache_and_run_pass(self, steps):
        spark.catalog.clearCache()
        return original_run_pass(self, steps)

    monkeypatch.setattr(passes.TrainingRows, "run_pass", clear_cache_and_run_pass)
    monkeypatch.setattr(passes, "_LEAST_ROWS_PER_TASK", 50)
    monkeypatch.setattr(passes, "_margin_period", lambda rows_per_task: 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    model = train(homes.orderBy(desc("price")).repartition(5), binning, settings)
    assert trees_equal(model.trees, expected.trees)
    assert model.train_mapes == pytest.approx(expected.train_mapes, abs=2e-12)
    assert not list(Path(get_checkpoint_dir(spark)).glob("margins-*"))


@pytest.mark.parametrize("histogram_cells", [2**24, 1])
def test_models_sharing_passes_train_independently(
    homes, binning, monkeypatch, histogram_cells
):
    monkeypatch.setattr(training, "_HISTOGRAM_CELLS", histogram_cells)
    fit_specs = {
        "early": FitSpec(PIPELINED, binning, col("id") < 100),
        "none": FitSpec(PIPELINED, binning, lit(None).cast("boolean")),
        "late": FitSpec(replace(SEQUENTIAL, max_depth=2), binning, col("id") >= 50),
    }
    models = train_models(homes, SPEC, fit_specs)
    assert list(models) == ["early", "late"]
    standalone = train(homes.filter("id < 100"), binning, PIPELINED)
    assert trees_equal(models["early"].trees, standalone.trees)


def test_early_stopping_triggers_after_patience_rounds(homes, binning):
    # Invert the holdout prices so that more trees soon increase the validation error.
    is_holdout = col("id") % 5 == 0
    df = homes.withColumn(
        "price", when(is_holdout, 3e11 / homes.price).otherwise(homes.price)
    )
    settings = replace(PIPELINED, max_rounds=50, patience=2)
    model = train(df, binning, settings, train=~is_holdout, evaluate=is_holdout)
    assert (model.best_round, model.rounds, len(model.scoring_trees)) == (1, 3, 3)
    assert model.eval_mape == model.eval_mapes[-1] > model.eval_mapes[0]

    best_model = replace(model, settings=replace(settings, use_best_round=True))
    mape = avg(F.abs(col("price") - best_model.predict()) / col("price"))
    assert df.filter(is_holdout).agg(mape).first()[0] == pytest.approx(
        model.eval_mapes[0]
    )


class SimulatedFailure(Exception):
    pass


def test_nine_full_size_models_with_two_thousand_bins_share_passes(
    homes, binning, monkeypatch
):
    def fail_with_model_count(self, steps):
        raise SimulatedFailure(len(steps))

    monkeypatch.setattr(passes.TrainingRows, "run_pass", fail_with_model_count)
    fine_bins = Binning(dict.fromkeys(binning.cuts, list(range(700))), binning.levels)
    with pytest.raises(SimulatedFailure, match="9"):
        train_models(
            homes,
            SPEC,
            dict.fromkeys(range(9), FitSpec(FULL_SIZE, fine_bins, lit(True))),
        )


@pytest.mark.parametrize(
    "pipelines, rounds, all_passes", [(0, 8, 17), (1, 15, 17), (6, 9, 26)]
)
def test_resumed_run_matches_uninterrupted_run(
    spark, homes, binning, tmp_path, monkeypatch, pipelines, rounds, all_passes
):
    model_dir = str(tmp_path)
    settings = BoostingSettings(
        2, learning_rate=0.1, max_rounds=rounds, pipelines=pipelines
    )
    expected = train(homes, binning, settings)
    original_run_pass, pass_budget = passes.TrainingRows.run_pass, []

    def run_pass_within_budget(self, steps):
        if not pass_budget:
            raise SimulatedFailure
        pass_budget.pop()
        return original_run_pass(self, steps)

    monkeypatch.setattr(passes.TrainingRows, "run_pass", run_pass_within_budget)
    monkeypatch.setattr(training, "SAVE_PERIOD", 5)
    pass_budget += range(all_passes - 6)
    with pytest.raises(SimulatedFailure):
        train(homes, binning, settings, folder=model_dir)
    with pytest.raises(FileNotFoundError, match="No finished model"):
        store.load_model(spark, model_dir)

    # Simulate partial files left by an interrupted save.
    (version_dir,) = tmp_path.iterdir()
    (version_dir / "trees" / "00004-cut.parquet").write_bytes(b"PAR1")
    (version_dir / "model.json.partial").write_bytes(b'{"trees": [')
    pass_budget += range(all_passes - (all_passes - 6) // 5 * 5)
    assert trees_equal(
        train(homes, binning, settings, folder=model_dir).trees, expected.trees
    )
    assert not pass_budget

    assert train(homes.repartition(3), binning, settings, folder=model_dir).is_finished
    with pytest.raises(SimulatedFailure):
        train(homes.replace(1, 2, "rooms"), binning, settings, folder=model_dir)
    assert trees_equal(store.load_model(spark, model_dir).trees, expected.trees)


def test_trial_run_does_not_overwrite_previous_model(
    spark, homes, binning, tmp_path, monkeypatch
):
    model_dir = str(tmp_path)
    previous_model = train(homes, binning, PIPELINED, folder=model_dir)
    train(homes, binning, replace(PIPELINED, max_rounds=1), folder=model_dir)
    assert store.load_model(spark, model_dir).rounds == 1

    monkeypatch.delattr(passes.TrainingRows, "run_pass")
    train(homes, binning, PIPELINED, folder=model_dir)
    assert trees_equal(store.load_model(spark, model_dir).trees, previous_model.trees)


def test_published_trees_reproduce_loaded_model_predictions(
    spark, homes, binning, tmp_path
):
    model_dir = str(tmp_path)
    model = train(homes, binning, PIPELINED, folder=model_dir)
    trees_df = store.read_trees(spark, model_dir)
    assert (
        trees_df.dtypes == create_small_dataframe(spark, [], store.TREE_SCHEMA).dtypes
    )
    nodes = {(node.tree, node.node): node for node in trees_df.collect()}

    def get_leaf_value(row, tree_id: int, node_id: int = 0) -> float:
        node = nodes[tree_id, node_id]
        if node.predictor is None:
            return node.leaf_value
        value = row[node.predictor]
        if node.threshold is None:
            go_left = value == node.level
        else:
            go_left = (
                node.missing_left
                if value is None or np.isnan(value)
                else value < node.threshold
            )
        return get_leaf_value(
            row, tree_id, node.left_child if go_left else node.right_child
        )

    unseen_df = homes.replace("plain", "new", "style").withColumn(
        "area", col("area") - 7.5
    )
    margins = [
        sum(get_leaf_value(row, i) for i in range(4)) for row in unseen_df.collect()
    ]
    loaded_predictions = predictions(unseen_df, store.load_model(spark, model_dir))
    assert loaded_predictions == pytest.approx(model.mean_price * np.exp(margins))
    assert (loaded_predictions == predictions(unseen_df, model)).all()


def test_cuts_are_quantiles_or_separate_all_distinct_values(spark, like_a_cluster):
    predictors = ["id AS many", "least(id, 2) AS few", "greatest(id, 599) AS hot"]
    df = spark.range(1_000).selectExpr(*predictors)
    cuts = find_cuts(df, FeatureSpec("price", None, ["many", "few", "hot"]), max_bins=4)
    assert cuts == {"many": [250, 500, 750], "few": [1, 2], "hot": [750]}


def test_high_cardinality_cuts_are_balanced_and_independent_of_partitioning(spark):
    def compute_cuts(num_partitions: int) -> list[float]:
        latitude_expr = "IF(id < 9, id - 4, 38.8 + id / 1e6) AS latitude"
        df = spark.range(0, 200_000, 1, num_partitions).selectExpr(latitude_expr)
        return find_cuts(df, FeatureSpec("price", None, ["latitude"]), max_bins=4)[
            "latitude"
        ]

    assert (
        compute_cuts(1)
        == compute_cuts(70)
        == pytest.approx([38.85, 38.9, 38.95], abs=5e-5)
    )


def test_rejects_invalid_prices_and_settings(homes, binning):
    with pytest.raises(ValueError, match="1 rows lack a positive, finite price"):
        train(homes.withColumn("price", col("id")), binning, PIPELINED)
    with pytest.raises(ValueError, match="max_depth.*variance_power"):
        BoostingSettings(max_depth=0, variance_power=2)


def test_estimator_works_in_ml_pipeline(homes):
    regressor = TweedieTreesRegressor(
        SPEC, PIPELINED, validationIndicatorCol="held_out", predictionCol="value"
    )
    fitted = Pipeline(stages=[regressor]).fit(
        homes.withColumn("held_out", col("id") < 60)
    )
    model = fitted.stages[0].valuation
    assert (model.train_rows, model.eval_rows) == (200, 60)
    assert fitted.transform(homes.drop("price")).filter("value > 0").count() == 260
