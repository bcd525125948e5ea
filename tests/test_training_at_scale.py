"""Test training memory usage and check that optimizations leave the trees unchanged."""

from contextlib import closing
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from parcelworth.models import exact_splits, histograms, passes, splits, trees
from parcelworth.models.binning import Binning
from parcelworth.models.model import ValuationModel
from parcelworth.models.settings import FULL_SIZE, FULL_SIZE_PIPELINED, BoostingSettings
from parcelworth.models.training import FitSpec, train_models
from parcelworth.operators import ranking, value_grids
from parcelworth.operators.features import FeatureSpec
from parcelworth.sources.ragged_csv import decode_csv_files
from parcelworth.sources.storage import get_checkpoint_dir
from parcelworth.sources.workbooks import decode_workbooks

SPEC = FeatureSpec("price", None, ["area", "rooms"], ["style"])
SETTINGS = BoostingSettings(max_depth=3, learning_rate=0.3, max_rounds=3)


def sales(spark, count: int):
    return spark.range(count).selectExpr(
        "2e5 + id % 601 * 900 + id % 3 * 7e4 + id % 7 * 2e4 + pmod(hash(id), 9999) AS price",
        "nullif(id % 601, 17) AS area",
        "id % 7 AS rooms",
        "nullif(concat('s', id % 3), 's2') AS style",
    )


def binning(number: int = 0) -> Binning:
    cuts = {"area": [float(cut) for cut in range(number, 600, 9)], "rooms": [2.0, 4.0]}
    return Binning(cuts, {"style": [["s0", None], ["s1", "s0"], [None]][number % 3]})


def make_training_rows(spark, count: int, binnings, settings=SETTINGS):
    models = [ValuationModel(SPEC, b, settings, 5e5, count, 0, "") for b in binnings]
    return closing(
        passes.TrainingRows(sales(spark, count), models, [lit(1)] * len(models))
    )


def test_rows_are_stored_once_in_small_row_groups_for_nine_binnings(spark, monkeypatch):
    monkeypatch.setattr(passes, "_task_count", lambda *_: 2)
    with make_training_rows(spark, 400_000, map(binning, range(9))) as training_rows:
        training_rows.store_margins({})
        files = list(Path(get_checkpoint_dir(spark)).glob("margins-*/*.parquet"))
        stored_bins = [
            pq.read_table(file, columns=["bins"])["bins"].to_pylist() for file in files
        ]
        metadata = [pq.read_metadata(file).to_dict() for file in files]
    assert (
        sum(len(bins) for blocks in stored_bins for bins in blocks) == 400_000 * 3 * 2
    )
    assert (
        max(
            group["total_byte_size"]
            for meta in metadata
            for group in meta["row_groups"]
        )
        < 8e6
    )


def test_joint_training_with_different_binnings_matches_standalone_training(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "_margin_period", lambda rows_per_task: 1)
    fit_specs = {i: FitSpec(SETTINGS, binning(i), lit(True)) for i in range(3)}
    models = train_models(sales(spark, 2_000), SPEC, fit_specs)
    for i in (1, 2):
        standalone = train_models(sales(spark, 2_000), SPEC, {0: fit_specs[i]})[0]
        assert np.array_equal(
            np.concatenate(standalone.trees), np.concatenate(models[i].trees)
        )


@pytest.fixture
def default_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def max_batch_size(df) -> int:
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]


def test_arrow_batch_size_is_bounded_for_large_partitions(
    spark, default_batches, monkeypatch
):
    monkeypatch.setattr(passes, "_task_count", lambda *_: 2)
    with make_training_rows(spark, 600_000, [binning()] * 9) as training_rows:
        assert max_batch_size(training_rows._blocks) < 13e6


def fit_trees(spark, count: int, settings: BoostingSettings) -> list[np.ndarray]:
    fit_specs = {0: FitSpec(settings, binning(), col("rooms") != 5, col("rooms") > 4)}
    return train_models(sales(spark, count), SPEC, fit_specs)[0].trees


@pytest.mark.parametrize("depth", [5, 9])
def test_routing_avoids_per_row_lookups_in_first_five_levels(spark, monkeypatch, depth):
    tree = fit_trees(spark, 3_000, replace(SETTINGS, max_depth=depth, max_rounds=1))[0]
    bins = binning().apply(
        sales(spark, 9_000).drop("price").toArrow().combine_chunks().columns
    )
    *_, expected = trees.paths(tree, bins)
    if depth == 5:
        monkeypatch.delattr(trees, "_descend")
    assert tree["depth"].max() == depth and np.array_equal(
        trees.route(tree, bins), expected
    )


def test_trees_are_invariant_to_block_size(spark, monkeypatch):
    expected = np.concatenate(fit_trees(spark, 50_000, SETTINGS))
    monkeypatch.setattr(passes, "_BLOCK_ROWS", 170)
    assert np.array_equal(np.concatenate(fit_trees(spark, 50_000, SETTINGS)), expected)


@pytest.mark.parametrize("most_cells, additions", [(1, 6), (4_000, 3), (2**23, 1)])
def test_low_cardinality_predictors_share_histogram_tables(most_cells, additions):
    rng = np.random.default_rng(1)
    bin_counts = [5, 256, 3, 60, 9, 2]
    bins = np.array(
        [rng.integers(num_bins, size=900) for num_bins in bin_counts], np.uint16
    )
    leaf_indices = rng.integers(2, size=900)
    grad_hess = rng.integers(-99, 99, 900) + 1j
    expected = [np.zeros((2, num_bins), complex) for num_bins in bin_counts]
    for table, predictor_bins in zip(expected, bins):
        np.add.at(table, (leaf_indices, predictor_bins), grad_hess)

    hist = histograms._DenseHistogram(2, dict(enumerate(bin_counts)), most_cells)
    hist.add(leaf_indices, bins, grad_hess)
    assert len(hist.tables) == additions and np.array_equal(
        hist.by_leaf(), np.hstack(expected)
    )


def test_screening_bounds_range_size_and_ranks_only_best_splits(spark, monkeypatch):
    df = sales(spark, 3_000)
    spec = replace(SPEC, categoricals=[])
    expected = sorted(exact_splits.best_first_splits(df, spec, SETTINGS).collect())
    candidate_counts = []
    range_sizes = []
    original_materialize = ranking.materialize

    def spy_top_per_group(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return ranking.top_per_group(candidates_df, *args)

    def spy_materialize(ranged_df):
        ranged_df = original_materialize(ranged_df)
        range_sizes.extend(
            size for _, size in ranged_df.groupBy("_range").count().collect()
        )
        return ranged_df

    monkeypatch.setattr(exact_splits, "top_per_group", spy_top_per_group)
    monkeypatch.setattr(ranking, "materialize", spy_materialize)
    monkeypatch.setattr(ranking, "_MOST_ROWS_PER_RANGE", 300)
    assert (
        sorted(exact_splits.best_first_splits(df, spec, SETTINGS).collect()) == expected
    )
    assert (
        candidate_counts == [3] and len(range_sizes) == 20 and max(range_sizes) <= 300
    )


@pytest.mark.parametrize(
    "decode, layout",
    [(decode_workbooks, ["BOROUGH"]), (decode_csv_files, [["price"], "latin-1"])],
)
def test_arrow_batch_size_is_bounded_when_decoding_files(
    spark, default_batches, decode, layout
):
    exprs = [
        "string(id) AS file_path",
        "binary(repeat(string(id % 10), 100000)) AS file_bytes",
    ]
    files_df = spark.range(0, 300, 1, 1).selectExpr(*exprs)
    decode(files_df, *layout)
    assert max_batch_size(files_df) < 13e6


def test_small_batches_are_buffered_before_merging_values():
    batches = [pa.record_batch({"area": [float(i), 7.0, None]}) for i in range(50)]
    ((_, grid),) = value_grids._grids_from_values(iter(batches))
    assert grid.lowest.tolist() == list(range(50))
    assert grid.counts.tolist() == [1] * 7 + [51] + [1] * 42


@pytest.mark.parametrize(
    "settings, count, tasks",
    [
        (FULL_SIZE, 2**19, 12),
        (FULL_SIZE_PIPELINED, 2**19, 6),
        (FULL_SIZE_PIPELINED, 2**24, 12),
    ],
)
def test_pipelined_training_uses_fewer_tasks_for_small_inputs(
    spark, monkeypatch, settings, count, tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    with make_training_rows(spark, count, [binning()], settings) as training_rows:
        assert training_rows._tasks == tasks


def test_sparse_histograms_from_multiple_tasks_merge_without_sorting(monkeypatch):
    merged = histograms._SparseHistogram()
    for task in range(4):
        merged.add(np.array([1, 3, 5 + task]), np.array([1j, 2 + 1j, -task + 2j]))
    monkeypatch.delattr(np, "argsort")
    cells, sums = merged.totals()
    assert cells.tolist() == [1, 3, 5, 6, 7, 8]
    assert sums.tolist() == [4j, 8 + 4j, 2j, -1 + 2j, -2 + 2j, -3 + 2j]


def test_initial_margins_are_not_cached_per_row(spark):
    with make_training_rows(spark, 40_000, [binning()] * 9) as training_rows:
        lengths = training_rows._blocks.select(length("margins")).distinct().collect()
    assert lengths == [(9 * 8,)]


def test_large_partitions_shuffle_whole_blocks_without_changing_trees(
    spark, monkeypatch
):
    expected = np.concatenate(fit_trees(spark, 20_000, SETTINGS))
    shuffled_columns = []
    original_repartition = type(spark.range(0)).repartition

    def spy_repartition(df, num_partitions):
        shuffled_columns.append(df.columns)
        return original_repartition(df, num_partitions)

    monkeypatch.setattr(type(spark.range(0)), "repartition", spy_repartition)
    monkeypatch.setattr(passes, "_BLOCK_ROWS", 900)
    assert np.array_equal(np.concatenate(fit_trees(spark, 20_000, SETTINGS)), expected)
    assert shuffled_columns == [histograms.BLOCK_SCHEMA.names]


@pytest.mark.parametrize("rounds, writes", [(4, 0), (5, 1)])
def test_skips_margin_checkpoint_just_before_last_tree(
    spark, monkeypatch, rounds, writes
):
    calls = []
    store_margins = passes.TrainingRows.store_margins
    monkeypatch.setattr(passes, "_margin_period", lambda rows_per_task: 2)
    monkeypatch.setattr(
        passes.TrainingRows,
        "store_margins",
        lambda *args: calls.append(store_margins(*args)),
    )
    assert len(fit_trees(spark, 500, replace(SETTINGS, max_rounds=rounds))) == rounds
    assert len(calls) == writes


def random_tree(
    rng: np.random.Generator, num_steps: int, share_split: float = 1.0
) -> np.ndarray:
    tree = trees.new_tree()
    for _ in range(num_steps):
        leaf_splits = np.zeros(len(trees.leaf_nodes(tree)), splits.SPLIT_DTYPE)
        leaf_splits["gain"] = rng.random(len(leaf_splits)) < share_split
        for field, upper_bound in (("feature", 3), ("low", 2), ("width", 9)):
            leaf_splits[field] = rng.integers(upper_bound, size=len(leaf_splits))
        tree = trees.grow_tree(tree, leaf_splits, SETTINGS)
    return tree


def test_router_handles_unbalanced_trees_with_shallow_leaves_split_late(monkeypatch):
    monkeypatch.setattr(trees, "_MOST_KEPT_COMPARISONS", 7)
    rng = np.random.default_rng(2)
    router = trees.Router(rng.integers(9, size=(3, 5_003), dtype=np.uint8))
    for num_steps in [*range(14)] * 5:
        tree = random_tree(rng, num_steps, share_split=0.5)
        *_, expected = np.zeros(5_003), *trees.paths(tree, router.bins)
        assert np.array_equal(router.route(tree), expected)


def test_split_shared_by_nine_models_is_evaluated_once(monkeypatch):
    rng = np.random.default_rng(3)
    calls = []
    packbits = np.packbits
    tree = random_tree(rng, 5)
    bins = rng.integers(9, size=(3, 5_000), dtype=np.uint8)
    block = histograms.Block(
        bins, np.ones(5_000), np.ones((9, 5_000), np.uint8), np.zeros(45_000)
    )
    learners = [
        histograms.LearnerConfig(0.0, 2.0**-30, SETTINGS, np.arange(4) * 9, 3, {})
    ] * 9
    steps = dict.fromkeys(range(9), histograms.TrainingStep([tree], [(tree, True)]))
    monkeypatch.setattr(np, "packbits", lambda mask: calls.append(1) or packbits(mask))
    list(
        histograms.tally(
            iter([block.to_batch()]), steps, learners, bins.dtype, searchers=1
        )
    )
    distinct_splits = set(
        tree[~trees.is_leaf(tree)][["feature", "low", "width"]].tolist()
    )
    assert len(calls) == len(distinct_splits)


@pytest.mark.parametrize("power", [1.2, 1.5])
def test_incremental_gradient_update_matches_recomputation(power):
    rng = np.random.default_rng(4)
    prices = rng.uniform(1e5, 2e6, 500)
    margins = rng.uniform(12, 14, 500)
    unit = splits.gradient_unit(len(prices), prices.mean(), power)
    leaf_values = rng.normal(size=7)
    leaf_indices = rng.integers(7, size=500)
    mask = prices > 3e5
    gradients = splits.Gradients(prices, margins, mask, power, unit)
    gradients.move(leaf_values, leaf_indices)

    predicted = np.exp(margins + leaf_values[leaf_indices])
    gradient = (predicted - prices) * predicted ** (1 - power)
    hessian = ((power - 1) * prices + (2 - power) * predicted) * predicted ** (
        1 - power
    )
    quantized = gradients.amounts()
    assert np.abs(quantized - (gradient + 1j * hessian) / unit)[mask].max() < 1
    assert np.array_equal(quantized, np.rint(quantized)) and not quantized[~mask].any()
