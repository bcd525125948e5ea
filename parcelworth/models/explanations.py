"""Decompose predictions into per-feature contributions along the trees' decision paths.

A node's mean is its tree's average contribution to the log prediction, over the training rows that
reach the node. Each split on a row's path attributes the change in node mean to the split feature.
The contributions are exactly additive, and each averages zero over the training rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct

from parcelworth.models.model import ValuationModel, broadcast_trees
from parcelworth.models.trees import is_leaf, paths, route


def explain(model: ValuationModel, train_df: DataFrame) -> Column:
    """Return a struct column of `base_value` and one `<predictor>_effect` field per feature.

    A row's prediction equals `base_value * exp(sum of effects)`.
    """
    spec = model.spec
    binning = model.binning
    trees_bc = broadcast_trees({0: model})
    feature_cols = [*spec.numeric_values().values(), *spec.category_values().values()]
    node_counts = _count_rows_by_node(model, trees_bc, train_df, feature_cols)
    means_by_tree = list(map(_compute_node_means, model.scoring_trees, node_counts))
    base_value = model.mean_price * np.exp(
        sum(node_means[0] for node_means in means_by_tree)
    )
    # Safe to broadcast: one value per node is smaller than the trees, which passed the size check.
    means_bc = train_df.sparkSession.sparkContext.broadcast(means_by_tree)

    @arrow_udf("array<double>")
    def compute_effects(*features: pa.Array) -> pa.Array:
        bins = binning.apply(features)
        effects = np.zeros(bins.shape[::-1])
        row_indices = np.arange(bins.shape[1])
        for tree, node_means in zip(trees_bc.value[0], means_bc.value):
            parents = np.zeros_like(row_indices)
            for nodes in paths(tree, bins):
                effects[row_indices, tree["feature"][parents]] += (
                    node_means[nodes] - node_means[parents]
                )
                parents = nodes
        offsets = pa.array(np.arange(len(row_indices) + 1) * len(features), pa.int32())
        return pa.ListArray.from_arrays(offsets, effects.ravel())

    effects = compute_effects(*feature_cols)
    effect_cols = [
        effects[i].alias(f"{name}_effect") for i, name in enumerate(binning.predictors)
    ]
    return struct(lit(float(base_value)).alias("base_value"), *effect_cols)


def _count_rows_by_node(
    model: ValuationModel,
    trees_bc: Broadcast,
    rows: DataFrame,
    feature_cols: list[Column],
) -> list[np.ndarray]:
    """Return each tree's row counts by node. Rows are counted only at the leaf they reach."""
    binning = model.binning
    tree_offsets = np.cumsum([0, *map(len, model.scoring_trees)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tree_offsets[-1], np.int64)
        for batch in batches:
            bins = binning.apply(batch.columns)
            for tree, offset in zip(trees_bc.value[0], tree_offsets):
                np.add.at(counts, offset + route(tree, bins), 1)
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    input_df = rows.select(
        *(col.alias(f"input_{i}") for i, col in enumerate(feature_cols))
    )
    totals = (
        input_df.mapInArrow(count_partition, "node long, rows long")
        .groupBy("node")
        .sum("rows")
        .toArrow()
    )
    return np.split(
        np.bincount(totals[0], totals[1], tree_offsets[-1]), tree_offsets[1:-1]
    )


def _compute_node_means(tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums, rows = tree["value"] * rows, rows.copy()
    for depth in range(tree["depth"].max() - 1, -1, -1):
        parents = np.flatnonzero((tree["depth"] == depth) & ~is_leaf(tree))
        left = tree["left"][parents]
        sums[parents], rows[parents] = (
            sums[left] + sums[left + 1],
            rows[left] + rows[left + 1],
        )
    return sums / np.maximum(rows, 1)
