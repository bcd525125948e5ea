"""Executor side of a training pass: `tally` before the shuffle and `search_splits` after it.

A histogram has one row per leaf and one cell per bin of every feature. Only non-empty cells are
shuffled. Training rows and cells are exchanged between Spark and NumPy as packed arrays.
"""

import gc
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parcelworth.models.settings import BoostingSettings
from parcelworth.models.splits import Gradients, find_best_splits
from parcelworth.models.trees import Router, is_leaf, look_up

# Bit flags for a row's role in one model. A row can be used for both training and evaluation.
TRAINS, EVALUATES = 1, 2

# Features with more bins than this, such as street name, fill few cells in any one leaf, so they
# use a sparse histogram instead of a preallocated dense one. The sums are the same either way.
DENSE_BINS = 1_024

# A task's histograms are far larger than the CPU cache. Accumulating several blocks at once
# reduces how often each histogram is fetched from memory.
_BLOCKS_PER_BATCH = 4
_MAX_SHARED_CELLS = 16_000

_LEAF_RANGE_FIELDS = {
    "model": pa.int32(),
    "first_leaf": pa.int32(),
    "leaf_count": pa.int32(),
}
_ERROR_FIELDS = {"train_error": pa.float64(), "eval_error": pa.float64()}
_SPARSE_HISTOGRAM_FIELDS = {"cells": pa.binary(), "sums": pa.binary()}

BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["bins", "prices", "roles", "margins"], pa.binary())
)
PARTIAL_HISTOGRAM_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        **_LEAF_RANGE_FIELDS,
        **_ERROR_FIELDS,
        **_SPARSE_HISTOGRAM_FIELDS,
    }
)
SPLIT_RESULT_SCHEMA = pa.schema(
    {**_LEAF_RANGE_FIELDS, **_ERROR_FIELDS, "splits": pa.binary()}
)


@dataclass(frozen=True)
class LearnerConfig:
    """Per-model configuration that is constant across passes.

    `unit` is the model's `gradient_unit`. `offsets` and `numeric_count` describe its binning, and
    `recoding` maps the shared bins stored in a block to the model's own bins.
    """

    base_margin: float
    unit: float
    settings: BoostingSettings
    offsets: np.ndarray
    numeric_count: int
    recoding: Mapping[int, np.ndarray]

    def own_bins(self, shared_bins: np.ndarray) -> np.ndarray:
        bins = shared_bins.copy() if self.recoding else shared_bins
        for feature, bin_mapping in self.recoding.items():
            bins[feature] = bin_mapping.take(shared_bins[feature])
        return bins


class TrainingStep(NamedTuple):
    """The work for one model in a training pass.

    `new_trees` are finished but not yet included in the stored margins. `growing` holds the
    in-progress trees, oldest first, each with a flag for whether this pass should split its leaves.
    """

    new_trees: Sequence[np.ndarray]
    growing: Sequence[tuple[np.ndarray, bool]]


@dataclass(frozen=True)
class Block:
    """A columnar block of rows. `bins` is indexed by feature, `roles` and `margins` by model.

    As long as all rows have the same margins, a serialized block stores them only once.
    """

    bins: np.ndarray
    prices: np.ndarray
    roles: np.ndarray
    margins: np.ndarray

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch(
            [[getattr(self, name).tobytes()] for name in BLOCK_SCHEMA.names],
            BLOCK_SCHEMA,
        )


def decode_blocks(
    batches: Iterator[pa.RecordBatch], bin_dtype: np.dtype
) -> Iterator[Block]:
    for batch in batches:
        for i in range(len(batch)):
            buffers = {name: batch[name][i].as_py() for name in BLOCK_SCHEMA.names}
            prices = np.frombuffer(buffers["prices"], np.float64)
            roles = np.frombuffer(buffers["roles"], np.uint8).reshape(-1, len(prices))
            margins = np.frombuffer(buffers["margins"], np.float64).reshape(
                len(roles), -1
            )
            yield Block(
                bins=np.frombuffer(buffers["bins"], bin_dtype).reshape(-1, len(prices)),
                prices=prices,
                roles=roles,
                margins=np.broadcast_to(margins, roles.shape),
            )


def _concat_blocks(blocks: Sequence[Block]) -> Block:
    return Block(
        *(
            np.hstack([getattr(block, name) for block in blocks])
            for name in BLOCK_SCHEMA.names
        )
    )


def dense_bins(offsets: np.ndarray) -> np.ndarray:
    """Return the global indices of the bins that are stored in dense histograms."""
    sizes = np.diff(offsets)
    return np.flatnonzero(np.repeat(sizes <= DENSE_BINS, sizes))


def tally(
    batches: Iterator[pa.RecordBatch],
    steps: Mapping[int, TrainingStep],
    learners: Sequence[LearnerConfig],
    bin_dtype: np.dtype,
    searchers: int,
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's blocks into partial histograms, partitioned for the split search tasks.

    Input batches follow `BLOCK_SCHEMA` and output batches follow `PARTIAL_HISTOGRAM_SCHEMA`.
    """
    # Spark runs garbage collection in the worker after every task. Without freezing, traversing
    # the loaded libraries each time would take as long as a short task itself.
    if not gc.get_freeze_count():
        gc.freeze()
    accumulators = {}
    chunks = batched(decode_blocks(batches, bin_dtype), _BLOCKS_PER_BATCH)
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        block = _concat_blocks(chunk)
        shared_cache = _BinCache(block.bins)
        for model, step in steps.items():
            learner = learners[model]
            if model not in accumulators:
                accumulators[model] = _HistogramAccumulator(
                    model, step, learner, len(block.prices)
                )
            model_cache = (
                _BinCache(learner.own_bins(block.bins))
                if learner.recoding
                else shared_cache
            )
            accumulators[model].add(block, model_cache)
            # Flush here so a short task holds one model's histograms at a time and reuses memory.
            if next_chunk is None:
                yield pa.RecordBatch.from_pylist(
                    list(accumulators.pop(model).parts(searchers)),
                    PARTIAL_HISTOGRAM_SCHEMA,
                )


class _BinCache:
    """A block's bins, with intermediate results cached for reuse across trees."""

    def __init__(self, bins: np.ndarray):
        self.bins = bins
        self.router = Router(bins)
        self.combined = {}


class _SparseHistogram:
    """Per-cell sums, using memory proportional to the number of non-empty cells."""

    def __init__(self):
        self._lists = [(np.zeros(0, np.int64), np.zeros(0, complex))]
        self._merged = self._waiting = 0

    def add(self, cells: np.ndarray, sums: np.ndarray) -> None:
        self._lists.append((cells, sums))
        self._waiting += len(cells)
        if self._waiting > max(self._merged, 1 << 20):
            self._lists = [self.totals()]
            self._merged, self._waiting = len(self._lists[0][0]), 0

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty cell indices in ascending order, and their sums."""
        cells, sums = map(np.concatenate, zip(*self._lists))
        if (cells[1:] > cells[:-1]).all():
            return cells, sums
        # When the index range is small, accumulating into a dense array is faster than sorting.
        if (span := cells.max() + 1) <= 2 * len(cells):
            dense_sums = np.zeros(span, complex)
            np.add.at(dense_sums, cells, sums)
            nonempty = np.flatnonzero(dense_sums.imag > 0)
            return nonempty, dense_sums.take(nonempty)
        order = np.argsort(cells, kind="stable")
        cells = cells.take(order)
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        return cells.take(starts), np.add.reduceat(sums.take(order), starts)


class _DenseHistogram:
    """One tree's sums by leaf and bin, for features with at most `DENSE_BINS` bins.

    Accumulating rows dominates the cost of a pass, so low-cardinality features share a joint
    histogram. One addition updates them all, and per-feature sums are marginalized at the end.
    """

    def __init__(self, leaf_count: int, sizes: Mapping[int, int], most_cells: int):
        self._leaf_count, self._sizes = leaf_count, sizes
        groups = []
        for feature in sorted(sizes, key=sizes.get, reverse=True):
            for group in groups:
                if math.prod(self._shape([*group, feature])) <= most_cells:
                    group.append(feature)
                    break
            else:
                groups.append([feature])
        self.tables = [
            (group, np.zeros(self._shape(group), complex)) for group in groups
        ]
        max_table_size = max((table.size for _, table in self.tables), default=0)
        self._cell_type = np.min_scalar_type(max_table_size)

    def _shape(self, group: Sequence[int]) -> tuple[int, ...]:
        return self._leaf_count, *(self._sizes[feature] for feature in group)

    def add(
        self,
        leaf_indices: np.ndarray,
        bins: np.ndarray,
        grad_hess: np.ndarray,
        joint_bins: dict | None = None,
    ) -> None:
        """Accumulate a batch of rows. `joint_bins` caches their joint bin indices across trees."""
        joint_bins = {} if joint_bins is None else joint_bins
        leaf_indices = leaf_indices.astype(self._cell_type)
        for group, table in self.tables:
            if (key := tuple(group)) not in joint_bins:
                joint_bins[key] = bins[group[0]].astype(self._cell_type, copy=False)
                for feature in group[1:]:
                    joint_bins[key] = (
                        joint_bins[key] * self._sizes[feature] + bins[feature]
                    )
            cells = leaf_indices * table[0].size
            cells += joint_bins[key]
            np.add.at(table.ravel(), cells.astype(np.intp), grad_hess)

    def by_leaf(self) -> np.ndarray:
        """Return one row per leaf, with the bins of all features concatenated."""
        sums = {}
        for group, table in self.tables:
            for feature in group[:-1]:
                table = table.reshape(self._leaf_count, self._sizes[feature], -1)
                sums[feature], table = table.sum(2), table.sum(1)
            sums[group[-1]] = table
        return np.hstack([sums[feature] for feature in sorted(sums)])


class _HistogramAccumulator:
    """Accumulates one model's histograms and error sums within a task."""

    def __init__(
        self, model: int, step: TrainingStep, learner: LearnerConfig, block_size: int
    ):
        self.model = model
        self.step = step
        self.learner = learner
        self.dense_bins = dense_bins(learner.offsets)
        sizes = np.diff(np.searchsorted(self.dense_bins, learner.offsets)).tolist()
        dense_sizes = {feature: size for feature, size in enumerate(sizes) if size}
        self.listed_predictors = [
            feature for feature, size in enumerate(sizes) if not size
        ]
        leaf_counts = [
            int(is_leaf(tree).sum()) * needs_splits
            for tree, needs_splits in step.growing
        ]
        self.first_lines = np.cumsum([0, *leaf_counts])
        self.dense = {
            tree_index: _DenseHistogram(
                count, dense_sizes, most_cells=min(block_size, _MAX_SHARED_CELLS)
            )
            for tree_index, count in enumerate(leaf_counts)
            if count and dense_sizes
        }
        self.listed = _SparseHistogram()
        self.errors = np.zeros(len(_ERROR_FIELDS))

    def add(self, block: Block, rows: _BinCache) -> None:
        learner, prices = self.learner, block.prices
        margins = rows.router.add_trees(block.margins[self.model], self.step.new_trees)
        train_mask, eval_mask = (
            block.roles[self.model] & role > 0 for role in (TRAINS, EVALUATES)
        )
        errors = np.abs(prices - np.exp(margins)) / prices
        self.errors += errors[train_mask].sum(), errors[eval_mask].sum()

        power = learner.settings.variance_power
        gradients = Gradients(prices, margins, train_mask, power, learner.unit)
        for tree_index, (tree, needs_splits) in enumerate(self.step.growing):
            leaves = rows.router.route(tree)
            if needs_splits:
                leaf_indices = look_up(np.cumsum(is_leaf(tree)) - 1, leaves)
                self._add_amounts(
                    tree_index, leaf_indices, rows, gradients.amounts(), train_mask
                )
            # Gradients for later trees include this partially grown tree's current leaf values.
            if tree_index + 1 < len(self.step.growing):
                gradients.move(tree["value"], leaves)

    def _add_amounts(
        self,
        tree_index: int,
        leaf_indices: np.ndarray,
        rows: _BinCache,
        grad_hess: np.ndarray,
        train_mask: np.ndarray,
    ) -> None:
        offsets = self.learner.offsets
        if self.dense:
            self.dense[tree_index].add(
                leaf_indices, rows.bins, grad_hess, rows.combined
            )
        for feature in self.listed_predictors:
            leaf_offsets = (self.first_lines[tree_index] + leaf_indices) * offsets[-1]
            cells = leaf_offsets + offsets[feature] + rows.bins[feature]
            self.listed.add(cells[train_mask], grad_hess[train_mask])

    def parts(self, searchers: int) -> Iterator[dict]:
        """Yield the non-empty cells, partitioned into one leaf range per split search task."""
        leaf_count = int(self.first_lines[-1])
        bin_count = self.learner.offsets[-1]
        for tree_index, histogram in self.dense.items():
            dense_sums = histogram.by_leaf()
            nonempty = np.flatnonzero(dense_sums.imag > 0)
            leaf_indices, bin_indices = np.divmod(nonempty, len(self.dense_bins))
            cells = (
                self.first_lines[tree_index] + leaf_indices
            ) * bin_count + self.dense_bins.take(bin_indices)
            self.listed.add(cells, dense_sums.take(nonempty))
        cells, sums = self.listed.totals()

        partition_count = max(1, min(searchers, leaf_count))
        bounds = [
            leaf_count * partition // partition_count
            for partition in range(partition_count + 1)
        ]
        for partition, (start, end) in enumerate(pairwise(bounds)):
            cell_slice = slice(
                *np.searchsorted(cells, [start * bin_count, end * bin_count])
            )
            yield {
                "task": (self.model + partition) % searchers,
                **dict(zip(_LEAF_RANGE_FIELDS, (self.model, start, end - start))),
                **dict(zip(_ERROR_FIELDS, self.errors * (partition == 0))),
                "cells": (cells[cell_slice] - start * bin_count).tobytes(),
                "sums": sums[cell_slice].tobytes(),
            }


def search_splits(
    batches: Iterator[pa.RecordBatch], learners: Sequence[LearnerConfig]
) -> Iterator[pa.RecordBatch]:
    """Merge all tasks' partial histograms by leaf range and find the best split for each leaf.

    Input batches follow `PARTIAL_HISTOGRAM_SCHEMA` and the output follows `SPLIT_RESULT_SCHEMA`.
    """
    merged = defaultdict(lambda: (_SparseHistogram(), np.zeros(len(_ERROR_FIELDS))))
    for batch in batches:
        for record in batch.to_pylist():
            histogram, errors = merged[
                tuple(record[name] for name in _LEAF_RANGE_FIELDS)
            ]
            cells = np.frombuffer(record["cells"], np.int64)
            histogram.add(cells, np.frombuffer(record["sums"], np.complex128))
            errors += [record[name] for name in _ERROR_FIELDS]

    results = []
    for (model, first_leaf, leaf_count), (histogram, errors) in merged.items():
        learner, splits = learners[model], b""
        if leaf_count:
            layout = learner.offsets, learner.numeric_count
            best_splits = find_best_splits(
                *histogram.totals(), *layout, learner.unit, learner.settings
            )
            splits = best_splits.tobytes()
        results.append(
            dict(
                zip(
                    SPLIT_RESULT_SCHEMA.names,
                    (model, first_leaf, leaf_count, *errors, splits),
                )
            )
        )
    yield pa.RecordBatch.from_pylist(results, SPLIT_RESULT_SCHEMA)
