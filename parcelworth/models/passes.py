"""Training data cached on the executors, and the Spark job that runs one pass over it.

Each task aggregates its partition's gradients by leaf, feature and bin. These histograms are
shuffled by leaf, then merged and searched on the reduce side. Only one split per leaf is collected.
Shuffle size is bounded by the size of the trees, regardless of row count or skew across leaves.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.pandas.types import from_arrow_schema

from parcelworth.models import histograms
from parcelworth.models.binning import Binning, merge_binnings
from parcelworth.models.histograms import Block, LearnerConfig, TrainingStep
from parcelworth.models.model import ValuationModel
from parcelworth.models.splits import SPLIT_DTYPE, gradient_unit
from parcelworth.models.trees import add_trees
from parcelworth.operators.batches import rebatch
from parcelworth.operators.columns import column
from parcelworth.session import freeing_shuffles, limit_arrow_batch_size
from parcelworth.sources.storage import ScratchTable

# Every task shuffles a full set of histograms, so use a few large tasks: at most one per core,
# unless that would exceed `_MAX_ROWS_PER_TASK`.
_LEAST_ROWS_PER_TASK = 40_000
_MAX_ROWS_PER_TASK = 20_000_000
_MAX_SEARCH_TASKS = 512

# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 16_000

# Blocks are far cheaper to shuffle than rows, but partitions are skewed unless each gets several.
_MIN_BLOCKS_TO_REPARTITION = 4

# Each block is one Parquet row. By default, the writer would buffer 100 of them before its first
# size check, and the reader would load just as many.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 16),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class PassResult:
    """The best splits for the leaves requested by a step, and the sums of relative errors."""

    splits: np.ndarray
    train_error: float
    eval_error: float


class TrainingRows:
    """Binned rows cached across the cluster and shared by several models. Call `close` after use.

    `roles` has one entry per model, and models are identified by index. All models must use the
    same features. Rows are binned only once, even if the models have different binnings.
    """

    def __init__(
        self, rows: DataFrame, models: Sequence[ValuationModel], roles: Sequence[Column]
    ):
        spec = models[0].spec
        row_count = max(model.train_rows + model.eval_rows for model in models)
        binning = merge_binnings([model.binning for model in models])
        self._bin_type = binning.dtype
        limit_arrow_batch_size(rows.sparkSession)
        self._context = rows.sparkSession.sparkContext
        cores = _cores_per_pass(self._context.defaultParallelism, row_count, models)
        self._tasks = _task_count(row_count, len(roles), cores)
        self._learners = [_build_learner_config(model, binning) for model in models]
        self.margin_period = _margin_period(row_count * len(roles) / self._tasks)
        self._stored: ScratchTable | None = None

        feature_cols = [
            *spec.numeric_values().values(),
            *spec.category_values().values(),
        ]
        input_cols = [column(spec.price).cast("double"), *roles, *feature_cols]
        feature_offset = 1 + len(roles)
        block_size = _BLOCK_ROWS
        base_margins = [learner.base_margin for learner in self._learners]

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, block_size):
                yield Block(
                    bins=binning.apply(batch.columns[feature_offset:]),
                    prices=batch[0].to_numpy(),
                    roles=np.array(batch.columns[1:feature_offset], np.uint8),
                    margins=np.array(base_margins),
                ).to_batch()

        input_df = rows.where(sum(roles) > 0).select(
            *(col.alias(f"input_{i}") for i, col in enumerate(input_cols))
        )
        schema = from_arrow_schema(histograms.BLOCK_SCHEMA)
        if row_count >= self._tasks * block_size * _MIN_BLOCKS_TO_REPARTITION:
            self._blocks = (
                input_df.mapInArrow(encode_blocks, schema)
                .repartition(self._tasks)
                .persist()
            )
        else:
            self._blocks = (
                input_df.repartition(self._tasks)
                .mapInArrow(encode_blocks, schema)
                .persist()
            )

    def run_pass(self, steps: Mapping[int, TrainingStep]) -> dict[int, PassResult]:
        """Run one training step for each model in `steps` and return the results by model."""
        learners = self._learners
        bin_dtype = self._bin_type
        search_task_count = min(self._tasks, _MAX_SEARCH_TASKS)
        # Safe to broadcast: a step holds a few dozen trees at most.
        steps_bc = self._context.broadcast(
            {model: tuple(step) for model, step in steps.items()}
        )

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_steps = {
                model: TrainingStep(*step) for model, step in steps_bc.value.items()
            }
            return histograms.tally(
                batches, task_steps, learners, bin_dtype, search_task_count
            )

        def search_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return histograms.search_splits(batches, learners)

        histograms_df = self._blocks.mapInArrow(
            build_histograms, from_arrow_schema(histograms.PARTIAL_HISTOGRAM_SCHEMA)
        )
        shuffled_df = histograms_df.repartitionById(search_task_count, "task")
        with freeing_shuffles(histograms_df.sparkSession):
            splits_df = shuffled_df.mapInArrow(
                search_splits, from_arrow_schema(histograms.SPLIT_RESULT_SCHEMA)
            )
        results = splits_df.collect()
        steps_bc.destroy()
        results.sort(key=itemgetter("model", "first_leaf"))
        return {
            model: _merge_pass_results(*parts)
            for model, parts in groupby(results, itemgetter("model"))
        }

    def store_margins(self, new_trees: Mapping[int, Sequence[np.ndarray]]) -> None:
        """Add the new trees' outputs to the margins and checkpoint the rows to shared storage.

        Later passes can skip those trees, and partitions lost with an executor are reloaded from
        storage. Must not be called while a pass is running.
        """
        learners = self._learners
        bin_dtype = self._bin_type

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in histograms.decode_blocks(batches, bin_dtype):
                margins = [
                    add_trees(
                        old_margins,
                        new_trees.get(model, ()),
                        learners[model].own_bins(block.bins),
                    )
                    for model, old_margins in enumerate(block.margins)
                ]
                yield replace(block, margins=np.array(margins)).to_batch()

        updated_df = self._blocks.mapInArrow(update_margins, self._blocks.schema)
        checkpoint = ScratchTable(updated_df, "margins", _SMALL_ROW_GROUP_OPTIONS)
        self.close()
        self._stored, self._blocks = (
            checkpoint,
            checkpoint.rows.coalesce(self._tasks).persist(),
        )

    def close(self) -> None:
        self._blocks.unpersist()
        if self._stored:
            self._stored.discard()


def _build_learner_config(
    model: ValuationModel, shared_binning: Binning
) -> LearnerConfig:
    binning = model.binning
    return LearnerConfig(
        np.log(model.mean_price),
        gradient_unit(
            model.train_rows, model.mean_price, model.settings.variance_power
        ),
        model.settings,
        binning.offsets,
        numeric_count=len(binning.cuts),
        recoding=binning.recoding_from(shared_binning),
    )


def _cores_per_pass(
    cores: int, row_count: int, models: Sequence[ValuationModel]
) -> int:
    """Return the number of cores to use for one pass.

    Use half when histogram cells outnumber the rows per core and concurrent passes can keep the
    other half busy. Otherwise use all of them.
    """
    cell_count = min(
        int(model.binning.offsets[-1]) << model.settings.max_depth for model in models
    )
    passes_overlap = models[0].settings.pipelines >= 4
    return (
        math.ceil(cores / 2)
        if passes_overlap and cell_count > row_count / cores
        else cores
    )


def _task_count(row_count: int, model_count: int, cores: int) -> int:
    max_useful_tasks = math.ceil(row_count * model_count / _LEAST_ROWS_PER_TASK)
    return max(
        2, min(cores, max_useful_tasks), math.ceil(row_count / _MAX_ROWS_PER_TASK)
    )


def _margin_period(rows_per_task: float) -> int:
    """Return the margin checkpoint interval, in finished trees. It does not affect the model.

    Every pass re-evaluates the trees finished since the last checkpoint, at a cost that grows with
    the rows per task, while a write has a mostly fixed cost. The constant comes from timing both.
    """
    return min(max(round(6_000 / math.sqrt(rows_per_task)), 8), 64)


def _merge_pass_results(*parts: Row) -> PassResult:
    """Concatenate a model's splits across leaf ranges. Only the first range has the error sums."""
    splits = np.frombuffer(b"".join(part.splits for part in parts), SPLIT_DTYPE)
    return PassResult(splits, parts[0].train_error, parts[0].eval_error)
