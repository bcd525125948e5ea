"""Distributed training of multiple Tweedie boosted tree models, without collecting the data.

Trees grow level by level from gradient histograms, as in Chen and Guestrin (2016). Each level needs
a pass over the data, and passes dominate the cost on Spark. Three optimizations reduce that cost:

* Models trained on the same data, such as the folds of a backtest, share their passes.
* In a pipeline, each pass starts one tree, deepens those in progress and completes the oldest. Each
  tree is fitted to the residuals of the older trees, including the partially grown ones.
  This divides the number of passes by the tree depth.
* Multiple pipelines can be interleaved so that short passes run concurrently. Their order is fixed,
  so the result does not depend on which pass finishes first.
"""

import hashlib
import logging
import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, count

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, when

from parcelworth.functions.values import to_decimal_amount
from parcelworth.models import store
from parcelworth.models.binning import Binning
from parcelworth.models.growth import Growth
from parcelworth.models.histograms import EVALUATES, TRAINS, TrainingStep, dense_bins
from parcelworth.models.model import ValuationModel
from parcelworth.models.passes import PassResult, TrainingRows
from parcelworth.models.settings import BoostingSettings
from parcelworth.models.trees import NODE_DTYPE
from parcelworth.operators.columns import column, quoted
from parcelworth.operators.features import FeatureSpec
from parcelworth.session import run_concurrently, submit_action

log = logging.getLogger(__name__)

# Checkpoint interval, in passes. It does not affect the trained models.
SAVE_PERIOD = 100
_MAX_TREES_PER_WRITE = 1_000

# Maximum number of 16-byte histogram cells per task: nine folds of depth 10 with up to 2,700 bins.
# Models that exceed this limit are trained in later groups.
_HISTOGRAM_CELLS = 3 * 2**23

_MAX_PRICE = 1e15


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one model: its binning and its training and evaluation filters.

    Evaluation rows are used for early stopping. If `folder` is set, the model is checkpointed
    there. A later run with the same data and settings resumes from the checkpoint and produces the
    same trees as an uninterrupted run. A finished model is not retrained. `when_finished` is called
    with the model as soon as it is finished and saved, or loaded in a finished state.
    """

    settings: BoostingSettings
    binning: Binning
    train: Column
    evaluate: Column | None = None
    folder: str | None = None
    when_finished: Callable[[ValuationModel], None] | None = None

    @cached_property
    def role(self) -> Column:
        eval_flag = (
            0 if self.evaluate is None else when(self.evaluate, EVALUATES).otherwise(0)
        )
        return when(self.train, TRAINS).otherwise(0) + eval_flag


def train_models[Key: Hashable](
    rows: DataFrame, spec: FeatureSpec, fits: Mapping[Key, FitSpec]
) -> dict[Key, ValuationModel]:
    """Train a model for every fit that has training rows. `rows` is scanned more than once."""
    if not fits:
        return {}
    spark = rows.sparkSession
    boosters = {
        key: _Booster(spark, key, fit, _init_model(spark, spec, fit, totals))
        for (key, fit), totals in zip(
            fits.items(), _compute_fit_stats(rows, spec, fits.values())
        )
        if totals.train_rows
    }
    for booster in boosters.values():
        booster.announce_if_finished()
    for group in _group_boosters(
        [b for b in boosters.values() if not b.model.is_finished]
    ):
        models = [b.model for b in group]
        roles = [b.fit.role for b in group]
        with closing(TrainingRows(rows, models, roles=roles)) as training_rows:
            _run_boosting(spark, training_rows, group)
    return {key: booster.model for key, booster in boosters.items()}


def _group_boosters(boosters: Sequence["_Booster"]) -> Iterator[Sequence["_Booster"]]:
    """Yield groups that can share passes: same `pace`, with histograms that fit in one task."""
    by_pace = defaultdict(list)
    for booster in boosters:
        by_pace[booster.growth.pace].append(booster)
    for group in by_pace.values():
        fits = [booster.fit for booster in group]
        max_cells = max(
            len(dense_bins(fit.binning.offsets)) << fit.settings.max_depth
            for fit in fits
        )
        yield from batched(group, max(1, _HISTOGRAM_CELLS // max(max_cells, 1)))


def _compute_fit_stats(
    rows: DataFrame, spec: FeatureSpec, fits: Iterable[FitSpec]
) -> Sequence[Row]:
    """Compute each fit's row counts, sum of training prices and row checksum in a single pass."""
    # Spark's hash skips nulls. Include column positions to detect values moving between columns.
    hash_args = [
        f"{i}, {quoted(name)}" for i, name in enumerate((spec.price, *spec.predictors))
    ]
    price = column(spec.price).cast("double")
    valid_price = when((price > 0) & (price < _MAX_PRICE), price)
    # There are few distinct role combinations, so pre-aggregate by them before exploding per fit.
    stats_by_roles = rows.groupBy(
        array(*(fit.role for fit in fits)).alias("roles")
    ).agg(
        F.count("*").alias("rows"),
        count_if(valid_price.isNull()).alias("unusable"),
        F.sum(to_decimal_amount(valid_price)).alias("prices"),
        expr(f"sum(CAST(hash({', '.join(hash_args)}) AS DECIMAL)) AS checksum"),
    )
    totals = (
        stats_by_roles.selectExpr("*", "posexplode(roles) AS (fit, role)")
        .groupBy("fit")
        .agg(
            expr(f"sum(IF(role & {TRAINS} > 0, rows, 0)) AS train_rows"),
            expr(f"sum(IF(role & {EVALUATES} > 0, rows, 0)) AS eval_rows"),
            expr(f"sum(IF(role & {TRAINS} > 0, prices, 0)) AS train_prices"),
            expr("sum(IF(role > 0, unusable, 0)) AS unusable"),
            expr("sum(role * checksum) AS checksum"),
        )
        .collect()
    )
    if invalid_count := max((row.unusable for row in totals), default=0):
        raise ValueError(f"{invalid_count} rows lack a positive, finite {spec.price}.")
    return sorted(totals)


def _init_model(
    spark: SparkSession, spec: FeatureSpec, fit: FitSpec, totals: Row
) -> ValuationModel:
    config = (spec, fit.binning, fit.settings)
    row_counts = (totals.train_rows, totals.eval_rows)
    hash_input = repr((*config, *row_counts, totals.checksum, NODE_DTYPE))
    fingerprint = hashlib.sha256(hash_input.encode()).hexdigest()[:16]
    if fit.folder and (
        saved_model := store.load_version(spark, fit.folder, fingerprint)
    ):
        if saved_model.is_finished:
            store.make_current(spark, saved_model, fit.folder)
        return saved_model
    mean_price = float(totals.train_prices / totals.train_rows)
    return ValuationModel(*config, mean_price, *row_counts, fingerprint)


def _run_boosting(
    spark: SparkSession, rows: TrainingRows, boosters: Sequence["_Booster"]
) -> None:
    """Run training passes until every model is finished."""
    max_in_flight, active = boosters[0].growth.pace, dict(enumerate(boosters))
    in_flight: deque[Future] = deque()

    def wait_for_passes(max_pending: int) -> None:
        while len(in_flight) > max_pending:
            for i, result in in_flight.popleft().result().items():
                boosters[i].growth.arrived.append(result)

    with ThreadPoolExecutor(max_in_flight) as pool:
        for pass_number in count(1):
            wait_for_passes(max_in_flight - 1)
            for booster in active.values():
                booster.advance()
            finished = [b for b in active.values() if b.model.is_finished]
            run_concurrently(spark, *(b.save for b in finished))
            active = {i: b for i, b in active.items() if not b.model.is_finished}
            if not active:
                return
            while any(b.wants_margins(rows.margin_period) for b in active.values()):
                wait_for_passes(0)
                rows.store_margins({i: b.take_new_trees() for i, b in active.items()})
            steps = {i: b.next_step() for i, b in active.items()}
            in_flight.append(submit_action(pool, spark, partial(rows.run_pass, steps)))
            if pass_number % SAVE_PERIOD == 0:
                wait_for_passes(0)
                run_concurrently(spark, *(b.save for b in active.values()))


class _Booster:
    """Training state for one model. A tree is added only after its error has been evaluated."""

    def __init__(
        self, spark: SparkSession, name: Hashable, fit: FitSpec, model: ValuationModel
    ):
        self.spark = spark
        self.name = name
        self.fit = fit
        self.model = model
        state = fit.folder and store.load_training_state(
            spark, fit.folder, model.fingerprint
        )
        self.growth = (
            Growth.from_bytes(fit.settings, state) if state else Growth(fit.settings)
        )
        self.new_trees = [*model.trees, *self.growth.grown.values()]

    def wants_margins(self, period: int) -> bool:
        """Return whether to materialize the margins. Near the end, too few passes would benefit."""
        remaining_trees = (
            self.fit.settings.max_rounds
            - self.growth.started
            + len(self.growth.growing)
        )
        return len(self.new_trees) > max(period, 2 * period - remaining_trees)

    def take_new_trees(self) -> list[np.ndarray]:
        """Dequeue trees to add to the stored margins. A resumed model may need several batches."""
        batch = self.new_trees[:_MAX_TREES_PER_WRITE]
        del self.new_trees[:_MAX_TREES_PER_WRITE]
        return batch

    def next_step(self) -> TrainingStep:
        return TrainingStep(list(self.new_trees), self.growth.next_step())

    def advance(self) -> None:
        evaluated = self.growth.apply_due_findings()
        if self.growth.steps in self.growth.grown:
            self.new_trees.append(self.growth.grown[self.growth.steps])
        if evaluated:
            self._keep(*evaluated)

    def save(self) -> None:
        if self.fit.folder:
            state = None if self.model.is_finished else self.growth.to_bytes()
            store.save_model(self.spark, self.model, self.fit.folder, state)
        self.announce_if_finished()

    def announce_if_finished(self) -> None:
        if self.model.is_finished and self.fit.when_finished:
            self.fit.when_finished(self.model)

    def _keep(self, tree: np.ndarray, result: PassResult) -> None:
        model = self.model
        model.trees.append(tree)
        # Round so that the metrics do not depend on the order in which task errors were summed.
        model.train_mapes.append(round(result.train_error / model.train_rows, 12))
        if model.eval_rows:
            model.eval_mapes.append(round(result.eval_error / model.eval_rows, 12))
        if model.is_finished or (model.rounds - 1) % model.settings.report_period == 0:
            log.info(
                "Model %s with %d trees: train MAPE %.5f, evaluation MAPE %.5f",
                self.fit.folder or self.name,
                model.rounds,
                model.train_mapes[-1],
                model.eval_mapes[-1] if model.eval_rows else math.nan,
            )
