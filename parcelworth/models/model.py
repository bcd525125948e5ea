"""The trained valuation model and distributed scoring on the executors."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from parcelworth.models.binning import Binning
from parcelworth.models.settings import BoostingSettings
from parcelworth.models.trees import add_trees, is_leaf
from parcelworth.operators.features import FeatureSpec

# Sized for the largest full-size model: 10,000 trees of 2,047 nodes at 32 bytes each.
BROADCAST_BYTES = 660 * 10**6


@dataclass
class ValuationModel:
    """Boosted trees plus the feature spec, bin edges and category levels needed to score raw rows.

    `train_mapes` and `eval_mapes` hold the mean relative error (MAPE) after each tree. The latter
    is empty if there is no evaluation set. `fingerprint` identifies the training input.
    """

    spec: FeatureSpec
    binning: Binning
    settings: BoostingSettings
    mean_price: float
    train_rows: int
    eval_rows: int
    fingerprint: str
    trees: list[np.ndarray] = field(default_factory=list, repr=False)
    train_mapes: list[float] = field(default_factory=list, repr=False)
    eval_mapes: list[float] = field(default_factory=list, repr=False)

    @property
    def rounds(self) -> int:
        return len(self.trees)

    @property
    def depth(self) -> int:
        """The maximum tree depth, counted in splits from root to leaf."""
        return max(int(tree["depth"].max()) for tree in self.trees)

    @property
    def best_round(self) -> int:
        """The smallest number of trees that gave the lowest evaluation error."""
        return int(np.argmin(self.eval_mapes)) + 1 if self.eval_mapes else self.rounds

    @property
    def is_finished(self) -> bool:
        should_stop_early = self.rounds - self.best_round >= self.settings.patience
        return should_stop_early or self.rounds >= self.settings.max_rounds

    @property
    def scoring_trees(self) -> list[np.ndarray]:
        return (
            self.trees[: self.best_round]
            if self.settings.use_best_round
            else self.trees
        )

    @property
    def scoring_bytes(self) -> int:
        return sum(tree.nbytes for tree in self.scoring_trees)

    @property
    def train_mape(self) -> float:
        """The training MAPE of the trees used for scoring."""
        return self.train_mapes[len(self.scoring_trees) - 1]

    @property
    def eval_mape(self) -> float | None:
        """The evaluation MAPE of the trees used for scoring, or None without an evaluation set."""
        return self.eval_mapes[len(self.scoring_trees) - 1] if self.eval_mapes else None

    @property
    def reported_rounds(self) -> list[int]:
        """Every `report_period`-th round and the last one. Round 0 has one tree."""
        return sorted(
            {*range(0, self.rounds, self.settings.report_period), self.rounds - 1}
        )

    def importance(self) -> list[tuple[str, int, float]]:
        """Return each feature's name, split count and share of the total gain."""
        names = self.binning.predictors
        splits = np.concatenate([tree[~is_leaf(tree)] for tree in self.scoring_trees])
        counts = np.bincount(splits["feature"], minlength=len(names))
        gains = np.bincount(splits["feature"], splits["gain"], len(names))
        return list(
            zip(names, counts.tolist(), (gains / (gains.sum() or 1.0)).tolist())
        )

    def predict(self, as_of: Column | None = None) -> Column:
        """Predict each row's price in dollars at its sale date, or at `as_of` if given."""
        return predict_by_key({0: self}, lit(0), as_of)


def group_models_for_broadcast(
    models: Mapping[int, ValuationModel],
) -> list[dict[int, ValuationModel]]:
    """Split the models into one or more groups, each small enough to broadcast."""
    sizes = [model.scoring_bytes for model in models.values()]
    if sum(sizes) <= BROADCAST_BYTES:
        return [dict(models)]
    return [
        dict(group)
        for group in batched(models.items(), max(1, BROADCAST_BYTES // max(sizes)))
    ]


def broadcast_trees(
    models: Mapping[int, ValuationModel],
) -> Broadcast[dict[int, list[np.ndarray]]]:
    """Broadcast the models' scoring trees. Raise `ValueError` if they exceed `BROADCAST_BYTES`."""
    if (
        size := sum(model.scoring_bytes for model in models.values())
    ) > BROADCAST_BYTES:
        raise ValueError(
            f"Trees of {size} bytes are too large to broadcast. Lower max_depth."
        )
    trees = {model_id: model.scoring_trees for model_id, model in models.items()}
    return SparkSession.active().sparkContext.broadcast(trees)


def predict_by_key(
    models: Mapping[int, ValuationModel], key: Column, as_of: Column | None = None
) -> Column:
    """Score each row with the model selected by `key`. All models must use the same features.

    Only the key and feature columns are sent to the Python workers.
    """
    if not models:
        return lit(None).cast("double")
    spec = next(iter(models.values())).spec
    scoring_params = {
        model_id: (model.binning, model.mean_price)
        for model_id, model in models.items()
    }
    trees_bc = broadcast_trees(models)

    @arrow_udf("double")
    def predicted_price(keys: pa.Array, *features: pa.Array) -> pa.Array:
        keys, prices = keys.to_numpy(zero_copy_only=False), np.full(len(keys), np.nan)
        for model_id, (binning, mean_price) in scoring_params.items():
            row_indices = np.flatnonzero(keys == model_id)
            if len(row_indices):
                bins = binning.apply([values.take(row_indices) for values in features])
                margins = np.full(len(row_indices), np.log(mean_price))
                prices[row_indices] = np.exp(
                    add_trees(margins, trees_bc.value[model_id], bins)
                )
        return pa.array(prices, mask=np.isnan(prices))

    return predicted_price(
        key, *spec.numeric_values(as_of).values(), *spec.category_values().values()
    )
