"""Hyperparameters and early stopping settings for gradient-boosted trees."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults configure the full-size valuation model.

    Attributes:
        max_depth: Maximum number of splits between a tree's root and a leaf.
        learning_rate: Shrinkage factor applied to each tree's Newton step.
        max_rounds: Maximum number of trees.
        patience: Stop early after this many consecutive trees without a lower evaluation error.
        report_period: Interval, in trees, at which errors are logged and reported.
        variance_power: The Tweedie variance power, between Poisson (1) and gamma (2).
        l2: L2 regularization term added to each leaf's sum of hessians.
        min_child_weight: Minimum sum of hessians in each child of a split.
        max_bins: A numeric predictor with more distinct values is binned at this many quantiles.
        pipelines: With 0, trees are grown sequentially, each taking `max_depth` passes over the
            data. A pipeline grows trees at staggered depths and completes one per pass.
            Multiple pipelines run their passes concurrently, which suits small learning rates.
        use_best_round: Score with only the trees up to the round with the best evaluation error.
    """

    max_depth: int = 10
    learning_rate: float = 0.01
    max_rounds: int = 10_000
    patience: int = 100
    report_period: int = 100
    variance_power: float = 1.5
    l2: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 256
    pipelines: int = 1
    use_best_round: bool = False

    def __post_init__(self):
        checks = {
            "max_depth must be from 1 to 16": 1 <= self.max_depth <= 16,
            "learning_rate must be above 0 and at most 1": 0 < self.learning_rate <= 1,
            "max_rounds must be positive": self.max_rounds > 0,
            "patience must be positive": self.patience > 0,
            "report_period must be positive": self.report_period > 0,
            "variance_power must lie between 1 and 2": 1 < self.variance_power < 2,
            "l2 and min_child_weight cannot be negative": min(
                self.l2, self.min_child_weight
            )
            >= 0,
            "max_bins must be at least 2": self.max_bins >= 2,
            "pipelines must be from 0 to 1 / rate": 0
            <= self.pipelines * self.learning_rate
            <= 1,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))


FULL_SIZE = BoostingSettings()

# On moderate inputs one pass leaves most cores idle, so run several concurrently. If a single pass
# saturates the cluster, plain `FULL_SIZE` is faster.
FULL_SIZE_PIPELINED = replace(FULL_SIZE, pipelines=6)

# A small model for trial runs, which needs a few dozen passes instead of hundreds. No job uses it
# by default.
QUICK = BoostingSettings(
    max_depth=5, learning_rate=0.3, max_rounds=16, patience=4, report_period=5
)
