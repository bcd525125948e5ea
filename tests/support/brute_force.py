"""Reference Tweedie gradient boosting with exhaustive split search, for a few hundred rows."""

import math

import numpy as np

from parcelworth.models.settings import BoostingSettings


def boosted_predictions(
    features: np.ndarray, prices: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Return in-sample predictions. `features` has one column per predictor, NaN for missing.

    With p pipelines, level d of tree k is fitted at step k + d * p, against the residuals of the
    earlier trees using only the levels fitted at least p steps before. Without pipelining, it
    uses the fully grown earlier trees.
    """
    power = settings.variance_power
    depth = settings.max_depth
    pipelines = settings.pipelines
    # Each tree's contribution to every row's log prediction, at depth 0, 1, ...
    contributions = []
    for tree in range(settings.max_rounds):
        leaves, level_outputs = [np.arange(len(prices))], [np.zeros(len(prices))]
        for level in range(depth):
            visible_outputs = [
                outputs[
                    (
                        min((tree - prior_tree) // pipelines + level, depth)
                        if pipelines
                        else depth
                    )
                ]
                for prior_tree, outputs in enumerate(contributions)
            ]
            predictions = prices.mean() * np.exp(sum(visible_outputs, level_outputs[0]))
            scale = predictions ** (1 - power)
            gradients = (predictions - prices) * scale
            hessians = ((power - 1) * prices + (2 - power) * predictions) * scale
            split_args = features, gradients, hessians, settings
            leaves = [
                child
                for leaf in leaves
                for child in _find_best_split(leaf, *split_args)
            ]
            level_outputs.append(np.zeros(len(prices)))
            for leaf in leaves:
                newton_step = gradients[leaf].sum() / (
                    hessians[leaf].sum() + settings.l2
                )
                level_outputs[-1][leaf] = -settings.learning_rate * newton_step
        contributions.append(level_outputs)
    return prices.mean() * np.exp(sum(outputs[-1] for outputs in contributions))


def _find_best_split(
    node, features, gradients, hessians, settings
) -> tuple[np.ndarray, ...]:
    def score(rows: np.ndarray) -> float:
        return math.fsum(gradients[rows]) ** 2 / (
            math.fsum(hessians[rows]) + settings.l2
        )

    best_gain, best_children = 0.0, (node,)
    for values in features[node].T:
        for threshold in np.unique(values[~np.isnan(values)]):
            for missing_left in (False, True):
                left_mask = np.where(np.isnan(values), missing_left, values < threshold)
                children = node[left_mask], node[~left_mask]
                min_weight = min(hessians[child].sum() for child in children)
                if min_weight > 0 and min_weight >= settings.min_child_weight:
                    gain = score(children[0]) + score(children[1]) - score(node)
                    if gain > best_gain:
                        best_gain, best_children = gain, children
    return best_children
