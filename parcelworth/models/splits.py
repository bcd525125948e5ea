"""Tweedie gradients and histogram-based split finding.

Each gradient and its hessian are packed into one complex number, so a single addition sums both.
They are quantized to integer multiples of a small unit, which makes their sums exact in any order.
Tied splits therefore compare equal, and a model does not depend on partitioning or task retries.
"""

import math

import numpy as np

from parcelworth.models.settings import BoostingSettings
from parcelworth.models.trees import look_up

SPLIT_DTYPE = np.dtype(
    [
        ("total", np.complex128),
        ("left", np.complex128),
        ("gain", np.float64),
        ("feature", np.int16),
        ("low", np.uint32),
        ("width", np.uint32),
    ]
)


def gradient_unit(row_count: int, mean_price: float, power: float) -> float:
    """Return the smallest quantization unit that keeps every gradient sum exact in a double.

    The sums are bounded by the loss, which decreases from its initial value at the mean price.
    """
    initial_loss = row_count * mean_price ** (2 - power) / ((power - 1) * (2 - power))
    return 2.0 ** (math.ceil(math.log2(initial_loss)) - 50)


class Gradients:
    """Quantized per-row gradients and hessians, updated incrementally as trees are added.

    Both derive from two exponential terms per row. Each tree scales these by one factor per leaf,
    which avoids recomputing exponentials per row. Rows excluded by `train_mask` yield zeros.
    """

    def __init__(
        self,
        prices: np.ndarray,
        margins: np.ndarray,
        train_mask: np.ndarray,
        power: float,
        unit: float,
    ):
        self._power = power
        self._counted = train_mask.astype(float)
        scale = self._counted * (1 / unit)
        self._price_term = prices * np.exp((1 - power) * margins) * scale
        self._model_term = np.exp((2 - power) * margins) * scale

    def move(self, leaf_values: np.ndarray, leaf_indices: np.ndarray) -> None:
        """Add each row's leaf value to its margin."""
        self._price_term *= look_up(
            np.exp((1 - self._power) * leaf_values), leaf_indices
        )
        self._model_term *= look_up(
            np.exp((2 - self._power) * leaf_values), leaf_indices
        )

    def amounts(self) -> np.ndarray:
        """Return per-row gradients and hessians.

        Training rows have a hessian of at least 1, so none is rounded to zero.
        """
        hessian = (self._power - 1) * self._price_term
        hessian += (2 - self._power) * self._model_term
        grad_hess = np.empty(len(hessian), complex)
        np.subtract(self._model_term, self._price_term, out=grad_hess.real)
        np.maximum(hessian, self._counted, out=grad_hess.imag)
        np.rint(grad_hess.view(float), out=grad_hess.view(float))
        return grad_hess


def find_best_splits(
    cells: np.ndarray,
    sums: np.ndarray,
    offsets: np.ndarray,
    numeric_count: int,
    unit: float,
    settings: BoostingSettings,
) -> np.ndarray:
    """Find the best split of each leaf from the `sums` in its non-empty histogram `cells`.

    Cells are indexed by leaf, then predictor, then bin, and must be sorted in that order.
    Ties prefer the earlier predictor, then the smaller threshold, then sending missing values right.
    """
    leaf, global_bin = np.divmod(cells, offsets[-1])
    feature = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).take(global_bin)
    bin_index = global_bin - offsets.take(feature)

    # A run is the non-empty bins of one predictor in one leaf, and sums to that leaf's total.
    # Subtracting the total at the start of the next run keeps the cumulative sum small and exact.
    run_starts = np.flatnonzero(np.diff(cells - bin_index, prepend=-1))
    run_lengths = np.diff(run_starts, append=len(cells))
    run_totals = np.add.reduceat(sums, run_starts)
    increments = sums.copy()
    increments[run_starts[1:]] -= run_totals[:-1]
    prefix_sums = np.cumsum(increments) - sums
    missing_sums = np.repeat(
        sums[run_starts] * (bin_index[run_starts] == 0), run_lengths
    )
    total = np.repeat(run_totals, run_lengths)

    is_numeric = feature < numeric_count
    left = np.where(is_numeric, prefix_sums - missing_sums, sums) * (bin_index > 0)
    score = _split_score(left, total, unit, settings)
    with_missing = np.flatnonzero(is_numeric & (missing_sums.imag > 0))
    missing_left_score = _split_score(
        prefix_sums[with_missing], total[with_missing], unit, settings
    )
    is_better = missing_left_score > score[with_missing]
    missing_left = with_missing[is_better]
    score[missing_left], left[missing_left] = (
        missing_left_score[is_better],
        prefix_sums[missing_left],
    )
    low = np.where(is_numeric, 1, bin_index)
    low[missing_left] = 0

    best = _argmax_by_group(score, leaf, run_starts[:: len(offsets) - 1])
    splits = np.empty(len(best), SPLIT_DTYPE)
    splits["total"], splits["left"] = total[best] * unit, left[best] * unit
    splits["gain"] = (score[best] - _leaf_score(total[best], settings.l2 / unit)) * unit
    splits["feature"], splits["low"] = feature[best], low[best]
    splits["width"] = np.where(is_numeric[best], bin_index[best] - low[best], 1)
    return splits


def _leaf_score(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums.real * sums.real / (sums.imag + l2)


def _split_score(
    left: np.ndarray, total: np.ndarray, unit: float, settings: BoostingSettings
) -> np.ndarray:
    right, l2 = total - left, settings.l2 / unit
    is_valid = np.minimum(left.imag, right.imag) >= max(
        settings.min_child_weight / unit, 1
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            is_valid, _leaf_score(left, l2) + _leaf_score(right, l2), -np.inf
        )


def _argmax_by_group(
    values: np.ndarray, group_ids: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    max_indices = np.flatnonzero(
        values == np.maximum.reduceat(values, group_starts).take(group_ids)
    )
    return max_indices[np.searchsorted(max_indices, group_starts)]
