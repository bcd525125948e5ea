"""Solvers for small linear models fitted on bounded samples."""

from typing import NamedTuple

import numpy as np

from parcelworth.llm.arrays import offsets_to_parent_indices


class SparseRows(NamedTuple):
    """CSR matrix: row `i` is the slice `offsets[i]:offsets[i + 1]` of `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self.features) * self.values
        return np.bincount(
            offsets_to_parent_indices(self.offsets),
            products,
            minlength=len(self.offsets) - 1,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_linear_svm(
    rows: SparseRows,
    is_positive: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.02,
    max_sweeps: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Each step optimises one row's dual variable within [0, `cost`]. Rows at a bound are skipped
    until the active set converges (shrinking). The bias is modelled as a constant feature of 1.
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    features = np.split(rows.features.astype(np.intp), rows.offsets[1:-1])
    values = np.split(rows.values.astype(np.float64), rows.offsets[1:-1])
    hessian_diag = [float(row @ row) + 1 for row in values]
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    active = range(len(signs))
    for _ in range(max_sweeps):
        next_active, max_violation = [], 0.0
        for row in rng.permutation(active).tolist():
            gradient = (
                signs[row] * (float(weights.take(features[row]) @ values[row]) + bias)
                - 1
            )
            if duals[row] == (0 if gradient > 0 else cost):
                continue
            new_dual = min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
            step, duals[row] = signs[row] * (new_dual - duals[row]), new_dual
            weights[features[row]] += step * values[row]
            bias += step
            next_active.append(row)
            max_violation = max(max_violation, abs(gradient))
        if max_violation <= tolerance and len(active) == len(signs):
            break
        active = next_active if max_violation > tolerance else range(len(signs))
    return weights, bias


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds.

    Targets are smoothed away from 0 and 1 so that the slope stays finite on separable data.
    """
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # The logistic loss has curvature at most 1/4, so steps using this bound never overshoot.
    inv_hessian_bound = np.linalg.pinv(inputs.T @ inputs / 4)
    coefficients = np.zeros(2)
    for _ in range(2_000):
        coefficients += inv_hessian_bound @ (
            (targets - sigmoid(inputs @ coefficients)) @ inputs
        )
    return float(coefficients[0]), float(coefficients[1])


def fit_logistic_regression(
    rows: SparseRows,
    targets: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.1,
    num_steps: int = 300,
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to soft targets in [0, 1] using AdaGrad."""
    row_ids = offsets_to_parent_indices(rows.offsets)
    weights = np.zeros(num_features)
    sum_sq_gradients = np.full(num_features, 1e-2)
    for _ in range(num_steps):
        errors = sigmoid(rows.dot(weights)) - targets
        gradients = (
            np.bincount(rows.features, errors[row_ids] * rows.values, num_features)
            + l2_penalty * weights
        )
        sum_sq_gradients += gradients * gradients
        weights -= 0.3 * gradients / np.sqrt(sum_sq_gradients)
    return weights
