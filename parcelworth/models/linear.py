"""A log-linear price model under the Tweedie loss, fitted by Newton's method.

Each iteration runs one aggregation over the rows. Only the loss, gradient and hessian are collected
to the driver, which amounts to a few numbers per pair of terms.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, exp, lit

from parcelworth.sources.storage import materialize

INTERCEPT = "intercept"

_MAX_ITERATIONS = 200
_MIN_STEP_SIZE = 1e-7
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted model that predicts `exp(intercept + sum(coefficient * term))`."""

    coefficients: dict[str, float]
    row_count: int


def fit_log_linear(
    df: DataFrame, price: Column, terms: Mapping[str, Column], power: float = 1.5
) -> LinearFit | None:
    """Fit the model on rows with no missing values. Return None if the solution is not unique."""
    names = [f"term_{i}" for i in range(len(terms))]
    input_cols = [col.cast("double") for col in (price, *terms.values())]
    df = materialize(df.select(*input_cols).toDF("price", *names).dropna())
    row_count, mean_price, has_variance, means, covariances = df.agg(
        count("*"),
        avg("price"),
        array(*(F.min(name) < F.max(name) for name in names)),
        array(*map(avg, names)),
        array(*(covar_pop(x, y) for x in names for y in names)),
    ).first()
    if not all(has_variance):
        return None
    covariances = np.reshape(covariances, (len(names), len(names)))
    stddevs = np.sqrt(covariances.diagonal())
    if (
        np.linalg.eigvalsh(covariances / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return None

    # Standardize the terms so the system is well conditioned and step sizes are comparable.
    term_stats = zip(names, means, stddevs.tolist())
    scaled_cols = [(F.col(name) - mean) / stddev for name, mean, stddev in term_stats]
    standardized_df = df.select("price", array(lit(1.0), *scaled_cols).alias("terms"))
    weights = _minimise_loss(
        standardized_df, np.array([np.log(mean_price)] + [0.0] * len(names)), power
    )
    slopes = weights[1:] / stddevs
    coefficients = [float(weights[0] - slopes @ means), *slopes.tolist()]
    return LinearFit(dict(zip([INTERCEPT, *terms], coefficients)), row_count)


def _minimise_loss(df: DataFrame, weights: np.ndarray, power: float) -> np.ndarray:
    best_loss, step = np.inf, np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _loss_and_derivatives(df, weights + step, power)
        # Near the minimum, a real improvement can be smaller than the sum's floating-point error.
        if not loss <= best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _MIN_STEP_SIZE:
            return weights + step
    raise ArithmeticError(
        f"The linear fit did not converge in {_MAX_ITERATIONS} passes."
    )


def _loss_and_derivatives(
    df: DataFrame, weights: np.ndarray, power: float
) -> tuple[float, np.ndarray, np.ndarray]:
    indices = range(len(weights))
    margin = sum(F.col("terms")[i] * float(weights[i]) for i in indices)
    price_term = F.col("price") * exp((1 - power) * margin)
    model_term = exp((2 - power) * margin)
    loss_df = df.select(
        "terms",
        (price_term / (power - 1) + model_term / (2 - power)).alias("loss"),
        (model_term - price_term).alias("slope"),
        ((power - 1) * price_term + (2 - power) * model_term).alias("curvature"),
    )
    loss, *derivatives = loss_df.selectExpr(
        "sum(loss)",
        *(f"sum(slope * terms[{i}])" for i in indices),
        *(
            f"sum(curvature * terms[{i}] * terms[{j}])"
            for i in indices
            for j in indices
        ),
    ).first()
    gradient, *hessian = np.reshape(derivatives, (-1, len(weights)))
    return loss, gradient, np.array(hessian)
