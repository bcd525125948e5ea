"""Exact Tweedie split finding, with every distinct feature value as a candidate threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    rint,
    try_divide,
)

from parcelworth.functions.values import to_decimal_amount
from parcelworth.models.binning import Binning, compute_exact_cuts
from parcelworth.models.model import predict_by_key
from parcelworth.models.settings import BoostingSettings
from parcelworth.models.splits import gradient_unit
from parcelworth.models.training import FitSpec, train_models
from parcelworth.operators.columns import column, unpivot_values
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.ranking import running_totals, top_per_group
from parcelworth.sources.storage import materialize, materialize_parquet

_SUM_COLUMNS = ("rows", "gradient", "hessian")


def best_first_splits(
    rows: DataFrame, spec: FeatureSpec, settings: BoostingSettings
) -> DataFrame:
    """Return the best root split per numeric feature, using the mean price as the prediction."""
    rows, row_count, unit = _init_mean_predictions(
        materialize_parquet(rows, "rows-to-split"), spec, settings
    )
    root_df = _init_root_node(rows, spec, settings, unit)
    return _find_best_splits(root_df, row_count, spec, settings, unit).drop("node")


def boost_with_exact_splits(
    rows: DataFrame, spec: FeatureSpec, settings: BoostingSettings
) -> DataFrame:
    """Train boosted trees on all rows with exact splits and add a `predictions` column.

    Each distinct value of a numeric feature gets its own bin, so any value can be a threshold.
    """
    rows = materialize(rows)
    fit_spec = FitSpec(
        settings, Binning(compute_exact_cuts(rows, spec), {}), train=lit(True)
    )
    models = train_models(rows, spec, {0: fit_spec})
    return rows.withColumn("predictions", predict_by_key(models, lit(0)))


def _init_mean_predictions(
    rows: DataFrame, spec: FeatureSpec, settings: BoostingSettings
) -> tuple[DataFrame, int, float]:
    row_count, total_price = rows.agg(
        count("*"), F.sum(to_decimal_amount(column(spec.price)))
    ).first()
    mean_price = float(total_price / row_count) if row_count else 1.0
    unit = gradient_unit(max(row_count, 1), mean_price, settings.variance_power)
    return rows.withColumn("predictions", lit(mean_price)), row_count, unit


def _init_root_node(
    rows: DataFrame, spec: FeatureSpec, settings: BoostingSettings, unit: float
) -> DataFrame:
    """Assign all rows to node 1 and add gradients and hessians, quantized in steps of `unit`."""
    power = settings.variance_power
    price_term = column(spec.price) * F.pow("predictions", 1 - power) / unit
    model_term = F.pow("predictions", 2 - power) / unit
    return rows.withColumns(
        {
            "node": lit(1),
            "gradient": rint(model_term - price_term).cast("bigint"),
            "hessian": rint((power - 1) * price_term + (2 - power) * model_term).cast(
                "bigint"
            ),
        }
    )


def _find_best_splits(
    rows: DataFrame,
    row_count: int,
    spec: FeatureSpec,
    settings: BoostingSettings,
    unit: float,
) -> DataFrame:
    """Return the split with the highest positive gain for each node and feature."""
    group_cols = ["node", "predictor"]
    is_missing = col("threshold").isNull().cast("int")
    value_stats_df = (
        rows.select(
            "*", unpivot_values(spec.numeric_values(), "predictor", "threshold")
        )
        .groupBy(*group_cols, "threshold")
        .agg(
            count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS[1:]),
        )
        .withColumns(
            {f"missing_{name}": col(name) * is_missing for name in _SUM_COLUMNS}
        )
    )
    sum_cols = [*_SUM_COLUMNS, *(f"missing_{name}" for name in _SUM_COLUMNS)]
    # Nulls sort first, so the running totals before a threshold include the missing values.
    left = {
        name: expr(f"{name}_before - IF(missing_left, 0, missing_{name}_total)")
        for name in _SUM_COLUMNS
    }
    parent = {name: col(f"{name}_total") for name in _SUM_COLUMNS}
    right = {name: parent[name] - left[name] for name in _SUM_COLUMNS}

    def score(stats: dict[str, Column]) -> Column:
        return try_divide(
            F.pow(stats["gradient"] * unit, 2), stats["hessian"] * unit + settings.l2
        )

    max_value_count = row_count * len(spec.numeric_values())
    candidates_df = (
        running_totals(
            value_stats_df,
            group_cols,
            "threshold",
            sum_cols,
            max_value_count,
            few_groups=True,
        )
        .withColumn("missing_left", explode(lit([False, True])))
        .filter(col("threshold").isNotNull() & (left["rows"] > 0))
        .filter(
            least(left["hessian"], right["hessian"]) * unit >= settings.min_child_weight
        )
        .select(
            *group_cols,
            "threshold",
            "missing_left",
            (score(left) + score(right) - score(parent)).alias("gain"),
            left["rows"].alias("left_rows"),
            right["rows"].alias("right_rows"),
        )
        .filter(col("gain") > 0)
    )
    # A max aggregate avoids the memory cost of sorting all candidates. Only ties are ranked.
    max_gain_df = candidates_df.groupBy(*group_cols).agg(F.max("gain").alias("gain"))
    best_df = candidates_df.join(
        broadcast(max_gain_df), [*group_cols, "gain"], "left_semi"
    )
    return top_per_group(best_df, group_cols, ["threshold", "missing_left"], 1).select(
        candidates_df.columns
    )
