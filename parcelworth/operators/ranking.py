"""Running totals, exact quantiles and top-N rows for groups of any size.

A window partitioned by group, like Spark's exact `percentile`, processes each group in one task.
These operators range-partition each group instead, and combine only one subtotal per range.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)

from parcelworth.session import get_shuffle_partitions
from parcelworth.sources.storage import materialize

_MOST_ROWS_PER_RANGE = 2_000_000


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
    max_rows: int = 0,
    few_groups: bool = False,
) -> DataFrame:
    """Add `<col>_before` (exclusive running sum) and `<col>_total` per group for `sum_cols`.

    `rows` must be unique per group and `order_by` value, so no single value can cause skew.
    `max_rows`, an upper bound on the row count, keeps ranges small even if the session has few
    shuffle partitions. `few_groups` broadcasts the per-range totals to avoid a shuffle.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_partitions = math.ceil(max_rows / _MOST_ROWS_PER_RANGE)
    partition_args = [min_partitions] if min_partitions > num_partitions else []
    # Range boundaries are sampled, so materialize to keep them consistent across both uses below.
    partitioned_df = rows.repartitionByRange(*partition_args, *group_cols, order_by)
    ranged_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))
    # Wrapping the join key in a struct makes the comparison null-safe.
    join_key = struct("_range", *group_cols).alias("_piece")

    # These windows process one row per range, regardless of group size.
    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = _preceding_rows_frame(group_window.orderBy("_range"))
    offsets_df = (
        ranged_df.groupBy("_range", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            join_key,
            *(
                _sum_over(name, preceding_ranges).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(
                _sum_over(name, group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy("_range", *group_cols).orderBy(order_by)
    )
    local_sums = {
        f"_{name}_within": _sum_over(name, preceding_rows) for name in sum_cols
    }
    running_sums = {
        f"{name}_before": expr(f"{name}_before + _{name}_within") for name in sum_cols
    }
    return (
        ranged_df.repartitionById(max(num_partitions, min_partitions), "_range")
        .withColumns({**local_sums, "_piece": join_key})
        .join(broadcast(offsets_df) if few_groups else offsets_df, "_piece")
        .withColumns(running_sums)
        .drop("_piece", "_range", *local_sums)
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_over(name: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(name).over(window), lit(0))


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values and one quantile column per `fractions` entry.

    Quantile q of n values is at position q * (n - 1) in ascending order, with linear interpolation
    between adjacent values. Nulls are ignored. Without `group_cols` the result always has one row.
    """
    keys = [*group_cols] or [lit(0).alias("_everything")]
    values_df = rows.select(*keys, value.cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    counts_df = values_df.groupBy(*values_df.columns).agg(F.count("*").alias("_rows"))
    ranked_df = running_totals(counts_df, values_df.columns[:-1], "_value", ["_rows"])
    return ranked_df.groupBy(*group_cols).agg(
        *(
            _interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )


def _interpolate_quantile(fraction: float) -> Column:
    # Decimal arithmetic keeps integer positions exact, so they return an observed value.
    position = (col("_rows_total") - 1) * lit(Decimal(str(fraction)))
    start_rank = col("_rows_before")
    end_rank = col("_rows_before") + col("_rows")
    lower, upper = (
        F.max(when((start_rank <= rank) & (rank < end_rank), col("_value")))
        for rank in (floor(position), ceil(position))
    )
    weight = F.max(position % 1).cast("double")
    return when(lower == upper, lower).otherwise(lower + weight * (upper - lower))


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top `count` rows of each group, with a 1-based row number in `place`.

    For counts up to 1000, Spark applies the group limit within each partition before the shuffle,
    so a large group is never shuffled in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)
