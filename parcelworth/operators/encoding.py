"""Case-sensitive one-hot encoding that treats null as a level and drops one level per column."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count_if,
    get,
    isnull,
    lit,
    nvl,
    sort_array,
    when,
)

from parcelworth.functions.values import epoch_days
from parcelworth.operators.columns import column, deduplicate_names, unpivot_values
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.joins import join_on

# Placeholder for the null level in indicator column names.
NULL_LEVEL = "null"


def count_levels(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the `row_count` and `dropped` flag for each `column_name` and `level_value`.

    The dropped (reference) level comes from the first row in `spec.row_order`. If no order is set,
    it is the column's minimum value.
    """
    category_cols = spec.category_values()
    if spec.row_order:
        reference_df = df.orderBy(*map(F.expr, spec.row_order)).limit(1)
    else:
        reference_df = df.agg(
            *(F.min(expr).alias(name) for name, expr in category_cols.items())
        )
    unpivot_expr = unpivot_values(category_cols, "column_name", "level_value")
    return (
        df.select(unpivot_expr, lit(False).alias("is_first"))
        .unionByName(reference_df.select(unpivot_expr, lit(True).alias("is_first")))
        .groupBy("column_name", "level_value")
        .agg(
            count_if(~col("is_first")).alias("row_count"),
            F.max("is_first").alias("dropped"),
        )
        .filter(col("row_count") > 0)
    )


def look_up_levels(
    df: DataFrame, key_col: str, levels: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return sorted arrays of active `indicators` and `unseen_columns` for each row.

    `key_col` must be unique. `levels` is the output of `count_levels`. It is joined rather than
    collected to the driver, so it can be arbitrarily large.
    """
    # Null join keys never match, so join the null level on a placeholder and an is-null flag.
    level = col("level_value")
    name = col("column_name")
    level_keys = {"text": nvl(level, lit(NULL_LEVEL)), "is_null": level.isNull()}
    unpivoted_df = df.select(
        key_col, unpivot_values(spec.category_values(), "column_name", "level_value")
    )
    lookup_df = levels.withColumns(level_keys).select(
        "column_name", *level_keys, "dropped"
    )
    label = concat_ws("_", name, "text")
    return (
        join_on(
            unpivoted_df.withColumns(level_keys),
            lookup_df,
            on=["column_name", *level_keys],
            how="left",
        )
        .groupBy(key_col)
        .agg(
            sort_array(collect_list(when(~col("dropped"), label))).alias("indicators"),
            sort_array(collect_list(when(isnull("dropped"), name))).alias(
                "unseen_columns"
            ),
        )
    )


@dataclass(frozen=True)
class Indicator:
    """The 0/1 column for one level. `name` is `label`, with a numeric suffix on name collisions."""

    source: str
    level: str | None
    label: str
    name: str

    def flag(self) -> Column:
        has_level = column(self.source).cast("string").eqNullSafe(self.level)
        return has_level.cast("tinyint").alias(self.name)


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoder holding the encoded levels of each categorical column in a fixed order."""

    spec: FeatureSpec
    levels: dict[str, list[str | None]]

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> "CategoryEncoder":
        """Collect the levels in `df`, keeping all but the dropped level regardless of frequency."""
        levels = {name: [] for name in spec.categoricals}
        if not levels:
            return cls(spec, levels)
        levels_df = count_levels(df, spec).filter(~col("dropped"))
        for name, level in levels_df.select("column_name", "level_value").collect():
            levels[name].append(level)
        for col_levels in levels.values():
            col_levels.sort(key=lambda level: (level is None, level))
        return cls(spec, levels)

    def indicators(self, keep_cols: Sequence[str] = ()) -> list[Indicator]:
        """Return the indicators that `feature_table` produces for the same `keep_cols`, in order."""
        pairs = [
            (source, level)
            for source, col_levels in self.levels.items()
            for level in col_levels
        ]
        labels = [
            f"{source}_{NULL_LEVEL if level is None else level}"
            for source, level in pairs
        ]
        names = deduplicate_names(
            labels, [*keep_cols, "sale_day", self.spec.price, *self.spec.predictors]
        )
        return [
            Indicator(*pair, label, name)
            for pair, label, name in zip(pairs, labels, names)
        ]

    def feature_table(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Select `keep_cols`, price, date, `sale_day`, numerics as doubles, then the indicators.

        Dropped and unseen levels are encoded as all zeros.
        """
        spec = self.spec
        spec.check(df)
        spec_cols = [spec.price, spec.date, *spec.numerics]
        date_cols = [] if spec.date is None else [column(spec.date)]
        return df.select(
            *(column(name) for name in keep_cols if name not in spec_cols),
            column(spec.price).cast("double"),
            *date_cols,
            *(epoch_days(date).alias("sale_day") for date in date_cols),
            *(column(name).cast("double") for name in spec.numerics),
            *(indicator.flag() for indicator in self.indicators(keep_cols)),
        )

    def set_labels(self, keep_cols: Sequence[str] = ()) -> Column:
        """Return a sorted array of the active indicators' labels for each `feature_table` row."""
        # Removing empty strings supports codegen, whereas `array_compact` on nulls does not.
        labels = [lit("")]
        for _, group in groupby(self.indicators(keep_cols), attrgetter("source")):
            flags, group_labels = zip(
                *((column(indicator.name), indicator.label) for indicator in group)
            )
            position = array_position(array(*flags), 1).cast("int")
            labels.append(get(lit(["", *group_labels]), position))
        return sort_array(array_remove(array(*labels), ""))
