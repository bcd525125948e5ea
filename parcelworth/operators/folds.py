"""Time series cross-validation: each fold trains on past data and tests on the following month."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    explode,
    lit,
    sequence,
    when,
)

from parcelworth.operators.columns import column, unpivot_values

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def get_latest_date(df: DataFrame, date_col: str) -> Column:
    """Return the maximum date as a literal column, or null if there are no non-null dates."""
    return lit(df.agg(F.max(column(date_col))).first()[0]).cast("date")


@dataclass(frozen=True)
class RollingFolds:
    """Monthly folds counted back from the latest sale date T. Fold 1 is the most recent.

    Fold i tests from T minus i months to T minus i-1 months, and trains on everything up to the
    start of that month. Each bound is computed directly from T, so it keeps T's day of the month
    wherever that day exists. Rows with a null date belong to no fold.

    By default both bounds are inclusive, so sales on a fold's first test day are also in its
    training set and in the next fold's test set. `disjoint` excludes that day from the test set.
    `validation_months` holds out the last months before the test period for early stopping.
    """

    count: int = 9
    disjoint: bool = False
    validation_months: int = 0

    def __post_init__(self):
        if self.count < 1 or self.validation_months < 0:
            raise ValueError(
                "There must be a fold, and validation months cannot be negative."
            )

    def train_end(self, fold: Column | int, latest_date: Column) -> Column:
        return add_months(latest_date, -(fold + self.validation_months))

    def test_end(self, fold: Column | int, latest_date: Column) -> Column:
        return add_months(latest_date, 1 - fold)

    def sets(
        self, fold: Column | int, day: Column, latest_date: Column
    ) -> dict[str, Column]:
        """Return a predicate for each of the fold's datasets that is true if `day` falls in it."""
        train_end = self.train_end(fold, latest_date)
        test_start = add_months(latest_date, -fold)
        in_test = (day > test_start) if self.disjoint else (day >= test_start)
        predicates = {
            TRAIN: day <= train_end,
            TEST: in_test & (day <= self.test_end(fold, latest_date)),
        }
        if self.validation_months:
            predicates[VALIDATION] = (day > train_end) & (day <= test_start)
        return predicates

    def merge_old_days(self, day: Column, latest_date: Column) -> Column:
        """Collapse dates that are train-only in all folds into one, to group by before `assign`."""
        min_date = date_sub(self.train_end(self.count, latest_date), 1)
        return when(day < min_date, min_date).otherwise(day)

    def assign(self, df: DataFrame, date_col: str, latest_date: Column) -> DataFrame:
        """Explode each row into one row per `fold` and `dataset` it is in, without a shuffle."""
        predicates = self.sets(col("fold"), column(date_col), latest_date)
        return (
            self._for_each_fold(df)
            .select("*", unpivot_values(predicates, "dataset", "_belongs"))
            .filter("_belongs")
            .drop("_belongs")
        )

    def test_rows(self, df: DataFrame, date_col: str, latest_date: Column) -> DataFrame:
        """Explode each row into one row per `fold` whose test set contains it."""
        recent_df = df.filter(column(date_col) >= add_months(latest_date, -self.count))
        in_test = self.sets(col("fold"), column(date_col), latest_date)[TEST]
        return self._for_each_fold(recent_df).filter(in_test)

    def summary(self, df: DataFrame, date_col: str, latest_date: Column) -> DataFrame:
        """Return the row count and observed date range per fold and dataset, even if empty."""
        daily_counts = df.groupBy(column(date_col).alias("day")).agg(
            F.count("*").alias("row_count")
        )
        placeholder_df = df.sparkSession.sql(
            "SELECT CAST(NULL AS DATE) AS day, 0L AS row_count"
        )
        predicates = self.sets(col("fold"), col("day"), latest_date)
        day = when(col("belongs"), col("day"))
        return (
            self._for_each_fold(daily_counts.unionByName(placeholder_df))
            .select("*", unpivot_values(predicates, "dataset", "belongs"))
            .groupBy("fold", "dataset")
            .agg(
                F.sum(when(col("belongs"), col("row_count")).otherwise(0)).alias(
                    "row_count"
                ),
                F.min(day).alias("first_date"),
                F.max(day).alias("last_date"),
            )
        )

    def _for_each_fold(self, df: DataFrame) -> DataFrame:
        return df.withColumn("fold", explode(sequence(lit(1), lit(self.count))))


NINE_MONTH_FOLDS = RollingFolds()
LATEST_MONTH_FOLD = RollingFolds(count=1)
