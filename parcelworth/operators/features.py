"""Feature column specification for price models."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from parcelworth.functions.values import epoch_days, number_or_null
from parcelworth.operators.columns import column, require_columns


@dataclass(frozen=True)
class FeatureSpec:
    """The price, date, numeric and categorical columns of a sales table.

    The date is also a predictor, unless it is None. `row_order` holds SQL sort expressions. The
    first level of a categorical in that order is the reference level and gets no indicator column.
    """

    price: str
    date: str | None
    numerics: Sequence[str] = ()
    categoricals: Sequence[str] = ()
    row_order: Sequence[str] = ()

    def __post_init__(self):
        for field in ("numerics", "categoricals", "row_order"):
            object.__setattr__(self, field, tuple(getattr(self, field)))
        name_counts = Counter(
            name.casefold() for name in (self.price, *self.predictors)
        )
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"Columns are named more than once: {', '.join(duplicates)}"
            )
        if not self.predictors:
            raise ValueError("A model needs at least one predictor.")

    @property
    def predictors(self) -> tuple[str, ...]:
        date_cols = () if self.date is None else (self.date,)
        return (*date_cols, *self.numerics, *self.categoricals)

    def check(self, df: DataFrame) -> None:
        """Validate that all required columns exist and that the date column has date type."""
        require_columns(df, [self.price, *self.predictors], "the sales")
        if self.date is not None and dict(df.dtypes)[self.date] != "date":
            raise TypeError(f"Column {self.date} must be parsed to a date first.")

    def numeric_values(self, as_of: Column | None = None) -> dict[str, Column]:
        """Return the date and numeric predictors as doubles. `as_of` overrides the date column."""
        values = {name: number_or_null(column(name)) for name in self.numerics}
        if self.date is None:
            return values
        return {
            self.date: epoch_days(column(self.date) if as_of is None else as_of),
            **values,
        }

    def category_values(self) -> dict[str, Column]:
        """Return the categorical predictors cast to strings."""
        return {name: column(name).cast("string") for name in self.categoricals}
