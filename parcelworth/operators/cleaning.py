"""Filter out non-market prices and reject unparseable rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from parcelworth.functions.parsing import is_unparseable
from parcelworth.operators.columns import (
    column,
    with_columns_no_pushdown,
    require_columns,
)
from parcelworth.operators.ranking import exact_quantiles


@dataclass(frozen=True)
class PriceBand:
    """A price range in dollars, with exclusive bounds.

    The defaults exclude gifts and nominal transfers at the low end, and estates and data entry
    errors at the high end.
    """

    low: float = 100_000.0
    high: float = 2_000_000.0

    def holds(self, price: Column) -> Column:
        return (price > self.low) & (price < self.high)

    def keep(self, df: DataFrame, price_col: str) -> DataFrame:
        """Cast the price to double and filter to rows within the band."""
        require_columns(df, [price_col])
        return df.withColumn(price_col, column(price_col).cast("double")).filter(
            self.holds(column(price_col))
        )


MARKET_BAND = PriceBand()


def percentile_band(
    df: DataFrame, price_col: str, low: float = 0.05, high: float = 0.95
) -> PriceBand:
    """Return the band between two exact price quantiles, or an empty band if there are no prices."""
    bounds = exact_quantiles(
        df, [], column(price_col), {"low": low, "high": high}
    ).first()
    return PriceBand(bounds.low or 0.0, bounds.high or 0.0)


def parse_or_reject(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> tuple[DataFrame, DataFrame]:
    """Parse string columns and return the valid and rejected rows.

    Nulls are preserved. Rejected rows keep their raw values, and `reason` names the first column
    that failed to parse.
    """
    require_columns(df, parsers)
    temp_names = {name: f"_parsed_{i}" for i, name in enumerate(parsers)}
    df = with_columns_no_pushdown(
        df, {temp_names[name]: parse(column(name)) for name, parse in parsers.items()}
    )
    parse_errors = [
        when(is_unparseable(column(name), col(temp_name)), f"unreadable {name}")
        for name, temp_name in temp_names.items()
    ]
    reason = coalesce(*parse_errors)
    parsed_cols = {name: col(temp_name) for name, temp_name in temp_names.items()}
    valid_df = df.filter(reason.isNull()).withColumns(parsed_cols)
    rejected_df = df.filter(reason.isNotNull()).withColumn("reason", reason)
    return valid_df.drop(*temp_names.values()), rejected_df.drop(*temp_names.values())
