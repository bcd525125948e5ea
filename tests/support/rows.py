"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from datetime import datetime

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelworth.sources.tables import create_small_dataframe


def to_sorted_rows(result) -> list[tuple]:
    """Convert a Spark, DuckDB or pandas result, or a list, to deterministically sorted tuples."""
    if isinstance(result, DataFrame):
        result = result.collect()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.fetchall()
    elif isinstance(result, pd.DataFrame):
        result = result.astype(object).where(result.notna(), None).values
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        is_equal = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"{actual_row} instead of {expected_row}"


def apply(spark, column_fn, inputs: list, types: str = "string") -> list:
    """Evaluate a column function on each input. Pass tuples if it takes multiple columns."""
    schema = ", ".join(
        f"c{position} {type_}" for position, type_ in enumerate(types.split())
    )
    records = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_small_dataframe(spark, records, schema)
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_keys, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return a == b
