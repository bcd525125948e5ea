"""Union DataFrames by column name, always preserving duplicate rows."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NullType, NumericType

from parcelworth.operators.columns import column, require_columns


def union_by_name(
    dfs: Sequence[DataFrame], *, fill_missing: bool = False, widen: bool = False
) -> DataFrame:
    """Union DataFrames by column name. By default, column names and types must match.

    With `fill_missing`, missing columns are filled with nulls. With `widen`, mixed integral types
    are cast to bigint, other numeric mixes to double and any other mix to string. Spark's implicit
    coercion would instead cast strings to numbers and fail on codes like `17A`.
    """
    types_by_column: dict[str, dict[str, DataType]] = defaultdict(dict)
    for df in dfs:
        for field in df.schema:
            if not isinstance(field.dataType, NullType):
                types_by_column[field.name][
                    field.dataType.simpleString()
                ] = field.dataType
    widened_types = {
        name: _common_type(types.values())
        for name, types in types_by_column.items()
        if len(types) > 1
    }
    if widened_types and not widen:
        raise TypeError(
            f"The tables disagree on the types of: {', '.join(widened_types)}"
        )

    aligned_dfs = []
    for df in dfs:
        if not fill_missing:
            require_columns(df, types_by_column, "a table to stack")
        casts = {
            name: column(name).cast(widened_types[name])
            for name in df.columns
            if name in widened_types
        }
        aligned_dfs.append(df.withColumns(casts) if casts else df)
    return reduce(
        lambda left, right: left.unionByName(right, fill_missing), aligned_dfs
    )


def _common_type(types) -> str:
    if all(isinstance(dtype, IntegralType) for dtype in types):
        return "bigint"
    return (
        "double" if all(isinstance(dtype, NumericType) for dtype in types) else "string"
    )
