"""Select, rename and reshape columns by exact name.

Spark silently ignores renaming or dropping a missing column, and treats a dot in a name as struct
field access. These helpers raise an error listing the missing columns, and accept any column name.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, stack, struct


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(
            f"Required columns are missing from {source}: {', '.join(missing)}"
        )
        self.missing = tuple(missing)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col(quoted(name))


def require_columns(
    rows: DataFrame, names: Iterable[str], source: str = "the table"
) -> None:
    existing = set(rows.columns)
    if missing := [name for name in names if name not in existing]:
        raise MissingColumnsError(source, missing)


def select_columns(
    rows: DataFrame, names: Sequence[str], source: str = "the table"
) -> DataFrame:
    require_columns(rows, names, source)
    return rows.selectExpr(*map(quoted, names))


def select_common_columns(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Select the columns that also exist in `other`."""
    return select_columns(
        rows, [name for name in rows.columns if name in other.columns]
    )


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(rows, names)
    return select_columns(rows, [name for name in rows.columns if name not in names])


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    require_columns(rows, new_names)
    return rows.toDF(*(new_names.get(name, name) for name in rows.columns))


def with_columns_no_pushdown(rows: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, for expensive expressions used in downstream filters or joins.

    Predicate pushdown inlines the full expression at every reference. Spark cannot push predicates
    through a generator, so the columns are produced by a single-row generator.
    """
    temp_names = {name: f"_computed_{i}" for i, name in enumerate(exprs)}
    struct_col = struct(*(expr.alias(temp_names[name]) for name, expr in exprs.items()))
    output_names = dict.fromkeys([*rows.columns, *exprs])
    return rows.select("*", inline(array(struct_col))).selectExpr(
        *(
            f"{quoted(temp_names.get(name, name))} AS {quoted(name)}"
            for name in output_names
        )
    )


def plain_name(name: str) -> str:
    """Normalize a source column name: trim, lowercase and replace whitespace with underscores."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to duplicate names, comparing case-insensitively as Spark does."""
    seen = {name.casefold() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.casefold())
        result.append(candidate)
    return result


def unpivot_values(exprs: Mapping[str, Column], name: str, value_col: str) -> Column:
    """Build a `select` expression that unpivots `exprs` into `name` (key) and `value_col` columns.

    This lets a single aggregation cover many columns in one scan of the table.
    """
    stack_args = [arg for key, expr in exprs.items() for arg in (lit(key), expr)]
    return stack(lit(len(exprs)), *stack_args).alias(name, value_col)
