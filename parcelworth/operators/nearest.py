"""Exact 2D k-nearest-neighbour search whose cost does not grow with point density.

Targets are counted in a hierarchical grid of square cells whose side halves at each level. The
smallest cell that contains a site (query point) and enough targets bounds the site's search radius,
stored as `reach`. Most sites are resolved from a shared candidate list covering that cell and its
eight neighbours.

The remaining sites, such as those next to a dense cluster, fall back to a cell-by-cell search.
Dense cells within the search radius are subdivided, which tightens the radius, until only sparse
cells remain. Only the targets in those cells are joined to the site.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from parcelworth.operators.columns import rename_columns
from parcelworth.operators.joins import join_on
from parcelworth.operators.ranking import top_per_group
from parcelworth.operators.unions import union_by_name
from parcelworth.sources.storage import materialize_parquet

SITE_COLUMNS = ["x", "y", "group"]

_CELL_COLUMNS = ["cell_x", "cell_y", "level", "group"]
_FINEST_LEVEL = 24


def find_nearest_targets(
    sites: DataFrame,
    targets: DataFrame,
    tie_break_col: str,
    count: int,
    radius: float,
    crowded_above: int = 256,
) -> DataFrame:
    """Return the `count` nearest targets within `radius` and the same group for each distinct site.

    Both inputs need finite `x` and `y` columns and a `group`. The result has those columns from the
    site, the other target columns and `distance`. Ties are broken by ascending `tie_break_col`.
    """
    grid = _Grid(2.0 ** math.ceil(math.log2(radius)))
    # Among targets with identical coordinates, only the first `count` can appear in the result.
    targets = materialize_parquet(
        top_per_group(targets, SITE_COLUMNS, [tie_break_col], count).drop("place"),
        "targets",
    )
    populated_cells = materialize_parquet(
        _find_populated_cells(grid.in_own_cells(targets, _FINEST_LEVEL), count), "cells"
    )
    max_level, max_cell_targets = populated_cells.agg(
        *(zeroifnull(F.max(name)) for name in ("level", "targets"))
    ).first()
    indexed_targets = rename_columns(
        grid.in_own_cells(targets, max_level + 1), {"x": "to_x", "y": "to_y"}
    )
    context = _GridSearchContext(
        grid, indexed_targets, populated_cells, max_level, tie_break_col, count
    )

    site_cells = grid.in_own_cells(sites.select(*SITE_COLUMNS), max_level)
    search_radii = (
        join_on(
            site_cells, populated_cells, on=_CELL_COLUMNS, how="left", few_matches=True
        )
        .filter(col("targets").isNotNull() | (col("level") == 0))
        .groupBy(*SITE_COLUMNS)
        .agg(
            least(F.min(_max_distance_to_box()), lit(float(radius))).alias("reach"),
            F.max("level").alias("level"),
        )
    )
    is_dense = col("targets") > crowded_above
    first_pass = materialize_parquet(
        _search_neighbour_lists(
            materialize_parquet(search_radii, "reaches"), context, is_dense
        ),
        "nearest",
    )
    results = [first_pass.select(*SITE_COLUMNS, inline("nearest"))]
    unresolved_sites = first_pass.filter(~col("settled")).select(*SITE_COLUMNS, "reach")
    if not unresolved_sites.isEmpty():
        unresolved_sites = materialize_parquet(unresolved_sites, "unsettled")
        results.append(
            _search_by_cell(
                unresolved_sites, context, is_dense, max_cell_targets > crowded_above
            )
        )
    return union_by_name(
        [
            df.select(*targets.columns, _distance_to_target().alias("distance"))
            for df in results
        ]
    )


@dataclass(frozen=True)
class _GridSearchContext:
    """Grid-indexed targets (`placed`), populated cells (`filled`) and the search parameters."""

    grid: "_Grid"
    placed: DataFrame
    filled: DataFrame
    finest: int
    tie_break: str
    count: int


def _search_neighbour_lists(
    search_radii: DataFrame, context: _GridSearchContext, is_dense: Column
) -> DataFrame:
    """Search each site's 3x3 neighbourhood, setting `settled` and `nearest` if that resolves it.

    Each site remains a single row, so its candidates are neither shuffled nor spilled. Cells
    adjacent to a dense cell get no candidate list, which keeps all lists short.
    """
    grid = context.grid
    indexed_targets = context.placed
    sites = grid.in_own_cell(search_radii)
    dense_neighbourhoods = grid.in_cells_around(
        context.filled.filter(is_dense).select(*_CELL_COLUMNS)
    )
    centre_cells = (
        sites.select(*_CELL_COLUMNS)
        .distinct()
        .join(dense_neighbourhoods, _CELL_COLUMNS, "left_anti")
    )
    target_struct = struct(
        *(name for name in indexed_targets.columns if name not in _CELL_COLUMNS)
    )
    candidate_lists = (
        grid.in_cells_around(centre_cells.withColumn("_centre", struct(*_CELL_COLUMNS)))
        .join(indexed_targets, _CELL_COLUMNS)
        .groupBy(*(col("_centre")[name].alias(name) for name in _CELL_COLUMNS))
        .agg(collect_list(target_struct).alias("listed"))
    )

    # The list has every target within this radius. The margin allows for floating-point error.
    covered_radius = least("reach", grid.side() * (1 - 1e-9))
    candidates = F.filter(
        "listed", lambda target: _distance_to_target(target.getField) <= covered_radius
    )
    sort_keys = transform(
        "near",
        lambda target, position: struct(
            _distance_to_target(target.getField).alias("distance"),
            target[context.tie_break].alias("tie_break"),
            position.alias("position"),
        ),
    )
    top_k = F.slice(sort_array(sort_keys), 1, context.count)
    nearest = transform(top_k, lambda sort_key: get("near", sort_key["position"]))
    is_complete = (size("near") >= context.count) | (covered_radius == col("reach"))
    return (
        join_on(sites, candidate_lists, on=_CELL_COLUMNS, how="left", few_matches=True)
        .withColumn("near", candidates)
        .withColumn("settled", col("near").isNotNull() & is_complete)
        .select(
            *SITE_COLUMNS,
            "reach",
            "settled",
            when(col("settled"), nearest).alias("nearest"),
        )
    )


def _search_by_cell(
    search_radii: DataFrame,
    context: _GridSearchContext,
    is_dense: Column,
    has_dense_cells: bool,
) -> DataFrame:
    """Return one row per site and nearest target, subdividing dense cells to handle skew."""
    grid = context.grid
    populated_cells = context.filled
    max_level = context.finest
    is_dense &= col("level") < _FINEST_LEVEL
    candidate_cells = _drop_out_of_reach(
        grid.in_cells_within_reach(search_radii, max_level), populated_cells
    )
    sparse_cells = []
    while has_dense_cells:
        candidate_cells = materialize_parquet(candidate_cells, "cells-in-reach")
        if has_dense_cells := candidate_cells.agg(bool_or(is_dense)).first()[0]:
            sparse_cells.append(candidate_cells.filter(~is_dense))
            child_cells = grid.in_quarters(
                candidate_cells.filter(is_dense).drop("targets")
            )
            candidate_cells = _drop_out_of_reach(child_cells, populated_cells)
    leaf_cells = union_by_name([*sparse_cells, candidate_cells]).drop("targets")

    candidates = (
        join_on(leaf_cells, context.placed, on=_CELL_COLUMNS, compute_once=True)
        .withColumn("distance", _distance_to_target())
        .filter(col("distance") <= col("reach"))
    )
    return top_per_group(
        candidates, SITE_COLUMNS, ["distance", context.tie_break], context.count
    )


def _find_populated_cells(indexed_targets: DataFrame, count: int) -> DataFrame:
    """Return the cells with at least `count` targets, with the bounding box of those targets."""
    return (
        indexed_targets.groupBy(*_CELL_COLUMNS)
        .agg(
            F.count("*").alias("targets"),
            *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
            *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
        )
        .filter(col("targets") >= count)
    )


def _drop_out_of_reach(
    candidate_cells: DataFrame, populated_cells: DataFrame
) -> DataFrame:
    radius_bound = F.min(_max_distance_to_box()).over(Window.partitionBy(*SITE_COLUMNS))
    return (
        join_on(
            candidate_cells,
            populated_cells,
            on=_CELL_COLUMNS,
            how="left",
            few_matches=True,
            compute_once=True,
        )
        .withColumn("reach", least("reach", radius_bound))
        .filter(_min_distance_to_box() <= col("reach"))
        .select(
            "x", "y", "reach", *_CELL_COLUMNS, zeroifnull("targets").alias("targets")
        )
    )


def _min_distance_to_box() -> Column:
    """Return a lower bound on site-to-target distance in a cell, or 0 without a bounding box."""
    return _euclidean_norm(
        *(greatest(*_offsets_from_box(axis), lit(0.0)) for axis in "xy")
    )


def _max_distance_to_box() -> Column:
    """Return an upper bound on site-to-target distance in a cell, null without a bounding box."""
    return _euclidean_norm(*(least(*_offsets_from_box(axis)) for axis in "xy"))


def _offsets_from_box(axis: str) -> tuple[Column, Column]:
    return col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}")


def _distance_to_target(get_field: Callable[[str], Column] = col) -> Column:
    return _euclidean_norm(col("x") - get_field("to_x"), col("y") - get_field("to_y"))


def _euclidean_norm(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


@dataclass(frozen=True)
class _Grid:
    """A hierarchical grid with level 0 cell size `widest`, a power of two so cells nest exactly.

    Methods that take a DataFrame return one row per input row and cell.
    """

    widest: float

    def side(self) -> Column:
        """Return the cell side length at each row's `level`."""
        return self.widest / expr("shiftleft(1L, level)")

    def in_own_cell(self, points: DataFrame) -> DataFrame:
        """Assign each point to the cell that contains it at the point's `level`."""
        return points.withColumns(
            {f"cell_{axis}": self._index(col(axis)) for axis in "xy"}
        )

    def in_own_cells(self, points: DataFrame, max_level: int) -> DataFrame:
        """Explode each point into its containing cell at every level from 0 to `max_level`."""
        return self.in_own_cell(
            points.withColumn("level", _explode_range(lit(0), lit(max_level)))
        )

    def in_cells_around(self, cells: DataFrame) -> DataFrame:
        """Explode each cell into itself and its eight neighbours."""
        for name in ("cell_x", "cell_y"):
            cells = cells.withColumn(name, _explode_range(col(name) - 1, col(name) + 1))
        return cells

    def in_cells_within_reach(self, sites: DataFrame, max_level: int) -> DataFrame:
        """Explode each site into the roughly 3x3 cells that cover its search radius."""
        # The margin allows for floating-point error in distances.
        radius = col("reach") * (1 + 1e-9)
        unclamped_level = floor(log2(try_divide(lit(self.widest), radius)))
        level = greatest(least(unclamped_level, lit(max_level)), lit(0)).cast("int")
        cells = sites.withColumn("level", level)
        for axis in "xy":
            index_range = self._index(col(axis) - radius), self._index(
                col(axis) + radius
            )
            cells = cells.withColumn(f"cell_{axis}", _explode_range(*index_range))
        return cells

    def in_quarters(self, cells: DataFrame) -> DataFrame:
        """Subdivide each cell into its four child cells at the next level."""
        for name in ("cell_x", "cell_y"):
            cells = cells.withColumn(
                name, _explode_range(2 * col(name), 2 * col(name) + 1)
            )
        return cells.withColumn("level", col("level") + 1)

    def _index(self, coordinate: Column) -> Column:
        # Clamp extreme coordinates to the outermost cells to avoid overflow.
        scaled = greatest(
            least(coordinate / self.widest, lit(2.0**30)), lit(-(2.0**30))
        )
        return floor(scaled * expr("shiftleft(1L, level)"))


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))
