"""Bounded-memory histograms of numeric columns that do not depend on partitioning.

A grid cell (bin) holds the doubles that differ only in their low-order bits. Each column is binned
on the finest grid whose number of non-empty cells is within a given limit, so a column with no more
distinct values than that limit is counted exactly. Any subset of the rows fits a grid at least as
fine as the full dataset's, and grids nest, so partial histograms can be merged in any order.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from parcelworth.operators.batches import rebatch

GRID_CELLS = 16_384
_GRIDS_PER_MERGE = 64
# Each merge re-sorts the whole grid, so a batch should have far more rows than the grid has cells.
_ROWS_PER_MERGE = 80_000
_SCHEMA = "position long, dropped_bits long, lowest binary, counts binary"


class _Grid(NamedTuple):
    """The minimum value (`lowest`) and count of each non-empty cell, in ascending value order."""

    dropped_bits: int = 0
    lowest: np.ndarray = np.zeros(0)
    counts: np.ndarray = np.zeros(0, np.int64)


def compute_grid_histograms(
    df: DataFrame, columns: Mapping[str, Column], max_cells: int = GRID_CELLS
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the minimum value and count per cell for each double column, ignoring nulls."""
    if not columns:
        return {}

    def build_partial_grids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _grids_to_batches(_merge_grids(_grids_from_values(batches), max_cells))

    def merge_partial_grids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _grids_to_batches(_merge_grids(_grids_from_batches(batches), max_cells))

    input_df = df.select(
        *(expr.alias(f"input_{i}") for i, expr in enumerate(columns.values()))
    )
    grids_df = input_df.mapInArrow(build_partial_grids, _SCHEMA)
    num_partitions = input_df.rdd.getNumPartitions()
    while num_partitions > _GRIDS_PER_MERGE:
        num_partitions = math.ceil(num_partitions / _GRIDS_PER_MERGE)
        grids_df = grids_df.repartition(num_partitions).mapInArrow(
            merge_partial_grids, _SCHEMA
        )
    merged = _merge_grids(
        _grids_from_batches(grids_df.toArrow().to_batches()), max_cells
    )
    return {
        name: merged.get(position, _Grid())[1:] for position, name in enumerate(columns)
    }


def _grids_from_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _Grid]]:
    for batch in rebatch(batches, _ROWS_PER_MERGE):
        for position, values in enumerate(batch.columns):
            # Adding zero normalizes -0.0 to 0.0.
            non_null_values = values.drop_null().to_numpy() + 0.0
            yield position, _Grid(0, *np.unique(non_null_values, return_counts=True))


def _merge_grids(
    grids: Iterable[tuple[int, _Grid]], max_cells: int
) -> dict[int, _Grid]:
    merged = {}
    for position, grid in grids:
        existing = merged.get(position, _Grid())
        lowest, counts = (np.concatenate(pair) for pair in zip(existing[1:], grid[1:]))
        order = np.argsort(lowest, kind="stable")
        bits = lowest[order].view(np.int64)
        is_cell_start = np.ones(len(order), bool)
        for dropped_bits in range(max(existing.dropped_bits, grid.dropped_bits), 64):
            is_cell_start[1:] = (bits[1:] ^ bits[:-1]) >> dropped_bits != 0
            if is_cell_start.sum() <= max_cells:
                break
        cell_counts = np.add.reduceat(counts[order], np.flatnonzero(is_cell_start))
        merged[position] = _Grid(
            dropped_bits, lowest[order[is_cell_start]], cell_counts
        )
    return merged


def _grids_to_batches(grids: Mapping[int, _Grid]) -> Iterator[pa.RecordBatch]:
    for position, (dropped_bits, lowest, counts) in grids.items():
        fields = [position, dropped_bits, lowest.tobytes(), counts.tobytes()]
        yield pa.record_batch(
            [[field] for field in fields], ["position", *_Grid._fields]
        )


def _grids_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _Grid]]:
    for batch in batches:
        for row in batch.to_pylist():
            arrays = np.frombuffer(row["lowest"]), np.frombuffer(
                row["counts"], np.int64
            )
            yield row["position"], _Grid(row["dropped_bits"], *arrays)
