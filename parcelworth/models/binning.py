"""Discretisation of predictors into small bin indices, the only input that the trees use.

Bin 0 holds missing values of numeric predictors, and categorical levels that have no indicator.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelworth.operators.columns import unpivot_values
from parcelworth.operators.features import FeatureSpec
from parcelworth.operators.value_grids import GRID_CELLS, compute_grid_histograms


@dataclass(frozen=True)
class Binning:
    """Numeric bin k + 2 starts at `cuts[name][k]`. Categorical bin k + 1 is `levels[name][k]`."""

    cuts: dict[str, list[float]]
    levels: dict[str, list[str | None]]

    @property
    def predictors(self) -> list[str]:
        return [*self.cuts, *self.levels]

    @property
    def offsets(self) -> np.ndarray:
        """The global offset of each predictor's first bin, followed by the total bin count."""
        numeric_sizes = [len(cuts) + 2 for cuts in self.cuts.values()]
        categorical_sizes = [len(levels) + 1 for levels in self.levels.values()]
        return np.cumsum([0, *numeric_sizes, *categorical_sizes])

    @property
    def dtype(self) -> np.dtype:
        """The smallest unsigned type that can hold every predictor's bin count."""
        return np.min_scalar_type(np.diff(self.offsets).max())

    def apply(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return the bin indices of a batch as an array of shape (predictors, rows)."""
        bins = np.empty((len(columns), len(columns[0])), self.dtype)
        for position, cuts in enumerate(self.cuts.values()):
            values = columns[position].to_numpy(zero_copy_only=False)
            interval_indices = np.searchsorted(cuts, values, "right")
            bins[position] = np.where(np.isnan(values), 0, interval_indices + 1)
        for position, levels in enumerate(self.levels.values(), len(self.cuts)):
            known_levels = pa.array(levels, columns[position].type)
            bins[position] = (
                pc.index_in(columns[position], known_levels).fill_null(-1).to_numpy()
                + 1
            )
        return bins

    def recoding_from(self, finer: "Binning") -> dict[int, np.ndarray]:
        """Map the bins of `finer` to this binning, keyed by position of each differing predictor."""
        recoding = {}
        for position, (name, cuts) in enumerate(self.cuts.items()):
            if cuts != finer.cuts[name]:
                recoding[position] = [
                    0,
                    1,
                    *np.searchsorted(cuts, finer.cuts[name], "right") + 1,
                ]
        for position, (name, levels) in enumerate(self.levels.items(), len(self.cuts)):
            if levels != finer.levels[name]:
                level_to_bin = {
                    level: bin_index for bin_index, level in enumerate(levels, 1)
                }
                recoding[position] = [
                    0,
                    *(level_to_bin.get(level, 0) for level in finer.levels[name]),
                ]
        return {
            position: np.array(bins, finer.dtype) for position, bins in recoding.items()
        }


def merge_binnings(binnings: Sequence[Binning]) -> Binning:
    """Union all cuts and levels, so that a row's merged bin determines its bin in each input."""
    cuts = {
        name: sorted({cut for binning in binnings for cut in binning.cuts[name]})
        for name in binnings[0].cuts
    }
    levels = {
        name: list(
            dict.fromkeys(
                level for binning in binnings for level in binning.levels[name]
            )
        )
        for name in binnings[0].levels
    }
    return Binning(cuts, levels)


def find_cuts(
    rows: DataFrame, spec: FeatureSpec, max_bins: int
) -> dict[str, list[float]]:
    """Find cuts for each numeric predictor: one bin per value, or `max_bins` equal-frequency bins.

    All rows are counted in a histogram much finer than the bins. A quantile sketch is unsuitable
    because its cuts, and therefore the model, would depend on how the rows are partitioned.
    """
    histograms = compute_grid_histograms(
        rows, spec.numeric_values(), max(GRID_CELLS, 2 * max_bins)
    )
    return {
        name: _equal_frequency_cuts(*histogram, max_bins).tolist()
        for name, histogram in histograms.items()
    }


def _equal_frequency_cuts(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    if len(values) <= max_bins:
        return values[1:]
    # A histogram cell starts a new bin if it contains one of the quantile ranks.
    quantile_ranks = -(-np.arange(1, max_bins) * counts.sum() // max_bins)
    cells = np.unique(np.searchsorted(np.cumsum(counts), quantile_ranks, "right"))
    return values[cells[cells > 0]]


def compute_exact_cuts(rows: DataFrame, spec: FeatureSpec) -> dict[str, list[float]]:
    """Compute cuts that give each distinct value its own bin. Like levels, they are model state."""
    numeric_columns = spec.numeric_values()
    distinct_df = (
        rows.select(unpivot_values(numeric_columns, "predictor", "value"))
        .dropna()
        .distinct()
    )
    sorted_values = distinct_df.toArrow().sort_by("value")
    return {
        name: sorted_values.filter(pc.field("predictor") == name)["value"][
            1:
        ].to_pylist()
        for name in numeric_columns
    }
