"""Decision trees stored as flat node arrays, with the root first and siblings adjacent.

A row goes to a node's `left` child if its bin for the node's `feature` is in `[low, low + width)`,
and to `left + 1` otherwise. This rule covers all split types: a range starting at 0 sends missing
values left, one starting at 1 sends them right, and a single bin selects one categorical level. A
leaf spans all bins and is its own left child, so rows that reach it stay there.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

from parcelworth.models.binning import Binning
from parcelworth.models.settings import BoostingSettings

NODE_DTYPE = np.dtype(
    [
        ("value", np.float64),
        ("gain", np.float32),
        ("cover", np.float32),
        ("left", np.int32),
        ("feature", np.int16),
        ("low", np.uint32),
        ("width", np.uint32),
        ("depth", np.int16),
    ]
)

# Near the root, evaluating every split on the whole batch is faster than looking up each row's own
# split. This holds for about five levels, and only for sufficiently large batches.
_MAX_COMPARED_LEVELS = 5
_MIN_ROWS_TO_COMPARE = 4_096
_MOST_KEPT_COMPARISONS = 2_048


def new_tree() -> np.ndarray:
    return _make_leaves(first_node=0, count=1)


def leaf_nodes(tree: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_leaf(tree))


def is_leaf(tree: np.ndarray) -> np.ndarray:
    return tree["left"] == np.arange(len(tree))


class Router:
    """Routes one batch of rows through many trees.

    Trees often share their top-level splits, especially across folds. Each such split is evaluated
    once, and the result is cached as a bitmask with one bit per row.
    """

    def __init__(self, bins: np.ndarray):
        self.bins, self._compared = bins, {}

    def route(self, tree: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        row_count = self.bins.shape[1]
        depth = int(tree["depth"].max())
        top_levels = (
            min(depth, _MAX_COMPARED_LEVELS) if row_count >= _MIN_ROWS_TO_COMPARE else 0
        )
        nodes = (
            self._pass_top(tree, top_levels)
            if top_levels
            else np.zeros(row_count, np.intp)
        )
        if depth > top_levels:
            (nodes,) = deque(
                _descend(tree, self.bins, nodes, depth - top_levels), maxlen=1
            )
        return nodes

    def add_trees(self, margins: np.ndarray, trees: Sequence[np.ndarray]) -> np.ndarray:
        """Return the margins (log predictions) after adding the leaf values of `trees`."""
        margins = margins.copy()
        for tree in trees:
            margins += look_up(tree["value"], self.route(tree))
        return margins

    def _pass_top(self, tree: np.ndarray, levels: int) -> np.ndarray:
        """Return each row's node after `levels` levels. `path_bits` encodes one branch per bit."""
        last_node = np.flatnonzero(tree["depth"] < levels)[-1]
        top_nodes = tree[: last_node + 1][["left", "feature", "low", "width"]].tolist()
        path_bits = np.zeros(self.bins.shape[1], np.uint8)
        frontier = [(0, np.uint8(255))]
        for _ in range(levels):
            next_frontier, right_masks = [], []
            for node, row_mask in frontier:
                left, *split = top_nodes[node]
                if left == node:
                    next_frontier += [(node, None)] * 2
                else:
                    right_masks.append(row_mask & self._beyond(*split))
                    next_frontier += [
                        (left, row_mask ^ right_masks[-1]),
                        (left + 1, right_masks[-1]),
                    ]
            path_bits += path_bits
            path_bits += np.unpackbits(reduce(or_, right_masks), count=len(path_bits))
            frontier = next_frontier
        return look_up(np.array([node for node, _ in frontier], np.intp), path_bits)

    def _beyond(self, feature: int, low: int, width: int) -> np.ndarray:
        """Return a packed bitmask of the rows that a split sends right."""
        if (split := (feature, low, width)) not in self._compared:
            if len(self._compared) == _MOST_KEPT_COMPARISONS:
                self._compared.clear()
            bins = self.bins[feature]
            self._compared[split] = np.packbits((bins - low if low else bins) >= width)
        return self._compared[split]


def route(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row of a batch."""
    return Router(bins).route(tree)


def paths(tree: np.ndarray, bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each row's node index at each successive depth, starting after the first split."""
    return _descend(tree, bins, np.zeros(bins.shape[1], np.intp), tree["depth"].max())


def _descend(
    tree: np.ndarray, bins: np.ndarray, nodes: np.ndarray, levels: int
) -> Iterator[np.ndarray]:
    row_indices = np.arange(len(nodes))
    feature_offsets = tree["feature"].astype(np.intp) * len(row_indices)
    left = tree["left"].astype(np.intp)
    low = tree["low"].astype(bins.dtype)
    width = tree["width"].astype(bins.dtype)
    for _ in range(levels):
        row_bins = look_up(bins, look_up(feature_offsets, nodes) + row_indices)
        # Bins are unsigned, so a bin below `low` wraps around and also compares as >= `width`.
        goes_right = row_bins - look_up(low, nodes) >= look_up(width, nodes)
        nodes = look_up(left, nodes) + goes_right
        yield nodes


def look_up(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range, skipping the bounds check for speed."""
    return values.take(indices, mode="wrap")


def add_trees(
    margins: np.ndarray, trees: Sequence[np.ndarray], bins: np.ndarray
) -> np.ndarray:
    """Return the margins (log predictions) after adding the leaf values of `trees`."""
    return Router(bins).add_trees(margins, trees)


def grow_tree(
    tree: np.ndarray, splits: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Return the tree grown by one level, given each leaf's split from `splits.find_best_splits`."""
    leaves = leaf_nodes(tree)
    has_gain = splits["gain"] > 0
    parents = leaves[has_gain]
    accepted_splits = splits[has_gain]
    left = len(tree) + 2 * np.arange(len(parents))

    tree = np.concatenate([tree, _make_leaves(len(tree), 2 * len(parents))])
    for field in ("feature", "low", "width", "gain"):
        tree[field][parents] = accepted_splits[field]
    tree["left"][parents] = left
    tree["depth"][left] = tree["depth"][left + 1] = tree["depth"][parents] + 1
    for nodes, sums in (
        (leaves, splits["total"]),
        (left, accepted_splits["left"]),
        (left + 1, accepted_splits["total"] - accepted_splits["left"]),
    ):
        tree["value"][nodes] = (
            -settings.learning_rate * sums.real / (sums.imag + settings.l2)
        )
        tree["cover"][nodes] = sums.imag
    return tree


def _make_leaves(first_node: int, count: int) -> np.ndarray:
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["left"] = first_node + np.arange(count)
    leaves["width"] = np.iinfo(np.uint32).max
    return leaves


def to_table(
    trees: Sequence[np.ndarray], binning: Binning, first_tree: int = 0
) -> pa.Table:
    """Convert trees to an Arrow table with one row per node: its raw fields and decoded split."""
    nodes = np.concatenate(trees)
    sizes = [len(tree) for tree in trees]
    node_ids = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
    leaf_mask = nodes["left"] == node_ids
    numeric_mask = ~leaf_mask & (nodes["feature"] < len(binning.cuts))
    categorical_mask = ~leaf_mask & ~numeric_mask

    bin_edges = [
        edge for cuts in binning.cuts.values() for edge in (None, -np.inf, *cuts)
    ]
    levels = [
        level for col_levels in binning.levels.values() for level in (None, *col_levels)
    ]
    first_bin = binning.offsets[nodes["feature"]] + nodes["low"]
    return pa.table(
        {
            "tree": np.repeat(
                np.arange(len(trees), dtype=np.int32) + first_tree, sizes
            ),
            "node": node_ids,
            **{field: nodes[field] for field in NODE_DTYPE.names},
            "predictor": _take_masked(
                binning.predictors, pa.string(), nodes["feature"], ~leaf_mask
            ),
            "threshold": _take_masked(
                bin_edges, pa.float64(), first_bin + nodes["width"], numeric_mask
            ),
            "missing_left": pa.array(nodes["low"] == 0, mask=~numeric_mask),
            "level": _take_masked(
                levels, pa.string(), first_bin - len(bin_edges), categorical_mask
            ),
        }
    )


def _take_masked(
    values: list, data_type: pa.DataType, indices: np.ndarray, is_valid: np.ndarray
) -> pa.Array:
    return pa.array(values, data_type).take(pa.array(indices, mask=~is_valid))


def from_table(table: pa.Table) -> list[np.ndarray]:
    nodes = np.empty(len(table), NODE_DTYPE)
    for field in NODE_DTYPE.names:
        nodes[field] = table[field].to_numpy()
    return np.split(nodes, np.flatnonzero(table["node"].to_numpy() == 0)[1:])
