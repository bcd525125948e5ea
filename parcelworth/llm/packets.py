"""Aggregate values by key across blocks of text, packing many keys into each shuffled row.

A corpus has about as many distinct n-grams as words, so one row per n-gram would be several times
larger than the text. Instead, each block sorts its distinct keys, range-partitions them into shards
and sends one packet per shard. The shard aggregates values by key and responds with only the
totals, in request order. Each block sends a key once, regardless of how frequent it is.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelworth.llm.arrays import (
    BYTE_MASKS,
    binary_array,
    get_binary_buffers,
    downcast_integers,
    sliding_uint64_view,
    sizes_to_offsets,
    run_start_mask,
    sort_with_indices,
)

REQUEST_SCHEMA = "shard long, block long, size long, keys binary, values binary"
RESPONSE_SCHEMA = "block long, size long, values binary, nonzero_keys long, shard long"


class KeyGroups:
    """A sort-based group-by over the rows of a 64-bit key matrix, with groups in ascending order."""

    def __init__(self, keys: np.ndarray):
        first_column, self._order = sort_with_indices(keys[:, 0])
        sorted_keys = (
            first_column[:, None]
            if keys.shape[1] == 1
            else keys.take(self._order, axis=0)
        )
        if (
            keys.shape[1] > 1
            and (run_start_mask(sorted_keys) != run_start_mask(first_column)).any()
        ):
            self._order = np.lexsort(keys.T[::-1])
            sorted_keys = keys.take(self._order, axis=0)
        self._starts = np.flatnonzero(run_start_mask(sorted_keys))
        self.distinct = sorted_keys.take(self._starts, axis=0)

    def combine(self, values: np.ndarray, reduce_func: np.ufunc) -> np.ndarray:
        """Aggregate `values` to one row per group."""
        sorted_values = downcast_integers(values).take(self._order, axis=0)
        columns = [
            reduce_func.reduceat(column, self._starts, dtype=np.int64)
            for column in sorted_values.T
        ]
        return np.column_stack(columns)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Return each input key's row of `group_values`, downcast to a narrow integer type."""
        sizes = np.diff(self._starts, append=len(self._order))
        columns = downcast_integers(group_values).T
        result = np.empty((len(columns), len(self._order)), columns.dtype)
        for result_column, values in zip(result, columns):
            result_column[self._order] = np.repeat(values, sizes)
        return result.T


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates values by key across all blocks.

    Keys are rows of `key_columns` unsigned integers, the first uniformly distributed below
    `key_space`. Values are rows of `value_columns` signed integers, reduced with `function`.
    """

    name: str
    shards: int
    function: np.ufunc = np.add
    key_space: int = 2**64
    key_columns: int = 1
    value_columns: int = 1

    def request(self, block_id: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Build a block's request packets. Keys are delta-encoded to save space."""
        groups = KeyGroups(keys.reshape(-1, self.key_columns))
        totals = groups.combine(values.reshape(-1, self.value_columns), self.function)
        shard_width = min(-(-self.key_space // self.shards), 2**64 - 1)
        first_column = groups.distinct[:, 0]
        shard_ids = first_column // np.uint64(shard_width)
        starts = np.flatnonzero(run_start_mask(shard_ids))
        offsets = np.append(starts, len(shard_ids))
        deltas = groups.distinct.copy()
        deltas[1:, 0] -= first_column[:-1]
        deltas[starts, 0] = first_column[starts] % np.uint64(shard_width)
        return pa.table(
            {
                "shard": shard_ids[starts].astype(np.int64),
                "block": np.full(len(starts), block_id, np.int64),
                "size": np.diff(offsets),
                "keys": _pack(deltas, offsets),
                "values": _pack(totals, offsets),
            }
        )

    def reply(self, requests: pa.Table) -> pa.Table:
        """Respond to one shard's requests. The first response holds the count of non-zero totals."""
        sizes = requests["size"].to_numpy()
        offsets = sizes_to_offsets(sizes)
        keys = _unpack(requests["keys"], sizes, self.key_columns)
        # Subtract the previous packet's sum so that the cumulative sum resets at each packet.
        keys[offsets[1:-1], 0] -= np.add.reduceat(keys[:, 0], offsets[:-1])[:-1]
        np.cumsum(keys[:, 0], out=keys[:, 0])
        values = _unpack(requests["values"], sizes, self.value_columns).view(np.int64)
        groups = KeyGroups(keys)
        totals = groups.combine(values, self.function)
        nonzero_keys = np.zeros(len(sizes), np.int64)
        nonzero_keys[0] = np.count_nonzero(totals[:, 0])
        return pa.table(
            {
                "block": requests["block"],
                "size": sizes,
                "values": _pack(groups.spread(totals), offsets),
                "nonzero_keys": nonzero_keys,
                "shard": requests["shard"],
            }
        )

    def totals(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Decode a block's responses into one row of totals for each requested key."""
        if not len(keys):
            return np.zeros((0, self.value_columns), np.int64)
        responses = responses.sort_by("shard")
        totals = _unpack(
            responses["values"], responses["size"].to_numpy(), self.value_columns
        )
        return KeyGroups(keys.reshape(-1, self.key_columns)).spread(
            totals.view(np.int64)
        )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize row ranges of 64-bit integers, dropping high bytes that are zero in every value."""
    flat = values.astype(np.uint64, order="C", copy=False).ravel()
    width = max((int(flat.max(initial=0)).bit_length() + 7) // 8, 1)
    low_bytes = (
        np.ndarray(len(flat), f"V{width}", flat, strides=8).copy().view(np.uint8)
    )
    return binary_array(low_bytes, offsets * values.shape[1] * width).cast(pa.binary())


def _unpack(
    packets: pa.ChunkedArray, sizes: np.ndarray, num_columns: int
) -> np.ndarray:
    """Deserialize packets by reading eight bytes at each value's offset and masking the excess."""
    data, offsets = get_binary_buffers(packets)
    uint64_view = sliding_uint64_view(data)
    widths = np.diff(offsets) // (sizes * num_columns)
    if (widths == widths[0]).all():
        return (uint64_view[:: widths[0]] & BYTE_MASKS[widths[0]]).reshape(
            -1, num_columns
        )
    widths = np.repeat(widths, sizes * num_columns)
    return (
        uint64_view[sizes_to_offsets(widths)[:-1]] & BYTE_MASKS.take(widths)
    ).reshape(-1, num_columns)
