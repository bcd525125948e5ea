"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus list offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Masks that select the lowest 0 to 8 bytes of a 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)
_CACHE_CHUNK_SIZE = 1 << 14


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` chunks that cost at most `limit` in total or contain a single item."""
    cumulative, start = sizes_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(cumulative, cumulative[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values, or matrix rows, that differ from the previous one."""
    mask = np.ones(len(values), bool)
    differs = values[1:] != values[:-1]
    mask[1:] = differs if values.ndim == 1 else differs.any(axis=1)
    return mask


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort uint64 keys in ascending order and return them with their original indices.

    A plain sort is several times faster than `argsort`, so each key is packed with its index,
    dropping the key's lowest bits if necessary. A second pass orders keys that differ only in the
    dropped bits.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    if not dropped_bits:
        return np.right_shift(packed, index_bits, out=packed), order
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        corrected_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys.take(corrected_order), order.take(corrected_order)
    return sorted_keys, order


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that fits, making them cheaper to copy."""
    max_magnitude = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1)
    return values.astype(np.min_scalar_type(-max_magnitude - 1), copy=False)


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single 64-bit hash."""
    result = np.empty_like(first)
    second = np.broadcast_to(second, first.shape)
    for start in range(0, len(first), _CACHE_CHUNK_SIZE):
        chunk = slice(start, start + _CACHE_CHUNK_SIZE)
        mixed = np.multiply(
            first[chunk], np.uint64(0x9E3779B97F4A7C15), out=result[chunk]
        )
        mixed += second[chunk]
        mixed ^= mixed >> 32
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> 29
    return result


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_values(values: pa.Array, seed: int) -> np.ndarray:
    """Hash each non-empty binary value to 64 bits by summing the hashes of its 8-byte blocks."""
    data, offsets = get_binary_buffers(values)
    block_counts = (np.diff(offsets) + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining_bytes = np.repeat(np.diff(offsets), block_counts) - block_offsets
    blocks = sliding_uint64_view(data)[
        np.repeat(offsets[:-1], block_counts) + block_offsets
    ]
    blocks &= BYTE_MASKS.take(np.minimum(remaining_bytes, 8))
    salts = combine_hashes(remaining_bytes.view(np.uint64), np.uint64(seed))
    return np.add.reduceat(
        combine_hashes(combine_hashes(salts, blocks), salts),
        sizes_to_offsets(block_counts)[:-1],
    )


def get_binary_buffers(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def elements_of(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into its elements and offsets. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)
