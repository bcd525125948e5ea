from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from parcelworth.llm.arrays import hash_values, sort_with_indices
from parcelworth.llm.packets import KeyAggregator


@pytest.mark.parametrize("shards", [1, 7, 10_000])
@pytest.mark.parametrize("function", [np.add, np.minimum])
def test_each_block_receives_global_aggregates_for_its_keys(shards, function):
    rng = np.random.default_rng(0)
    aggregator = KeyAggregator("test", shards, function, key_columns=2)
    # Use a small pool of values so that many composite keys differ only in the second column.
    key_parts = np.append(
        rng.integers(2**64, size=20, dtype=np.uint64), np.uint64([0, 2**64 - 1])
    )
    blocks = [
        (rng.choice(key_parts, (size, 2)), rng.integers(low, high, size))
        for size, low, high in [
            (500, 0, 3),
            (0, 0, 1),
            (300, -(2**40), 2**40),
            (1, 0, 1),
        ]
    ]
    values_by_key = defaultdict(list)
    for keys, values in blocks:
        for key, value in zip(keys.tolist(), values):
            values_by_key[tuple(key)].append(value)

    requests = pa.concat_tables(
        aggregator.request(n, *block) for n, block in enumerate(blocks)
    )
    replies = pa.concat_tables(
        aggregator.reply(requests.filter(pc.field("shard") == shard))
        for shard in requests["shard"].unique()
    )
    for block_id, (keys, _) in enumerate(blocks):
        totals = aggregator.totals(replies.filter(pc.field("block") == block_id), keys)
        assert totals[:, 0].tolist() == [
            function.reduce(values_by_key[tuple(k)]) for k in keys.tolist()
        ]


@pytest.mark.parametrize("low, high", [(0, 2**64), (0, 50), (2**64 - 50, 2**64)])
def test_sorts_keys_that_differ_only_in_low_bits(low, high):
    keys = np.random.default_rng(0).integers(low, high, 1_000, np.uint64)
    sorted_keys, indices = sort_with_indices(keys)
    assert (indices == np.argsort(keys, kind="stable")).all() and (
        sorted_keys == keys[indices]
    ).all()


def test_similar_values_get_distinct_uniformly_distributed_hashes():
    values = [b"\0" * size for size in range(1, 40)] + [
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
    ]
    values += [
        b"%08d%08d" % (first, second) for first in range(500) for second in range(500)
    ]
    hashes = np.concatenate([hash_values(pa.array(values), seed) for seed in (0, 1)])
    assert len(np.unique(hashes)) == 2 * len(values)
    assert np.bincount((hashes >> 56).astype(int)).max() < 1.2 * len(hashes) / 256
    assert (hash_values(pa.array(values)[7:50], 0) == hashes[7:50]).all()
