import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from parcelworth.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from parcelworth.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    expected_component_ids,
    split_words,
)
from tests.support.rows import assert_same_rows


def reference_fingerprint(text) -> int:
    words = split_words(lower_ascii(text))
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in bits)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_groups_match_brute_force(spark):
    rows = edge_case_rows() + [
        (100 + n, f"{generate_text(n % 7, 400)} {generate_text(n, n // 7)}")
        for n in range(140)
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = expected_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(roots)) < len(set(fingerprints)) / 2

    expected = [
        (i, signed(bits), root, i == root)
        for i, bits, root in zip(ids, fingerprints, roots)
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).drop("identity"), expected
    )


@pytest.mark.parametrize(
    "max_distance, list_size", [(4, 10_000), (4, 40), (6, 40), (1, 100)]
)
def test_each_edge_is_found_exactly_once_regardless_of_list_size(
    spark, max_distance, list_size
):
    rng = random.Random(1)

    def flip_random_bits(value: int, num_flips: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    dense_cluster = [flip_random_bits(2**63 + 5, rng.randint(1, 3)) for _ in range(150)]
    same_low_byte = [rng.getrandbits(56) << 8 for _ in range(150)]
    neighbours = [flip_random_bits(bits, rng.randint(3, 7)) for bits in same_low_byte]
    fingerprints = list({*dense_cluster, *same_low_byte, *neighbours})
    bits = np.array(fingerprints, np.uint64)
    degrees = (np.bitwise_count(bits[:, None] ^ bits) <= max_distance).sum(axis=1) - 1

    nodes_df = create_small_dataframe(
        spark, [(signed(fp),) for fp in fingerprints], "node long"
    )
    degrees_df = (
        link_fingerprints(nodes_df, max_distance, list_size)
        .groupBy("node")
        .agg(F.sum("links"))
    )
    assert_same_rows(
        degrees_df, [(signed(fp), int(n)) for fp, n in zip(fingerprints, degrees) if n]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 900)
    rows = [
        (5, text),
        *[(3, f"{text} more")] * 2,
        (7, generate_text(2, 50)),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.filter("doc_id IN (3, 7, 8)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
