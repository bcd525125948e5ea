import numpy as np
import pytest

from parcelworth.llm.embedding_dedup import PivotIndex, find_similar_vectors
from tests.llm.support import documents, expected_component_ids
from tests.support.rows import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return documents(spark, list(rows), SCHEMA)


@pytest.mark.parametrize("list_size", [2_048, 50])
def test_dense_clusters_match_brute_force_regardless_of_list_size(spark, list_size):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 32))[np.maximum(rng.integers(-40, 60, 400), 0)]
    vectors = centroids + 0.1 * rng.normal(size=centroids.shape) * (
        rng.random((400, 1)) < 0.8
    )
    labels = rng.integers(0, 2, 400)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.99) & (labels[:, None] == labels)
    roots = expected_component_ids(range(400), lambda a, b: adjacency[a, b])

    index = PivotIndex(list_size=list_size)
    result_df = find_similar_vectors(
        table(spark, vectors, labels), 0.99, "label", index
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n) for n in range(400)
    ]
    assert_same_rows(result_df, expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    base, noise = np.random.default_rng(2).normal(size=(2, 1_000, 64))
    base = unit(base)
    orthogonal = unit(noise - base * (base * noise).sum(axis=1, keepdims=True))
    cosines = np.where(np.arange(1_000) < 500, 0.930001, 0.929999)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])

    result_df = find_similar_vectors(table(spark, vectors, np.zeros(2_000, int)), 0.93)
    matched_ids = [
        row.vec_id
        for row in result_df.filter("n_links > 0 AND vec_id < 1000").collect()
    ]
    assert max(matched_ids) < 500 and len(matched_ids) / 500 > 0.98
    assert PivotIndex().expected_recall(0.93, 64) > 0.98


def test_invalid_vectors_are_unmatched_and_duplicates_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    unmatched_rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (None, [1e200, 2e200], 0),
    ]
    result_df = find_similar_vectors(
        documents(spark, unmatched_rows + duplicate_rows, SCHEMA), within="label"
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched_rows] + [
        (n, 2, 30, n == 30) for n, *_ in duplicate_rows
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(documents(spark, [], SCHEMA)).count() == 0
