"""Near-duplicate vector detection with a pivot-permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots. Similar vectors share most of
their pivots, so candidate pairs are generated from the pivots' posting lists, filtered by the number
of shared pivots, and verified by exact cosine similarity. Identical vectors are indexed once.

Pivots are seeded random directions. Pivots sampled from the data would concentrate in large
clusters of near-duplicates and split up their members. With random pivots, the probability of
finding a pair depends only on its angle and can be estimated with `PivotIndex.expected_recall`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from parcelworth.llm.arrays import elements_of, list_array
from parcelworth.llm.components import label_components
from parcelworth.llm.inverted_index import MAX_POSTING_LIST_SIZE, link_by_shared_tokens
from parcelworth.operators.columns import column
from parcelworth.operators.joins import join_on
from parcelworth.sources.storage import materialize_parquet

_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class PivotIndex:
    """Index in which candidate pairs share at least `min_shared` of their `nearest` pivots."""

    pivots: int = 2_048
    nearest: int = 12
    min_shared: int = 3
    seed: int = 0
    list_size: int = MAX_POSTING_LIST_SIZE

    def __post_init__(self):
        if not 2 <= self.min_shared <= self.nearest <= self.pivots:
            raise ValueError("The index needs 2 <= min_shared <= nearest <= pivots.")

    def permutation(self, vector: Column | str) -> Column:
        """Return the indices of a finite, non-zero vector's nearest pivots, closest first."""

        @arrow_udf("array<int>")
        def nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                nearest = self._nearest(_to_unit_vectors(vectors))
                yield list_array(
                    nearest.ravel(), np.arange(len(vectors) + 1) * self.nearest
                )

        return nearest_pivots(vector)

    def expected_recall(
        self, cosine: float, dimensions: int, trials: int = 5_000
    ) -> float:
        """Estimate the fraction of random pairs with this exact cosine that become candidates."""
        first, noise = np.random.default_rng(1).normal(size=(2, trials, dimensions))
        first = _l2_normalise(first)
        orthogonal = _l2_normalise(
            noise - first * (first * noise).sum(axis=1, keepdims=True)
        )
        second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
        pivot_matches = (
            self._nearest(first)[:, :, None] == self._nearest(second)[:, None, :]
        )
        return float((pivot_matches.sum(axis=(1, 2)) >= self.min_shared).mean())

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        # Sample one dimension at a time so that zero-padding a vector does not change the result.
        pivots = np.random.default_rng(self.seed).normal(
            size=(vectors.shape[1], self.pivots)
        )
        nearest = np.empty((len(vectors), self.nearest), np.int32)
        batch_size = max(_MAX_BATCH_ELEMENTS // self.pivots, 1)
        for start in range(0, len(vectors), batch_size):
            distances = -(vectors[start : start + batch_size] @ pivots)
            top_k = np.argpartition(distances, self.nearest - 1)[:, : self.nearest]
            order = np.argsort(np.take_along_axis(distances, top_k, axis=1))
            nearest[start : start + batch_size] = np.take_along_axis(
                top_k, order, axis=1
            )
        return nearest


def find_similar_vectors(
    df: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link candidate pairs whose double-precision cosine similarity is at least `min_cosine`.

    If `within` is set, only rows with the same non-null value in that column are compared. Returns
    one row per input row with its id, `n_links` (the number of other rows directly linked to it),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Neither are vectors of different lengths. Identical vectors are always linked, including those
    in duplicate rows. A row with a null id can be linked but never supplies the `component_id`.
    Other columns are ignored. Empty input produces no rows.
    """
    vector = column(vector_column)
    scope = column(within) if within else lit(0)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = scope.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    content = struct(
        struct(scope, size(vector)).alias("scope"), vector.alias("payload")
    )
    digest = struct(
        *(xxhash64(lit(half), content).alias(half) for half in ("low", "high"))
    )
    keyed_df = df.select(
        column(id_column).alias("id"),
        when(is_valid, digest).alias("digest"),
        content.alias("item"),
    )

    grouped = keyed_df.filter("digest IS NOT NULL").groupBy("digest", "item")
    items = grouped.agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    ).select(
        monotonically_increasing_id().alias("node"),
        "digest",
        "first_id",
        "copies",
        "item.*",
        index.permutation("item.payload").alias("permutation"),
    )
    items = materialize_parquet(items, "pivot-index")
    edges = link_by_shared_tokens(
        items.withColumn("tokens", sort_array("permutation")),
        index.min_shared,
        partial(_make_cosine_verifier, min_cosine),
        index.list_size,
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = items.select("node", "digest", "first_id", "copies").join(
        degrees, "node", "left"
    )
    components = label_components(nodes, edges)
    labelled_df = join_on(
        keyed_df.drop("item"), components, on="digest", how="left", few_matches=True
    )
    component_id = coalesce("component_id", "id")
    return labelled_df.select(
        col("id").alias(id_column),
        expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _make_cosine_verifier(min_cosine: float, vectors: pa.ChunkedArray):
    unit_vectors = _to_unit_vectors(vectors)
    batch_size = max(_MAX_BATCH_ELEMENTS // 16 // unit_vectors.shape[1], 1)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cosines = np.empty(len(left))
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            cosines[batch] = np.einsum(
                "ij,ij->i", unit_vectors[left[batch]], unit_vectors[right[batch]]
            )
        return cosines >= min_cosine

    return is_similar


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix with L2-normalised rows, zero-padding shorter vectors."""
    values, offsets = elements_of(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    return _l2_normalise(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
