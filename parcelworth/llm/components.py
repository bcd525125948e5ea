"""Distributed connected components for graphs of any size and topology.

Each iteration has two steps, following Kiveris et al. (2014). First, each task contracts the edges
in its partition into stars rooted at their smallest node. Then every edge to a node is redirected
to that node's smallest neighbour. The iteration count is logarithmic in the length of the longest
chain, and neither step has to hold all edges of a node or component in memory at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from parcelworth.operators.joins import join_on
from parcelworth.sources.storage import ScratchTable, materialize_parquet


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to `nodes`: the minimum `first_id` in each node's connected component.

    `nodes` has one row per `node` (a long), and each row of `edges` links a `node` to a `parent`.
    """
    with_roots = nodes.join(find_roots(edges), "node", "left")
    members = materialize_parquet(
        with_roots.withColumn("parent", coalesce("parent", "node")), "members"
    )
    component_ids = members.groupBy("parent").agg(
        F.min("first_id").alias("component_id")
    )
    return join_on(members, component_ids, on="parent", few_matches=True).drop("parent")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return one row per non-root `node`, with the smallest node in its component as `parent`."""
    current_edges = edges.filter("node != parent").select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    prev_forest = None
    while True:
        sorted_edges = current_edges.repartition("node").sortWithinPartitions("node")
        forest = ScratchTable(
            sorted_edges.mapInArrow(_contract_edges, "node long, parent long"), "forest"
        )
        if prev_forest:
            prev_forest.discard()
        if _is_star_forest(forest.rows):
            return forest.rows
        current_edges = _jump_to_grandparents(forest.rows)
        prev_forest = forest


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets at both ends of each edge, labelling each set with its smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges, sorted by node, into stars with the same connectivity."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [carryover, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        nodes, node_indices = np.unique(edges, return_inverse=True)
        roots = nodes[merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
        star_edges = np.stack([nodes, roots])[:, nodes != roots]
        # Carry over the last node's edge, since that node may have more edges in the next batch.
        carryover = star_edges[:, -1:]
        yield pa.record_batch(list(star_edges[:, :-1]), ["node", "parent"])
    yield pa.record_batch(list(carryover), ["node", "parent"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0


def _jump_to_grandparents(edges: DataFrame) -> DataFrame:
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = join_on(edges, min_parents, on="parent", how="left", few_matches=True)
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))
