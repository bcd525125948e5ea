import random

import pytest

from parcelworth.llm.components import find_roots
from parcelworth.sources.tables import create_small_dataframe
from tests.llm.support import expected_component_ids


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_finds_roots_of_chain_star_and_random_graphs_across_partitions(
    spark, like_a_cluster, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(0)
    nodes = rng.sample(range(-1_000, 1_000), 240)
    edges = list(zip(nodes[:39], nodes[1:40]))
    edges += [(max(nodes[40:140]), node) for node in nodes[40:140]]
    edges += [tuple(rng.choices(nodes[140:], k=2)) for _ in range(60)]
    undirected_edges = {frozenset(edge) for edge in edges}
    expected_roots = expected_component_ids(
        nodes, lambda a, b: frozenset((nodes[a], nodes[b])) in undirected_edges
    )

    actual = find_roots(
        create_small_dataframe(spark, edges, "node long, parent long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in zip(nodes, expected_roots) if pair[0] != pair[1]
    )
