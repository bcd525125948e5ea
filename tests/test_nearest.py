import math
import random

import pytest

from parcelworth.operators import nearest
from parcelworth.operators.nearest import find_nearest_targets
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows

RADIUS = 100.0


def random_points(rng, count: int, mean: float, stddev: float) -> list[tuple]:
    return [
        (rng.gauss(mean, stddev), rng.gauss(mean, stddev), rng.randrange(2))
        for _ in range(count)
    ]


def brute_force_nearest(sites, targets, k: int) -> list[tuple]:
    neighbors = []
    for x, y, group in set(sites):
        distances = sorted(
            (
                math.sqrt(
                    (x - target_x) * (x - target_x) + (y - target_y) * (y - target_y)
                ),
                target_id,
            )
            for target_id, (target_x, target_y, target_group) in enumerate(targets)
            if target_group == group
        )
        neighbors += [
            (x, y, group, target_id, dist)
            for dist, target_id in distances[:k]
            if dist <= RADIUS
        ]
    return neighbors


def check(spark, sites, targets, k: int = 3, **options) -> None:
    schema = "x double, y double, group int"
    target_rows = [(*target, target_id) for target_id, target in enumerate(targets)]
    dfs = create_small_dataframe(spark, sites, schema), create_small_dataframe(
        spark, target_rows, f"{schema}, number int"
    )
    actual = find_nearest_targets(*dfs, "number", k, RADIUS, **options)
    assert_same_rows(actual, brute_force_nearest(sites, targets, k))


@pytest.mark.parametrize("crowded_above", [30, 10_000])
def test_sparse_sites_around_dense_cluster(spark, crowded_above):
    rng = random.Random(2)
    targets = random_points(rng, 400, 20, 2) + random_points(rng, 40, 0, 300)
    sites = (
        random_points(rng, 150, 0, 150) + random_points(rng, 50, 20, 3) + targets[:10]
    )
    check(spark, sites, targets, crowded_above=crowded_above)


def test_points_skewed_to_one_location(spark, like_a_cluster):
    rng = random.Random(3)
    points = random_points(rng, 200, 0, 40) + [(16.0, -32.0, 0)] * 100
    check(spark, points, points)


def test_ties_radius_boundary_and_extreme_coordinates(spark):
    boundary_targets = [
        (60.0, 80.0, 0),
        (-100.0, 0.0, 0),
        (0.0, 100.0, 0),
        (80.0, -60.0, 0),
    ]
    extreme_targets = [(1e300 * factor, 1.0, 0) for factor in (1, 1, 2, 3)]
    sites = [(0.0, 0.0, 0), (0.0, 0.0, 1), (1e300, 0.0, 0), (5e3, 5e3, 0)]
    check(spark, sites, [(100.000001, 0.0, 0), *boundary_targets, *extreme_targets])


def test_fewer_targets_than_requested(spark):
    check(spark, [(0.0, 0.0, 0)], [(-3.0, 4.0, 0)])


def test_uniform_targets_avoid_pairwise_join(spark, like_a_cluster, monkeypatch):
    monkeypatch.delattr(nearest, "_drop_out_of_reach")
    rng = random.Random(4)
    targets = [(x * 3.0, y * 3.0, 0) for x in range(-10, 11) for y in range(-10, 11)]
    sites = [(rng.uniform(-25, 25), rng.uniform(-25, 25), 0) for _ in range(200)]
    check(spark, sites + sites[:9] + targets[200:210], targets)


def test_finds_nearer_target_outside_adjacent_cells(spark):
    corner_targets = [(7.9, 7.9, 0), (7.9, 3.9, 0), (3.9, 7.9, 0)]
    check(spark, [(0.1, 0.1, 0), (7.0, 7.0, 0)], [*corner_targets, (-8.1, 0.1, 0)])
