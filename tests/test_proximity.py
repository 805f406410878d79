"""Test proximity search and connected components against brute force. Small leaf and chunk sizes force splitting."""

import math
import random
from collections import defaultdict

import pytest

from skyledger.operators.components import connected_components
from skyledger.operators.proximity import ProximitySearch
from skyledger.workspace import materialize
from tests.comparison import assert_same_rows

RADIUS_KM = 10


def great_circle_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(hav))


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        component_a = component_by_node.setdefault(a, {a})
        component_b = component_by_node.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            component_by_node.update(dict.fromkeys(component_b, component_a))
    return {frozenset(members) for members in component_by_node.values()}


def make_points_df(spark, positions):
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    return materialize(
        spark.createDataFrame(rows, "point bigint, lat double, lon double").coalesce(2)
    )


@pytest.fixture(scope="module")
def positions():
    rng = random.Random(5)

    def make_cluster(lat, lon, span_degrees, size):
        points = [
            (lat + rng.uniform(0, span_degrees), lon + rng.uniform(0, span_degrees))
            for _ in range(size)
        ]
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]

    polar = [(90 - rng.uniform(0, 0.2), rng.uniform(-180, 180)) for _ in range(30)]
    borderline = (
        make_cluster(10, 10, 0.002, 60)
        + make_cluster(10.0915, 10, 0.002, 60)
        + make_cluster(9.9078, 10, 0.002, 30)
    )
    return (
        make_cluster(-20, 179.8, 0.5, 90)
        + make_cluster(50, 5, 2, 50)
        + polar
        + borderline
        + [(0.0, 0.0)] * 7
    )


@pytest.fixture(scope="module")
def pairs(positions):
    points = list(enumerate(positions))
    all_pairs = [
        (a, b, great_circle_km(pos_a, pos_b))
        for a, pos_a in points
        for b, pos_b in points
    ]
    return [pair for pair in all_pairs if pair[2] <= RADIUS_KM]


@pytest.fixture(scope="module")
def search(spark, positions):
    return ProximitySearch(
        make_points_df(spark, positions), RADIUS_KM, points_per_leaf=6
    )


def test_nearest_neighbours_match_brute_force(search, positions, pairs):
    sorted_pairs = sorted(pairs, key=lambda pair: (pair[2], pair[1]))
    expected = [
        pair
        for origin in range(len(positions))
        for pair in [p for p in sorted_pairs if p[0] == origin][:4]
    ]
    assert_same_rows(
        search.nearest(search.points, 4).select("origin", "point", "distance_km"),
        expected,
    )


def test_cover_contains_each_neighbour_exactly_once(search, pairs):
    cover = search.cover(search.points)
    assert_same_rows(
        cover.reach.join(cover.members, "cell").select("origin", "point"),
        [pair[:2] for pair in pairs],
    )


def test_links_produce_same_components_as_all_pairs(search, pairs):
    assert reference_components(search.links().collect()) == reference_components(
        pair[:2] for pair in pairs
    )


def test_dense_cluster_avoids_quadratic_pair_explosion(spark):
    rng = random.Random(6)
    dense_df = make_points_df(
        spark, [(48 + rng.random() / 100, 11 + rng.random() / 100) for _ in range(2000)]
    )
    assert (
        ProximitySearch(dense_df, RADIUS_KM).cover(dense_df).reach.count() <= 8 * 2000
    )
    assert ProximitySearch(dense_df, RADIUS_KM).links().count() <= 2 * 2000


def test_connected_components_handles_chains_stars_and_random_edges(spark):
    rng = random.Random(8)
    chain_edges = [(n, n + 1) for n in range(1500)]
    star_edges = [(5000, leaf) for leaf in range(4500, 5500)]
    random_edges = [
        (rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(500)
    ]
    edges = chain_edges + star_edges + random_edges + [(2**63 - 1, -(2**63))]
    rng.shuffle(edges)
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_chunk=64
    ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )
    assert len(labels) == sum(map(len, reference_components(edges)))
