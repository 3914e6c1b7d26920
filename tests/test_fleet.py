"""Tests for graph and clustering algorithms against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from meterhouse.fleet import network, pickups, queries
from meterhouse.operators.communities import detect_communities
from meterhouse.operators.graphs import connected_components, page_rank, shortest_paths
from meterhouse.schemas import ROUTE_KEYS
from meterhouse.sources.inputs import read_trips
from tests.support import make_fact_df, collect_rows, make_df, make_trip, write_inputs


def make_route_trips(spark, routes):
    invalid_trips = [
        make_trip("no-dropoff", pickup=1),
        make_trip("no-start", None, pickup=77, dropoff=78),
    ]
    return make_fact_df(
        spark,
        [*(make_trip("t", pickup=a, dropoff=b) for a, b in routes), *invalid_trips],
    )


def make_pickup_trips(spark, points):
    invalid_trips = [
        make_trip("no-fix", latitude=0, longitude=0),
        make_trip("half", latitude=1),
    ]
    return make_fact_df(
        spark,
        [
            *(make_trip("t", latitude=lat, longitude=lon) for lat, lon in points),
            *invalid_trips,
        ],
    )


def neighbourhood_routes(seed: int) -> list[tuple[int, int]]:
    """Generate routes within four communities of five areas, plus some between any two areas."""
    rng = random.Random(seed)
    local_routes = [
        tuple(rng.sample(range(start, start + 5), 2))
        for start in rng.choices([0, 5, 10, 15], k=200)
    ]
    return local_routes + [tuple(rng.sample(range(20), 2)) for _ in range(60)]


GRAPHS = {
    "dead-end": [(1, 2)],
    "loops-and-islands": [(-1, 2), (2, -1), (2, 2), (3, 2), (3, 9), (3, 9), (5, 5)],
    "city": neighbourhood_routes(1),
}


def modularity(routes, labels: dict) -> float:
    degrees = Counter(labels[area] for route in routes for area in route)
    internal_edges = sum(labels[a] == labels[b] for a, b in routes)
    return internal_edges / len(routes) - sum(
        (n / (2 * len(routes))) ** 2 for n in degrees.values()
    )


def stationary_distribution(routes) -> dict[int, float]:
    """Compute reference PageRank scores as the stationary distribution of a damped random walk."""
    areas = sorted({area for route in routes for area in route})
    route_counts = Counter(routes)
    adjacency = np.array([[route_counts[a, b] for b in areas] for a in areas])
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(areas)
    )
    return dict(
        zip(
            areas,
            np.linalg.matrix_power(0.85 * transitions + 0.15 / len(areas), 500)[0],
        )
    )


@pytest.mark.parametrize("routes", GRAPHS.values(), ids=GRAPHS)
def test_attraction_rank_matches_stationary_distribution(spark, routes):
    expected = stationary_distribution(routes)
    departures, arrivals = (Counter(areas) for areas in zip(*routes))
    actual = collect_rows(network.attraction_rank(make_route_trips(spark, routes)))
    assert [row[:3] for row in actual] == [
        (area, departures[area], arrivals[area]) for area in expected
    ]
    assert {row[0]: row[3] for row in actual} == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("routes", GRAPHS.values(), ids=GRAPHS)
def test_page_rank_treats_weights_as_repeated_edges(spark, routes):
    weighted_edges = [(*route, count) for route, count in Counter(routes).items()]
    ranks_df = page_rank(
        make_df(spark, "src int, dst int, weight bigint", weighted_edges)
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        stationary_distribution(routes), abs=1e-10
    )


def test_each_long_chain_forms_one_connected_component(spark):
    shuffled_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        (-1, -2),
        (-2, -1),
        (7, 7),
        (500, 500),
    ]
    actual = dict(
        collect_rows(connected_components(make_df(spark, "src int, dst int", edges)))
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 160), 100
    ) | {-1: -2}


def test_shortest_paths_of_any_length_minimise_cost_then_hops(spark):
    edges = [(n, n + 1, 1) for n in range(11)]
    edges += [(0, 2, 2), (3, 9, 50), (6, 4, 1), (20, 21, 2**31 - 1)]
    expected = {(src, dst): (cost, 1) for src, dst, cost in edges}
    for via in range(22):
        incoming = [(src, path) for (src, dst), path in expected.items() if dst == via]
        outgoing = [(dst, path) for (src, dst), path in expected.items() if src == via]
        for src, in_path in incoming:
            for dst, out_path in outgoing:
                candidate = (in_path[0] + out_path[0], in_path[1] + out_path[1])
                if src != dst:
                    expected[src, dst] = min(
                        candidate, expected.get((src, dst), candidate)
                    )
    actual = collect_rows(
        shortest_paths(make_df(spark, "src int, dst int, cost int", edges))
    )
    assert {row[:2]: row[2:] for row in actual} == expected


def test_districts_match_greedy_modularity_merging(spark):
    routes = neighbourhood_routes(3)
    labels = {area: area for area in range(20)}
    while True:
        pairs = combinations(sorted(set(labels.values())), 2)
        candidates = [
            {area: a if label == b else label for area, label in labels.items()}
            for a, b in pairs
        ]
        best = max(
            [labels, *candidates], key=lambda candidate: modularity(routes, candidate)
        )
        if best is labels:
            break
        labels = best
    degrees = Counter(area for route in routes for area in route)
    actual = collect_rows(
        network.districts(make_route_trips(spark, [*routes, (3, 3), (50, 50)]))
    )
    assert actual == [(area, labels[area], degrees[area]) for area in range(20)]


def test_detects_planted_communities_regardless_of_partitioning(spark):
    routes = neighbourhood_routes(4)
    edges_df = make_df(
        spark, "src int, dst int, weight bigint", [(*route, 1) for route in routes]
    )
    actual = dict(collect_rows(detect_communities(edges_df), "node", "community"))
    assert (
        dict(
            collect_rows(
                detect_communities(edges_df.repartition(3)), "node", "community"
            )
        )
        == actual
    )
    planted_labels = {area: area - area % 5 for area in range(20)}
    assert modularity(routes, actual) >= 0.95 * modularity(routes, planted_labels)
    assert all(actual[label] == label <= area for area, label in actual.items())


def merge_districts_sequentially(routes) -> dict:
    labels = {area: area for route in routes for area in route}
    while True:
        degrees = Counter(labels[area] for route in routes for area in route)
        edge_counts = Counter(tuple(sorted((labels[a], labels[b]))) for a, b in routes)
        merges = [
            (degrees[a] * degrees[b] - 2 * len(routes) * n, a, b)
            for (a, b), n in edge_counts.items()
        ]
        loss, target, source = min(
            (merge for merge in merges if merge[1] != merge[2]), default=(0, 0, 0)
        )
        if loss >= 0:
            return labels
        labels = {
            area: target if label == source else label for area, label in labels.items()
        }


def hub_routes() -> list[tuple[int, int]]:
    """Generate neighbourhood routes plus an airport hub that receives a third of all trips."""
    return neighbourhood_routes(5) + [(area % 20, 99) for area in range(130)]


@pytest.mark.parametrize(
    "routes",
    [hub_routes(), [*pairwise(range(30)), (29, 0)], None],
    ids=["hub", "ring", "sample"],
)
def test_named_queries_meet_accuracy_bounds(spark, test_data, tmp_path, routes):
    if routes is None:
        data_dir = str(test_data / "sf0.01")
        routes = collect_rows(read_trips(spark, data_dir).select(*ROUTE_KEYS).dropna())
        scores = dict(
            collect_rows(
                queries.zone_attraction_rank(spark, data_dir), "community_area", "score"
            )
        )
        assert scores == pytest.approx(stationary_distribution(routes), abs=1e-10)
    else:
        staged = [make_trip(n, pickup=a, dropoff=b) for n, (a, b) in enumerate(routes)]
        data_dir = write_inputs(tmp_path, stg_trips=staged)
    inter_area_routes = [(a, b) for a, b in routes if a != b]
    actual = dict(
        collect_rows(
            queries.service_districts(spark, data_dir), "community_area", "district"
        )
    )
    baseline = modularity(
        inter_area_routes, merge_districts_sequentially(inter_area_routes)
    )
    assert modularity(inter_area_routes, actual) >= 0.95 * baseline


def test_stands_are_cluster_centroids_with_lower_cost_than_busiest_points(spark):
    rng = random.Random(6)
    locations = [
        (round(rng.gauss(36, 0.1), 4), round(rng.gauss(-43, 0.1), 4)) for _ in range(60)
    ]
    points = rng.choices(locations, range(60), k=1500)
    actual = collect_rows(pickups.stands(make_pickup_trips(spark, points)))
    stands = [(lat, lon) for _, lat, lon, _ in actual]
    assert [row[0] for row in actual] == list(range(1, 13)) and stands == sorted(stands)

    def find_nearest(point, centroids):
        return min(centroids, key=lambda centroid: math.dist(centroid, point))

    for stand, (*_, trip_count) in zip(stands, actual):
        cluster = [point for point in points if find_nearest(point, stands) == stand]
        assert (
            len(cluster) == trip_count
            and math.dist(np.mean(cluster, axis=0), stand) <= 0.001
        )

    def compute_cost(centroids):
        return sum(
            math.dist(point, find_nearest(point, centroids)) ** 2 for point in points
        )

    assert compute_cost(stands) < compute_cost(
        [point for point, _ in Counter(sorted(points)).most_common(12)]
    )
    assert (
        collect_rows(pickups.stands(make_pickup_trips(spark, points[::-1]))) == actual
    )


def test_one_stand_per_distinct_point_when_fewer_points_than_clusters(spark):
    actual = collect_rows(
        pickups.stands(make_pickup_trips(spark, [(1, 2), (0, 5), (1, 2)]))
    )
    assert actual == [(1, 0, 5, 1), (2, 1, 2, 2)]


@pytest.mark.parametrize(
    "analysis", [network.attraction_rank, network.districts, pickups.stands]
)
def test_result_is_empty_without_valid_trips(spark, analysis):
    assert analysis(make_route_trips(spark, [])).isEmpty()
