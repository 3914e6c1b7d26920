"""Deterministic weighted k-means over geographic coordinates.

MLlib's random initialization depends on partitioning. This implementation initializes from the
highest-weight points, so the result is never worse than those centres, and sums in exact decimals.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from meterhouse.scratch import materialize

# Points around each centre are binned into microclusters by angle and log2 of squared distance.
# Stored coordinates span 70 doublings, so a centre has fewer than 10,000 microclusters.
_DIRECTIONS = 64
_RINGS_PER_DOUBLING = 2


class Cluster(NamedTuple):
    latitude: float
    longitude: float
    weight: int


def k_means(positions: DataFrame, k: int, tolerance: float) -> list[Cluster]:
    """Return up to ``k`` clusters of distinct ``latitude``/``longitude`` rows with a ``weight``.

    Clusters are sorted by centre, distance ties go to the earlier centre, and a cluster's weight
    is the total of its assigned points. Each iteration assigns all points in Spark and aggregates
    them into microclusters. Reassigning those on the driver avoids most further Spark passes.
    Iteration stops when every centre is within ``tolerance`` of the weighted mean of its points.
    """
    points = materialize(positions)
    centres = _take_initial_centres(points, desc("weight"), k)
    while centres:
        assigned = _assign_nearest_centre(points, centres)
        labels, coords, weights = _aggregate_microclusters(assigned)
        centroids = _compute_centroids(labels, coords, weights)
        if len(centroids) < len(centres):
            farthest_points = _take_initial_centres(
                assigned, desc("nearest.distance"), len(centres) - len(centroids)
            )
            centres = sorted(
                [*(centres[index] for index in set(labels)), *farthest_points]
            )
        elif np.linalg.norm(centroids - centres, axis=1).max() <= tolerance:
            return [
                Cluster(*centre, int(weights[labels == label].sum()))
                for label, centre in enumerate(centres)
            ]
        else:
            centres = sorted(_refine_centres(centroids, coords, weights).tolist())
    return []


def _take_initial_centres(
    points: DataFrame, order: Column, count: int
) -> list[list[float]]:
    rows = points.orderBy(order, "latitude", "longitude").limit(count).collect()
    return sorted([float(row.latitude), float(row.longitude)] for row in rows)


def _assign_nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    def build_distance_struct(index: int, latitude: float, longitude: float) -> str:
        dy = f"(y - {latitude!r}D)"
        dx = f"(x - {longitude!r}D)"
        return f"""named_struct('distance', {dy} * {dy} + {dx} * {dx},
            'centre', {index}, 'north', {dy}, 'east', {dx})"""

    distance_structs = ", ".join(
        build_distance_struct(index, *centre) for index, centre in enumerate(centres)
    )
    with_xy = points.selectExpr("*", "double(latitude) AS y", "double(longitude) AS x")
    return with_xy.selectExpr("*", f"array_min(array({distance_structs})) AS nearest")


def _aggregate_microclusters(
    assigned: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect each microcluster's cluster label, centroid and weight in deterministic order."""
    angle_bin = f"floor(atan2(nearest.north, nearest.east) / pi() * {_DIRECTIONS // 2})"
    distance_bin = f"floor(log2(nearest.distance) * {_RINGS_PER_DOUBLING})"
    microclusters = assigned.groupBy(
        "nearest.centre", expr(angle_bin), expr(distance_bin)
    ).agg(
        expr("double(sum(latitude * weight)) / sum(weight) AS y"),
        expr("double(sum(longitude * weight)) / sum(weight) AS x"),
        expr("sum(weight) AS weight"),
    )
    labels, y, x, weights = zip(
        *sorted(microclusters.select("centre", "y", "x", "weight").collect())
    )
    return np.array(labels), np.column_stack([y, x]), np.array(weights)


def _compute_centroids(
    labels: np.ndarray, coords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    masks = (labels == label for label in np.unique(labels))
    return np.array(
        [np.average(coords[mask], axis=0, weights=weights[mask]) for mask in masks]
    )


def _refine_centres(
    centres: np.ndarray, coords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on microclusters until the cost stops falling or a cluster is empty."""
    cost = np.inf
    while True:
        distances = ((coords[:, None] - centres) ** 2).sum(axis=2)
        new_centres = _compute_centroids(distances.argmin(axis=1), coords, weights)
        new_cost = distances.min(axis=1) @ weights
        if len(new_centres) < len(centres) or new_cost >= cost:
            return centres
        centres, cost = new_centres, new_cost
