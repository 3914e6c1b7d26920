"""Graph analysis of city areas. Trips are aggregated to one edge per route before iterating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.operators.communities import detect_communities
from meterhouse.operators.fact import filter_trips_with_route
from meterhouse.operators.graphs import page_rank, shortest_paths
from meterhouse.operators.quantiles import MEDIAN, group_quantile
from meterhouse.schemas import ROUTE_KEYS
from meterhouse.scratch import materialize


def _count_trips_by_route(trips: DataFrame) -> DataFrame:
    return (
        filter_trips_with_route(trips)
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("src", "dst", "weight")
    )


def attraction_rank(trips: DataFrame) -> DataFrame:
    """Compute each area's PageRank, departures and arrivals.

    The rank is the long-run share of time in an area for a cab that picks up at its last dropoff.
    """
    routes = materialize(_count_trips_by_route(trips))
    endpoints = routes.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, out, back)"
    )
    traffic = endpoints.groupBy("node").agg(
        expr("sum(out) AS departures"), expr("sum(back) AS arrivals")
    )
    return traffic.join(page_rank(routes), "node").withColumnRenamed(
        "node", "community_area"
    )


def compute_shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest direct or multi-hop travel time between all connected area pairs.

    Each route with at least ``min_trips`` trips of positive duration becomes an edge, weighted by
    their median duration.
    """
    valid_trips = filter_trips_with_route(trips).filter(
        f"trip_seconds > 0 AND {' <> '.join(ROUTE_KEYS)}"
    )
    routes = group_quantile(valid_trips, ROUTE_KEYS, "trip_seconds", MEDIAN, "cost")
    edges = routes.filter(f"observations >= {min_trips}").select(*ROUTE_KEYS, "cost")
    edges = materialize(edges.toDF("src", "dst", "cost"))
    direct_times = edges.withColumnRenamed("cost", "direct_seconds")
    paths = shortest_paths(edges).join(direct_times, ["src", "dst"], "left")
    return paths.selectExpr(
        "src AS from_area",
        "dst AS to_area",
        "cost AS best_seconds",
        "legs",
        "direct_seconds",
    )


def districts(trips: DataFrame) -> DataFrame:
    """Group areas into districts by community detection, labelling each by its lowest area id."""
    return detect_communities(_count_trips_by_route(trips)).selectExpr(
        "node AS community_area", "community AS district", "degree AS trip_ends"
    )
