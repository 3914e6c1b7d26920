"""Trip volume and revenue by pickup location, dropoff location and route."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from meterhouse.functions.arithmetic import cast_money, safe_divide
from meterhouse.functions.metrics import metrics
from meterhouse.operators.fact import (
    explode_trip_endpoints,
    filter_trips_with_route,
    explode_trip_zones,
)
from meterhouse.operators.ordering import top_n_per_group
from meterhouse.operators.quantiles import (
    MEDIAN,
    P99,
    group_quantile,
    quantile,
    rank_values,
)
from meterhouse.operators.totals import roll_up, sum_measures, aggregate_totals
from meterhouse.schemas import ROUTE_KEYS
from meterhouse.scratch import materialize_lookup, materialize

ZONE_KEYS = ("zone_type", "community_area")


def top_zones(by_zone: DataFrame, count: int = 10) -> DataFrame:
    """Return the top pickup and top dropoff areas by trip count; ties go to the lower area code."""
    order = [desc("trips"), "community_area"]
    busiest_zones = top_n_per_group(
        roll_up(by_zone, ZONE_KEYS), ["zone_type"], order, count, "zone_rank"
    )
    return busiest_zones.select(
        "zone_type", "zone_rank", "community_area", "trips", "revenue_total"
    )


def zone_average_ticket(by_zone: DataFrame) -> DataFrame:
    """Compute revenue per trip for each pickup area and each dropoff area."""
    return roll_up(by_zone, ZONE_KEYS).select(
        *ZONE_KEYS, "trips", "revenue_total", *metrics("avg_ticket")
    )


def centroid_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by exact pickup and dropoff centroid."""
    endpoints = explode_trip_endpoints(
        trips, latitude="centroid_latitude", longitude="centroid_longitude"
    )
    return aggregate_totals(endpoints, ["zone_type", "latitude", "longitude"])


def premium_zones(trips: DataFrame) -> DataFrame:
    """Compute each area's share of trips above the overall P99 and its lift within its zone type."""
    priced_trips = trips.filter("trip_total IS NOT NULL")
    p99 = (
        group_quantile(priced_trips, [], "trip_total", P99, "p99")
        .select("p99")
        .scalar()
    )
    flagged = explode_trip_zones(
        priced_trips.withColumn("premium", col("trip_total") > p99)
    )
    zone_totals = flagged.groupBy(*ZONE_KEYS).agg(
        expr("count(*) AS trips"),
        expr("count_if(premium) AS premium_trips"),
        expr("sum(trip_total) FILTER (WHERE premium) AS premium_revenue"),
    )
    share = safe_divide("premium_trips", "trips")
    zone_type_window = "OVER (PARTITION BY zone_type)"
    baseline_share = safe_divide(
        f"sum(premium_trips) {zone_type_window}", f"sum(trips) {zone_type_window}"
    )
    return zone_totals.selectExpr(
        *ZONE_KEYS,
        "trips",
        "premium_trips",
        f"{cast_money('coalesce(premium_revenue, 0)')} AS premium_revenue",
        f"{share} AS premium_share",
        f"{safe_divide(share, baseline_share)} AS lift",
    )


def route_overcharges(
    trips: DataFrame, factor: int = 3, min_trips: int = 5
) -> DataFrame:
    """Return the trips whose total exceeds ``factor`` times the median for their route."""
    charged_trips = filter_trips_with_route(trips).filter("trip_total > 0")
    route_medians = group_quantile(
        charged_trips, ROUTE_KEYS, "trip_total", MEDIAN, "route_median"
    )
    baselines = materialize_lookup(route_medians.filter(f"observations >= {min_trips}"))
    overcharges = charged_trips.join(baselines, list(ROUTE_KEYS)).filter(
        f"trip_total > {factor} * route_median"
    )
    return overcharges.selectExpr(
        "trip_id",
        "company",
        *ROUTE_KEYS,
        "trip_total",
        "route_median",
        "observations AS route_trips",
        "CAST(trip_total - route_median AS DECIMAL(10,2)) AS excess",
    )


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue, median duration and net flow per origin-destination pair."""
    with_duration = filter_trips_with_route(trips).selectExpr(
        "*", "if(trip_seconds > 0, trip_seconds, NULL) AS seconds"
    )
    counts = materialize(aggregate_totals(with_duration, [*ROUTE_KEYS, "seconds"]))
    ranked = rank_values(
        counts.selectExpr("*", "trips AS frequency"), ROUTE_KEYS, "seconds"
    )
    routes = ranked.groupBy(*ROUTE_KEYS).agg(
        *sum_measures(counts), quantile("seconds", MEDIAN).alias("median_seconds")
    )
    pickup, dropoff = ROUTE_KEYS
    pair_window = (
        f"PARTITION BY least({pickup}, {dropoff}), greatest({pickup}, {dropoff})"
    )
    return_trips = (
        f"if({pickup} = {dropoff}, trips, sum(trips) OVER ({pair_window}) - trips)"
    )
    return routes.selectExpr("*", f"{return_trips} AS return_trips").selectExpr(
        *ROUTE_KEYS,
        "trips",
        "revenue_total",
        f"{safe_divide('trips', f'sum(trips) OVER (PARTITION BY {pickup})')} AS origin_share",
        "return_trips",
        "trips - return_trips AS net_trips",
        "median_seconds",
    )
