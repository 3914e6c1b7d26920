"""Fleet coverage queries, computed directly from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.fleet import network, pickups
from meterhouse.sources.inputs import read_trips


def zone_attraction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by PageRank over the trip graph."""
    return network.attraction_rank(read_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between each pair of connected areas."""
    return network.compute_shortest_travel_times(read_trips(spark, data_dir))


def service_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into dispatch districts with a high share of internal trips."""
    return network.districts(read_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of high pickup density on a fine grid."""
    return pickups.find_hotspots(read_trips(spark, data_dir))


def stand_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose twelve taxi stand locations by clustering pickups."""
    return pickups.stands(read_trips(spark, data_dir))
