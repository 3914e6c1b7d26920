"""Sandbox runs of the streaming jobs, each replaying a full input table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import (
    HOURLY_KPIS,
    PAYMENT_KPIS,
    STAGING,
    START_COLUMN,
    TRIP_FIELDS,
)
from meterhouse.sources.inputs import read_trips
from meterhouse.sources.trial import SANDBOX_RUN_TIME, create_sandbox_warehouse
from meterhouse.streaming import ingest, kpis, monitors
from meterhouse.streaming.running import replay_input


def stream_ingest_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all published records into staging and return the staged trips."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "stg_trips")
    feed = replay_input(spark, data_dir, "trip_feed")
    ingest.start_ingest(
        feed, warehouse, clock=lambda: SANDBOX_RUN_TIME
    ).awaitTermination()
    return warehouse.read(STAGING).select(*TRIP_FIELDS)


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged trips and return the resulting hourly KPI table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    required_columns = [START_COLUMN, "trip_seconds", "trip_miles", "trip_total"]
    staged = replay_input(spark, data_dir, "stg_trips", required_columns)
    kpis.start_hourly_kpis(staged, warehouse).awaitTermination()
    return warehouse.read(HOURLY_KPIS)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per pickup area in sliding one-hour windows."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    required_columns = [START_COLUMN, "pickup_community_area", "trip_total"]
    staged = replay_input(spark, data_dir, "stg_trips", required_columns)
    kpis.start_zone_demand(staged, warehouse).awaitTermination()
    return warehouse.read(kpis.ZONE_DEMAND)


def stream_corrected_payment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment KPIs computed from the latest version of each trip."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    deliveries = replay_input(spark, data_dir, "raw_trips")
    kpis.start_payment_kpis(deliveries, warehouse).awaitTermination()
    return warehouse.read(PAYMENT_KPIS)


def stream_premium_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each record whose total exceeds its pickup area's historical P99."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    deliveries = replay_input(spark, data_dir, "raw_trips")
    history_df = read_trips(spark, data_dir)
    monitors.start_premium_alerts(deliveries, history_df, warehouse).awaitTermination()
    return warehouse.read(monitors.PREMIUM_ALERTS).drop("received_at")


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of late and undated records per dataset and publication date."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    feed = replay_input(spark, data_dir, "trip_feed")
    monitors.start_feed_lateness(feed, warehouse).awaitTermination()
    return warehouse.read(monitors.FEED_LATENESS)
