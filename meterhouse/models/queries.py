"""Queries that train and evaluate the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models.anomalies import score_trips
from meterhouse.models.forecast import store_forecast
from meterhouse.models.training import TripModel, train
from meterhouse.models.trip_models import (
    DURATION_MODEL,
    FARE_MODEL,
    TIP_MODEL,
    compute_tipping_benchmark,
)
from meterhouse.sources.inputs import read_staged, read_trips
from meterhouse.sources.trial import create_sandbox_warehouse

# Sandbox runs train on trips before this date and use the rest as the holdout set.
CUTOFF = date(2024, 3, 18)


def _predict_holdout(
    spark: SparkSession, data_dir: str, model: TripModel, cutoff: date
) -> DataFrame:
    return train(
        model,
        read_trips(spark, data_dir),
        cutoff,
        create_sandbox_warehouse(spark, data_dir),
    )


def fare_model(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Return actual holdout fares and the predictions of the fitted tariff."""
    return _predict_holdout(spark, data_dir, FARE_MODEL, cutoff).select(
        "trip_id", "fare", "predicted_fare"
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return actual holdout durations and predictions based on distance, location and time."""
    scored = _predict_holdout(spark, data_dir, DURATION_MODEL, cutoff)
    return scored.select("trip_id", "trip_seconds", "predicted_seconds")


def tip_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return whether each holdout trip was tipped and its predicted tip probability."""
    scored = _predict_holdout(spark, data_dir, TIP_MODEL, cutoff)
    return scored.selectExpr(
        "trip_id", "company", "tips > 0 AS tipped", "tip_probability"
    )


def company_tipping_benchmark(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare each company's tipped holdout trips with the number expected for its trip mix."""
    return compute_tipping_benchmark(
        _predict_holdout(spark, data_dir, TIP_MODEL, cutoff)
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return two weeks of forecast and actual hourly pickups per area."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    return store_forecast(read_trips(spark, data_dir), cutoff, warehouse).drop(
        "baseline"
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score and classification, such as error or premium ride."""
    return score_trips(read_staged(spark, data_dir))
