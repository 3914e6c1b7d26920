"""Hourly pickup demand forecasts by community area."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, weekday

from meterhouse.models.training import evaluate_holdout, publish_report
from meterhouse.operators.totals import aggregate_totals
from meterhouse.scratch import materialize
from meterhouse.sources.warehouse import Warehouse

# Half-life of the exponential decay applied to historical days.
HALF_LIFE_DAYS = 28

# Prior strength: at this many trips, an area's hourly pattern has the same weight as the city's.
_PRIOR_TRIPS = 40

# Weight of the other weekdays in a weekday's level, which provides a fallback for unseen weekdays.
_OTHER_WEEKDAY_WEIGHT = 1 / 128

# Demand above this multiple of the hour's 90th percentile is treated as a one-off surge.
_SURGE_FACTOR = 3

_BASELINE_DAYS = 28


def forecast_demand(trips: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Forecast hourly pickups for ``days`` days in each area with pickups before ``start_date``.

    The forecast is the recent citywide level for the weekday and hour, multiplied by the area's
    share of that hour. Rows also include ``actual_trips`` and a flat ``baseline`` from the last
    four weeks.
    """
    area_trips = trips.filter("pickup_community_area IS NOT NULL")
    area_trips = area_trips.withColumnRenamed("pickup_community_area", "community_area")
    key_columns = ["community_area", "dt", "hour"]
    counts = materialize(
        aggregate_totals(area_trips, key_columns).drop("revenue_total")
    )
    age_expr = f"datediff(DATE '{start_date}', dt)"
    # Round weights to binary fractions so that sums are exact regardless of summation order.
    weight_expr = f"rint(1 + 4096 * pow(0.5, {age_expr} / {HALF_LIFE_DAYS})) / 4096"
    raw_history = counts.selectExpr(
        "*", f"{age_expr} AS age", f"{weight_expr} AS weight"
    ).filter("age > 0")
    history = materialize(_dampen_surges(raw_history))

    horizon_expr = f"explode(sequence(DATE '{start_date}', date_add(DATE '{start_date}', {days - 1})))"
    grid = _compute_area_shares(history).selectExpr("*", f"{horizon_expr} AS dt")
    return (
        grid.withColumn("weekday", weekday("dt"))
        .join(_compute_city_levels(history), ["weekday", "hour"], "left")
        .join(counts.filter(f"dt >= DATE '{start_date}'"), key_columns, "left")
        .selectExpr(
            *key_columns,
            "coalesce(trips, 0) AS actual_trips",
            "coalesce(level * share, 0) AS forecast_trips",
            "baseline",
        )
    )


def store_forecast(
    trips: DataFrame, start_date: date, warehouse: Warehouse, days: int = 14
) -> DataFrame:
    """Publish and return ``demand_forecast``, writing its metrics to ``demand_forecast_report``."""
    forecast_table = warehouse.draft(
        "demand_forecast", forecast_demand(trips, start_date, days)
    ).publish()
    metrics = evaluate_holdout(
        forecast_table.read(), "actual_trips", "forecast_trips", "mean_squared_error"
    )
    publish_report(warehouse.draft("demand_forecast_report", metrics))
    return forecast_table.read()


def _dampen_surges(history: DataFrame) -> DataFrame:
    """Add a ``weighted`` trip count, scaling citywide surges down to the median for that hour."""
    hourly_totals = history.groupBy("dt", "hour").agg(expr("sum(trips) AS citywide"))
    median, p90 = (
        f"percentile(citywide, {q}) OVER (PARTITION BY hour)" for q in (0.5, 0.9)
    )
    scale_expr = (
        f"if(citywide > {_SURGE_FACTOR} * {p90}, {median} / citywide, 1) AS scale"
    )
    with_scale = history.join(
        hourly_totals.selectExpr("dt", "hour", scale_expr), ["dt", "hour"]
    )
    return with_scale.selectExpr(
        *history.columns, "rint(trips * scale * 256) / 256 * weight AS weighted"
    )


def _compute_city_levels(history: DataFrame) -> DataFrame:
    """Compute weighted mean citywide pickups per weekday and hour, ignoring days with no data."""
    active_days = history.select("dt", "weight").distinct()
    exposures = active_days.selectExpr(
        "dt", "weight AS exposure", "0D AS trips", "explode(sequence(0Y, 23Y)) AS hour"
    )
    observations = history.selectExpr(
        "dt", "0D AS exposure", "weighted AS trips", "hour"
    ).union(exposures)
    totals = observations.groupBy(expr("weekday(dt) AS source"), "hour").agg(
        expr("sum(trips) AS trips"), expr("sum(exposure) AS exposure")
    )
    weekday_weight = f"if(source = weekday, 1D, {_OTHER_WEEKDAY_WEIGHT}D)"
    grouped = totals.selectExpr("*", "explode(sequence(0, 6)) AS weekday").groupBy(
        "weekday", "hour"
    )
    return grouped.agg(
        expr(
            f"sum(trips * {weekday_weight}) / sum(exposure * {weekday_weight}) AS level"
        )
    )


def _compute_area_shares(history: DataFrame) -> DataFrame:
    """Compute each area's baseline and its smoothed share of citywide pickups by hour of day."""
    weighted_sum = expr("sum(weighted) AS observed")
    baseline_expr = f"sum(if(age <= {_BASELINE_DAYS}, trips, 0)) / {_BASELINE_DAYS * 24} AS baseline"
    area_stats = history.groupBy("community_area").agg(
        weighted_sum, expr(baseline_expr)
    )
    area_stats = area_stats.select(
        "community_area",
        "baseline",
        (col("observed") / history.agg(weighted_sum).scalar()).alias("usual"),
        expr("explode(sequence(0Y, 23Y)) AS hour"),
    )
    city_hourly = (
        history.groupBy("hour")
        .agg(weighted_sum)
        .withColumnRenamed("observed", "citywide")
    )
    area_hourly = history.groupBy("community_area", "hour").agg(weighted_sum)
    hourly_factor = f"(coalesce(observed, 0) + {_PRIOR_TRIPS}) / (usual * citywide + {_PRIOR_TRIPS})"
    return (
        area_stats.join(city_hourly, "hour", "left")
        .join(area_hourly, ["community_area", "hour"], "left")
        .selectExpr(
            "community_area", "hour", "baseline", f"usual * {hourly_factor} AS share"
        )
    )
