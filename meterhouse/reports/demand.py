"""Demand patterns and traffic delays. Weekdays are numbered from 0 (Monday) to 6 (Sunday)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.arithmetic import quantile_rank, safe_divide
from meterhouse.functions.metrics import metrics
from meterhouse.operators.fact import IS_PLAUSIBLE_TRIP, filter_trips_with_route
from meterhouse.operators.totals import roll_up, aggregate_totals, add_overall_totals
from meterhouse.schemas import ROUTE_KEYS, START_COLUMN

PACE_MEASURES = ("miles_total", "seconds_total", "trips_with_seconds")

# Busy-day demand is defined as the 90th percentile of trip counts across days.
_BUSY_DAY_QUANTILE = Fraction(9, 10)


def demand_by_hour(by_hour: DataFrame) -> DataFrame:
    """Compute trip count, revenue and share of all trips for each hour of the day."""
    return add_overall_totals(roll_up(by_hour, ["hour"])).selectExpr(
        "hour",
        "trips",
        "revenue_total",
        f"{safe_divide('trips', 'overall.trips')} AS trip_share",
    )


def speed_and_duration_by_hour(by_hour: DataFrame) -> DataFrame:
    """Compute hourly time-weighted speed and mean duration from totals with ``PACE_MEASURES``."""
    return roll_up(by_hour, ["hour"]).select(
        "hour", "trips", *metrics("speed_mph", "avg_minutes")
    )


def revenue_by_weekday(by_date: DataFrame) -> DataFrame:
    """Compute trip count, total revenue and revenue per active day for each weekday."""
    active_days = "CAST(count(*) AS INT) AS active_days"
    return roll_up(
        roll_up(by_date, ["dt"]), ["weekday(dt) AS weekday"], active_days
    ).selectExpr(
        "weekday",
        "trips",
        "revenue_total",
        "active_days",
        f"{safe_divide('revenue_total', 'active_days')} AS revenue_per_day",
    )


def weekly_peak_hours(by_date_and_hour: DataFrame) -> DataFrame:
    """Rank all 24 hours of each weekday by demand. The input must have one row per date and hour.

    ``busy_day_trips`` is that hour's 90th percentile over the weekday's dates, zeros included.
    """
    by_date = by_date_and_hour.groupBy("dt").agg(
        expr("map_from_entries(collect_list(struct(hour, trips))) AS by_hour")
    )
    date_hour_grid = by_date.selectExpr(
        "*", "weekday(dt) AS weekday", "explode(sequence(0Y, 23Y)) AS hour"
    )
    # Each group's collect_list stays small: one value per week of history.
    by_weekday_and_hour = date_hour_grid.groupBy("weekday", "hour").agg(
        expr("CAST(count(*) AS INT) AS active_days"),
        expr("sum(coalesce(by_hour[hour], 0)) AS trips"),
        expr("sort_array(collect_list(coalesce(by_hour[hour], 0))) AS daily_trips"),
    )
    return by_weekday_and_hour.selectExpr(
        "weekday",
        "hour",
        "active_days",
        "trips",
        f"{safe_divide('trips', 'active_days')} AS avg_trips",
        f"daily_trips[CAST({quantile_rank(_BUSY_DAY_QUANTILE, 'active_days')} AS INT) - 1] AS busy_day_trips",
        "row_number() OVER (PARTITION BY weekday ORDER BY trips DESC, hour) AS peak_rank",
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per company and date, and when the peak was first reached.

    Uses a sweep line: each trip emits +1 at its start and -1 after ``trip_seconds``. The deltas
    are summed per timestamp and accumulated in a window partitioned by company and date. Trips
    still in progress at midnight are carried over using the net change of all earlier dates.
    """
    end_time = f"{START_COLUMN} + make_dt_interval(0, 0, 0, trip_seconds)"
    deltas = trips.filter("trip_seconds > 0").selectExpr(
        "company", f"stack(2, {START_COLUMN}, 1, {end_time}, -1) AS (instant, change)"
    )
    net_deltas = deltas.groupBy("company", "instant").agg(
        expr("sum(change) AS change"), expr("count_if(change > 0) AS starts")
    )
    running_totals = net_deltas.selectExpr(
        "*", "CAST(instant AS DATE) AS dt"
    ).selectExpr(
        "*", "sum(change) OVER (PARTITION BY company, dt ORDER BY instant) AS under_way"
    )
    daily_stats = running_totals.groupBy("company", "dt").agg(
        expr("sum(starts) AS trips"),
        expr("sum(change) AS change"),
        expr("max(under_way) FILTER (WHERE starts > 0) AS peak"),
        expr(
            "min_by(instant, struct(-under_way, instant)) FILTER (WHERE starts > 0) AS peak_at"
        ),
    )
    carryover = "sum(change) OVER (PARTITION BY company ORDER BY dt) - change"
    peaks = daily_stats.selectExpr(
        "company", "dt", "trips", f"{carryover} + peak AS peak_trips", "peak_at"
    )
    return peaks.filter("trips > 0")


def delay_index(trips: DataFrame) -> DataFrame:
    """Compute the ratio of actual to expected duration per pickup area and hour.

    Expected duration is based on each route's average seconds per mile.
    """
    valid_trips = filter_trips_with_route(trips).filter(IS_PLAUSIBLE_TRIP)
    by_route_and_hour = aggregate_totals(
        valid_trips, [*ROUTE_KEYS, "hour"], "miles_total", "seconds_total"
    )
    route_window = f"OVER (PARTITION BY {', '.join(ROUTE_KEYS)})"
    seconds_per_mile = safe_divide(
        f"sum(seconds_total) {route_window}", f"sum(miles_total) {route_window}"
    )
    with_expected = by_route_and_hour.selectExpr(
        "*", f"miles_total * {seconds_per_mile} AS expected"
    )
    return with_expected.groupBy("pickup_community_area", "hour").agg(
        expr("sum(trips) AS trips"),
        expr("sum(seconds_total) AS actual_seconds"),
        expr("sum(expected) AS expected_seconds"),
        expr("sum(seconds_total) / sum(expected) AS delay_index"),
    )
