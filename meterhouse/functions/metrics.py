"""Shared definitions of the business measures and metrics.

Measures are additive sums and counts over trips, so they roll up to any coarser grain. Metrics
are ratios of measures, computed after aggregation to avoid averaging averages. Each sum ignores
nulls in its own column only, includes zeros and negatives, and is null if there are no values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterhouse.functions.arithmetic import exact_sum, safe_divide

MEASURES = {
    "trips": "count(*)",
    "revenue_total": exact_sum("trip_total"),
    "fare_total": exact_sum("fare"),
    "tips_total": exact_sum("tips"),
    "tolls_total": exact_sum("tolls"),
    "extras_total": exact_sum("extras"),
    "miles_total": exact_sum("trip_miles", scale=3),
    "seconds_total": "sum(trip_seconds)",
    "speed_total": exact_sum("speed_mph", scale=3),
    "trips_with_total": "count(trip_total)",
    "trips_with_tips": "count(tips)",
    "trips_with_miles": "count(trip_miles)",
    "trips_with_seconds": "count(trip_seconds)",
    "trips_with_speed": "count(speed_mph)",
    "tipped_trips": "count_if(tips > 0)",
}

METRICS = {
    "avg_ticket": safe_divide("revenue_total", "trips"),
    "tip_rate": f"CASE WHEN revenue_total > 0 THEN {safe_divide('tips_total', 'revenue_total')} END",
    "tipped_share": safe_divide("tipped_trips", "trips_with_tips"),
    "avg_minutes": safe_divide("seconds_total", "trips_with_seconds * 60"),
    "speed_mph": safe_divide("miles_total * 3600", "seconds_total"),
    "revenue_per_mile": safe_divide("revenue_total", "miles_total"),
}


def get_measures(*names: str) -> list[Column]:
    """Return the named measures as aggregate expressions over fact rows."""
    return [expr(f"{MEASURES[name]} AS {name}") for name in names]


def metrics(*names: str) -> list[Column]:
    """Return the named metrics as expressions over already aggregated measure columns."""
    return [expr(f"{METRICS[name]} AS {name}") for name in names]
