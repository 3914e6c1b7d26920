"""The trip fact table: staged trips with derived date, hour and speed columns."""

from pyspark.sql import DataFrame

from meterhouse.functions.arithmetic import from_minor_units, to_minor_units
from meterhouse.schemas import FACT, ROUTE_KEYS, START_COLUMN

# Truncate to four decimal places with integer arithmetic, so that only the final cast rounds.
_SPEED_UNITS = f"{to_minor_units('trip_miles', 3)} * 36000 DIV trip_seconds"

# Miles per hour; null if an input is missing, the duration is not positive or the result overflows.
TRIP_SPEED = f"CASE WHEN trip_seconds > 0 THEN try_cast({from_minor_units(_SPEED_UNITS, 4)} AS DECIMAL(10,3)) END"

# Values outside these bounds are meter errors that would skew pace and tariff estimates.
IS_PLAUSIBLE_TRIP = (
    "trip_miles > 0 AND trip_miles <= 200 AND trip_seconds BETWEEN 1 AND 10800"
)

_DERIVED_COLUMNS = {
    "trip_date": f"CAST({START_COLUMN} AS DATE)",
    "trip_hour": f"CAST(hour({START_COLUMN}) AS TINYINT)",
    "speed_mph": TRIP_SPEED,
}


def derive_fact(staged_trips: DataFrame) -> DataFrame:
    """Build one fact row per staged trip, dropping only trips with a null start time."""
    columns = (
        f"{_DERIVED_COLUMNS[name]} AS {name}" if name in _DERIVED_COLUMNS else name
        for name in FACT.columns
    )
    return staged_trips.filter(f"{START_COLUMN} IS NOT NULL").selectExpr(*columns)


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips that have both a pickup and a dropoff area."""
    return trips.filter(" AND ".join(f"{area} IS NOT NULL" for area in ROUTE_KEYS))


def explode_trip_endpoints(trips: DataFrame, **location_columns: str) -> DataFrame:
    """Unpivot each trip into ``zone_type`` 'pickup' and 'dropoff' rows in a single scan.

    ``location_columns`` maps each output column to its source column without the endpoint prefix,
    such as ``latitude="centroid_latitude"``. Endpoints with a null in any of them are dropped.
    """
    stack_args = ", ".join(
        f"'{endpoint}', "
        + ", ".join(f"{endpoint}_{source}" for source in location_columns.values())
        for endpoint in ("pickup", "dropoff")
    )
    endpoints = trips.selectExpr(
        "*", f"stack(2, {stack_args}) AS (zone_type, {', '.join(location_columns)})"
    )
    return endpoints.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in location_columns)
    )


def explode_trip_zones(trips: DataFrame) -> DataFrame:
    """Unpivot trips by pickup and dropoff ``community_area``. Each row keeps the full trip total."""
    return explode_trip_endpoints(trips, community_area="community_area")
