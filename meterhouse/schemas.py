"""The columns of a trip and the layout of the seven warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

START_COLUMN = "trip_start_timestamp"

# The fields of a trip as the source publishes them, with the types they are stored in.
TRIP_FIELDS = {
    "trip_id": "string",
    "trip_start_timestamp": "timestamp_ntz",
    "trip_end_timestamp": "timestamp_ntz",
    "trip_seconds": "int",
    "trip_miles": "decimal(10,3)",
    "pickup_community_area": "int",
    "dropoff_community_area": "int",
    "payment_type": "string",
    "company": "string",
    "fare": "decimal(10,2)",
    "tips": "decimal(10,2)",
    "tolls": "decimal(10,2)",
    "extras": "decimal(10,2)",
    "trip_total": "decimal(10,2)",
    "pickup_centroid_latitude": "decimal(10,7)",
    "pickup_centroid_longitude": "decimal(10,7)",
    "dropoff_centroid_latitude": "decimal(10,7)",
    "dropoff_centroid_longitude": "decimal(10,7)",
}
TRIP_DETAIL_COLUMNS = tuple(name for name in TRIP_FIELDS if name != "trip_id")
ROUTE_KEYS = ("pickup_community_area", "dropoff_community_area")

# The longest text, in characters, that the relational copy of the warehouse accepts.
TEXT_LIMITS = {"trip_id": 64, "payment_type": 32, "company": 128, "zone_type": 16}


def to_ddl(columns: Mapping[str, str]) -> str:
    """The schema string for a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def build_cast_exprs(columns: Mapping[str, str]) -> list[str]:
    """The expressions that select these columns, in this order and with these types."""
    return [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]


@dataclass(frozen=True)
class TableSpec:
    """What a stored table holds and how its files are arranged.

    ``dated_by`` names the date or time column that files are clustered on, so that single days
    can be read and replaced. A ``partitioned`` table also gets a folder per day.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    partitioned: bool = False


INGESTION_STATE = TableSpec(
    "ingestion_state",
    {
        "dataset": "string",
        "last_watermark_ts": "timestamp_ntz",
        "last_run_at": "timestamp_ntz",
        "status": "string",
        "notes": "string",
    },
    key=("dataset",),
)

_AUDIT_COLUMNS = {"ingested_at": "timestamp_ntz", "source_hash": "string"}
_DERIVED_COLUMNS = {
    "trip_date": "date",
    "trip_hour": "tinyint",
    "speed_mph": "decimal(10,3)",
}

STAGING = TableSpec(
    "stg_trips", TRIP_FIELDS | _AUDIT_COLUMNS, key=("trip_id",), dated_by=START_COLUMN
)

# A staging table that a stream feeds also notes which published record each row came from.
STREAM_VERSION = {"record_no": "bigint"}

FACT = TableSpec(
    "fact_trips",
    TRIP_FIELDS | _DERIVED_COLUMNS | _AUDIT_COLUMNS,
    key=("trip_id",),
    dated_by="trip_date",
    partitioned=True,
)

DAILY_KPIS = TableSpec(
    "daily_kpis",
    {
        "dt": "date",
        "trips": "bigint",
        "revenue_total": "decimal(18,2)",
        "revenue_per_trip": "decimal(18,4)",
        "tips_total": "decimal(18,2)",
        "tip_rate": "decimal(18,6)",
        "avg_trip_miles": "decimal(18,4)",
        "avg_trip_seconds": "decimal(18,4)",
        "avg_speed_mph": "decimal(18,4)",
        "p99_trip_total": "decimal(18,2)",
        "refreshed_at": "timestamp_ntz",
    },
    key=("dt",),
    dated_by="dt",
)

HOURLY_KPIS = TableSpec(
    "hourly_kpis",
    {
        "dt": "date",
        "hour": "tinyint",
        "trips": "bigint",
        "revenue_total": "decimal(18,2)",
        "avg_trip_seconds": "decimal(18,4)",
        "avg_speed_mph": "decimal(18,4)",
    },
    key=("dt", "hour"),
    dated_by="dt",
)

PAYMENT_KPIS = TableSpec(
    "payment_kpis",
    {
        "dt": "date",
        "payment_type": "string",
        "trips": "bigint",
        "revenue_total": "decimal(18,2)",
    },
    key=("dt", "payment_type"),
    dated_by="dt",
)

ZONE_KPIS = TableSpec(
    "zone_kpis",
    {
        "dt": "date",
        "zone_type": "string",
        "community_area": "int",
        "trips": "bigint",
        "revenue_total": "decimal(18,2)",
    },
    key=("dt", "zone_type", "community_area"),
    dated_by="dt",
)

KPI_TABLES = (DAILY_KPIS, HOURLY_KPIS, PAYMENT_KPIS, ZONE_KPIS)
WAREHOUSE_TABLES = (INGESTION_STATE, STAGING, FACT, *KPI_TABLES)
