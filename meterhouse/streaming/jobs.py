"""Registry of streaming jobs by name, with the input that each one reads."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.schemas import FACT
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming import ingest, kpis, monitors


class StreamJob(NamedTuple):
    reads: str
    start: Callable[[DataFrame, Warehouse, str | None], StreamingQuery]


def _start_alerts(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    return monitors.start_premium_alerts(
        deliveries, warehouse.read(FACT), warehouse, interval
    )


STREAM_JOBS = {
    "ingest": StreamJob("trip_feed", ingest.start_ingest),
    "feed-lateness": StreamJob("trip_feed", monitors.start_feed_lateness),
    "hourly-kpis": StreamJob("stg_trips", kpis.start_hourly_kpis),
    "zone-demand": StreamJob("stg_trips", kpis.start_zone_demand),
    "payment-kpis": StreamJob("raw_trips", kpis.start_payment_kpis),
    "premium-alerts": StreamJob("raw_trips", _start_alerts),
}
