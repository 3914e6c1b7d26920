"""Streaming ingestion of published records into staging."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from meterhouse.operators.json_text import to_json_string
from meterhouse.operators.records import (
    get_latest_versions,
    add_audit_columns,
    typed_bodies,
)
from meterhouse.plans.upsert import prepare_upsert
from meterhouse.schemas import STAGING, STREAM_VERSION, TRIP_FIELDS
from meterhouse.session import cached, run_concurrently
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.running import start


def start_ingest(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Archive, parse and stage a stream of published records. The checkpoint replaces the cursor."""

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        ingest_batch(warehouse, records_df, batch_id, clock())

    return start(feed, warehouse, STAGING, process_batch, interval)


def ingest_batch(
    warehouse: Warehouse, records_df: DataFrame, batch_id: int, run_time: datetime
) -> None:
    """Upsert one micro-batch, keeping the latest published record per trip across all batches.

    Staging gains a ``record_no`` column to order versions; it is null in rows from other loads.
    """
    parsed_df = typed_bodies(records_df)
    raw_record = when(col("readable"), col("body")).otherwise(to_json_string("body"))
    with cached(parsed_df.withColumn("record", raw_record).drop("body")) as batch_df:
        since_date = batch_df.selectExpr("CAST(min(published_at) AS DATE)").first()[0]
        if since_date is None:
            return
        raw_df = batch_df.selectExpr("*", f"DATE '{since_date}' AS since_date")
        reason_expr = "if(readable, 'no_trip_id', 'unreadable') AS reason"
        rejected_df = batch_df.filter("trip_id IS NULL").selectExpr("*", reason_expr)
        trips_df = get_latest_versions(
            batch_df.select("record_no", *TRIP_FIELDS), ["record_no"]
        )
        staging = warehouse.table(STAGING).with_columns(STREAM_VERSION)
        upsert, *_ = run_concurrently(
            warehouse.spark,
            [
                lambda: prepare_upsert(
                    staging, add_audit_columns(trips_df, run_time), version="record_no"
                ),
                lambda: warehouse.archive("stream").append(raw_df, batch_id),
                lambda: warehouse.quarantine("stream").append(rejected_df, batch_id),
            ],
        )
    upsert.publish()
