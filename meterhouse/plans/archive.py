"""Archive captured response pages and rebuild staging from the raw archive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, to_date, when

from meterhouse.operators.json_text import to_json_string
from meterhouse.operators.records import (
    get_latest_versions,
    parse_pages,
    add_audit_columns,
    typed_bodies,
)
from meterhouse.schemas import STAGING, START_COLUMN, STREAM_VERSION
from meterhouse.session import cached, get_target_parallelism
from meterhouse.sources.warehouse import Warehouse, to_run_id

# Deduplication order for each archive, matching record precedence in the original load.
REPLAY_ORDER = {
    "feed": ("run_id", START_COLUMN, "record_no", "dataset"),
    "stream": ("record_no",),
    "pages": ("run_id", "page_offset", "page_id", "page_position"),
}

_FAILURE_REASON_SQL = """CASE
    WHEN http_status IS NULL THEN 'timeout'
    WHEN http_status <> 200 THEN 'http_' || http_status
    ELSE 'unreadable_body'
END"""


def land_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Archive the records of valid pages and quarantine invalid pages."""
    # Range partitioning keeps a small run in one file and distributes a large one across tasks.
    partitioned_pages = pages.repartitionByRange(
        get_target_parallelism(warehouse.spark), "run_id", "page_id"
    )
    parsed_pages = parse_pages(partitioned_pages).withColumns(
        {
            "since_date": to_date("since_ts"),
            "body": when(isnull("page_records"), pages.body),
        }
    )
    with cached(parsed_pages) as cached_pages:
        records = cached_pages.selectExpr(
            "*", "posexplode(page_records) AS (page_position, record)"
        )
        warehouse.archive("pages").append(records)
        failed_pages = cached_pages.filter("page_records IS NULL").selectExpr(
            "*", f"{_FAILURE_REASON_SQL} AS reason"
        )
        warehouse.bad_pages().append(
            failed_pages.withColumn("record", to_json_string("body"))
        )


def replay(warehouse: Warehouse, origin: str, run_time: datetime) -> None:
    """Overwrite staging with each trip's latest record in one archive, without querying the source."""
    archive = warehouse.archive(origin)
    # Rebalance first: each task reads only a few files, however small, so parser setup would dominate.
    rebalanced = archive.read().hint("rebalance", *archive.labels)
    parsed_records = typed_bodies(rebalanced.withColumnRenamed("record", "body"))
    quarantine_body_sql = "if(trip_id IS NULL, body, NULL) AS record"
    with cached(
        parsed_records.selectExpr("* EXCEPT (body)", quarantine_body_sql)
    ) as records:
        trips = get_latest_versions(records.drop("record"), REPLAY_ORDER[origin])
        staging = warehouse.table(STAGING).emptied()
        if origin == "stream":
            staging = staging.with_columns(STREAM_VERSION)
        staging = staging.with_rows(add_audit_columns(trips, run_time))
        null_key_records = records.filter("trip_id IS NULL").selectExpr(
            "*", "'no_trip_id' AS reason"
        )
        warehouse.quarantine(origin).append(null_key_records, to_run_id(run_time))
    staging.publish()
