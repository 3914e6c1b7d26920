"""Convert raw records to typed trips: conform to the schema, cast and deduplicate."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.fingerprint import fingerprint
from meterhouse.functions.parsing import parse
from meterhouse.functions.times import timestamp_literal
from meterhouse.operators.json_text import parse_json_array, parse_json_fields
from meterhouse.schemas import TRIP_FIELDS

# Decimal scale of each numeric trip field.
_SCALES = {
    name: 0 if data_type == "int" else int(data_type.rstrip(")").partition(",")[2])
    for name, data_type in TRIP_FIELDS.items()
    if data_type.startswith(("int", "decimal"))
}


def parse_json_bodies(
    records: DataFrame, fields: Sequence[str] = tuple(TRIP_FIELDS)
) -> DataFrame:
    """Add a ``readable`` flag and the trip fields of each JSON ``body`` as string columns.

    Missing fields are null and unknown ones are ignored. All fields are null for a malformed body.
    """
    return parse_json_fields(records, "body", fields)


def typed_bodies(
    records: DataFrame, fields: Sequence[str] = tuple(TRIP_FIELDS)
) -> DataFrame:
    """Parse like :func:`parse_json_bodies`, then cast the trip fields to their schema types."""
    return cast_trip_fields(parse_json_fields(records, "body", fields, _SCALES))


def conform_to_trip_schema(
    records: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select only ``passthrough_columns`` and the trip fields as strings. Missing fields are null."""
    existing_columns = set(records.columns)
    field_exprs = (
        f"CAST({name if name in existing_columns else 'NULL'} AS STRING) AS {name}"
        for name in TRIP_FIELDS
    )
    return records.selectExpr(*passthrough_columns, *field_exprs)


def cast_trip_fields(records: DataFrame) -> DataFrame:
    """Cast string trip fields to their schema types. Other columns are unchanged."""
    return records.selectExpr(
        *(
            f"{parse(name, TRIP_FIELDS.get(name, 'string'))} AS {name}"
            for name in records.columns
        )
    )


def get_latest_versions(trips: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``trip_id``, keeping the latest row by ``order_by``. Null keys are dropped.

    Partial aggregation keeps one row per trip in each task before the shuffle, so a placeholder ID
    shared by many rows does not cause skew.
    """
    non_key_columns = ", ".join(name for name in trips.columns if name != "trip_id")
    latest = expr(
        f"max_by(struct({non_key_columns}), struct({', '.join(order_by)})) AS latest"
    )
    trips_with_id = trips.filter("trip_id IS NOT NULL")
    return trips_with_id.groupBy("trip_id").agg(latest).select("trip_id", "latest.*")


def get_latest_deliveries(batch: DataFrame) -> DataFrame:
    """Return each trip's latest record by ``arrival_no`` from a flat batch, cast to schema types."""
    return cast_trip_fields(
        get_latest_versions(
            conform_to_trip_schema(batch, ["arrival_no"]), ["arrival_no"]
        )
    )


def add_audit_columns(
    trips: DataFrame, run_time: datetime, with_hash: bool = False
) -> DataFrame:
    """Add the staging audit columns. ``source_hash`` is null unless ``with_hash`` is set."""
    source_hash = fingerprint() if with_hash else expr("CAST(NULL AS STRING)")
    return trips.withColumns(
        {"ingested_at": expr(timestamp_literal(run_time)), "source_hash": source_hash}
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``page_records`` with each record's JSON text, or null for an invalid response.

    A response is valid if its status is 200 and its body is a valid JSON array of objects only.
    """
    responses = pages.withColumn(
        "answer", expr("CASE WHEN http_status = 200 THEN body END")
    )
    return parse_json_array(responses, "answer", "page_records").drop("answer")
