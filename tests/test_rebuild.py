"""Tests for upserting batches and keeping derived tables in sync with staging."""

import json
from datetime import date

import pytest
from meterhouse.plans.upsert import upsert_batch
from meterhouse.schemas import STAGING
from tests.support import (
    LATER_RUN_TIME,
    RUN_TIME,
    make_input_df,
    collect_rows,
    make_trip,
)

FIRST_BATCH = [
    make_trip("steady", "2024-01-01", total=1, pickup=1),
    make_trip("moved", "2024-01-02", total=2, dropoff=2, company="Acme"),
    make_trip("undone", "2024-01-03", total=3),
    make_trip("other", "2024-01-03", total=4),
]
CORRECTIONS = [
    make_trip("steady", "20240101T000000", total="1.00", pickup="1.0"),
    make_trip("moved", "2024-01-09", total=9),
    make_trip("moved", "2024-01-04", total=5),
    make_trip("undone", None, total=3),
    make_trip(None, total=100),
]
REFRESHED = [
    (date(2024, 1, 1), 1, RUN_TIME),
    (date(2024, 1, 3), 4, LATER_RUN_TIME),
    (date(2024, 1, 4), 5, LATER_RUN_TIME),
]


def batch(spark, trips):
    return make_input_df(
        spark, "raw_trips", (row | {"arrival_no": n} for n, row in enumerate(trips))
    )


def test_upsert_replaces_whole_row_with_latest_version(spark, warehouse):
    assert upsert_batch(warehouse, batch(spark, FIRST_BATCH), RUN_TIME) == 4
    assert upsert_batch(warehouse, batch(spark, CORRECTIONS), LATER_RUN_TIME) == 5
    assert collect_rows(
        warehouse.read(STAGING), "trip_id", "trip_total", "company", "ingested_at"
    ) == [
        ("moved", 5, None, LATER_RUN_TIME),
        ("other", 4, None, RUN_TIME),
        ("steady", 1, None, LATER_RUN_TIME),
        ("undone", 3, None, LATER_RUN_TIME),
    ]
    [(record,)] = collect_rows(warehouse.quarantine("batch").read(), "record")
    assert json.loads(record)["trip_total"] == "100"


def test_upsert_appends_new_trips_without_rewriting_date_partition(spark, warehouse):
    for trip_id in ("first", "second"):
        upsert_batch(warehouse, batch(spark, [make_trip(trip_id)]), RUN_TIME)
    all_files_df = spark.read.parquet(f"{warehouse.root.path}/stg_trips/rows-*")
    assert collect_rows(all_files_df, "trip_id") == collect_rows(
        warehouse.read(STAGING), "trip_id"
    )
    assert all_files_df.count() == 2


def test_split_repeated_and_empty_batches_produce_same_staging_rows(spark, warehouse):
    full_batch_df = batch(spark, FIRST_BATCH + CORRECTIONS)
    for predicate in ("arrival_no < 6", "arrival_no >= 6"):
        upsert_batch(
            warehouse, full_batch_df.filter(predicate), RUN_TIME, with_hash=True
        )
    incremental_rows = collect_rows(warehouse.read(STAGING))
    assert len({row[-1] for row in incremental_rows} - {None}) == 4

    upsert_batch(warehouse, full_batch_df, RUN_TIME, with_hash=True)
    version = warehouse.table(STAGING).version
    assert upsert_batch(warehouse, batch(spark, []), LATER_RUN_TIME) == 0
    assert (
        collect_rows(warehouse.read(STAGING)),
        warehouse.table(STAGING).version,
    ) == (incremental_rows, version)
