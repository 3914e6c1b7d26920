"""Tests for streaming jobs under restarts, replayed batches and late-arriving data."""

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterhouse.plans.archive import replay
from meterhouse.schemas import FACT, HOURLY_KPIS, PAYMENT_KPIS, STAGING
from meterhouse.sources.inputs import INPUT_SCHEMAS
from meterhouse.streaming.ingest import ingest_batch
from meterhouse.streaming.jobs import STREAM_JOBS
from meterhouse.streaming.kpis import PAYMENT_LEDGER, ZONE_DEMAND
from meterhouse.streaming.monitors import FEED_LATENESS, PREMIUM_ALERTS, RECORD_LAGS
from meterhouse.streaming.running import read_folder_stream
from tests.support import (
    LATER_RUN_TIME,
    RUN_TIME,
    make_arrow_table,
    make_fact_df,
    make_feed_record,
    make_input_df,
    collect_rows,
    crash_before_publishing,
    make_trip,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes records to an input file, then restarts and awaits the job."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job_name: str, *records: dict) -> None:
        job = STREAM_JOBS[job_name]
        if records:
            input_file = input_dir / f"{uuid.uuid4()}.parquet"
            pq.write_table(
                make_arrow_table(INPUT_SCHEMAS[job.reads], records), input_file
            )
        job.start(
            read_folder_stream(spark, str(input_dir), job.reads), warehouse, None
        ).awaitTermination()

    return run_job


def remove_first_batch_commit(warehouse, table_name: str) -> None:
    """Force a batch replay by simulating a crash between the sink write and the checkpoint commit."""
    for commit_file in Path(
        warehouse.root.path, "streams", table_name, "commits"
    ).iterdir():
        commit_file.unlink()


def make_arrival_record(arrival_no: int, *trip_args, **fields) -> dict:
    return make_trip(*trip_args, **fields) | {"arrival_no": arrival_no}


def test_ingest_keeps_latest_published_record_regardless_of_batch_order(
    warehouse, deliver
):
    # This malformed JSON body is synthetic.
    malformed_body = '{"trip_id":\n"cut'
    deliver(
        "ingest",
        make_feed_record(5, make_trip("a", None, total=5)),
        make_feed_record(6, malformed_body),
    )
    deliver(
        "ingest",
        make_feed_record(2, make_trip("a", total=2)),
        make_feed_record(7, make_trip(None)),
    )
    assert collect_rows(warehouse.read(STAGING), "trip_id", "trip_total") == [("a", 5)]

    rejected = collect_rows(
        warehouse.quarantine("stream").read(), "record_no", "reason"
    )
    assert rejected == [(6, "unreadable"), (7, "no_trip_id")]
    files = Path(warehouse.root.path, "raw/stream").rglob("part-*")
    archived_rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {row["record_no"]: row["record"] for row in archived_rows} == {
        2: make_trip("a", total=2),
        5: make_trip("a", None, total=5),
        6: malformed_body,
        7: make_trip(None),
    }
    replay(warehouse, "stream", RUN_TIME)
    assert collect_rows(
        warehouse.read(STAGING), "trip_id", "trip_total", "record_no"
    ) == [("a", 5, 5)]


def test_ingest_batch_is_idempotent(spark, warehouse):
    batch_df = make_input_df(
        spark,
        "trip_feed",
        [make_feed_record(1, make_trip("a")), make_feed_record(2, None)],
    )
    ingest_batch(warehouse, batch_df, 0, RUN_TIME)
    ingest_batch(warehouse, batch_df, 0, LATER_RUN_TIME)
    assert collect_rows(warehouse.read(STAGING), "trip_id", "ingested_at") == [
        ("a", RUN_TIME)
    ]
    assert warehouse.archive("stream").read().count() == 2
    assert warehouse.quarantine("stream").read().count() == 1


def test_hourly_kpis_resume_without_double_counting_and_include_late_trips(
    warehouse, deliver
):
    deliver("hourly-kpis", make_trip("a", seconds=100, total=1))
    remove_first_batch_commit(warehouse, HOURLY_KPIS.name)
    deliver(
        "hourly-kpis",
        make_trip("b", seconds=201),
        make_trip("late", "2020-01-01"),
        make_trip("c", None),
    )
    assert collect_rows(warehouse.read(HOURLY_KPIS)) == [
        (date(2020, 1, 1), 0, 1, None, None, None),
        (date(2024, 4, 2), 8, 2, 1, 150.5, None),
    ]


def test_zone_demand_counts_each_trip_in_four_sliding_windows(warehouse, deliver):
    deliver(
        "zone-demand",
        make_trip("a", "2024-04-02T08:00:00", pickup=1),
        make_trip("nowhere"),
    )
    deliver("zone-demand", make_trip("b", "2024-04-02T07:59:59", pickup=1))
    actual = collect_rows(warehouse.read(ZONE_DEMAND), "window_start", "trips")
    assert actual[0][0] == datetime(2024, 4, 2, 7)
    assert [trip_count for _, trip_count in actual] == [1, 2, 2, 2, 1]


def test_correction_retracts_previous_version_across_restart(warehouse, deliver):
    deliver(
        "payment-kpis",
        make_arrival_record(1, "moved", "2024-04-01", payment="Cash", total=1),
        make_arrival_record(2, "undone", total=2),
        make_arrival_record(9, "settled", total=None),
    )
    corrections = (
        make_arrival_record(3, "moved", payment="Card", total=3),
        make_arrival_record(4, "undone", None),
        make_arrival_record(5, "settled", total=100),
    )
    with crash_before_publishing(PAYMENT_LEDGER), pytest.raises(
        StreamingQueryException
    ):
        deliver("payment-kpis", *corrections)
    deliver("payment-kpis")
    day = date(2024, 4, 2)
    assert collect_rows(warehouse.read(PAYMENT_KPIS)) == [
        (day, "Card", 1, 3),
        (day, "Unknown", 1, None),
    ]


def test_premium_alert_is_emitted_once_using_area_or_overall_threshold(
    spark, warehouse, deliver
):
    history = [make_trip(n, pickup=1, total=n) for n in range(1, 101)]
    history += [make_trip(f"dear-{n}", pickup=2, total=500) for n in range(99)]
    warehouse.table(FACT).with_rows(make_fact_df(spark, history)).publish()
    first_record = make_arrival_record(1, "a", pickup=1, total="99.01")
    deliver(
        "premium-alerts", first_record, make_arrival_record(2, "b", pickup=2, total=500)
    )
    remove_first_batch_commit(warehouse, PREMIUM_ALERTS.name)
    deliver(
        "premium-alerts",
        first_record,
        make_arrival_record(3, "a", total=501),
        make_arrival_record(4, None, total=900),
    )
    alerts = collect_rows(
        warehouse.read(PREMIUM_ALERTS), "arrival_no", "threshold", "basis"
    )
    assert alerts == [(1, 99, "area"), (3, 500, "overall")]


def test_feed_lateness_deduplicates_records_across_batches(warehouse, deliver):
    on_time_record = make_feed_record(
        1, make_trip("a", "2024-04-30"), published_at="2024-05-01T00:00:00.9"
    )
    deliver("feed-lateness", on_time_record, make_feed_record(2, None))
    deliver(
        "feed-lateness",
        on_time_record,
        make_feed_record(3, make_trip("b", "2024-04-29T23:59:59")),
    )
    assert collect_rows(warehouse.read(FEED_LATENESS)) == [
        ("main", date(2024, 5, 1), 3, 1, 1, 0, 86_401)
    ]


def test_feed_lateness_counts_batch_once_across_restart_and_replay(warehouse, deliver):
    with crash_before_publishing(RECORD_LAGS), pytest.raises(StreamingQueryException):
        deliver("feed-lateness", make_feed_record(1, None))
    deliver("feed-lateness")
    remove_first_batch_commit(warehouse, FEED_LATENESS.name)
    deliver("feed-lateness", make_feed_record(2, None))
    assert collect_rows(
        warehouse.read(FEED_LATENESS), "records", "undated_records"
    ) == [(2, 2)]


def test_payment_replay_is_idempotent_and_retracting_last_total_nulls_revenue(
    warehouse, deliver
):
    deliver(
        "payment-kpis",
        make_arrival_record(1, "a", total=5),
        make_arrival_record(2, "b"),
    )
    remove_first_batch_commit(warehouse, PAYMENT_KPIS.name)
    deliver("payment-kpis")
    assert collect_rows(warehouse.read(PAYMENT_KPIS), "trips", "revenue_total") == [
        (2, 5)
    ]
    deliver("payment-kpis", make_arrival_record(3, "a"))
    assert collect_rows(warehouse.read(PAYMENT_KPIS), "trips", "revenue_total") == [
        (2, None)
    ]
