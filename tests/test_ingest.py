"""Tests for cursor-based incremental ingestion: windows, state, archive, quarantine and recovery."""

import json
from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest

from meterhouse.plans.archive import land_pages, replay
from meterhouse.plans.ingest import backfill, ingest
from meterhouse.plans.queries import land_raw_pages
from meterhouse.schemas import STAGING, START_COLUMN, INGESTION_STATE, TRIP_FIELDS
from meterhouse.sources.feed import FeedTable
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    LATER_RUN_TIME,
    RUN_TIME,
    SimulatedCrash,
    make_feed_record,
    make_input_df,
    make_page,
    collect_rows,
    crash_before_publishing,
    make_trip,
    write_inputs,
)

CURSOR = datetime(2024, 3, 31, 23, 45)
OLD_STATE = ("main", CURSOR, None, None, "note")


def feed(spark, *bodies, dataset="main") -> FeedTable:
    records = (
        make_feed_record(record_no, body, dataset)
        for record_no, body in enumerate(bodies)
    )
    return FeedTable(make_input_df(spark, "trip_feed", records))


@pytest.fixture
def with_cursor(spark, warehouse):
    state_df = make_input_df(
        spark, "ingestion_state", [dict(zip(INGESTION_STATE.columns, OLD_STATE))]
    )
    warehouse.table(INGESTION_STATE).with_rows(state_df).publish()
    return warehouse


def test_initial_load_looks_back_from_latest_trip_and_reports_undated_datasets(
    spark, warehouse, caplog
):
    records = [
        make_feed_record(1, make_trip("at-the-edge", "2024-01-01T00:00:00")),
        make_feed_record(
            2,
            make_trip("inside", "2024-01-01T00:00:01") | {"unknown": {"kept": [1.10]}},
        ),
        make_feed_record(3, make_trip(None, "2024-03-01T00:00:00")),
        make_feed_record(4, make_trip("undated", "soon"), "broken"),
    ]
    result = ingest(
        warehouse, FeedTable(make_input_df(spark, "trip_feed", records)), RUN_TIME
    )

    assert result.failed_datasets == ("broken",) and "'broken'" in caplog.text
    assert collect_rows(warehouse.read(STAGING), "trip_id", "ingested_at") == [
        ("inside", RUN_TIME)
    ]
    assert collect_rows(warehouse.read(INGESTION_STATE)) == [
        ("broken", None, None, None, None),
        ("main", datetime(2024, 3, 1), RUN_TIME, "ok", None),
    ]
    landed = collect_rows(
        warehouse.archive("feed").read(), "record_no", "since_date", "run_id", "record"
    )
    partition = (date(2024, 1, 1), 20240510060000)
    assert landed == [
        (record["record_no"], *partition, record["body"]) for record in records[1:3]
    ]
    assert collect_rows(warehouse.quarantine("feed").read(), "record_no", "reason") == [
        (3, "no_trip_id")
    ]


def test_cursor_is_exclusive_and_rerun_is_idempotent(spark, with_cursor):
    starts = {"before": "23:44:59", "at": "23:45:00", "after": "23:45:01"}
    source = feed(
        spark,
        *(
            make_trip(trip_id, f"2024-03-31T{start}")
            for trip_id, start in starts.items()
        ),
    )
    assert ingest(with_cursor, source, RUN_TIME).upsert.inserted == 1
    assert ingest(with_cursor, source, LATER_RUN_TIME).upsert.days == {}
    assert collect_rows(with_cursor.read(STAGING), "trip_id", "ingested_at") == [
        ("after", RUN_TIME)
    ]
    new_cursor = CURSOR + timedelta(seconds=1)
    assert collect_rows(with_cursor.read(INGESTION_STATE)) == [
        ("main", new_cursor, RUN_TIME, "ok", "note")
    ]


def test_overlap_loads_late_arriving_trips_without_rewinding_cursor(spark, with_cursor):
    source = feed(
        spark,
        make_trip("late", "2024-03-30T10:00:00"),
        make_trip("older", "2024-03-20T10:00:00"),
    )
    ingest(with_cursor, source, RUN_TIME, overlap=timedelta(days=3))
    assert collect_rows(with_cursor.read(STAGING), "trip_id") == [("late",)]
    assert collect_rows(with_cursor.read(INGESTION_STATE)) == [
        ("main", CURSOR, RUN_TIME, "ok", "note")
    ]


def test_loads_only_requested_datasets(spark, with_cursor):
    result = ingest(
        with_cursor, feed(spark, make_trip("a")), RUN_TIME, datasets=["elsewhere"]
    )
    assert result.failed_datasets == ("elsewhere",)
    assert with_cursor.read(STAGING).isEmpty()
    assert OLD_STATE in collect_rows(with_cursor.read(INGESTION_STATE))


def test_backfill_loads_full_days_without_updating_cursors(spark, with_cursor):
    starts = ["01-31T23:59:59", "02-01T00:00:00", "02-02T23:59:59", "02-02T23:59:59.5"]
    source = feed(
        spark, *(make_trip(n, f"2024-{start}") for n, start in enumerate(starts))
    )
    backfill(with_cursor, source, date(2024, 2, 1), date(2024, 2, 2), RUN_TIME)
    assert collect_rows(with_cursor.read(STAGING), "trip_id") == [("1",), ("2",)]
    assert with_cursor.table(INGESTION_STATE).version == 1
    with pytest.raises(ValueError, match="before"):
        backfill(with_cursor, source, date(2024, 2, 2), date(2024, 2, 1), RUN_TIME)


@pytest.mark.parametrize(
    "table", [STAGING, INGESTION_STATE], ids=lambda spec: spec.name
)
def test_rerun_completes_interrupted_load(spark, with_cursor, table):
    source = feed(spark, make_trip("a"), make_trip("b"), make_trip(None))
    with crash_before_publishing(table), pytest.raises(SimulatedCrash):
        ingest(with_cursor, source, RUN_TIME)
    assert collect_rows(with_cursor.read(INGESTION_STATE)) == [OLD_STATE]

    ingest(with_cursor, source, RUN_TIME)
    assert collect_rows(with_cursor.read(STAGING), "trip_id") == [("a",), ("b",)]
    assert collect_rows(with_cursor.read(INGESTION_STATE), "last_watermark_ts") == [
        (datetime(2024, 4, 2, 8, 15),)
    ]
    assert with_cursor.archive("feed").read().count() == 3
    assert with_cursor.quarantine("feed").read().count() == 1


def test_archive_replay_reproduces_loaded_rows(spark, with_cursor):
    first_feed = feed(
        spark,
        make_trip("a", "2024-04-03", total=1),
        make_trip("a", "2024-04-02"),
        make_trip("b"),
    )
    second_feed = feed(spark, make_trip("b", "2024-04-01", total="2.005"))
    ingest(with_cursor, first_feed, RUN_TIME)
    ingest(with_cursor, second_feed, LATER_RUN_TIME, overlap=timedelta(days=3))
    loaded_rows = collect_rows(with_cursor.read(STAGING), *TRIP_FIELDS)
    assert [
        start.day for (start,) in collect_rows(with_cursor.read(STAGING), START_COLUMN)
    ] == [1, 3]

    with_cursor.table(STAGING).emptied().publish()
    replay(with_cursor, "feed", LATER_RUN_TIME)
    assert collect_rows(with_cursor.read(STAGING), *TRIP_FIELDS) == loaded_rows


def test_pages_are_landed_once_as_json_lines_and_bad_pages_are_recorded(
    spark, warehouse, tmp_path
):
    record = {"trip_id": "é", "note": "two\nlines},{", "place": {"at": [1.5, None]}}
    # The truncated body is synthetic.
    pages = [
        make_page(
            1, json.dumps([record, record], indent=2, ensure_ascii=False), run_id=1
        ),
        make_page(2, [{}], run_id=2),
        make_page(3, '[{"trip_id": "cut', run_id=2),
        make_page(4, [record], run_id=2, http_status=503),
        make_page(5, None, run_id=2, http_status=None),
    ]
    land_pages(warehouse, make_input_df(spark, "api_pages", pages[:3]))
    killed_task_dir = (
        tmp_path
        / "warehouse/raw/pages/_temporary/0/task_0/since_date=2024-04-01/run_id=2"
    )
    killed_task_dir.mkdir(parents=True)
    (killed_task_dir / "part-left-behind.txt").write_text('{"record":{}}\n')
    land_pages(warehouse, make_input_df(spark, "api_pages", pages))

    def read_archived_records(run_id: int) -> list[dict]:
        run_dir = (
            tmp_path / f"warehouse/raw/pages/since_date=2024-04-01/run_id={run_id}"
        )
        text = "".join(
            part.read_text(encoding="utf-8") for part in run_dir.glob("part-*")
        )
        return [json.loads(line)["record"] for line in text.splitlines()]

    assert (read_archived_records(1), read_archived_records(2)) == (
        [record, record],
        [{}],
    )
    bad_pages = collect_rows(warehouse.bad_pages().read(), "page_id", "reason")
    assert bad_pages == [(3, "unreadable_body"), (4, "http_503"), (5, "timeout")]

    replay(warehouse, "pages", RUN_TIME)
    assert collect_rows(warehouse.read(STAGING), "trip_id") == [("é",)]
    assert collect_rows(
        warehouse.quarantine("pages").read(), "page_id", "page_position"
    ) == [(2, 0)]


def test_archive_round_trips_all_records_from_valid_pages(spark, tmp_path):
    pages = make_edge_case_tables()["api_pages"]
    expected = []
    for response in sorted(pages, key=lambda response: response["page_id"]):
        with suppress(TypeError, ValueError):
            records = json.loads(response["body"])
            if response["http_status"] == 200 and all(
                isinstance(item, dict) for item in records
            ):
                partition = (response["run_id"], date(2024, 4, 1))
                expected += [
                    (
                        response["page_id"],
                        position,
                        *partition,
                        record.get("trip_id"),
                        len(record),
                        record,
                    )
                    for position, record in enumerate(records)
                ]
    actual = collect_rows(
        land_raw_pages(spark, write_inputs(tmp_path, api_pages=pages))
    )
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == expected
