"""Tests for the paginated API against an in-process fake. The domain and token are dummy values."""

import gzip
import io
import json
import re
import sys
import tracemalloc
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from meterhouse.plans.ingest import ingest, plan_windows
from meterhouse.schemas import STAGING, START_COLUMN, INGESTION_STATE
from meterhouse.sources import open_data
from meterhouse.sources.open_data import ROW_ID, OpenDataService, SourceError, Span
from meterhouse.sources.paged import PagedSource, assign_page_positions
from tests.support import RUN_TIME, collect_rows, make_trip

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = "made-up-token"
MARCH = datetime(2024, 3, 1)
MAY = datetime(2024, 5, 1)


class FakeOpenDataServer:
    """In-memory API server that assigns each record a row ID and logs the queries it receives."""

    def __init__(self, records: list[dict]):
        self.records = [
            {ROW_ID: f"row-{n + 500}"} | record for n, record in enumerate(records)
        ]
        self.queries = []

    def __call__(self, request, timeout) -> str:
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        self.queries.append(query)
        matches = self.records
        for field, op, bound in re.findall(
            r"(\S+) (>|<=) '(.*?)'", query.get("$where", "")
        ):
            matches = [
                record
                for record in matches
                if (str(record[field]) > bound) == (op == ">")
            ]
        if "$order" in query:
            matches = sorted(matches, key=lambda record: record[query["$order"]])
            return json.dumps(
                matches[int(query.get("$offset", 0)) :][: int(query["$limit"])]
            )
        starts = [record[START_COLUMN] for record in matches]
        start_bounds = (
            {"first_start": min(starts), "last_start": max(starts)} if matches else {}
        )
        return json.dumps([start_bounds | {"records": str(len(matches))}])

    def upset(self, trip_ids: list[str]) -> None:
        """Delete the first trip, postpone the rest, and insert new trips if the query count is odd."""
        deleted_id, *updated_ids = trip_ids
        self.records = [
            (
                record | make_api_record(record["trip_id"], day=9)
                if record["trip_id"] in updated_ids
                else record
            )
            for record in self.records
            if record["trip_id"] != deleted_id
        ]
        if len(self.queries) % 2:
            self.records += [
                make_api_record("new") | {ROW_ID: f"row-1{deleted_id}{n}"}
                for n in range(7)
            ]


def make_api_record(trip_id, day=2, hour=8, **fields) -> dict:
    return make_trip(trip_id, f"2024-04-{day:02}T{hour:02}:00:00.000", **fields)


def make_service(send, **settings) -> OpenDataService:
    return OpenDataService("trips.example", TOKEN, page_size=2, send=send, **settings)


def served_ids(pages) -> list[str]:
    return [record["trip_id"] for _, body in pages for record in json.loads(body)]


def split_span_recursively(
    api: OpenDataService, span: Span = Span(MARCH, None)
) -> list[Span]:
    subspans = api.divide("cabs", span, 2)
    return (
        subspans
        if len(subspans) < 2
        else [
            leaf
            for subspan in subspans
            for leaf in split_span_recursively(api, subspan)
        ]
    )


def test_keyset_pagination_stops_at_empty_page():
    server = FakeOpenDataServer([make_api_record(trip_id) for trip_id in "abcd"])
    assert served_ids(make_service(server).pages("cabs", Span(MARCH, MAY))) == list(
        "abcd"
    )
    cursors = [re.findall(r"row-\d+", query["$where"]) for query in server.queries]
    assert cursors == [[], ["row-501"], ["row-503"]]


@pytest.mark.parametrize("hours", [1, 5], ids=["one-instant", "several-hours"])
def test_source_changes_during_scan_do_not_skip_unchanged_records(hours):
    trip_ids = "abcdefghijklmnopq"
    server = FakeOpenDataServer(
        [make_api_record(trip_id, hour=n % hours) for n, trip_id in enumerate(trip_ids)]
    )
    api, fetched_ids = make_service(server), []
    for span in split_span_recursively(api):
        for page in api.pages("cabs", span):
            if original_ids := [
                trip_id for trip_id in served_ids([page]) if trip_id != "new"
            ]:
                fetched_ids += original_ids
                server.upset(original_ids)
    assert sorted(fetched_ids) == list(trip_ids)


def test_spans_cover_every_record_once_and_skip_empty_years():
    records = [make_api_record(hour, hour=hour) for hour in range(9)]
    records += [make_trip("future", "2042-01-01T00:00:00.000")]
    api = make_service(FakeOpenDataServer(records))
    ids_per_span = [
        served_ids(api.pages("cabs", span)) for span in split_span_recursively(api)
    ]
    assert all(0 < len(ids) <= 4 for ids in ids_per_span)
    assert sum(ids_per_span, []) == [record["trip_id"] for record in records]


def test_skewed_timestamp_is_split_across_spans_despite_duplicate_trip_ids():
    trip_ids = [None] * 6 + ["0"] * 7
    api = make_service(
        FakeOpenDataServer([make_api_record(trip_id) for trip_id in trip_ids])
    )
    ids_per_span = [
        served_ids(api.pages("cabs", span)) for span in split_span_recursively(api)
    ]
    assert (
        all(len(ids) <= 4 for ids in ids_per_span) and sum(ids_per_span, []) == trip_ids
    )


def test_fetch_returns_all_records_when_planning_needs_multiple_passes(
    spark, warehouse
):
    records = [make_api_record(n, hour=n % 2) for n in range(9)] + [
        make_api_record("late", day=30)
    ]
    source = PagedSource(
        spark, make_service(FakeOpenDataServer(records)), ["cabs"], 2, pages_per_span=1
    )
    actual = dict(
        collect_rows(
            source.fetch(plan_windows(warehouse, source)), "record_no", "trip_id"
        )
    )
    assert list(actual.values()) == [*"024681357", "late"]


def test_pagination_continues_after_short_pages():
    server = FakeOpenDataServer([make_api_record(trip_id) for trip_id in "abc"])
    api = make_service(lambda *args: json.dumps(json.loads(server(*args))[:1]))
    assert served_ids(api.pages("cabs", Span(MARCH, MAY))) == list("abc")


def test_requests_use_https_timeout_and_token_header(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.full_url.startswith(
            "https://trips.example/resource/cab%2Fs.json?"
        )
        assert (request.get_header("X-app-token"), timeout) == (TOKEN, 90)
        assert TOKEN not in request.full_url and TOKEN not in request.headers.values()
        response = io.BytesIO(gzip.compress(b'[{"last_start": "2024-04-02"}]'))
        response.headers = {"Content-Encoding": "gzip"}
        return response

    monkeypatch.setattr(open_data, "urlopen", fake_urlopen)
    api = OpenDataService("trips.example", TOKEN)
    assert api.latest_start("cab/s") == "2024-04-02"
    assert TOKEN not in repr(api)


@pytest.mark.parametrize(
    "outcome",
    [
        TimeoutError(),
        HTTPError("", 503, "busy", {}, None),
        "[{",
        '{"error": true}',
        "[1]",
    ],
)
def test_failed_request_raises_source_error(outcome):
    def send(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    with pytest.raises(SourceError) as exc_info:
        list(make_service(send).pages("cabs", Span(MARCH, MAY)))
    assert TOKEN not in str(exc_info.value)


def test_ingest_paginates_on_executors_without_persisting_token(
    spark, warehouse, tmp_path
):
    records = [make_api_record(n, day=n % 3 + 1, hour=n, total=1) for n in range(12)]
    records += [
        make_api_record(0, day=1, hour=0, total=7),
        make_trip("old", "2023-01-01T00:00:00.000"),
    ]
    source = PagedSource(
        spark, make_service(FakeOpenDataServer(records)), ["cabs"], 2, pages_per_span=1
    )
    ingest(warehouse, source, RUN_TIME)

    staged_totals = dict(collect_rows(warehouse.read(STAGING), "trip_id", "trip_total"))
    assert staged_totals == {str(n): 1 for n in range(12)} | {"0": 7}
    assert collect_rows(warehouse.read(INGESTION_STATE), "last_watermark_ts") == [
        (datetime(2024, 4, 3, 11),)
    ]
    file_contents = (
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert not any(TOKEN.encode() in content for content in file_contents)


def test_failed_page_aborts_ingest_without_advancing_watermark(spark, warehouse):
    server = FakeOpenDataServer([make_api_record(trip_id) for trip_id in "abc"])

    def send(request, timeout):
        if "row-501" in request.full_url:
            raise TimeoutError("timed out")
        return server(request, timeout)

    with pytest.raises(Exception, match="timed out"):
        ingest(warehouse, PagedSource(spark, make_service(send), ["cabs"], 2), RUN_TIME)
    assert collect_rows(
        warehouse.read(INGESTION_STATE), "dataset", "last_watermark_ts"
    ) == [("cabs", None)]
    assert not warehouse.table(STAGING).exists


def test_page_positions_are_assigned_across_whole_dataset(spark, warehouse):
    records = [
        make_api_record("z", day=1),
        make_api_record("a"),
        make_api_record("a"),
        make_api_record("b"),
        make_api_record(None),
    ]
    numbered_records = [record | {"row_no": 10 + n} for n, record in enumerate(records)]
    api = make_service(
        FakeOpenDataServer(numbered_records + numbered_records[:1]),
        sequence_field="row_no",
    )
    source = PagedSource(spark, api, ["cabs"], 2)
    positions_df = assign_page_positions(
        source.fetch(plan_windows(warehouse, source)), page_size=2
    )
    actual = collect_rows(positions_df, "record_no", "page_offset", "page_position")
    assert actual == [(10, 0, 0), (11, 0, 1), (12, 2, 0), (13, 2, 1), (14, 4, 0)]


def test_pagination_peak_memory_is_below_response_body_size():
    fields = {f"field_{n}": f"made-up value {n}" for n in range(20)}
    body = json.dumps([{ROW_ID: f"row-{n}", **fields} for n in range(5000)])
    responses = iter([body, "[]"])
    api = make_service(lambda request, timeout: next(responses))
    tracemalloc.start()
    try:
        assert list(api.pages("cabs", Span(MARCH, MAY))) == [(0, body)]
        assert tracemalloc.get_traced_memory()[1] < len(body)
    finally:
        tracemalloc.stop()
