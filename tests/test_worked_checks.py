"""Tests for each data quality check, using small datasets with synthetic errors."""

from tests.support import make_feed_record, make_page, make_trip

APRIL, DAY = "2024-04-01", "2024-04-02"


def make_arrivals_with_duplicate(*trips: dict) -> list[dict]:
    """Assign arrival numbers starting at 1 and append a duplicate of the first trip."""
    arrivals = [
        trip | {"arrival_no": arrival_no} for arrival_no, trip in enumerate(trips, 1)
    ]
    return arrivals + arrivals[:1]


def test_constraint_violations(worked):
    batch = make_arrivals_with_duplicate(
        make_trip("a", fare=""),
        make_trip("a", payment="é" * 32, company="x" * 129),
        make_trip(None, "soon", seconds="1.5"),
        make_trip("A", miles="2777.778", seconds="1"),
        make_trip("a ", miles="2777.777", seconds="1"),
    )
    worked.given(raw_trips=batch)
    worked.expect(
        "constraint_violations",
        (1, "fare", "bad_value", ""),
        (1, "trip_id", "repeated_key", "a"),
        (2, "company", "too_long", "x" * 129),
        (3, "trip_id", "null_key", None),
        (3, "trip_seconds", "bad_value", "1.5"),
        (3, "trip_start_timestamp", "bad_value", "soon"),
        (4, "speed_mph", "speed_overflow", None),
    )


def test_staging_change_set(worked):
    batch = make_arrivals_with_duplicate(
        make_trip("edited", total="1"),
        make_trip("edited", company=""),
        make_trip("respelled", "2024-04-02 08:15", total="5e0"),
        make_trip("new", total="2.005"),
        make_trip(None, total="9"),
    )
    worked.given(
        make_trip("edited", total=7), make_trip("respelled", total=5), raw_trips=batch
    )
    worked.expect(
        "staging_change_set",
        ("edited", 2, 2, "update", "company,trip_total", -7),
        ("new", 4, 1, "insert", None, 2.01),
        ("respelled", 3, 1, "unchanged", None, 0),
    )


def test_feed_field_drift(worked):
    first_ts = "2024-05-01 00:00:00"
    second_ts = "2024-05-02 00:00:00"
    first_record = make_feed_record(1, '{"fare":1,"fare":"2","Fare":{"tips":1}}')
    second_record = make_feed_record(
        2, {"fare": "3", "tips": None}, published_at=second_ts
    )
    worked.given(
        trip_feed=[
            first_record,
            first_record,
            second_record,
            make_feed_record(3, '{"fare":'),
            make_feed_record(4, "[]"),
        ]
    )
    worked.expect(
        "feed_field_drift",
        ("main", "Fare", "object", 1, 0.5, first_ts, first_ts, False),
        ("main", "fare", "string", 2, 1, first_ts, second_ts, True),
        ("main", "tips", "null", 1, 0.5, second_ts, second_ts, True),
    )


def test_cursor_missed_trips(worked):
    payloads = [
        make_trip("at", total="3"),
        make_trip("after", "2024-04-02T08:15:01"),
        make_trip("corrected", APRIL, total="4"),
        make_trip("known", APRIL),
        make_trip("undated", None),
        make_trip("moved-on", APRIL),
        make_trip("moved-on", "2024-04-03"),
    ]
    feed = [
        make_feed_record(number, payload) for number, payload in enumerate(payloads)
    ]
    worked.given(
        make_trip("corrected", APRIL, total=10),
        make_trip("known", APRIL),
        trip_feed=[*feed, make_feed_record(9, make_trip("no-cursor", APRIL), "other")],
        ingestion_state=[
            {"dataset": "main", "last_watermark_ts": "2024-04-02T08:15:00"}
        ],
    )
    worked.expect(
        "cursor_missed_trips",
        ("at", "main", 0, "2024-04-02 08:15:00", "at_cursor", "missing", 3),
        ("corrected", "main", 2, "2024-04-01 00:00:00", "before_cursor", "stale", -6),
        ("undated", "main", 4, None, "no_start", "missing", 0),
    )


def test_page_run_audit(worked):
    pages = [
        make_page(1, [make_trip("a"), make_trip(None)]),
        make_page(2, [make_trip("a"), make_trip(None)], page_offset=2),
        make_page(3, [], page_offset=4),
        make_page(4, [], run_id=2, page_offset=1),
        make_page(5, [make_trip("a")], run_id=3),
        make_page(6, [make_trip("a")], run_id=4, http_status=500),
        make_page(7, "[1]", run_id=4, page_offset=3),
    ]
    worked.given(api_pages=pages)
    worked.expect(
        "page_run_audit",
        (1, 3, 0, 4, 1, 0, "complete"),
        (2, 1, 0, 0, 0, 1, "gap"),
        (3, 1, 0, 1, 0, 0, "unfinished"),
        (4, 2, 2, 0, 0, 1, "failed"),
    )


def test_staging_column_profile_reports_null_and_duplicate_keys(worked):
    worked.given(
        make_trip("a", company="", fare=-1),
        make_trip("a", company=" ", fare=2),
        make_trip(None),
        make_trip("b", None),
    )
    worked.expect(
        "staging_column_profile",
        (None, "company", 1, 1, 0, None, None),
        (None, "fare", 1, 1, 0, None, None),
        (None, "trip_id", 1, 0, 1, None, None),
        (APRIL, "company", 3, 1, 2, None, None),
        (APRIL, "fare", 3, 1, 2, -1, 2),
        (APRIL, "trip_id", 3, 1, 1, None, None),
        where="column_name IN ('trip_id', 'company', 'fare')",
    )


def test_trip_plausibility_report(worked):
    worked.given(
        make_trip(
            "sound",
            DAY,
            end=DAY,
            company="A",
            fare=5,
            tips=1,
            total=6,
            miles=1,
            seconds=36,
        ),
        make_trip("blank", company="A", total=6),
        make_trip("cent-off-and-fast", fare=5, total=5.01, miles=1.001, seconds=36),
        make_trip("refund", tolls=-1, seconds=0, end=DAY),
    )
    worked.expect(
        "trip_plausibility_report",
        (None, 2, 1, 1, 1, 1, 1, 2),
        ("A", 2, 0, 0, 0, 0, 0, 0),
    )


def test_duplicate_groups_and_surplus_copies(worked):
    worked.given(
        *(
            make_trip(trip_id, company="A", total=4, source_hash=trip_id)
            for trip_id in "baZ"
        ),
        make_trip("c", company="a", total=4),
        *(make_trip(trip_id) for trip_id in "de"),
        *(make_trip(trip_id, None) for trip_id in "fg"),
    )
    worked.expect(
        "duplicate_trip_groups",
        ("Z", "['Z', 'a', 'b']", 3, DAY, "A", 8),
        ("d", "['d', 'e']", 2, DAY, None, None),
    )
    worked.expect(
        "surplus_trip_copies",
        ("a", "Z", DAY, "A", 4),
        ("b", "Z", DAY, "A", 4),
        ("e", "d", DAY, None, None),
    )


def test_trip_restatements(worked):
    worked.given(
        make_trip("same", source_hash="other"),
        make_trip("moved", "2024-05-01", total=1),
        make_trip("undated-now", None, total=2),
        make_trip("late", "2024-04-02T23:59:59", total=3),
        make_trip("next-period", "2024-04-03"),
        legacy_fact_trips=[
            make_trip("same"),
            make_trip("moved"),
            make_trip("undated-now", total=2),
        ],
    )
    worked.expect(
        "trip_restatements",
        ("late", "added", None, DAY, None, 3, 3),
        ("moved", "changed", DAY, "2024-05-01", None, 1, 1),
        ("undated-now", "removed", DAY, None, 2, None, -2),
    )
