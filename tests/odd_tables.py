"""Small input tables covering edge cases. All rows, including malformed text, are synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.support import make_feed_record, make_page, make_trip

COMPANIES = [
    "Acme",
    "acme ",
    " Ácme",
    "A \n cme",
    "",
    " ",
    None,
    '霧 "Cab",\\',
    "Zed",
    "😀",
    "～",
]
PAYMENTS = ["Cash", "Cash ", "cash", "Unknown", None, "", "Credit Card"]
AREAS = [1, 1, 1, 2, 2, 3, 0, 999, -4, None]
COORDINATES = [
    (36.5, -43.1),
    (36.505, -43.105),
    (36.51, -43.1),
    (0, 0),
    (-0.001, 0.0000001),
    (1, None),
]
WITH_UNKNOWN_FIELDS = make_trip(
    "extra", Company="x", quote={"fare": 1, "list": [{}, {}]}, pooled=True
)


def _random_trip(rng: random.Random, trip_id: str, start: datetime | None) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    dropoff_latitude, dropoff_longitude = rng.choice(COORDINATES)
    small_total = rng.randrange(100)
    large_total = rng.randrange(20_000)
    return make_trip(
        trip_id,
        start and start.isoformat(),
        end=start and (start + timedelta(minutes=rng.choice([-15, 0, 30]))).isoformat(),
        seconds=rng.choice([None, 0, -60, 1, 900, 900, 1800, 5000, 200_000]),
        miles=rng.choice([None, 0, "0.001", 2, "3.335", -1, 2778, "9999999.999"]),
        pickup=rng.choice(AREAS),
        dropoff=rng.choice(AREAS),
        payment=rng.choice(PAYMENTS),
        company=rng.choice(COMPANIES),
        fare=rng.choice([None, 0, 8, "-3.50"]),
        tips=rng.choice([None, 0, 2, "-0.01"]),
        tolls=rng.choice([None, 0]),
        extras=rng.choice([None, 0, "1.50"]),
        total=rng.choice([None, 0, 10, 10, 10, "-5.25", small_total, large_total]),
        latitude=latitude,
        longitude=longitude,
        dropoff_centroid_latitude=dropoff_latitude,
        dropoff_centroid_longitude=dropoff_longitude,
    )


def _make_staged_trips(rng: random.Random) -> list[dict]:
    # 2024-03-10 has a DST gap (02:00 to 03:00) in the test session's time zone.
    trips_per_day = {
        "2024-03-10": 260,
        "2024-03-31": 30,
        "2024-02-29": 8,
        "2023-11-05": 5,
        "1969-12-31": 3,
    }
    trips_per_day |= {f"2024-02-{day:02}": 4 for day in (4, 11, 18, 25)}
    start_times = [
        datetime.fromisoformat(day)
        + timedelta(minutes=rng.choice([0, 90, 135, 150, 157, 1425]))
        for day, count in trips_per_day.items()
        for _ in range(count)
    ]
    trips = [
        _random_trip(rng, f"s{n}", start)
        for n, start in enumerate([*start_times, None, None])
    ]
    duplicates = [trips[0] | {"trip_id": trip_id} for trip_id in ("", "S0", "😀", "～")]
    minimal_trips = [
        make_trip("bare", "2024-03-20T12:00:00"),
        make_trip("bare-copy", "2024-03-20T12:00:00"),
    ]
    return [
        *trips,
        *duplicates,
        *minimal_trips,
        make_trip("refund", "2023-09-01T00:00:00", total=-9, tips=1),
    ]


def _make_deliveries(rng: random.Random, staged_trips: list[dict]) -> list[dict]:
    watermark = datetime(2024, 3, 31, 23, 45)
    offsets = [-90 * 86400, -3 * 86400, -86400, -1, 0, 1, 86400, 20 * 86400]
    trip_ids = [
        None,
        "",
        "0000",
        "0000",
        *(f"n{n}" for n in range(25)),
        *(f"s{n}" for n in range(8)),
    ]
    random_trips = [
        _random_trip(
            rng,
            rng.choice(trip_ids),
            watermark + timedelta(seconds=rng.choice(offsets)),
        )
        for _ in range(90)
    ]
    return [
        *random_trips,
        *staged_trips[290:300],
        make_trip(
            "refund",
            "20240402T081500Z",
            total="1.005",
            seconds="6e2",
            pickup="1.5",
            fare="$3",
        ),
        make_trip(
            "bare", "junk", payment="p" * 33, company="é" * 128, total="100000000"
        ),
        make_trip(
            "x" * 65,
            "2024-03-31T23:59:59.5",
            miles=" 2778 ",
            seconds="1.0",
            total=99_999,
        ),
        make_trip("leap", "2024-01-31 23:59:59.500+05:30", tips="NaN"),
    ]


def _duplicate_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows + rows[:9], len(rows) + 9)


def _make_feed_records(rng: random.Random, incoming_trips: list[dict]) -> list[dict]:
    malformed_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"trip_id": "cut',
        '{"trip_id": "x"} tail',
        "{}",
    ]
    datasets = ["main", "main", "new", "Main"]
    records = [
        make_feed_record(7 * n, payload, rng.choice(datasets), f"2024-04-0{n % 3 + 1}")
        for n, payload in enumerate(
            [*incoming_trips, *malformed_payloads, WITH_UNKNOWN_FIELDS]
        )
    ]
    return [*records, make_feed_record(-1, make_trip("undated", None), "no-starts")]


def _pages(incoming_trips: list[dict]) -> list[dict]:
    drifted_trip = WITH_UNKNOWN_FIELDS
    return [
        make_page(100, [], 0, 10),
        make_page(101, [], 1, 10),
        make_page(102, "[{}, 1]", 2, 10),
        make_page(103, json.dumps([drifted_trip])[:-1], 3, 10),
        make_page(104, [drifted_trip], 4, 10, http_status=500),
        make_page(105, None, 9, 0, http_status=None),
        make_page(107, incoming_trips[-4:], 10, 3_000_000),
        make_page(106, json.dumps([drifted_trip, drifted_trip, {}], indent=1), 10, 4),
        *(
            make_page(n, incoming_trips[2 * n : 2 * n + 2], n // 5, n % 5 * 2)
            for n in range(40)
            if n != 7
        ),
    ]


def _make_legacy_trips(staged_trips: list[dict]) -> list[dict]:
    return [
        *staged_trips[:40],
        staged_trips[41] | {"trip_total": 1},
        staged_trips[42] | {"trip_start_timestamp": None},
        make_trip("gone", "2024-03-01T00:00:00", total=4),
        make_trip("bare", "2024-03-02T00:00:00"),
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    staged_trips = _make_staged_trips(rng)
    incoming_trips = _make_deliveries(rng, staged_trips)
    load_metadata = {"ingested_at": "2024-04-01T06:00:00", "source_hash": "0" * 32}
    batch = [
        row | {"arrival_no": 3 * n, "received_at": "2024-05-01"}
        for n, row in enumerate(incoming_trips)
    ]
    return {
        "stg_trips": [row | load_metadata for row in staged_trips],
        "legacy_fact_trips": _make_legacy_trips(staged_trips),
        "raw_trips": _duplicate_and_shuffle(rng, batch),
        "trip_feed": _duplicate_and_shuffle(
            rng, _make_feed_records(rng, incoming_trips)
        ),
        "api_pages": _pages(incoming_trips),
        "ingestion_state": [
            {
                "dataset": "main",
                "last_watermark_ts": "2024-03-31T23:45:00",
                "notes": "kept",
            },
            {"dataset": "Main"},
            {"dataset": "retired", "last_watermark_ts": "2023-01-01", "status": "ok"},
            {"dataset": "unused"},
        ],
    }
