"""Tests for the fact and KPI tables against hand-calculated expected values."""

import hashlib
import json
from decimal import Decimal

import pytest

from meterhouse.functions.arithmetic import exact_sum, rounded_ratio
from meterhouse.functions.fingerprint import to_canonical_json, fingerprint
from meterhouse.operators.fact import derive_fact
from meterhouse.operators.records import get_latest_deliveries, add_audit_columns
from meterhouse.schemas import TRIP_FIELDS
from meterhouse.scratch import materialize
from tests.support import (
    RUN_TIME,
    make_fact_df,
    make_input_df,
    collect_rows,
    make_df,
    make_trip,
)


@pytest.fixture(scope="module")
def trips(spark):
    cash = {"seconds": 600, "miles": 2, "pickup": 8, "payment": "Cash"}
    card = {"seconds": 1800, "miles": 15, "pickup": 8, "payment": "Credit Card"}
    free = {"seconds": "900.0", "pickup": 76, "dropoff": 76, "payment": "Unknown"}
    raw_trips = [
        make_trip("a", "2024-01-01T08:00:00.000", **cash, dropoff=32, tips=0, total=10),
        make_trip("b", "2024-01-01T08:15:00Z", **card, tips=5, total=40),
        make_trip(
            "c", "2024-01-01T23:45:00-06:00", seconds=0, miles=1, dropoff=8, tips="abc"
        ),
        make_trip("d", "junk", **cash, total=9),
        make_trip("e", "2024-01-02T00:00:00.000", **free, tips=1, total=0),
        make_trip(
            "f", "2024-01-02T00:15:00.000", miles=3, pickup=76, dropoff=8, total=-5
        ),
        make_trip("a", "2024-01-01T08:00:00.000", **cash, tips=2, total=12),
    ]
    batch_df = make_input_df(
        spark, "raw_trips", (row | {"arrival_no": n} for n, row in enumerate(raw_trips))
    )
    return materialize(
        derive_fact(add_audit_columns(get_latest_deliveries(batch_df), RUN_TIME))
    )


def lines(df) -> list[str]:
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in collect_rows(df)
    ]


def test_speed_rounds_once_and_is_null_on_overflow_or_invalid_duration(spark):
    expected = {
        ("0.001", 7200): Decimal("0.001"),
        ("-0.001", 7200): Decimal("-0.001"),
        ("0.001", 7201): 0,
        ("2777.000", 1): 9_997_200,
        ("2778.000", 1): None,
        ("1.000", 0): None,
        ("1.000", -5): None,
    }
    fact_df = make_fact_df(
        spark,
        (make_trip("t", miles=miles, seconds=seconds) for miles, seconds in expected),
    )
    actual = collect_rows(fact_df, "trip_miles", "trip_seconds", "speed_mph")
    assert {
        (str(miles), seconds): speed for miles, seconds, speed in actual
    } == expected


def test_ratio_just_below_half_is_not_rounded_up(spark):
    pairs = [
        (1, 20_000),
        (-1, 20_000),
        (10**13, 2 * 10**17 + 1),
        (1, 0),
        (None, 3),
        (10**15, 1),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    input_df = make_df(spark, "n int, a bigint, b bigint", rows)
    actual = collect_rows(input_df.selectExpr("n", rounded_ratio("a", "b", 4)))
    assert [ratio for _, ratio in actual] == [
        Decimal("1e-4"),
        Decimal("-1e-4"),
        0,
        None,
        None,
        None,
    ]


def test_sums_are_exact_beyond_double_precision(spark):
    amounts_df = spark.range(2_000_001).selectExpr(
        "CAST(99999999.99 AS DECIMAL(10,2)) AS amount"
    )
    assert (
        amounts_df.selectExpr(exact_sum("amount")).first()[0]
        == Decimal("99999999.99") * 2_000_001
    )


def test_fingerprint_is_md5_of_canonical_json(spark):
    company_name = 'Táxi "霧"\\u001F\x1f\n\x00\x7f😀'
    trip = make_trip(
        "t",
        "2024-03-10T02:30:00.9",
        company=company_name,
        seconds=-3,
        fare=100,
        tips="0.50",
    )
    trip |= {"tolls": 0, "pickup_centroid_latitude": "0.0000001"}
    staged_df = make_input_df(spark, "stg_trips", [trip])
    canonical_json, digest = staged_df.select(
        to_canonical_json(), fingerprint()
    ).first()

    expected_fields = dict.fromkeys(TRIP_FIELDS) | trip
    expected_fields |= {
        "trip_start_timestamp": "2024-03-10 02:30:00",
        "fare": 100.0,
        "tips": 0.5,
    }
    expected_fields |= {"tolls": 0.0, "pickup_centroid_latitude": 1e-7}
    expected = json.dumps(
        expected_fields, sort_keys=True, ensure_ascii=False, separators=",:"
    )
    assert canonical_json == expected.replace("1e-07", "0.0000001")
    assert digest == hashlib.md5(canonical_json.encode()).hexdigest()
