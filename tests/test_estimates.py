"""Tests that sketches and samples stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from meterhouse.reports import estimates, queries
from meterhouse.schemas import START_COLUMN
from meterhouse.sources.inputs import read_trips
from tests.support import (
    make_feed_record,
    make_input_df,
    collect_rows,
    make_trip,
    write_inputs,
)

TRIP_COUNTS_BY_DATE = {
    date(2024, 1, 30): 30_000,
    date(2024, 1, 31): 101,
    date(2024, 2, 1): 100,
    date(2024, 2, 2): 1,
}


@pytest.fixture(scope="module")
def trips() -> list[dict]:
    rng = random.Random(11)

    def generate_total():
        amount = Decimal(int(rng.lognormvariate(7.5, 1))) / 100
        choices = [amount, -amount, 0, None, Decimal("99999999.99")]
        return rng.choices(choices, [900, 30, 30, 30, 1])[0]

    days = [day for day, count in TRIP_COUNTS_BY_DATE.items() for _ in range(count)]
    return [
        make_trip(
            n,
            day.isoformat(),
            total=generate_total(),
            company=rng.choice(["Acme", "Acme", "", None]),
        )
        for n, day in enumerate(days)
    ]


@pytest.fixture(scope="module")
def folder(spark, trips, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("estimates"), stg_trips=trips)


def sorted_totals(trips, *key_funcs) -> dict:
    groups = defaultdict(list)
    for row in trips:
        for key_func in key_funcs if row["trip_total"] is not None else ():
            groups[
                key_func(date.fromisoformat(row[START_COLUMN]), row["company"])
            ].append(row["trip_total"])
    return {group: sorted(totals) for group, totals in groups.items()}


def test_daily_percentiles_are_within_rank_error_bound(spark, trips, folder):
    totals_by_day = sorted_totals(trips, lambda day, _: day)
    actual = collect_rows(queries.approx_daily_p99(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        day: len(totals) for day, totals in totals_by_day.items()
    }
    for day, count, *values in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(totals_by_day[day], value) + 1
            max_rank = bisect_right(totals_by_day[day], value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_stored_sketch_percentiles_are_within_half_a_percent(spark, trips, folder):
    totals_by_group = sorted_totals(
        trips,
        lambda day, company: (company, day.replace(day=1)),
        lambda _, company: (company, None),
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_company_percentiles(spark, folder))
    }
    assert actual.keys() == totals_by_group.keys()
    for group, totals in totals_by_group.items():
        expected = [
            float(totals[math.ceil(len(totals) * percentile / 100) - 1])
            for percentile in (50, 99)
        ]
        assert actual[group][0] == len(totals)
        assert list(actual[group][1:]) == pytest.approx(expected, rel=0.005)


def test_distinct_trips_are_counted_once_in_rollup_rows(spark):
    records = [("main", 1, n) for n in range(6000)] + [
        ("main", 2, n) for n in range(3000, 9000)
    ]
    records += [("other", 2, trip_id) for trip_id in ("", "", 1, None)]
    feed = (
        make_feed_record(0, make_trip(trip_id), dataset, f"2024-04-0{day}")
        for dataset, day, trip_id in records
    )
    actual = collect_rows(
        estimates.estimate_distinct_trips(make_input_df(spark, "trip_feed", feed))
    )
    assert [
        (dataset, day and day.day, deliveries) for dataset, day, deliveries, _ in actual
    ] == [
        (None, None, 12_003),
        ("main", None, 12_000),
        ("main", 1, 6000),
        ("main", 2, 6000),
        ("other", None, 3),
        ("other", 2, 3),
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [9001, 9000, 6000, 6000, 2, 2], rel=0.03
    )


def test_finds_heavy_hitters_among_many_rare_routes(spark, tmp_path):
    latitudes = [
        *[0] * 5000,
        *[1] * 20,
        *[2] * 19,
        *(3 + n / 1000 for n in range(14_961)),
    ]
    dropoff = {"dropoff_centroid_latitude": 0, "dropoff_centroid_longitude": 0}
    staged = (
        make_trip(n, latitude=round(lat, 3), longitude=0, **dropoff)
        for n, lat in enumerate(latitudes)
    )
    actual_df = queries.approx_busiest_routes(
        spark, write_inputs(tmp_path, stg_trips=staged)
    )
    assert collect_rows(actual_df, "pickup_centroid_latitude", "trips") == [
        (0, 5000),
        (1, 20),
    ]


def test_sample_selects_smallest_hashes_per_day(spark, folder):
    trips_df = read_trips(spark, folder)
    hashed_rows = collect_rows(
        trips_df.selectExpr(
            "trip_date", "lpad(hex(xxhash64(trip_id)), 16, '0')", "trip_id"
        )
    )
    sample_sizes = {day: -(-count // 100) for day, count in TRIP_COUNTS_BY_DATE.items()}
    ranks = Counter()
    expected = {}
    for day, _, trip_id in hashed_rows:
        ranks[day] += 1
        if ranks[day] <= sample_sizes[day]:
            expected[trip_id] = TRIP_COUNTS_BY_DATE[day] / sample_sizes[day]
    assert (
        dict(
            collect_rows(
                queries.dashboard_trip_sample(spark, folder), "trip_id", "weight"
            )
        )
        == expected
    )
    assert (
        dict(
            collect_rows(
                estimates.daily_sample(trips_df.repartition(5)), "trip_id", "weight"
            )
        )
        == expected
    )
