"""Tests for how each report handles nulls, ties and boundary values, using synthetic trips.

Trips start on Tuesday 2024-04-02 at 08:15 by default.
"""

from collections import Counter
from datetime import date, timedelta

from tests.support import make_trip

APRIL = "2024-04-01"
MAY = "2024-05-01"
DAY = "2024-04-02"
UNDATED_TRIP = make_trip(
    "undated", None, company="A", total=999, pickup=1, dropoff=2, seconds=1, miles=1
)


def test_headline_metrics(worked):
    worked.given(
        make_trip("a", total=10, tips=2, miles=1, seconds=600),
        make_trip("b", total=30, miles=3),
        make_trip("c", "2024-04-30T23:59:59", seconds=0),
        make_trip("d", MAY, total=-5, tips=1, miles=0, seconds=0),
        UNDATED_TRIP,
    )
    worked.expect(
        "headline_metrics",
        (None, 4, 35, 3, 35 / 4, 3 / 35, 30, 200 / 60, 24, 35 / 4),
        (APRIL, 3, 40, 2, 40 / 3, 0.05, 30, 5, 24, 10),
        (MAY, 1, -5, 1, -5, None, -5, 0, None, None),
    )


def test_premium_trips(worked):
    # April's p99 is 99 (the 99th of 100 totals). The overall p99 is 100 (the 199th of 201).
    april_trips = [make_trip(n, total=n) for n in range(1, 101)]
    tied_trips = [
        make_trip(f"tied-{n}", MAY, total=500 if n < 2 else 1, company="A")
        for n in range(101)
    ]
    worked.given(*april_trips, *tied_trips, make_trip("unpriced"), UNDATED_TRIP)
    worked.expect(
        "premium_trips",
        ("100", DAY, None, 100, 99, 100, True, False),
        ("tied-0", MAY, "A", 500, 500, 100, False, True),
        ("tied-1", MAY, "A", 500, 500, 100, False, True),
    )


def test_metrics_cube(worked):
    worked.given(
        make_trip("a", company="A", total=10, tips=1, miles=2, seconds=360),
        make_trip("b", payment="Unknown"),
    )
    company_a_metrics = (1, 10, 1, 10, 0.1, 20, 5)
    null_company_metrics = (1, *[None] * 6)
    combined_metrics = (2, 10, 1, 5, 0.1, 20, 5)
    worked.expect(
        "metrics_cube",
        (0, APRIL, None, "Unknown", *null_company_metrics),
        (0, APRIL, "A", "Unknown", *company_a_metrics),
        (1, APRIL, None, None, *null_company_metrics),
        (1, APRIL, "A", None, *company_a_metrics),
        (2, APRIL, None, "Unknown", *combined_metrics),
        (3, APRIL, None, None, *combined_metrics),
        (4, None, None, "Unknown", *null_company_metrics),
        (4, None, "A", "Unknown", *company_a_metrics),
        (5, None, None, None, *null_company_metrics),
        (5, None, "A", None, *company_a_metrics),
        (6, None, None, "Unknown", *combined_metrics),
        (7, None, None, None, *combined_metrics),
    )


def test_payment_revenue_components(worked):
    worked.given(
        make_trip("a", payment="Card", fare=10, tips=2, tolls=1, total=13.5),
        make_trip("b", payment="Card", fare=5, tips=0, total=5),
        make_trip("c", payment="Card"),
        make_trip("d", fare=4),
    )
    worked.expect(
        "payment_revenue_components",
        (APRIL, "Card", 3, 15, 2, 1, None, 18.5, 0.5, 0.5),
        (APRIL, "Unknown", 1, 4, None, None, None, None, -4, None),
    )


def test_revenue_concentration(worked):
    totals = [("a", 40), ("B", 40), (None, 40), ("refunds", -20), ("idle", None)]
    worked.given(
        *(make_trip(name, company=name, total=total) for name, total in totals),
        UNDATED_TRIP,
    )
    worked.expect(
        "revenue_concentration",
        (None, 3, 1, 40, 0.4, 1.2),
        ("B", 1, 1, 40, 0.4, 0.4),
        ("a", 2, 1, 40, 0.4, 0.8),
        ("idle", 5, 1, None, None, 1),
        ("refunds", 4, 1, -20, -0.2, 1),
    )


def test_top_companies(worked):
    worked.given(
        *(make_trip(name, company=name, total=5) for name in "kjihgfedcba"),
        make_trip("unnamed", total=45),
        make_trip("free", MAY, company="a", total=0),
        make_trip("unpriced", MAY, company="b"),
    )
    expected_april_rows = (
        (APRIL, rank, name, 1, 5, 0.05) for rank, name in enumerate("abcdefghij", 1)
    )
    worked.expect("top_companies", *expected_april_rows, (MAY, 1, "a", 1, 0, None))


def test_company_scorecard(worked):
    worked.given(
        make_trip("a", company="A", total=12, tips=3, miles=1, seconds=60),
        make_trip("b", company="A", miles=2, seconds=1140),
        make_trip("c", company="A ", total=0, tips=1, miles=0, seconds=0),
        make_trip("d"),
        UNDATED_TRIP,
    )
    worked.expect(
        "company_scorecard",
        (None, 1, None, None, None, None, None),
        ("A", 2, 12, 6, 0.25, 9, 4),
        ("A ", 1, 0, 0, None, None, None),
    )


def test_company_spelling_rollup(worked):
    names = [
        "Táxi  Co",
        " taxi\tco",
        "TAXI CO",
        "TAXI CO",
        "Taxi Co.",
        "b",
        "B",
        " ",
        None,
        None,
    ]
    worked.given(*(make_trip(n, company=name, total=1) for n, name in enumerate(names)))
    worked.expect(
        "company_spelling_rollup",
        (None, " ", 1, 3, 3),
        ("b", "B", 2, 2, 2),
        ("taxi co", "TAXI CO", 3, 4, 4),
        ("taxi co.", "Taxi Co.", 1, 1, 1),
    )


def test_zone_market_concentration(worked):
    totals = [
        ("b", 40),
        ("a", 40),
        ("c", 10),
        ("d", 10),
        ("e", 5),
        ("e", -5),
        (None, 900),
    ]
    trips = (
        make_trip(n, company=name, total=total, pickup=1)
        for n, (name, total) in enumerate(totals)
    )
    worked.given(
        *trips, make_trip("loss", company="a", total=-1, pickup=2), UNDATED_TRIP
    )
    worked.expect("zone_market_concentration", (APRIL, 1, 4, 100, "a", 0.4, 0.9, 0.34))


def test_speed_and_duration_by_hour(worked):
    worked.given(
        make_trip("a", miles=1, seconds=60),
        make_trip("b", "2024-04-03T08:59:59", miles=1, seconds=660),
        make_trip("c", miles=2),
        make_trip("d", "2024-04-03T09:00:00", miles=5, seconds=0),
    )
    worked.expect("speed_and_duration_by_hour", (8, 3, 20, 6), (9, 1, None, 0))


def test_revenue_by_weekday(worked):
    worked.given(
        make_trip("a", APRIL, total=4),
        make_trip("b", APRIL, total=5),
        make_trip("c", "2024-04-15"),
        make_trip("d", "2024-04-07"),
    )
    worked.expect("revenue_by_weekday", (0, 3, 9, 2, 4.5), (6, 1, None, 1, None))


def test_weekly_peak_hours(worked):
    # The p90 over ten Mondays is the ninth smallest count, so a single spike does not affect it.
    monday_trips = [
        make_trip(n, f"{date(2024, 1, 1) + timedelta(weeks=n)}T09:00:00")
        for n in range(10)
    ]
    worked.given(
        *monday_trips,
        *(make_trip(f"rush-{n}", "2024-01-01T17:00:00") for n in range(10)),
    )
    worked.expect(
        "weekly_peak_hours",
        (0, 0, 10, 0, 0, 0, 3),
        (0, 9, 10, 10, 1, 1, 1),
        (0, 17, 10, 10, 1, 0, 2),
        (0, 23, 10, 0, 0, 0, 24),
        where="hour IN (0, 9, 17, 23)",
    )


def test_peak_concurrent_trips(worked):
    worked.given(
        make_trip("overnight", "2024-04-01T23:00:00", seconds=7200),
        make_trip("meets-it", "2024-04-02T00:30:00", seconds=1800),
        make_trip("as-both-end", "2024-04-02T01:00:00", seconds=60),
        make_trip("together", "2024-04-02T01:00:00", seconds=60),
        make_trip("untimed", "2024-04-02T01:00:00", seconds=0),
    )
    worked.expect(
        "peak_concurrent_trips",
        (None, APRIL, 1, 1, "2024-04-01 23:00:00"),
        (None, DAY, 3, 2, "2024-04-02 00:30:00"),
    )


def test_traffic_delay_index(worked):
    route = {"pickup": 1, "dropoff": 2}
    worked.given(
        make_trip("slow", **route, miles=1, seconds=600),
        make_trip("fast", DAY, **route, miles=3, seconds=600),
        make_trip("at-the-limits", pickup=1, dropoff=3, miles=200, seconds=10800),
        make_trip("too-long", **route, miles=1, seconds=10801),
        make_trip("no-distance", **route, miles=0, seconds=60),
    )
    worked.expect(
        "traffic_delay_index",
        (1, 0, 1, 600, 900, 2 / 3),
        (1, 8, 2, 11400, 11100, 114 / 111),
    )


def test_zone_average_ticket(worked):
    worked.given(
        make_trip("a", pickup=1, dropoff=1, total=9),
        make_trip("b", MAY, pickup=1),
        make_trip("c", dropoff=2),
    )
    worked.expect(
        "zone_average_ticket",
        ("dropoff", 1, 1, 9, 9),
        ("dropoff", 2, 1, None, None),
        ("pickup", 1, 2, 9, 4.5),
    )


def test_centroid_demand(worked):
    dropoff_at_origin = {
        "dropoff_centroid_latitude": 0,
        "dropoff_centroid_longitude": 0,
    }
    worked.given(
        make_trip("a", latitude=0, longitude=0, total=3, **dropoff_at_origin),
        make_trip("b", latitude=0, longitude="0.0000001"),
        make_trip("half", latitude=1, total=4, **dropoff_at_origin),
    )
    worked.expect(
        "centroid_demand",
        ("dropoff", 0, 0, 2, 7),
        ("pickup", 0, 0, 1, 3),
        ("pickup", 0, 1e-7, 1, None),
    )


def test_premium_zones(worked):
    non_premium_trips = [
        make_trip(n, total=n, pickup=1 if n < 97 else 2, dropoff=3)
        for n in range(1, 100)
    ]
    worked.given(
        *non_premium_trips,
        make_trip("premium", total=100, pickup=2),
        make_trip("unpriced", pickup=2),
    )
    worked.expect(
        "premium_zones",
        ("dropoff", 3, 99, 0, 0, 0, None),
        ("pickup", 1, 96, 0, 0, 0, 0),
        ("pickup", 2, 4, 1, 100, 0.25, 25),
    )


def test_route_overcharges(worked):
    totals_by_zone = {1: [8, 9, 10, 11, 30, 30.01, 0], 2: [1, 1, 1, 50, -1]}
    worked.given(
        *(
            make_trip(total, pickup=1, dropoff=zone, total=total)
            for zone in totals_by_zone
            for total in totals_by_zone[zone]
        )
    )
    worked.expect("route_overcharges", ("30.01", None, 1, 1, 30.01, 10, 6, 20.01))


def test_zone_flow_matrix(worked):
    outbound_trips = (
        make_trip(n, pickup=1, dropoff=2, seconds=n, total=1) for n in (0, 100, 300)
    )
    other_trips = (
        make_trip(f"{pickup}-{dropoff}", pickup=pickup, dropoff=dropoff)
        for pickup, dropoff in [(1, 1), (2, 1), (2, 3), (1, None)]
    )
    worked.given(*outbound_trips, *other_trips, UNDATED_TRIP)
    worked.expect(
        "zone_flow_matrix",
        (1, 1, 1, None, 0.25, 1, 0, None),
        (1, 2, 3, 3, 0.75, 1, 2, 100),
        (2, 1, 1, None, 0.5, 3, -2, None),
        (2, 3, 1, None, 0.5, 0, 1, None),
    )


def test_rolling_revenue_trend(worked):
    totals_by_day = {"2024-03-05": 1, "2024-03-26": 10, APRIL: None, DAY: 15}
    worked.given(
        *(make_trip(day, day, total=total) for day, total in totals_by_day.items())
    )
    worked.expect(
        "rolling_revenue_trend",
        ("2024-03-05", 1, 1, 1, 1, 1, None),
        ("2024-03-26", 10, 1, 10, 11, 11, None),
        (APRIL, None, 2, 10, 11, None, None),
        (DAY, 15, 2, 15, 25, 15, 0.5),
    )


def test_daily_revenue_anomalies(worked):
    monday_totals = {0: 100, 1: 100, 2: 300, 3: 140, 4: 59.99, 6: 196.01}
    totals_by_day = {
        str(date(2024, 1, 1) + timedelta(weeks=n)): total
        for n, total in monday_totals.items()
    }
    worked.given(
        *(make_trip(day, day, total=total) for day, total in totals_by_day.items())
    )
    worked.expect(
        "daily_revenue_anomalies",
        ("2024-01-22", 1, 140, 100, "normal"),
        ("2024-01-29", 1, 59.99, 100, "low"),
        ("2024-02-05", 0, 0, 100, "no_data"),
        ("2024-02-12", 1, 196.01, 140, "high"),
    )


def test_pickup_hotspots(worked):
    # Eight trips in four cells give a mean of two. The cell below the mean is in no cluster.
    trip_counts = {
        (-0.001, -0.001): 2,
        (0, 0.004): 3,
        (0.005, 0.005): 1,
        (0.01, 0.01): 2,
        (0, 0): 9,
    }
    worked.given(
        *(
            make_trip("t", latitude=lat, longitude=lon)
            for lat, lon in Counter(trip_counts).elements()
        )
    )
    worked.expect(
        "pickup_hotspots",
        (-1, -1, 2, -1, -1, 2, 5),
        (0, 0, 3, -1, -1, 2, 5),
        (2, 2, 2, 2, 2, 1, 2),
    )
