"""Tests for held-out model accuracy on synthetic trips with known fare, traffic and tip patterns."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from meterhouse.models import queries
from meterhouse.models.anomalies import score_trips
from meterhouse.models.forecast import forecast_demand, store_forecast
from meterhouse.models.training import score, train
from meterhouse.models.trip_models import DURATION_MODEL, FARE_MODEL, TIP_MODEL
from meterhouse.sources.inputs import read_trips
from tests.support import make_fact_df, collect_rows, make_trip, write_inputs

CUTOFF = date(2024, 3, 18)
MARKUPS = {"Acme": 1.0, "Dear": 1.12, "Rude": 0.9, None: 1.0}
TIP_PROBABILITIES = {"Card": 0.9, " CARD": 0.9, "Cash": 0.03, None: 0.5}
HOURLY_DEMAND = [1] * 7 + [12, 12] + [4] * 8 + [12, 12] + [3] * 5


def make_random_trip(rng: random.Random, trip_id, **overrides) -> dict:
    hour = rng.choices(range(24), HOURLY_DEMAND)[0]
    start = datetime(2024, 2, 5, hour) + timedelta(days=rng.randrange(56))
    company = rng.choice(list(MARKUPS))
    payment = rng.choice(list(TIP_PROBABILITIES))
    miles = round(rng.uniform(1, 8), 2)
    seconds = int(
        330 * miles**0.65 * (1 + HOURLY_DEMAND[hour] / 12) * rng.uniform(0.93, 1.07)
    )
    fare = round((3 + 2 * miles + seconds / 240) * MARKUPS[company], 2)
    tips = 2 * (
        rng.random() < TIP_PROBABILITIES[payment] * (0.6 if company == "Rude" else 1)
    )
    fields = {
        "company": company,
        "payment": payment,
        "miles": miles,
        "seconds": seconds,
    }
    fields |= {
        "pickup": rng.choice([1, 1, 2, None]),
        "dropoff": 3,
        "fare": fare,
        "tips": tips,
    }
    return make_trip(
        trip_id,
        **{"start": start, **fields, "total": round(fare + tips, 2), **overrides},
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(9)
    base_fields = {
        "start": "2024-03-01",
        "miles": 3,
        "seconds": 900,
        "fare": 13,
        "tips": 0,
        "total": 13,
    }
    edge_cases = {
        "slipped-comma": base_fields | {"fare": 13_000_000, "total": 13_000_000},
        "huge-extras": base_fields | {"extras": 900, "total": 913},
        "wrong-sum": base_fields | {"total": 14},
        "stuck-meter": base_fields | {"seconds": 90_000},
        "airport": base_fields
        | {"miles": 25, "seconds": 3600, "fare": 68, "total": 68, "dropoff": 70},
        "blank": dict.fromkeys([*base_fields, "pickup", "dropoff"])
        | {"start": "2024-03-01"},
        "unseen": {
            "start": "2024-03-20",
            "company": "New",
            "payment": "Gold",
            "pickup": 999,
        },
    }
    staged = [make_random_trip(rng, n) for n in range(8000)] + [
        make_random_trip(rng, key, **edge_cases[key]) for key in edge_cases
    ]
    return write_inputs(tmp_path_factory.mktemp("city"), stg_trips=staged)


@pytest.fixture(scope="module")
def trips(spark, folder):
    return read_trips(spark, folder)


@pytest.mark.parametrize(
    ("model", "most", "answers"),
    [
        (FARE_MODEL, 0.1, ["fare", "tips", "trip_total"]),
        (DURATION_MODEL, 0.25, ["trip_seconds", "speed_mph", "fare", "trip_total"]),
        (TIP_MODEL, 0.65, ["tips", "trip_total"]),
    ],
    ids=["fare", "duration", "tip"],
)
def test_model_beats_baseline_without_target_leakage(
    trips, warehouse, model, most, answers
):
    predictions = collect_rows(
        train(model, trips, CUTOFF, warehouse), "trip_id", model.prediction
    )
    assert all(prediction >= 0 for _, prediction in predictions) and "unseen" in dict(
        predictions
    )
    report = warehouse.read_named(f"{model.name}_report").first()
    assert report.held_out_rows == len(predictions) > 1000
    assert report.model_error < most * report.baseline_error

    is_held_out = col("trip_date") >= lit(CUTOFF)
    masked_df = trips.withColumns(
        {name: when(is_held_out, 77).otherwise(col(name)) for name in answers}
    )
    rescored_df = score(model, masked_df.filter(is_held_out), warehouse)
    retrained_df = train(model, masked_df.repartition(3), CUTOFF, warehouse)
    for predictions_df in (rescored_df, retrained_df):
        assert collect_rows(predictions_df, "trip_id", model.prediction) == predictions


@pytest.mark.parametrize(
    "model", [FARE_MODEL, DURATION_MODEL, TIP_MODEL], ids=lambda model: model.name
)
def test_train_handles_single_row_and_empty_training_sets(spark, warehouse, model):
    fields = {"miles": 2, "seconds": 600, "fare": 9, "tips": 0}
    fact_df = make_fact_df(
        spark, [make_trip("early", "2024-01-01", **fields), make_trip("late", **fields)]
    )
    scored_df = train(model, fact_df, CUTOFF, warehouse)
    [(prediction, actual)] = collect_rows(
        scored_df.selectExpr(model.prediction, f"double({model.actual})")
    )
    assert prediction == pytest.approx(actual, abs=0.1)
    assert train(model, fact_df, date(2020, 1, 1), warehouse).dtypes == scored_df.dtypes
    assert train(model, fact_df, date(2020, 1, 1), warehouse).isEmpty()


def test_fare_model_learns_company_rates_with_high_cardinality_and_high_fares(
    spark, warehouse
):
    fares = {
        f"Cab {n}": 900 * (4 if n % 100 == 0 else 1 + n % 3 / 10) for n in range(600)
    }
    staged = [
        make_trip("t", start, company=company, miles=2, seconds=600, fare=round(fare))
        for company, fare in fares.items()
        for start in ["2024-01-01"] * 40 + ["2024-04-01"]
    ]
    train(FARE_MODEL, make_fact_df(spark, staged), CUTOFF, warehouse)
    scored_df = score(FARE_MODEL, make_fact_df(spark, staged[::41]), warehouse)
    assert dict(collect_rows(scored_df, "company", "predicted_fare")) == pytest.approx(
        fares, rel=0.04
    )


def test_anomaly_scores_include_trips_with_null_start(spark, tmp_path):
    rng = random.Random(1)
    staged = [make_random_trip(rng, n) for n in range(50)] + [
        make_random_trip(rng, "undated", start=None, total=999)
    ]
    scored_df = queries.trip_anomaly_scores(
        spark, write_inputs(tmp_path, stg_trips=staged)
    )
    verdicts = dict(collect_rows(scored_df, "trip_id", "verdict"))
    assert (len(verdicts), verdicts["undated"]) == (51, "billing_error")


def test_tipping_benchmark_flags_company_with_low_tip_rate(spark, folder):
    z_scores = dict(
        collect_rows(
            queries.company_tipping_benchmark(spark, folder), "company", "z_score"
        )
    )
    assert [company for company, z_score in z_scores.items() if z_score < -3] == [
        "Rude"
    ]


def test_forecast_beats_baseline_and_ignores_held_out_trips(trips, warehouse):
    columns = ("community_area", "dt", "hour", "forecast_trips")
    forecast_df = store_forecast(trips, CUTOFF, warehouse)
    held_out_count = trips.filter(
        f"trip_date >= '{CUTOFF}' AND pickup_community_area < 3"
    ).count()
    assert forecast_df.selectExpr("count(*)", "sum(actual_trips)").first() == (
        2 * 14 * 24,
        held_out_count,
    )
    report = warehouse.read_named("demand_forecast_report").first()
    assert report.model_error < 0.5 * report.baseline_error
    train_only_forecast_df = forecast_demand(
        trips.filter(f"trip_date < '{CUTOFF}'"), CUTOFF
    )
    assert collect_rows(train_only_forecast_df, *columns) == collect_rows(
        forecast_df, *columns
    )


def test_forecast_is_robust_to_single_day_demand_spike(trips, warehouse):
    spike_df = trips.filter("trip_date = '2024-02-14'").selectExpr(
        "*", "explode(sequence(1, 28))"
    )
    store_forecast(trips.union(spike_df.select(trips.columns)), CUTOFF, warehouse)
    report = warehouse.read_named("demand_forecast_report").first()
    assert report.model_error < 0.5 * report.baseline_error


def test_single_old_trip_produces_full_grid_of_low_forecasts(spark):
    forecast_df = forecast_demand(
        make_fact_df(spark, [make_trip("a", "1970-01-01", pickup=4)]), CUTOFF
    )
    actual = [value for (value,) in collect_rows(forecast_df, "forecast_trips")]
    assert len(actual) == 14 * 24 and all(0 <= value <= 1 for value in actual)


def test_anomaly_scoring_distinguishes_errors_from_premium_rides(trips):
    rows = collect_rows(
        score_trips(trips), "trip_id", "verdict", "main_reason", "anomaly_score"
    )
    results_by_trip = {trip_id: tuple(rest) for trip_id, *rest in rows}
    assert len(results_by_trip) == trips.count()
    assert results_by_trip["slipped-comma"][0] == "billing_error"
    assert results_by_trip["huge-extras"][:2] == ("billing_error", "markup")
    assert results_by_trip["wrong-sum"][:2] == ("billing_error", "total_mismatch")
    assert results_by_trip["stuck-meter"][0] == "meter_fault"
    assert results_by_trip["airport"][0] == "premium_ride"
    assert results_by_trip["blank"] == ("unscored", None, None)
    valid_trip_results = [results_by_trip[str(n)] for n in range(8000)]
    assert {verdict for verdict, *_ in valid_trip_results} == {"normal", "premium_ride"}
    assert (
        max(score for *_, score in valid_trip_results) < results_by_trip["wrong-sum"][2]
    )
