"""Tests for upserting a batch that is too large to broadcast."""

from datetime import date, timedelta

import pytest

from meterhouse import scratch
from meterhouse.operators import matching
from meterhouse.plans.upsert import RowCounts, apply_changes, find_changes
from meterhouse.schemas import STAGING
from meterhouse.sources.warehouse import Warehouse
from tests.support import make_input_df, collect_rows, measure_shuffle_rows, make_trip

OLD_DAY = date(2024, 1, 1)
NEW_DAY = date(2024, 4, 2)
STORED_ROW_COUNT = 5000


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", 0)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.adaptive.enabled", "false")
    return no_broadcast_session


def test_upsert_filters_stored_rows_before_shuffle_and_moves_trip_to_new_partition(
    session, tmp_path
):
    staged_df = make_input_df(
        session,
        "stg_trips",
        (make_trip(n, str(OLD_DAY)) for n in range(STORED_ROW_COUNT)),
    )
    table = (
        Warehouse(session, str(tmp_path)).table(STAGING).with_rows(staged_df).publish()
    )
    batch_df = scratch.materialize(
        make_input_df(session, "stg_trips", [make_trip(7), make_trip("new")])
    )
    shuffle_row_counts = []

    def measure_and_materialize(df):
        shuffle_row_counts.extend(measure_shuffle_rows(df))
        return scratch.materialize(df)

    changes = find_changes(table, batch_df, measure_and_materialize)
    shuffle_row_counts += measure_shuffle_rows(
        matching.exclude_batch_keys(table.read(), changes.leaving, STAGING.key)
    )
    assert 0 < max(shuffle_row_counts) <= 2

    upsert = apply_changes(table, changes)
    assert upsert.days == {OLD_DAY: RowCounts(0, 0, 1), NEW_DAY: RowCounts(1, 1, 0)}
    assert collect_rows(upsert.after.read([NEW_DAY]), "trip_id") == [("7",), ("new",)]
    assert upsert.after.read([OLD_DAY]).count() == STORED_ROW_COUNT - 1


@pytest.mark.parametrize("scattered", [False, True])
def test_unchanged_rows_are_rebalanced_only_if_not_clustered_by_day(
    session, tmp_path, monkeypatch, scattered
):
    session.conf.set("spark.sql.adaptive.enabled", "true")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    days = [OLD_DAY + timedelta(n) for n in range(50)]
    trips = [make_trip(n, str(days[n % len(days)])) for n in range(STORED_ROW_COUNT)]
    staged_df = make_input_df(session, "stg_trips", trips).repartition(8, "trip_id")
    empty_table = Warehouse(session, str(tmp_path)).table(STAGING)
    table = empty_table.with_rows(staged_df, clustered=scattered).publish()
    corrected_trips = [
        make_trip(n, str(day), total=1) for n, day in enumerate(reversed(days))
    ]
    batch_df = scratch.materialize(make_input_df(session, "stg_trips", corrected_trips))
    original_hint = type(batch_df).hint
    rebalanced_row_counts = []

    def hint_spy(df, name, *columns):
        if name == "rebalance":
            rebalanced_row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(type(batch_df), "hint", hint_spy)
    updated_table = apply_changes(
        table, find_changes(table, batch_df, scratch.materialize)
    ).after
    assert rebalanced_row_counts == [
        STORED_ROW_COUNT if scattered else len(corrected_trips)
    ]
    assert updated_table.lies_by_day()
    expected_df = make_input_df(
        session, "stg_trips", corrected_trips + trips[len(corrected_trips) :]
    )
    assert collect_rows(updated_table.read()) == collect_rows(expected_df)


def test_filter_false_positives_do_not_affect_results(session, monkeypatch):
    monkeypatch.setattr(matching, "FILTER_WORDS", 8)
    stored_df = session.range(600)
    batch_df = scratch.materialize(session.range(0, 600, 2))
    assert (
        300
        < matching.filter_possible_matches(stored_df, batch_df, ["id"]).count()
        < 600
    )
    assert collect_rows(matching.exclude_batch_keys(stored_df, batch_df, ["id"])) == [
        (n,) for n in range(1, 600, 2)
    ]
