"""Tests for table versioning, date partition overwrites, schema evolution and scratch storage."""

from datetime import date
from pathlib import Path

import pytest

from meterhouse import scratch
from meterhouse.plans.setup import create_tables, evolve_fact_schema
from meterhouse.schemas import FACT, STAGING, WAREHOUSE_TABLES
from meterhouse.sources import table as table_module
from meterhouse.sources.versions import (
    ConcurrentWriteError,
    get_latest_version_number,
    write_version,
)
from meterhouse.sources.warehouse import Warehouse
from tests.support import make_input_df, collect_rows, make_trip, write_inputs

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def create_staged_trips_df(spark, **days):
    starts = {trip_id: day and day.isoformat() for trip_id, day in days.items()}
    return make_input_df(
        spark, "stg_trips", (make_trip(*entry) for entry in starts.items())
    )


def ids(df) -> str:
    return "".join(trip_id for (trip_id,) in collect_rows(df, "trip_id"))


def test_write_is_invisible_until_published_and_readers_keep_their_snapshot(
    spark, warehouse
):
    original_table = (
        warehouse.table(STAGING)
        .with_rows(create_staged_trips_df(spark, a=FIRST))
        .publish()
    )
    snapshot_df = original_table.read()
    pending_table = original_table.with_rows(create_staged_trips_df(spark, b=FIRST))
    assert ids(warehouse.read(STAGING)) == "a"
    pending_table.publish()
    assert (ids(warehouse.read(STAGING)), ids(snapshot_df)) == ("b", "a")
    assert warehouse.unused_folders() == [
        (original_table.location / original_table.parts[0].folder).path
    ]


def test_partition_overwrite_preserves_files_of_other_dates(spark, warehouse):
    table = (
        warehouse.table(STAGING)
        .with_rows(create_staged_trips_df(spark, a=FIRST, b=SECOND, c=None))
        .publish()
    )
    original_files = set(table.read().inputFiles())
    table.with_days([SECOND, None], create_staged_trips_df(spark, d=SECOND)).publish()
    current_table = warehouse.table(STAGING)
    assert (ids(current_table.read()), ids(current_table.read([SECOND, None]))) == (
        "ad",
        "d",
    )
    assert original_files < set(current_table.read().inputFiles())


def test_folder_is_unreferenced_once_all_its_dates_are_overwritten(spark, warehouse):
    table = warehouse.table(STAGING).with_days(
        [FIRST], create_staged_trips_df(spark, a=FIRST)
    )
    table.with_days([FIRST, SECOND], create_staged_trips_df(spark, b=SECOND)).publish()
    assert (len(warehouse.table(STAGING).parts), len(warehouse.unused_folders())) == (
        1,
        1,
    )
    assert warehouse.table(STAGING).changed_since(0) == {FIRST, SECOND}


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    table = warehouse.table(STAGING)
    table.with_rows(create_staged_trips_df(spark, a=FIRST)).publish()
    with pytest.raises(ConcurrentWriteError):
        table.with_rows(create_staged_trips_df(spark, b=FIRST)).publish()
    assert ids(warehouse.read(STAGING)) == "a"


def test_latest_version_is_found_for_any_history_length(warehouse):
    for version in range(20):
        assert get_latest_version_number(warehouse.root) == version
        write_version(warehouse.root, version + 1, {})


def test_many_small_writes_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PARTS", 4)
    table = warehouse.table(STAGING)
    for trip_id, day in zip("abcdefg", [1, 2, 3, 1, 4, 5, 2]):
        trip_date = date(2024, 1, day)
        table = table.with_days(
            [trip_date], create_staged_trips_df(spark, **{trip_id: trip_date})
        )
    assert len(table.parts) <= 4
    assert ids(table.read()) == "cdefg"


def test_create_tables_is_idempotent_and_preserves_existing_data(spark, warehouse):
    warehouse.table(STAGING).with_rows(create_staged_trips_df(spark, a=FIRST)).publish()
    assert len(create_tables(warehouse)) == len(WAREHOUSE_TABLES) - 1
    assert create_tables(warehouse) == []
    assert ids(warehouse.read(STAGING)) == "a"


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="fact_trips"):
        warehouse.read(FACT)


def test_schema_evolution_adds_only_missing_columns(warehouse, tmp_path):
    folder = write_inputs(tmp_path, legacy_fact_trips=[make_trip("old")])
    warehouse.table(FACT).with_files(f"{folder}/legacy_fact_trips.parquet").publish()
    evolved_table = evolve_fact_schema(warehouse)
    assert collect_rows(evolved_table.read(), "trip_id", "trip_date", "speed_mph") == [
        ("old", None, None)
    ]
    assert evolve_fact_schema(warehouse).version == evolved_table.version
    with pytest.raises(TypeError, match="trip_hour"):
        evolved_table.with_columns({"trip_hour": "string"})


@pytest.mark.parametrize(
    ("day", "clustered"), [("id DIV 60", True), ("id % 60", False)]
)
def test_date_clustering_is_detected_for_external_files(
    spark, tmp_path, day, clustered
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    start_expr = f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int({day})) AS trip_start_timestamp"
    num_files = max(20, spark.sparkContext.defaultParallelism)
    session.range(60 * num_files, numPartitions=num_files).selectExpr(
        start_expr
    ).write.parquet(f"{tmp_path}/in")
    table = (
        Warehouse(session, str(tmp_path)).table(STAGING).with_files(f"{tmp_path}/in")
    )
    assert table.is_clustered() is clustered


def test_scratch_uses_checkpoint_dir_and_cleans_up_temporary_results(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        file_path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert materialized_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file_path.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert not file_path.parent.exists()


def test_previous_pass_is_deleted_once_next_is_materialized(spark):
    with scratch.passes() as materialize_pass:
        first_pass_df = materialize_pass(spark.range(3))
        files = first_pass_df.inputFiles()[:1]
        files += materialize_pass(
            first_pass_df.selectExpr("id + 1 AS id")
        ).inputFiles()[:1]
        paths = [Path(file.removeprefix("file://")) for file in files]
        assert [path.exists() for path in paths] == [False, True]
    assert not paths[1].exists()


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    def has_broadcast_hint() -> bool:
        return "broadcast" in str(
            scratch.materialize_lookup(spark.range(9))._jdf.logicalPlan()
        )

    assert has_broadcast_hint()
    monkeypatch.setattr(scratch, "BROADCAST_MAX_BYTES", 10)
    assert not has_broadcast_hint()
