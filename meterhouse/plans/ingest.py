"""Load a source into staging, incrementally by cursor or as a backfill by date range.

Data is always committed before the cursors. If a load fails in between, the next one fetches the
same records again, which is safe because the upsert is idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from meterhouse.functions.times import timestamp_literal
from meterhouse.operators import cursors
from meterhouse.operators.cursors import LOOKBACK
from meterhouse.operators.records import (
    get_latest_versions,
    add_audit_columns,
    typed_bodies,
)
from meterhouse.plans.upsert import Upsert, prepare_upsert
from meterhouse.schemas import STAGING, START_COLUMN, INGESTION_STATE, TRIP_FIELDS
from meterhouse.scratch import materialize, workspace
from meterhouse.session import run_concurrently
from meterhouse.sources.feed import TripSource
from meterhouse.sources.table import Table
from meterhouse.sources.warehouse import Warehouse, to_run_id

logger = logging.getLogger(__name__)

NO_OVERLAP = timedelta(0)

# Start times are rounded to seconds, so a date includes the last half second of the previous day.
_ROUNDING_MARGIN = timedelta(milliseconds=501)


@dataclass(frozen=True)
class LoadResult:
    """A load's ``upsert`` result and the datasets skipped for lack of a start time."""

    upsert: Upsert
    failed_datasets: tuple[str, ...] = ()


def ingest(
    warehouse: Warehouse,
    source: TripSource,
    run_time: datetime,
    datasets: Sequence[str] | None = None,
    lookback: timedelta = LOOKBACK,
    overlap: timedelta = NO_OVERLAP,
) -> LoadResult:
    """Load the trips that start after each dataset's cursor, then advance the cursors.

    ``datasets`` defaults to all datasets in the source. A dataset without a cursor is loaded from
    ``lookback`` before its latest trip. ``overlap`` is the interval to re-read before each cursor
    to pick up late-arriving trips and corrections.
    """
    result, state = load_new_records(
        warehouse, source, run_time, datasets, lookback, overlap
    )
    state.publish()
    return result


def load_new_records(
    warehouse: Warehouse,
    source: TripSource,
    run_time: datetime,
    datasets: Sequence[str] | None = None,
    lookback: timedelta = LOOKBACK,
    overlap: timedelta = NO_OVERLAP,
) -> tuple[LoadResult, Table]:
    """Load records like :func:`ingest`, but return the updated state table unpublished."""
    windows = plan_windows(warehouse, source, datasets, lookback, overlap)
    with workspace() as materializer:
        (state, failed_datasets), fetched_df = run_concurrently(
            warehouse.spark,
            [
                lambda: register_datasets(warehouse, windows),
                lambda: materializer(source.fetch(windows)),
            ],
        )
        new_state_df = cursors.advance_cursors(
            state.read(), cursors.summarize_progress(fetched_df), run_time
        )
        upsert, state = run_concurrently(
            warehouse.spark,
            [
                lambda: _land_and_stage(warehouse, fetched_df, run_time),
                lambda: state.with_rows(new_state_df),
            ],
        )
    return LoadResult(upsert, failed_datasets), state


def read_landed_records(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Read the records fetched at ``run_time`` from the raw archive and cast their fields."""
    archived_df = warehouse.archive("feed").read(to_run_id(run_time))
    return typed_bodies(archived_df.withColumnRenamed("record", "body"))


def backfill(
    warehouse: Warehouse,
    source: TripSource,
    start_date: date,
    end_date: date,
    run_time: datetime,
    datasets: Sequence[str] | None = None,
) -> LoadResult:
    """Load the trips that start within the inclusive date range, leaving the cursors unchanged."""
    if end_date < start_date:
        raise ValueError(f"the last date {end_date} is before the first, {start_date}")
    start = datetime.combine(start_date, time())
    end = datetime.combine(end_date, time()) + timedelta(days=1)
    windows = _resolve_datasets(warehouse, source, datasets).selectExpr(
        "dataset",
        f"{timestamp_literal(start - _ROUNDING_MARGIN)} AS window_start",
        f"{timestamp_literal(end - _ROUNDING_MARGIN)} AS window_end",
    )
    with workspace() as materializer:
        return LoadResult(
            _land_and_stage(
                warehouse, materializer(source.fetch(materializer(windows))), run_time
            )
        )


def plan_windows(
    warehouse: Warehouse,
    source: TripSource,
    datasets: Sequence[str] | None = None,
    lookback: timedelta = LOOKBACK,
    overlap: timedelta = NO_OVERLAP,
) -> DataFrame:
    """Return each dataset's fetch window; ``registered`` flags the datasets in the state table."""
    if lookback < NO_OVERLAP or overlap < NO_OVERLAP:
        raise ValueError("lookback and overlap must not be negative")
    state_df = (
        warehouse.table(INGESTION_STATE).read().selectExpr("*", "true AS registered")
    )
    cursor_rows = (
        state_df.filter("last_watermark_ts IS NOT NULL").select("dataset").collect()
    )
    latest_starts = source.latest_starts(datasets, {row.dataset for row in cursor_rows})
    return materialize(
        cursors.with_fetch_windows(state_df, latest_starts, lookback, overlap)
    )


def register_datasets(
    warehouse: Warehouse, windows: DataFrame
) -> tuple[Table, tuple[str, ...]]:
    """Add new datasets to the state table and report any datasets that cannot be loaded."""
    state = warehouse.table(INGESTION_STATE)
    new_or_failed = windows.filter(
        "registered IS NULL OR window_start IS NULL"
    ).collect()
    if not state.exists or not all(row.registered for row in new_or_failed):
        unregistered_df = windows.filter("registered IS NULL").select("dataset")
        new_state_df = state.read().unionByName(
            unregistered_df, allowMissingColumns=True
        )
        state = state.with_rows(new_state_df).publish()
    failed_datasets = tuple(
        sorted(row.dataset for row in new_or_failed if row.window_start is None)
    )
    for dataset in failed_datasets:
        logger.error(
            "dataset %r has no cursor and no trip with a start; it was skipped", dataset
        )
    return state, failed_datasets


def _land_and_stage(
    warehouse: Warehouse, fetched_df: DataFrame, run_time: datetime
) -> Upsert:
    """Archive the raw records, quarantine those with a null key and upsert the rest into staging.

    Trips are deduplicated by latest start time, with ties going to the last published record.
    """
    run_id = to_run_id(run_time)
    raw_df = fetched_df.selectExpr(
        "*", "to_date(window_start) AS since_date", "body AS record"
    )
    null_key_df = raw_df.filter("trip_id IS NULL").selectExpr(
        "*", "'no_trip_id' AS reason"
    )
    order_by = [START_COLUMN, "record_no", "dataset"]
    trips = get_latest_versions(
        fetched_df.select("record_no", "dataset", *TRIP_FIELDS), order_by
    )
    updates_df = add_audit_columns(trips.select(*TRIP_FIELDS), run_time)
    upsert, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: prepare_upsert(warehouse.table(STAGING), updates_df),
            lambda: warehouse.archive("feed").append(raw_df, run_id),
            lambda: warehouse.quarantine("feed").append(null_key_df, run_id),
        ],
    )
    return upsert.publish()


def _resolve_datasets(
    warehouse: Warehouse, source: TripSource, names: Sequence[str] | None
) -> DataFrame:
    return (
        source.datasets()
        if names is None
        else cursors.create_datasets_df(warehouse.spark, names)
    )
