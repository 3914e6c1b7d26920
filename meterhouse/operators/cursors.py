"""Incremental load state: one cursor per dataset, the high watermark of loaded trip start times."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from meterhouse.functions.times import interval, timestamp_literal
from meterhouse.schemas import START_COLUMN

# Initial load lookback from the source's latest trip; long enough to compare two months.
LOOKBACK = timedelta(days=60)


def create_datasets_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct ``dataset`` name."""
    names_array = lit(sorted(set(names))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(names_array).alias("dataset"))


def with_fetch_windows(
    state: DataFrame, latest_starts: DataFrame, lookback: timedelta, overlap: timedelta
) -> DataFrame:
    """Return each dataset in ``latest_starts`` with its state and fetch window.

    The exclusive ``window_start`` is the cursor minus ``overlap``, falling back to the source's
    ``latest_start`` minus ``lookback``, or null if neither exists. It does not depend on
    wall-clock time. ``window_end`` is null (unbounded).
    """
    incremental_start = f"last_watermark_ts - {interval(overlap)}"
    initial_start = f"latest_start - {interval(lookback)}"
    return latest_starts.join(state, "dataset", "left").selectExpr(
        *state.columns,
        f"coalesce({incremental_start}, {initial_start}) AS window_start",
        "CAST(NULL AS TIMESTAMP_NTZ) AS window_end",
    )


def summarize_progress(records: DataFrame) -> DataFrame:
    """Return the distinct record count (``fetched_records``) and ``greatest_start`` per dataset."""
    return records.groupBy("dataset").agg(
        expr("count(DISTINCT record_no) AS fetched_records"),
        expr(f"max({START_COLUMN}) AS greatest_start"),
    )


def advance_cursors(
    state: DataFrame, progress: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the state updated with a load's :func:`summarize_progress` output.

    Cursors never move backwards, and datasets with no fetched records are left unchanged.
    """
    return state.join(progress, "dataset", "left").selectExpr(
        "dataset",
        "greatest(last_watermark_ts, greatest_start) AS last_watermark_ts",
        f"if(greatest_start IS NULL, last_run_at, {timestamp_literal(run_time)}) AS last_run_at",
        "if(greatest_start IS NULL, status, 'ok') AS status",
        "notes",
    )
