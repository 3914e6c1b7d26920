"""The trip source interface and its table-backed implementation."""

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterhouse.functions.binding import let
from meterhouse.operators.cursors import create_datasets_df
from meterhouse.operators.records import typed_bodies
from meterhouse.schemas import START_COLUMN, TRIP_FIELDS
from meterhouse.scratch import broadcast_if_small

WINDOW_COLUMNS = ("dataset", "window_start", "window_end")


class TripSource(Protocol):
    """A source of JSON trip datasets that can be queried by start time."""

    def latest_starts(
        self, names: Sequence[str] | None, resumed: Collection[str]
    ) -> DataFrame:
        """Return ``latest_start`` for each named ``dataset``, or for all if ``names`` is ``None``.

        The value is null if a dataset has no start timestamp. The lookup is skipped for
        ``resumed`` datasets.
        """

    def datasets(self) -> DataFrame:
        """Return one row per available ``dataset``."""

    def fetch(
        self, windows: DataFrame, fields: Sequence[str] = tuple(TRIP_FIELDS)
    ) -> DataFrame:
        """Fetch each dataset's records with a start time in ``(window_start, window_end]``.

        A null ``window_end`` is unbounded. The result contains ``dataset``, ``window_start``,
        ``record_no`` (higher is newer), the JSON ``body`` and the typed trip ``fields``, which
        must include the start timestamp.
        """


class FeedTable:
    """A trip source backed by a table with ``record_no``, ``dataset`` and ``body`` columns."""

    def __init__(self, records: DataFrame):
        self._records = records.select("dataset", "record_no", "body")

    def datasets(self) -> DataFrame:
        return self._records.select("dataset").distinct()

    def latest_starts(
        self, names: Sequence[str] | None, resumed: Collection[str]
    ) -> DataFrame:
        records = self._records
        datasets_df = self._records.select("dataset")
        if names is not None:
            datasets_df = create_datasets_df(records.sparkSession, names)
            records = records.filter(col("dataset").isin(*names))
        starts_df = typed_bodies(
            records.filter(~col("dataset").isin(*resumed)), [START_COLUMN]
        )
        union_df = starts_df.select("dataset", START_COLUMN).unionByName(
            datasets_df, allowMissingColumns=True
        )
        return union_df.groupBy("dataset").agg(
            expr(f"max({START_COLUMN}) AS latest_start")
        )

    def fetch(
        self, windows: DataFrame, fields: Sequence[str] = tuple(TRIP_FIELDS)
    ) -> DataFrame:
        joined_df = self._records.join(
            broadcast_if_small(windows.select(*WINDOW_COLUMNS)), "dataset"
        )
        trips_df = typed_bodies(
            joined_df.filter(f"({_is_definitely_outside_window()}) IS NOT TRUE"), fields
        )
        in_window = f"{START_COLUMN} > window_start AND (window_end IS NULL OR {START_COLUMN} <= window_end)"
        return trips_df.filter(in_window).drop("window_end", "readable")


def _is_definitely_outside_window() -> str:
    """Build a SQL predicate that detects an out-of-window ``body`` using only string searches.

    This prefilter avoids parsing historical records. If the body has no escapes and the start
    field name occurs only once, either the date following it is the start date or the record has
    no valid start timestamp.
    """
    key_literal = f"""'"{START_COLUMN}"'"""
    value_sql = (
        f"trim(LEADING ': ' FROM left(substring_index(body, {key_literal}, -1), 16))"
    )
    date_predicate = """value LIKE '"____-%' AND (
        substring(value, 2, 10) < CAST(to_date(window_start) AS STRING)
        OR substring(value, 2, 10) > CAST(to_date(window_end) AS STRING))"""
    outside_window = let("value", value_sql, f"length(value) > 10 AND {date_predicate}")
    unambiguous = (
        rf"NOT contains(body, '\\') AND substring_index(body, {key_literal}, 2) = body"
    )
    return f"{outside_window} AND {unambiguous}"
