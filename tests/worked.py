"""Test harness for comparing a named query's output with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from meterhouse.catalog import QUERIES
from tests.support import collect_rows, write_inputs


class QueryTestHarness:
    """Runs queries against the test tables written by the most recent ``given`` call."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def given(self, *staged_trips: dict, **tables) -> None:
        write_inputs(self._folder, stg_trips=staged_trips, **tables)

    def expect(
        self, query_name: str, *expected_rows: tuple, where: str = "true"
    ) -> None:
        """Assert that the query output, filtered by ``where``, matches ``expected_rows``.

        List the expected rows in ascending order, nulls first, with dates and timestamps as strings.
        """
        actual_rows = collect_rows(
            QUERIES[query_name](self._spark, str(self._folder)).filter(where)
        )
        assert [tuple(map(_normalize_value, row)) for row in actual_rows] == list(
            map(pytest.approx, expected_rows)
        )


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, (date, list)) else value
