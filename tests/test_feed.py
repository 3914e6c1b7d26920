"""Tests for pruning old feed records before parsing. Bodies are synthetic, and some are adversarial."""

from datetime import datetime

import pytest

from meterhouse.operators.records import typed_bodies
from meterhouse.schemas import START_COLUMN
from meterhouse.sources.feed import FeedTable, _is_definitely_outside_window
from tests.support import collect_rows, make_df

OLD = f'"{START_COLUMN}":"2023-01-05T08:00:00.000"'
NEW = f'"{START_COLUMN}":"2024-04-02T08:00:00.000"'
PRUNABLE_BODIES = [
    f"{{{OLD}}}",
    f'{{"{START_COLUMN}" : "2024-03-30 23:59:59.9"}}',
    f'{{"x":{{{OLD}}}}}',
]
STARTS = [
    "2024-03-31T23:59:59.5",
    "2024-03-31T23:59:59",
    "2024-04-01",
    "20240402T081500",
    "20230402T081500",
    "2024-04-02T23:59:59.4+09:00",
    "2024-04-02T23:59:59.5",
    "2024-04-03T00:00:00",
    "2024-\\u00304-02",
]
OTHER_BODIES = [
    *(f'{{"{START_COLUMN}":"{start}"}}' for start in STARTS),
    *(f'{{"{START_COLUMN}":{" " * spaces}"2024-04-02"}}' for spaces in range(3, 18)),
    f"{{{OLD},{NEW}}}",
    f"{{{NEW},{OLD}}}",
    f'{{{NEW},"before":{{{OLD}}}}}',
    f'{{"\\u0074{NEW[2:]},"before":{{{OLD}}}}}',
    f'{{{NEW},"sorted_by":"{START_COLUMN}"}}',
    "{}",
    "",
    None,
]


@pytest.mark.parametrize(
    "end", [None, datetime(2024, 4, 2, 23, 59, 59)], ids=["open", "closed"]
)
def test_pruned_window_fetch_matches_full_parse(spark, end):
    rows = [
        ("main", record_no, body)
        for record_no, body in enumerate(PRUNABLE_BODIES + OTHER_BODIES)
    ]
    records_df = make_df(spark, "dataset string, record_no long, body string", rows)
    start = datetime(2024, 3, 31, 23, 59, 59)
    window_schema = (
        "dataset string, window_start timestamp_ntz, window_end timestamp_ntz"
    )
    windows_df = make_df(spark, window_schema, [("main", start, end)])

    trip_starts = collect_rows(
        typed_bodies(records_df, [START_COLUMN]), "record_no", START_COLUMN
    )
    expected = [
        (record_no, ts)
        for record_no, ts in trip_starts
        if ts and start < ts <= (end or datetime.max)
    ]
    assert (
        collect_rows(
            FeedTable(records_df).fetch(windows_df, [START_COLUMN]),
            "record_no",
            START_COLUMN,
        )
        == expected
    )
    pruned_rows = collect_rows(
        records_df.join(windows_df, "dataset").filter(_is_definitely_outside_window()),
        "body",
    )
    assert {body for (body,) in pruned_rows} >= set(PRUNABLE_BODIES)
