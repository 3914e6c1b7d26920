"""Tests for blockwise ranks, quantiles and buckets against a sort-based Python reference."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from meterhouse.operators.ordering import assign_range_blocks, add_running_sums
from meterhouse.operators.quantiles import (
    MEDIAN,
    P99,
    compute_ntile_buckets,
    group_quantile,
)
from tests.support import collect_rows, make_df


@pytest.fixture(scope="module")
def groups() -> dict[int | None, list[int]]:
    """Return sorted values for each group key, with many ties and spanning many blocks."""
    rng = random.Random(5)
    pool = [rng.randint(-(2**31), 2**31 - 1) for _ in range(40)] + list(
        range(4090, 4100)
    ) * 4
    sizes = {None: 37, 1: 1, 2: 2, 3: 99, 4: 100, 5: 101, 6: 199, 7: 1234}
    return {key: sorted(rng.choices(pool, k=size)) for key, size in sizes.items()}


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (key, value)
        for key, group_values in groups.items()
        for value in (None, *group_values)
    ]
    return make_df(spark, "key int, value int", [*rows, (8, None)])


@pytest.mark.parametrize("fraction", [MEDIAN, P99, Fraction(1)])
def test_quantiles_are_exact(groups, values, fraction):
    expected = [
        (
            key,
            group_values[math.ceil(fraction * len(group_values)) - 1],
            len(group_values),
        )
        for key, group_values in groups.items()
    ]
    actual = collect_rows(
        group_quantile(values, ["key"], "value", fraction, "quantile")
    )
    assert actual == [*expected, (8, None, 0)]


@pytest.mark.parametrize("count", [7, 100])
def test_bucket_sizes_differ_by_at_most_one_row(groups, values, count):
    expected = Counter(
        (key, bucket, value)
        for key, group_values in groups.items()
        for bucket, bucket_values in enumerate(np.array_split(group_values, count), 1)
        for value in bucket_values
    )
    actual = collect_rows(compute_ntile_buckets(values, ["key"], "value", count))
    assert {
        (key, bucket, value): frequency for key, bucket, value, frequency in actual
    } == expected


def test_running_sums_carry_over_between_range_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = session.range(300).selectExpr("nullif(id % 3 = 0, true) AS key", "id")
    blocks_df = assign_range_blocks(input_df, ["key", "id"])
    assert blocks_df.select("block").distinct().count() > 2

    actual = collect_rows(add_running_sums(blocks_df, ["key"], ["id"], {"total": "id"}))
    for key in (None, False):
        ids, running_sums, group_totals = zip(
            *(row[1:] for row in actual if row[0] is key)
        )
        assert (running_sums, set(group_totals)) == (tuple(accumulate(ids)), {sum(ids)})
