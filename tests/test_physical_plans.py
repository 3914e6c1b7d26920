"""Tests for the physical plan properties that determine how jobs scale on a large cluster."""

import re
from unittest.mock import patch

import pytest

from meterhouse.catalog import QUERIES
from meterhouse.operators.records import get_latest_deliveries, typed_bodies
from meterhouse.plans import archive
from meterhouse.schemas import STAGING, START_COLUMN
from meterhouse.sources.inputs import read_input
from meterhouse.sources.warehouse import Warehouse
from tests.support import RUN_TIME, make_input_df, make_page, collect_rows, make_trip


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.001")


def get_physical_plan(df) -> str:
    python_utils = df.sparkSession._jvm.PythonSQLUtils
    return python_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_filter_on_typed_fields_does_not_repeat_json_parsing(spark, folder):
    typed_df = typed_bodies(read_input(spark, folder, "trip_feed"))
    filtered_plan = get_physical_plan(
        typed_df.where(f"{START_COLUMN} > '2024-04-01' AND trip_id IS NOT NULL")
    )
    assert filtered_plan.count("from_json") == get_physical_plan(typed_df).count(
        "from_json"
    )
    assert not re.search("Python|Pandas|Arrow", filtered_plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, folder):
    latest_df = get_latest_deliveries(read_input(spark, folder, "raw_trips"))
    assert "partial_max_by" in get_physical_plan(
        latest_df
    ) and "Window" not in get_plan_operators(latest_df)


@pytest.mark.parametrize(
    "name", ["top_zones", "top_companies", "zone_market_concentration"]
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, folder, name):
    assert (
        get_plan_operators(QUERIES[name](spark, folder)).count("WindowGroupLimit") == 2
    )


@pytest.mark.parametrize("name", ["premium_trips", "route_overcharges"])
def test_thresholds_are_broadcast_joined_without_shuffling_trips(spark, folder, name):
    operators = get_plan_operators(QUERIES[name](spark, folder))
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


def test_replay_combines_small_files_before_parsing(spark, tmp_path):
    session, num_runs = spark.newSession(), 30
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    warehouse = Warehouse(session, str(tmp_path))
    pages = [
        make_page(n, [make_trip(n % 2, total=n)], run_id=n) for n in range(num_runs)
    ]
    archive.land_pages(warehouse, make_input_df(session, "api_pages", pages))
    assert warehouse.archive("pages").read().rdd.getNumPartitions() == num_runs
    with patch.object(archive, "typed_bodies", wraps=typed_bodies) as parser_spy:
        archive.replay(warehouse, "pages", RUN_TIME)
    num_partitions = parser_spy.call_args.args[0].rdd.getNumPartitions()
    assert (
        num_partitions
        <= int(session.conf.get("spark.sql.shuffle.partitions"))
        < num_runs
    )
    assert collect_rows(warehouse.read(STAGING), "trip_id", "trip_total") == [
        ("0", 28),
        ("1", 29),
    ]
