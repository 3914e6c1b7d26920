"""Tests for the CLI commands, run in the order an operator would use them."""

import pytest

from meterhouse.catalog import QUERIES
from meterhouse.cli import main
from meterhouse.schemas import DAILY_KPIS
from meterhouse.sources.warehouse import Warehouse
from tests.support import (
    RUN_TIME,
    make_feed_record,
    collect_rows,
    make_trip,
    write_inputs,
)


def test_end_to_end_from_source_to_dashboards(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stg_trips=[make_trip("old", total=1)],
        trip_feed=[make_feed_record(1, make_trip("new", total=2))],
        raw_trips=[make_trip("new", total=5, fare="n/a") | {"arrival_no": 1}],
    )
    root = warehouse.root.path
    batch_path = f"{data_dir}/raw_trips.parquet"
    assert main(["adopt", root, "stg_trips", f"{data_dir}/stg_trips.parquet"]) == 0
    source_args = ["--feed", f"{data_dir}/trip_feed.parquet"]
    assert (
        main(["nightly", root, *source_args, "--run-time", RUN_TIME.isoformat()]) == 0
    )
    assert collect_rows(
        warehouse.read(DAILY_KPIS), "revenue_total", "refreshed_at"
    ) == [(3, RUN_TIME)]

    assert main(["validate", root, batch_path]) == 1
    assert main(["upsert", root, batch_path, "--refresh"]) == 0
    assert main(["check", root]) == 0
    assert main(["ingest", root, *source_args, "--dataset", "nowhere"]) == 1

    assert main(["publish", root, str(tmp_path / "dashboards")]) == 0
    assert main(["query", "payment_mix", root, "--output", str(tmp_path / "mix")]) == 0
    published_df = Warehouse(spark, str(tmp_path / "dashboards")).read_named(
        "payment_mix"
    )
    query_df = spark.read.parquet(str(tmp_path / "mix"))
    assert (
        collect_rows(published_df)
        == collect_rows(query_df)
        == [("Unknown", 2, 6, 1.0, 1.0)]
    )


def test_lists_every_query_with_a_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_api_ingest_requires_dataset_names(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "anywhere", "--domain", "trips.example"])
    assert "--dataset" in capsys.readouterr().err
