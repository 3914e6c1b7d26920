"""Tests for idempotent landing, compaction and replay of the raw archive, using synthetic records."""

import json
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader

from meterhouse.files import Location
from meterhouse.plans.archive import land_pages, replay
from meterhouse.schemas import STAGING
from meterhouse.sources import archive as archive_module
from meterhouse.sources import mounted
from meterhouse.sources.warehouse import Warehouse
from tests.support import (
    RUN_TIME,
    SimulatedCrash,
    make_feed_record,
    make_input_df,
    make_page,
    collect_rows,
    make_trip,
)

PAGES = [
    make_page(
        1,
        [
            make_trip("a", total="1"),
            make_trip("a", total="1"),
            {"record": {"run_id": 9}},
        ],
        run_id=1,
    ),
    make_page(2, '[{"trip_id":"a","trip_total":2.0049999999999999999}]', run_id=2),
    make_page(3, [make_trip("é")], run_id=3, since="2024-04-05"),
]


def land_test_pages(warehouse, *pages: dict) -> None:
    land_pages(warehouse, make_input_df(warehouse.spark, "api_pages", pages))


def test_landing_does_not_read_files_from_other_runs(warehouse):
    land_test_pages(warehouse, *PAGES)
    other_run_dir = Path(
        warehouse.root.path, "raw/pages/since_date=2024-04-01/run_id=1"
    )
    (other_run_dir / "part-unreadable.gz").write_text("not gzip")
    land_test_pages(warehouse, PAGES[1], make_page(4, [make_trip("b")], run_id=2))
    assert collect_rows(warehouse.archive("pages").read(run_id=2), "page_id") == [
        (2,),
        (4,),
    ]


def lines_by_folder(warehouse) -> list[tuple]:
    root = Path(warehouse.root.path, "raw/pages")
    files = (
        (file.parent.relative_to(root), file.read_bytes())
        for file in root.rglob("part-*")
    )
    return sorted(
        (folder, line) for folder, content in files for line in content.splitlines(True)
    )


def test_mounted_archive_matches_spark_layout_without_sidecar_files(spark, tmp_path):
    mounted_warehouse, spark_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("a é", "b")
    )
    land_test_pages(mounted_warehouse, *PAGES)
    with patch.object(Location, "mounted_path", None):
        land_test_pages(spark_warehouse, *PAGES)
    assert lines_by_folder(mounted_warehouse) == lines_by_folder(spark_warehouse)
    assert collect_rows(mounted_warehouse.archive("pages").read()) == collect_rows(
        spark_warehouse.archive("pages").read()
    )
    written_files = [
        path
        for path in Path(mounted_warehouse.root.path, "raw/pages").rglob("*")
        if path.is_file()
    ]
    assert len(written_files) == len(PAGES)


def test_task_retry_after_partial_write_does_not_duplicate_lines(tmp_path):
    batch = pa.record_batch({"folder": ["d=1/r=1", "d=1/r=2"], "line": [b"a", b"b"]})
    root = tmp_path / "root"
    root.mkdir()

    def crash_after_first_batch():
        yield batch
        raise SimulatedCrash

    def run_attempt(attempt_id, batches):
        task_context = Mock(partitionId=lambda: 0, taskAttemptId=lambda: attempt_id)
        with patch.object(mounted.TaskContext, "get", return_value=task_context):
            list(
                mounted._write_files(
                    str(tmp_path / "drafts"), str(root), "same", batches
                )
            )

    with pytest.raises(SimulatedCrash):
        run_attempt(0, crash_after_first_batch())
    assert [folder.name for folder in (root / "d=1").iterdir()] == ["r=1"]
    run_attempt(1, [batch, batch.slice(1)])
    assert [file.read_bytes() for file in sorted(root.rglob("part-*"))] == [
        b"a\n",
        b"b\nb\n",
    ]


def test_many_runs_are_read_by_date_partition_and_landed_idempotently(
    warehouse, monkeypatch
):
    monkeypatch.setattr(archive_module, "NAMED_FOLDERS", 2)
    land_test_pages(warehouse, *PAGES)
    read_text = DataFrameReader.text
    with patch.object(
        DataFrameReader, "text", autospec=True, side_effect=read_text
    ) as read_spy:
        land_test_pages(warehouse, *PAGES, make_page(4, [make_trip("b")], run_id=2))
        landed = collect_rows(warehouse.archive("pages").read(), "page_id")
    assert landed == [(1,), (1,), (1,), (2,), (3,), (4,)]
    assert not any(
        "run_id" in path for call in read_spy.call_args_list for path in call.args[1]
    )
    warehouse.archive("pages").compact()
    land_test_pages(warehouse, *PAGES, make_page(5, [make_trip("c")], run_id=2))
    assert collect_rows(warehouse.archive("pages").read(), "page_id") == [*landed, (5,)]


def test_compaction_preserves_records_and_later_landings_append_only_new_ones(
    warehouse,
):
    archive = warehouse.archive("pages")
    land_test_pages(warehouse, *PAGES)
    rows_before = collect_rows(archive.read())
    archive.compact()
    compacted_files = set(archive.read().inputFiles())
    land_test_pages(warehouse, *PAGES)
    archive.compact()
    assert collect_rows(archive.read()) == rows_before
    assert (
        set(archive.read().inputFiles()) == compacted_files
        and len(compacted_files) == 2
    )
    assert warehouse.unused_folders() == [archive.location.path]
    lines = (
        Path(min(compacted_files).removeprefix("file://"))
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert [json.loads(line)["run_id"] for line in lines] == [1, 1, 1, 2]

    land_test_pages(warehouse, make_page(4, [make_trip("b")], run_id=1))
    archive.compact()
    assert archive.read().count() == len(rows_before) + 1
    assert len(compacted_files & set(archive.read().inputFiles())) == 1
    replay(warehouse, "pages", RUN_TIME)
    staged = collect_rows(warehouse.read(STAGING), "trip_id", "trip_total")
    assert staged == [("a", 2), ("b", None), ("é", None)]


def test_interrupted_or_lossy_compaction_leaves_original_files_in_use(warehouse):
    archive = warehouse.archive("pages")
    original_write = archive_module._write_merged
    land_test_pages(warehouse, *PAGES)
    state_before = collect_rows(archive.read()), set(archive.read().inputFiles())
    with patch.object(
        archive_module, "write_version", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        archive.compact()

    def write_with_missing_run(lines_df, *args):
        original_write(lines_df.filter("run_id != 2"), *args)

    with patch.object(
        archive_module, "_write_merged", write_with_missing_run
    ), pytest.raises(RuntimeError):
        archive.compact()
    assert (
        collect_rows(archive.read()),
        set(archive.read().inputFiles()),
    ) == state_before
    archive.compact()
    assert collect_rows(archive.read()) == state_before[0]


def test_compaction_reads_small_files_once(warehouse):
    archive = warehouse.archive("pages")
    original_summary = archive_module._summary
    land_test_pages(warehouse, *PAGES)
    rows_before = collect_rows(archive.read())
    reads_small_files = []

    def spy_on(func):
        def wrapper(lines_df, *args):
            reads_small_files.append(
                any("run_id=" in path for path in lines_df.inputFiles())
            )
            return func(lines_df, *args)

        return wrapper

    spies = {
        "_summary": spy_on(original_summary),
        "_write_merged": spy_on(archive_module._write_merged),
    }
    with patch.multiple(archive_module, **spies):
        archive.compact()
    assert reads_small_files == [False] * 3
    assert collect_rows(archive.read()) == rows_before


def test_concurrent_landing_aborts_compaction_without_data_loss(warehouse):
    archive = warehouse.archive("pages")
    original_write = archive_module._write_merged
    land_test_pages(warehouse, PAGES[1])

    def write_with_concurrent_landing(*args):
        original_write(*args)
        land_test_pages(warehouse, make_page(4, [make_trip("b")], run_id=2))

    with patch.object(archive_module, "_write_merged", write_with_concurrent_landing):
        with pytest.raises(archive_module.ConcurrentWriteError):
            archive.compact()
    assert collect_rows(archive.read(), "page_id") == [(2,), (4,)]


def test_compacted_archive_summary(worked):
    worked.given(
        api_pages=[
            *PAGES,
            make_page(4, [make_trip("b")], http_status=500),
            make_page(5, [], run_id=4),
        ]
    )
    worked.expect(
        "compact_raw_archive",
        ("2024-04-01", 2, 2, 4, 1, 9, 1),
        ("2024-04-05", 1, 1, 1, 1, 2, 1),
    )


def test_replay_of_three_loads_contains_only_incrementally_fetched_records(worked):
    feed = [
        make_feed_record(
            1, make_trip("a", "2024-04-05", total="1"), published_at="2024-04-10"
        ),
        make_feed_record(
            2, make_trip("a", "2024-04-05", total="2"), published_at="2024-04-11"
        ),
        make_feed_record(3, make_trip("b", "2024-04-19"), published_at="2024-04-20"),
        make_feed_record(
            4,
            make_trip("b", "2024-04-01", total="4"),
            "other",
            published_at="2024-04-21",
        ),
    ]
    worked.given(trip_feed=feed)
    worked.expect(
        "replay_feed_archive",
        ("a", "2024-04-05 00:00:00", *[None] * 11, 1, *[None] * 4),
        ("b", "2024-04-01 00:00:00", *[None] * 11, 4, *[None] * 4),
    )


def test_date_partition_without_runs_is_treated_as_empty(warehouse):
    Path(warehouse.root.path, "raw/pages/since_date=2024-04-01").mkdir(parents=True)
    archive = warehouse.archive("pages")
    archive.compact()
    assert collect_rows(archive.read()) == []
