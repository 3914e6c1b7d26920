"""Helpers for reading file streams and starting streaming queries."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse.plans.upsert import ChangeSet, merge_into_days
from meterhouse.schemas import TableSpec, to_ddl
from meterhouse.scratch import materialized, create_scratch_folder
from meterhouse.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from meterhouse.sources.table import Days, Table
from meterhouse.sources.warehouse import Warehouse

_FILES_PER_REPLAYED_BATCH = 6


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    input_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the schema of ``input_name``."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[input_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_input(
    spark: SparkSession,
    data_dir: str,
    input_name: str,
    required_columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay an input table as a stream of about ``num_batches`` micro-batches.

    A file is never split across batches, so if the table has too few files, its
    ``required_columns`` are first copied into more files.
    """
    input_df = read_input(spark, data_dir, input_name)
    folder = input_path(data_dir, input_name)
    num_files = len(input_df.inputFiles())
    if num_files < max(num_batches, 2):
        replay_folder = create_scratch_folder(spark, "replay") / input_name
        records_per_file = math.ceil(
            input_df.count() / (num_batches * _FILES_PER_REPLAYED_BATCH)
        )
        input_df.select(*required_columns).write.option(
            "maxRecordsPerFile", records_per_file
        ).parquet(replay_folder.path)
        folder = replay_folder.path
        num_files = len(replay_folder.names("part-*"))
    return read_folder_stream(
        spark, folder, input_name, math.ceil(num_files / num_batches)
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a table by passing each batch and its ID to ``process_batch``.

    With a trigger ``interval`` such as '1 minute', the query runs indefinitely. Without one, it
    processes the available data and stops, which suits scheduled runs.
    """
    if not warehouse.table(spec).exists:
        warehouse.table(spec).publish()
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (warehouse.root / "streams" / spec.name).path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def start_with_batch_days(
    stream_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    write_batch: Callable[[DataFrame, Days], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but materialize each batch and pass it with its days to ``write_batch``."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with materialized(batch_df) as materialized_df:
            dates_df = materialized_df.selectExpr(
                f"CAST({spec.dated_by} AS DATE)"
            ).distinct()
            if days := [row[0] for row in dates_df.collect()]:
                write_batch(materialized_df, days)

    return start(stream_df, warehouse, spec, process_batch, interval)


def start_totals_upsert(
    totals_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation.

    Each batch upserts the running totals of the groups it changed rather than increments, so the
    write is idempotent.
    """

    def write_batch(updates_df: DataFrame, days: Days) -> None:
        merge_into_days(
            warehouse.table(spec), days, ChangeSet(updates_df, updates_df)
        ).publish()

    return start_with_batch_days(totals_df, warehouse, spec, write_batch, interval)


def add_batch_idempotently(
    totals_table: Table,
    ledger: Table,
    days: Days,
    merge_batch: Callable[[DataFrame], DataFrame],
) -> Table:
    """Merge a batch into the totals for ``days`` and publish them, unless it was already applied.

    The ``ledger`` tracks the records already counted, and the caller must publish it last. The
    totals record the ledger's next version, which identifies a batch retried after a failure.
    """
    if totals_table.built_from == ledger.version + 1:
        return totals_table
    updated_table = totals_table.with_days(days, merge_batch(totals_table.read(days)))
    return replace(updated_table, built_from=ledger.version + 1).publish()
