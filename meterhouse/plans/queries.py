"""Entry points that run the jobs in a sandbox.

Each takes a data directory, runs against an isolated warehouse seeded from that directory's
tables, and returns what it wrote there. See :mod:`meterhouse.sources.trial`.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from meterhouse.functions.fingerprint import fingerprint
from meterhouse.functions.labels import fold_case_and_accents
from meterhouse.functions.metrics import get_measures
from meterhouse.operators import cursors
from meterhouse.operators.json_text import to_json_string
from meterhouse.operators.records import (
    conform_to_trip_schema,
    parse_json_bodies,
    cast_trip_fields,
)
from meterhouse.plans import archive, dashboards, ingest, setup
from meterhouse.plans.nightly import run_nightly
from meterhouse.plans.upsert import Upsert, upsert_batch
from meterhouse.schemas import (
    DAILY_KPIS,
    FACT,
    HOURLY_KPIS,
    KPI_TABLES,
    PAYMENT_KPIS,
    STAGING,
    START_COLUMN,
    INGESTION_STATE,
    TRIP_FIELDS,
    ZONE_KPIS,
    TableSpec,
)
from meterhouse.scratch import materialize
from meterhouse.sources.feed import FeedTable
from meterhouse.sources.inputs import read_for_parsing, read_input, read_trips
from meterhouse.sources.trial import (
    EARLIER_SANDBOX_RUN_TIME,
    SANDBOX_RUN_TIME,
    create_sandbox_warehouse,
)
from meterhouse.sources.warehouse import Warehouse, to_run_id

_START_DATE = f"CAST({START_COLUMN} AS DATE) AS dt"


def _read_feed(spark: SparkSession, data_dir: str) -> FeedTable:
    return FeedTable(read_for_parsing(spark, data_dir, "trip_feed"))


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing tables and return the columns and row counts of all seven."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, "stg_trips", "ingestion_state"
    )
    setup.create_tables(warehouse)
    return setup.describe_tables(warehouse)


def conform_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed record into string trip fields and quarantine malformed bodies."""
    feed_df = read_for_parsing(spark, data_dir, "trip_feed").drop("published_at")
    records = parse_json_bodies(feed_df.dropDuplicates(["record_no"]))
    records = materialize(records.withColumn("body", expr("if(readable, NULL, body)")))
    malformed_df = records.filter("NOT readable").withColumns(
        {"reason": lit("unreadable"), "record": to_json_string("body")}
    )
    create_sandbox_warehouse(spark, data_dir).quarantine("feed").append(
        malformed_df, to_run_id(SANDBOX_RUN_TIME)
    )
    return records.select("record_no", "readable", *TRIP_FIELDS)


def type_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw flat records to the staging types. Invalid values become null."""
    raw_df = conform_to_trip_schema(
        read_for_parsing(spark, data_dir, "raw_trips"), ["arrival_no"]
    )
    return cast_trip_fields(raw_df.dropDuplicates(["arrival_no"]))


def trip_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a content hash for each staged trip."""
    staging_df = read_for_parsing(spark, data_dir, "stg_trips")
    return staging_df.select("trip_id", fingerprint().alias("source_hash"))


def upsert_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw batch and return the staging table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "stg_trips")
    upsert_batch(warehouse, read_input(spark, data_dir, "raw_trips"), SANDBOX_RUN_TIME)
    return warehouse.read(STAGING)


def ingest_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load into an empty warehouse and return the staging table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    ingest.ingest(warehouse, _read_feed(spark, data_dir), SANDBOX_RUN_TIME)
    return warehouse.read(STAGING)


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load from the stored cursors and return the staging table."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, "stg_trips", "ingestion_state"
    )
    ingest.ingest(warehouse, _read_feed(spark, data_dir), SANDBOX_RUN_TIME)
    return warehouse.read(STAGING)


def ingest_with_overlap(
    spark: SparkSession, data_dir: str, overlap: timedelta = timedelta(days=3)
) -> DataFrame:
    """Load from ``overlap`` before each cursor and summarize staging by date."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, "stg_trips", "ingestion_state"
    )
    result = ingest.ingest(
        warehouse, _read_feed(spark, data_dir), SANDBOX_RUN_TIME, overlap=overlap
    )
    return _summarise_staging_by_date(warehouse, result.upsert)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 1),
    last: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill a date range and summarize staging by date."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "stg_trips")
    result = ingest.backfill(
        warehouse, _read_feed(spark, data_dir), first, last, SANDBOX_RUN_TIME
    )
    return _summarise_staging_by_date(warehouse, result.upsert)


def _summarise_staging_by_date(warehouse: Warehouse, upsert: Upsert) -> DataFrame:
    schema = pa.schema(
        {"day": pa.date32(), "inserted": pa.int64(), "replaced": pa.int64()}
    )
    count_rows = [
        {"day": day, **counts._asdict()} for day, counts in upsert.days.items()
    ]
    upsert_counts_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(count_rows, schema)
    )
    by_date = warehouse.read(STAGING).groupBy(expr(_START_DATE))
    totals_df = by_date.agg(*get_measures("trips", "revenue_total"))
    return totals_df.join(upsert_counts_df, expr("dt <=> day"), "left").selectExpr(
        "dt",
        "trips",
        "coalesce(inserted, 0) AS inserted_trips",
        "coalesce(replaced, 0) AS replaced_trips",
        "revenue_total",
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the cursor commit, rerun the load and summarize staging by date."""
    interrupted = create_sandbox_warehouse(
        spark, data_dir, "stg_trips", "ingestion_state"
    )
    source = _read_feed(spark, data_dir)
    ingest.load_new_records(interrupted, source, SANDBOX_RUN_TIME)

    restarted = Warehouse(spark, interrupted.root.path)
    ingest.ingest(restarted, source, SANDBOX_RUN_TIME)
    loaded_df = ingest.read_landed_records(restarted, SANDBOX_RUN_TIME).selectExpr(
        "trip_id", "true AS loaded"
    )
    staging_df = restarted.read(STAGING).join(loaded_df.distinct(), "trip_id", "left")
    return staging_df.groupBy(expr(_START_DATE)).agg(
        *get_measures("trips"),
        expr("count(DISTINCT trip_id) AS distinct_trips"),
        expr("count(loaded) AS loaded_trips"),
        *get_measures("revenue_total"),
    )


def advance_ingest_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the cursors and return each dataset's state, window start and fetched row count."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "ingestion_state")
    source = _read_feed(spark, data_dir)
    windows = ingest.plan_windows(warehouse, source)
    state, _ = ingest.register_datasets(warehouse, windows)
    progress_df = materialize(
        cursors.summarize_progress(source.fetch(windows, [START_COLUMN]))
    )
    state = state.with_rows(
        cursors.advance_cursors(state.read(), progress_df, SANDBOX_RUN_TIME)
    ).publish()
    state_df = state.read().join(
        windows.select("dataset", "window_start"), "dataset", "left"
    )
    return state_df.join(progress_df, "dataset", "left").selectExpr(
        *INGESTION_STATE.columns,
        "coalesce(window_start, last_watermark_ts) AS window_start",
        "coalesce(fetched_records, 0) AS fetched_records",
    )


def land_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captured API pages in the raw archive and read their records back."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    archive.land_pages(warehouse, read_input(spark, data_dir, "api_pages"))
    return _read_archived_pages(warehouse)


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive by date after compacting it and landing the same pages again."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    pages = read_input(spark, data_dir, "api_pages")
    archive.land_pages(warehouse, pages)
    warehouse.archive("pages").compact()
    archive.land_pages(warehouse, pages)
    records = _read_archived_pages(warehouse, "input_file_name() AS file")
    return records.groupBy("since_date").agg(
        expr("count(DISTINCT run_id) AS runs"),
        expr("count(DISTINCT page_id) AS pages"),
        expr("count(*) AS records"),
        expr("count(DISTINCT trip_id) AS distinct_trips"),
        expr("sum(field_count) AS field_total"),
        expr("count(DISTINCT file) AS files"),
    )


def _read_archived_pages(warehouse: Warehouse, *extra_exprs: str) -> DataFrame:
    archived_df = warehouse.archive("pages").read().withColumnRenamed("record", "body")
    return parse_json_bodies(archived_df, ["trip_id"]).selectExpr(
        "page_id",
        "page_position",
        "run_id",
        "since_date",
        "trip_id",
        "size(array_distinct(json_object_keys(body))) AS field_count",
        "body AS record_json",
        *extra_exprs,
    )


def replay_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return staging using only the archived API pages."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    archive.land_pages(warehouse, read_input(spark, data_dir, "api_pages"))
    archive.replay(warehouse, "pages", SANDBOX_RUN_TIME)
    return warehouse.read(STAGING).select(*TRIP_FIELDS)


def replay_feed_archive(
    spark: SparkSession,
    data_dir: str,
    earlier_loads: Sequence[date] = (date(2024, 4, 11), date(2024, 4, 21)),
) -> DataFrame:
    """Simulate recovery by rebuilding staging from only the records successive loads archived."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "ingestion_state")
    feed_df = read_for_parsing(spark, data_dir, "trip_feed")
    snapshots = [
        feed_df.filter(f"published_at < TIMESTAMP_NTZ '{day}'") for day in earlier_loads
    ]
    for index, snapshot_df in enumerate([*snapshots, feed_df]):
        ingest.ingest(
            warehouse, FeedTable(snapshot_df), SANDBOX_RUN_TIME + timedelta(hours=index)
        )
    archive.replay(warehouse, "feed", SANDBOX_RUN_TIME + timedelta(days=1))
    return warehouse.read(STAGING).select(*TRIP_FIELDS)


def source_to_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline end to end and return the daily KPI table."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, "stg_trips", "ingestion_state"
    )
    run_nightly(warehouse, _read_feed(spark, data_dir), SANDBOX_RUN_TIME)
    return warehouse.read(DAILY_KPIS)


def publish_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twelve dashboard datasets and return their row and trip counts."""
    output = create_sandbox_warehouse(spark, data_dir)
    dashboards.publish_dashboards(read_trips(spark, data_dir), output)
    return dashboards.describe_dashboards(output)
