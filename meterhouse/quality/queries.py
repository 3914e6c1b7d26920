"""Entry points that run the data quality checks directly on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.quality import deliveries, source, trips
from meterhouse.sources.inputs import read_for_parsing, read_input, read_trips
from meterhouse.sources.trial import create_sandbox_warehouse


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a report of the raw batch's key, length and type violations."""
    violations_df = deliveries.find_violations(
        read_for_parsing(spark, data_dir, "raw_trips")
    )
    return (
        create_sandbox_warehouse(spark, data_dir)
        .draft("constraint_violations", violations_df)
        .publish()
        .read()
    )


def staging_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip in the raw batch as an insert, an update or unchanged."""
    batch, staging_df = (
        read_input(spark, data_dir, name) for name in ("raw_trips", "stg_trips")
    )
    return deliveries.preview_upsert(batch, staging_df)


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the feed and when each first appeared."""
    return source.detect_schema_drift(read_for_parsing(spark, data_dir, "trip_feed"))


def cursor_missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the late-arriving trips and corrections that a load without overlap will never fetch."""
    staging_df, state_df = (
        read_input(spark, data_dir, name) for name in ("stg_trips", "ingestion_state")
    )
    return source.find_trips_missed_by_cursor(
        read_for_parsing(spark, data_dir, "trip_feed"), staging_df, state_df
    )


def page_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failures, gaps, duplicates and outcome of each captured extraction run."""
    return source.audit_runs(read_for_parsing(spark, data_dir, "api_pages"))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each staging column by month."""
    return trips.profile_columns(read_input(spark, data_dir, "stg_trips"))


def trip_plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips with implausible amounts, times or speeds by company."""
    return trips.check_plausibility(read_trips(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate trips staged under different IDs."""
    return trips.find_duplicate_groups(read_trips(spark, data_dir))


def surplus_trip_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs to exclude in order to deduplicate trips."""
    return trips.find_duplicate_trips(read_trips(spark, data_dir))


def trip_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips added, removed or changed since the fact table was last published."""
    table_names = ("legacy_fact_trips", "stg_trips")
    return trips.find_restatements(
        *(read_input(spark, data_dir, name) for name in table_names)
    )
