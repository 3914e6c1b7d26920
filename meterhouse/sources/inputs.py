"""Read input tables from a data directory with one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.files import Location
from meterhouse.operators.fact import derive_fact
from meterhouse.schemas import FACT, STAGING, INGESTION_STATE, TRIP_FIELDS, to_ddl
from meterhouse.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    "stg_trips": STAGING.columns,
    "legacy_fact_trips": STAGING.columns,
    "ingestion_state": INGESTION_STATE.columns,
    "trip_feed": {
        "record_no": "bigint",
        "dataset": "string",
        "published_at": "timestamp_ntz",
        "body": "string",
    },
    "raw_trips": {
        "arrival_no": "bigint",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(TRIP_FIELDS, "string"),
    },
    "api_pages": {
        "page_id": "bigint",
        "run_id": "bigint",
        "since_ts": "timestamp_ntz",
        "page_offset": "bigint",
        "page_limit": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
}

_BYTES_PER_TASK = 4 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        input_path(data_dir, name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough partitions to run expensive parsing on all cores.

    The table is repartitioned by its first column only if it is too small for one task per core.
    """
    df = read_input(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    location = Location(spark, input_path(data_dir, name))
    needs_repartition = (
        len(df.inputFiles()) < num_cores
        and location.size() < num_cores * _BYTES_PER_TASK
    )
    return df.repartition(num_cores, df.columns[0]) if needs_repartition else df


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged trips from a warehouse or data directory, including those with no start time."""
    staging = Warehouse(spark, str(data_dir)).table(STAGING)
    return (
        staging.read() if staging.exists else read_input(spark, data_dir, "stg_trips")
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse fact table if it exists; otherwise derive it from the staged trips."""
    fact = Warehouse(spark, str(data_dir)).table(FACT)
    return (
        fact.read()
        if fact.exists
        else derive_fact(read_input(spark, data_dir, "stg_trips"))
    )
