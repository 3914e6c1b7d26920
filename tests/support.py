"""Helpers for building small tables and comparing results. All test data is synthetic."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.operators.fact import derive_fact
from meterhouse.schemas import TableSpec, to_ddl
from meterhouse.sources.inputs import INPUT_SCHEMAS
from meterhouse.sources.table import Table

RUN_TIME = datetime(2024, 5, 10, 6, 0)
LATER_RUN_TIME = datetime(2024, 5, 11, 6, 0)

_FIELD_ALIASES = {
    "start": "trip_start_timestamp",
    "end": "trip_end_timestamp",
    "seconds": "trip_seconds",
    "miles": "trip_miles",
    "total": "trip_total",
    "payment": "payment_type",
    "pickup": "pickup_community_area",
    "dropoff": "dropoff_community_area",
    "latitude": "pickup_centroid_latitude",
    "longitude": "pickup_centroid_longitude",
}


def make_trip(trip_id, start="2024-04-02T08:15:00", **fields) -> dict:
    """Build a trip record, expanding field aliases to their column names."""
    record = {
        "trip_id": None if trip_id is None else str(trip_id),
        "start": start,
        **fields,
    }
    return {_FIELD_ALIASES.get(name, name): value for name, value in record.items()}


def make_feed_record(
    record_no: int, body, dataset="main", published_at="2024-05-01T00:00:00"
) -> dict:
    """Build a feed record. A mapping body is serialised to JSON; any other is used as is."""
    text = json.dumps(body) if isinstance(body, Mapping) else body
    return {
        "record_no": record_no,
        "dataset": dataset,
        "published_at": published_at,
        "body": text,
    }


def make_page(
    page_id: int, body, run_id=1, page_offset=0, http_status=200, since="2024-04-01"
) -> dict:
    """Build a captured API response with a page limit of two. A list body is serialised to JSON."""
    return {
        "page_id": page_id,
        "run_id": run_id,
        "since_ts": since,
        "page_offset": page_offset,
        "page_limit": 2,
        "fetched_at": "2024-05-01",
        "http_status": http_status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    def cast_value(value, data_type: str):
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        if value is not None and data_type == "string":
            return str(value)
        if isinstance(value, str) and data_type == "timestamp_ntz":
            return datetime.fromisoformat(value)
        return value

    typed_rows = [
        {name: cast_value(row.get(name), dtype) for name, dtype in columns.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of an input table. Missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS[table_name], rows),
        to_ddl(INPUT_SCHEMAS[table_name]),
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples without starting a Python worker."""
    columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    records = (dict(zip(columns, row)) for row in rows)
    return spark.createDataFrame(make_arrow_table(columns, records), schema)


def make_fact_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    return derive_fact(make_input_df(spark, "stg_trips", trips))


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table as Parquet and return the folder path. Omitted tables are empty."""
    for name, columns in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_publishing(spec: TableSpec):
    """Return a context manager that crashes any job just before it publishes the given table."""
    original_publish = Table.publish

    def publish_or_crash(table: Table) -> Table:
        if table.spec == spec:
            raise SimulatedCrash
        return original_publish(table)

    return patch.object(Table, "publish", publish_or_crash)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    indices_floats_last = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in indices_floats_last],
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a tolerance only for floats."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalise_type, actual.schema.types)) == list(
        map(_normalise_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalise_type(data_type: pa.DataType):
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def measure_shuffle_rows(df) -> list[int]:
    """Run a query and return the number of rows written by each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts
