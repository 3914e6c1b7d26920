"""Distributed scan of a paginated API.

Executors split each load window into start-time spans, then fetch the spans in parallel, holding
one page in memory at a time. Keyset pagination ensures that any record not modified during the
scan is returned exactly once.
"""

from collections.abc import Callable, Collection, Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, posexplode, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.functions.parsing import parse_timestamp
from meterhouse.operators.cursors import create_datasets_df
from meterhouse.operators.json_text import parse_json_array
from meterhouse.operators.ordering import assign_range_blocks, add_running_sums
from meterhouse.operators.records import typed_bodies
from meterhouse.schemas import START_COLUMN, TRIP_FIELDS
from meterhouse.scratch import materialize, passes
from meterhouse.sources import open_data
from meterhouse.sources.open_data import PAGE_SIZE, OpenDataService, Span

# Pickle the API client by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(open_data)

# Record numbers reserved per span, assigned in fetch order when there is no sequence field.
_RECORD_NUMBERS_PER_SPAN = 2**32
# Maximum bisection depth per task before spans are repartitioned across all connections.
_BISECTIONS_PER_PASS = 5
_SPAN_SCHEMA = (
    "dataset string, window_start timestamp_ntz, path string, ready boolean, "
    "after timestamp_ntz, until timestamp_ntz, after_key string, until_key string"
)


class PagedSource:
    """A :class:`~meterhouse.sources.feed.TripSource` that reads datasets from a paginated API.

    At most ``connections`` requests run concurrently. The scan fails if a request still fails
    after Spark's task retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        service: OpenDataService,
        datasets: Sequence[str],
        connections: int = 8,
        pages_per_span: int = 4,
    ):
        self._spark = spark
        self._service = service
        self._datasets = datasets
        self._connections = connections
        self._pages_per_span = pages_per_span

    def datasets(self) -> DataFrame:
        return create_datasets_df(self._spark, self._datasets)

    def latest_starts(
        self, names: Sequence[str] | None, resumed: Collection[str]
    ) -> DataFrame:
        service = self._service

        def fetch_latest_start(dataset):
            yield dataset, None if dataset in resumed else service.latest_start(dataset)

        datasets_df = (
            self.datasets() if names is None else create_datasets_df(self._spark, names)
        )
        responses_df = _flat_map_rows(
            datasets_df, fetch_latest_start, "dataset string, answer string"
        )
        return responses_df.selectExpr(
            "dataset", f"{parse_timestamp('answer')} AS latest_start"
        )

    def fetch(
        self, windows: DataFrame, fields: Sequence[str] = tuple(TRIP_FIELDS)
    ) -> DataFrame:
        pages_df = parse_json_array(self._pages(self._spans(windows)), "page", "served")
        page_records = coalesce("served", raise_error("a page could not be read"))
        records_df = pages_df.select(
            "dataset",
            "window_start",
            "first_no",
            posexplode(page_records).alias("position", "body"),
        )
        sequence_field = self._service.sequence_field
        record_no_sql = (
            f"CAST({sequence_field} AS BIGINT)"
            if sequence_field
            else "first_no + position"
        )
        return typed_bodies(
            records_df, [*fields, sequence_field] if sequence_field else fields
        ).selectExpr(
            "dataset", "window_start", f"{record_no_sql} AS record_no", "body", *fields
        )

    def _spans(self, windows: DataFrame) -> DataFrame:
        """Recursively split windows into small spans, numbered in order of their bisection ``path``."""
        service = self._service
        max_pages = self._pages_per_span

        def split_span(
            dataset,
            window_start,
            path,
            ready,
            remaining_depth=_BISECTIONS_PER_PASS,
            **bounds,
        ):
            if ready or not remaining_depth:
                yield dataset, window_start, path, ready, *Span(**bounds)
                return
            subspans = service.divide(dataset, Span(**bounds), max_pages)
            for index, subspan in enumerate(subspans):
                child_args = (f"{path}{index}", len(subspans) == 1, remaining_depth - 1)
                yield from split_span(
                    dataset, window_start, *child_args, **subspan._asdict()
                )

        spans = windows.where("window_start IS NOT NULL").selectExpr(
            "dataset",
            "window_start",
            "'' AS path",
            "false AS ready",
            "window_start AS after",
            "window_end AS until",
        )
        # Materialize the spans so a retried task reads the same span as the original attempt.
        with passes() as checkpoint:
            while True:
                spans = checkpoint(
                    _flat_map_rows(
                        spans.repartition(self._connections), split_span, _SPAN_SCHEMA
                    )
                )
                if spans.where("NOT ready").isEmpty():
                    break
            base_no_sql = f"row_number() OVER (PARTITION BY dataset ORDER BY path) * {_RECORD_NUMBERS_PER_SPAN}"
            return materialize(
                spans.selectExpr("* EXCEPT (path, ready)", f"{base_no_sql} AS base_no")
            )

    def _pages(self, spans: DataFrame) -> DataFrame:
        service = self._service

        def fetch_pages(dataset, window_start, base_no, **bounds):
            for offset, page in service.pages(dataset, Span(**bounds)):
                yield dataset, window_start, base_no + offset, page

        schema = (
            "dataset string, window_start timestamp_ntz, first_no bigint, page string"
        )
        return _flat_map_rows(spans.repartition(self._connections), fetch_pages, schema)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and emit its rows unbuffered."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches):
        for batch in batches:
            for input_row in batch.to_pylist():
                for output_row in func(**input_row):
                    yield pa.record_batch(
                        [[value] for value in output_row], schema=arrow_schema
                    )

    return df.mapInArrow(map_batches, spark_schema)


def assign_page_positions(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each record a page offset and position as if its dataset were paginated sequentially.

    Records are deduplicated and ordered by start timestamp, ``trip_id`` (nulls last) and
    ``record_no``. The result is independent of how the scan was split into spans.
    """
    deduped_df = materialize(
        records.select("record_no", "dataset", "trip_id", START_COLUMN)
    ).distinct()
    sort_cols = [START_COLUMN, asc_nulls_last("trip_id"), "record_no"]
    blocks_df = assign_range_blocks(deduped_df, ["dataset", *sort_cols])
    return add_running_sums(
        blocks_df, ["dataset"], sort_cols, {"place": "1"}
    ).selectExpr(
        *deduped_df.columns,
        f"(place - 1) DIV {page_size} * {page_size} AS page_offset",
        f"CAST((place - 1) % {page_size} AS INT) AS page_position",
    )
