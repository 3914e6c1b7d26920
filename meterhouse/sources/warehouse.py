"""Storage layout for all job outputs under a single root folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.files import Location
from meterhouse.schemas import TableSpec
from meterhouse.sources.archive import RecordLog
from meterhouse.sources.table import Table

_RUN_PARTITION_COLUMNS = {"run_id": "bigint"}
_SINCE_AND_RUN_PARTITION_COLUMNS = {"since_date": "date", **_RUN_PARTITION_COLUMNS}

# Columns that identify a source record, for each origin.
_LINEAGE_COLUMNS_BY_ORIGIN = {
    "feed": {"dataset": "string", "record_no": "bigint"},
    "stream": {"dataset": "string", "record_no": "bigint"},
    "batch": {"arrival_no": "bigint"},
    "pages": {"page_id": "bigint", "page_offset": "bigint", "page_position": "int"},
}


def to_run_id(run_time: datetime) -> int:
    """Convert a run time to the ``YYYYMMDDHHMMSS`` ID used to partition the run's files."""
    return int(run_time.strftime("%Y%m%d%H%M%S"))


class Warehouse:
    """The tables, raw archive, quarantine, models and stream checkpoints under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def table(self, spec: TableSpec) -> Table:
        """Return the current version of a table, or an empty table if none has been published."""
        return Table.open(spec, self.root / spec.name)

    def existing(self, spec: TableSpec) -> Table:
        """Return the current version of a table, raising if none has been published."""
        table = self.table(spec)
        if not table.exists:
            raise FileNotFoundError(f"{self.root.path} has no table {spec.name}")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of an existing table. Later writes do not affect the result."""
        return self.existing(spec).read()

    def draft(self, name: str, df: DataFrame) -> Table:
        """Write ``df``, with its own schema, as a table's next version without publishing it."""
        return self.table(TableSpec(name, dict(df.dtypes))).emptied().with_rows(df)

    def read_named(self, name: str) -> DataFrame:
        """Read the current snapshot of a table written with :meth:`draft`."""
        return self.read(TableSpec(name, {}))

    def archive(self, origin: str) -> RecordLog:
        """Return the log of all raw records from ``origin``, partitioned by since date and run."""
        return RecordLog(
            self.root / "raw" / origin,
            _SINCE_AND_RUN_PARTITION_COLUMNS,
            _LINEAGE_COLUMNS_BY_ORIGIN[origin],
        )

    def quarantine(self, origin: str) -> RecordLog:
        """Return the log of rejected records from ``origin``, with reasons, partitioned by run."""
        metadata_columns = {"reason": "string", **_LINEAGE_COLUMNS_BY_ORIGIN[origin]}
        return RecordLog(
            self.root / "quarantine" / origin,
            _RUN_PARTITION_COLUMNS,
            metadata_columns,
            sparse=True,
        )

    def bad_pages(self) -> RecordLog:
        """Return the log of captured responses that yielded no records, with reasons."""
        metadata_columns = {
            "reason": "string",
            "page_id": "bigint",
            "page_offset": "bigint",
            **_RUN_PARTITION_COLUMNS,
        }
        folder = self.root / "quarantine" / "responses"
        return RecordLog(folder, {"since_date": "date"}, metadata_columns, sparse=True)

    def unused_folders(self) -> list[str]:
        """List data folders that no current table or archive references, for a retention job."""
        tables = [self.table(TableSpec(name, {})) for name in self.root.names("*")]
        datasets = (*tables, *map(self.archive, _LINEAGE_COLUMNS_BY_ORIGIN))
        return [folder for dataset in datasets for folder in dataset.unused_folders()]
