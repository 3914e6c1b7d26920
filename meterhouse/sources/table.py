"""Versioned Parquet tables that can be updated safely during concurrent reads.

Plain Parquet does not support updates, and overwriting in place loses data if the job fails
midway. Every write therefore goes to a new folder, and a versioned JSON manifest lists the table's
folders and which of their days have since been replaced. Nothing is overwritten or deleted.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from meterhouse.files import Location, create_reader, create_writer
from meterhouse.functions.times import is_in_dates
from meterhouse.schemas import TableSpec, build_cast_exprs, to_ddl
from meterhouse.sources.versions import (
    get_latest_version_number,
    read_version,
    write_version,
)

Days = Collection[date | None]

# Once a table has this many folders, the smaller half of them is compacted into one.
MAX_PARTS = 32

# Parquet statistics cannot skip files on a timestamp_ntz column, so its date is stored as well.
_STORED_DAY = "stored_day"


@dataclass(frozen=True)
class Part:
    """One data folder of a table, excluding its ``replaced`` days.

    ``days`` lists the days it may contain, if known. An ``adopted`` folder was written
    externally, so no assumptions are made about its layout.
    """

    folder: str
    adopted: bool = False
    days: frozenset[date | None] | None = None
    replaced: frozenset[date | None] = frozenset()

    def may_hold(self, days: Days | None) -> bool:
        """Return whether this part may have live rows for ``days``, or for any day if ``None``."""
        if self.days is None:
            return True
        live_days = self.days - self.replaced
        return bool(live_days if days is None else live_days.intersection(days))

    def to_json(self) -> dict:
        return vars(self) | {
            "days": _serialize_days(self.days),
            "replaced": _serialize_days(self.replaced),
        }

    @classmethod
    def from_json(cls, entry: dict) -> "Part":
        return cls(
            **entry
            | {
                "days": _deserialize_days(entry["days"]),
                "replaced": _deserialize_days(entry["replaced"]),
            }
        )


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of a stored table.

    The ``with_`` methods write any data files and return a new snapshot, which other readers see
    only after :meth:`publish`. Until then, ``changed`` tracks the modified days, or is ``None`` if
    any day may have changed. A derived table can record its source version in ``built_from``.
    """

    spec: TableSpec
    location: Location
    version: int
    columns: Mapping[str, str]
    parts: tuple[Part, ...] = ()
    built_from: int | None = None
    changed: frozenset[date | None] | None = frozenset()

    @classmethod
    def open(cls, spec: TableSpec, location: Location) -> "Table":
        """Return the latest published version, or an empty table if there is none."""
        if not (version := get_latest_version_number(location)):
            return cls(spec, location, 0, spec.columns)
        manifest = read_version(location, version)
        parts = tuple(map(Part.from_json, manifest["parts"]))
        return cls(
            spec, location, version, manifest["columns"], parts, manifest["built_from"]
        )

    def publish(self) -> "Table":
        """Atomically commit this snapshot as the latest version."""
        manifest = {
            "columns": dict(self.columns),
            "parts": [part.to_json() for part in self.parts],
            "built_from": self.built_from,
            "changed": _serialize_days(self.changed),
        }
        write_version(self.location, self.version + 1, manifest)
        return replace(self, version=self.version + 1, changed=frozenset())

    def changed_since(self, version: int) -> Days | None:
        """Return the days that may have changed since ``version``, or ``None`` for all days."""
        days = frozenset()
        for later_version in range(version + 1, self.version + 1):
            changed = read_version(self.location, later_version)["changed"]
            if changed is None:
                return None
            days |= _deserialize_days(changed)
        return days

    @property
    def exists(self) -> bool:
        return self.version > 0

    def is_clustered(self) -> bool:
        """Return whether rows are clustered by day, so that writing them by day needs no shuffle.

        The data is only inspected if the table has externally written files.
        """
        return not any(part.adopted for part in self.parts) or self.lies_by_day()

    def lies_by_day(self, days: Days | None = None) -> bool:
        """Check whether each day spans few Spark partitions. Small inputs count as unclustered."""
        partition_id_expr = "spark_partition_id() AS task"
        partition_days_df = self.read(days).selectExpr(
            partition_id_expr, f"{self._derived_day} AS day"
        )
        if (
            partition_days_df.rdd.getNumPartitions()
            < self.location.spark.sparkContext.defaultParallelism
        ):
            return False
        is_clustered_expr = (
            "count(*) <= 4 * (count(DISTINCT task) + count(DISTINCT day))"
        )
        return partition_days_df.distinct().selectExpr(is_clustered_expr).first()[0]

    def by_day(self, df: DataFrame) -> DataFrame:
        """Cluster ``df`` by day to match the table's storage layout."""
        dated_df = df.selectExpr("*", f"{self._derived_day} AS {_STORED_DAY}")
        return self._clustered(dated_df, _STORED_DAY).drop(_STORED_DAY)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``, skipping the files of other days."""
        return self._read([part for part in self.parts if part.may_hold(days)], days)

    def emptied(self) -> "Table":
        """Return an empty snapshot with its schema reset to the spec's columns."""
        return self._anew(self.spec.columns)

    def with_rows(self, df: DataFrame, clustered: bool = False) -> "Table":
        """Replace all rows with ``df``, skipping the shuffle if already ``clustered`` by day."""
        return self._anew(self.columns, self._write(df, clustered))

    def with_days(
        self, days: Days, df: DataFrame, clustered: bool = False, adding_to: Days = ()
    ) -> "Table":
        """Replace all rows for ``days`` with ``df``. Other days keep their files.

        Every row must fall on one of ``days`` or on an ``adding_to`` day, which is appended to.
        """
        written_days = frozenset({*days, *adding_to})
        existing_parts = (
            replace(part, replaced=part.replaced.union(days)) for part in self.parts
        )
        retained_parts = self._compacted(
            [part for part in existing_parts if part.may_hold(None)]
        )
        parts = (
            *retained_parts,
            replace(self._write(df, clustered), days=written_days),
        )
        changed = None if self.changed is None else self.changed | written_days
        return replace(self, parts=parts, changed=changed)

    def with_added_rows(self, df: DataFrame) -> "Table":
        """Append ``df``, which may contain rows for any day."""
        return replace(
            self, parts=(*self._compacted(self.parts), self._write(df)), changed=None
        )

    def with_columns(self, columns: Mapping[str, str]) -> "Table":
        """Add any missing columns to the schema; they read as null in existing rows.

        Raises ``TypeError`` if a column already exists with a different type.
        """
        for name, data_type in columns.items():
            if self.columns.get(name, data_type) != data_type:
                raise TypeError(
                    f"{self.spec.name}.{name} is {self.columns[name]}, not {data_type}"
                )
        return replace(self, columns={**self.columns, **columns})

    def with_files(
        self, path: str, columns: Mapping[str, str] | None = None
    ) -> "Table":
        """Point the table at existing Parquet data without copying or modifying it.

        The schema is inferred from the files unless ``columns`` is given.
        """
        source = Location(self.location.spark, path)
        columns = columns or dict(source.spark.read.parquet(path).dtypes)
        return self._anew(columns, Part(source.uri, adopted=True))

    def unused_folders(self) -> list[str]:
        """List the managed folders that this version does not reference, for a retention job."""
        referenced_folders = {part.folder for part in self.parts}
        names = self.location.names("rows-*")
        return [
            (self.location / name).path
            for name in names
            if name not in referenced_folders
        ]

    def _anew(self, columns: Mapping[str, str], *parts: Part) -> "Table":
        return replace(
            self, columns=columns, parts=parts, built_from=None, changed=None
        )

    @property
    def _day(self) -> str | None:
        dated_by = self.spec.dated_by
        return (
            _STORED_DAY
            if dated_by and self.spec.columns[dated_by] != "date"
            else dated_by
        )

    @property
    def _derived_day(self) -> str:
        return f"to_date({self.spec.dated_by})"

    def _read(self, parts: Sequence[Part], days: Days | None = None) -> DataFrame:
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
            return self.location.spark.range(0).selectExpr(*null_exprs)
        return reduce(DataFrame.union, (self._read_part(part, days) for part in parts))

    def _read_part(self, part: Part, days: Days | None) -> DataFrame:
        if part.adopted:
            path = part.folder
            day_expr = self._derived_day
            columns = self.columns
        else:
            path = (self.location / part.folder).path
            day_expr = self._day
            columns = {**self.columns, day_expr: "date"} if day_expr else self.columns
        df = create_reader(self.location.spark, to_ddl(columns)).parquet(path)
        if days is not None:
            df = df.filter(is_in_dates(day_expr, set(days) - part.replaced))
        elif part.replaced:
            df = df.filter(f"NOT {is_in_dates(day_expr, part.replaced)}")
        return df.selectExpr(*(f"`{name}`" for name in self.columns))

    def _write(self, df: DataFrame, clustered: bool = False) -> Part:
        part = Part(f"rows-{self.version + 1:010}-{uuid.uuid4().hex[:12]}")
        day_column = self._day
        select_exprs = build_cast_exprs(self.columns)
        if day_column == _STORED_DAY:
            select_exprs.append(f"{self._derived_day} AS {day_column}")
        df = df.selectExpr(*select_exprs)
        if day_column and not clustered:
            df = self._clustered(df, day_column)
        partition_column = day_column if self.spec.partitioned else None
        create_writer(df).parquet(
            (self.location / part.folder).path, partitionBy=partition_column
        )
        return part

    def _clustered(self, df: DataFrame, day: str) -> DataFrame:
        # Unlike a repartition, a rebalance splits a skewed day across several tasks.
        return df.hint("rebalance", day).sortWithinPartitions(day, self.spec.dated_by)

    def _compacted(self, parts: Sequence[Part]) -> Sequence[Part]:
        managed_parts = [part for part in parts if not part.adopted]
        if len(managed_parts) < MAX_PARTS:
            return parts
        small_parts = sorted(
            managed_parts, key=lambda part: (self.location / part.folder).size()
        )[: len(managed_parts) // 2]
        return [
            *(part for part in parts if part not in small_parts),
            self._write(self._read(small_parts)),
        ]


def _serialize_days(days: Days | None) -> list[str | None] | None:
    return (
        None
        if days is None
        else sorted((day and day.isoformat() for day in days), key=str)
    )


def _deserialize_days(
    iso_dates: list[str | None] | None,
) -> frozenset[date | None] | None:
    return (
        None
        if iso_dates is None
        else frozenset(value and date.fromisoformat(value) for value in iso_dates)
    )
