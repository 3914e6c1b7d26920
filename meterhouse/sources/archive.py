"""Append-only JSON Lines storage for the raw archive and the quarantine.

Each line is an object whose last field, ``record``, holds the raw record. The preceding fields
hold source metadata, so the archive can be replayed in order.

Compaction merges the runs' small files by date. A single version file then switches readers to
the compacted files and writers to a new, empty landing directory, so an interruption cannot lose
or duplicate data.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from random import randrange
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, map_from_arrays, pmod, xxhash64

from meterhouse.files import Location, create_reader, create_writer
from meterhouse.schemas import to_ddl
from meterhouse.scratch import materialized
from meterhouse.sources.mounted import append_lines
from meterhouse.sources.versions import (
    ConcurrentWriteError,
    get_latest_version_number,
    read_version,
    write_version,
)

COMPACTED_FILE_BYTES = 128_000_000

# Maximum number of partitions to look up by path; above this, their dates are listed instead.
NAMED_FOLDERS = 256

_RECORD_FIELD = ',"record":'
_HEADER_SQL = f"substring_index(value, '{_RECORD_FIELD}', 1)"
_RECORD_SQL = f"substring(left(value, length(value) - 1), length({_HEADER_SQL}) + {len(_RECORD_FIELD) + 1})"


class _Layout(NamedTuple):
    """The landing directory and each date's compacted directory after ``version`` compactions."""

    version: int
    landing: Location
    merged: Mapping[str, str]


@dataclass(frozen=True)
class RecordLog:
    """A JSON Lines log with partition columns ``folders`` and metadata columns ``labels``.

    A ``sparse`` log is rebalanced before writing to avoid one small file per task.
    """

    location: Location
    folders: Mapping[str, str]
    labels: Mapping[str, str]
    sparse: bool = False

    def append(self, records: DataFrame, run_id: int | None = None) -> None:
        """Append rows containing the partition columns, metadata columns and JSON ``record``.

        Lines already written by the same run are skipped, so reruns are idempotent. This check
        reads only the target partitions, or their entire dates if there are too many. If all rows
        belong to one run, pass ``run_id``; otherwise partition them deterministically by content.
        """
        if run_id is not None:
            records = records.withColumn("run_id", lit(run_id).cast("bigint"))
        header_sql = f"to_json(struct({', '.join(self.labels)}), map('ignoreNullFields', 'false'))"
        # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
        record_sql = r"replace(replace(record, '\n', ' '), '\r', ' ')"
        line_sql = f"concat(trim(TRAILING '}}' FROM {header_sql}), '{_RECORD_FIELD}', {record_sql}, '}}')"
        lines = records.selectExpr(f"{line_sql} AS value", *self.folders)
        layout = self._layout()
        if layout.merged or layout.landing.has(self._pattern(run_id)):
            lines = lines.join(
                self._lines_beside(layout, lines), lines.columns, "left_anti"
            )
        if run_id is None and not self.sparse and layout.landing.mounted_path:
            append_lines(lines, list(self.folders), layout.landing)
        else:
            self._write(lines, layout.landing)
        if get_latest_version_number(self._compacted) != layout.version:
            self.append(records, run_id)

    def read(self, run_id: int | None = None) -> DataFrame:
        """Read the metadata, JSON ``record`` and partition columns, optionally for a single run."""
        layout = self._layout()
        pattern = self._pattern(run_id)
        lines = self._landed(layout.landing, [pattern]).union(
            self._merged(layout.merged)
        )
        if run_id is not None:
            lines = lines.filter(col("run_id") == run_id)
        metadata_sql = (
            f"inline(array(from_json({_HEADER_SQL} || '}}', '{to_ddl(self.labels)}')))"
        )
        return lines.selectExpr(metadata_sql, f"{_RECORD_SQL} AS record", *self.folders)

    def compact(self, file_bytes: int = COMPACTED_FILE_BYTES) -> None:
        """Compact each ``since_date`` partition with new data into files of about ``file_bytes``.

        Compacted lines embed their ``run_id``. The small files are read once, and the output is
        read back and validated against them. :meth:`unused_folders` then lists the superseded
        directories.
        """
        layout = self._layout()
        if not (landing_sizes := _sizes_by_date(layout.landing)):
            return
        landing_df = self._landed(layout.landing, [self._pattern(None)])
        dir_name = f"merged-{layout.version + 1:010}-{uuid.uuid4().hex[:12]}"
        input_df = landing_df.union(self._merged(layout.merged, landing_sizes))
        with materialized(input_df.hint("rebalance", "run_id", "value")) as lines:
            summary = _summary(lines)
            file_counts = {
                day: 1 + size // file_bytes for day, (size, *_) in summary.items()
            }
            _write_merged(lines, file_counts, self._compacted / dir_name)
        dirs_by_date = {**layout.merged, **dict.fromkeys(summary, dir_name)}
        if _summary(self._merged(dirs_by_date, summary)) != summary:
            raise RuntimeError(
                f"the merged files of {self.location.path} differ from the old ones"
            )
        if _sizes_by_date(layout.landing) != landing_sizes:
            raise ConcurrentWriteError(
                f"{self.location.path} changed while this job ran"
            )
        write_version(self._compacted, layout.version + 1, dirs_by_date)

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction, for cleanup by a retention job."""
        layout = self._layout()
        active = {
            layout.landing,
            *(self._compacted / name for name in layout.merged.values()),
        }
        versioned = [
            self._compacted / name
            for name in self._compacted.names("{landed,merged}-*")
        ]
        return [
            loc.path
            for loc in (self.location, *versioned)
            if loc not in active and loc.exists()
        ]

    @property
    def _compacted(self) -> Location:
        return Location(self.location.spark, f"{self.location.path}.compacted")

    def _layout(self) -> _Layout:
        if not (version := get_latest_version_number(self._compacted)):
            return _Layout(0, self.location, {})
        landing_dir = self._compacted / f"landed-{version:010}"
        return _Layout(version, landing_dir, read_version(self._compacted, version))

    def _write(self, lines: DataFrame, landing_dir: Location) -> None:
        if self.sparse:
            lines = lines.hint("rebalance", *self.folders)
        # Use a unique attempt ID to avoid committing files left behind by a killed write.
        writer = lines.write.option(
            "mapreduce.job.application.attempt.id", randrange(1, 2**31)
        )
        writer.mode("append").partitionBy(*self.folders).text(landing_dir.path)

    def _pattern(self, run_id: int | None) -> str:
        """Build a glob for one run, or for all top-level partitions (executors list their contents)."""
        if run_id is None:
            return f"{next(iter(self.folders))}=*"
        partition_spec = dict.fromkeys(self.folders, "*") | {"run_id": run_id}
        return "/".join(f"{name}={value}" for name, value in partition_spec.items())

    def _lines_beside(self, layout: _Layout, lines: DataFrame) -> DataFrame:
        """Read existing lines in the target partitions, possibly with others from the same dates."""
        partitions_df = lines.select(*self.folders).distinct()
        *parent_cols, leaf_col = self.folders
        leaf_values = defaultdict(list)
        partitions = partitions_df.take(NAMED_FOLDERS + 1)
        if len(partitions) > NAMED_FOLDERS:
            root_col = partitions_df.columns[0]
            root_values = {
                str(row[0]) for row in lines.select(root_col).distinct().collect()
            }
            landing_df = self._landed(
                layout.landing, [f"{root_col}={value}" for value in root_values]
            )
            return landing_df.unionByName(
                self._merged(layout.merged, root_values)
            ).distinct()
        for row in partitions:
            leaf_values["".join(f"{name}={row[name]}/" for name in parent_cols)].append(
                str(row[leaf_col])
            )
        patterns = [
            f"{parent}{leaf_col}={{{','.join(values)}}}"
            for parent, values in leaf_values.items()
        ]
        compacted_df = self._merged(layout.merged, {str(row[0]) for row in partitions})
        matched_df = compacted_df.join(partitions_df, list(self.folders), "left_semi")
        return self._landed(layout.landing, patterns).unionByName(matched_df).distinct()

    def _landed(self, landing_dir: Location, patterns: list[str]) -> DataFrame:
        columns = {"value": "string", **self.folders}
        spark = self.location.spark
        paths = [
            (landing_dir / pattern).path
            for pattern in patterns
            if landing_dir.has(pattern)
        ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return spark.range(0).selectExpr(*null_exprs).filter("false")
        return (
            create_reader(spark, to_ddl(columns))
            .option("basePath", landing_dir.path)
            .text(paths)
        )

    def _merged(
        self, dirs_by_date: Mapping[str, str], dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read compacted lines in their original landing format, optionally filtered by date."""
        paths_by_dir = defaultdict(list)
        for day, dir_name in dirs_by_date.items():
            if dates is None or day in dates:
                paths_by_dir[dir_name].append(
                    (self._compacted / dir_name / f"since_date={day}").path
                )
        dfs = (
            create_reader(self.location.spark, "value string, since_date date")
            .option("basePath", (self._compacted / dir_name).path)
            .text(paths)
            .selectExpr(
                "'{' || substring(value, instr(value, ',') + 1) AS value",
                "since_date",
                "bigint(substring_index(substring_index(value, ',', 1), ':', -1)) AS run_id",
            )
            for dir_name, paths in paths_by_dir.items()
        )
        return reduce(DataFrame.union, dfs, self._landed(self.location, []))


def _sizes_by_date(landing_dir: Location) -> dict[str, int]:
    """Return bytes per non-empty date. The log is append-only, so any new line changes a size."""
    sizes = {
        name: (landing_dir / name).size() for name in landing_dir.names("since_date=*")
    }
    return {name.partition("=")[2]: size for name, size in sizes.items() if size}


def _summary(lines: DataFrame) -> dict[str, tuple]:
    """Return the total record bytes, line count and order-independent checksum for each date."""
    stats_df = lines.groupBy("since_date").agg(
        expr(f"sum(octet_length({_RECORD_SQL}))"),
        count("*"),
        expr("sum(CAST(xxhash64(run_id, value) AS DECIMAL(38,0)))"),
    )
    return {str(row[0]): row[1:] for row in stats_df.collect()}


def _write_merged(lines: DataFrame, files: Mapping[str, int], folder: Location) -> None:
    file_counts = map_from_arrays(lit(list(files)), lit(list(files.values())))
    bucket = pmod(
        xxhash64("run_id", "value"), file_counts[col("since_date").cast("string")]
    )
    line_sql = """concat('{"run_id":', run_id, ',', substring(value, 2)) AS value"""
    sorted_df = lines.repartition("since_date", bucket).sortWithinPartitions(
        "since_date", "run_id"
    )
    create_writer(sorted_df.selectExpr(line_sql, "since_date")).partitionBy(
        "since_date"
    ).text(folder.path)
