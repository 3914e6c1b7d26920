"""Write text files to many partition directories on a mounted (``file:``) file system.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and
checksum that Spark's writer creates. This dominates the write time for small files, so tasks
write the files directly using the same partition layout.
"""

import os
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from meterhouse.files import Location

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def append_lines(
    lines: DataFrame, partition_cols: Sequence[str], root: Location
) -> None:
    """Append each ``value`` as a text line, partitioned by date or numeric ``partition_cols``.

    Files are committed atomically and named by Spark partition ID, so a retried task overwrites
    its own output. ``lines`` must therefore be partitioned deterministically by content.
    """
    path_sql = " || '/' || ".join(f"'{name}=' || {name}" for name in partition_cols)
    sorted_df = lines.sortWithinPartitions(*partition_cols).selectExpr(
        path_sql, "CAST(value AS BINARY)"
    )
    with root.passing_folder("_drafts") as staging_dir:
        write_partition = partial(
            _write_files, staging_dir.mounted_path, root.mounted_path, uuid.uuid4().hex
        )
        sorted_df.toDF("folder", "line").mapInArrow(
            write_partition, "files bigint"
        ).collect()


def _write_files(
    drafts: str, root: str, write_id: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task, file_count = TaskContext.get(), 0
    attempt_dir = Path(drafts, str(task.taskAttemptId()))
    stem = f"part-{task.partitionId():05}-{write_id}"
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for partition_dir, lines in groupby(rows, itemgetter(0)):
        relative_path = Path(partition_dir, f"{stem}.txt")
        (attempt_dir / partition_dir).mkdir(parents=True, exist_ok=True)
        with open(attempt_dir / relative_path, "wb") as staged_file:
            staged_file.writelines(line + b"\n" for _, line in lines)
        _commit_file(relative_path, attempt_dir, Path(root))
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _commit_file(relative_path: Path, source: Path, target: Path) -> None:
    """Move a file along with any new parent directories, so readers never see them empty."""
    for parent in reversed(relative_path.parents[:-1]):
        if not (target / parent).exists():
            # A concurrent task may create the directory first.
            with suppress(OSError):
                return os.rename(source / parent, target / parent)
    os.replace(source / relative_path, target / relative_path)
