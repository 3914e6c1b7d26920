"""Materialize intermediate results in the cluster's shared checkpoint directory.

Data written here survives executor loss. Each result gets its own new directory, which is removed
no later than application shutdown.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from meterhouse.files import Location, create_writer

# Maximum total Parquet file size for broadcasting one side of a join.
BROADCAST_MAX_BYTES = 10 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a temporary directory accessible to all executors."""
    return _get_scratch_root(spark).temporary_folder(f"meterhouse-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating lineage and exposing its size."""
    return _write(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running jobs do not accumulate files."""
    with _get_scratch_root(rows.sparkSession).passing_folder(
        "meterhouse-rows"
    ) as folder:
        yield _write(rows, folder)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a :func:`materialize` function whose results are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


@contextmanager
def passes() -> Iterator[Materializer]:
    """Yield a :func:`materialize` function for loops; each call deletes the previous result."""
    with ExitStack() as stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(rows))

        yield materialize_iteration


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's input directories fit within the broadcast threshold."""
    input_dirs = {unquote(path.rpartition("/")[0]) for path in df.inputFiles()}
    total_bytes = sum(Location(df.sparkSession, folder).size() for folder in input_dirs)
    return bool(input_dirs) and total_bytes <= BROADCAST_MAX_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes :func:`is_broadcastable`.

    Hinting before the join is planned avoids shuffling the large side. Above the threshold, the
    join shuffles and adaptive query execution handles skewed keys.
    """
    return broadcast(df) if is_broadcastable(df) else df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join to measure its size, and broadcast it if it fits."""
    return broadcast_if_small(materialize(rows))


def _write(rows: DataFrame, folder: Location) -> DataFrame:
    create_writer(rows).mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _get_scratch_root(spark: SparkSession) -> Location:
    """``spark.checkpoint.dir``, which only a local session may leave unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)
