"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from meterhouse.session import set_default_conf


@dataclass(frozen=True)
class Location:
    """A file or folder path, with the file system operations that Spark's readers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local OS path for a ``file:`` URI, or ``None`` on any other file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def has(self, pattern: str) -> bool:
        """Return whether any file exists at or below an entry that matches a glob pattern."""
        listings = (
            self._fs.listFiles(entry.getPath(), True)
            for entry in self._matches(pattern)
        )
        return any(files.hasNext() for files in listings)

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def temporary_folder(self, prefix: str) -> "Location":
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder._fs.mkdirs(folder._path)
        folder._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary subfolder that is deleted when the context exits."""
        folder = self.temporary_folder(prefix)
        try:
            yield folder
        finally:
            folder._fs.delete(folder._path, True)
            folder._fs.cancelDeleteOnExit(folder._path)


def create_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Create a fixed-schema reader that lists files with one task per core, not per folder."""
    cores = spark.sparkContext.defaultParallelism
    set_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )
    return spark.read.schema(schema)


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that omits ``_SUCCESS``, for folders read only after the write returns."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
