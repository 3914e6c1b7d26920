"""Helpers for reading a corpus and identifying rows whose ids may be null or duplicated."""

import json
import string
from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    explode,
    from_json,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from meterhouse.files import Location
from meterhouse.operators.matching import (
    filter_definite_non_matches,
    filter_possible_matches,
)
from meterhouse.scratch import broadcast_if_small, is_broadcastable
from meterhouse.session import set_default_conf
from meterhouse.sources.inputs import input_path

_ARROW_BATCH_BYTES = 2 * 1024 * 1024
_BYTES_PER_TASK = 4 * 1024 * 1024


class BroadcastValue:
    """A value of bounded size, broadcast once per executor along with its class definition."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return cloudpickle.loads(self._pickled.value)

    def release(self) -> None:
        self._pickled.destroy()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def read_with_min_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning only if too small to use all cores."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    location = Location(spark, input_path(data_dir, name))
    is_small = (
        len(df.inputFiles()) < num_cores
        and location.size() < num_cores * _BYTES_PER_TASK
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small config table in the JVM so that reading it does not start a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    set_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the faster built-in ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def select_with_digest(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a text ``digest`` that disambiguates null or duplicate ids."""
    doc_id = docs["doc_id"].cast("long")
    text = sanitize_text(docs["text"])
    return docs.select(
        doc_id.alias("doc_id"), _digest(text).alias("digest"), text.alias("text")
    )


def prefilter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Prune documents with a Bloom filter on ``doc_id`` if ``keys`` is too large to broadcast."""
    if is_broadcastable(keys):
        return docs
    return filter_possible_matches(
        _nest_rows(docs), keys.select("doc_id"), ["doc_id"]
    ).select("row.*")


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` and ``digest`` are in the materialized ``keys``."""
    return _join_on_id_and_digest(prefilter_by_keys(docs, keys), keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` and ``digest`` are not in the materialized ``keys``.

    If ``keys`` is too large to broadcast, only documents that pass :func:`prefilter_by_keys` are
    shuffled.
    """
    unmatched = _join_on_id_and_digest(prefilter_by_keys(docs, keys), keys, "left_anti")
    if is_broadcastable(keys):
        return unmatched
    pruned = filter_definite_non_matches(
        _nest_rows(docs), keys.select("doc_id"), ["doc_id"]
    )
    return pruned.select("row.*").union(unmatched)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``, then drop that column."""
    return df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct column to avoid column name collisions."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), struct("*").alias("row")
    )


def _join_on_id_and_digest(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select("doc_id", "digest"))
    same_id = docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"])
    return docs.join(
        keys, same_id & (_digest(sanitize_text(docs["text"])) == keys["digest"]), how
    )


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))
