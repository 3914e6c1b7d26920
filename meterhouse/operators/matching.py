"""Pre-filter a large table by a batch's join keys before joining the two.

The batch's keys are indexed in a blocked Bloom filter: a table of 64-bit words in which each key
sets a few bits of one word. The filter's size is bounded, so it can always be broadcast and the
target rows are checked without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from meterhouse.scratch import is_broadcastable

# Maximum filter size in words (64 MB of rows). For batches of 4, 30 and 100 million keys, the
# false positive rate is about 0.01%, 3% and 35%.
FILTER_WORDS = 2**22
_BITS_PER_KEY = 4


def filter_possible_matches(
    target: DataFrame, batch: DataFrame, key: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return target rows whose key is in the batch, plus false positives. The target is not shuffled."""
    return target.join(*_build_bloom_filter(batch, key), "left_semi")


def filter_definite_non_matches(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows that :func:`filter_possible_matches` excludes."""
    return target.join(*_build_bloom_filter(batch, key), "left_anti")


def exclude_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join the target against a materialized batch on ``key``.

    If the batch is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """
    unshuffled, shuffled = exclude_batch_keys_split(target, batch, key)
    return unshuffled.unionByName(shuffled)


def exclude_batch_keys_split(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the result of :func:`exclude_batch_keys` as (unshuffled rows, shuffled rows).

    Unshuffled rows keep their partitioning and order. The rest are Bloom filter false positives.
    """
    batch_keys = batch.select(*key)
    if is_broadcastable(batch_keys):
        return target.join(broadcast(batch_keys), list(key), "left_anti"), target.limit(
            0
        )
    false_positives = filter_possible_matches(target, batch_keys, key).join(
        batch_keys, list(key), "left_anti"
    )
    return filter_definite_non_matches(target, batch_keys, key), false_positives


def _build_bloom_filter(
    batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's non-zero words and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod(shiftright({key_hash}, 32), {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    words = batch.groupBy(expr(f"{word_index} AS word_no")).agg(
        expr(f"bit_or({bitmask}) AS word")
    )
    return broadcast(words), expr(
        f"{word_index} = word_no AND (({bitmask}) & ~word) = 0"
    )
