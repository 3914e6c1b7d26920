"""A Bloom filter over 64-bit hashes, built with Spark and probed with NumPy.

It is only used to prune rows that cannot match before a join. Its size is capped: exceeding the
intended number of keys raises the false positive rate but does not change the join result.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

_NUM_HASHES = 5
_BITS_PER_KEY = 64
_MIN_BITS, _MAX_BITS = 2**22, 2**28


class BloomFilter(NamedTuple):
    """Bloom filter backed by a power-of-two-sized bit array of at most 32 MiB."""

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of hashes."""
        size = min(
            max(1 << (hashes.count() * _BITS_PER_KEY).bit_length(), _MIN_BITS),
            _MAX_BITS,
        )
        positions = hashes.toDF("key").selectExpr(
            f"explode(transform(sequence(0, {_NUM_HASHES - 1}), probe -> "
            f"((key & {size - 1}) + probe * shiftrightunsigned(key, 32)) & {size - 1})) AS place"
        )
        grouped = positions.groupBy(shiftright("place", 6))
        bitmasks = grouped.agg(expr("bit_or(shiftleft(1L, int(place & 63)))")).toArrow()
        bits = np.zeros(size // 64, "<i8")
        bits[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(bits.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        indices = np.flatnonzero(self._is_set(hashes))
        for probe in range(1, _NUM_HASHES):
            indices = indices[
                self._is_set(hashes[indices] + probe * (hashes[indices] >> 32))
            ]
        return indices

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        positions = hashes.view(np.int64) & (8 * len(self.bits) - 1)
        return (
            (self.bits[positions >> 3] >> (positions.astype(np.uint8) & 7)) & 1
        ).view(bool)
