"""Convert Arrow text batches to flat NumPy arrays to avoid looping over characters or words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target size of the slice a task processes at a time. A longer text gets its own slice.
_SLICE_BYTES = 2560 * 1024
_SLICE_ROWS = 2048
# Above this size, the cache evicts everything except the latest batch of chunks.
_MEMO_BYTES = 32 * 1024 * 1024


class Pieces(NamedTuple):
    """Dictionary-encoded text pieces. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class ChunkCache:
    """Size-bounded cache of the result of ``compute`` for each chunk in an array."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._chunks = None
        self._results = None

    def __call__(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._chunks is None:
            self._chunks, self._results = distinct_chunks, self._compute(
                distinct_chunks
            )
            return self._results
        indices = (
            pc.index_in(distinct_chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        misses = distinct_chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._results = pa.concat_arrays([self._results, self._compute(misses)])
        results = self._results.take(indices)
        if self._chunks.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._chunks, self._results = distinct_chunks, results
        return results


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text arrays into slices of bounded size."""
    for texts in batches:
        yield from (texts[row_slice] for row_slice in _iter_slice_ranges(texts))


def iter_row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices, bounding the size of the ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _iter_slice_ranges(batch["text"]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``values``, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into an Arrow binary array without copying it."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_long_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split 64-bit ``values`` at ``offsets`` into an Arrow list array of longs."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.view(np.int64))
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ascii_mask(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are ASCII characters matching ``predicate``."""
    lookup_table = bytes(code < 128 and predicate(chr(code)) for code in range(256))
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def character_mask(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to characters matching ``predicate``."""
    mask = ascii_mask(data, predicate)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup_table = np.bincount(code_points) > 0
    lookup_table[lookup_table] = [
        predicate(chr(code)) for code in np.flatnonzero(lookup_table)
    ]
    mask[non_ascii_indices] = lookup_table[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return mask


def _iter_slice_ranges(texts: pa.Array) -> Iterator[slice]:
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _SLICE_BYTES // _SLICE_ROWS)
    offsets = sizes_to_offsets(sizes)
    n_slices = -(-offsets[-1] // _SLICE_BYTES)
    splits = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    ).tolist()
    for row_slice in map(slice, splits, splits[1:]):
        yield row_slice
        # Arrow's pool retains freed memory. Release it so NumPy and the next task can use it.
        pa.default_memory_pool().release_unused()
