"""Tests for batch slicing and chunk caching."""

import pyarrow as pa
import pytest

from meterhouse.llm import batches
from meterhouse.llm.byte_pairs import BytePairs
from meterhouse.llm.token_ids import ChunkEncoder


def test_slices_are_bounded_and_preserve_all_text():
    texts = [""] * 5000 + ["x" * 9_000_000] + ["é" * 5000] * 1000
    slices = list(
        batches.iter_text_slices([pa.array(texts), pa.array([], pa.string())])
    )
    assert pa.concat_arrays(slices).to_pylist() == texts
    assert (
        all(0 < len(text_slice) <= 2048 for text_slice in slices)
        and slices[-1].nbytes < 5_000_000
    )


@pytest.mark.parametrize("memo_bytes", [0, 1000])
def test_chunk_cache_matches_uncached_encoding(monkeypatch, memo_bytes):
    monkeypatch.setattr(batches, "_MEMO_BYTES", memo_bytes)
    encode = ChunkEncoder(BytePairs.load())
    cached_encode = batches.ChunkCache(encode)
    for chunks in ([], [" taxi", "42"], ["42"], [" Straße", " taxi", "!"], []):
        distinct_chunks = pa.array(chunks, pa.string())
        assert cached_encode(distinct_chunks) == encode(distinct_chunks)
