"""Exact byte-pair encoding (BPE) token counts, computed without generating token ids."""

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from meterhouse.llm.batches import ChunkCache, sizes_to_offsets, iter_text_slices
from meterhouse.llm.byte_pairs import BytePairs
from meterhouse.llm.corpus import BroadcastValue, limit_arrow_batch_size, sanitize_text


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``, without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``: a special token
    within the text counts as one. Null and empty texts have zero tokens. Each row is counted
    independently, including duplicates, and an existing ``n_tokens`` column is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = BroadcastValue(
        docs.sparkSession, BytePairs.load(tokenizer_path)
    )

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_counter = _build_chunk_counter(broadcast_tokenizer.value)
        for texts in iter_text_slices(batches):
            chunks = broadcast_tokenizer.value.chunks(texts)
            offsets = sizes_to_offsets(
                chunk_counter(chunks.distinct).to_numpy()[chunks.codes]
            )
            yield pa.array(np.diff(offsets[chunks.bounds]))

    return docs.withColumn("n_tokens", token_count(sanitize_text(docs["text"])))


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges for a word in ``O(n log n)``, starting from one symbol per character.

    The symbols form a linked list, and a heap orders adjacent pairs by rank, leftmost first.
    Stale entries, whose symbols have changed since they were pushed, are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is the sentinel for both ends of the list.
    symbols = [*word, None]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        num_merges += 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


def _build_chunk_counter(tokenizer: BytePairs) -> ChunkCache:
    ranks = {pair: rank for rank, pair in enumerate(tokenizer.merges)}
    special_tokens = frozenset(tokenizer.specials)
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        if chunk in special_tokens:
            return 1
        return sum(
            len(word) - count_merges(word, ranks) for word, _ in pre_tokenize(chunk)
        )

    return ChunkCache(
        lambda chunks: pa.array(map(count_chunk_tokens, chunks.to_pylist()), pa.int64())
    )
