"""Batch encoding of text chunks into token ids.

The ``tokenizers`` library spends most of its time computing offsets that are not needed here. Short
plain words, which its pre-tokenizer does not split, therefore use a vectorized NumPy implementation
of the same BPE merges. Everything else falls back to the library.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from meterhouse.llm.batches import sizes_to_offsets, to_binary_array, flatten_bytes
from meterhouse.llm.byte_pairs import BytePairs

TOKEN_ID_DTYPE = np.dtype("<u4")

# Latin, Greek and Cyrillic letters, which are classified the same in all Unicode versions in use.
_PLAIN_WORD_PATTERN = r"^ ?[^\P{L}\x{0530}-\x{10FFFF}]{1,32}$"


class ChunkEncoder:
    """Encodes each text chunk as one binary value of little-endian token ids."""

    def __init__(self, tokenizer: BytePairs) -> None:
        self._library = Tokenizer.from_str(tokenizer.definition)
        self._library.no_truncation()
        self._library.no_padding()
        vocab = self._library.get_vocab(with_added_tokens=False)
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in tokenizer.merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in tokenizer.merges], np.int64
        )
        # Printable bytes map to themselves; the rest map, in order, to code points above 255.
        alphabet = set(pre_tokenizers.ByteLevel.alphabet())
        substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
        byte_symbols = (
            symbol if symbol in alphabet else next(substitutes)
            for symbol in map(chr, range(256))
        )
        self._bytes = np.array([vocab[symbol] for symbol in byte_symbols])

    def __call__(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = [
            self._merge(chunks.filter(is_plain)),
            self._ask_library(chunks.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE, merging the leftmost lowest-rank pair of every active word in each pass."""
        data, offsets = flatten_bytes(words)
        ids = self._bytes[data]
        positions = np.arange(len(data))
        sizes = np.diff(offsets)
        while len(sizes):
            active_ids = ids[positions]
            ends = np.cumsum(sizes)
            ranks = self._pairs.get_indexer(active_ids << 32 | np.roll(active_ids, -1))
            ranks[ends - 1] = -1
            # Compare as unsigned so that unmergeable pairs (rank -1) sort last.
            sort_keys = (ranks << 32 | np.arange(len(positions))).view(np.uint64)
            best = np.minimum.reduceat(sort_keys, ends - sizes).view(np.int64)
            rank, left = np.divmod(best[best >= 0], 1 << 32)
            ids[positions[left]], ids[positions[left + 1]] = self._merged[rank], -1
            is_active = np.repeat(best >= 0, sizes)
            is_active[left + 1] = False
            positions = positions[is_active]
            sizes = sizes[best >= 0] - 1
        return to_binary_array(
            ids[ids >= 0].astype(TOKEN_ID_DTYPE), sizes_to_offsets(ids >= 0)[offsets]
        )

    def _ask_library(self, chunks: pa.Array) -> pa.Array:
        encoding = self._library.encode(
            chunks.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), sizes_to_offsets(sizes)
        )
