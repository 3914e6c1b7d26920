"""Word tokenization and n-gram hashing for batches of texts.

A word is a lowercased sequence of letters, marks and digits in any script, so differences in case,
punctuation and whitespace are ignored.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterhouse.llm.batches import (
    Pieces,
    sizes_to_offsets,
    character_mask,
    to_binary_array,
    flatten_bytes,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def split_words(texts: pa.Array, categories: str = "LMN") -> Pieces:
    """Tokenize each text into lowercased runs of characters in the given Unicode categories."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = flatten_bytes(pc.binary_join_element_wise(lowercased, "", " "))
    word_mask = character_mask(
        data, lambda char: unicodedata.category(char)[0] in categories
    )
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    words_and_separators = to_binary_array(data, np.append(boundaries, len(data)))
    words = words_and_separators.take(np.arange(0, len(boundaries), 2))
    return Pieces.of(words, np.searchsorted(boundaries, offsets) // 2)


def hash_distinct_words(words: Pieces) -> np.ndarray:
    """Return a 64-bit hash of each distinct word."""
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order, and each text's offsets into that array."""
    words = split_words(texts)
    return hash_distinct_words(words)[words.codes], words.bounds


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, including those that cross text boundaries."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width``-word shingle hashes, sorted within each text, and the text offsets.

    A text shorter than ``width`` words yields a single shingle, or none if it has no words.
    """
    hashes, offsets = hash_words(texts)
    window_hashes = rolling_hashes(hashes, width)
    shingles_per_text = [
        (
            np.sort(window_hashes[start : end - width + 1])
            if end - start >= width
            else rolling_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
    return np.concatenate(shingles_per_text), sizes_to_offsets(
        [len(text_shingles) for text_shingles in shingles_per_text]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the deterministic SplitMix64 finalizer to ``values`` in place and return the array."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
