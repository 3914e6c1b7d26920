"""Forward-backward sums over all segmentations of words into pieces of a fixed vocabulary.

Under a unigram model, a segmentation's probability is the product of its pieces' probabilities, and
a word's is the sum over its segmentations (Kudo, 2018). The computation is vectorized per batch.
"""

import base64
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.batches import flatten_bytes

# Longer words are split into consecutive words of about this many bytes, so that products of
# probabilities do not underflow a double.
MAX_WORD_BYTES = 36


class PieceTrie(NamedTuple):
    """A trie over a vocabulary of ``size`` pieces, rooted at node 0.

    For node ``n``, ``steps[n - 1]`` is the transition key ``256 * parent + byte``, and
    ``pieces[n - 1]`` is the id of the piece ending there, or -1 if there is none.
    """

    steps: pd.Index
    pieces: np.ndarray
    size: int

    @classmethod
    def of(cls, vocabulary: list[bytes]) -> "PieceTrie":
        """Build a trie, adding any missing single bytes so that every word can be segmented."""
        nodes, terminals = {}, []
        for piece in dict.fromkeys(
            [*filter(None, vocabulary), *map(int.to_bytes, range(256))]
        ):
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminals.append(node - 1)
        pieces = np.full(len(nodes), -1)
        pieces[terminals] = np.arange(len(terminals))
        return cls(pd.Index(list(nodes)), pieces, len(terminals))

    @classmethod
    def from_ranks(cls, text: str) -> "PieceTrie":
        """Build a trie from ``.tiktoken`` text: a Base64 piece and an ignored rank per line."""
        return cls.of([base64.b64decode(piece) for piece in text.split()[::2]])


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    Words are sorted by descending length, so those that reach a position form a contiguous array.
    Edges are sorted by start position, so both passes finalize a position before reading it.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
        )
        splits = _split_long_words(data, offsets)
        starts = splits[np.argsort(-np.diff(splits).astype(np.int8), kind="stable")]
        self._count = len(words)
        self._word = np.searchsorted(offsets, starts, "right") - 1
        self._reaching = np.cumsum(np.bincount(np.diff(splits), minlength=1)[::-1])[
            ::-1
        ].tolist()
        byte_columns = [
            data[starts[:count] + pos] for pos, count in enumerate(self._reaching[1:])
        ]
        self._edges = []
        for start in range(len(byte_columns)):
            rows = np.arange(len(byte_columns[start]))
            nodes = np.zeros_like(rows)
            for end, column in enumerate(byte_columns[start:], start + 1):
                rows = rows[: np.searchsorted(rows, len(column))]
                if not len(rows):
                    break
                transitions = trie.steps.get_indexer(
                    256 * nodes[: len(rows)] + column[rows]
                )
                active = np.flatnonzero(transitions >= 0)
                rows = rows[active]
                nodes = transitions[active] + 1
                pieces = trie.pieces[nodes - 1]
                matched = np.flatnonzero(pieces >= 0)
                edge_rows = (
                    slice(len(column)) if len(matched) == len(column) else rows[matched]
                )
                self._edges.append((start, end, edge_rows, pieces[matched]))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations."""
        return np.bincount(
            self._word, np.log(self._forward(probabilities)[1]), self._count
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        alpha, likelihoods = self._forward(probabilities)
        weights = word_counts[self._word] / likelihoods
        beta = list(map(np.zeros, self._reaching))
        for column, num_longer in zip(beta, [*self._reaching[1:], 0]):
            column[num_longer:] = weights[num_longer : len(column)]
        counts = np.zeros(len(probabilities))
        for start, end, rows, pieces in reversed(self._edges):
            edge_beta = probabilities[pieces] * beta[end][rows]
            beta[start][rows] += edge_beta
            np.add.at(counts, pieces, alpha[start][rows] * edge_beta)
        return counts

    def _forward(
        self, probabilities: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the forward probabilities at each position and each word's total likelihood."""
        alpha = list(map(np.zeros, self._reaching))
        likelihoods = np.empty(self._reaching[0])
        alpha[0] += 1
        for start, end, rows, pieces in self._edges:
            alpha[end][rows] += alpha[start][rows] * probabilities[pieces]
        for column in alpha:
            likelihoods[: len(column)] = column
        return alpha, likelihoods


def _split_long_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the word offsets, with long words split at UTF-8 character boundaries."""
    long_words = np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES)
    if not len(long_words):
        return offsets
    splits = np.concatenate(
        [np.arange(offsets[i], offsets[i + 1], MAX_WORD_BYTES)[1:] for i in long_words]
    )
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    return np.sort(np.concatenate([offsets, splits]))
