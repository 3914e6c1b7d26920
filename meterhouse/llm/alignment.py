"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

# Match reward, substitution penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_START_BITS = 32


class Alignment(NamedTuple):
    """The best alignment ``score`` and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, using memory linear in the passage length.

    Each cell packs its score into the high bits and its alignment's start offset into the low
    bits, so no traceback is needed. Gaps along a row are computed with one running maximum. Ties
    are broken by the earliest end position in the query, then in the passage.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_offsets = initial_row * (GAP << _START_BITS)
    row, best = initial_row, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + (
            np.where(passage == word, MATCH, -MISMATCH) << _START_BITS
        )
        row = np.maximum(row - (GAP << _START_BITS), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
