"""Probability Jaccard similarity of weighted shingles, and its ProbMinHash sketch.

Shingles are weighted by frequency. For weights ``x`` and ``y`` the similarity is the sum, over
shared shingles ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018). Without
repeated shingles this reduces to the ordinary Jaccard index. The sketch follows Ertl (2020).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from meterhouse.llm.batches import offsets_to_segment_ids
from meterhouse.llm.words import GOLDEN_GAMMA, mix64

_REGISTER_BITS = 20
_MATRIX_CELLS = 2_000_000


class ShingleCounts(NamedTuple):
    """Distinct shingles in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute a signature of ``num_registers`` shingles per text from its sorted shingles.

    Each shingle generates Poisson arrivals at a rate equal to its weight. Each arrival targets a
    random register, which keeps the earliest shingle. The probability that two texts match in a
    register equals their similarity. Sampling stops for a shingle once it can no longer update any
    of its text's registers, so a text costs about ``length + num_registers * log(num_registers)``.
    """
    text_ids = offsets_to_segment_ids(offsets)
    is_run_start = np.ones(len(shingles), bool)
    is_run_start[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    run_starts = np.flatnonzero(is_run_start)
    rates = np.diff(run_starts, append=len(shingles))
    hashes = shingles[run_starts]
    text_ids = text_ids[run_starts]
    elapsed = np.zeros(len(run_starts))

    min_times = np.full((len(offsets) - 1) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    num_sampled = 0
    while len(hashes):
        batch_size = 1 + num_sampled // 2
        intervals, targets = _sample_arrivals(
            hashes, num_sampled, batch_size, num_registers
        )
        times = elapsed + np.cumsum(intervals, axis=0) / rates
        targets += text_ids * num_registers
        np.minimum.at(min_times, targets.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[targets])
        signatures[targets.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        text_ids = text_ids[active]
        rates = rates[active]
        elapsed = times[-1][active]
        num_sampled += batch_size
    return signatures.reshape(-1, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per text and band of consecutive registers."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for register in range(banded.shape[2]):
        keys = mix64(keys * GOLDEN_GAMMA + banded[:, :, register])
    return keys


def probability_jaccard(left: ShingleCounts, right: ShingleCounts) -> float:
    """Compute the exact similarity in ``O(n log n)`` by sorting shared shingles by weight ratio."""
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    x_suffix_sum = left.weights.sum() - np.cumsum(x)
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(bags: Sequence[ShingleCounts]) -> np.ndarray:
    """Compute pairwise similarity upper bounds, which are exact if no shingle is repeated.

    If shared shingles account for fractions ``a`` and ``b`` of two bags' weights, their similarity
    is at most ``1 / (1/a + 1/b - 1)``. All fractions come from a single matrix product.
    """
    weights = np.concatenate([bag.weights for bag in bags])
    row_idx = np.repeat(np.arange(len(bags)), [len(bag.weights) for bag in bags])
    _, shingle_idx, doc_freq = np.unique(
        np.concatenate([bag.shingles for bag in bags]),
        return_inverse=True,
        return_counts=True,
    )
    col_idx = np.where(doc_freq > 1, np.cumsum(doc_freq > 1) - 1, -1)[shingle_idx]
    num_cols = col_idx.max() + 1
    block_width = max(_MATRIX_CELLS // len(bags), 1)
    shared_weights = np.zeros((len(bags), len(bags)))
    for start in range(0, num_cols, block_width):
        cells = np.flatnonzero((col_idx >= start) & (col_idx < start + block_width))
        matrix = np.zeros((len(bags), min(block_width, num_cols - start)))
        matrix[row_idx[cells], col_idx[cells] - start] = weights[cells]
        shared_weights += matrix @ np.sign(matrix).T
    with np.errstate(divide="ignore"):
        inverse_fraction = np.bincount(row_idx, weights)[:, None] / shared_weights
    return 1 / (inverse_fraction + inverse_fraction.T - 1)


def _sample_arrivals(
    shingles: np.ndarray, num_sampled: int, count: int, num_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample each shingle's next ``count`` exponential inter-arrival times and target registers."""
    steps = (
        np.arange(num_sampled + 1, num_sampled + count + 1, dtype=np.uint64)
        * GOLDEN_GAMMA
    )
    draws = mix64(shingles + steps[:, None])
    uniform = ((draws >> _REGISTER_BITS).view(np.int64) + 0.5) / 2.0 ** (
        64 - _REGISTER_BITS
    )
    targets = (
        draws.view(np.int64) & (2**_REGISTER_BITS - 1)
    ) * num_registers >> _REGISTER_BITS
    return -np.log(uniform), targets
