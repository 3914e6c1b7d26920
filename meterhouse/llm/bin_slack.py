"""Minimum bin slack packing over a length histogram (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Running time and plan size depend only on the capacity: each pattern is repeated as often as its
limiting length allows, which consumes more than half of the remaining items of that length.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Positions of the items of a given ``length`` with indices in ``[first, end)``.

    Treating all bins as one concatenated sequence, the items are placed in contiguous groups of
    ``together``, starting at offset ``origin`` and repeating every ``stride`` tokens.
    """

    length: int
    first: int
    end: int
    together: int
    origin: int
    stride: int


def find_best_fill(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Solves subset sum with a bitset in which bit ``s`` is set if the sum ``s`` is reachable.
    Lengths are added longest first until an exact fill exists, which saves short ones for later
    bins. The counts are then recovered by backtracking.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        history.append((length, sums))
        for _ in range(min(available[length], capacity // length)):
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    remaining = sums.bit_length() - 1
    selected = Counter()
    for length, previous_sums in reversed(history):
        while not (previous_sums >> remaining) & 1:
            remaining -= length
            selected[length] += 1
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Place every item, filling each bin with the longest remaining item and its best fill.

    If no fill brings a length within ``max_slack`` of the capacity, its items are concatenated
    after the planned bins, and the caller splits them at bin boundaries.
    """
    remaining = {length: count for length, count in histogram.items() if count}
    overflow = {}
    plan, position = [], 0
    while remaining:
        longest = max(remaining)
        pattern = find_best_fill(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        if capacity - sum(pattern.elements()) > max_slack:
            overflow[longest] = remaining.pop(longest)
            continue
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        offset = position
        for length, per_bin in sorted(pattern.items(), reverse=True):
            first = histogram[length] - remaining[length]
            num_placed = per_bin * num_bins
            plan.append(
                Placement(length, first, first + num_placed, per_bin, offset, capacity)
            )
            offset += length * per_bin
            remaining[length] -= num_placed
            if not remaining[length]:
                del remaining[length]
        position += num_bins * capacity
    for length, count in overflow.items():
        end = histogram[length]
        plan.append(Placement(length, end - count, end, 1, position, length))
        position += length * count
    return plan
