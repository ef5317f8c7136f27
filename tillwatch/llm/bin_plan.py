"""Bin packing over a histogram of item lengths, whose size depends only on the bin capacity.

Identical bins are processed as a group, so planning for billions of items is as fast as for
thousands.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins.

    Each has ``room`` remaining capacity and holds the (length, copies) pairs in ``content``.
    """

    count: int
    room: int
    content: tuple[tuple[int, int], ...]


class SlotRange(NamedTuple):
    """Bin assignments for the items of one length with ranks in ``[first_rank, end_rank)``.

    The items fill consecutive bins starting at ``first_bin``. Each bin holds ``copies`` of them,
    starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    first_offset: int
    copies: int


def plan_bins(counts: np.ndarray) -> list[BinGroup]:
    """Pack ``counts[length]`` items of each length into bins of capacity ``len(counts) - 1``."""
    fixed_groups, remaining_counts = fix_dominant_sets(counts)
    return fixed_groups + best_fit_decreasing(remaining_counts)


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Apply the Martello-Toth reduction and return the fixed bins and remaining item counts.

    A feasible set dominates another if the other's items can be partitioned so that each subset is
    no larger than a distinct item of the first. A set that dominates all sets containing a given
    item is part of some optimal packing, so it can be fixed. Removing items only removes competing
    sets, so it is fixed as many times as the item counts allow. Sets of up to three items are tried
    until no more are found.
    """
    capacity, counts, fixed_groups = len(counts) - 1, counts.copy(), []
    while True:
        prev_group_count = len(fixed_groups)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(counts, length)
            ):
                content = tuple(Counter(dominant_set).items())
                n_bins = int(min(counts[size] // copies for size, copies in content))
                np.subtract.at(counts, dominant_set, n_bins)
                fixed_groups.append(
                    BinGroup(n_bins, capacity - sum(dominant_set), content)
                )
        if len(fixed_groups) == prev_group_count:
            return fixed_groups, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    capacity = len(counts) - 1
    sort_key = attrgetter("room")
    groups = [BinGroup(int(counts.sum()), capacity, ())]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit = groups.pop(bisect_left(groups, length, key=sort_key))
            # The chosen bin remains the best fit until no more items of this length fit in it.
            copies = min(best_fit.room // length, remaining)
            n_bins = min(best_fit.count, remaining // copies)
            content = (*best_fit.content, (length, copies))
            insort(
                groups,
                BinGroup(n_bins, best_fit.room - copies * length, content),
                key=sort_key,
            )
            if n_bins < best_fit.count:
                insort(
                    groups,
                    best_fit._replace(count=best_fit.count - n_bins),
                    key=sort_key,
                )
            remaining -= n_bins * copies
    return [group for group in groups if group.content]


def assign_slots(plan: Sequence[BinGroup]) -> Iterator[SlotRange]:
    """Yield slot ranges that map items, by length and rank, to bin indices and offsets."""
    first_bin, next_rank = 0, Counter()
    for group in plan:
        offset = 0
        for length, copies in group.content:
            end_rank = next_rank[length] + group.count * copies
            yield SlotRange(
                length, next_rank[length], end_rank, first_bin, offset, copies
            )
            next_rank[length], offset = end_rank, offset + length * copies
        first_bin += group.count


def _find_dominant_set(counts: np.ndarray, length: int) -> list[int] | None:
    """Return the lengths in a dominant set for an item of ``length``, or None if none is found."""
    free_space = len(counts) - 1 - length
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == free_space:
        return [length, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest earlier one that also fits.
    n_compatible = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    larger = candidates[n_compatible > 0]
    smaller = candidates[n_compatible[n_compatible > 0] - 1]
    if (larger + smaller <= largest).all():
        return [length, largest]
    if n_compatible[-1] and smaller[-1] == smaller.max():
        return [length, largest, int(smaller[-1])]
    return None
