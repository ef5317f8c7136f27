"""Exact Jaccard similarity join of two bounded blocks of sets, using set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Posting lists are split into blocks by set size and sorted by position, so the rest of a
block is skipped once an entry fails the position filter. A set's overlaps are computed
incrementally from those of a similar set, scanning only the posting lists of tokens that differ.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tillwatch.llm.arrays import (
    lookup_sorted,
    concat_ranges,
    parent_row_indices,
    run_offsets,
)

# Number of recent probe results to cache. New overlaps are derived from the most similar one.
MAX_CACHED_RESULTS = 4


@dataclass(frozen=True)
class TokenSet:
    """A set of ``size`` elements that stores only those shared with other sets.

    Attributes:
        tokens: sorted in the global token order, in which the omitted elements come first.
        weights: number of elements that each token represents.
    """

    size: int
    tokens: np.ndarray
    weights: np.ndarray

    @cached_property
    def positions(self) -> np.ndarray:
        """The number of elements preceding each token in the set."""
        return self.size - np.cumsum(self.weights[::-1])[::-1]

    def prefix_length(self, threshold: Fraction) -> int:
        """Return the length of the token prefix that any similar set must intersect."""
        max_missing = (
            self.size
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        return int(np.searchsorted(self.positions, max_missing, "right"))


class PrefixIndex:
    """Inverted index over set prefixes, with postings blocked by set size and sorted by position."""

    def __init__(self, sets: Sequence[TokenSet], threshold: Fraction):
        self._threshold = threshold
        lengths = [token_set.prefix_length(threshold) for token_set in sets]
        tokens = np.concatenate(
            [token_set.tokens[:length] for token_set, length in zip(sets, lengths)]
        )
        positions = np.concatenate(
            [token_set.positions[:length] for token_set, length in zip(sets, lengths)]
        )
        sizes = np.repeat([token_set.size for token_set in sets], lengths)

        order = np.lexsort((positions, sizes, tokens))
        offsets = run_offsets(tokens[order], sizes[order])
        self._block_starts = offsets[:-1]
        self._block_tokens = tokens[order[self._block_starts]]
        self._block_sizes = sizes[order[self._block_starts]]
        self._block_and_position = (
            parent_row_indices(np.diff(offsets)) << 32 | positions[order]
        )
        self._sets = parent_row_indices(lengths)[order]

    def candidates(self, probe: TokenSet) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate set indices and, for each, the index of its first matching probe token."""
        prefix = probe.tokens[: probe.prefix_length(self._threshold)]
        first_blocks = np.searchsorted(self._block_tokens, prefix)
        counts = np.searchsorted(self._block_tokens, prefix, "right") - first_blocks
        blocks = concat_ranges(first_blocks, counts)
        token_indices = parent_row_indices(counts)

        sizes = self._block_sizes[blocks]
        min_overlap = min_required_overlap(probe.size, sizes, self._threshold)
        can_match = (probe.size - probe.positions[token_indices] >= min_overlap) & (
            sizes >= min_overlap
        )
        blocks = blocks[can_match]
        token_indices = token_indices[can_match]

        starts = self._block_starts[blocks]
        max_position = (sizes - min_overlap)[can_match]
        ends = np.searchsorted(
            self._block_and_position, blocks << 32 | max_position, "right"
        )
        matches = self._sets[concat_ranges(starts, ends - starts)]
        set_indices, first_match = np.unique(matches, return_index=True)
        return set_indices, np.repeat(token_indices, ends - starts)[first_match]


class OverlapCounter:
    """Incrementally counts the overlaps between successive probes and a fixed collection of sets.

    Attributes:
        entries_read: number of posting list entries scanned so far.
    """

    def __init__(self, sets: Sequence[TokenSet]):
        tokens = np.concatenate([token_set.tokens for token_set in sets])
        order = np.argsort(tokens)
        offsets = run_offsets(tokens[order])
        self._tokens = tokens[order[offsets[:-1]]]
        self._weights = np.concatenate([token_set.weights for token_set in sets])[
            order[offsets[:-1]]
        ]
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._holders = parent_row_indices(
            [len(token_set.tokens) for token_set in sets]
        )[order]
        self._empty_answer = (np.zeros(0, np.int64), np.zeros(len(sets)))
        self._answers: list[tuple[np.ndarray, np.ndarray]] = []
        self.entries_read = 0

    def overlaps(self, probe: TokenSet) -> np.ndarray:
        """Compute the overlap with every set from the cached result that is cheapest to update."""
        list_ids = lookup_sorted(self._tokens, probe.tokens)
        list_ids = list_ids[list_ids < len(self._tokens)]
        options = [
            (
                np.setxor1d(list_ids, cached_list_ids, assume_unique=True),
                cached_overlaps,
            )
            for cached_list_ids, cached_overlaps in (self._empty_answer, *self._answers)
        ]
        diff_ids, base = min(options, key=lambda option: self._lengths[option[0]].sum())

        lengths = self._lengths[diff_ids]
        deltas = (
            np.where(lookup_sorted(list_ids, diff_ids) < len(list_ids), 1, -1)
            * self._weights[diff_ids]
        )
        set_indices = self._holders[concat_ranges(self._starts[diff_ids], lengths)]
        overlaps = base + np.bincount(
            set_indices, np.repeat(deltas, lengths), len(base)
        )
        self.entries_read += len(set_indices)
        self._answers = [(list_ids, overlaps), *self._answers][:MAX_CACHED_RESULTS]
        return overlaps


def min_required_overlap(
    size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    return -(
        -(size + other_sizes) * threshold.numerator // sum(threshold.as_integer_ratio())
    )


def find_similar_sets(
    probes: Sequence[TokenSet],
    indexed: Sequence[TokenSet],
    threshold: Fraction,
    owned_token_masks: Sequence[np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (probe index, indices of similar indexed sets) for each probe that has a match.

    In a self-join (``probes is indexed``), each pair is emitted once, under its higher index.

    Args:
        owned_token_masks: per probe, a mask of the tokens assigned to this join. A pair is emitted
            only if its first common token is one of them, so joins over overlapping inputs never
            emit duplicate pairs.
    """
    index = PrefixIndex(indexed, threshold)
    counter = OverlapCounter(indexed)
    sizes = np.array([token_set.size for token_set in indexed])
    for probe_index, probe in enumerate(probes):
        candidates, token_indices = index.candidates(probe)
        candidates = candidates[owned_token_masks[probe_index][token_indices]]
        if probes is indexed:
            candidates = candidates[candidates < probe_index]
        if len(candidates):
            min_overlap = min_required_overlap(probe.size, sizes[candidates], threshold)
            matches = candidates[counter.overlaps(probe)[candidates] >= min_overlap]
            if len(matches):
                yield probe_index, matches
