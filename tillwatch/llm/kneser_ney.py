"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    row_sums,
    sequence_hashes,
)

# Unseen characters back off to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 2**12

_SPACE = ord(" ")
_FALLBACK_DISCOUNT = 0.75


class Keys(NamedTuple):
    """Dictionary-encoded hashes: the sorted distinct values and each hash's index into them."""

    distinct: np.ndarray
    index: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray) -> "Keys":
        """Build keys by hashing each row of a code point matrix."""
        return cls(*np.unique(sequence_hashes(code_points), return_inverse=True))


@dataclass(frozen=True)
class Grams:
    """Character n-grams for a batch of texts, deduplicated so each is stored and scored once.

    Letters are lowercased, and non-letters are collapsed to a single space after each word.

    Attributes:
        distinct: Matrix of code points, with one n-gram per row.
        index: Row in ``distinct`` of the n-gram ending at each character, concatenated over texts.
        bounds: Offsets of each text in ``index``. A text without letters has an empty range.
    """

    distinct: np.ndarray
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], order: int) -> "Grams":
        """Extract n-grams, left-padding each text with spaces."""
        code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        folded = _case_folding_table().take(code_points)
        keep_mask = folded != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        raw_bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        bounds = lengths_to_offsets(row_sums(keep_mask, raw_bounds, np.int64))

        padded = np.append(np.full(order, _SPACE, np.uint32), folded[keep_mask])
        ngrams = np.lib.stride_tricks.sliding_window_view(padded, order)[1:].T.copy().T
        for position in range(order - 1):
            boundary_rows = (bounds[:-1] + position)[np.diff(bounds) > position]
            ngrams[boundary_rows, : order - 1 - position] = _SPACE

        index, hashes = pd.factorize(sequence_hashes(ngrams), size_hint=2**16)
        distinct_rows = np.zeros(len(hashes), np.int64)
        distinct_rows[index] = np.arange(len(index))
        return cls(ngrams[distinct_rows], index, bounds)

    @cached_property
    def keys(self) -> list[tuple[Keys, Keys]]:
        """Keys of the n-gram suffixes and their contexts for each order, starting at 1."""
        suffixes = [
            self.distinct[:, -order:] for order in range(1, self.distinct.shape[1] + 1)
        ]
        return [(Keys.of(suffix), Keys.of(suffix[:, :-1])) for suffix in suffixes]


class HashTable(NamedTuple):
    """Sorted 64-bit keys and their values, with a trailing default value for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> "HashTable":
        """Build a table from keys that are already sorted."""
        return cls(keys, np.append(values, default).astype(np.float32))

    def look_up(self, query_keys: Keys) -> np.ndarray:
        """Return the value for each key using binary search."""
        return self.values[lookup_sorted(self.keys, query_keys.distinct)][
            query_keys.index
        ]


@dataclass(frozen=True)
class CharacterModel:
    """``P(c | context) = discounted(context c) + backoff(context) * P(c | shorter context)``.

    Attributes:
        levels: Discounted probability and backoff weight tables for each order, starting at 1.
    """

    levels: tuple[tuple[HashTable, HashTable], ...]

    @classmethod
    def fit(cls, ngrams: Grams) -> "CharacterModel":
        """Fit using raw counts for the highest order and continuation counts for lower orders."""
        levels = []
        ngram_rows = ngrams.index
        for suffixes, contexts in reversed(ngrams.keys):
            counts = np.bincount(
                suffixes.index[ngram_rows], minlength=len(suffixes.distinct)
            )
            ngram_rows = np.unique(suffixes.index, return_index=True)[1]
            context_ids = contexts.index[ngram_rows]
            totals = np.bincount(context_ids, counts)
            successor_counts = np.bincount(context_ids)
            discount = _estimate_discount(counts)
            discounted = HashTable.of(
                suffixes.distinct, (counts - discount) / totals[context_ids], 0
            )
            backoffs = HashTable.of(
                contexts.distinct, discount * successor_counts / totals, 1
            )
            levels.append((discounted, backoffs))
        return cls(tuple(reversed(levels)))

    def probabilities(self, ngrams: Grams) -> np.ndarray:
        """Return the probability of each distinct n-gram's last character given its context."""
        probability = np.full(len(ngrams.distinct), 1 / ALPHABET_SIZE)
        for (discounted, backoffs), (suffixes, contexts) in zip(
            self.levels, ngrams.keys, strict=True
        ):
            probability = (
                discounted.look_up(suffixes) + backoffs.look_up(contexts) * probability
            )
        return probability

    def cross_entropies(self, ngrams: Grams) -> np.ndarray:
        """Return each text's cross-entropy in bits per character, or 0 if it has no letters."""
        total_bits = row_sums(
            -np.log2(self.probabilities(ngrams)).take(ngrams.index), ngrams.bounds
        )
        return total_bits / np.maximum(np.diff(ngrams.bounds), 1)


def _estimate_discount(counts: np.ndarray) -> float:
    """Compute Ney's discount estimate from the number of n-grams seen once and twice."""
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return n1 / (n1 + 2 * n2) if n1 and n2 else _FALLBACK_DISCOUNT


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table
