"""A gap-weighted subsequence kernel (Lodhi et al., 2002), and an SVM on its Nystroem features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from tillwatch.llm.arrays import (
    lookup_sorted,
    concat_ranges,
    parent_row_indices,
    row_sums,
    run_offsets,
    sequence_hashes,
)

_WORDS_PER_BLOCK = 1024
_NUMBER_BITS = 16
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that measures word similarity by shared character subsequences.

    Attributes:
        length: Subsequence length. The start and end of a word each count as a character.
        decay: Factor applied to an occurrence's weight for each skipped character.
        max_gap: Maximum number of characters an occurrence may skip. This keeps the cost linear.
    """

    length: int = 4
    decay: float = 0.7
    max_gap: int = 2

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as (subsequence hash, word index, weight), sorted by hash."""
        if len(words) > 2**_NUMBER_BITS:
            raise ValueError(f"at most {2**_NUMBER_BITS} words can be compared at once")
        codes = np.frombuffer(
            "".join(f" {word} " for word in words).encode("utf-32-le"), "<u4"
        )
        char_to_word = parent_row_indices(
            np.array([len(word) + 2 for word in words], np.int64)
        )
        keys = [np.zeros(0, np.uint64)]
        weights = [np.zeros(0)]
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            starts = np.flatnonzero(
                char_to_word[offsets[-1] :] == char_to_word[: -offsets[-1]]
            )
            hashes = sequence_hashes(
                np.array([codes[starts + offset] for offset in (0, *offsets)]).T
            )
            keys.append(hashes << _NUMBER_BITS | char_to_word[starts].astype(np.uint64))
            weights.append(np.full(len(starts), self.decay ** offsets[-1]))
        keys = np.concatenate(keys)
        weights = np.concatenate(weights)

        order = np.argsort(keys)
        run_starts = run_offsets(keys[order])[:-1]
        keys = keys[order[run_starts]]
        weights = np.add.reduceat(weights[order], run_starts)
        word_indices = (keys % 2**_NUMBER_BITS).astype(np.int64)
        norms = np.sqrt(np.bincount(word_indices, weights**2))
        return keys >> _NUMBER_BITS, word_indices, weights / norms[word_indices]


@dataclass(frozen=True)
class Landmarks:
    """Landmark words for the Nystroem kernel approximation."""

    words: tuple[str, ...]
    kernel: SubsequenceKernel = SubsequenceKernel()

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        index_keys, offsets, landmark_indices, landmark_weights = self._index
        kernel_matrix = np.zeros((len(words), len(self.words)), np.float32)
        for start, (subsequences, word_indices, weights) in self._features_in_blocks(
            words
        ):
            positions = lookup_sorted(index_keys, subsequences)
            lengths = offsets[positions + 1] - offsets[positions]
            postings = concat_ranges(offsets[positions], lengths)
            flat_indices = (
                np.repeat((start + word_indices) * len(self.words), lengths)
                + landmark_indices[postings]
            )
            products = np.repeat(weights, lengths) * landmark_weights[postings]
            np.add.at(kernel_matrix.ravel(), flat_indices, products.astype(np.float32))
        return kernel_matrix

    def weighted_sums(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` without building the kernel matrix.

        The cost per word does not depend on the number of landmarks.
        """
        index_keys, offsets, landmark_indices, landmark_weights = self._index
        subsequence_scores = row_sums(
            coefficients[landmark_indices] * landmark_weights, offsets
        )
        sums = np.zeros(len(words))
        for start, (subsequences, word_indices, weights) in self._features_in_blocks(
            words
        ):
            np.add.at(
                sums,
                start + word_indices,
                weights * subsequence_scores[lookup_sorted(index_keys, subsequences)],
            )
        return sums

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps similarities to Nystroem features.

        Dot products of these features approximate the kernel.
        """
        eigvals, eigvecs = np.linalg.eigh(
            self.similarities(self.words).astype(np.float64)
        )
        return eigvecs[:, eigvals > _MIN_EIGENVALUE] / np.sqrt(
            eigvals[eigvals > _MIN_EIGENVALUE]
        )

    @cached_property
    def _index(self) -> tuple[np.ndarray, ...]:
        """Inverted index: (unique subsequences, posting offsets, landmark indices, weights)."""
        subsequences, landmark_indices, weights = self.kernel.features(self.words)
        offsets = run_offsets(subsequences)
        return (
            subsequences[offsets[:-1]],
            np.append(offsets, offsets[-1]),
            landmark_indices,
            weights,
        )

    def _features_in_blocks(self, words: Sequence[str]) -> Iterator[tuple[int, tuple]]:
        for start in range(0, len(words), _WORDS_PER_BLOCK):
            yield start, self.kernel.features(words[start : start + _WORDS_PER_BLOCK])


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, bias: float, cost: float
) -> np.ndarray:
    """Fit a linear SVM with a fixed bias and squared hinge loss, and return its weights.

    Uses Newton's method (Keerthi and DeCoste, 2005). The loss is quadratic for a fixed set of
    support vectors, so each iteration solves that problem and runs a backtracking line search
    towards its solution.
    """
    signs = np.where(is_positive, 1.0, -1.0)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return signs * (features @ weights.astype(features.dtype) + bias)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.square((1 - compute_margins(weights)).clip(0)).sum()
        )

    best_weights = np.zeros(features.shape[1])
    while True:
        support_indices = np.flatnonzero(compute_margins(best_weights) <= 1)
        hessian = np.eye(len(best_weights)) / (2 * cost)
        rhs = np.zeros(len(best_weights))
        for rows in np.array_split(support_indices, len(support_indices) // 4096 + 1):
            block = features[rows]
            hessian += block.T @ block
            rhs += (signs[rows] - bias).astype(block.dtype) @ block
        direction, best_loss = np.linalg.solve(
            hessian, rhs
        ) - best_weights, compute_loss(best_weights)
        candidates = (best_weights + direction / 2**halvings for halvings in range(12))
        next_weights = next(
            (w for w in candidates if compute_loss(w) < best_loss * (1 - 1e-4)), None
        )
        if next_weights is None:
            return best_weights
        best_weights = next_weights
