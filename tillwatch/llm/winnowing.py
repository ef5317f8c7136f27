"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003) in Spark SQL.

Every k-gram of tokens is hashed, and the minimum hash in each sliding window of k-grams is kept
with its position. Texts with a common sequence of ``window + k - 1`` tokens are guaranteed to share
a fingerprint within it, while common sequences shorter than ``k`` tokens are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let


@dataclass(frozen=True)
class WinnowingConfig:
    """Configuration for winnowing fingerprints.

    Attributes:
        k: tokens per hashed k-gram.
        window: k-grams per window. About ``2 / (window + 1)`` of all hashes are kept.
        by_character: tokenize into non-whitespace characters instead of words, which suits
            scripts without spaces. Both modes are case-insensitive.
    """

    k: int = 5
    window: int = 8
    by_character: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.k <= 32 or self.window < 1:
            raise ValueError("k must be from 1 to 32, and the window at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.window + self.k - 1

    def fingerprints(self, text: Column) -> Column:
        """Return the ordered fingerprints as structs of 0-based token ``position`` and ``hash``."""
        return self.select(self.gram_hashes(self.token_hashes(text)))

    def token_hashes(self, text: Column) -> Column:
        """Tokenize the text and return a 64-bit hash of each token."""
        lowered = F.lower(F.coalesce(text, F.lit("")))
        if self.by_character:
            tokens = F.regexp_extract_all(lowered, F.lit(r"\S"), 0)
        else:
            tokens = F.array_remove(F.split(lowered, r"\s+"), "")
        return F.transform(tokens, lambda token: F.xxhash64(token))

    def gram_hashes(self, token_hashes: Column) -> Column:
        """Return the rolling hash of each k-gram, or a single hash for 1 to k - 1 tokens.

        The hash is a polynomial over GF(2): advancing by one token shifts it one bit, removes the
        oldest token and adds the newest. Spark SQL has no linear-time prefix scan over arrays, so
        the same values are computed by combining the hashes of adjacent subsequences.
        """

        def combine_hashes(left: Column, right: Column, right_length: int) -> Column:
            return F.shiftleft(left, right_length).bitwiseXOR(right)

        def hash_kgrams(tokens: Column) -> Column:
            count = F.size(tokens)
            text_hash = F.aggregate(
                tokens, F.lit(0).cast("long"), lambda acc, x: combine_hashes(acc, x, 1)
            )
            kgram_hashes = _fold_sliding_windows(tokens, self.k, combine_hashes)
            return F.when(count.between(1, self.k - 1), F.array(text_hash)).otherwise(
                kgram_hashes
            )

        return let(token_hashes, hash_kgrams)

    def select(self, hashes: Column) -> Column:
        """Select each window's minimum hash, rightmost on ties. Short inputs form one window."""

        def build_fingerprints(values: Column, minima: Column) -> Column:
            def fingerprint_if_new(min_hash: Column, start: Column) -> Column:
                def is_min_at(offset: int) -> Column:
                    return F.get(values, start + offset) == min_hash

                # Skip positions that the previous window already selected.
                is_new = is_min_at(self.window - 1) | ~min_hash.eqNullSafe(
                    F.get(minima, start - 1)
                )
                offsets = [
                    F.when(is_min_at(offset), offset)
                    for offset in reversed(range(self.window))
                ]
                position = start + F.coalesce(*offsets)
                return F.when(
                    is_new, F.struct(position.alias("position"), min_hash.alias("hash"))
                )

            return F.array_compact(F.transform(minima, fingerprint_if_new))

        def winnow(values: Column) -> Column:
            minima = _fold_sliding_windows(
                values, self.window, lambda left, right, _: F.least(left, right)
            )
            return let(
                minima, lambda bound_minima: build_fingerprints(values, bound_minima)
            )

        return let(hashes, winnow)


def fingerprint_documents(
    documents: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add a ``fingerprints`` column computed from each row's full text, without a shuffle.

    Identical texts have identical fingerprints. Null or blank texts have none; all others have at
    least one, with no upper limit. No rows are dropped, and an existing column is overwritten.
    """
    return documents.withColumn("fingerprints", config.fingerprints(F.col("text")))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprint arrays' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the positions of ``left`` fingerprints whose hash is also in ``right``, ascending."""

    def get_matching_positions(shared_hashes: Column) -> Column:
        return F.filter(left, lambda fp: F.array_contains(shared_hashes, fp["hash"]))[
            "position"
        ]

    return let(F.array_intersect(left["hash"], right["hash"]), get_matching_positions)


def _fold_sliding_windows(
    values: Column, length: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold each sliding window in O(log ``length``) passes. Short inputs form one window.

    ``combine`` merges the results of two adjacent windows, given the length of the second.
    """

    def merge_adjacent(
        left: Column, left_length: int, right: Column, right_length: int
    ) -> Column:
        shifted = F.slice(right, left_length + 1, F.size(right))
        return F.zip_with(left, shifted, lambda x, y: combine(x, y, right_length))

    def fold_windows(size: int) -> Column:
        if size == 1:
            return values
        if size % 2:
            return merge_adjacent(fold_windows(size - 1), size - 1, values, 1)
        return let(
            fold_windows(size // 2),
            lambda halves: merge_adjacent(halves, size // 2, halves, size // 2),
        )

    return F.slice(
        fold_windows(length), 1, F.greatest(F.size(values) - (length - 1), F.lit(1))
    )
