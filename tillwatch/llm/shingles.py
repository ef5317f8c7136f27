"""Build word shingle sets and find the shingles shared between sets.

Shingles and sets are identified by 64-bit content hashes, so ids are deterministic across task
retries and duplicate texts get the same id without a shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
    sequence_hashes,
)
from tillwatch.llm.batches import Columns, map_slices, pack_binary_rows, text_or_empty
from tillwatch.llm.words import Words
from tillwatch.operators.joins import SAMPLED_ROWS_AT_LIMIT
from tillwatch.session import MIN_TASKS, get_group_row_limit

# Target number of shingles in memory per task, during both bucketing and counting.
SHINGLES_PER_TASK = 3_000_000

# Maximum hot shingles to spread across tasks. Any other is under a two-millionth of all shingles.
BROADCAST_SHINGLES = 2**21

# A token's high bits hold the log2 of its set count, or this sentinel for a hot shingle.
_HOT_RARITY = 63

_BUNDLES = "bucket int, shingles binary, set_ids binary, run_lengths binary"
_SHARED = "set_id long, token long, weight int, cell int"


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a flat array, with each set's size and id."""

    shingles: np.ndarray
    sizes: np.ndarray
    set_ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle each text. Fewer than ``width`` words yield one shingle; no words yield none."""
        words = Words.split(texts)
        word_counts = np.diff(words.bounds)
        starts = lengths_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        shingles = sequence_hashes(windows)[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)

        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        distinct = shingles[is_first]
        sizes = row_sums(is_first, offsets, np.int64)
        return cls(
            distinct,
            sizes,
            mix64(row_sums(distinct, lengths_to_offsets(sizes), np.uint64)),
        )


def shared_tokens(
    documents: DataFrame, width: int, set_count: int, shingle_count: int
) -> DataFrame:
    """Return the shingles that each distinct set shares with other sets, as weighted tokens.

    Shingles that occur in exactly the same sets are merged into one token. This reduces a shared
    passage or a near-duplicate pair to a few rows while keeping intersections exact. Shingles are
    shuffled once, in packed bundles. Hot shingles need no counting: they are spread across all
    tasks, and each becomes its own token.

    Args:
        set_count: number of distinct sets.
        shingle_count: total number of shingles in those sets, used to choose the partition count.

    Returns:
        ``set_id``, ``token`` (rarer tokens sort first), ``weight`` and ``cell``. A token's weight
        is the sum over its rows for one set. Tokens with the same minimum set id share a cell.
    """
    spark = documents.sparkSession
    texts = documents.select(text_or_empty())
    buckets = max(MIN_TASKS, math.ceil(shingle_count / SHINGLES_PER_TASK))
    hot = spark.sparkContext.broadcast(_find_hot_shingles(texts, width, set_count))
    bundles = map_slices(
        texts, partial(_bucket_shingles, width, buckets, hot), _BUNDLES
    )
    count_bucket = partial(_count, hot)
    return map_slices(
        bundles.repartitionById(buckets, "bucket"), count_bucket, _SHARED, "shingles"
    )


def _find_hot_shingles(texts: DataFrame, width: int, set_count: int) -> np.ndarray:
    """Return the shingles whose estimated set count exceeds the per-key row limit, sorted.

    Counts are estimated from a sample, which only affects load balancing.
    """
    limit = get_group_row_limit(texts.sparkSession)
    if set_count <= limit:
        return np.zeros(0, np.uint64)

    def emit_postings(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            sets = ShingleSets.of(batch["text"], width)
            posting_set_ids = np.repeat(sets.set_ids, sets.sizes)
            yield {
                "shingle": sets.shingles.view(np.int64),
                "set_id": posting_set_ids.view(np.int64),
            }

    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / limit)
    sampled = map_slices(
        texts.sample(fraction, seed=0), emit_postings, "shingle long, set_id long"
    )
    hot_counts = (
        sampled.distinct()
        .groupBy("shingle")
        .count()
        .filter(F.col("count") > fraction * limit)
    )
    top_shingles = (
        hot_counts.orderBy(F.desc("count")).limit(BROADCAST_SHINGLES).toArrow()
    )
    return np.sort(top_shingles["shingle"].to_numpy().view(np.uint64))


def _bucket_shingles(
    width: int, buckets: int, hot: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Deduplicate the sets within a partition and bundle their shingles by bucket."""
    seen_ids: set[int] = set()
    buffer: list[ShingleSets] = []
    for batch in slices:
        sets = ShingleSets.of(batch["text"], width)
        is_first = np.zeros(len(batch), bool)
        for row, set_id in enumerate(sets.set_ids.tolist()):
            is_first[row] = set_id not in seen_ids
            seen_ids.add(set_id)
        shingles = sets.shingles[np.repeat(is_first, sets.sizes)]
        buffer.append(
            ShingleSets(shingles, sets.sizes[is_first], sets.set_ids[is_first])
        )
        if sum(len(chunk.shingles) for chunk in buffer) >= SHINGLES_PER_TASK // 2:
            yield _build_bucket_bundles(buffer, buckets, hot.value)
            buffer = []
    if buffer:
        yield _build_bucket_bundles(buffer, buckets, hot.value)


def _build_bucket_bundles(
    shingle_sets: list[ShingleSets], buckets: int, hot: np.ndarray
) -> Columns:
    shingles, sizes, set_ids = map(np.concatenate, zip(*shingle_sets))
    posting_set_ids = np.repeat(set_ids, sizes)
    partition_keys = np.where(
        lookup_sorted(hot, shingles) < len(hot), posting_set_ids, shingles
    )
    bucket = (partition_keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    posting_set_ids = posting_set_ids[order]
    bundle_offsets = run_offsets(bucket)
    runs = run_offsets(bucket, posting_set_ids)
    bundle_run_offsets = np.searchsorted(runs, bundle_offsets)
    return {
        "bucket": bucket[bundle_offsets[:-1]],
        "shingles": pack_binary_rows(shingles[order], bundle_offsets),
        "set_ids": pack_binary_rows(posting_set_ids[runs[:-1]], bundle_run_offsets),
        "run_lengths": pack_binary_rows(
            np.diff(runs).astype(np.int32), bundle_run_offsets
        ),
    }


def _count(hot: Broadcast, slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Convert one bucket's shingles to weighted tokens. All hot shingles share a cell."""
    shingles, set_ids = _repeated_postings(list(slices), hot.value)
    posting_offsets = run_offsets(shingles)
    starts = posting_offsets[:-1]
    lengths = np.diff(posting_offsets)
    is_hot = lookup_sorted(hot.value, shingles[starts]) < len(hot.value)
    rarity = np.where(is_hot, _HOT_RARITY, np.log2(lengths)).astype(np.uint64)
    signatures = np.where(
        is_hot, shingles[starts], mix64(row_sums(set_ids, posting_offsets, np.uint64))
    )
    tokens = (rarity << 57 | signatures >> 7).view(np.int64)
    cells = np.where(is_hot, 0, set_ids[starts]).astype(np.int32)

    shared = np.flatnonzero((lengths > 1) | is_hot)
    _, first_indices, weights = np.unique(
        tokens[shared], return_index=True, return_counts=True
    )
    selected = shared[first_indices]
    yield {
        "set_id": set_ids[concat_ranges(starts[selected], lengths[selected])].view(
            np.int64
        ),
        "token": np.repeat(tokens[selected], lengths[selected]),
        "weight": np.repeat(weights, lengths[selected]),
        "cell": np.repeat(cells[selected], lengths[selected]),
    }


def _repeated_postings(
    bundles: list[pa.RecordBatch], hot: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted, distinct (shingle, set id) pairs for hot or repeated shingles."""

    def unpack(column: str, dtype: type) -> np.ndarray:
        parts = (value.as_buffer() for batch in bundles for value in batch[column])
        return np.frombuffer(b"".join(parts), dtype)

    shingles = unpack("shingles", np.uint64)
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    equals_next = sorted_shingles[1:] == sorted_shingles[:-1]
    is_repeated = lookup_sorted(hot, sorted_shingles) < len(hot)
    is_repeated[1:] |= equals_next
    is_repeated[:-1] |= equals_next
    selected = order[is_repeated]

    set_ids = np.repeat(unpack("set_ids", np.uint64), unpack("run_lengths", np.int32))[
        selected
    ]
    shingles = shingles[selected]
    order = np.lexsort((set_ids, shingles))
    distinct = order[run_offsets(shingles[order], set_ids[order])[:-1]]
    return shingles[distinct], set_ids[distinct]
