"""Test bin packing against exhaustive search, and packed sequences against their source texts."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_rows
from tillwatch.llm import bin_plan, packing


def length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def count_bins(plan):
    return sum(bins.count for bins in plan)


def optimal_bin_count(lengths, capacity):
    @cache
    def search(item_index, residuals):
        if item_index == len(lengths):
            return len(residuals)
        candidates = [(*residuals, capacity - lengths[item_index])]
        for i, residual in enumerate(residuals):
            if residual >= lengths[item_index]:
                candidates.append(
                    (
                        *residuals[:i],
                        residual - lengths[item_index],
                        *residuals[i + 1 :],
                    )
                )
        return min(
            search(item_index + 1, tuple(sorted(candidate))) for candidate in candidates
        )

    return search(0, ())


def generate_packing_cases(count, max_items):
    rng = random.Random(1)
    for _ in range(count):
        capacity = rng.randint(6, 40)
        min_length, item_count = rng.randint(1, capacity // 3), rng.randint(
            1, max_items
        )
        max_length = rng.choice([capacity, capacity // 2])
        yield sorted(
            (rng.randint(min_length, max_length) for _ in range(item_count)),
            reverse=True,
        ), capacity


def test_fixing_dominant_sets_preserves_optimal_bin_count():
    fixed_sizes = Counter()
    for lengths, capacity in generate_packing_cases(600, 9):
        fixed_bins, remaining_counts = bin_plan.fix_dominant_sets(
            length_histogram(lengths, capacity)
        )
        remainder = np.repeat(np.arange(capacity + 1), remaining_counts)[::-1].tolist()
        assert count_bins(fixed_bins) + optimal_bin_count(
            remainder, capacity
        ) == optimal_bin_count(lengths, capacity)
        fixed_sizes.update(
            sum(count for _, count in bins.content) for bins in fixed_bins
        )
    assert set(fixed_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    for lengths, capacity in generate_packing_cases(200, 120):
        residuals = []
        for length in lengths:
            residual = min(
                (residual for residual in residuals if residual >= length),
                default=capacity,
            )
            residuals = [
                *(Counter(residuals) - Counter([residual])).elements(),
                residual - length,
            ]
        plan = bin_plan.best_fit_decreasing(length_histogram(lengths, capacity))
        assert sorted(bins.room for bins in plan for _ in range(bins.count)) == sorted(
            residuals
        )


def test_plan_for_billions_of_items_is_compact_and_assigns_each_once():
    counts = np.append(0, np.random.default_rng(1).integers(10**8, size=2048))
    slots = list(bin_plan.assign_slots(bin_plan.plan_bins(counts)))
    assert len(slots) < 20_000
    assert {slot.length: slot.end_rank for slot in slots} == dict(
        enumerate(counts[1:], 1)
    )


def test_sequences_are_contiguous_and_preserve_all_documents(odd, tokenizer):
    capacity = 64
    packed = packing.pack(packing.tokenize_and_split(odd, capacity=capacity), capacity)
    pieces = packed.collect()

    expected = Counter()
    for doc_id, text, _, _ in edge_case_rows():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    assert Counter((*row[:4], bytes(row.ids)) for row in pieces) == expected

    sequences = defaultdict(bytes)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert (
            len(sequences[row.sequence_id])
            == 4 * row.offset
            <= 4 * (capacity - row.length)
        )
        sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    } == sequences


def test_skewed_lengths_pack_to_full_capacity(session):
    length = F.when(F.col("id") < 900, 25).otherwise(F.col("id") % 99 + 1)
    pieces = session.range(900 + 198).select(
        length.alias("length"), F.lit("kept").alias("rank")
    )
    packed = packing.pack(pieces.withColumn("offset", F.lit(-1)), capacity=100)
    assert packed.columns == ["length", "rank", "sequence_id", "offset"]
    sequence_lengths = packed.groupBy("sequence_id").agg(
        F.sum("length"), F.max(F.expr("offset + length"))
    )
    assert Counter(row[1:] for row in sequence_lengths.collect()) == {
        (100, 100): 225 + 99
    }


def test_handles_empty_input_and_rejects_invalid_lengths(spark, nothing):
    assert packing.pack(packing.tokenize_and_split(nothing)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(spark.range(12).toDF("length"), capacity=10)
