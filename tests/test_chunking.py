"""Test export chunking against slices of a sorted list."""

import random

import pytest

from tests.support import (
    row_multiset,
    make_df,
    collect_as_dict,
    physical_plan,
    check_concurrently,
)
from tillwatch.operators.chunking import ChunkPlan, RowIndex, split_into_chunks
from tillwatch.sources.tables import InputTables

ROW_NOS = sorted(
    {
        -(2**63),
        2**63 - 1,
        *range(-130, 200),
        *range(16_300, 16_500, 3),
        *range(0, 2**50, 2**44),
    }
)


def export(spark, row_nos=ROW_NOS):
    shuffled = random.Random(0).sample(row_nos, len(row_nos))
    return make_df(spark, {"row_no": "bigint"}, [(row_no,) for row_no in shuffled])


def test_chunks_preserve_order_with_non_contiguous_row_numbers(session):
    def check(chunk_size):
        plan = ChunkPlan(export(session), chunk_size)
        expected = [
            ROW_NOS[start : start + chunk_size]
            for start in range(0, len(ROW_NOS), chunk_size)
        ]

        assert (plan.row_count, plan.chunk_count) == (len(ROW_NOS), len(expected))
        assert sorted(row_multiset(plan.chunks().rows).elements()) == [
            (row_no, seq) for seq, chunk in enumerate(expected) for row_no in chunk
        ]
        assert sorted(row_multiset(plan.extents()).elements()) == [
            (seq, chunk[0], chunk[-1], len(chunk)) for seq, chunk in enumerate(expected)
        ]

    check_concurrently(session, check, [1, 7, 64, 100, len(ROW_NOS), 20_000])


def test_rows_of_returns_only_requested_chunks(spark):
    chunks_df = ChunkPlan(export(spark), 50).rows_of(range(2, 5))
    assert collect_as_dict(chunks_df, "row_no", "chunk_seq") == {
        ROW_NOS[position]: position // 50 for position in range(100, 250)
    }


def test_positions_are_relative_to_full_export(session):
    indexed_df = RowIndex(export(session)).with_positions(export(session, ROW_NOS[::5]))
    assert collect_as_dict(indexed_df, "position", "row_no") == dict(
        list(enumerate(ROW_NOS))[::5]
    )


def test_rejects_zero_chunk_size(spark):
    with pytest.raises(ValueError, match="chunk_size"):
        ChunkPlan(export(spark), 0)


def test_chunking_avoids_shuffle_and_allows_column_pruning(spark, sample_dir):
    chunks_df = split_into_chunks(InputTables(spark, sample_dir).payments).rows
    plan = physical_plan(chunks_df.select("chunk_seq", "merchant"))
    assert "partitioning" not in plan
    assert "ReadSchema: struct<row_no:bigint,merchant:string>" in plan
