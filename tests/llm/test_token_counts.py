"""Tests for token counting and TokenCountStore, comparing incremental totals with a full recount."""

import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_rows
from tests.support import Crash, row_multiset, make_df
from tillwatch.llm.subwords import get_tokenizer_path
from tillwatch.llm.token_counts import (
    TokenCountStore,
    count_tokens,
    build_delete_changes,
    build_insert_changes,
    build_update_changes,
)
from tillwatch.store.parts import PartFolder

TOKEN_COUNT_SCHEMA = dict.fromkeys(
    ["source", "lang", "tokenizer_version"], "string"
) | {"n_tokens": "bigint"}


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenCountStore(spark, str(tmp_path / "ledger"))


def expected_token_totals(rows):
    doc_counts, token_counts = Counter(), Counter()
    for *key, count in rows:
        doc_counts[tuple(key)] += 1
        token_counts[tuple(key)] += count or 0
    return Counter((*key, doc_counts[key], token_counts[key]) for key in doc_counts)


def test_counts_match_tokenizer_and_include_version(odd, nothing, tokenizer):
    rows = count_tokens(odd).collect()
    expected = [
        len(tokenizer.encode(row[1] or "", add_special_tokens=False))
        for row in edge_case_rows()
    ]
    assert [row.n_tokens for row in rows] == expected
    word_bpe_row = count_tokens(odd, get_tokenizer_path("word_bpe_49k.json")).first()
    assert rows[0].tokenizer_version.startswith("byte_bpe_50k@")
    assert word_bpe_row.tokenizer_version.startswith("word_bpe_49k@")
    assert count_tokens(nothing).collect() == []


@pytest.mark.parametrize("order", ["abcab", "cbcab"])
def test_totals_match_recount_with_reordered_and_replayed_batches(spark, ledger, order):
    rng = random.Random(1)
    column_values = (
        ["hot", "hot", "", None],
        ["en", None],
        ["v1", "v2"],
        [None, 0, 7, 2**40],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(180)]
    unchanged = rows[:60]
    deleted = rows[60:120]
    updated = rows[120:]
    deleted.append(("gone", "en", "v1", 5))
    batches = {
        "a": build_insert_changes(
            make_df(spark, TOKEN_COUNT_SCHEMA, unchanged + deleted + updated)
        ),
        "b": build_delete_changes(make_df(spark, TOKEN_COUNT_SCHEMA, deleted)),
        "c": build_update_changes(
            make_df(spark, TOKEN_COUNT_SCHEMA, updated),
            n_tokens=F.lit(3),
            lang=F.lit("fr"),
        ),
    }
    applied = [ledger.commit(f"2025/03 {name}", batches[name]) for name in order]
    assert applied == [order.index(name) == i for i, name in enumerate(order)]
    final_rows = unchanged + [
        (source, "fr", version, 3) for source, _, version, _ in updated
    ]
    assert row_multiset(ledger.totals()) == expected_token_totals(final_rows)


def test_commit_applies_exactly_once_despite_failure_before_or_after_write(
    spark, ledger
):
    df = make_df(spark, TOKEN_COUNT_SCHEMA, [("web", "en", "v1", 5)])
    failing_df = df.repartition(1).withColumn(
        "n_tokens", F.raise_error("task lost").cast("long")
    )
    with pytest.raises(Exception, match="task lost"):
        ledger.commit("monday", build_insert_changes(failing_df))
    original_add = PartFolder.add

    def add_then_crash(*args):
        original_add(*args)
        raise Crash

    with mock.patch.object(PartFolder, "add", add_then_crash), pytest.raises(Crash):
        ledger.commit("monday", build_insert_changes(df))
    assert not ledger.commit("monday", build_insert_changes(df))
    assert ledger.commit("tuesday", build_insert_changes(df.limit(0)))
    assert row_multiset(ledger.totals()) == {("web", "en", "v1", 1, 5): 1}


def test_rollup_distinguishes_subtotals_from_null_keys(spark, ledger):
    assert ledger.rollup().collect() == []
    ledger.commit(
        "1",
        build_insert_changes(
            make_df(
                spark, TOKEN_COUNT_SCHEMA, [("a", "en", "v", 1), (None, "en", "v", 2)]
            )
        ),
    )
    assert set(row_multiset(ledger.rollup().drop("tokenizer_version"))) == {
        ("a", "en", False, False, 1, 1),
        (None, "en", False, False, 1, 2),
        ("a", None, False, True, 1, 1),
        (None, None, False, True, 1, 2),
        (None, "en", True, False, 2, 3),
        (None, None, True, True, 2, 3),
    }
