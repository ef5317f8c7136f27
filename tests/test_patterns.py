"""Tests for the three pattern detectors at their thresholds and against a brute-force reference."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from unittest import mock

import pytest

from tests.support import (
    row_multiset,
    importance,
    collect_as_dict,
    opening,
    paid,
    payments,
    physical_plan,
)
from tillwatch.operators import activity, ledger, patterns, small_ticket, upgrade
from tillwatch.operators.chunking import Chunks, as_one_chunk, split_into_chunks
from tillwatch.rules import Rules
from tillwatch.schemas import MissingColumnsError
from tillwatch.sources.sample import Sample


def distinct_customer_payments(count, merchant, gender=None):
    """Return one payment row for each of `count` distinct customers."""
    customers = [f"{gender or 'C'}{i:03d}" for i in range(count)]
    return [
        row
        for customer in customers
        for row in paid(1, customer, merchant, gender=gender)
    ]


def test_child_pattern_requires_50_payments_and_mean_below_30(spark):
    rows = (
        paid(50, "just", amount=29.99)
        + paid(49, "too few", amount=1.0)
        + paid(25, "mean of 30", amount=29.9)
        + paid(25, "mean of 30", amount=30.1)
        + paid(49, "one amount", amount=None)
        + paid(1, "one amount", amount=-2.0)
        + paid(50, "no amount", amount=float("nan"))
        + paid(50, "rounds up", amount=29.995)
        + paid(50, None, amount=0.0)
    )
    result = patterns.detect_small_ticket(as_one_chunk(payments(spark, rows)))
    assert collect_as_dict(result, "customer_name", "avg_amount") == pytest.approx(
        {"just": 29.99, "one amount": -2.0, None: 0.0}
    )


def test_dei_pattern_requires_over_100_female_customers_and_male_majority(spark):
    rows = []
    for merchant, females, males in [
        ("just", 101, 102),
        ("few", 100, 300),
        ("even", 101, 101),
    ]:
        rows += 2 * distinct_customer_payments(
            females, merchant, "F"
        ) + distinct_customer_payments(males, merchant, "M")
    rows += paid(1, "odd", "few", gender="f") + paid(1, None, "few", gender="F")
    rows += distinct_customer_payments(101, "both", "F") + distinct_customer_payments(
        101, "both", "M"
    )
    rows += paid(1, "F000", "both", gender="M")
    result = patterns.detect_gender_gap(as_one_chunk(payments(spark, rows)))
    assert set(
        row_multiset(
            result, "merchant_id", "female_count", "male_count", "customer_name"
        )
    ) == {
        ("just", 101, 102, ""),
        ("both", 101, 102, ""),
    }


def test_merchant_becomes_eligible_at_10001st_payment(spark):
    rows = (
        paid(3, merchant="crosses") + paid(2, merchant="stays") + paid(1, merchant=None)
    )
    chunks = split_into_chunks(payments(spark, rows), chunk_size=2)
    opening_totals = opening(
        spark, crosses=9_998, stays=9_998, idle=10_001, unknown=None
    )
    assert set(row_multiset(ledger.build_merchant_ledger(chunks, opening_totals))) == {
        (0, "crosses", 2, 10_000, False),
        (1, "crosses", 1, 10_001, True),
        (1, "stays", 1, 9_999, False),
        (2, "stays", 1, 10_000, False),
    }
    assert set(row_multiset(ledger.get_eligible_merchants(chunks, opening_totals))) == {
        ("crosses", 9_998, 10_001, 6, 1),
        ("idle", 10_001, 10_001, None, None),
    }


def test_top_customer_count_is_one_percent_rounded_down_but_at_least_one(session):
    top_counts = {1: 1, 99: 1, 100: 1, 199: 1, 200: 2, 301: 3}
    rows = [
        row
        for size in top_counts
        for row in distinct_customer_payments(size, str(size))
    ]
    top_df = activity.get_top_customers(as_one_chunk(payments(session, rows)))
    assert set(row_multiset(top_df, "customer_count", "customer_name")) == {
        (size, f"C{i:03d}")
        for size, top_count in top_counts.items()
        for i in range(top_count)
    }


def test_upgrade_selects_lowest_weight_rows_of_top_customers(session):
    rows = distinct_customer_payments(200, "M") + paid(1, "C007") + paid(1, "C008")
    rows += (
        paid(1, "", "nameless") + paid(1, "unrated", "other") + paid(1, "C007", "quiet")
    )
    weight_rows = [("C007", "elsewhere", 0.2)] * 2 + [
        ("C008", None, None),
        ("C008", "M", 0.2),
    ]
    weight_rows += [("C008", "M", float("nan"))] * 296 + [
        ("C001", "M", 0.0),
        ("", "M", 0.0),
    ]
    candidates = upgrade.get_upgrade_candidates(
        as_one_chunk(payments(session, rows)),
        opening(session, M=10_000, nameless=10_000, other=10_000),
    )
    picks = upgrade.select_upgrade_picks(
        candidates, upgrade.Weights.of(importance(session, weight_rows))
    )
    assert sorted(
        row_multiset(
            picks, "merchant_id", "pick_no", "customer_name", "weight"
        ).elements()
    ) == [
        ("M", 1, "C008", None),
        ("M", 2, "C007", 0.2),
        ("M", 3, "C007", 0.2),
    ]


def test_single_candidate_skips_per_chunk_ranking(session):
    chunks = split_into_chunks(payments(session, paid(4)), chunk_size=1)
    candidates = upgrade.get_upgrade_candidates(chunks, opening(session, M=9_999))
    weight_rows = [("C", "M", None)] + [("C", "M", float(i // 5)) for i in range(300)]
    weights = upgrade.Weights.of(importance(session, weight_rows))
    with mock.patch.object(
        upgrade, "over_groups", wraps=upgrade.over_groups
    ) as over_groups_spy:
        picks = upgrade.select_upgrade_picks(candidates, weights)
        customers = upgrade.get_picked_customers(candidates, weights)
    assert all(call.args[0].isEmpty() for call in over_groups_spy.call_args_list)
    assert row_multiset(picks, "chunk_seq", "pick_no", "weight") == Counter(
        (chunk, *pick)
        for chunk in (1, 2, 3)
        for pick in [(1, None), (2, 0.0), (3, 0.0)]
    )
    assert row_multiset(customers, "chunk_seq", "rows_taken") == {
        (1, 3): 1,
        (2, 3): 1,
        (3, 3): 1,
    }


def test_sliding_window_detects_burst_across_chunk_boundary(spark):
    rows = paid(30, "filler") + paid(52, "split", amount=1.0) + paid(38, "filler")
    rows += paid(50, "whole", amount=1.0)
    rows += (
        paid(1, "too slow", amount=1.0)
        + paid(11, "filler")
        + paid(49, "too slow", amount=1.0)
    )
    result = small_ticket.detect_in_sliding_window(payments(spark, rows), span=60)
    assert set(row_multiset(result)) == {
        ("split", "M", 3 * 79, 3, False),
        ("whole", "M", 3 * 169, 1, True),
    }


def test_missing_columns_raise_when_strict_and_return_empty_otherwise(spark):
    payments_df = payments(spark, paid(50, amount=1.0))
    inputs = (payments_df.drop("gender", "age"), importance(spark), opening(spark))
    with pytest.raises(MissingColumnsError, match="age, gender"):
        patterns.detect_as_one_chunk(*inputs)
    assert patterns.detect_as_one_chunk(*inputs, strict=False).isEmpty()
    with pytest.raises(MissingColumnsError, match="weight"):
        patterns.detect_as_one_chunk(
            payments_df, importance(spark).drop("weight"), opening(spark)
        )


def test_all_patterns_match_brute_force_reference(session):
    generator = Sample(
        rows=4_000,
        customers=60,
        merchants=8,
        hot_customers=5,
        hot_merchants=2,
        hot_merchant_rows=1_500,
        hot_customer_rows=600,
        small_amount_rows=900,
        male_rows=300,
    )
    rules = Rules(busy_above=250, one_in=10, min_payments=12, females_above=20)
    df = generator.payments(session)
    importance_df = generator.importance(session)
    result = patterns.detect_all(
        split_into_chunks(df, 700), importance_df, opening(session), rules
    )

    rows_by_chunk_merchant = defaultdict(list)
    totals = Counter()
    expected = Counter()
    for row in df.collect():
        rows_by_chunk_merchant[row.row_no // 700, row.merchant].append(row)
    weights = sorted((row.weight, row.source) for row in importance_df.collect())
    for (chunk_seq, merchant), group in sorted(rows_by_chunk_merchant.items()):
        totals[merchant] += len(group)
        for action, customer in brute_force_actions(
            group, totals[merchant], weights, rules
        ):
            expected[chunk_seq, action, customer, merchant] += 1

    assert {action for _, action, _, _ in expected} == {
        "UPGRADE",
        "CHILD",
        "DEI-NEEDED",
    }
    assert row_multiset(result.detections.drop("pattern_id", "pick_no")) == expected


def brute_force_actions(rows, running_total, weights, rules):
    """Yield the expected (action, customer) pairs for one merchant's payments in one chunk."""
    counts = Counter(row.customer for row in rows)
    if running_total > rules.busy_above:
        ranked = sorted(counts, key=lambda customer: (-counts[customer], customer))
        top_customers = ranked[: max(1, len(ranked) // rules.one_in)]
        sources = [source for _, source in weights if source in top_customers]
        for source in sources[: max(1, len(sources) // rules.one_in)]:
            yield "UPGRADE", source
    for customer, count in counts.items():
        total_amount = sum(
            Decimal(repr(row.amount)) for row in rows if row.customer == customer
        )
        if count >= rules.min_payments and total_amount / count < rules.mean_below:
            yield "CHILD", customer
    males, females = (
        len({row.customer for row in rows if row.gender == code}) for code in "MF"
    )
    if rules.females_above < females < males:
        yield "DEI-NEEDED", ""


def test_prefilter_keeps_only_merchants_with_final_total_above_threshold(spark):
    rules = Rules(busy_above=4)
    counts = {"grows": 5, "at the line": 4, "known": 1, "small": 1}
    rows = [
        row
        for name, count in counts.items()
        for row in distinct_customer_payments(count, name)
    ]
    summary = patterns.materialize_chunk_summary(
        split_into_chunks(payments(spark, rows), 3), rules
    )
    eligible = upgrade.prefilter_eligible_merchants(
        summary, opening(spark, known=4, small=None), rules
    )
    assert set(row_multiset(eligible.rows, "merchant_id", "chunk_seq")) == {
        ("grows", 0),
        ("grows", 1),
        ("known", 3),
    }


def test_partition_aligned_chunks_produce_same_summary_without_shuffle(spark):
    rng = random.Random(8)
    rules = Rules(one_in=2, min_payments=3)
    names = [None, "", "a", "B", "é", "z"]
    amounts = [None, 0.005, -4.5, 29.99, 9e12, 1e20]
    choices = {
        "customer": names,
        "merchant": names,
        "amount": amounts,
        "gender": [*"MFU", None],
    }
    rows = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(400)
    ]
    rows += paid(21_000, "beyond 64 bits", amount=9e12)
    df = (
        payments(spark, rows)
        .coalesce(1)
        .selectExpr("*", "least(row_no div 450, 3) chunk_seq")
    )
    shuffled, map_side = (
        activity.summarize_chunks(Chunks(df, 4, len(rows), partition_aligned), rules)
        for partition_aligned in (False, True)
    )
    assert (
        row_multiset(map_side) == row_multiset(shuffled)
        and map_side.dtypes == shuffled.dtypes
    )
    assert "Exchange" not in physical_plan(map_side)
