"""Tests that approximate aggregations stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import row_multiset
from tillwatch.plans import estimates


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return zip(*table.to_pydict().values())


def finite_values_by_key(rows):
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None and math.isfinite(value):
            values_by_key[key].append(value)
    return {key: sorted(values) for key, values in values_by_key.items()}


def assert_quantile_close(estimate, probability, values):
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect_right(values, estimate)
    assert min_rank <= max_rank
    assert max_rank >= math.floor((probability - 0.001) * len(values))
    assert min_rank <= math.ceil((probability + 0.001) * len(values)) + 1


def assert_counts_close(count_pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in count_pairs]
    assert all(
        error <= (max(0.15 * exact, 5) if exact else 0) for error, exact in errors
    )
    assert sum(error <= max(0.06 * exact, 2) for error, exact in errors) >= 0.99 * len(
        errors
    )


def test_dei_screen_estimates_distinct_customers(spark, data_dir):
    counts, customers = Counter(), defaultdict(set)
    for merchant, gender, customer in read(
        data_dir, "payments", "merchant", "gender", "customer"
    ):
        counts[merchant] += 1
        customers[merchant, gender].add(customer)
    del counts[None]

    rows = row_multiset(estimates.approx_dei_screen(spark, data_dir))
    assert {merchant: count for merchant, count, *_ in rows} == counts
    assert all(
        flagged == (100 < females < males) for _, _, males, females, flagged in rows
    )
    assert_counts_close(
        (estimate, len(customers[merchant, gender] - {None}))
        for merchant, _, *gender_estimates, _ in rows
        for gender, estimate in zip("MF", gender_estimates)
    )


def test_weight_cutoffs_are_within_rank_tolerance(spark, data_dir):
    weights = finite_values_by_key(
        read(data_dir, "customer_importance", "target", "weight")
    )
    rows = row_multiset(estimates.approx_weight_cutoffs(spark, data_dir))
    assert {row[0] for row in rows} == weights.keys() - {None}
    for merchant, count, min_weight, p01, median in rows:
        assert (count, min_weight) == (len(weights[merchant]), weights[merchant][0])
        assert_quantile_close(p01, 0.01, weights[merchant])
        assert_quantile_close(median, 0.5, weights[merchant])


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts = finite_values_by_key(read(data_dir, "payments", "category", "amount"))
    rows = row_multiset(estimates.approx_amount_quantiles(spark, data_dir))
    assert {row[0] for row in rows} == amounts.keys()
    for category, count, small_count, *quantiles in rows:
        assert (count, small_count) == (
            len(amounts[category]),
            bisect.bisect_left(amounts[category], 30),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert_quantile_close(estimate, probability, amounts[category])


def test_frequent_customers_include_heavy_hitters_and_exclude_rare_customers(
    spark, data_dir
):
    pairs = read(data_dir, "payments", "merchant", "customer")
    pair_counts = Counter(pair for pair in pairs if None not in pair)
    totals = Counter(merchant for merchant, _ in pair_counts.elements())
    rows = row_multiset(estimates.approx_frequent_customers(spark, data_dir))
    assert {row[:2] for row in rows} >= {
        pair
        for pair, count in pair_counts.items()
        if 200 <= totals[pair[0]] <= 100 * count
    }
    for merchant, customer, total, estimate in rows:
        assert 200 <= total == totals[merchant] <= 200 * pair_counts[merchant, customer]
        assert abs(estimate - pair_counts[merchant, customer]) <= total / 200


def test_rolling_reach_estimates_daily_weekly_and_cumulative_customers(spark, data_dir):
    visits = defaultdict(lambda: defaultdict(list))
    for merchant, customer, step in read(
        data_dir, "payments", "merchant", "customer", "step"
    ):
        if None not in (merchant, customer, step):
            visits[merchant][step // 24].append(customer)

    def count_distinct_customers(merchant, last_day, window_days):
        daily = visits[merchant]
        return len(
            set().union(
                *[daily[day] for day in daily if 0 <= last_day - day < window_days]
            )
        )

    rows = row_multiset(estimates.approx_rolling_reach(spark, data_dir))
    assert {row[:3] for row in rows} == {
        (merchant, day, len(daily[day]))
        for merchant, daily in visits.items()
        for day in daily
    }
    assert_counts_close(
        (estimate, count_distinct_customers(merchant, day, window_days))
        for merchant, day, _, *window_estimates in rows
        for window_days, estimate in zip((1, 7, math.inf), window_estimates)
    )
