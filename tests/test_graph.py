"""Tests comparing graph algorithms and market basket analysis with brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import (
    row_multiset,
    importance,
    collect_as_dict,
    paid,
    payments,
    check_concurrently,
)
from tillwatch.graph import fraud, loyalty, markets, standing
from tillwatch.operators import baskets


def generate_importance_rows():
    """Generate sparse edges with a hub, a chain, duplicates, invalid weights and IDs shared across node types."""
    rng = random.Random(5)
    weights = [0.1, 0.5, 0.9, 1.0] * 4 + [None, 0.0, -1.0, 2.0, math.nan, math.inf]
    ids = [str(i) for i in range(150)] + [None, ""]
    rows = [(rng.choice(ids), rng.choice(ids), rng.choice(weights)) for _ in range(160)]
    rows += [(f"fan {i}", "hub", 0.3) for i in range(120)]
    rows = [(*row, None, rng.choice([1, 1, 0, None])) for row in rows + rows[:20]]
    return rows + [
        ("short cut", "far end", 0.1, None, 1),
        ("short cut", "chain 0", 1.0, None, 0),
    ]


def chain(length, flag):
    rows = [
        (f"link {n}", f"chain {n + offset}") for n in range(length) for offset in (0, 1)
    ]
    return [
        (*row, 0.99, None, flag) for row in [*rows, (f"link {length - 1}", "far end")]
    ]


def links(rows, predicate):
    """Yield weighted edges in both directions for rows that have both endpoints and match the predicate."""
    for source, target, weight, _, flag in rows:
        if (
            source
            and target
            and predicate(math.nan if weight is None else weight, flag)
        ):
            yield ("customer", source), ("merchant", target), weight
            yield ("merchant", target), ("customer", source), weight


def collect_by_node(df, *columns):
    rows = list(row_multiset(df, "node_type", "node_id", *columns).elements())
    values_by_node = {row[:2]: row[2:] if len(columns) > 1 else row[2] for row in rows}
    assert len(values_by_node) == len(rows)
    return values_by_node


def test_importance_rank_matches_twenty_pagerank_iterations(session):
    adjacency = defaultdict(Counter)
    for node, neighbour, weight in links(
        generate_importance_rows(), lambda weight, _: 0 < weight < math.inf
    ):
        adjacency[node][neighbour] += weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        contribs = {
            node: scores[node] / weights.total() for node, weights in adjacency.items()
        }
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(contribs[src] * weights[src] for src in weights)
            for node, weights in adjacency.items()
        }
    ranks_df = standing.importance_rank(importance(session, generate_importance_rows()))
    assert collect_by_node(ranks_df, "score") == pytest.approx(scores, rel=1e-9)
    assert collect_by_node(ranks_df, "link_count") == {
        node: len(weights) for node, weights in adjacency.items()
    }


def test_fraud_rings_match_connected_components(session):
    rows = generate_importance_rows() + chain(60, flag=1)
    components = {}
    for node, neighbour, _ in links(rows, lambda _, flag: flag == 1):
        merged = components.get(node, {node}) | components.get(neighbour, {neighbour})
        components |= dict.fromkeys(merged, merged)
    sizes = {
        node: Counter(node_type for node_type, _ in members)
        for node, members in components.items()
    }
    rings_df = fraud.fraud_rings(importance(session, rows))
    assert collect_by_node(rings_df, "ring_id", "ring_customers", "ring_merchants") == {
        node: (min(components[node])[1], size["customer"], size["merchant"])
        for node, size in sizes.items()
    }


def test_fraud_exposure_uses_max_product_path_regardless_of_length(session):
    rows = generate_importance_rows() + chain(3, flag=0)
    edges = list(links(rows, lambda weight, _: 0 < weight <= 1))
    flagged_edges = links(rows, lambda weight, flag: 0 < weight <= 1 and flag == 1)
    flagged = {node for node, _, _ in flagged_edges if node[0] == "customer"}
    exposure = dict.fromkeys(flagged, 1.0)
    for _ in edges:
        for node, neighbour, weight in edges:
            if node in exposure:
                exposure[neighbour] = max(
                    exposure.get(neighbour, 0), exposure[node] * weight
                )

    exposure_df = fraud.fraud_exposure(importance(session, rows))
    assert exposure["merchant", "far end"] > 0.9
    assert collect_by_node(exposure_df, "exposure") == pytest.approx(
        exposure, rel=1e-12
    )
    assert collect_by_node(exposure_df, "flagged") == {
        node: node in flagged for node in exposure
    }


def test_loyal_core_matches_k_core(session):
    rng = random.Random(2)
    payment_counts = {
        (str(rng.randrange(70)), str(rng.randrange(25))): 3 for _ in range(380)
    }
    payment_counts |= {(str(i), "hub"): rng.choice([2, 3, 3, 3, 4]) for i in range(80)}
    neighbours = defaultdict(set)
    for (customer, merchant), count in payment_counts.items():
        if count >= 3:
            neighbours["customer", customer].add(("merchant", merchant))
            neighbours["merchant", merchant].add(("customer", customer))
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < 5
    }:
        core -= low_degree_nodes

    rows = [row for pair, count in payment_counts.items() for row in paid(count, *pair)]
    core_df = loyalty.loyal_core(
        payments(session, rows + paid(3, "", "hub") + paid(3, "1", None))
    )
    assert 0 < len(core) < len(neighbours)
    assert collect_by_node(core_df, "link_count", "core_links") == {
        node: (len(neighbours[node]), len(neighbours[node] & core)) for node in core
    }


def test_local_markets_recovers_planted_communities_despite_hub_merchant(session):
    rng = random.Random(4)
    rows = paid(1, "chain only", "chain")
    for town in "abcd":
        for i in range(60):
            local_shops = [f"{town} shop {shop}" for shop in rng.sample(range(12), 4)]
            noise_shops = [f"{rng.choice('abcd')} shop 0"] * (i % 10 == 0)
            for merchant in [*local_shops, *noise_shops, "chain", "chain", "chain"]:
                rows += paid(1, f"{town} {i}", merchant)
    markets_df = markets.local_markets(payments(session, rows))
    communities = collect_as_dict(markets_df, "node_id", "community_id")
    assert len(communities) == 4 * (60 + 12) + 2
    assert communities.pop("chain only") == communities.pop("chain") is not None
    assert communities == {node_id: f"{node_id[0]} shop 0" for node_id in communities}
    assert collect_as_dict(markets_df, "node_id", "inside_share")["chain"] < 0.3


def test_label_propagation_runs_until_convergence(spark):
    # Each merchant's heaviest edge leads to the next one on the path, so propagation takes 23 iterations.
    rows = [
        row
        for i in range(23)
        for row in paid(2 * i + 1, f"C{i}", f"M{i:02}")
        + paid(2 * i + 2, f"C{i}", f"M{i + 1:02}")
    ]
    assert set(
        row_multiset(markets.local_markets(payments(spark, rows)), "community_id")
    ) == {("M00",)}


def test_label_propagation_sends_no_updates_for_unchanged_customers(spark, monkeypatch):
    rows = [row for i in range(200) for row in paid(1, f"settled {i}", "town shop")]
    for position in range(5):
        rows += paid(2 * position + 1, f"C{position}", f"M{position}")
        rows += paid(2 * position + 2, f"C{position}", f"M{position + 1}")
    original_apply = markets._Propagation._apply
    update_counts = []

    def count_and_apply(propagation, changes_df):
        update_counts.append(changes_df.count())
        return original_apply(propagation, changes_df)

    monkeypatch.setattr(markets._Propagation, "_apply", count_and_apply)
    assert markets.local_markets(payments(spark, rows)).count() == 212
    assert update_counts[0] == 210 and 0 < max(update_counts[1:]) <= 20


def customers_by_merchant():
    """Generate customer sets per merchant from baskets of varying size, a few containing every merchant."""
    rng = random.Random(6)
    customers = defaultdict(set)
    for i in range(150):
        for merchant in rng.sample(range(16), 16 if i < 7 else rng.randrange(1, 9)):
            customers[f"M{merchant}"].add(f"C{i}")
    return dict(sorted(customers.items()))


def basket_payments(spark):
    pairs = [
        (name, merchant)
        for merchant, names in customers_by_merchant().items()
        for name in names
    ]
    pairs += [("", "M0"), (None, "M0"), ("C0", ""), ("C0", None), *pairs[:50]]
    return payments(spark, [row for pair in pairs for row in paid(1, *pair)])


def test_merchant_overlap_is_exact_for_any_wide_basket_threshold(session):
    def check_overlap(case):
        min_shared, wide_threshold = case
        overlap_df = baskets.compute_merchant_overlap(
            basket_payments(session), min_shared, wide_threshold
        )
        assert row_multiset(overlap_df) == Counter(
            (
                a,
                b,
                len(set_a & set_b),
                len(set_a),
                len(set_b),
                len(set_a & set_b) / len(set_a | set_b),
            )
            for (a, set_a), (b, set_b) in combinations(
                customers_by_merchant().items(), 2
            )
            if len(set_a & set_b) >= min_shared
        ), case

    check_concurrently(session, check_overlap, [(20, 100), (20, 10), (20, 3), (1, 3)])


def test_association_rules_match_brute_force(session):
    customers, expected = customers_by_merchant(), {}
    for a, b in combinations(customers, 2):
        shared = customers[a] & customers[b]
        for consequent in customers.keys() - {a, b}:
            support = len(shared & customers[consequent])
            if support >= 12 and 2 * support >= len(shared):
                expected[a, b, consequent, support] = (
                    support / len(shared) / (len(customers[consequent]) / 150)
                )
    rules_df = baskets.mine_association_rules(
        basket_payments(session), min_customers=5, min_percent=8
    )
    assert expected
    assert {rule[:4]: rule[-1] for rule in row_multiset(rules_df)} == pytest.approx(
        expected
    )


def test_empty_input_returns_no_nodes(spark):
    empty_importance_df = importance(spark)
    empty_payments_df = payments(spark, [])
    assert standing.importance_rank(empty_importance_df, iterations=2).isEmpty()
    assert fraud.fraud_rings(empty_importance_df).isEmpty()
    assert fraud.fraud_exposure(empty_importance_df).isEmpty()
    assert loyalty.loyal_core(empty_payments_df).isEmpty()
    assert markets.local_markets(empty_payments_df).isEmpty()
