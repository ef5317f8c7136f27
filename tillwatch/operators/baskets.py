"""Market basket analysis: customer overlap between merchants and association rules.

``edges`` always refers to a DataFrame of distinct ``customer`` and ``merchant`` pairs.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.text import is_non_empty
from tillwatch.operators.joins import Lookup, join_in_tiles
from tillwatch.workspace import materialize

# Baskets with more merchants than this are "wide": too expensive to generate candidate pairs from.
WIDE_BASKET_THRESHOLD = 128

LINK_KEYS = ["customer", "merchant"]
MERCHANT_PAIR_KEYS = ["merchant_a", "merchant_b"]


def compute_merchant_overlap(
    payments: DataFrame,
    min_shared: int = 20,
    wide_threshold: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Compute the Jaccard index of merchant pairs sharing at least ``min_shared`` customers."""
    pairs = find_overlapping_pairs(_links(payments), min_shared, wide_threshold)
    union_size = F.col("customers_a") + F.col("customers_b") - F.col("shared_customers")
    return pairs.withColumn("jaccard", F.col("shared_customers") / union_size)


def find_overlapping_pairs(
    edges: DataFrame, min_shared: int, wide_threshold: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return merchant pairs sharing at least ``min_shared`` customers, with exact counts.

    This is an overlap join with a prefix filter. Each merchant's suffix holds its customers with
    the widest baskets, but fewer than ``min_shared`` of them, so every qualifying pair still shares
    a customer in both prefixes. A customer who pays all merchants therefore generates no candidate
    pairs, and is only looked up to verify the candidates generated by other customers.
    """
    customer_counts = edges.groupBy("merchant").agg(F.count("*").alias("customers"))
    frequent = Lookup.of(
        customer_counts.filter(F.col("customers") >= min_shared), ["merchant"]
    )
    edges = materialize(frequent.attach(edges, spread_by="customer", how="left_semi"))

    wide_baskets = (
        edges.groupBy("customer").count().filter(F.col("count") > wide_threshold)
    )
    wide_customers = Lookup.of(wide_baskets, ["customer"])
    if wide_customers.table.isEmpty():
        pairs = _generate_candidate_pairs(
            edges.withColumn("aside", F.lit(0)), min_shared
        )
    else:
        wide_edges = Lookup.of(
            wide_customers.attach(edges, spread_by="merchant"), LINK_KEYS
        )
        suffixes = materialize(
            _get_largest_basket_customers(wide_edges.table, min_shared - 1)
        )
        sizes = suffixes.groupBy("merchant").agg(F.max("place").alias("aside"))
        with_sizes = Lookup.of(sizes, ["merchant"]).attach(
            edges, spread_by="customer", how="left"
        )
        prefixes = with_sizes.join(suffixes, LINK_KEYS, "left_anti").fillna(
            {"aside": 0}
        )
        candidates = _generate_candidate_pairs(materialize(prefixes), min_shared)
        pairs = _add_suffix_overlap(materialize(candidates), suffixes, wide_edges)
    pairs = materialize(pairs.filter(F.col("shared_customers") >= min_shared))

    with_counts = _join_to_both_merchants(pairs, frequent, "customers")
    return with_counts.select(
        *MERCHANT_PAIR_KEYS, "shared_customers", "customers_a", "customers_b"
    )


def mine_association_rules(
    payments: DataFrame,
    min_customers: int = 20,
    min_percent: float = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine rules "customers of ``merchant_a`` and ``merchant_b`` also pay ``then_merchant``".

    A rule's support must reach both ``min_customers`` and ``min_percent`` of all customers.
    """
    edges = _links(payments)
    customer_count = edges.select("customer").distinct().count()
    min_support = max(min_customers, math.ceil(customer_count * min_percent / 100))
    pairs = materialize(find_overlapping_pairs(edges, min_support))

    rule_columns = [*MERCHANT_PAIR_KEYS, "then_merchant"]
    candidate_rules = [
        F.struct(
            *[
                F.col(merchant).alias(role)
                for merchant, role in zip(order, rule_columns)
            ]
        )
        for order in ("abc", "acb", "bca")
    ]
    rules = materialize(
        _find_frequent_triples(edges, pairs, min_support)
        .select(F.inline(F.array(*candidate_rules)), "support_count")
        .join(pairs, MERCHANT_PAIR_KEYS)
        .withColumn("confidence", F.col("support_count") / F.col("shared_customers"))
        .filter(F.col("confidence") >= min_confidence)
    )
    counts_a, counts_b = (
        pairs.select(f"merchant_{side}", f"customers_{side}") for side in "ab"
    )
    consequent_support = (
        counts_a.union(counts_b).distinct().toDF("then_merchant", "then_customers")
    )
    lift = F.col("confidence") / (F.col("then_customers") / customer_count)
    return (
        Lookup.of(consequent_support, ["then_merchant"])
        .attach(rules, spread_by="merchant_a")
        .select(*rule_columns, "support_count", "confidence", lift.alias("lift"))
    )


def _links(payments: DataFrame) -> DataFrame:
    valid_payments = payments.filter(
        is_non_empty("customer") & is_non_empty("merchant")
    )
    return materialize(valid_payments.select("customer", "merchant").distinct())


def _get_largest_basket_customers(wide_edges: DataFrame, top_k: int) -> DataFrame:
    """Return each merchant's top customers by basket size. Spark applies top-k before shuffling."""
    by_basket_size = Window.partitionBy("merchant").orderBy(F.desc("count"), "customer")
    ranked = wide_edges.select(
        *LINK_KEYS, F.row_number().over(by_basket_size).alias("place")
    )
    return ranked.filter(F.col("place") <= top_k)


def _generate_candidate_pairs(edges: DataFrame, min_shared: int) -> DataFrame:
    """Count the prefix overlap of each merchant pair, with partial aggregation before the shuffle.

    A pair is kept if suffix customers could bring it to ``min_shared``. They add at most the
    smaller suffix size (``aside``): a merchant below the size cap has no other wide customers.
    """
    left, right = (
        edges.withColumnsRenamed(
            {"merchant": f"merchant_{side}", "aside": f"aside_{side}"}
        )
        for side in "ab"
    )
    max_suffix_overlap = F.max(F.least("aside_a", "aside_b")).alias("most_added")
    return (
        join_in_tiles(left, right, ["customer"])
        .filter(F.col("merchant_a") < F.col("merchant_b"))
        .groupBy(*MERCHANT_PAIR_KEYS)
        .agg(F.count("*").alias("shared_customers"), max_suffix_overlap)
        .filter(F.col("shared_customers") + F.col("most_added") >= min_shared)
        .drop("most_added")
    )


def _add_suffix_overlap(
    pairs: DataFrame, suffixes: DataFrame, wide_edges: Lookup
) -> DataFrame:
    """Add to ``shared_customers`` the customers in either suffix who paid both merchants."""
    suffix_lists = suffixes.groupBy("merchant").agg(
        F.collect_list("customer").alias("aside")
    )
    suffix_union = F.array_distinct(
        F.flatten(F.array_compact(F.array("aside_a", "aside_b")))
    )
    probes = _join_to_both_merchants(
        pairs, Lookup.of(suffix_lists, ["merchant"]), "aside"
    ).select(*MERCHANT_PAIR_KEYS, F.explode(suffix_union).alias("customer"))
    for side, other in (MERCHANT_PAIR_KEYS, MERCHANT_PAIR_KEYS[::-1]):
        probes = wide_edges.attach(
            probes.withColumn("merchant", F.col(side)), other, "left_semi"
        )
    return (
        pairs.union(probes.select(*MERCHANT_PAIR_KEYS, F.lit(1)))
        .groupBy(*MERCHANT_PAIR_KEYS)
        .agg(F.sum("shared_customers").alias("shared_customers"))
    )


def _join_to_both_merchants(
    pairs: DataFrame, merchant_lookup: Lookup, column: str
) -> DataFrame:
    """Look up ``column`` for both merchants of each pair, as ``<column>_a`` and ``<column>_b``."""
    joined = pairs
    for side, other in ("ab", "ba"):
        key = {"merchant": F.col(f"merchant_{side}")}
        joined = merchant_lookup.attach(
            joined.withColumns(key),
            f"merchant_{other}",
            "left",
            like=pairs.withColumns(key),
        ).withColumnRenamed(column, f"{column}_{side}")
    return joined.drop("merchant")


def _find_frequent_triples(
    edges: DataFrame, pairs: DataFrame, min_support: int
) -> DataFrame:
    """Extend frequent pairs to frequent triples ``a < b < c``, with their ``support_count``.

    Baskets are pruned to merchants in frequent pairs, and the minimum support percentage keeps
    that set small. Identical baskets are grouped and processed once.
    """
    merchants = pairs.select(
        F.explode(F.array(*MERCHANT_PAIR_KEYS)).alias("merchant")
    ).distinct()
    itemsets = (
        Lookup.of(merchants, ["merchant"])
        .attach(edges, spread_by="customer", how="left_semi")
        .groupBy("customer")
        .agg(F.sort_array(F.collect_list("merchant")).alias("rest"))
        .filter(F.size("rest") >= 3)
        .groupBy("rest")
        .count()
    )
    grouped = pairs.groupBy(F.col("merchant_a").alias("merchant"))
    adjacency = Lookup.of(
        grouped.agg(F.collect_list("merchant_b").alias("partners")), ["merchant"]
    )
    for item_col in "ab":
        itemsets = (
            adjacency.attach(
                itemsets.withColumn("merchant", F.explode("rest")), spread_by="rest"
            )
            .withColumn("rest", F.array_intersect("rest", "partners"))
            .withColumnRenamed("merchant", item_col)
            .drop("partners")
        )
    return (
        itemsets.withColumn("c", F.explode("rest"))
        .groupBy("a", "b", "c")
        .agg(F.sum("count").alias("support_count"))
        .filter(F.col("support_count") >= min_support)
    )
