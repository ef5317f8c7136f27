"""UPGRADE detector: the lowest-weighted of the most frequent customers of high-volume merchants.

The ``ranked_chunks`` parameter always holds the materialized result of ``get_top_customers`` or
``summarize_chunks``. All merchants and chunks are evaluated in a single query plan.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.operators.activity import (
    is_top_customer,
    get_merchant_rows,
    get_top_customers,
)
from tillwatch.operators.chunking import Chunks
from tillwatch.operators.joins import HotKeys, Lookup, join_in_tiles
from tillwatch.operators.ledger import CHUNK_MERCHANT_KEYS, with_running_totals
from tillwatch.operators.ordered import (
    explode_range,
    group_sum,
    over_groups,
    place,
    running_sum,
)
from tillwatch.rules import DEFAULT_RULES, UPGRADE, Rules
from tillwatch.session import get_group_row_limit
from tillwatch.workspace import materialize

_CANDIDATE = [*CHUNK_MERCHANT_KEYS, "customer_name", "transaction_count"]
_PICKS = ["weight", "first_pick", "last_pick"]
_RANKS = {"rows_through": running_sum("copies"), "weight_count": group_sum("copies")}


@dataclass(frozen=True)
class Weights:
    """The importance table, aggregated to a row count (``copies``) per key and weight.

    Duplicate weights are common, so pre-aggregating reduces a heavily skewed customer to a few
    rows before it is joined to every chunk and merchant where it is a top customer.

    Attributes:
        counts: the aggregated rows, including each key's cumulative row count in weight order
            (``rows_through``) and total row count (``weight_count``).
        keys: the join keys between the counts and the top customers.
        most_per_key: the maximum number of distinct weights for any key.
    """

    counts: DataFrame
    keys: list[str]
    most_per_key: int

    @classmethod
    def of(cls, importance: DataFrame, by_merchant: bool = False) -> "Weights":
        """Count weights per customer, or per customer and target merchant if ``by_merchant``.

        Raises:
            MissingColumnsError: if the table lacks a required column.
        """
        keys = ["customer_name", "merchant_id"] if by_merchant else ["customer_name"]
        weights_df = (
            schemas.conform_to_schema(
                importance,
                schemas.IMPORTANCE_SCHEMA,
                schemas.IMPORTANCE_FILE_LAYOUT.name,
            )
            .withColumnsRenamed({"source": "customer_name", "target": "merchant_id"})
            .select(*keys, "weight")
            .dropna(subset=keys)
        )
        max_group_rows = None
        if not HotKeys(weights_df, keys).sizes:
            # Every key fits in one task, so the aggregation and the ranking can share a shuffle.
            weights_df, max_group_rows = weights_df.repartition(
                *keys
            ), get_group_row_limit(weights_df.sparkSession)
        counts_df = weights_df.groupBy(*keys, "weight").agg(
            F.count("*").alias("copies")
        )
        measures = _RANKS | {"weight_no": place()}
        ranked_df = materialize(
            over_groups(counts_df, keys, ["weight"], measures, max_group_rows)
        )
        return cls(
            ranked_df.drop("weight_no"),
            keys,
            ranked_df.agg(F.max("weight_no")).first()[0] or 0,
        )


def build_ledger_from_ranked(
    ranked_chunks: Chunks, prior_totals: DataFrame, rules: Rules
) -> DataFrame:
    """Build the merchant ledger from the ranked customers instead of the payments."""
    counts_df = get_merchant_rows(ranked_chunks.rows).select(
        *CHUNK_MERCHANT_KEYS, "chunk_count"
    )
    return with_running_totals(
        counts_df, prior_totals, rules, chunk_count=ranked_chunks.count
    )


def prefilter_eligible_merchants(
    ranked_chunks: Chunks, prior_totals: DataFrame, rules: Rules
) -> Chunks:
    """Prefilter the ranked customers to a superset of the merchants eligible after the last chunk.

    Totals never decrease, so no other merchant is eligible in any chunk or needs running totals.
    """
    counts_df = get_merchant_rows(ranked_chunks.rows).select(
        "merchant_id", "chunk_count"
    )
    totals_df = (
        counts_df.union(prior_totals.select("merchant_id", "total_transactions"))
        .groupBy("merchant_id")
        .agg(F.sum("chunk_count").alias("total"))
    )
    eligible_lookup = Lookup.of(
        totals_df.filter(rules.is_busy(F.col("total"))).drop("total"), ["merchant_id"]
    )
    return replace(ranked_chunks, rows=eligible_lookup.narrow(ranked_chunks.rows))


def get_eligible_top_customers(
    ranked_chunks: Chunks, ledger: DataFrame, rules: Rules
) -> Chunks:
    """Return the top customers of the merchants that the ledger marks eligible in each chunk.

    Eligibility is permanent, so the join only needs each merchant's first eligible chunk.
    """
    first_eligible_df = (
        ledger.filter("eligible")
        .groupBy("merchant_id")
        .agg(F.min("chunk_seq").alias("since"))
    )
    top_customers_df = ranked_chunks.rows.filter(is_top_customer(rules)).select(
        *CHUNK_MERCHANT_KEYS,
        "place",
        "customer_name",
        "transaction_count",
        "customer_count"
    )
    joined_df = Lookup.of(first_eligible_df, ["merchant_id"]).attach(
        top_customers_df, spread_by="customer_name"
    )
    return replace(
        ranked_chunks, rows=joined_df.filter("chunk_seq >= since").drop("since")
    )


def get_upgrade_candidates(
    chunks: Chunks, prior_totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> Chunks:
    """Return each merchant's top customers for every chunk in which the merchant is eligible."""
    ranked_chunks = replace(chunks, rows=materialize(get_top_customers(chunks, rules)))
    return get_eligible_top_customers(
        ranked_chunks,
        build_ledger_from_ranked(ranked_chunks, prior_totals, rules),
        rules,
    )


def select_upgrade_picks(
    candidates: Chunks, weights: Weights, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one detection for each of the candidates' lowest-weighted importance rows.

    A customer can be selected for several of its rows; ``pick_no`` distinguishes the picks.
    """
    sole_df, competing_candidates = _split_sole_candidates(candidates, rules)
    lowest_per_key_df = _filter_bottom_percentile(weights.counts, rules).select(
        *weights.keys, *_PICKS
    )
    pick_ranges_df = (
        _select_lowest_weights(competing_candidates, weights, rules)
        .unionByName(join_in_tiles(sole_df, lowest_per_key_df, weights.keys))
        .drop("transaction_count")
    )
    first_pick = F.col("first_pick")
    last_pick = F.col("last_pick")
    picks_df = explode_range(
        pick_ranges_df, first_pick, last_pick, "pick_no", candidates.tasks
    )
    return picks_df.select(
        *CHUNK_MERCHANT_KEYS, "pick_no", "customer_name", "weight", *UPGRADE.tags()
    )


def get_picked_customers(
    candidates: Chunks, weights: Weights, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``select_upgrade_picks`` customers with their pick count per chunk and merchant."""
    sole_df, competing_candidates = _split_sole_candidates(candidates, rules)
    picks_per_key_df = (
        _filter_bottom_percentile(weights.counts, rules)
        .filter("first_pick = 1")
        .select(
            *weights.keys, rules.share_of(F.col("weight_count")).alias("rows_taken")
        )
    )
    return (
        _select_lowest_weights(competing_candidates, weights, rules)
        .groupBy(*_CANDIDATE)
        .agg(F.sum(F.col("last_pick") - F.col("first_pick") + 1).alias("rows_taken"))
        .unionByName(join_in_tiles(sole_df, picks_per_key_df, weights.keys))
        .withColumnRenamed("transaction_count", "payment_count")
    )


def compute_upgrade_cutoffs(
    candidates: Chunks, importance: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the total and selected customers and weights per chunk and eligible merchant."""
    by_customer = importance.dropna(subset=["source"]).groupBy(
        F.col("source").alias("customer_name")
    )
    top_customers_df = candidates.rows.withColumn(
        "group", F.xxhash64(*CHUNK_MERCHANT_KEYS)
    )
    weight_count = F.zeroifnull(F.sum("count"))
    return (
        Lookup.of(by_customer.count(), ["customer_name"])
        .attach(top_customers_df, spread_by="group", how="left")
        .groupBy(*CHUNK_MERCHANT_KEYS, "customer_count")
        .agg(
            F.count("*").alias("top_count"),
            weight_count.alias("weight_count"),
            F.least(weight_count, rules.share_of(weight_count)).alias("bottom_count"),
        )
    )


def _split_sole_candidates(
    candidates: Chunks, rules: Rules
) -> tuple[DataFrame, Chunks]:
    """Split candidates into sole (the only one for their chunk and merchant) and competing.

    A sole candidate's picks are always the bottom percentile of its own weights. Only competing
    candidates are re-ranked per chunk and merchant, and there is at most one of those per
    ``one_in`` payments.
    """
    is_sole = rules.share_of(F.col("customer_count")) == 1
    competing_candidates = replace(candidates, rows=candidates.rows.filter(~is_sole))
    return candidates.rows.filter(is_sole).select(*_CANDIDATE), competing_candidates


def _select_lowest_weights(
    candidates: Chunks, weights: Weights, rules: Rules
) -> DataFrame:
    """Rank the candidates' weights per chunk and merchant, and keep the bottom percentile."""
    max_candidates = (
        None if candidates.max_rows is None else candidates.max_rows // rules.one_in + 1
    )
    candidate_lookup = Lookup.of(candidates.rows.select(*_CANDIDATE), weights.keys)
    counts_df = candidate_lookup.narrow(weights.counts.drop(*_RANKS))
    ranked_df = over_groups(
        join_in_tiles(candidate_lookup.table, counts_df, weights.keys),
        by=["merchant_id", "chunk_seq"],
        order=["weight", "customer_name"],
        measures=_RANKS,
        largest_group=(
            None if max_candidates is None else max_candidates * weights.most_per_key
        ),
    )
    return _filter_bottom_percentile(ranked_df, rules).select(*_CANDIDATE, *_PICKS)


def _filter_bottom_percentile(ranked_df: DataFrame, rules: Rules) -> DataFrame:
    """Filter ranked weights to the bottom percentile and add each row's range of pick numbers."""
    first_pick = F.col("rows_through") - F.col("copies") + 1
    last_pick = F.least(F.col("rows_through"), rules.share_of(F.col("weight_count")))
    filtered_df = ranked_df.filter(
        (first_pick <= last_pick) & (F.col("customer_name") != "")
    )
    return filtered_df.withColumns({"first_pick": first_pick, "last_pick": last_pick})
