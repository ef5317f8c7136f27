"""CHILD rule analysis: supporting payments, threshold sweeps and misses at chunk boundaries."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_div, money, indicator, total_or_zero
from tillwatch.operators.activity import (
    amount_aggregates,
    is_small_ticket,
    aggregate_pair_activity,
)
from tillwatch.operators.chunking import CHUNK_SIZE, Chunks, RowIndex
from tillwatch.operators.joins import Lookup, join_null_safe
from tillwatch.operators.ordered import over_groups, place, running_sum
from tillwatch.operators.patterns import detect_small_ticket
from tillwatch.parallel import run_concurrently
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.workspace import materialize

PAIR_KEYS = ["customer", "merchant"]


def evidence(chunks: Chunks, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the payments supporting each CHILD detection, with a row number and running total.

    Detections are rare, so they are computed first and only the matching payments are sorted.
    """
    group_keys = [*PAIR_KEYS, "chunk_seq"]
    detections = detect_small_ticket(chunks, rules).select(
        "customer_name", "merchant_id", "chunk_seq"
    )
    payments = chunks.rows.select("row_no", "chunk_seq", *PAIR_KEYS, "step", "amount")
    matched_payments = join_null_safe(
        payments, materialize(detections.toDF(*group_keys)), group_keys, "left_semi"
    )
    numbered = over_groups(
        matched_payments.withColumn("amount", money()),
        by=group_keys,
        order=["row_no"],
        measures={"payment_no": place(), "running_amount": running_sum("amount")},
        largest_group=chunks.max_rows,
    )
    return numbered.withColumn("running_amount", total_or_zero(F.col("running_amount")))


def sweep_thresholds(
    chunks: Chunks, min_counts: Sequence[int], mean_limits: Sequence[int]
) -> DataFrame:
    """Count CHILD detections for each combination of payment count and mean amount thresholds."""
    threshold_cols = ["min_count", "mean_below"]
    grid = {
        replace(DEFAULT_RULES, min_payments=count, mean_below=limit): F.struct(
            F.lit(count).alias("min_count"), F.lit(limit).alias("mean_below")
        )
        for count, limit in product(min_counts, mean_limits)
    }
    matched_thresholds = [
        F.when(is_small_ticket(rules), thresholds) for rules, thresholds in grid.items()
    ]
    counts = (
        aggregate_pair_activity(chunks, *amount_aggregates())
        .filter(F.col("transaction_count") >= min(min_counts))
        .select("*", F.inline(F.array_compact(F.array(*matched_thresholds))))
        .groupBy(*threshold_cols)
        .agg(
            F.count("*").alias("detection_count"),
            F.sum("transaction_count").alias("payment_count"),
            F.count_distinct("customer_name").alias("customer_count"),
            F.count_distinct("merchant_id").alias("merchant_count"),
        )
    )
    single_row = chunks.rows.sparkSession.range(1, numPartitions=1)
    all_thresholds = single_row.select(F.inline(F.array(*grid.values())))
    return all_thresholds.join(counts, threshold_cols, "left").fillna(0)


def detect_in_sliding_window(
    payments: DataFrame, span: int = CHUNK_SIZE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find customer-merchant pairs that match CHILD in a sliding window of ``span`` payments.

    The rule is evaluated at each of a pair's payments. ``caught_by_chunks`` indicates whether
    fixed chunks of the same size also detect the pair.
    """
    pair_counts = payments.groupBy(*PAIR_KEYS).count()
    frequent_pairs, row_index = run_concurrently(
        payments.sparkSession,
        lambda: Lookup.of(
            pair_counts.filter(F.col("count") >= rules.min_payments), PAIR_KEYS
        ),
        lambda: RowIndex(payments),
    )
    candidates = row_index.with_positions(
        frequent_pairs.attach(payments, spread_by="row_no", how="left_semi")
    )

    # Every payment in the sliding window at the start of a chunk exits during that chunk, so the
    # window holds the chunk's entries so far plus its pending exits. Each pair and chunk can
    # therefore be evaluated independently, from at most 2 * ``span`` events.
    event_window = Window.partitionBy(*PAIR_KEYS, "chunk_seq").orderBy(
        "position", "enters"
    )
    running_frame = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sliding_totals, chunk_totals = [], []
    for value in (
        F.lit(1),
        indicator(F.col("amount").isNotNull()),
        F.zeroifnull("amount"),
    ):
        entry_sum = F.sum(F.when(F.col("enters"), value).otherwise(0))
        exit_sum = F.sum(F.when(~F.col("enters"), value).otherwise(0))
        sliding_totals.append(
            entry_sum.over(running_frame)
            + exit_sum.over(full_frame)
            - exit_sum.over(running_frame)
        )
        chunk_totals.append(entry_sum.over(full_frame))

    return (
        _build_window_events(candidates, span)
        .select(
            F.col("customer").alias("customer_name"),
            F.col("merchant").alias("merchant_id"),
            F.when(
                F.col("enters") & rules.is_small_ticket(*sliding_totals),
                F.col("row_no"),
            ).alias("hit"),
            rules.is_small_ticket(*chunk_totals).alias("caught"),
        )
        .groupBy("customer_name", "merchant_id")
        .agg(
            F.min("hit").alias("first_hit_row_no"),
            F.count("hit").alias("hit_count"),
            F.bool_or("caught").alias("caught_by_chunks"),
        )
        .filter(F.col("hit_count") > 0)
    )


def _build_window_events(payments: DataFrame, span: int) -> DataFrame:
    """Emit two window events per payment: entry at its position and exit ``span`` rows later."""
    is_entry = F.explode(F.array(F.lit(True), F.lit(False))).alias("enters")
    return (
        payments.select(*PAIR_KEYS, "row_no", "position", money().alias("amount"))
        .select("*", is_entry)
        .withColumn(
            "position", F.col("position") + F.when(F.col("enters"), 0).otherwise(span)
        )
        .withColumn("chunk_seq", floor_div(F.col("position"), span))
    )
