"""Plans that run the three detectors and their diagnostic reports directly on the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import (
    activity,
    findings,
    ledger,
    patterns,
    small_ticket,
    upgrade,
)
from tillwatch.operators.chunking import Chunks, as_one_chunk, split_into_chunks
from tillwatch.parallel import run_concurrently
from tillwatch.sources.tables import InputTables

SWEPT_MIN_COUNTS = (10, 25, 50, 100)
SWEPT_MEAN_LIMITS = (10, 20, 30, 50)


def detect_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the lowest-weighted of high-volume merchants' most frequent customers, per chunk."""
    tables = InputTables(spark, data_dir)
    candidates, weights = run_concurrently(
        spark,
        lambda: _get_candidates_per_chunk(tables),
        lambda: upgrade.Weights.of(tables.importance),
    )
    return upgrade.select_upgrade_picks(candidates, weights)


def detect_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers who make frequent small payments to one merchant, per chunk."""
    return patterns.detect_small_ticket(
        split_into_chunks(InputTables(spark, data_dir).payments)
    )


def detect_dei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect merchants with many female customers but more male customers, per chunk."""
    return patterns.detect_gender_gap(
        split_into_chunks(InputTables(spark, data_dir).payments)
    )


def detect_whole_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors on the full payment history, ignoring chunk boundaries."""
    tables = InputTables(spark, data_dir)
    return patterns.detect_as_one_chunk(
        tables.payments, tables.importance, tables.prior_merchant_stats
    )


def detect_upgrade_own_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run UPGRADE on the full history, joining weights on both customer and merchant."""
    tables = InputTables(spark, data_dir)
    history = as_one_chunk(tables.payments)
    candidates, weights = run_concurrently(
        spark,
        lambda: upgrade.get_upgrade_candidates(history, tables.prior_merchant_stats),
        lambda: upgrade.Weights.of(tables.importance, by_merchant=True),
    )
    return upgrade.get_picked_customers(candidates, weights).drop("chunk_seq")


def upgrade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UPGRADE candidates: eligible merchants' top customers, before filtering by weight."""
    candidates_df = _get_candidates_per_chunk(InputTables(spark, data_dir)).rows
    return candidates_df.withColumnRenamed("transaction_count", "payment_count")


def upgrade_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count UPGRADE's total and selected customers and weights per chunk and eligible merchant."""
    tables = InputTables(spark, data_dir)
    return upgrade.compute_upgrade_cutoffs(
        _get_candidates_per_chunk(tables), tables.importance
    )


def merchant_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's payment count, running total and eligibility per chunk."""
    tables = InputTables(spark, data_dir)
    return ledger.build_merchant_ledger(
        split_into_chunks(tables.payments), tables.prior_merchant_stats
    )


def eligible_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible merchants with the payment and chunk at which each crossed the threshold."""
    tables = InputTables(spark, data_dir)
    return ledger.get_eligible_merchants(
        split_into_chunks(tables.payments), tables.prior_merchant_stats
    )


def eligible_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments whose merchant is eligible for UPGRADE in the payment's chunk."""
    tables = InputTables(spark, data_dir)
    eligible_df = ledger.get_eligible_payments(
        split_into_chunks(tables.payments), tables.prior_merchant_stats
    )
    return eligible_df.select("row_no", "chunk_seq", "merchant", "customer", "amount")


def top_customers_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top 1% of customers by payment count over the full history."""
    payments = InputTables(spark, data_dir).payments.filter(
        F.col("merchant").isNotNull()
    )
    return activity.get_top_customers(as_one_chunk(payments)).select(
        "merchant_id",
        "place",
        "customer_name",
        F.col("transaction_count").alias("payment_count"),
        "customer_count",
    )


def detection_counts_per_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run log table: each chunk's row count, merchant counts and detections per pattern."""
    tables = InputTables(spark, data_dir)
    return findings.build_run_log(
        _detect_per_chunk(tables), tables.prior_merchant_stats
    )


def new_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this run's deduplicated findings, excluding those stored by previous runs."""
    tables = InputTables(spark, data_dir)
    return findings.get_new_findings(_detect_per_chunk(tables), tables.prior_detections)


def detection_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge detections that repeat in consecutive chunks into one row per streak."""
    return findings.find_streaks(_detect_per_chunk(InputTables(spark, data_dir)))


def detection_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates of flagged and unflagged customers, for review before acting on flags."""
    tables = InputTables(spark, data_dir)
    return findings.compute_fraud_rates_by_flag(
        _detect_per_chunk(tables), tables.payments
    )


def child_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that triggered each small-ticket detection, numbered in order."""
    return small_ticket.evidence(
        split_into_chunks(InputTables(spark, data_dir).payments)
    )


def child_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count small-ticket detections for each combination of thresholds in the sweep."""
    chunks = split_into_chunks(InputTables(spark, data_dir).payments)
    return small_ticket.sweep_thresholds(chunks, SWEPT_MIN_COUNTS, SWEPT_MEAN_LIMITS)


def child_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the small-ticket rule over a sliding window to catch bursts that span chunks."""
    return small_ticket.detect_in_sliding_window(InputTables(spark, data_dir).payments)


def _get_candidates_per_chunk(tables: InputTables) -> Chunks:
    return upgrade.get_upgrade_candidates(
        split_into_chunks(tables.payments), tables.prior_merchant_stats
    )


def _detect_per_chunk(tables: InputTables) -> patterns.Findings:
    chunks = split_into_chunks(tables.payments)
    return patterns.detect_all(chunks, tables.importance, tables.prior_merchant_stats)
