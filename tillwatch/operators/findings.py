"""Reports on the detections of a single run.

A finding is a distinct (pattern, customer, merchant), which may be detected in multiple chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.ledger import crosses_eligibility_threshold
from tillwatch.operators.ordered import add_global_running_sum, over_groups, place
from tillwatch.operators.patterns import Findings
from tillwatch.rules import CHILD, DEFAULT_RULES, DEI_NEEDED, UPGRADE, Rules

FINDING_KEYS = ["pattern_id", "customer_name", "merchant_id"]

PATTERN_COUNTS = {
    "upgrade_count": UPGRADE,
    "child_count": CHILD,
    "dei_count": DEI_NEEDED,
}


def count_by_pattern(df: DataFrame, group_col: str) -> DataFrame:
    """Sum ``detection_count`` by ``group_col``, pivoted into one column per pattern."""
    counts = [
        F.sum(
            F.when(F.col("pattern_id") == pattern.pattern_id, F.col("detection_count"))
        )
        for pattern in PATTERN_COUNTS.values()
    ]
    return (
        df.groupBy(group_col)
        .agg(*map(F.zeroifnull, counts))
        .toDF(group_col, *PATTERN_COUNTS)
    )


def build_run_log(
    findings: Findings, initial_totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows, merchants, cumulative eligible merchants and detections for each chunk."""
    is_null_merchant = F.col("merchant_id").isNull()
    chunk_stats = findings.merchant_counts.groupBy("chunk_seq").agg(
        F.sum("chunk_count").alias("row_count"),
        F.sum(F.when(is_null_merchant, F.col("chunk_count"))).alias(
            "null_merchant_rows"
        ),
        F.count("merchant_id").alias("merchant_count"),
    )
    crossings = (
        findings.ledger.filter(crosses_eligibility_threshold(rules))
        .groupBy("chunk_seq")
        .count()
    )
    per_chunk = (
        chunk_stats.join(crossings, "chunk_seq", "left")
        .join(count_by_pattern(findings.tallies, "chunk_seq"), "chunk_seq", "left")
        .fillna(0)
    )
    initially_eligible = initial_totals.filter(
        rules.is_busy(F.col("total_transactions"))
    ).count()
    run_log, _ = add_global_running_sum(
        per_chunk, ["chunk_seq"], F.col("count"), "crossed"
    )
    eligible_count = (F.col("crossed") + initially_eligible).alias("eligible_count")
    return run_log.select(*chunk_stats.columns, eligible_count, *PATTERN_COUNTS)


def get_new_findings(findings: Findings, existing: DataFrame) -> DataFrame:
    """Return one row per finding absent from the existing detections, with its chunk range."""
    current = findings.tallies.groupBy(*FINDING_KEYS, "action_type").agg(
        F.min("chunk_seq").alias("first_chunk_seq"),
        F.max("chunk_seq").alias("last_chunk_seq"),
        F.sum("detection_count").alias("detection_count"),
    )
    return join_null_safe(
        current, existing.select(*FINDING_KEYS).distinct(), FINDING_KEYS, "left_anti"
    )


def find_streaks(findings: Findings) -> DataFrame:
    """Return one row per streak of consecutive chunks containing a finding (gaps and islands)."""
    per_chunk = over_groups(
        findings.tallies,
        by=FINDING_KEYS,
        order=["chunk_seq"],
        measures={"appearance": place()},
        largest_group=findings.digest.count,
    )
    streak_id = (F.col("chunk_seq") - F.col("appearance")).alias("chunks_missed")
    return (
        per_chunk.groupBy(*FINDING_KEYS, streak_id)
        .agg(
            F.min("chunk_seq").alias("first_chunk_seq"),
            F.max("chunk_seq").alias("last_chunk_seq"),
            F.sum("detection_count").alias("detection_count"),
            (F.max("chunk_seq") == findings.digest.count - 1).alias("ongoing"),
        )
        .drop("chunks_missed")
    )


def compute_fraud_rates_by_flag(findings: Findings, payments: DataFrame) -> DataFrame:
    """Compute the fraud rate of customer-merchant pairs by flag: UPGRADE, CHILD, BOTH or NONE."""
    single_action = F.when(
        F.min("action_type") == F.max("action_type"), F.min("action_type")
    )
    flags = (
        findings.tallies.filter(
            F.col("action_type").isin(UPGRADE.action_type, CHILD.action_type)
        )
        .groupBy(
            F.col("customer_name").alias("customer"),
            F.col("merchant_id").alias("merchant"),
        )
        .agg(single_action.otherwise("BOTH").alias("flag"))
    )
    pair_counts = (
        payments.dropna(subset=["customer", "merchant"])
        .groupBy("customer", "merchant")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(F.col("fraud").isin(0, 1)).alias("labelled_count"),
            F.count_if(F.col("fraud") == 1).alias("fraud_count"),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("payment_count", "labelled_count", "fraud_count")
    ]
    return (
        pair_counts.join(flags, ["customer", "merchant"], "left")
        .fillna({"flag": "NONE"})
        .groupBy("flag")
        .agg(F.count("*").alias("pair_count"), *sums)
        .withColumn("fraud_rate", F.try_divide("fraud_count", "labelled_count"))
    )
