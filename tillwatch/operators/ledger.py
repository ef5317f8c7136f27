"""Running payment counts per merchant, which determine UPGRADE eligibility.

``initial_totals`` always refers to a DataFrame of ``merchant_id`` and ``total_transactions``: the
totals before the first chunk. Missing merchants and null totals both start at zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.chunking import Chunks
from tillwatch.operators.ordered import over_groups, running_sum
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.workspace import materialize

CHUNK_MERCHANT_KEYS = ["chunk_seq", "merchant_id"]


def with_running_totals(
    counts: DataFrame,
    initial_totals: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order_by: Sequence[str] = ("chunk_seq",),
    chunk_count: int | None = None,
) -> DataFrame:
    """Add ``running_total`` and ``eligible``, given one ``chunk_count`` row per chunk and merchant.

    To avoid a join, initial totals are unioned in as one extra row per merchant, with null
    ``order_by`` columns so they sort first. The first such column must be non-null in ``counts``.
    """
    seed_rows = initial_totals.select(
        "merchant_id", F.col("total_transactions").alias("chunk_count")
    )
    merchant_counts = counts.filter(F.col("merchant_id").isNotNull())
    totals = over_groups(
        merchant_counts.unionByName(seed_rows, allowMissingColumns=True),
        by=["merchant_id"],
        order=order_by,
        measures={"running_total": running_sum("chunk_count")},
        largest_group=None if chunk_count is None else chunk_count + 1,
    )
    return totals.filter(F.col(order_by[0]).isNotNull()).withColumn(
        "eligible", rules.is_busy(F.col("running_total"))
    )


def build_merchant_ledger(
    chunks: Chunks, initial_totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the payment count, running total and eligibility per chunk and merchant."""
    counts = chunks.rows.groupBy(
        "chunk_seq", F.col("merchant").alias("merchant_id")
    ).agg(F.count("*").alias("chunk_count"))
    return with_running_totals(counts, initial_totals, rules, chunk_count=chunks.count)


def crosses_eligibility_threshold(rules: Rules) -> Column:
    """Return a predicate for the ledger row in which a merchant became eligible."""
    return F.col("eligible") & ~rules.is_busy(
        F.col("running_total") - F.col("chunk_count")
    )


def get_eligible_payments(
    chunks: Chunks, initial_totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the payments whose merchant is eligible at the end of the payment's chunk."""
    eligible = materialize(
        build_merchant_ledger(chunks, initial_totals, rules)
        .filter("eligible")
        .select("chunk_seq", F.col("merchant_id").alias("merchant"))
    )
    return chunks.rows.join(eligible, ["chunk_seq", "merchant"], "left_semi")


def get_eligible_merchants(
    chunks: Chunks, initial_totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return merchants eligible after the last chunk, with the payment that crossed the threshold.

    The crossing columns are null for merchants that were eligible from the start.
    """
    ledger = materialize(build_merchant_ledger(chunks, initial_totals, rules))
    prior_total = F.zeroifnull(F.sum("total_transactions"))
    totals = (
        initial_totals.select("merchant_id", "total_transactions")
        .unionByName(
            ledger.select("merchant_id", "chunk_count"), allowMissingColumns=True
        )
        .groupBy("merchant_id")
        .agg(
            prior_total.alias("prior_total"),
            (prior_total + F.zeroifnull(F.sum("chunk_count"))).alias("final_total"),
        )
        .filter(rules.is_busy(F.col("final_total")))
    )
    return totals.join(
        _find_threshold_crossing_payments(chunks, ledger, rules), "merchant_id", "left"
    )


def _find_threshold_crossing_payments(
    chunks: Chunks, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Find each merchant's crossing payment, ranking rows only in the chunk given by the ledger."""
    total_before = F.col("running_total") - F.col("chunk_count")
    crossings = ledger.filter(crosses_eligibility_threshold(rules)).select(
        *CHUNK_MERCHANT_KEYS, (rules.busy_above + 1 - total_before).alias("needed")
    )
    by_row_no = Window.partitionBy(*CHUNK_MERCHANT_KEYS).orderBy("row_no")
    return (
        chunks.rows.select(
            "chunk_seq", F.col("merchant").alias("merchant_id"), "row_no"
        )
        .join(crossings, CHUNK_MERCHANT_KEYS)
        .withColumn("payment_no", F.row_number().over(by_row_no))
        .filter(F.col("payment_no") == F.col("needed"))
        .select(
            "merchant_id",
            F.col("row_no").alias("crossing_row_no"),
            F.col("chunk_seq").alias("crossing_chunk_seq"),
        )
    )
