"""Full and incremental rollups for the merchant and customer-merchant statistics tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import MONEY_TYPE, total_or_zero
from tillwatch.operators.activity import gender_flags, gender_aggregates


def build_merchant_rollup(payments: DataFrame) -> DataFrame:
    """Count payments and distinct male and female customers per merchant."""
    return (
        payments.filter(F.col("merchant").isNotNull())
        .select(F.col("merchant").alias("merchant_id"), "customer", *gender_flags())
        .groupBy("merchant_id", "customer")
        .agg(F.count("*").alias("payment_count"), *gender_aggregates())
        .groupBy("merchant_id")
        .agg(
            F.sum("payment_count").alias("total_transactions"),
            F.sum("is_male").alias("male_customers"),
            F.sum("is_female").alias("female_customers"),
        )
    )


def increment_merchant_totals(
    existing: DataFrame, increments: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the merchant rows to upsert after applying ``added_count`` from ``increments``.

    Distinct customer counts are not additive, so existing merchants keep theirs and new ones get 0.
    """
    is_existing = F.col("is_stored").isNotNull()
    return (
        increments.filter(F.col("merchant_id").isNotNull())
        .join(existing.withColumn("is_stored", F.lit(True)), "merchant_id", "left")
        .select(
            "merchant_id",
            (F.zeroifnull("total_transactions") + F.col("added_count")).alias(
                "total_transactions"
            ),
            F.when(is_existing, F.col("male_customers"))
            .otherwise(0)
            .alias("male_customers"),
            F.when(is_existing, F.col("female_customers"))
            .otherwise(0)
            .alias("female_customers"),
            F.lit(run_time).alias("last_updated"),
        )
    )


def increment_pair_totals(
    existing: DataFrame, increments: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the customer-merchant rows to upsert after applying ``increments``.

    ``increments`` provides ``added_count`` and ``added_amount``. If a total overflows its column
    type, both the total and its average become null.
    """
    join_keys = ["customer_name", "merchant_id"]
    total = total_or_zero(F.col("total_amount")) + total_or_zero(F.col("added_amount"))
    return (
        increments.dropna(subset=join_keys)
        .join(existing, join_keys, "left")
        .select(
            *join_keys,
            (F.zeroifnull("transaction_count") + F.col("added_count")).alias(
                "transaction_count"
            ),
            total.try_cast(MONEY_TYPE).alias("total_amount"),
            F.lit(run_time).alias("last_updated"),
        )
        .withColumn(
            "avg_amount",
            F.try_divide("total_amount", "transaction_count").cast(MONEY_TYPE),
        )
    )
