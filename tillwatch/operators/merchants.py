"""Per-merchant reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import (
    ceil_div,
    cents,
    cents_as_money,
    sum_cents,
    total_or_zero,
)
from tillwatch.functions.text import is_non_empty
from tillwatch.functions.times import DAYS_PER_WEEK, day_of_step, week_of_step
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import group_sum, over_groups, running_sum


def compute_daily_trend(payments: DataFrame) -> DataFrame:
    """Compute daily merchant totals with previous-calendar-day counts and rolling 7-day totals."""
    daily_totals = (
        payments.dropna(subset=["merchant", "step"])
        .withColumn("cents", cents())
        .groupBy(F.col("merchant").alias("merchant_id"), day_of_step().alias("day_no"))
        .agg(
            F.count("*").alias("payment_count"),
            total_or_zero(sum_cents()).alias("total_amount"),
        )
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("day_no")
    previous_day_count = F.sum("payment_count").over(
        merchant_window.rangeBetween(-1, -1)
    )
    week_window = merchant_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return daily_totals.select(
        "*",
        F.coalesce(previous_day_count, F.lit(0)).alias("previous_day_count"),
        F.sum("payment_count").over(week_window).alias("week_count"),
        total_or_zero(F.sum("total_amount").over(week_window)).alias("week_amount"),
    )


def retention(payments: DataFrame) -> DataFrame:
    """Compute weekly customer retention per merchant, with cohorts by week of first payment."""
    weekly_activity = (
        payments.filter(
            is_non_empty("customer")
            & is_non_empty("merchant")
            & F.col("step").isNotNull()
        )
        .select(
            F.col("merchant").alias("merchant_id"),
            "customer",
            week_of_step().alias("week"),
        )
        .distinct()
    )
    first_week = F.min("week").over(Window.partitionBy("merchant_id", "customer"))
    weeks_later = (F.col("week") - F.col("cohort_week")).alias("weeks_later")
    # Every customer in a cohort is active in its first week, so the max count is the cohort size.
    cohort_size = F.max("active_customers").over(
        Window.partitionBy("merchant_id", "cohort_week")
    )
    return (
        weekly_activity.withColumn("cohort_week", first_week)
        .groupBy("merchant_id", "cohort_week", weeks_later)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def compute_importance_coverage(
    payments: DataFrame, importance: DataFrame
) -> DataFrame:
    """Count each merchant's customers with a weight for that merchant, only for others, or none."""
    has_valid_keys = is_non_empty("customer") & is_non_empty("merchant")
    rated_pairs = importance.select(
        F.col("source").alias("customer"), F.col("target").alias("merchant")
    ).filter(has_valid_keys)
    payment_pairs = payments.select("customer", "merchant").filter(has_valid_keys)
    pairs = (
        payment_pairs.withColumn("is_payment", F.lit(True))
        .union(rated_pairs.withColumn("is_payment", F.lit(False)))
        .groupBy("customer", "merchant")
        .agg(
            F.bool_or("is_payment").alias("paid"),
            F.bool_or(~F.col("is_payment")).alias("rated"),
        )
    )
    rated_customers = rated_pairs.select(
        "customer", F.lit(True).alias("rated_anywhere")
    ).distinct()
    paid = F.col("paid")
    rated = F.col("rated")
    rated_anywhere = F.col("rated_anywhere").isNotNull()
    return (
        Lookup.of(rated_customers, ["customer"])
        .attach(
            pairs,
            spread_by="merchant",
            how="left",
            like=payment_pairs.union(rated_pairs),
        )
        .groupBy(F.col("merchant").alias("merchant_id"))
        .agg(
            F.count_if(paid).alias("paying_customers"),
            F.count_if(paid & rated).alias("rated_here"),
            F.count_if(paid & ~rated & rated_anywhere).alias("rated_elsewhere"),
            F.count_if(paid & ~rated_anywhere).alias("unrated"),
            F.count_if(~paid).alias("rated_not_paying"),
        )
    )


def find_amount_outliers(
    payments: DataFrame, min_payments: int = 30, iqr_multiplier: int = 3
) -> DataFrame:
    """Return payments above their merchant's Q3 + ``iqr_multiplier`` * IQR (interquartile range).

    Quartiles are exact and computed from a per-merchant histogram of amounts. Merchants with
    fewer than ``min_payments`` valid amounts are excluded.
    """
    valid_payments = payments.select(
        "row_no", "merchant", cents().alias("cents")
    ).dropna()
    histogram = over_groups(
        valid_payments.groupBy("merchant", "cents").count(),
        by=["merchant"],
        order=["cents"],
        measures={"through": running_sum("count"), "amount_count": group_sum("count")},
    )
    reaches_quartile = {
        k: F.col("through") >= ceil_div(k * F.col("amount_count"), 4) for k in (1, 3)
    }
    quartiles = (
        histogram.filter(F.col("amount_count") >= min_payments)
        .groupBy("merchant")
        .agg(
            *[
                F.min(F.when(reaches_quartile[k], F.col("cents"))).alias(f"q{k}")
                for k in reaches_quartile
            ]
        )
    )
    return (
        Lookup.of(quartiles, ["merchant"])
        .attach(valid_payments, spread_by="row_no")
        .filter(
            F.col("cents") > F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
        )
        .select("row_no", "merchant", *map(cents_as_money, ["cents", "q1", "q3"]))
        .toDF("row_no", "merchant", "amount", "q1", "q3")
    )
