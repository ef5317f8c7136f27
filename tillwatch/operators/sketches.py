"""Approximate aggregations using mergeable sketches.

Each task builds sketches from its own rows and only the sketches are shuffled, so large groups
cause neither memory pressure nor skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.times import DAYS_PER_WEEK, day_of_step
from tillwatch.rules import DEFAULT_RULES, Rules

# 2**13 HyperLogLog buckets give a standard error of about 1.2% and use at most 8 KiB.
HLL_BUCKET_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Frequent-items sketch capacity, as a multiple of the number of customers that could reach the
# target share. This keeps the count error below a quarter of that share.
TRACKED_PER_FREQUENT = 15

DAILY_REACH_SCHEMA = {
    "merchant_id": "string",
    "day_no": "bigint",
    "payment_count": "bigint",
    "customers": "binary",
}


def screen_for_dei(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate distinct male and female customers per merchant and apply the DEI-NEEDED rule."""
    male_estimate, female_estimate = (
        F.hll_sketch_estimate(_customer_sketch(F.col("gender") == code))
        for code in "MF"
    )
    return (
        payments.filter(F.col("merchant").isNotNull())
        .groupBy(F.col("merchant").alias("merchant_id"))
        .agg(
            F.count("*").alias("payment_count"),
            male_estimate.alias("male_estimate"),
            female_estimate.alias("female_estimate"),
        )
        .withColumn(
            "likely_dei",
            rules.needs_dei(F.col("male_estimate"), F.col("female_estimate")),
        )
    )


def estimate_weight_cutoffs(importance: DataFrame) -> DataFrame:
    """Compute the minimum and approximate p1 and p50 of each merchant's finite weights."""
    quantiles = F.percentile_approx("weight", [0.01, 0.5], QUANTILE_ACCURACY)
    return (
        importance.filter(F.col("target").isNotNull() & is_finite("weight"))
        .groupBy(F.col("target").alias("merchant_id"))
        .agg(
            F.count("*").alias("weight_count"),
            F.min("weight").alias("min_weight"),
            quantiles[0].alias("p01_weight"),
            quantiles[1].alias("p50_weight"),
        )
    )


def estimate_amount_quantiles(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quantiles of finite amounts per category and count those below CHILD's threshold."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        payments.filter(is_finite("amount"))
        .groupBy("category")
        .agg(
            F.count("*").alias("amount_count"),
            F.count_if(F.col("amount") < rules.mean_below).alias(
                f"below_{rules.mean_below}_count"
            ),
            *[quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
        )
    )


def find_frequent_customers(
    payments: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Find heavy hitters: customers with at least ``1 / share_denominator`` of a merchant's payments.

    The result includes every such customer and none below half that share. Merchants are excluded
    if half the share amounts to less than one payment.
    """
    top_customers = F.call_function(
        "approx_top_k",
        F.col("customer"),
        F.lit(2 * share_denominator),
        F.lit(TRACKED_PER_FREQUENT * share_denominator),
    )
    count_threshold = 0.75 * F.col("merchant_payments") / share_denominator
    return (
        payments.dropna(subset=["merchant", "customer"])
        .groupBy(F.col("merchant").alias("merchant_id"))
        .agg(F.count("*").alias("merchant_payments"), top_customers.alias("top"))
        .filter(F.col("merchant_payments") >= 2 * share_denominator)
        .select("*", F.inline("top").alias("customer_name", "payment_estimate"))
        .filter(F.col("payment_estimate") >= count_threshold)
        .select("merchant_id", "customer_name", "merchant_payments", "payment_estimate")
    )


def daily_reach(payments: DataFrame) -> DataFrame:
    """Return one ``DAILY_REACH_SCHEMA`` row per merchant and day, with a customer HLL sketch."""
    return (
        payments.dropna(subset=["merchant", "customer", "step"])
        .groupBy(F.col("merchant").alias("merchant_id"), day_of_step().alias("day_no"))
        .agg(
            F.count("*").alias("payment_count"),
            _customer_sketch(F.lit(True)).alias("customers"),
        )
    )


def estimate_rolling_reach(summaries: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct customers from daily summaries."""
    merchant_window = Window.partitionBy("merchant_id").orderBy("day_no")
    merged = F.hll_union_agg("customers")
    sketches = {
        "day_customers": F.col("customers"),
        "week_customers": merged.over(
            merchant_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
        ),
        "customers_to_date": merged.over(
            merchant_window.rangeBetween(Window.unboundedPreceding, 0)
        ),
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return summaries.select("merchant_id", "day_no", "payment_count", *estimates)


def _customer_sketch(condition: Column) -> Column:
    """Build an HLL sketch of the customers in rows matching ``condition``.

    IDs are hashed first because ``hll_sketch_agg`` ignores empty strings.
    """
    is_included = condition & F.col("customer").isNotNull()
    return F.hll_sketch_agg(
        F.when(is_included, F.xxhash64("customer")), HLL_BUCKET_BITS
    )
