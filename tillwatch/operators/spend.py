"""Spend aggregations by purchase category and customer segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import MONEY_TOTAL_TYPE, cents, sum_cents
from tillwatch.operators.joins import join_null_safe

DIMENSIONS = ["category", "gender_group", "age_band"]
AGE_BAND_YEARS = 10


def build_spend_cube(payments: DataFrame) -> DataFrame:
    """Build a cube of payment count, exact distinct customers, fraud count and total spend.

    ``rolled_up`` is the grouping ID, with a bit set for each aggregated dimension: 4 for category,
    2 for gender group and 1 for age band. The cubes run on pre-aggregated totals and deduplicated
    customers, so the raw payment rows are never expanded.
    """
    gender_group = F.when(F.col("gender").isin("M", "F"), F.col("gender")).otherwise(
        "other"
    )
    age_band = F.try_subtract("age", F.pmod("age", F.lit(AGE_BAND_YEARS)))
    segmented = payments.withColumns(
        {"gender_group": gender_group, "age_band": age_band}
    )
    base_totals = (
        segmented.withColumn("cents", cents())
        .groupBy(*DIMENSIONS)
        .agg(
            F.count("*").alias("paid"),
            F.count_if(F.col("fraud") == 1).alias("frauds"),
            sum_cents().alias("spent"),
        )
    )
    totals = _cube(
        base_totals,
        F.sum("paid").alias("payment_count"),
        F.sum("frauds").alias("fraud_count"),
        F.sum("spent").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
    )
    distinct_customers = segmented.select(*DIMENSIONS, "customer").distinct()
    customer_counts = _cube(
        distinct_customers, F.count_distinct("customer").alias("customer_count")
    )
    join_keys = ["rolled_up", *DIMENSIONS]
    return join_null_safe(totals, customer_counts, join_keys).select(
        *join_keys, "payment_count", "customer_count", "fraud_count", "total_amount"
    )


def _cube(rows: DataFrame, *measures: Column) -> DataFrame:
    return rows.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *measures
    )
