"""Maintain a store's merchant and customer-merchant statistics tables.

Updates are idempotent: each batch is upserted under its id, and repeating an id is a no-op.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import cents, sum_cents
from tillwatch.operators import rollups
from tillwatch.store import Store

log = logging.getLogger(__name__)


def add_to_merchant_totals(
    store: Store, payments: DataFrame, batch_id: str, run_time: datetime
) -> int:
    """Add a batch to the merchant totals and return the number of rows with a null merchant."""
    increments = payments.groupBy(F.col("merchant").alias("merchant_id")).agg(
        F.count("*").alias("added_count")
    )
    updates = rollups.increment_merchant_totals(
        store.merchant_stats.read(), increments, run_time
    )
    store.merchant_stats.upsert(updates, f"delivery-{batch_id}")
    return _report_excluded_rows(payments, F.isnull("merchant"), batch_id)


def add_to_pair_totals(
    store: Store, payments: DataFrame, batch_id: str, run_time: datetime
) -> int:
    """Add a batch to the customer-merchant totals and return the number of rows with a null key."""
    increments = (
        payments.withColumn("cents", cents())
        .groupBy(
            F.col("customer").alias("customer_name"),
            F.col("merchant").alias("merchant_id"),
        )
        .agg(F.count("*").alias("added_count"), sum_cents().alias("added_amount"))
    )
    updates = rollups.increment_pair_totals(
        store.pair_stats.read(), increments, run_time
    )
    store.pair_stats.upsert(updates, f"delivery-{batch_id}")
    return _report_excluded_rows(
        payments, F.isnull("customer") | F.isnull("merchant"), batch_id
    )


def rebuild_merchant_stats(store: Store, payments: DataFrame) -> None:
    """Overwrite the merchant table with totals and distinct customer counts from ``payments``."""
    store.merchant_stats.replace(rollups.build_merchant_rollup(payments))


def _report_excluded_rows(
    payments: DataFrame, has_null_key: Column, batch_id: str
) -> int:
    excluded_count = payments.filter(has_null_key).count()
    log.info(
        "delivery %s: %d rows left out for lack of an id", batch_id, excluded_count
    )
    return excluded_count
