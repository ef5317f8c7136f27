"""Sessionize payments by customer, with support for arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import MONEY_TOTAL_TYPE, cents, indicator, sum_cents
from tillwatch.functions.text import is_non_empty
from tillwatch.functions.times import has_plausible_step
from tillwatch.store.table import TOMBSTONE_COLUMN
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.state import DEFAULT_NUM_BUCKETS, BucketedTable

SESSIONS_SCHEMA = {
    "customer": "string",
    "first_step": "bigint",
    "last_step": "bigint",
    "payment_count": "bigint",
    "total_amount": MONEY_TOTAL_TYPE,
}


class CustomerSessions(StreamJob):
    """Maintains a table of sessions: consecutive payments at most ``max_gap`` hours apart.

    Spark's session windows don't support update mode, and a watermark would drop late payments
    that merge two sessions. Instead, each batch is merged with the stored sessions within
    ``max_gap`` of its time range. Both inputs are aggregated to hourly or coarser granularity, so
    the size of a customer's window partition is bounded by the number of hours covered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: int = 2,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        key = ["customer", "first_step"]
        self.table = BucketedTable(
            spark, f"{folder}/sessions", SESSIONS_SCHEMA, key, buckets=buckets
        )

    def transform(self, payments_df: DataFrame) -> DataFrame:
        valid_df = payments_df.filter(is_non_empty("customer") & has_plausible_step())
        return valid_df.select("customer", "step", cents().alias("cents"))

    def store_batch(self, batch_df: DataFrame, label: str) -> None:
        hourly_df = batch_df.groupBy("customer", F.col("step").alias("first_step")).agg(
            F.max("step").alias("last_step"),
            F.count("*").alias("payment_count"),
            sum_cents().alias("total_amount"),
            F.lit(False).alias("is_stored"),
        )
        bounds_df = batch_df.groupBy("customer").agg(
            (F.min("step") - self._max_gap).alias("earliest"),
            (F.max("step") + self._max_gap).alias("latest"),
        )
        overlapping_df = self.table.read_for(bounds_df).filter(
            "last_step >= earliest AND first_step <= latest"
        )
        stored_df = overlapping_df.select(*SESSIONS_SCHEMA)
        intervals_df = hourly_df.unionByName(
            stored_df.withColumn("is_stored", F.lit(True))
        )
        self.table.upsert(_changes(self._with_session_start(intervals_df)), label)

    def _with_session_start(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer").orderBy("first_step", "is_stored")
        max_previous_end = F.max("last_step").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = indicator(
            F.col("first_step") - max_previous_end <= self._max_gap
        )
        new_session_start = F.when(F.col("joins_earlier") == 0, F.col("first_step"))
        session_start = F.max(new_session_start).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return intervals_df.withColumn("joins_earlier", continues_session).withColumn(
            "start", session_start
        )


def _changes(intervals_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus tombstones for the sessions merged into them."""
    is_superseded = F.col("is_stored") & (F.col("first_step") > F.col("start"))
    tombstone_flags = F.when(is_superseded, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    key = F.when(F.col(TOMBSTONE_COLUMN), F.col("first_step")).otherwise(F.col("start"))
    return (
        intervals_df.withColumn(TOMBSTONE_COLUMN, F.explode(tombstone_flags))
        .groupBy("customer", key.alias("first_step"), TOMBSTONE_COLUMN)
        .agg(
            F.max("last_step").alias("last_step"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("total_amount").alias("total_amount"),
            F.bool_and("is_stored").alias("is_stored"),
        )
        .filter(F.col(TOMBSTONE_COLUMN) | ~F.col("is_stored"))
    )
