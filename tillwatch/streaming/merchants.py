"""Streaming aggregations of payments by merchant. No watermark is set, so late rows are kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import MONEY_TOTAL_TYPE, cents, indicator, sum_cents
from tillwatch.functions.times import STEPS_PER_DAY, has_plausible_step
from tillwatch.operators.ordered import over_groups, running_sum
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.store import Table
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.sightings import FirstOccurrenceTracker

MERCHANT_TOTALS_SCHEMA = {
    "merchant_id": "string",
    "streamed_count": "bigint",
    "total_transactions": "bigint",
    "last_row_no": "bigint",
    "eligible": "boolean",
}

MERCHANT_WINDOWS_SCHEMA = {
    "merchant_id": "string",
    "start_step": "bigint",
    "payment_count": "bigint",
    "fraud_count": "bigint",
    "total_amount": MONEY_TOTAL_TYPE,
}

GENDER_BALANCE_SCHEMA = {
    "merchant_id": "string",
    "male_count": "bigint",
    "female_count": "bigint",
    "dei_needed": "boolean",
    "first_flag_row_no": "bigint",
}

WINDOW_SLIDE_STEPS = 6


class MerchantTotals(StreamJob):
    """Maintains each merchant's transaction count, starting from ``initial_totals_df``."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_totals_df: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self._eligible = rules.is_busy(F.col("total_transactions"))
        self.table = Table(
            spark,
            f"{folder}/totals",
            MERCHANT_TOTALS_SCHEMA,
            key=["merchant_id"],
            defaults={"streamed_count": "0"},
        )
        seed_df = initial_totals_df.fillna({"total_transactions": 0}).withColumn(
            "eligible", self._eligible
        )
        self.table.replace(seed_df, "opening")

    def transform(self, payments_df: DataFrame) -> DataFrame:
        return (
            _key_by_merchant(payments_df)
            .groupBy("merchant_id")
            .agg(
                F.count("*").alias("streamed_count"),
                F.max("row_no").alias("last_row_no"),
            )
        )

    def store_batch(self, batch_df: DataFrame, label: str) -> None:
        initial_totals_df = self.table.read_part("opening").select(
            "merchant_id", "total_transactions"
        )
        total = F.zeroifnull("total_transactions") + F.col("streamed_count")
        updates_df = batch_df.join(initial_totals_df, "merchant_id", "left").withColumn(
            "total_transactions", total
        )
        self.table.upsert(updates_df.withColumn("eligible", self._eligible), label)


class MerchantWindows(StreamJob):
    """Maintains each merchant's payment count, fraud count and total amount per sliding window.

    Windows are 24 hours long and slide every 6 hours.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(
            spark,
            f"{folder}/windows",
            MERCHANT_WINDOWS_SCHEMA,
            key=["merchant_id", "start_step"],
        )

    def transform(self, payments_df: DataFrame) -> DataFrame:
        latest_start = F.col("step") - F.col("step") % WINDOW_SLIDE_STEPS
        window_starts = [
            latest_start - offset
            for offset in range(0, STEPS_PER_DAY, WINDOW_SLIDE_STEPS)
        ]
        return (
            _key_by_merchant(payments_df)
            .filter(has_plausible_step())
            .withColumn("cents", cents())
            .withColumn("start_step", F.explode(F.array(*window_starts)))
            .groupBy(*self.table.key)
            .agg(
                F.count("*").alias("payment_count"),
                F.count_if(F.col("fraud") == 1).alias("fraud_count"),
                sum_cents().alias("total_amount"),
            )
        )

    def store_batch(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)


class GenderBalance(StreamJob):
    """Maintains exact, all-time distinct counts of male and female customers per merchant.

    The stream must arrive in ``row_no`` order. ``first_flag_row_no`` identifies the payment that
    first triggered DEI-NEEDED and is retained even if the flag later clears.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self._needs_dei = rules.needs_dei(F.col("male_count"), F.col("female_count"))
        self.table = Table(
            spark, f"{folder}/balance", GENDER_BALANCE_SCHEMA, key=["merchant_id"]
        )
        self._sightings = FirstOccurrenceTracker(spark, folder)

    def transform(self, payments_df: DataFrame) -> DataFrame:
        # Rows excluded from both counts share a null key, so their merchant still gets a row.
        is_countable = F.col("customer").isNotNull() & F.col("gender").isin("M", "F")
        keys = [
            F.when(is_countable, F.col(name)).alias(name)
            for name in ("customer", "gender")
        ]
        return self._sightings.track(
            _key_by_merchant(payments_df), ["merchant_id", *keys]
        ).select(
            "merchant_id",
            "row_no",
            indicator(F.col("gender") == "M").alias("males"),
            indicator(F.col("gender") == "F").alias("females"),
        )

    def store_batch(self, batch_df: DataFrame, label: str) -> None:
        new_customers_df = self._sightings.new_in(batch_df, label)
        # A stored row has a null row_no, so it sorts first and seeds its merchant's running counts.
        stored_df = (
            self.table.read()
            .join(
                new_customers_df.select("merchant_id").distinct(),
                "merchant_id",
                "left_semi",
            )
            .withColumnsRenamed({"male_count": "males", "female_count": "females"})
        )
        running_counts_df = over_groups(
            new_customers_df.unionByName(stored_df, allowMissingColumns=True),
            by=["merchant_id"],
            order=["row_no"],
            measures={
                "male_count": running_sum("males"),
                "female_count": running_sum("females"),
            },
        )
        flag_row_no = F.coalesce(
            "first_flag_row_no", F.when(self._needs_dei, F.col("row_no"))
        )
        updates_df = running_counts_df.groupBy("merchant_id").agg(
            F.max("male_count").alias("male_count"),
            F.max("female_count").alias("female_count"),
            F.min(flag_row_no).alias("first_flag_row_no"),
        )
        self.table.upsert(updates_df.withColumn("dei_needed", self._needs_dei), label)


def _key_by_merchant(payments_df: DataFrame) -> DataFrame:
    return payments_df.dropna(subset=["merchant"]).withColumnRenamed(
        "merchant", "merchant_id"
    )
