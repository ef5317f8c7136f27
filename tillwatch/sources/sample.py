"""Synthetic payment and importance data for demos and load tests.

Values are derived by hashing the row number and seed, so the data is deterministic regardless of
partitioning. Jobs never fall back to this data automatically: an unreadable source is an error.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Values for the categorical columns.
CATEGORIES = ("es_transportation", "es_health", "es_food", "es_shopping")
PAYMENT_TYPES = ("Purchase", "Withdrawal", "Transfer", "Payment")
GENDERS = ("M", "F")

NUM_STEPS = 720


@dataclass(frozen=True)
class Sample:
    """Generates sample data, with the leading rows skewed to exercise the detection patterns.

    Attributes:
        hot_merchant_rows: number of leading payments made to the ``hot_merchants``.
        hot_customer_rows: number of leading payments made by the ``hot_customers``.
        small_amount_rows: number of leading payments with an amount of at most 20.
        male_rows: number of leading payments made by male customers.
        low_weight_rows: number of leading importance rows with a weight of at most 0.3.
        hot_source_percent: percentage of importance rows whose source is a hot customer.
        hot_target_percent: percentage of importance rows whose target is a hot merchant.
    """

    rows: int = 600_000
    customers: int = 2_000
    merchants: int = 100
    hot_customers: int = 50
    hot_merchants: int = 10
    hot_merchant_rows: int = 50_000
    hot_customer_rows: int = 10_000
    small_amount_rows: int = 20_000
    male_rows: int = 15_000
    low_weight_rows: int = 1_000
    hot_source_percent: int = 20
    hot_target_percent: int = 30
    seed: int = 0

    def payments(self, spark: SparkSession) -> DataFrame:
        """Generate the sample payment export."""
        num_customers = _when_in_first_rows(
            self.hot_customer_rows, self.hot_customers, self.customers
        )
        num_merchants = _when_in_first_rows(
            self.hot_merchant_rows, self.hot_merchants, self.merchants
        )
        max_cents = _when_in_first_rows(self.small_amount_rows, 2_000, 100_000)
        return spark.range(self.rows).select(
            F.col("id").alias("row_no"),
            (F.col("id") % NUM_STEPS).alias("step"),
            self._some_id("C_", "customer", num_customers).alias("customer"),
            self._between("age", 18, 80).alias("age"),
            _when_in_first_rows(
                self.male_rows, "M", self._one_of("gender", GENDERS)
            ).alias("gender"),
            self._postal_code("home").alias("zipcodeori"),
            self._some_id("M_", "merchant", num_merchants).alias("merchant"),
            self._postal_code("shop").alias("zipmerchant"),
            self._one_of("category", CATEGORIES).alias("category"),
            (self._between("amount", 100, max_cents) / 100).alias("amount"),
            self._between("fraud", 0, 1).alias("fraud"),
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Generate importance rows for the same customers and merchants as ``payments``."""
        is_hot_source = self._between("hot source", 1, 100) <= self.hot_source_percent
        is_hot_target = self._between("hot target", 1, 100) <= self.hot_target_percent
        num_sources = F.when(is_hot_source, self.hot_customers).otherwise(
            self.customers
        )
        num_targets = F.when(is_hot_target, self.hot_merchants).otherwise(
            self.merchants
        )
        max_weight_percent = _when_in_first_rows(self.low_weight_rows, 30, 100)
        return spark.range(self.rows).select(
            self._some_id("C_", "source", num_sources).alias("source"),
            self._some_id("M_", "target", num_targets).alias("target"),
            (self._between("weight", 10, max_weight_percent) / 100).alias("weight"),
            self._one_of("type", PAYMENT_TYPES).alias("typetrans"),
            self._between("flag", 0, 1).alias("fraud"),
        )

    def _between(self, salt: str, low: int, high: Column | int) -> Column:
        """Return a pseudorandom integer in ``[low, high]``, drawn independently for each salt."""
        return low + F.pmod(
            F.xxhash64("id", F.lit(self.seed), F.lit(salt)), F.lit(high) - low + 1
        )

    def _one_of(self, salt: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[self._between(salt, 0, len(choices) - 1)]

    def _postal_code(self, salt: str) -> Column:
        return F.format_string("'%d'", self._between(salt, 10_000, 99_999))

    def _some_id(self, prefix: str, salt: str, cardinality: Column) -> Column:
        id_hash = F.xxhash64(
            F.lit(prefix), F.lit(self.seed), self._between(salt, 1, cardinality)
        )
        return F.concat(
            F.lit(prefix), F.right(F.conv(F.hex(id_hash), 16, 36), F.lit(8))
        )


def _when_in_first_rows(
    num_rows: int, value: int | str, default: Column | int
) -> Column:
    return F.when(F.col("id") < num_rows, value).otherwise(default)
