"""Streaming alerts for the CHILD rule over each customer-merchant pair's full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import cents, money, indicator
from tillwatch.operators.activity import amount_aggregates, is_small_ticket
from tillwatch.operators.joins import Lookup, join_null_safe
from tillwatch.operators.ordered import over_groups, running_sum
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.store import Table
from tillwatch.streaming.job import StreamJob
from tillwatch.workspace import materialize

ALERTS_SCHEMA = {
    "customer_name": "string",
    "merchant_id": "string",
    "alert_row_no": "bigint",
    "transaction_count": "bigint",
    "avg_amount": "double",
}

_PAIR_KEY = ["customer_name", "merchant_id"]


class SmallTicketAlerts(StreamJob):
    """Emits one alert per pair, on the first payment at which the pair meets the CHILD rule.

    The stream must arrive in ``row_no`` order. Alerts are never retracted or duplicated. Pair
    totals use a streaming aggregation, which, unlike a per-key stateful function, partially
    aggregates before the shuffle, so one pair's rows in a batch can span many tasks.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self._rules = rules
        self.table = Table(spark, f"{folder}/alerts", ALERTS_SCHEMA)

    def transform(self, payments: DataFrame) -> DataFrame:
        """Union payments with the updated totals of frequent pairs, marked by a null ``row_no``."""
        df = payments.select("customer", "merchant", "row_no", "amount")
        df = df.toDF(*_PAIR_KEY, "row_no", "amount")
        frequent_pair_totals = (
            df.withColumn("cents", cents())
            .groupBy(*_PAIR_KEY)
            .agg(F.count("*").alias("transaction_count"), *amount_aggregates())
            .filter(F.col("transaction_count") >= self._rules.min_payments)
        )
        return df.unionByName(frequent_pair_totals, allowMissingColumns=True)

    def store_batch(self, batch: DataFrame, label: str) -> None:
        """Append alerts for frequent pairs that meet the rule and have no alert yet."""
        batch = materialize(batch)
        is_payment = F.col("row_no").isNotNull()
        totals = batch.filter(~is_payment).drop("row_no", "amount")
        unalerted = Lookup.of(
            join_null_safe(totals, self.table.read(), _PAIR_KEY, "anti"), _PAIR_KEY
        )
        payments = batch.filter(is_payment).select(*_PAIR_KEY, "row_no", "amount")
        running_totals = _with_running_totals(
            unalerted.attach(payments, spread_by="row_no")
        )
        avg_amount = F.col("total_amount").cast("double") / F.col("priced_count")
        alerts = (
            running_totals.filter(is_small_ticket(self._rules))
            .groupBy(*_PAIR_KEY)
            .agg(
                F.min("row_no").alias("alert_row_no"),
                F.min("transaction_count").alias("transaction_count"),
                F.min_by(avg_amount, "row_no").alias("avg_amount"),
            )
        )
        self.table.append(alerts, label)


def _with_running_totals(payments: DataFrame) -> DataFrame:
    """Compute running totals by subtracting later payments from each pair's end-of-batch totals."""
    increments = {
        "transaction_count": F.lit(1),
        "priced_count": indicator(F.col("amount").isNotNull()),
        "total_amount": F.zeroifnull("amount"),
    }
    suffix_sums = over_groups(
        payments.withColumn("amount", money()),
        by=_PAIR_KEY,
        order=[F.bitwise_not("row_no")],
        measures={
            f"{name}_from_here": running_sum(expr) for name, expr in increments.items()
        },
    )
    return suffix_sums.withColumns(
        {
            name: F.col(name) - F.col(f"{name}_from_here") + expr
            for name, expr in increments.items()
        }
    )
