"""Streaming enrichment of payments with importance weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.operators.joins import Lookup, join_lookups
from tillwatch.store import Table
from tillwatch.streaming.job import StreamJob

ENRICHED_PAYMENTS_SCHEMA = {
    "row_no": "bigint",
    "customer": "string",
    "merchant": "string",
    "matched_on": "string",
    "weight_rows": "bigint",
    "min_weight": "double",
}


class ImportanceEnrichment(StreamJob):
    """Appends each payment, enriched with its customer's minimum finite weight.

    Uses the weights for the payment's merchant (``matched_on`` is ``pair``), falling back to those
    for any merchant (``customer``). Weights are aggregated once to one row per join key, so the
    join never duplicates a payment.
    """

    def __init__(self, spark: SparkSession, folder: str, importance: DataFrame):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/payments", ENRICHED_PAYMENTS_SCHEMA)
        weights = importance.filter(is_finite("weight")).withColumnsRenamed(
            {"source": "customer", "target": "merchant"}
        )
        self._summaries = [
            _summary(weights, ["customer", "merchant"], "of_pair"),
            _summary(weights, ["customer"], "of_customer"),
        ]

    def transform(self, payments: DataFrame) -> DataFrame:
        return payments.select("row_no", "customer", "merchant")

    def store_batch(self, batch: DataFrame, label: str) -> None:
        batch = join_lookups(batch, self._summaries, spread_by="row_no")
        best_match = F.coalesce("of_pair", "of_customer")
        matched_on = (
            F.when(F.col("of_pair").isNotNull(), "pair")
            .when(F.col("of_customer").isNotNull(), "customer")
            .otherwise("none")
        )
        columns = {
            "matched_on": matched_on,
            "weight_rows": F.zeroifnull(best_match["rows"]),
            "min_weight": best_match["lowest"],
        }
        self.table.append(batch.withColumns(columns), label)


def _summary(weights: DataFrame, keys: list[str], output_col: str) -> Lookup:
    summary = F.struct(F.count("*").alias("rows"), F.min("weight").alias("lowest"))
    return Lookup.of(
        weights.dropna(subset=keys).groupBy(*keys).agg(summary.alias(output_col)), keys
    )
