"""Validation, cleaning and profiling for the payment export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import cents
from tillwatch.functions.text import is_non_empty, strip_single_quotes
from tillwatch.schemas import PAYMENT_FILE_LAYOUT

# Maximum ID lengths supported by the store's tables.
MAX_MERCHANT_LENGTH = 50
MAX_CUSTOMER_LENGTH = 100

TEXT_COLUMNS = [
    name for name, dtype in PAYMENT_FILE_LAYOUT.columns.items() if dtype == "string"
]


def rejection_reasons() -> Column:
    """Return a payment's failed validation checks, comma-separated, or an empty string if valid."""
    failure_conditions = {
        "merchant_missing": ~is_non_empty("merchant"),
        "merchant_too_long": F.length("merchant") > MAX_MERCHANT_LENGTH,
        "customer_missing": ~is_non_empty("customer"),
        "customer_too_long": F.length("customer") > MAX_CUSTOMER_LENGTH,
        "amount_unusable": cents().isNull(),
        "fraud_invalid": F.col("fraud").isNull() | ~F.col("fraud").isin(0, 1),
    }
    return F.concat_ws(
        ",", *[F.when(failed, reason) for reason, failed in failure_conditions.items()]
    )


def strip_quotes(payments: DataFrame) -> DataFrame:
    """Strip the single quotes that the export adds around string values."""
    return payments.withColumns(
        {name: strip_single_quotes(name) for name in TEXT_COLUMNS}
    )


def profile_columns(payments: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, mode frequency and string lengths.

    All columns share one scan and one shuffle of their value counts.
    """
    columns = PAYMENT_FILE_LAYOUT.columns
    field_by_type = {"string": "text", "bigint": "whole", "double": "real"}
    column_structs = [
        F.struct(
            F.lit(index).alias("column_no"),
            *[
                (
                    F.col(name) if dtype == field_type else F.lit(None).cast(field_type)
                ).alias(field)
                for field_type, field in field_by_type.items()
            ],
        )
        for index, (name, dtype) in enumerate(columns.items())
    ]
    unpivoted = payments.select(F.inline(F.array(*column_structs)))
    value_counts = unpivoted.groupBy("column_no", *field_by_type.values()).count()

    frequency = F.col("count")
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()
    count_metrics = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(is_null, frequency)),
        "distinct_count": F.count_if(~is_null),
        "top_value_count": F.max(F.when(~is_null, frequency)),
    }
    summary = value_counts.groupBy("column_no").agg(
        *[metric.alias(name) for name, metric in count_metrics.items()],
        F.sum(F.when(F.col("text") == "", frequency)).alias("empty_count"),
        F.max(F.length("text")).cast("bigint").alias("max_length"),
    )

    column_names = F.posexplode(F.lit(list(columns))).alias("column_no", "column_name")
    all_columns = payments.sparkSession.range(1, numPartitions=1).select(column_names)
    is_text = F.col("column_name").isin(TEXT_COLUMNS)
    return all_columns.join(summary, "column_no", "left").select(
        "column_name",
        *[F.zeroifnull(name).alias(name) for name in count_metrics],
        F.when(is_text, F.zeroifnull("empty_count")).alias("empty_count"),
        "max_length",
    )
