"""Customer activity aggregated by merchant and chunk, used as input to all three patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import cents, indicator, sum_cents
from tillwatch.operators.chunking import Chunks
from tillwatch.operators.ordered import group_sum, over_groups, place
from tillwatch.operators.unbroken import rank_within_partitions
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.session import get_group_row_limit

# Output schema of ``summarize_chunks``.
CHUNK_SUMMARY_SCHEMA = {
    "chunk_seq": "bigint",
    "merchant_id": "string",
    "customer_name": "string",
    "transaction_count": "bigint",
    "small_ticket": "boolean",
    "place": "bigint",
    "customer_count": "bigint",
    "chunk_count": "bigint",
    "male_count": "bigint",
    "female_count": "bigint",
}

# Merchant comes first because Spark sorts fastest when the leading key has high cardinality.
_GROUP_KEYS = ["merchant_id", "chunk_seq"]


def amount_aggregates() -> list[Column]:
    """Return the non-null count and sum aggregates over ``cents`` for the CHILD pattern."""
    return [F.count("cents").alias("priced_count"), sum_cents().alias("total_amount")]


def gender_flags() -> list[Column]:
    """Return 0/1 indicators for male and female customers. Both are 0 for a null customer."""
    has_customer = F.col("customer").isNotNull()
    return [
        indicator(has_customer & (F.col("gender") == "M")).alias("is_male"),
        indicator(has_customer & (F.col("gender") == "F")).alias("is_female"),
    ]


def gender_aggregates() -> list[Column]:
    """Aggregate ``gender_flags`` per customer. A customer with both genders counts as both."""
    return [F.max(name).alias(name) for name in ("is_male", "is_female")]


def is_small_ticket(rules: Rules) -> Column:
    """Return the CHILD predicate. Requires ``transaction_count`` and the ``amount_aggregates``."""
    return rules.is_small_ticket(
        F.col("transaction_count"), F.col("priced_count"), F.col("total_amount")
    )


def is_top_customer(rules: Rules) -> Column:
    """Check whether a customer ranks within the top share of the merchant's customers."""
    return F.col("place") <= rules.share_of(F.col("customer_count"))


def aggregate_pair_activity(chunks: Chunks, *aggregates: Column) -> DataFrame:
    """Compute ``transaction_count`` and any extra ``aggregates`` per chunk, merchant and customer.

    If chunks are small enough to rule out a hot key, rows are repartitioned by chunk and merchant
    so that downstream per-merchant steps need no further shuffle. Few customers pay a merchant
    twice within a chunk, so map-side aggregation before that shuffle would not help.
    """
    df = _select_pair_columns(chunks)
    if _chunks_fit_in_task(chunks):
        partition_args = [] if chunks.count is None else [chunks.tasks]
        df = df.repartition(*partition_args, *_GROUP_KEYS)
    return df.groupBy("chunk_seq", "merchant_id", "customer_name").agg(
        F.count("*").alias("transaction_count"), *aggregates
    )


def get_top_customers(chunks: Chunks, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top share of customers by transaction count for each merchant and chunk.

    Each row includes its rank (``place``, with ties broken by lowest id) and the merchant's
    ``customer_count`` and payment count (``chunk_count``) in that chunk.
    """
    return _rank_customers(aggregate_pair_activity(chunks), chunks).filter(
        is_top_customer(rules)
    )


def summarize_chunks(chunks: Chunks, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the payment aggregates for all three patterns in a single pass.

    Returns the rows of ``get_top_customers`` plus the customers flagged ``small_ticket``. Each row
    also includes the merchant's ``male_count`` and ``female_count``.
    """
    if chunks.unbroken and _chunks_fit_in_task(chunks):
        ranked = rank_within_partitions(_select_pair_columns(chunks))
        ranked = ranked.withColumn("small_ticket", is_small_ticket(rules))
    else:
        activity = aggregate_pair_activity(
            chunks, *amount_aggregates(), *gender_aggregates()
        )
        flagged = activity.withColumn("small_ticket", is_small_ticket(rules))
        ranked = _rank_customers(
            flagged.drop("priced_count", "total_amount"),
            chunks,
            male_count="is_male",
            female_count="is_female",
        )
    return ranked.filter(is_top_customer(rules) | F.col("small_ticket")).select(
        *CHUNK_SUMMARY_SCHEMA
    )


def get_merchant_rows(ranked: DataFrame) -> DataFrame:
    """Return one row per chunk and merchant by keeping the top-ranked customer's row."""
    return ranked.filter(F.col("place") == 1).drop("customer_name")


def _select_pair_columns(chunks: Chunks) -> DataFrame:
    return chunks.rows.select(
        "chunk_seq",
        F.col("merchant").alias("merchant_id"),
        F.col("customer").alias("customer_name"),
        cents().alias("cents"),
        *gender_flags(),
    )


def _chunks_fit_in_task(chunks: Chunks) -> bool:
    limit = get_group_row_limit(chunks.rows.sparkSession)
    return chunks.max_rows is not None and chunks.max_rows <= limit


def _rank_customers(
    activity: DataFrame, chunks: Chunks, **merchant_sums: str
) -> DataFrame:
    measures = {
        "place": place(),
        "customer_count": group_sum(F.lit(1)),
        "chunk_count": group_sum("transaction_count"),
    }
    return over_groups(
        activity,
        by=_GROUP_KEYS,
        order=[-F.col("transaction_count"), "customer_name"],
        measures=measures
        | {name: group_sum(column) for name, column in merchant_sums.items()},
        largest_group=chunks.max_rows,
    )
