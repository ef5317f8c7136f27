"""Graph analytics plans over the payment and importance graphs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.graph import fraud, loyalty, markets, standing
from tillwatch.sources.tables import InputTables


def importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and merchants by their centrality in the full importance graph."""
    return standing.importance_rank(InputTables(spark, data_dir).importance)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers and merchants into rings connected by fraud-flagged importance edges."""
    return fraud.fraud_rings(InputTables(spark, data_dir).importance)


def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how strongly importance edges connect each customer and merchant to a flagged customer."""
    return fraud.fraud_exposure(InputTables(spark, data_dir).importance)


def loyal_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense subgraph of repeat customers and the merchants they pay regularly."""
    return loyalty.loyal_core(InputTables(spark, data_dir).payments)


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local customer-merchant communities, even when chain merchants act as shared hubs."""
    return markets.local_markets(InputTables(spark, data_dir).payments)
