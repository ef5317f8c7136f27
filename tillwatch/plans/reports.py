"""Reports on customers, merchants and spending."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import baskets, customers, merchants, spend
from tillwatch.sources.tables import InputTables


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spending, top merchant, latest gender and importance weights."""
    tables = InputTables(spark, data_dir)
    return customers.build_profiles(tables.payments, tables.importance)


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's gender and postal code.

    The history shows which customers are counted under both genders.
    """
    return customers.build_attribute_history(InputTables(spark, data_dir).payments)


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a customer's rolling 24-hour payment count is 20 or more."""
    return customers.compute_velocity(InputTables(spark, data_dir).payments)


def importance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's paying customers with importance weights; UPGRADE ignores the rest."""
    tables = InputTables(spark, data_dir)
    return merchants.compute_importance_coverage(tables.payments, tables.importance)


def merchant_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment counts and revenue per merchant, with previous-day and 7-day totals."""
    return merchants.compute_daily_trend(InputTables(spark, data_dir).payments)


def merchant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's retention by weekly cohort of first-time customers."""
    return merchants.retention(InputTables(spark, data_dir).payments)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that are unusually large for their merchant and skew mean amounts."""
    return merchants.find_amount_outliers(InputTables(spark, data_dir).payments)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of payments, customers, fraud and spend by category, gender and age band."""
    return spend.build_spend_cube(InputTables(spark, data_dir).payments)


def merchant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of merchants that share 20 or more customers."""
    return baskets.compute_merchant_overlap(InputTables(spark, data_dir).payments)


def merchant_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form: customers of merchants A and B also pay merchant C."""
    return baskets.mine_association_rules(InputTables(spark, data_dir).payments)
