"""Plans for low-cost approximate aggregations over the full history, with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sketches
from tillwatch.sources.tables import InputTables
from tillwatch.store import Table
from tillwatch.workspace import generate_output_path


def approx_dei_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all merchants for DEI-NEEDED using approximate distinct customer counts by gender."""
    return sketches.screen_for_dei(InputTables(spark, data_dir).payments)


def approx_weight_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st percentile and median weight per merchant."""
    return sketches.estimate_weight_cutoffs(InputTables(spark, data_dir).importance)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category, for comparison with the small-ticket threshold."""
    return sketches.estimate_amount_quantiles(InputTables(spark, data_dir).payments)


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who each account for about 1% or more of a merchant's payments."""
    return sketches.find_frequent_customers(InputTables(spark, data_dir).payments)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct customers per merchant from stored sketches."""
    sketch_table = Table(
        spark, generate_output_path(spark, "daily-reach"), sketches.DAILY_REACH_SCHEMA
    )
    sketch_table.replace(sketches.daily_reach(InputTables(spark, data_dir).payments))
    return sketches.estimate_rolling_reach(sketch_table.read())
