"""Plans that load and validate landed data: the export, the CSV files and their manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import cents, sum_cents
from tillwatch.jobs import loading
from tillwatch.operators import manifest, quality
from tillwatch.operators.resent_files import find_resent_files
from tillwatch.schemas import IMPORTANCE_FILE_LAYOUT, PAYMENT_FILE_LAYOUT
from tillwatch.sources.landed import check_headers
from tillwatch.sources.tables import InputTables
from tillwatch.workspace import generate_output_path


def load_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed payment files as typed rows, quarantining invalid files and lines."""
    lines_df = InputTables(spark, data_dir).file_lines
    output_dir = generate_output_path(spark, "loaded-chunks")
    return loading.load_files(lines_df, PAYMENT_FILE_LAYOUT, output_dir).rows.read()


def load_importance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed importance files as typed rows, regardless of column order."""
    lines_df = InputTables(spark, data_dir).file_lines
    output_dir = generate_output_path(spark, "loaded-importance")
    return loading.load_files(lines_df, IMPORTANCE_FILE_LAYOUT, output_dir).rows.read()


def archive_processed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the processed chunk files into an archive and return a daily summary of it."""
    tables = InputTables(spark, data_dir)
    output_dir = generate_output_path(spark, "archive")
    archived_df = loading.archive_processed(
        tables.manifest, tables.file_lines, output_dir
    ).read()
    by_date = archived_df.withColumn("cents", cents()).groupBy("landed_date")
    return by_date.agg(
        F.count_distinct("path").alias("file_count"),
        F.count("*").alias("row_count"),
        F.count_distinct("merchant").alias("merchant_count"),
        sum_cents().alias("total_amount"),
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra header columns for every landed file."""
    lines_df = InputTables(spark, data_dir).file_lines
    return check_headers(lines_df, PAYMENT_FILE_LAYOUT).union(
        check_headers(lines_df, IMPORTANCE_FILE_LAYOUT)
    )


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into valid and rejected rows, and return the rejected rows with reasons."""
    payments = InputTables(spark, data_dir).payments
    output_dir = generate_output_path(spark, "validated")
    rejected_df = loading.validate_payments(payments, output_dir).quarantine.read()
    return rejected_df.select(
        "row_no", "customer", "merchant", "amount", "fraud", "reasons"
    )


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip surrounding single quotes from the export's postal codes and other string columns."""
    return quality.strip_quotes(InputTables(spark, data_dir).payments)


def profile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the export: null count, distinct count, skew and string length."""
    return quality.profile_columns(InputTables(spark, data_dir).payments)


def pending_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work queue, oldest first, with the pending count that decides when a run can end."""
    return manifest.build_pending_queue(InputTables(spark, data_dir).manifest)


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed chunks, pending chunks and pending bytes per day."""
    tables = InputTables(spark, data_dir)
    return manifest.compute_daily_backlog(tables.manifest, tables.stored_files)


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unprocessed files in the input directory, whether or not they are in the manifest."""
    tables = InputTables(spark, data_dir)
    return manifest.find_unprocessed_files(tables.stored_files, tables.manifest)


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chunk files that are lost, expired, unregistered, registered twice or empty."""
    tables = InputTables(spark, data_dir)
    return manifest.find_manifest_mismatches(tables.manifest, tables.stored_files)


def resent_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate chunk files that were resent under a new name and would be double-counted."""
    tables = InputTables(spark, data_dir)
    return find_resent_files(tables.file_lines, tables.stored_files)
