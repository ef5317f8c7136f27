"""Store maintenance and reporting plans. Each job runs on a new store built from the inputs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.jobs import corrections, maintenance, outbox, statistics
from tillwatch.operators import detection_table
from tillwatch.parallel import run_concurrently
from tillwatch.rules import DEFAULT_RULES, UPGRADE
from tillwatch.sources.tables import InputTables
from tillwatch.store import Store
from tillwatch.workspace import generate_output_path

# Default timestamp for updates: the end of the month that the payments cover.
MONTH_CLOSE = datetime(2025, 4, 1, tzinfo=UTC)

BUSY_MERCHANTS_WITH_DETECTIONS = """
SELECT merchant_id, total_transactions, coalesce(detection_count, 0) AS detection_count,
    last_detection_time, coalesce(known_customers, 0) AS known_customers
FROM (SELECT * FROM merchant_stats WHERE total_transactions > ?)
LEFT JOIN (
    SELECT merchant_id, count(*) AS detection_count, max(detection_time) AS last_detection_time
    FROM pattern_detections WHERE pattern_id = ? GROUP BY merchant_id
) USING (merchant_id)
LEFT JOIN (
    SELECT merchant_id, count(*) AS known_customers
    FROM customer_merchant_stats GROUP BY merchant_id
) USING (merchant_id)
"""


def init_store_skip_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store that has only a manifest, skip its backlog, and return the manifest."""
    store = _create_store(spark)
    store.manifest.replace(InputTables(spark, data_dir).manifest)
    maintenance.start_up(store, skip_backlog=True)
    skipped = F.col("outcome").eqNullSafe(maintenance.SKIPPED).alias("skipped")
    return store.manifest.read(details=True).select(*schemas.MANIFEST_SCHEMA, skipped)


def register_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register CSV files that are missing from the manifest so that detection processes them."""
    tables = InputTables(spark, data_dir)
    store = _create_store(spark)
    store.manifest.replace(tables.manifest)
    return maintenance.register_new_files(store, tables.stored_files)


def mark_chunks_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all pending chunks as processed and return the manifest with each file's status."""
    tables = InputTables(spark, data_dir)
    store = _create_store(spark)
    store.manifest.replace(tables.manifest)
    maintenance.skip_pending_chunks(store, tables.stored_files, tables.file_lines)
    manifest = store.manifest.read(details=True).fillna({"outcome": "untouched"})
    return manifest.select("chunk_id", "processed", "outcome", "data_lines")


def flush_detections(
    spark: SparkSession, data_dir: str, flush_time: datetime = MONTH_CLOSE
) -> DataFrame:
    """Flush the buffered detections that a failed write missed and return the inserted rows."""
    tables = InputTables(spark, data_dir)
    store = _create_store(spark)
    store.detections.replace(tables.prior_detections)
    return outbox.flush(store, tables.detection_buffer, flush_time)


def export_detections_ist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's detections to CSV in Asia/Kolkata time and read them back."""
    return outbox.export(
        _create_store(spark), InputTables(spark, data_dir).prior_detections
    )


def dedup_stored_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored detections and return the remaining rows with their copy counts."""
    store = _create_store(spark)
    store.detections.replace(InputTables(spark, data_dir).prior_detections)
    return maintenance.repair_detections(store).select(
        *schemas.STORED_DETECTION_SCHEMA, "copies"
    )


def upsert_merchant_totals(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_CLOSE
) -> DataFrame:
    """Upsert the payments into the stored merchant totals as one batch and return the table."""
    tables = InputTables(spark, data_dir)
    store = _create_store(spark)
    store.merchant_stats.replace(tables.prior_merchant_stats)
    statistics.add_to_merchant_totals(store, tables.payments, "payments", run_time)
    return store.merchant_stats.read()


def merge_customer_merchant_stats(
    spark: SparkSession, data_dir: str, run_time: datetime = MONTH_CLOSE
) -> DataFrame:
    """Merge the payments into the totals per customer and merchant and return the table."""
    tables = InputTables(spark, data_dir)
    store = _create_store(spark)
    store.pair_stats.replace(tables.prior_pair_stats)
    statistics.add_to_pair_totals(store, tables.payments, "payments", run_time)
    return store.pair_stats.read()


def rebuild_merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merchant table from all payments, with distinct male and female customers."""
    store = _create_store(spark)
    statistics.rebuild_merchant_stats(store, InputTables(spark, data_dir).payments)
    return store.merchant_stats.read().drop("last_updated")


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the store for high-volume merchants and their upgrades using parameterized SQL."""
    tables = InputTables(spark, data_dir)
    store = _create_store(spark)
    run_concurrently(
        spark,
        lambda: store.detections.replace(tables.prior_detections),
        lambda: store.merchant_stats.replace(tables.prior_merchant_stats),
        lambda: store.pair_stats.replace(tables.prior_pair_stats),
    )
    parameters = [DEFAULT_RULES.busy_above, UPGRADE.pattern_id]
    return store.select(BUSY_MERCHANTS_WITH_DETECTIONS, parameters)


def open_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions that were never acknowledged or have recurred since last acknowledged."""
    return detection_table.get_open_actions(
        InputTables(spark, data_dir).prior_detections
    )


def acknowledge_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledge the detections covered by completed actions and return the detection table."""
    tables = InputTables(spark, data_dir)
    store = _create_store(spark)
    store.detections.replace(tables.prior_detections)
    changed = corrections.acknowledge(store, tables.detection_buffer)
    detections = store.detections.read()
    flags = {
        "changed": changed,
        "still_open": detection_table.get_open_detections(detections),
    }
    for flag, df in flags.items():
        flagged = df.select("detection_id", F.lit(True).alias(flag))
        detections = detections.join(flagged, "detection_id", "left").fillna(
            {flag: False}
        )
    return detections


def detection_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection counts, duplicate counts and duration for each prior run and pattern."""
    return detection_table.build_run_report(
        InputTables(spark, data_dir).prior_detections
    )


def _create_store(spark: SparkSession) -> Store:
    return Store(spark, generate_output_path(spark, "store"))
