"""Ingest, detection, recovery and correction plans, each run against a new store."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import corrections, loading
from tillwatch.jobs.detect import DetectionJob
from tillwatch.jobs.ingest import IngestJob
from tillwatch.jobs.run import ingest_and_detect
from tillwatch.operators.chunking import CHUNK_SIZE, ChunkPlan
from tillwatch.operators.findings import count_by_pattern
from tillwatch.operators.patterns import DETECTION_COLUMNS
from tillwatch.parallel import run_concurrently
from tillwatch.rules import UPGRADE
from tillwatch.schemas import IMPORTANCE_FILE_LAYOUT, PAYMENT_FILE_LAYOUT
from tillwatch.sources.chunk_files import CHUNKS_PER_GROUP, ChunkFiles
from tillwatch.sources.chunk_readers import LineTableReader
from tillwatch.sources.tables import InputTables
from tillwatch.store import Store
from tillwatch.workspace import generate_output_path

CHUNK_EXTENT = ["first_row_no", "last_row_no", "row_count"]

# Write even small exports in several batches so that detection can overlap with ingest.
MIN_LOTS = 3


def run_ingest_and_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into chunk files, run detection on each, and return stored detections."""
    tables = InputTables(spark, data_dir)
    store = _create_seeded_store(tables)
    ingest_and_detect(store, tables.payments, tables.importance)
    return store.detections.read(details=True).select("chunk_seq", *DETECTION_COLUMNS)


def run_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and detection concurrently on the raw CSV exports and return stored detections."""
    tables = InputTables(spark, data_dir)
    store = _create_seeded_store(tables)
    payments, importance = run_concurrently(
        spark,
        lambda: _load_landed_payments(tables, store),
        lambda: _load_landed_importance(tables, store),
    )
    chunks_per_batch = min(
        CHUNKS_PER_GROUP, max(1, payments.count() // (MIN_LOTS * CHUNK_SIZE))
    )
    ingest_and_detect(store, payments, importance, lot_size=chunks_per_batch)
    return store.detections.read(details=True).select("chunk_seq", *DETECTION_COLUMNS)


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid rows of a raw CSV export to chunk files and read them back."""
    store = Store(spark, generate_output_path(spark, "store"))
    chunk_count = IngestJob(
        store, _load_landed_payments(InputTables(spark, data_dir), store)
    ).run()
    ingested = ChunkFiles(spark, store.root).read_numbered(
        range(chunk_count), CHUNK_SIZE
    )
    return ingested.select("position", "chunk_seq", *PAYMENT_FILE_LAYOUT.columns)


def ingest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV chunks and return the manifest with per-file statistics."""
    store = Store(spark, generate_output_path(spark, "store"))
    IngestJob(store, InputTables(spark, data_dir).payments, read_back=True).run()
    return store.manifest.read(details=True).select(
        "chunk_seq", "chunk_id", "path", "processed", *CHUNK_EXTENT, "total_amount"
    )


def chunk_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chunk boundaries from row numbers alone, as a dry run of ingest."""
    return ChunkPlan(InputTables(spark, data_dir).payments).extents()


def detect_pending_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the chunk files marked as pending in the manifest and return the detections."""
    store = _create_processed_store(InputTables(spark, data_dir))
    return store.detections.read(details=True).select("chunk_id", *DETECTION_COLUMNS)


def backfill_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from late importance files and return each customer's old and new upgrade counts."""
    tables = InputTables(spark, data_dir)
    store = _create_seeded_store(tables)
    ingest_and_detect(store, tables.payments, tables.importance)
    before = store.detections.read(details=True).withColumn("is_old", F.lit(True))
    corrections.backfill_upgrades(
        store, tables.importance.union(_load_landed_importance(tables, store))
    )
    after = store.detections.read(details=True).withColumn("is_old", F.lit(False))
    return (
        before.union(after)
        .filter(F.col("pattern_id") == UPGRADE.pattern_id)
        .groupBy("chunk_seq", "merchant_id", "customer_name")
        .agg(
            F.count_if("is_old").alias("old_count"),
            F.count_if(~F.col("is_old")).alias("new_count"),
        )
    )


def withdraw_doubled_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back duplicate chunks and return the remaining and removed counts per merchant."""
    tables = InputTables(spark, data_dir)
    store = _create_processed_store(tables)
    withdrawals = corrections.Withdrawals(store)
    withdrawals.withdraw(corrections.find_duplicate_chunks(store, tables.file_lines))
    metrics = {
        "total_transactions": (store.merchant_stats, F.col("total_transactions")),
        "removed_payments": (withdrawals.chunks, F.col("chunk_count")),
        "detection_count": (store.detections, F.lit(1)),
        "removed_detections": (withdrawals.detections, F.lit(1)),
    }
    metric_dfs = (
        table.read().select("merchant_id", value.alias(name))
        for name, (table, value) in metrics.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in metrics]
    return combined.dropna(subset=["merchant_id"]).groupBy("merchant_id").agg(*sums)


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest restart and return the manifest with the run that registered each chunk.

    The first run registers half of the chunks, then stops after writing the next file but before
    registering it. The two runs share only the store directory.
    """
    payments = InputTables(spark, data_dir).payments
    root = generate_output_path(spark, "store")
    first_job = IngestJob(Store(spark, root), payments, read_back=True)
    first_job.run(stop=first_job.chunk_count // 2)
    first_job.land_next()

    store = Store(spark, root)
    IngestJob(store, payments, read_back=True).run()
    return store.manifest.read(details=True).select(
        "chunk_seq", *CHUNK_EXTENT, "registered_by_run"
    )


def resume_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a detection restart and return each merchant's stored total and detection counts.

    The first run completes half of the chunks, then stops at the worst-case point: the next chunk
    has been added to the totals but is still pending. The two runs share only the store directory.
    """
    tables = InputTables(spark, data_dir)
    store = _create_seeded_store(tables)
    chunk_count = IngestJob(store, tables.payments).run()

    first_job = DetectionJob(store, tables.importance)
    first_job.run(max_chunks=chunk_count // 2)
    if batch := first_job.claim(max_chunks=1):
        first_job.judge(batch)

    store = Store(spark, store.root)
    DetectionJob(store, tables.importance).run()
    detections = store.detections.read().withColumn("detection_count", F.lit(1))
    counts = count_by_pattern(detections, "merchant_id")
    totals = store.merchant_stats.read().select("merchant_id", "total_transactions")
    return totals.join(counts, "merchant_id", "left").fillna(0)


def _create_seeded_store(tables: InputTables) -> Store:
    """Create a store seeded with the prior merchant totals."""
    store = Store(tables.spark, generate_output_path(tables.spark, "store"))
    store.merchant_stats.replace(tables.prior_merchant_stats)
    return store


def _create_processed_store(tables: InputTables) -> Store:
    """Create a seeded store and run detection on the manifest's pending chunks."""
    store = _create_seeded_store(tables)
    store.manifest.replace(tables.manifest)
    DetectionJob(store, tables.importance, LineTableReader(tables.file_lines)).run()
    return store


def _load_landed_payments(tables: InputTables, store: Store) -> DataFrame:
    payment_lines = tables.file_lines.filter(
        F.col("path").startswith(PAYMENT_FILE_LAYOUT.folder)
    )
    return loading.load_export(payment_lines, f"{store.root}/loads/payments")


def _load_landed_importance(tables: InputTables, store: Store) -> DataFrame:
    output_dir = f"{store.root}/loads/importance"
    loaded = loading.load_files(tables.file_lines, IMPORTANCE_FILE_LAYOUT, output_dir)
    return loaded.rows.read().select(*IMPORTANCE_FILE_LAYOUT.columns)
