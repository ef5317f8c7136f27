"""Plans that run the streaming jobs over the input tables and return their final state."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.digests import get_processed_chunks
from tillwatch.jobs.ingest import IngestJob
from tillwatch.jobs.maintenance import register_new_files
from tillwatch.operators.joins import Lookup
from tillwatch.operators.manifest import is_pending
from tillwatch.operators.patterns import DETECTION_COLUMNS
from tillwatch.sources.chunk_readers import LineTableReader
from tillwatch.sources.tables import InputTables
from tillwatch.store import Store
from tillwatch.streaming.alerts import SmallTicketAlerts
from tillwatch.streaming.detection import CHUNKS_PER_BATCH, StreamingDetection
from tillwatch.streaming.enrichment import ImportanceEnrichment
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.landing import ChunkConfirmations, LateChunkLedger
from tillwatch.streaming.merchants import GenderBalance, MerchantTotals, MerchantWindows
from tillwatch.streaming.replay import MIN_REPLAY_BATCHES, replay
from tillwatch.streaming.sessions import CustomerSessions
from tillwatch.streaming.sightings import DistinctPayments
from tillwatch.workspace import generate_output_path


def stream_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as chunk files, run streaming detection, and return the detections."""
    tables = InputTables(spark, data_dir)
    store = Store(spark, generate_output_path(spark, "store"))
    store.merchant_stats.replace(tables.prior_merchant_stats)
    chunk_count = IngestJob(store, tables.payments).run()
    chunks_per_batch = min(
        CHUNKS_PER_BATCH, math.ceil(max(1, chunk_count) / MIN_REPLAY_BATCHES)
    )
    job = StreamingDetection(
        store, tables.importance, chunks_per_batch=chunks_per_batch
    )
    job.watch().awaitTermination()
    return store.detections.read(details=True).select("chunk_seq", *DETECTION_COLUMNS)


def stream_poll_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the manifest while new files are registered and return each chunk's detections."""
    tables = InputTables(spark, data_dir)
    store = Store(spark, generate_output_path(spark, "store"))
    store.manifest.replace(tables.manifest)
    store.merchant_stats.replace(tables.prior_merchant_stats)
    # Every micro-batch scans the file_lines table, so process all pending chunks in one batch.
    reader = LineTableReader(tables.file_lines, tables.stored_files)
    job = StreamingDetection(store, tables.importance, reader, chunks_per_batch=None)
    with job.polling() as query:
        job.catch_up(query)
        register_new_files(
            Store(spark, store.root), tables.stored_files, chunk_id=F.col("path")
        )

    detections = store.detections.read(details=True).select(
        "chunk_id", *DETECTION_COLUMNS
    )
    return get_processed_chunks(store).join(detections, "chunk_id", "left")


def stream_late_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay files in arrival order and return merchant running totals in manifest order."""
    tables = InputTables(spark, data_dir)
    pending_paths = tables.manifest.filter(is_pending()).select("path").distinct()
    arrivals = Lookup.of(
        tables.stored_files.join(pending_paths, "path").drop("size_bytes"), ["path"]
    )
    job = LateChunkLedger(
        spark, _folder(spark), tables.manifest, tables.prior_merchant_stats
    )
    replay(
        job, [(arrivals.attach(tables.file_lines, spread_by="line_no"), "modified_at")]
    )
    return job.table.read()


def stream_match_files_to_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk that has a ``created_at``, flagging whether its file arrived on time."""
    tables = InputTables(spark, data_dir)
    timestamped_chunks = tables.manifest.dropna(subset=["created_at"])
    job = ChunkConfirmations(spark, _folder(spark))
    replay(
        job, [(timestamped_chunks, "created_at"), (tables.stored_files, "modified_at")]
    )
    job.settle()
    return job.table.read()


def stream_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add streamed payment counts to the stored merchant totals."""
    tables = InputTables(spark, data_dir)
    return _run_unordered_stream(
        MerchantTotals(spark, _folder(spark), tables.prior_merchant_stats), tables
    )


def stream_merchant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each merchant's payments, fraud and revenue over sliding 24-hour windows."""
    return _run_unordered_stream(
        MerchantWindows(spark, _folder(spark)), InputTables(spark, data_dir)
    )


def stream_enrich_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its customer's lowest weight, preferring same-merchant weights."""
    tables = InputTables(spark, data_dir)
    return _run_unordered_stream(
        ImportanceEnrichment(spark, _folder(spark), tables.importance), tables
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's payments, merging sessions that a late payment connects."""
    return _run_unordered_stream(
        CustomerSessions(spark, _folder(spark)), InputTables(spark, data_dir)
    )


def stream_gender_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct male and female customers per merchant and record when DEI-NEEDED first fired."""
    payments = InputTables(spark, data_dir).payments
    job = GenderBalance(spark, _folder(spark))
    return _run_ordered_stream(
        job, payments.select("row_no", "merchant", "customer", "gender")
    )


def stream_child_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per customer-merchant pair, when its history first meets the small-ticket rule."""
    payments = InputTables(spark, data_dir).payments
    job = SmallTicketAlerts(spark, _folder(spark))
    return _run_ordered_stream(
        job, payments.select("row_no", "customer", "merchant", "amount")
    )


def stream_dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment stream, regardless of how late a duplicate arrives."""
    payments = InputTables(spark, data_dir).payments
    return _run_ordered_stream(DistinctPayments(spark, _folder(spark)), payments)


def _folder(spark: SparkSession) -> str:
    return generate_output_path(spark, "stream")


def _run_unordered_stream(job: StreamJob, tables: InputTables) -> DataFrame:
    """Run an order-independent job directly on the export files and return its output table."""
    job.start(tables.payment_stream()).awaitTermination()
    return job.table.read()


def _run_ordered_stream(job: StreamJob, payments: DataFrame) -> DataFrame:
    """Replay payments through a job in ascending ``row_no`` order and return its output table."""
    replay(job, [(payments, "row_no")])
    return job.table.read()
