"""Streaming jobs that handle late-arriving and missing chunk files in the landing folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import Lookup, join_in_tiles
from tillwatch.operators.ledger import with_running_totals
from tillwatch.operators.manifest import is_pending
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import (
    FILE_LINES_SCHEMA,
    PAYMENT_FILE_LAYOUT,
    STORED_FILES_SCHEMA,
)
from tillwatch.sources.landed import parse_files
from tillwatch.store import Table
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.state import DEFAULT_NUM_BUCKETS, BucketedTable
from tillwatch.workspace import materialize

LEDGER_SCHEMA = {
    "chunk_id": "string",
    "merchant_id": "string",
    "chunk_count": "bigint",
    "running_total": "bigint",
    "eligible": "boolean",
}

LEDGER_KEY = ["merchant_id", "chunk_id"]

# Sort columns that, together with chunk_id, put ledger rows in manifest order.
LEDGER_ORDER_SCHEMA = {"undated": "boolean", "created_at": "timestamp"}

CONFIRMATIONS_SCHEMA = {
    "chunk_id": "string",
    "path": "string",
    "created_at": "timestamp",
    "confirmed": "boolean",
    "modified_at": "timestamp",
    "size_bytes": "bigint",
}

_CHUNK_COLUMNS = ("chunk_id", "path", "created_at")

# A chunk is confirmed if its file was stored within this window around its registration time.
EARLY_ARRIVAL_TOLERANCE = timedelta(seconds=600)
LATE_ARRIVAL_TOLERANCE = timedelta(seconds=60)


class LateChunkLedger(StreamJob):
    """Maintains the merchant ledger in manifest order when chunk files arrive out of order.

    The input is a stream of file lines, with each file fully contained in one batch. A late chunk
    is inserted at its manifest position. Only ledger rows for the batch's merchants are read, and
    only rows whose running total changes are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        manifest: DataFrame,
        initial_totals: DataFrame,
        rules: Rules = DEFAULT_RULES,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        super().__init__(spark, folder)
        pending = manifest.filter(is_pending()).select("chunk_id", "path", "created_at")
        self._chunks = pending.withColumn("undated", F.col("created_at").isNull())
        self._opening = initial_totals
        self._rules = rules
        self.table = BucketedTable(
            spark,
            f"{folder}/ledger",
            LEDGER_SCHEMA,
            LEDGER_KEY,
            LEDGER_ORDER_SCHEMA,
            buckets,
        )

    def store_batch(self, batch: DataFrame, label: str) -> None:
        counts_per_file = (
            parse_files(batch.select(*FILE_LINES_SCHEMA), PAYMENT_FILE_LAYOUT)
            .rows.groupBy("path", F.col("merchant").alias("merchant_id"))
            .agg(F.count("*").alias("chunk_count"))
        )
        counts_per_chunk = join_in_tiles(
            materialize(counts_per_file), self._chunks, ["path"]
        )
        incoming = materialize(counts_per_chunk.drop("path"))
        merchants = incoming.select("merchant_id").distinct()
        existing = self.table.read_for(merchants).withColumnRenamed(
            "running_total", "stored_total"
        )
        new_entries = incoming.join(existing, LEDGER_KEY, "left_anti")
        entries = new_entries.unionByName(existing, allowMissingColumns=True)
        initial_totals = self._opening.join(merchants, "merchant_id", "left_semi")
        ledger = with_running_totals(
            entries, initial_totals, self._rules, [*LEDGER_ORDER_SCHEMA, "chunk_id"]
        )
        changed = ledger.filter(
            ~F.col("running_total").eqNullSafe(F.col("stored_total"))
        )
        self.table.upsert(changed, label)


class ChunkConfirmations(StreamJob):
    """Reconciles the manifest stream with the stream of stored files, one result per chunk.

    Neither stream has a watermark, so late rows are never dropped. A chunk stays pending in a state
    table until its file arrives or ``settle`` marks it as unconfirmed. Each file is assumed to be
    stored only once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/verdicts", CONFIRMATIONS_SCHEMA)
        self._files = Table(spark, f"{folder}/files", STORED_FILES_SCHEMA)
        self._latest = Table(spark, f"{folder}/latest", CONFIRMATIONS_SCHEMA)

    def transform(self, manifest: DataFrame, stored_files: DataFrame) -> DataFrame:
        chunks = manifest.dropna(subset=["created_at"]).select(*_CHUNK_COLUMNS)
        return chunks.unionByName(
            stored_files.select(*STORED_FILES_SCHEMA), allowMissingColumns=True
        )

    def store_batch(self, batch: DataFrame, label: str) -> None:
        is_chunk = F.col("created_at").isNotNull()
        self._files.append(batch.filter(~is_chunk), label)
        chunks = materialize(
            self.waiting().union(batch.filter(is_chunk).select(*_CHUNK_COLUMNS))
        )
        path_lookup = Lookup.of(chunks.select("path").dropna().distinct(), ["path"])
        file_lookup = Lookup.of(
            path_lookup.attach(self._files.read(), spread_by="path"), ["path"]
        )

        is_on_time = (F.col("modified_at") - F.col("created_at")).between(
            -EARLY_ARRIVAL_TOLERANCE, LATE_ARRIVAL_TOLERANCE
        )
        result_columns = {
            name: F.when(is_on_time, F.col(name))
            for name in ("modified_at", "size_bytes")
        }
        result_columns["confirmed"] = F.col("path").isNotNull() & is_on_time
        self._record(
            file_lookup.attach(chunks, "chunk_id", "left").withColumns(result_columns),
            label,
        )

    def waiting(self) -> DataFrame:
        """Return the chunks still pending confirmation because their files haven't arrived."""
        return (
            self._latest.read()
            .filter(F.col("confirmed").isNull())
            .select(*_CHUNK_COLUMNS)
        )

    def settle(self, complete_until: datetime | None = None) -> None:
        """Mark pending chunks as unconfirmed if their files can no longer arrive on time.

        Args:
            complete_until: the time up to which all stored files have been streamed. If omitted,
                all files are assumed to have been streamed.
        """
        is_overdue = F.lit(True)
        if complete_until:
            is_overdue = F.col("created_at") <= complete_until - LATE_ARRIVAL_TOLERANCE
        chunk_statuses = self.waiting().withColumn(
            "confirmed", F.when(is_overdue, False)
        )
        self._record(chunk_statuses, f"settled-{self._latest.next_number()}")

    def _record(self, chunk_statuses: DataFrame, label: str) -> None:
        """Save the chunk statuses, including pending ones, and append the final results."""
        # The previous step may have failed between its two writes.
        for part in self._latest.parts()[-1:]:
            self._append_verdicts(part.label)
        self._latest.replace(chunk_statuses, label)
        self._append_verdicts(label)

    def _append_verdicts(self, label: str) -> None:
        self.table.append(
            self._latest.read_part(label).dropna(subset=["confirmed"]), label
        )
