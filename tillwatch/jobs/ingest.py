"""Ingest job: write the payment export as ordered CSV chunks and register each as pending."""

import logging
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.numbers import cents, sum_cents
from tillwatch.operators.chunking import CHUNK_SIZE, ChunkPlan
from tillwatch.parallel import run_concurrently, in_order
from tillwatch.sources.chunk_files import CHUNKS_PER_GROUP, ChunkFiles
from tillwatch.store import Store
from tillwatch.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Concurrent batches keep the executors busy while one batch's files are being committed.
MAX_CONCURRENT_BATCHES = 3

_CHUNK_IDENTITY_COLUMNS = [
    "chunk_seq",
    "first_row_no",
    "last_row_no",
    "row_count",
    "checksum",
]


class IngestJob:
    """A single ingest run, which resumes from the progress recorded in the manifest.

    Chunks are ingested in batches: a batch's files are written first, then its manifest rows. Chunk
    ids and contents depend only on the export, so a file that was written but never registered is
    reused. On restart, existing chunks are first validated against the export by checksum.

    Args:
        export: the export name; see ``ChunkFiles``.
        read_back: read each file before registering it, to validate its rows and record its
            ``total_amount``. Otherwise the rows are validated when detection reads them.

    Attributes:
        chunk_count: the number of chunks in the export.
        registered: the number of those chunks registered in the manifest.

    Raises:
        MissingColumnsError: if the payments lack a required column.
        ValueError: if the registered chunks of ``export`` were created from different payments.
    """

    def __init__(
        self,
        store: Store,
        payments: DataFrame,
        export: str = "payments",
        chunk_size: int = CHUNK_SIZE,
        lot_size: int = CHUNKS_PER_GROUP,
        read_back: bool = False,
    ):
        self._store = store
        self._files = ChunkFiles(store.spark, store.root, export, lot_size)
        self._plan = ChunkPlan(
            schemas.conform_to_schema(payments, schemas.PAYMENTS_SCHEMA, export),
            chunk_size,
        )
        self._chunk_size = chunk_size
        self._read_back = read_back
        self.chunk_count = self._plan.chunk_count

        export_entries = store.manifest.read(details=True).filter(
            self._files.owns_chunk_id()
        )
        progress = export_entries.agg(F.count("chunk_seq"), F.max("registered_by_run"))
        self.registered, last_run = progress.first()
        self._run_no = (last_run or 0) + 1
        if self.registered:
            completed = range(min(self.registered, self.chunk_count))
            self._require_same(
                export_entries,
                _build_manifest_entries(self._plan.rows_of(completed)),
                _CHUNK_IDENTITY_COLUMNS,
            )

    def run(self, stop: int | None = None) -> int:
        """Write and register the remaining chunks, or those below ``stop``, and return the count."""
        return sum(map(len, self.land_lots(stop)))

    def land_lots(
        self, stop: int | None = None, halt: Event | None = None
    ) -> Iterator[range]:
        """Like ``run``, but yield each batch once it is registered and stop when ``halt`` is set."""
        stop = self.chunk_count if stop is None else min(stop, self.chunk_count)
        if not (remaining := range(self.registered, stop)):
            return
        with scratch_scope():
            batches = self._files.deal_into_lots(
                self._plan.rows_of(remaining), remaining
            )
            tasks = (
                partial(self._land, batch, payments) for batch, payments in batches
            )
            with closing(
                in_order(self._store.spark, tasks, MAX_CONCURRENT_BATCHES)
            ) as results:
                for batch, entries in results:
                    self._register(batch, entries)
                    yield batch
                    if halt and halt.is_set():
                        return

    def land_next(self) -> None:
        """Write the file of the first unregistered chunk, if any, without registering it."""
        if next_chunk := range(self.registered, self.chunk_count)[:1]:
            with scratch_scope():
                self._land(next_chunk, self._plan.rows_of(next_chunk))

    def _land(self, batch: range, payments: DataFrame) -> tuple[range, DataFrame]:
        """Validate existing files, write missing ones, and return the batch and its manifest rows."""
        entries = _build_manifest_entries(payments)
        if existing_seqs := self._files.landed(batch):
            file_checksums = (
                self._files.read(batch).groupBy("chunk_seq").agg(_checksum())
            )
            self._require_same(file_checksums, entries, ["chunk_seq", "checksum"])
        tasks = [partial(materialize, entries)]
        if len(existing_seqs) < len(batch):
            unwritten = payments.filter(~F.col("chunk_seq").isin(existing_seqs))
            tasks.append(partial(self._files.write, unwritten, batch, self._chunk_size))
        return batch, run_concurrently(self._store.spark, *tasks)[0]

    def _require_same(
        self, stored: DataFrame, expected: DataFrame, columns: list[str]
    ) -> None:
        if mismatch := stored.join(expected, columns, "left_anti").first():
            raise ValueError(
                f"chunk {mismatch.chunk_seq} of export {self._files.export!r} was cut from other "
                "payments or at another size; give this export a new name"
            )

    def _register(self, batch: range, entries: DataFrame) -> None:
        """Atomically append the next batch's manifest rows. Fails unless every file is complete."""
        if self._read_back:
            payments = self._files.read(batch).withColumn("cents", cents())
            file_stats = payments.groupBy("chunk_seq", "path").agg(
                _checksum(), sum_cents().alias("total_amount")
            )
            joined = entries.join(file_stats, ["chunk_seq", "checksum"], "left")
        else:
            joined = entries.join(self._files.listing(batch), "chunk_seq", "left")

        chunk_id = self._files.chunk_id()
        incomplete_error = F.raise_error(
            F.concat(chunk_id, F.lit(" was not landed whole"))
        )
        metadata_cols = {
            "chunk_id": F.when(F.col("path").isNotNull(), chunk_id).otherwise(
                incomplete_error
            ),
            "registered_by_run": F.lit(self._run_no),
        }
        label = f"ingest-{self._files.export}-{batch.start}"
        self._store.manifest.append(joined.withColumns(metadata_cols), label)
        self.registered = batch.stop
        log.info(
            "registered chunks %d to %d of %d",
            batch.start + 1,
            batch.stop,
            self.chunk_count,
        )


def _build_manifest_entries(payments: DataFrame) -> DataFrame:
    """Compute each chunk's row range, row count and checksum from its rows in the export."""
    return payments.groupBy("chunk_seq").agg(
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        F.count("*").alias("row_count"),
        _checksum(),
    )


def _checksum() -> Column:
    """Return an aggregate checksum of payment values, identical for the export and its files."""
    columns = list(schemas.PAYMENT_FILE_LAYOUT.columns)
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    high_low_sums = F.sum(F.shiftright(row_hash, 32)), F.sum(
        row_hash.bitwiseAND(2**32 - 1)
    )
    return F.xxhash64(*high_low_sums).alias("checksum")
