"""Waves: batches of pending chunks that detection processes in a single query plan."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.jobs import digests
from tillwatch.jobs.recorder import finish_recording
from tillwatch.operators import manifest
from tillwatch.operators.activity import CHUNK_SUMMARY_SCHEMA, get_merchant_rows
from tillwatch.operators.chunking import Chunks
from tillwatch.operators.ordered import number_top_k
from tillwatch.store import Store
from tillwatch.workspace import scratch_scope

log = logging.getLogger(__name__)

CORRUPT = "damaged"


@dataclass(frozen=True)
class WaveContents:
    """The portion of a wave that can be processed.

    Attributes:
        chunks: the manifest rows to mark as processed. Excludes the first corrupt chunk and all
            later chunks, unless the wave is configured to skip corrupt chunks.
        digest: the digest of those chunks, with each chunk's ``turn`` as its ``chunk_seq``.
        files: ``path``, ``data_lines``, ``valid`` and ``damaged`` for each existing file.
        blocker: the error message for the corrupt chunk blocking the rest, if any.
    """

    chunks: DataFrame
    digest: Chunks
    files: DataFrame
    blocker: str | None


@dataclass(frozen=True)
class Wave:
    """A persisted claim on pending chunks: their manifest rows, numbered from 1 in ``turn``.

    Attributes:
        is_whole_queue: whether the wave is known to include every chunk pending at claim time.
    """

    store: Store
    number: int
    size: int
    is_whole_queue: bool = False

    @classmethod
    def left_open(cls, store: Store) -> "Wave | None":
        """Return the wave that an earlier run claimed but did not close, if any."""
        claims = store.waves.parts()
        if not claims or store.manifest.has(claims[-1].label):
            return None
        return cls(store, claims[-1].number, store.waves.read().count())

    @classmethod
    def claim(
        cls, store: Store, max_chunks: int | None, skip_corrupt: bool
    ) -> "Wave | None":
        """Claim the oldest pending chunks as a new wave, or return None if none are pending."""
        pending = store.manifest.read(details=True).filter(manifest.is_pending())
        if (queue_length := pending.count()) == 0:
            return None
        size = min(queue_length, max_chunks or queue_length)
        wave = cls(store, store.waves.next_number(), size, size == queue_length)
        metadata_cols = {
            "wave": F.lit(wave.number),
            "skip_damaged": F.lit(skip_corrupt),
        }
        chunks = number_top_k(pending, manifest.queue_order(), size, "turn")
        store.waves.replace(chunks.withColumns(metadata_cols), wave.label)
        return wave

    @property
    def label(self) -> str:
        """The label used for all of this wave's writes."""
        return f"wave-{self.number}"

    @property
    def chunks(self) -> DataFrame:
        """The manifest rows claimed by this wave."""
        return self.store.waves.read_part(self.label)

    def contents(self) -> WaveContents:
        """Validate the stored digests against the row counts registered at ingest."""
        chunks = self.chunks
        wave_digests = digests.read_wave_digests(self.store, self.number)
        files = _check_chunk_files(chunks, wave_digests)
        first_corrupt = F.min(
            F.when(
                F.col("damaged"),
                F.struct("chunk_seq", "path", "rows_read", "row_count"),
            )
        )
        corrupt, skip_corrupt, max_refs_per_file, max_rows = files.agg(
            first_corrupt, F.max("skip_damaged"), F.max("namings"), F.max("rows_read")
        ).first()

        digest = wave_digests.dropna(subset=["place"]).select(*CHUNK_SUMMARY_SCHEMA)
        error = None
        if corrupt and not skip_corrupt:
            error = f"{corrupt.path} holds {corrupt.rows_read} rows, not {corrupt.row_count}"
            chunks = chunks.filter(F.col("turn") < corrupt.chunk_seq)
        if corrupt or (max_refs_per_file or 0) > 1:
            intact_chunks = (
                chunks.join(files.filter("damaged"), "path", "left_anti")
                if corrupt
                else chunks
            )
            digest = digests.join_digests_to_chunks(wave_digests, intact_chunks)
        if not corrupt:
            files = digests.filter_file_rows(wave_digests).withColumn(
                "damaged", F.lit(False)
            )
        present_files = files.dropna(subset=["valid"]).select(
            "path", "data_lines", "valid", "damaged"
        )
        return WaveContents(
            chunks, Chunks(digest, self.size, max_rows or 0), present_files, error
        )

    def close(self, contents: WaveContents) -> Counter[str]:
        """Mark the evaluated chunks as processed and return a report like ``DetectionJob.run``."""
        store = self.store
        files = contents.files.withColumn("present", F.lit(True))
        outcome = F.when(F.col("damaged"), CORRUPT).otherwise(F.col("outcome"))
        processed = manifest.mark_processed(
            contents.chunks, files, "damaged"
        ).withColumn("outcome", outcome)
        store.manifest.upsert(processed, self.label)

        outcomes = store.manifest.read_part(self.label).select(
            F.explode(F.array("outcome", F.lit("chunks"))).alias("outcome"), F.lit(1)
        )
        detections = store.detections.read_part(self.label).select(
            "pattern_id", F.lit(1)
        )
        null_merchants = get_merchant_rows(contents.digest.rows).filter(
            F.col("merchant_id").isNull()
        )
        metrics = outcomes.union(detections).union(
            null_merchants.select(F.lit("rows_without_merchant"), "chunk_count")
        )
        report = Counter(dict(metrics.groupBy("outcome").sum().collect()))
        log.info("%s: %s", self.label, dict(sorted(report.items())))
        return report


def is_wave_label(label: str) -> bool:
    """Return whether a write label belongs to a wave."""
    return label.startswith("wave-")


def recover_open_wave(store: Store) -> None:
    """Complete an open wave if its detections were written; otherwise release its claim."""
    if (wave := Wave.left_open(store)) is None:
        return
    if not store.detections.has(wave.label):
        store.manifest.upsert(wave.chunks.limit(0), wave.label)
        return
    with scratch_scope():
        contents = wave.contents()
        finish_recording(
            store, contents.digest, store.merchant_stats.read(), wave.label
        )
        wave.close(contents)


def _check_chunk_files(chunks: DataFrame, wave_digests: DataFrame) -> DataFrame:
    """Return one row per file path in a wave, comparing expected and actual row counts."""
    expected = (
        chunks.dropna(subset=["path"])
        .groupBy("path")
        .agg(
            F.min("turn").alias("chunk_seq"),
            F.count("*").alias("namings"),
            *(F.max(name).alias(name) for name in ("row_count", "skip_damaged")),
        )
    )
    file_cols = ("path", "namings", "row_count", "skip_damaged", "data_lines", "valid")
    rows_read = F.zeroifnull(F.sum("chunk_count"))
    return (
        wave_digests.filter("place = 1 OR path IS NOT NULL")
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("chunk_seq")
        .agg(
            *(F.max(name).alias(name) for name in file_cols),
            rows_read.alias("rows_read"),
        )
        .withColumn(
            "damaged", F.col("valid") & (F.col("rows_read") != F.col("row_count"))
        )
    )
