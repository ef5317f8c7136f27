"""Detection job: process pending chunks, oldest first, and store the resulting detections."""

import logging
from collections import Counter
from threading import Event

from pyspark.sql import DataFrame

from tillwatch.jobs.digests import store_digests
from tillwatch.jobs.recorder import DetectionRecorder, finish_recording
from tillwatch.jobs.waves import Wave, WaveContents, is_wave_label
from tillwatch.operators.joins import Lookup
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.sources.chunk_readers import ChunkReader, FolderReader
from tillwatch.store import Store
from tillwatch.store.parts import Part
from tillwatch.workspace import scratch_scope

log = logging.getLogger(__name__)


class CorruptChunkError(RuntimeError):
    """A chunk file's valid row count differs from the number of rows written at ingest."""


class DetectionJob:
    """A single detection run.

    The queue is processed in batches called waves. Each chunk is still evaluated individually
    against the running totals up to that chunk, so wave size only affects performance. A wave has
    three steps:

    1. ``claim`` records which chunks it contains;
    2. ``judge`` stores their digests and detections, and increments the merchant totals;
    3. ``Wave.close`` marks them processed.

    Every write is tagged with the wave's label. After a failure the next run resumes the same wave
    and skips committed writes, so no payment is double-counted and nothing is lost.

    Args:
        reader: the source of chunk contents; defaults to the files under the store's root. Like
            the rules, it must not change when a failed run is resumed.
        wave_size: maximum chunks per wave. By default a wave includes all pending chunks, so the
            importance weights and merchant totals are joined once regardless of backlog size.
        skip_damaged: skip a corrupt chunk and close it as ``damaged`` instead of failing.

    Raises:
        MissingColumnsError: if the importance table lacks a required column.
    """

    def __init__(
        self,
        store: Store,
        importance: DataFrame,
        reader: ChunkReader | None = None,
        rules: Rules = DEFAULT_RULES,
        wave_size: int | None = None,
        skip_damaged: bool = False,
    ):
        self._store = store
        self._recorder = DetectionRecorder(importance, rules)
        self._reader = reader or FolderReader(store.spark, store.root)
        self._rules = rules
        self._wave_size = wave_size
        self._skip_damaged = skip_damaged
        self._worked_off: set[Part] | None = None

    def run(
        self, max_chunks: int | None = None, halt: Event | None = None
    ) -> Counter[str]:
        """Process chunks until none is pending, ``max_chunks`` is reached, or ``halt`` is set.

        Returns counts of ``chunks``, chunks per outcome (``read``, ``missing``, ``empty``,
        ``bad_header``, ``damaged``), ``rows_without_merchant`` and detections per pattern id.

        Raises:
            CorruptChunkError: after all chunks preceding the corrupt one have been processed.
        """
        metrics, halt = Counter(), halt or Event()
        while (
            max_chunks is None or metrics["chunks"] < max_chunks
        ) and not halt.is_set():
            # A drained queue stays empty until another writer updates the manifest.
            external_parts = {
                part
                for part in self._store.manifest.parts()
                if not is_wave_label(part.label)
            }
            if external_parts == self._worked_off:
                break
            with scratch_scope():
                wave = self.claim(
                    None if max_chunks is None else max_chunks - metrics["chunks"]
                )
                if wave is None:
                    self._worked_off = external_parts
                    break
                contents = self.judge(wave)
                metrics += wave.close(contents)
            if contents.blocker and not self._skip_damaged:
                raise CorruptChunkError(contents.blocker)
            if wave.is_whole_queue:
                self._worked_off = external_parts
        return metrics

    def claim(self, max_chunks: int | None = None) -> Wave | None:
        """Resume an earlier run's open wave or claim a new one; None if nothing is pending."""
        if wave := Wave.left_open(self._store):
            log.info("taking up %s again", wave.label)
            return wave
        chunk_limit = min(filter(None, [self._wave_size, max_chunks]), default=None)
        return Wave.claim(self._store, chunk_limit, self._skip_damaged)

    def judge(self, wave: Wave) -> WaveContents:
        """Run the detectors on a wave, and store its detections and merchant totals."""
        store = self._store
        store_digests(
            store, wave.number, wave.chunks, wave.size, self._reader, self._rules
        )
        contents = wave.contents()
        opening_totals = self._opening_totals(contents)
        if not store.detections.has(wave.label):
            detections = self._recorder.detections(
                contents.digest, contents.chunks, opening_totals
            )
            store.detections.append(detections, wave.label)
        finish_recording(store, contents.digest, opening_totals, wave.label)
        return contents

    def _opening_totals(self, contents: WaveContents) -> DataFrame:
        """Read the stored totals. A size-limited wave keeps only its merchants to reduce shuffle."""
        totals = self._store.merchant_stats.read()
        if self._wave_size is None:
            return totals
        merchants = contents.digest.rows.select("merchant_id").distinct()
        return Lookup.of(merchants, ["merchant_id"]).attach(
            totals, "merchant_id", "left_semi"
        )
