"""The long-running detection service: a streaming query that polls the manifest for work."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.jobs.detect import DetectionJob
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.sources.chunk_readers import ChunkReader
from tillwatch.store import Store
from tillwatch.streaming.job import trigger

CHUNKS_PER_BATCH = 1_000


class StreamingDetection:
    """Processes all current and future pending chunks, regardless of who registers them.

    The manifest is the source of truth, so the landing folder is never scanned, and a chunk with a
    missing or empty file is closed like any other. Each trigger runs the pending files through the
    detectors in batches, oldest first. Each batch is a ``DetectionJob`` wave, with the same results
    and recovery behaviour, so either job can resume the other's work.

    Args:
        chunks_per_batch: the maximum files per batch, or None for no limit. Only affects speed.

    Attributes:
        report: the counts from ``DetectionJob.run``, accumulated across batches.
    """

    def __init__(
        self,
        store: Store,
        importance: DataFrame,
        reader: ChunkReader | None = None,
        rules: Rules = DEFAULT_RULES,
        chunks_per_batch: int | None = CHUNKS_PER_BATCH,
        skip_damaged: bool = False,
    ):
        self.report: Counter[str] = Counter()
        self._store = store
        self._job = DetectionJob(
            store, importance, reader, rules, chunks_per_batch, skip_damaged
        )
        self._polls_begun = self._polls_ended = 0
        self._working, self._halt = Lock(), Event()

    def watch(self, keep_polling: bool = False) -> StreamingQuery:
        """Start or resume the query. Without ``keep_polling``, it stops once nothing is pending."""
        self._halt.clear()
        ticks = self._store.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return (
            ticks.writeStream.option(
                "checkpointLocation", f"{self._store.root}/streams/detection"
            )
            .trigger(**trigger(keep_polling))
            .foreachBatch(lambda *_: self._poll())
            .start()
        )

    @contextmanager
    def polling(self) -> Iterator[StreamingQuery]:
        """Poll while the ``with`` block registers chunks, then drain pending chunks and stop."""
        query = self.watch(keep_polling=True)
        try:
            yield query
            self.catch_up(query)
        finally:
            self._halt.set()
            # Wait for the in-flight batch, since stopping the query would cancel its Spark jobs.
            self._working.acquire()
            self._working.release()
            query.stop()

    def catch_up(self, query: StreamingQuery) -> None:
        """Wait until a polling query has processed all chunks registered so far, or has failed."""
        target_poll = self._polls_begun + 1
        while self._polls_ended < target_poll:
            if query.awaitTermination(0.1):
                raise RuntimeError("detection was stopped while chunks may be pending")

    def _poll(self) -> None:
        with self._working:
            self._polls_begun += 1
            self.report += self._job.run(halt=self._halt)
            self._polls_ended = self._polls_begun
