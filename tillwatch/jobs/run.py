"""End-to-end pipeline: ingest an export and run detection on its chunks as they land."""

from collections import Counter
from queue import SimpleQueue
from threading import Event

from pyspark.sql import DataFrame

from tillwatch.jobs.detect import DetectionJob
from tillwatch.jobs.ingest import IngestJob
from tillwatch.operators.chunking import CHUNK_SIZE
from tillwatch.parallel import run_concurrently
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.sources.chunk_files import CHUNKS_PER_GROUP
from tillwatch.store import Store


def ingest_and_detect(
    store: Store,
    payments: DataFrame,
    importance: DataFrame,
    export_name: str = "payments",
    chunk_size: int = CHUNK_SIZE,
    rules: Rules = DEFAULT_RULES,
    lot_size: int = CHUNKS_PER_GROUP,
    stop_event: Event | None = None,
) -> Counter[str]:
    """Ingest ``payments`` as chunk files, run detection on them, and return the detection report.

    The two jobs run concurrently: detection checks the manifest whenever a group of chunks has
    been registered. Both inputs are validated before the store is modified. The call is
    idempotent: a rerun only completes work that an earlier call left unfinished.

    Args:
        stop_event: set it to stop both jobs after the current chunk group or wave. If either job
            fails, the other stops in the same way and the error is re-raised.
    """
    ingest_job, detection_job = run_concurrently(
        store.spark,
        lambda: IngestJob(store, payments, export_name, chunk_size, lot_size),
        lambda: DetectionJob(store, importance, rules=rules),
    )
    store.create()
    stop_event, has_more_queue = stop_event or Event(), SimpleQueue()

    def run_ingest() -> None:
        try:
            for chunk_group in ingest_job.land_lots(halt=stop_event):
                if chunk_group.stop < ingest_job.chunk_count:
                    has_more_queue.put(True)
        except BaseException:
            stop_event.set()
            raise
        finally:
            has_more_queue.put(False)

    def run_detection() -> Counter[str]:
        report, is_ingesting = Counter(), True
        try:
            while is_ingesting:
                is_ingesting = has_more_queue.get()
                if has_more_queue.empty():
                    report += detection_job.run(halt=stop_event)
        except BaseException:
            stop_event.set()
            raise
        return report

    return run_concurrently(store.spark, run_ingest, run_detection)[1]
