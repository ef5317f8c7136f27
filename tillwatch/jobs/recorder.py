"""Run detection on a batch of chunks and record the resulting detections and merchant totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import stable_key
from tillwatch.functions.times import utc_now
from tillwatch.jobs.digests import merchant_counts
from tillwatch.jobs.outbox import publish
from tillwatch.operators.chunking import Chunks
from tillwatch.operators.patterns import DETECTION_COLUMNS, detect_from_summary
from tillwatch.operators.rollups import increment_merchant_totals
from tillwatch.operators.upgrade import Weights
from tillwatch.rules import Rules
from tillwatch.store import Store


class DetectionRecorder:
    """Builds the detection table rows for one detection run.

    Raises:
        MissingColumnsError: if the importance table is missing a required column.
    """

    def __init__(self, importance: DataFrame, rules: Rules):
        self._rules = rules
        self._weights = Weights.of(importance)
        self._started_at = utc_now()

    def detections(
        self, digest: Chunks, chunks: DataFrame, prior_totals: DataFrame
    ) -> DataFrame:
        """Return the detections for a batch of chunks. Detection ids are stable across retries.

        Args:
            digest: the stored digest of the chunks.
            chunks: each chunk's ``chunk_id``, ``chunk_seq`` and ``turn``, which is its join key
                to the digest.
            prior_totals: the merchant totals before this batch.
        """
        result = detect_from_summary(digest, self._weights, prior_totals, self._rules)
        key_exprs = [
            F.col(name) for name in ("chunk_id", *DETECTION_COLUMNS, "pick_no")
        ]
        metadata_cols = {
            "detection_id": stable_key(*key_exprs),
            "y_start_time": F.lit(self._started_at),
            "detection_time": F.lit(utc_now()),
        }
        chunk_ids = chunks.select("turn", "chunk_id", "chunk_seq")
        detections = result.detections.withColumnRenamed("chunk_seq", "turn").join(
            chunk_ids, "turn"
        )
        return detections.withColumns(metadata_cols)


def finish_recording(
    store: Store, digest: Chunks, prior_totals: DataFrame, label: str
) -> None:
    """Publish the detections already stored under ``label``, then increment the merchant totals.

    The totals are updated last. Until then, the stored totals exclude these chunks, so a retry
    evaluates the chunks exactly as the first attempt did.
    """
    publish(store)
    new_totals = increment_merchant_totals(
        prior_totals, merchant_counts(digest.rows), utc_now()
    )
    store.merchant_stats.upsert(new_totals, label)
