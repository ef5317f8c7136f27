"""Corrections to stored detection results. Do not run them while a detection job uses the store."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_now
from tillwatch.jobs.digests import History, merchant_counts
from tillwatch.jobs.recorder import DetectionRecorder
from tillwatch.jobs.waves import recover_open_wave
from tillwatch.operators import detection_table
from tillwatch.operators.chunking import Chunks
from tillwatch.operators.joins import Lookup
from tillwatch.operators.resent_files import find_resent_files
from tillwatch.operators.rollups import increment_merchant_totals
from tillwatch.operators.upgrade import build_ledger_from_ranked
from tillwatch.rules import DEFAULT_RULES, UPGRADE, Rules
from tillwatch.store import Store, Table
from tillwatch.store.layout import DETECTION_DETAILS_SCHEMA
from tillwatch.store.table import APPEND, TOMBSTONE_COLUMN
from tillwatch.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

WITHDRAWN = "withdrawn"


def acknowledge(store: Store, completed_actions: DataFrame) -> DataFrame:
    """Mark detections covered by completed actions as processed and return the updated rows.

    An action covers the detections with the same ``action_type``, ``customer_name`` and
    ``merchant_id`` up to its ``detection_time``, regardless of which run produced them.
    """
    detections = store.detections
    label = f"acknowledge-{store.detections.next_number()}"
    unprocessed = detections.read(details=True).filter(
        ~F.col("processed").eqNullSafe(True)
    )
    with scratch_scope():
        covered = detection_table.get_covered_detections(unprocessed, completed_actions)
        detections.upsert(covered.withColumn("processed", F.lit(True)), label)
    updated = detections.read_part(label)
    log.info("acknowledged %d detections", updated.count())
    return updated


def backfill_upgrades(
    store: Store, importance: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Recompute the stored UPGRADE detections from the full ``importance`` table (old and new rows).

    Detection is rerun on the stored chunk digests. Detections that still apply are left untouched;
    inserts and deletes are written atomically, so a failure changes nothing.
    """
    recover_open_wave(store)
    is_upgrade = F.col("pattern_id") == UPGRADE.pattern_id
    with scratch_scope():
        history = History.of(store)
        recorder = DetectionRecorder(importance, rules)
        recomputed = recorder.detections(
            history.digest, history.chunks, history.opening
        )
        expected = materialize(recomputed.filter(is_upgrade))
        stored = store.detections.read(details=True).filter(is_upgrade)
        existing_ids = stored.join(history.chunks, "chunk_id", "left_semi").select(
            "detection_id"
        )
        inserts = expected.join(existing_ids, "detection_id", "left_anti")
        deletes = existing_ids.join(expected, "detection_id", "left_anti").withColumn(
            TOMBSTONE_COLUMN, F.lit(True)
        )
        changes = inserts.unionByName(deletes, allowMissingColumns=True)
        store.detections.upsert(changes, f"backfill-{store.detections.next_number()}")


def find_duplicate_chunks(store: Store, lines: DataFrame) -> DataFrame:
    """Return each processed ``chunk_id`` whose file, or a copy of it, was processed earlier."""
    processed = store.manifest.read(details=True).filter(
        "outcome = 'read' AND wave IS NOT NULL"
    )
    files = processed.groupBy("path").agg(F.min("created_at").alias("modified_at"))
    duplicate_files = Lookup.of(
        find_resent_files(lines, files).drop("line_count"), ["path"]
    )
    chunks = duplicate_files.attach(processed, spread_by="chunk_id", how="left").select(
        "chunk_id",
        F.coalesce("original_path", "path").alias("content"),
        F.struct("wave", "turn").alias("place"),
    )
    earliest = Lookup.of(
        chunks.groupBy("content").agg(F.min("place").alias("first")), ["content"]
    )
    return (
        earliest.attach(chunks, spread_by="chunk_id")
        .filter("place > first")
        .select("chunk_id")
    )


class Withdrawals:
    """Rolls back processed chunks from a store and keeps an audit log of what was removed.

    Attributes:
        chunks: the withdrawn chunks, with each merchant's payment count as ``chunk_count``.
        detections: the withdrawn detections, as they were stored.
    """

    def __init__(self, store: Store, rules: Rules = DEFAULT_RULES):
        self._store = store
        self._rules = rules
        chunk_schema = {
            "chunk_id": "string",
            "merchant_id": "string",
            "chunk_count": "bigint",
        }
        self.chunks = Table(store.spark, f"{store.root}/withdrawn_chunks", chunk_schema)
        detection_schema = store.detections.columns | DETECTION_DETAILS_SCHEMA
        self.detections = Table(
            store.spark, f"{store.root}/withdrawn_detections", detection_schema
        )

    def withdraw(self, chunk_ids: DataFrame) -> None:
        """Update totals and detections as if these chunks had never been processed.

        UPGRADE detections in other chunks are deleted where the merchant no longer has enough
        payments. Chunks that produced no rows or are already withdrawn are skipped. The audit log
        is written first, so the next call completes a withdrawal that failed partway.
        """
        recover_open_wave(self._store)
        logged_labels = [
            part.label for part in self.chunks.parts() if part.kind == APPEND
        ]
        for label in self._store.manifest.lacking(logged_labels):
            with scratch_scope():
                self._apply(History.of(self._store), label)

        with scratch_scope():
            history = History.of(self._store)
            selected = history.chunks.join(chunk_ids, "chunk_id", "left_semi")
            chunk_seqs = selected.select("chunk_id", F.col("turn").alias("chunk_seq"))
            counts = materialize(
                history.digest.rows.filter("place = 1").join(chunk_seqs, "chunk_seq")
            )
            if not counts.isEmpty():
                label = f"withdrawal-{self.chunks.next_number()}"
                self.chunks.append(counts, label)
                self._apply(history, label)

    def _apply(self, history: History, label: str) -> None:
        store = self._store
        counts = self.chunks.read_part(label)
        withdrawn_ids = counts.select("chunk_id").distinct()
        if not self.detections.has(label):
            self.detections.append(self._unfounded(history, withdrawn_ids), label)
        tombstones = self.detections.read_part(label).withColumn(
            TOMBSTONE_COLUMN, F.lit(True)
        )
        store.detections.upsert(tombstones, label)

        negated = counts.withColumns(
            {"chunk_count": -F.col("chunk_count"), "place": F.lit(1)}
        )
        totals = store.merchant_stats.read()
        store.merchant_stats.upsert(
            increment_merchant_totals(totals, merchant_counts(negated), utc_now()),
            label,
        )
        entries = store.manifest.read(details=True).join(
            withdrawn_ids, "chunk_id", "left_semi"
        )
        store.manifest.upsert(entries.withColumn("outcome", F.lit(WITHDRAWN)), label)

    def _unfounded(self, history: History, withdrawn_ids: DataFrame) -> DataFrame:
        """Return the withdrawn chunks' detections and the upgrades that relied on their payments."""
        retained_chunks = history.chunks.join(withdrawn_ids, "chunk_id", "left_anti")
        chunk_seqs = materialize(
            retained_chunks.select("chunk_id", F.col("turn").alias("chunk_seq"))
        )
        retained_digest = Chunks(
            history.digest.rows.join(chunk_seqs, "chunk_seq", "left_semi")
        )
        ledger = build_ledger_from_ranked(retained_digest, history.opening, self._rules)
        ineligible = ledger.filter(~F.col("eligible")).join(chunk_seqs, "chunk_seq")

        stored = self._store.detections.read(details=True)
        upgrades = stored.filter(F.col("pattern_id") == UPGRADE.pattern_id)
        invalid_upgrades = upgrades.join(
            ineligible, ["chunk_id", "merchant_id"], "left_semi"
        )
        return stored.join(withdrawn_ids, "chunk_id", "left_semi").unionByName(
            invalid_upgrades
        )
