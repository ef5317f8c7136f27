"""Start-up and repair jobs. Run them only while no detection job is using the store."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import stable_key
from tillwatch.jobs.waves import recover_open_wave
from tillwatch.operators import detection_table, manifest
from tillwatch.schemas import PAYMENT_FILE_LAYOUT
from tillwatch.sources.chunk_files import INGESTED_PATH_PREFIX
from tillwatch.sources.folder import list_files
from tillwatch.sources.landed import describe_files
from tillwatch.store import Store, Table
from tillwatch.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

SKIPPED = "skipped"

REMOVED_IDS = {"removed_id": "string", "kept_id": "string"}


def start_up(store: Store, skip_backlog: bool = False) -> None:
    """Create any missing tables. With ``skip_backlog``, also mark pending chunks as skipped."""
    store.create()
    if not skip_backlog:
        return
    recover_open_wave(store)
    pending = _read_pending_chunks(store)
    if count := pending.count():
        skipped = pending.withColumns(
            {"processed": F.lit(True), "outcome": F.lit(SKIPPED)}
        )
        store.manifest.upsert(skipped, f"skip-{store.manifest.next_number()}")
        log.warning("discarded a backlog of %d chunks", count)


def register_new_files(
    store: Store, listing: DataFrame | None = None, chunk_id: Column | None = None
) -> DataFrame:
    """Register landed CSV files that are not in the manifest, and return the new manifest rows.

    A chunk's ``created_at`` is its file's modification time. Files written by the ingest job are
    skipped because it registers them itself. ``listing`` defaults to the store's chunk directory.

    Args:
        chunk_id: expression for each file's chunk id; defaults to one based on a hash of ``path``.
    """
    if listing is None:
        prefix = INGESTED_PATH_PREFIX.removeprefix(PAYMENT_FILE_LAYOUT.folder)
        listing = list_files(
            store.spark, store.root, [PAYMENT_FILE_LAYOUT.folder], skipped=prefix
        )
    path = F.col("path")
    if chunk_id is None:
        chunk_id = F.concat(F.lit("chunk_"), stable_key(path))
    is_external_csv = path.endswith(".csv") & ~path.startswith(INGESTED_PATH_PREFIX)
    files = manifest.find_unprocessed_files(listing, store.manifest.read())
    entries = files.filter(is_external_csv & ~F.col("registered")).select(
        chunk_id.alias("chunk_id"), path, F.col("modified_at").alias("created_at")
    )
    label = f"register-{store.manifest.next_number()}"
    store.manifest.append(entries, label)
    return store.manifest.read_part(label).select(*store.manifest.columns)


def skip_pending_chunks(store: Store, listing: DataFrame, lines: DataFrame) -> None:
    """Mark all pending chunks as processed without detection, recording each file's status."""
    recover_open_wave(store)
    pending = _read_pending_chunks(store)
    if pending.isEmpty():
        return
    present_files = listing.select("path", F.lit(True).alias("present"))
    files = describe_files(lines, PAYMENT_FILE_LAYOUT).join(
        present_files, "path", "full"
    )
    with scratch_scope():
        label = f"close-{store.manifest.next_number()}"
        store.manifest.upsert(manifest.mark_processed(pending, files), label)


def removed_detections(store: Store) -> Table:
    """Return the table that maps each detection id removed by a repair to its retained id."""
    return Table(
        store.spark, f"{store.root}/removed_detections", REMOVED_IDS, key=["removed_id"]
    )


def repair_detections(store: Store) -> DataFrame:
    """Deduplicate detections that repeated writes stored under different ids.

    Returns the retained rows with their number of ``copies``. The removed ids are recorded before
    the table is overwritten, so a failure between the two writes loses no data. Detections with a
    ``chunk_id`` are left unchanged: their deterministic ids prevent duplicates, and UPGRADE can
    legitimately select a customer twice.
    """
    df = store.detections.read(details=True)
    has_chunk = F.col("chunk_id").isNotNull()
    candidates = df.filter(~has_chunk)
    exempt = df.filter(has_chunk).withColumn("copies", F.lit(1))
    deduped = materialize(
        detection_table.deduplicate_detections(candidates).unionByName(exempt)
    )
    if not deduped.filter(F.col("copies") > 1).isEmpty():
        id_map = removed_detections(store)
        id_map.upsert(
            detection_table.map_duplicate_ids(candidates, deduped),
            f"repair-{id_map.next_number()}",
        )
        store.detections.replace(deduped)
    return deduped


def compact(store: Store) -> list[str]:
    """Compact each table into a single part to avoid merging on read.

    Returns the obsolete directories. The store's owner is responsible for deleting them.
    """
    for table in store.tables.values():
        table.replace(table.read(details=True).hint("rebalance"))
    tables = [*store.tables.values(), store.waves, store.digests]
    return [path for table in tables for path in table.retired_paths()]


def _read_pending_chunks(store: Store) -> DataFrame:
    return store.manifest.read(details=True).filter(manifest.is_pending())
