"""Tests for batch and streaming detection, including recovery from a crash after each write."""

import csv
import shutil
from collections import Counter
from pathlib import Path
from threading import Event
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    PAYMENT_HEADER,
    Crash,
    row_multiset,
    crash_after_writes,
    make_df,
    importance,
    collect_as_dict,
    opening,
    paid,
    payments,
    check_concurrently,
)
from tillwatch import schemas
from tillwatch.jobs import corrections, digests, maintenance
from tillwatch.jobs.detect import CorruptChunkError, DetectionJob
from tillwatch.jobs.ingest import IngestJob
from tillwatch.jobs.run import ingest_and_detect
from tillwatch.jobs.waves import Wave
from tillwatch.rules import Rules
from tillwatch.sources.chunk_readers import FolderReader
from tillwatch.sources.folder import files_of, list_files, read_lines
from tillwatch.store import Store
from tillwatch.streaming.detection import StreamingDetection

RULES = Rules(busy_above=10, one_in=2, min_payments=3)
CHUNK_SIZE = 5

# Three identical chunks. M exceeds busy_above in the second; "rich" then gets two upgrades per chunk.
ROWS = 3 * (paid(3, "rich", amount=5.0) + paid(1, "rare") + paid(1, merchant=None))
IMPORTANCE_ROWS = [("rich", "M", 0.1)] * 4
EXPECTED_DETECTIONS = {(seq, "CHILD"): 1 for seq in range(3)} | {
    (1, "UPGRADE"): 2,
    (2, "UPGRADE"): 2,
}


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("ingested")))
    store.merchant_stats.replace(opening(spark, M=3, idle=7))
    IngestJob(store, payments(spark, ROWS), chunk_size=CHUNK_SIZE).run()
    return store.root


@pytest.fixture
def copy_pending(spark, ingested, tmp_path):
    """Return a factory that creates a named copy of the store with three pending chunks."""

    def copy_store(name):
        root = shutil.copytree(
            ingested, tmp_path / name, ignore=shutil.ignore_patterns("*.crc")
        )
        return Store(spark, str(root))

    return copy_store


@pytest.fixture
def pending(copy_pending):
    return copy_pending("store")


@pytest.fixture
def doomed(copy_pending):
    """Map pending stores to crash points, one for each of the six writes in a wave or micro-batch."""
    return {copy_pending(f"crashes-after-{writes}"): writes for writes in range(1, 7)}


def make_batch_job(store, **options):
    return DetectionJob(
        store, importance(store.spark, IMPORTANCE_ROWS), rules=RULES, **options
    )


def make_streaming_job(store, **options):
    return StreamingDetection(
        store, importance(store.spark, IMPORTANCE_ROWS), rules=RULES, **options
    )


def list_chunk_files(store):
    return sorted(Path(store.root, "input-chunks").rglob("*.csv"))


def read_chunk_outcomes(store):
    return collect_as_dict(store.manifest.read(details=True), "chunk_seq", "outcome")


def total(store):
    return collect_as_dict(
        store.merchant_stats.read(), "merchant_id", "total_transactions"
    )["M"]


def count_detections(store):
    return row_multiset(store.detections.read(details=True), "chunk_seq", "action_type")


def assert_finished(store):
    detections = store.detections.read(details=True).collect()
    assert (
        Counter((row.chunk_seq, row.action_type) for row in detections)
        == EXPECTED_DETECTIONS
    )
    assert len({row.detection_id for row in detections}) == len(detections)
    assert all(row.processed is False and row.created_at for row in detections)
    totals = collect_as_dict(
        store.merchant_stats.read(), "merchant_id", "total_transactions"
    )
    assert totals == {"M": 15, "idle": 7}
    assert row_multiset(store.manifest.read(), "processed") == {(True,): 3}

    files = Path(store.detection_files.path).rglob("*.csv")
    published = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(published) == len(detections)
    assert list(published[0]) == list(schemas.DETECTION_SCHEMA)
    assert published[0]["detection_time"].endswith("+05:30")


def test_ingest_and_detect_is_idempotent(spark, store):
    store.merchant_stats.replace(opening(spark, M=3, idle=7))
    inputs = (store, payments(spark, ROWS), importance(spark, IMPORTANCE_ROWS))
    report = ingest_and_detect(*inputs, chunk_size=CHUNK_SIZE, rules=RULES)
    assert report == {
        "chunks": 3,
        "read": 3,
        "rows_without_merchant": 3,
        "PatId1": 4,
        "PatId2": 3,
    }
    assert ingest_and_detect(*inputs, chunk_size=CHUNK_SIZE, rules=RULES) == {}
    assert_finished(store)


def test_invalid_importance_schema_fails_before_writing(spark, store):
    with pytest.raises(schemas.MissingColumnsError, match="typetrans"):
        ingest_and_detect(
            store, payments(spark, ROWS), importance(spark).drop("typetrans")
        )
    assert not Path(store.root).exists()


def test_results_are_independent_of_wave_size(pending):
    assert make_batch_job(pending, wave_size=1).run()["chunks"] == 3
    assert_finished(pending)


def test_multiple_scans_are_processed_in_one_wave(spark, pending):
    make_batch_job(
        pending, reader=FolderReader(spark, pending.root, files_per_scan=2)
    ).run()
    assert [part.label for part in pending.detections.parts()] == ["wave-1"]
    assert_finished(pending)


def test_batch_lists_only_its_own_files(pending):
    file_counts = []

    def count_files(scan):
        file_counts.append(len(scan.inputFiles()))
        return files_of(scan)

    with mock.patch("tillwatch.sources.chunk_readers.files_of", count_files):
        make_batch_job(pending, wave_size=2).run(max_chunks=2)
    assert file_counts == [2]


def test_batch_job_is_exactly_once_after_crash_at_any_write(spark, doomed):
    def check_recovery(store):
        with pytest.raises(Crash):
            make_batch_job(store, wave_size=2).run()
        make_batch_job(store).run()
        assert_finished(store)

    with crash_after_writes(doomed):
        check_concurrently(spark, check_recovery, doomed)


def test_restart_skips_completed_scans(spark, pending):
    reader = FolderReader(spark, pending.root, files_per_scan=2)
    with crash_after_writes({pending: 2}), pytest.raises(Crash):
        make_batch_job(pending, reader=reader).run()
    for file in list_chunk_files(pending)[:2]:
        file.unlink()
    make_batch_job(pending, reader=reader).run()
    assert_finished(pending)


def test_truncated_file_blocks_its_own_and_later_chunks_until_repaired(pending):
    file = list_chunk_files(pending)[1]
    original_text = file.read_text()
    file.write_text("".join(original_text.splitlines(keepends=True)[:-1]))
    with pytest.raises(CorruptChunkError, match=f"{file.name} holds 4 rows, not 5"):
        make_batch_job(pending).run()
    assert read_chunk_outcomes(pending) == {0: "read", 1: None, 2: None}
    assert (total(pending), count_detections(pending)) == (7, {(0, "CHILD"): 1})

    file.write_text(original_text)
    make_batch_job(pending).run()
    assert_finished(pending)


@pytest.mark.parametrize(("namings", "tiled"), [(2, False), (20, True)])
def test_digest_is_shuffled_only_when_many_chunks_reference_its_file(
    spark, store, namings, tiled
):
    chunk_key = {"wave": 1, "chunk_seq": 1}
    rows = [
        chunk_key | {"path": "file"},
        chunk_key | {"place": 1, "customer_name": "C"},
    ]
    digests_df = make_df(spark, store.digests.columns, rows)
    chunks_df = spark.range(1, namings + 1).selectExpr(
        "1L AS wave", "'file' AS path", "id AS turn"
    )
    with mock.patch.object(
        digests, "join_in_tiles", wraps=digests.join_in_tiles
    ) as join_spy:
        actual = row_multiset(
            digests.join_digests_to_chunks(digests_df, chunks_df),
            "chunk_seq",
            "customer_name",
        )
    assert actual == {(seq, "C"): 1 for seq in range(1, namings + 1)}
    assert join_spy.called == tiled


def test_missing_file_is_reported_without_failing_the_job(pending):
    list_chunk_files(pending)[0].unlink()
    report = make_batch_job(pending).run()
    assert (report["missing"], report["read"], report["PatId1"]) == (1, 2, 2)


def test_external_files_are_parsed_using_their_own_headers(spark, store):
    # The malformed files are synthetic test data.
    header = ",".join(reversed(schemas.PAYMENT_FILE_LAYOUT.header))
    files = {
        "good [1] +%20é.csv": [header, *["0,1.5,food,z,M,z,F,30,C,1"] * 3, "cut,short"],
        "header only.csv": [PAYMENT_HEADER],
        "wrong header.csv": ["a,b", "1,2"],
        "no bytes.csv": [],
        "ignored.tmp": ["x"],
    }
    input_dir = Path(store.root, "input-chunks")
    input_dir.mkdir(parents=True)
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines))
    orphan_entries = [
        ("lost", "input-chunks/lost.csv", False),
        ("pathless", None, False),
    ]
    store.manifest.append(
        make_df(spark, schemas.MANIFEST_SCHEMA, orphan_entries), "absent"
    )

    file_sizes = collect_as_dict(
        list_files(spark, store.root, ["input-chunks"]), "path", "size_bytes"
    )
    assert file_sizes == {
        f"input-chunks/{name}": (input_dir / name).stat().st_size for name in files
    }
    assert [maintenance.register_new_files(store).count() for _ in range(2)] == [4, 0]
    report = make_batch_job(store).run()
    assert report == Counter(
        chunks=6, read=1, empty=2, bad_header=1, missing=2, PatId2=1
    )


def test_corrupt_chunks_can_be_skipped(pending):
    # The files are corrupted on purpose.
    empty_file, malformed_file, _ = list_chunk_files(pending)
    empty_file.write_text("")
    malformed_file.write_text(malformed_file.read_text().replace("rare", "ra,re"))
    assert make_batch_job(pending, skip_damaged=True).run()["damaged"] == 2
    assert read_chunk_outcomes(pending) == {0: "damaged", 1: "damaged", 2: "read"}
    assert (total(pending), count_detections(pending)) == (7, {(2, "CHILD"): 1})


@pytest.mark.parametrize(("writes", "judged"), [(2, 0), (3, 2)])
def test_skip_backlog_resolves_incomplete_wave(pending, writes, judged):
    with crash_after_writes({pending: writes}), pytest.raises(Crash):
        make_batch_job(pending, wave_size=2).run()
    maintenance.start_up(pending, skip_backlog=True)
    assert make_batch_job(pending).run() == {}
    assert read_chunk_outcomes(pending) == dict(
        enumerate(["read"] * judged + ["skipped"] * (3 - judged))
    )
    assert total(pending) == 3 + 4 * judged


def test_streaming_matches_batch_across_micro_batches(pending):
    make_streaming_job(pending, chunks_per_batch=2).watch().awaitTermination()
    assert [part.label for part in pending.detections.parts()] == ["wave-1", "wave-2"]
    assert_finished(pending)


def test_streaming_matches_batch_for_missing_empty_and_external_files(copy_pending):
    stream_store, batch_store = stores = copy_pending("streamed"), copy_pending(
        "batched"
    )
    for store in stores:
        list_chunk_files(store)[1].rename(
            Path(store.root, "input-chunks", "foreign.csv")
        )
        Path(store.root, "input-chunks", "empty.csv").touch()
        maintenance.register_new_files(store)
    (job := make_streaming_job(stream_store)).watch().awaitTermination()
    assert job.report == make_batch_job(batch_store).run()
    assert [job.report[outcome] for outcome in ("read", "missing", "empty")] == [
        3,
        1,
        1,
    ]
    assert count_detections(stream_store) == count_detections(batch_store)
    assert row_multiset(stream_store.manifest.read(), "processed") == {(True,): 5}


def test_failed_micro_batch_is_retried_without_duplicates(spark, doomed):
    def check_recovery(store):
        with pytest.raises(StreamingQueryException, match="Crash"):
            make_streaming_job(store).watch().awaitTermination()
        make_streaming_job(store).watch().awaitTermination()
        assert_finished(store)

    with crash_after_writes(doomed):
        check_concurrently(spark, check_recovery, doomed)


def test_polling_stream_processes_chunks_as_they_are_ingested(spark, store):
    store.merchant_stats.replace(opening(spark, M=3, idle=7))
    ingest_job = IngestJob(store, payments(spark, ROWS), chunk_size=CHUNK_SIZE)
    streaming_job = make_streaming_job(store)
    with streaming_job.polling() as query:
        ingest_job.run(stop=1)
        streaming_job.catch_up(query)
        assert streaming_job.report["chunks"] == 1
        ingest_job.run()
    assert not query.isActive
    assert_finished(store)
    paths = sorted(
        Path(store.root, path)
        for (path,) in row_multiset(store.manifest.read(), "path")
    )
    assert paths == list_chunk_files(store)
    assert IngestJob(store, payments(spark, ROWS), chunk_size=CHUNK_SIZE).run() == 0


def test_detection_runs_concurrently_with_ingest_and_stop_event_stops_both(
    spark, store
):
    store.merchant_stats.replace(opening(spark, M=3, idle=7))
    inputs = (
        store,
        payments(spark, ROWS),
        importance(spark, IMPORTANCE_ROWS),
        "x",
        CHUNK_SIZE,
        RULES,
        1,
    )
    original_land = IngestJob._land
    original_close = Wave.close
    stop_event = Event()

    def land_after_first_wave(job, lot, df):
        assert lot.start == 0 or stop_event.wait(300)
        return original_land(job, lot, df)

    def close_and_stop(wave, contents):
        report = original_close(wave, contents)
        stop_event.set()
        return report

    with mock.patch.object(IngestJob, "_land", land_after_first_wave):
        with mock.patch.object(Wave, "close", close_and_stop):
            assert ingest_and_detect(*inputs, stop_event)["PatId2"] == 1
    assert read_chunk_outcomes(store) == {0: "read", 1: None}
    assert ingest_and_detect(*inputs)["chunks"] == 2
    assert_finished(store)


@pytest.mark.parametrize("failing", ["IngestJob._register", "DetectionJob.judge"])
def test_ingest_or_detection_failure_propagates(spark, store, failing):
    with mock.patch(f"tillwatch.jobs.run.{failing}", side_effect=Crash), pytest.raises(
        Crash
    ):
        ingest_and_detect(store, payments(spark, ROWS), importance(spark))


def test_backfill_adds_and_removes_only_upgrades(spark, pending):
    make_batch_job(pending, wave_size=2).run()
    corrections.acknowledge(pending, pending.detections.read())
    before = row_multiset(pending.detections.read())
    for file in list_chunk_files(pending):
        file.unlink()

    corrections.backfill_upgrades(
        pending, importance(spark, IMPORTANCE_ROWS + IMPORTANCE_ROWS[:2]), RULES
    )
    assert count_detections(pending) == EXPECTED_DETECTIONS | {
        (1, "UPGRADE"): 3,
        (2, "UPGRADE"): 3,
    }
    assert before < row_multiset(pending.detections.read())
    corrections.backfill_upgrades(pending, importance(spark, IMPORTANCE_ROWS), RULES)
    assert (row_multiset(pending.detections.read()), total(pending)) == (before, 15)


def test_withdrawal_cascades_to_later_upgrades_and_recovers_from_crash(spark, pending):
    make_batch_job(pending).run()
    before = row_multiset(pending.detections.read())
    manifest_df = pending.manifest.read(details=True)
    duplicates_df = corrections.find_duplicate_chunks(
        pending, read_lines(spark, pending.root, ["input-chunks"])
    )
    assert row_multiset(duplicates_df) == row_multiset(
        manifest_df.filter("chunk_seq > 0"), "chunk_id"
    )

    withdrawals = corrections.Withdrawals(pending, RULES)
    first_chunk_df = manifest_df.filter("chunk_seq = 0")
    with crash_after_writes({pending: 4}), pytest.raises(Crash):
        withdrawals.withdraw(first_chunk_df)
    withdrawals.withdraw(first_chunk_df)
    assert read_chunk_outcomes(pending) == {0: "withdrawn", 1: "read", 2: "read"}
    assert total(pending) == 11
    assert count_detections(pending) == {
        (1, "CHILD"): 1,
        (2, "CHILD"): 1,
        (2, "UPGRADE"): 2,
    }
    withdrawn = row_multiset(
        withdrawals.detections.read(), *schemas.STORED_DETECTION_SCHEMA
    )
    assert row_multiset(pending.detections.read()) + withdrawn == before
