"""Multi-batch tests for the streaming jobs, including restarts and mid-batch failures."""

import re
from contextlib import suppress
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    Crash,
    assert_matches_sql,
    at,
    row_multiset,
    make_df,
    paid,
    payments,
)
from tillwatch import schemas
from tillwatch.plans import streams_sql
from tillwatch.rules import Rules
from tillwatch.sources.tables import InputTables
from tillwatch.streaming.alerts import SmallTicketAlerts
from tillwatch.streaming.enrichment import ImportanceEnrichment
from tillwatch.streaming.landing import ChunkConfirmations, LateChunkLedger
from tillwatch.streaming.merchants import GenderBalance, MerchantTotals, MerchantWindows
from tillwatch.streaming.replay import replay
from tillwatch.streaming.sessions import CustomerSessions
from tillwatch.streaming.sightings import DistinctPayments
from tillwatch.streaming.state import BucketedTable

# Maps each payment job to its input tables and the reference SQL for its final state.
PAYMENT_JOBS = {
    MerchantTotals: (["prior_merchant_stats"], streams_sql.STREAM_MERCHANT_TOTALS),
    MerchantWindows: ([], streams_sql.STREAM_MERCHANT_WINDOWS),
    GenderBalance: ([], streams_sql.STREAM_GENDER_BALANCE),
    SmallTicketAlerts: ([], streams_sql.STREAM_CHILD_ALERTS),
    DistinctPayments: ([], streams_sql.STREAM_DEDUP_PAYMENTS),
    ImportanceEnrichment: (["importance"], streams_sql.STREAM_ENRICH_IMPORTANCE),
    CustomerSessions: ([], streams_sql.STREAM_CUSTOMER_SESSIONS),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return InputTables(
        spark, write_edge_case_tables(tmp_path_factory.mktemp("streamed"), 12_000)
    )


def replay_with_failure(job, sources):
    """Replay the sources in three deliveries, failing the second batch once after its writes."""
    store_batch = job.store_batch
    start = job.start
    failed_batches = []

    def store_then_crash(batch_df, label):
        store_batch(batch_df, label)
        if label == "batch-1" and not failed_batches:
            failed_batches.append(label)
            raise Crash

    def start_with_retry(*streams):
        try:
            (query := start(*streams)).awaitTermination()
            return query
        except StreamingQueryException:
            return start(*streams)

    with mock.patch.multiple(job, store_batch=store_then_crash, start=start_with_retry):
        replay(job, sources, deliveries=3)
    assert failed_batches
    return job.table.read()


@pytest.mark.parametrize("kind", PAYMENT_JOBS, ids=lambda kind: kind.__name__)
def test_batch_retry_does_not_lose_or_duplicate_rows(spark, tables, tmp_path, kind):
    input_names, sql = PAYMENT_JOBS[kind]
    job = kind(spark, str(tmp_path), *[getattr(tables, name) for name in input_names])
    result_df = replay_with_failure(job, [(tables.payments, "row_no")])
    assert_matches_sql(result_df.toArrow(), tables.folder, sql)


def test_ledger_handles_out_of_order_chunks(spark, tables, tmp_path):
    lines_df = tables.file_lines.join(tables.stored_files, "path")
    newest_first_df = lines_df.selectExpr("*", "-unix_seconds(modified_at) AS turn")
    job = LateChunkLedger(
        spark, str(tmp_path), tables.manifest, tables.prior_merchant_stats
    )
    result_df = replay_with_failure(job, [(newest_first_df, "turn")])
    assert_matches_sql(
        result_df.toArrow(), tables.folder, streams_sql.STREAM_LATE_CHUNKS
    )


@pytest.mark.parametrize("backwards", ["created_at", "modified_at"])
def test_chunk_confirmations_are_independent_of_arrival_order(
    spark, tables, tmp_path, backwards
):
    inputs = {"created_at": tables.manifest.dropna(subset=["created_at"])}
    inputs["modified_at"] = tables.stored_files
    sources = [
        (
            df.selectExpr(
                "*", f"{'-' * (time_col == backwards)}unix_seconds({time_col}) AS turn"
            ),
            "turn",
        )
        for time_col, df in inputs.items()
    ]
    job = ChunkConfirmations(spark, str(tmp_path))
    streamed_df = replay_with_failure(job, sources)
    job.settle()
    final_df = job.table.read()
    assert row_multiset(streamed_df.filter("confirmed")) == row_multiset(
        final_df.filter("confirmed")
    )
    sql = streams_sql.STREAM_MATCH_FILES_TO_MANIFEST
    assert_matches_sql(final_df.toArrow(), tables.folder, sql)


def test_missing_chunk_file_is_reported_once_listing_is_complete_past_its_window(
    spark, tmp_path
):
    created_seconds = {"stored": 0, "lost": 1, "newest lost": 2}
    chunks = [
        (name, name, False, at(second)) for name, second in created_seconds.items()
    ]
    manifest_df = make_df(spark, schemas.MANIFEST_SCHEMA, chunks)
    listing_df = make_df(spark, schemas.STORED_FILES_SCHEMA, [("stored", 1, at(-600))])
    job = ChunkConfirmations(spark, str(tmp_path))
    replay(
        job, [(manifest_df, "created_at"), (listing_df, "modified_at")], deliveries=1
    )
    job.settle(complete_until=at(61))
    confirmations = row_multiset(job.table.read(), "chunk_id", "confirmed")
    assert confirmations == {("stored", True): 1, ("lost", False): 1}
    assert list(row_multiset(job.waiting(), "chunk_id")) == [("newest lost",)]


@pytest.mark.parametrize("kind", [DistinctPayments, GenderBalance])
def test_deduplication_survives_clock_rollback(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    store_batch = job.store_batch

    def rewind_clock_and_crash(batch_df, label):
        offsets_dir = tmp_path / "checkpoint" / "offsets"
        offset_log = (offsets_dir / label.removeprefix("batch-")).read_text()
        if label == "batch-1" and '"batchTimestampMs":1,' not in offset_log:
            (offsets_dir / "1").write_text(
                re.sub(r'(?<="batchTimestampMs":)\d+', "1", offset_log)
            )
            (offsets_dir / ".1.crc").unlink()
            raise Crash
        store_batch(batch_df, label)

    job.store_batch = rewind_clock_and_crash
    source_path = str(tmp_path / "feed")
    for first_row_no in (0, 10):
        df = payments(spark, paid(2, gender="F"))
        df.withColumn("row_no", df.row_no + first_row_no).write.parquet(
            source_path, "append"
        )
        with suppress(StreamingQueryException):
            job.start(
                spark.readStream.schema(df.schema).parquet(source_path)
            ).awaitTermination()
    assert not job.table.has("batch-1")
    before = row_multiset(job.table.read())
    job.start(
        spark.readStream.schema(df.schema).parquet(source_path)
    ).awaitTermination()
    assert (
        job.table.has("batch-1")
        and row_multiset(job.table.read()) == before
        and before.total() == 1
    )


def test_distinct_payments_are_written_once_and_survive_duplicate_only_batch(
    spark, tmp_path
):
    df = payments(spark, [row for customer in "ababac" for row in paid(1, customer)])
    job = DistinctPayments(spark, str(tmp_path))
    with mock.patch("tillwatch.streaming.sightings.materialize", side_effect=Crash):
        replay(
            job, [(df.selectExpr("*", "row_no div 6 AS third"), "third")], deliveries=3
        )
    assert row_multiset(job.table.read(), "customer", "row_no") == {
        ("a", 0): 1,
        ("b", 3): 1,
        ("c", 15): 1,
    }


def test_state_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), {"id": "bigint", "n": "bigint"}, ["id", "n"]
    )
    table.upsert(spark.range(100).selectExpr("id", "1 AS n"), "first")
    table.upsert(spark.range(100).selectExpr("id", "2 AS n"), "second")
    target_bucket = f"bucket={table.read(details=True).filter('id = 7').first().bucket}"
    # Corrupt the other buckets so that any attempt to read them fails.
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != target_bucket:
            file.write_text("unreadable")
    assert set(row_multiset(table.read_for(spark.range(7, 8)))) == {(7, 1), (7, 2)}


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    amounts = [10.0, 20.0, 90.0, None, 1.0, 1.0, 900.0, -900.0, 1.0]
    df = payments(spark, [row for amount in amounts for row in paid(amount=amount)])
    job = SmallTicketAlerts(spark, str(tmp_path), Rules(min_payments=3))
    replay(job, [(df.selectExpr("*", "row_no div 9 AS third"), "third")], deliveries=3)
    alerts_per_batch = [
        list(row_multiset(job.table.read_part(f"batch-{batch_id}")))
        for batch_id in range(3)
    ]
    assert alerts_per_batch == [[], [("C", "M", 15, 6, 24.4)], []]


def test_late_payment_merges_two_sessions(spark, tmp_path):
    steps = [10, 14, 17, 12, 8, 30]
    df = payments(spark, [row for step in steps for row in paid(step=step, amount=1.0)])
    job = CustomerSessions(spark, str(tmp_path))
    replay(job, [(df, "row_no")])
    assert job.table.read_part("batch-0").count() == 3
    assert sorted(row_multiset(job.table.read()).elements()) == [
        ("C", 8, 14, 4, Decimal(4)),
        ("C", 17, 17, 1, Decimal(1)),
        ("C", 30, 30, 1, Decimal(1)),
    ]


def test_stream_preserves_spark_session_config(spark, tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    original_conf = session.conf.getAll
    stream_df = InputTables(session, tables.folder).payment_stream()
    query = MerchantWindows(session, str(tmp_path)).start(stream_df)
    query.awaitTermination()
    assert session.conf.getAll == original_conf
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 7


def test_stream_resumes_from_checkpoint_when_export_files_are_added(spark, tmp_path):
    tables = InputTables(spark, str(tmp_path))
    for _ in range(2):
        payments(spark, paid(3, step=5)).write.parquet(
            f"{tmp_path}/payments.parquet", "append"
        )
        job = MerchantWindows(spark, str(tmp_path / "job"))
        job.start(tables.payment_stream()).awaitTermination()
    windows = row_multiset(job.table.read(), "start_step", "payment_count")
    assert windows == {(start, 6): 1 for start in (-18, -12, -6, 0)}
