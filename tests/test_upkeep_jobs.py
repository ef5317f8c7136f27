"""Tests for the output and idempotency of the load, flush, merge and repair jobs."""

import csv
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    PAYMENT_HEADER,
    Crash,
    at,
    row_multiset,
    crash_after_writes,
    file_lines,
    make_df,
    collect_as_dict,
    opening,
    paid,
    payments,
)
from tillwatch import schemas
from tillwatch.jobs import corrections, loading, maintenance, outbox, statistics
from tillwatch.operators.detection_table import get_open_actions
from tillwatch.schemas import IMPORTANCE_FILE_LAYOUT
from tillwatch.store import Store

PAYMENT_LINE = "1,C,30,F,z,M,z,food,2.50,0"

# The malformed lines are synthetic test data.
IMPORTANCE_LINES = {
    "importance/a.csv": [
        "fraud,Source,note,Target,typeTrans,Weight",
        '1.0,"C,""1""",x,M,,n/a',
        "",
        "fraud,Source,note,Target,typeTrans,Weight",
        "cut,short",
        '0,"open',
    ],
    "importance/b.csv": ["Source,Target,weight", "C,M,1"],
    "elsewhere/c.csv": ["anything"],
}


def detection(customer, run=0):
    return at(run), at(run + 1), "PatId2", "CHILD", customer, "M"


def read_published_detections(store):
    files = sorted(Path(store.detection_files.path).rglob("*.csv"))
    return [
        (file.parent.name, row["customer_name"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_load_quarantines_bad_lines_and_rejects_bad_files(spark, tmp_path):
    lines_df = file_lines(spark, IMPORTANCE_LINES)
    loaded = loading.load_files(lines_df, IMPORTANCE_FILE_LAYOUT, str(tmp_path))
    assert list(row_multiset(loaded.rows.read())) == [
        ("importance/a.csv", 2, 'C,"1"', "M", None, None, 1)
    ]
    assert collect_as_dict(loaded.quarantine.read(), "line_no", "reason") == {
        4: "repeated_header",
        5: "wrong_field_count",
        6: "malformed",
    }
    assert row_multiset(loaded.refused_files.read()) == {
        ("importance/b.csv", "Weight,typeTrans,fraud"): 1
    }


def test_strict_load_raises_on_missing_columns(spark, tmp_path):
    lines_df = file_lines(spark, IMPORTANCE_LINES)
    with pytest.raises(
        schemas.MissingColumnsError, match="importance/b.csv .* Weight, typeTrans"
    ):
        loading.load_files(lines_df, IMPORTANCE_FILE_LAYOUT, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_every_payment_is_accepted_or_quarantined_with_all_reasons(spark, tmp_path):
    rows = paid(1, "é" * 100, " " * 50, -1.0, fraud=1) + paid(
        1, "c" * 101, "", 1e13, fraud=2
    )
    payments_df = payments(spark, rows)
    validated = loading.validate_payments(payments_df, str(tmp_path))
    accepted_df = validated.accepted.read()
    quarantined_df = validated.quarantine.read()
    assert row_multiset(accepted_df) + row_multiset(
        quarantined_df.drop("reasons")
    ) == row_multiset(payments_df)
    assert collect_as_dict(quarantined_df, "row_no", "reasons") == {
        3: "merchant_missing,customer_too_long,amount_unusable,fraud_invalid"
    }


def test_file_is_archived_once(spark, tmp_path):
    paths = ["input-chunks/a.csv", "input-chunks/b.csv"]
    lines_df = file_lines(
        spark, dict.fromkeys(paths, [PAYMENT_HEADER, PAYMENT_LINE, PAYMENT_LINE])
    )
    chunks = [("a", paths[0], True, at(0)), ("a_retry", paths[0], True, at(90_000))]
    for b_processed in (False, True, True):
        manifest_df = make_df(
            spark,
            schemas.MANIFEST_SCHEMA,
            [*chunks, ("b", paths[1], b_processed, None)],
        )
        archive = loading.archive_processed(manifest_df, lines_df, str(tmp_path))
    assert row_multiset(archive.read(), "path", "landed_date") == {
        (paths[0], at(0).date()): 2,
        (paths[1], None): 2,
    }
    assert list(tmp_path.glob("*/landed_date=2025-03-01/*.parquet"))


@pytest.mark.parametrize("writes", [1, 2])
def test_flush_can_be_retried_after_failure(spark, store, writes):
    store.detections.replace(
        make_df(spark, schemas.STORED_DETECTION_SCHEMA, [("id", *detection(None))])
    )
    buffer_df = make_df(
        spark, schemas.DETECTION_SCHEMA, map(detection, [None, "", "new", "new"])
    )
    with crash_after_writes({store: writes}), pytest.raises(Crash):
        outbox.flush(store, buffer_df, at(5))
    assert outbox.flush(store, buffer_df, at(6)).isEmpty()
    assert row_multiset(store.detections.read(), "customer_name") == Counter(
        [(None,), ("",), ("new",)]
    )
    assert sorted(customer for _, customer in read_published_detections(store)) == [
        "",
        "new",
    ]


def test_flush_writes_about_one_file_per_run(cramped, tmp_path):
    store = Store(cramped, str(tmp_path))
    num_runs = 12
    rows = [detection(f"C{i}", run=run) for i in range(30) for run in range(num_runs)]
    assert outbox.flush(
        store, make_df(cramped, schemas.DETECTION_SCHEMA, rows), at(99)
    ).count() == len(rows)
    assert len(read_published_detections(store)) == len(rows)
    files = list(Path(store.detection_files.path).rglob("*.csv"))
    assert num_runs <= len(files) < num_runs + cramped.sparkContext.defaultParallelism


def test_export_is_partitioned_by_run(spark, store):
    rows = [("1", *detection(" a ")), ("2", *detection("b", run=60)), ("3",)]
    outbox.export(store, make_df(spark, schemas.STORED_DETECTION_SCHEMA, rows))
    assert read_published_detections(store) == [
        ("run_stamp=20250301_053000", " a "),
        ("run_stamp=20250301_053100", "b"),
        ("run_stamp=unknown", ""),
    ]


def test_merchant_totals_update_is_idempotent(spark, store):
    store.merchant_stats.replace(opening(spark, M=5, idle=None))
    payments_df = payments(
        spark, paid(2) + paid(1, merchant="") + paid(3, merchant=None)
    )
    for label in ("monday", "monday", "tuesday"):
        assert statistics.add_to_merchant_totals(store, payments_df, label, at(0)) == 3
    totals = collect_as_dict(
        store.merchant_stats.read(), "merchant_id", "total_transactions"
    )
    assert totals == {"M": 9, "": 2, "idle": None}


def test_pair_totals_update_is_idempotent(spark, store):
    payments_df = payments(
        spark, paid(1, amount=-0.01) + paid(1, amount=None) + paid(4, None)
    )
    for label in ("monday", "monday", "tuesday"):
        assert statistics.add_to_pair_totals(store, payments_df, label, at(0)) == 4
    assert list(row_multiset(store.pair_stats.read()).elements()) == [
        ("C", "M", 4, Decimal("-0.02"), Decimal("-0.01"), at(0))
    ]


def test_startup_skips_backlog_only_when_requested(spark, store):
    flags = {"waiting": False, "done": True, "unknown": None}
    chunks = [(chunk_id, None, flag) for chunk_id, flag in flags.items()]
    store.manifest.replace(make_df(spark, schemas.MANIFEST_SCHEMA, chunks))
    maintenance.start_up(store)
    assert collect_as_dict(store.manifest.read(), "chunk_id", "processed") == flags

    maintenance.start_up(store, skip_backlog=True)
    parts = store.manifest.parts()
    maintenance.start_up(store, skip_backlog=True)
    assert collect_as_dict(store.manifest.read(), "chunk_id", "processed") == flags | {
        "waiting": True
    }
    assert store.manifest.parts() == parts


def test_skipping_chunks_preserves_paths_and_timestamps(spark, store):
    store.manifest.replace(
        make_df(spark, schemas.MANIFEST_SCHEMA, [("c", "a.csv", False, at(1))])
    )
    listing_df = make_df(spark, schemas.STORED_FILES_SCHEMA, [("a.csv", 9, at(0))])
    for line_count in (2, 5):
        lines_df = file_lines(
            spark, {"a.csv": [PAYMENT_HEADER, "", *[PAYMENT_LINE] * line_count]}
        )
        maintenance.skip_pending_chunks(store, listing_df, lines_df)
    skipped = row_multiset(
        store.manifest.read(details=True),
        *schemas.MANIFEST_SCHEMA,
        "outcome",
        "data_lines",
    )
    assert skipped == {("c", "a.csv", True, at(1), "read", 2): 1}


def test_repair_records_removed_duplicates_and_keeps_valid_repeats(spark, store):
    duplicates = [
        ("late", *detection("C"), True, at(9)),
        ("undated", *detection("C"), False, None),
        ("early", *detection("C"), False, at(8)),
    ]
    store.detections.replace(
        make_df(spark, schemas.STORED_DETECTION_SCHEMA, duplicates)
    )
    valid_repeats_df = make_df(
        spark,
        schemas.STORED_DETECTION_SCHEMA,
        [(n, *detection("D")) for n in ("1st", "2nd")],
    )
    store.detections.append(
        valid_repeats_df.withColumn("chunk_id", F.lit("chunk_0")), "wave"
    )

    assert (
        collect_as_dict(maintenance.repair_detections(store), "detection_id", "copies")[
            "early"
        ]
        == 3
    )
    assert (
        collect_as_dict(maintenance.repair_detections(store), "detection_id", "copies")[
            "early"
        ]
        == 1
    )
    remaining = collect_as_dict(store.detections.read(), "detection_id", "processed")
    assert remaining == {"early": True, "1st": None, "2nd": None}
    removed_df = maintenance.removed_detections(store).read()
    assert row_multiset(removed_df) == Counter(
        [("late", "early"), ("undated", "early")]
    )


def test_acknowledged_detections_are_excluded_from_open_actions(spark, store):
    stored_rows = [
        ("covered", *detection("C", run=0), False),
        ("unknown", *detection("C", run=5), None),
        ("later", *detection("C", run=6), False),
        ("nameless", *detection(None), False),
        ("blank", *detection(""), False),
        ("undated", None, None, "PatId2", "CHILD", "C", "M", False),
    ]
    store.detections.replace(
        make_df(spark, schemas.STORED_DETECTION_SCHEMA, stored_rows)
    )
    completed_df = make_df(
        spark, schemas.DETECTION_SCHEMA, [detection("C", run=5), detection(None)] * 2
    )
    updated_df = corrections.acknowledge(store, completed_df)
    assert {row.detection_id for row in updated_df.collect()} == {
        "covered",
        "unknown",
        "nameless",
    }
    open_actions_df = get_open_actions(store.detections.read())
    assert collect_as_dict(open_actions_df, "detection_id", "open_count") == {
        "later": 1,
        "blank": 1,
    }
    assert corrections.acknowledge(store, completed_df).isEmpty()
    assert store.detections.read().count() == len(stored_rows)
