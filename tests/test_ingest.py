"""Tests for reading exports and ingesting them as chunk files."""

import csv
import math
import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_AMOUNTS, EDGE_CASE_IDS
from tests.support import (
    PAYMENT_HEADER,
    Crash,
    row_multiset,
    crash_after_writes,
    collect_as_dict,
    payments,
)
from tillwatch.filesystem import Location
from tillwatch.jobs import loading
from tillwatch.jobs.ingest import IngestJob
from tillwatch.operators.parcels import repartition_in_batches
from tillwatch.schemas import PAYMENT_FILE_LAYOUT, MissingColumnsError
from tillwatch.sources.chunk_files import build_chunk_range_glob, read_chunk_files
from tillwatch.sources.exports import read_importance, read_payments
from tillwatch.sources.folder import list_files, read_lines
from tillwatch.sources.sample import Sample
from tillwatch.store import Store


def make_sequential_payments(spark, count):
    return payments(spark, [{"step": step} for step in range(count)]).repartition(3)


def list_chunk_files(store):
    """Map each chunk file in the store to its modification time, in chunk order."""
    return {
        file: file.stat().st_mtime_ns
        for file in sorted(Path(store.root).rglob("*.csv"))
    }


def steps_per_file(store):
    readers = [
        csv.DictReader(file.read_text().splitlines())
        for file in list_chunk_files(store)
    ]
    return [[int(row["step"]) for row in reader] for reader in readers]


@pytest.mark.parametrize(
    ("lot_size", "read_back"), [(100, False), (2, True), (2, False)]
)
def test_writes_one_sorted_file_and_pending_manifest_entry_per_chunk(
    spark, store, lot_size, read_back
):
    job = IngestJob(
        store, make_sequential_payments(spark, 45), "x", 10, lot_size, read_back
    )
    assert job.run() == 5

    assert steps_per_file(store) == [
        list(range(45))[start:][:10] for start in range(0, 45, 10)
    ]
    entries = (
        store.manifest.read(details=True).orderBy("created_at", "chunk_id").collect()
    )
    assert [Path(store.root, entry.path) for entry in entries] == list(
        list_chunk_files(store)
    )
    assert [entry.row_count for entry in entries] == [10, 10, 10, 10, 5]
    for entry in entries:
        assert entry.chunk_id in entry.path and len(entry.chunk_id) <= 50
        assert entry.processed is False
        assert (
            Path(store.root, entry.path).read_text().startswith(f"{PAYMENT_HEADER}\n")
        )


@pytest.mark.parametrize(("first", "last"), [(0, 0), (0, 99), (7, 213), (100, 229)])
def test_chunk_range_glob_matches_exact_range(spark, tmp_path, first, last):
    chunk_dirs = [f"lot=0/chunk_id=chunk_ab_{seq:012}" for seq in range(230)]
    for chunk_dir in chunk_dirs:
        (tmp_path / chunk_dir).mkdir(parents=True)
    pattern = build_chunk_range_glob(
        f"{chunk_dirs[first]}/a_b.csv", f"{chunk_dirs[last]}/c.csv"
    )
    matched_paths = Location(spark, str(tmp_path)).matches(pattern)
    assert [int(path[-12:]) for path in matched_paths] == list(range(first, last + 1))


def test_staged_multi_lot_ingest_writes_same_files(spark, store):
    assert (
        IngestJob(
            store, make_sequential_payments(spark, 8), "x", chunk_size=2, lot_size=1
        ).run()
        == 4
    )
    assert steps_per_file(store) == [[0, 1], [2, 3], [4, 5], [6, 7]]


def test_large_export_uses_more_write_tasks_to_bound_sort_size(cramped, tmp_path):
    store = Store(cramped, str(tmp_path))
    assert (
        IngestJob(store, make_sequential_payments(cramped, 1500), chunk_size=250).run()
        == 6
    )
    assert sum(steps_per_file(store), []) == list(range(1500))
    assert len({file.name.split("-")[1] for file in list_chunk_files(store)}) == 6


def test_repartition_in_batches_routes_rows_unchanged_to_target_partition(spark):
    export_df = make_sequential_payments(spark, 50)
    result_df = repartition_in_batches(export_df, 4, F.col("step") % 4)
    assert row_multiset(result_df, "*", F.spark_partition_id()) == row_multiset(
        export_df, "*", F.col("step") % 4
    )
    assert repartition_in_batches(export_df.filter("step < 0"), 4, F.lit(0)).isEmpty()


def test_edge_case_values_round_trip_through_chunk_files(spark, store):
    texts = [
        *EDGE_CASE_IDS,
        "two\nlines",
        "a\r\nb",
        "\t",
        '""',
        "#",
        "\\",
        "\0",
        PAYMENT_HEADER,
    ]
    rows = [{}] + [{"customer": text, "category": text} for text in texts]
    rows += [
        {"amount": amount, "age": -(2**63)} for amount in [*EDGE_CASE_AMOUNTS, math.pi]
    ]
    export_df = payments(spark, rows)
    IngestJob(store, export_df, chunk_size=8, read_back=True).run()
    ingested_df = read_chunk_files(
        spark, [str(file) for file in list_chunk_files(store)]
    )
    string_cols = [F.col(name).cast("string") for name in PAYMENT_FILE_LAYOUT.columns]
    assert row_multiset(ingested_df, *string_cols) == row_multiset(
        export_df, *string_cols
    )


def test_restart_registers_orphan_file_without_rewriting_existing_files(spark, store):
    export_df = make_sequential_payments(spark, 45)
    first_job = IngestJob(store, export_df, chunk_size=10)
    first_job.run(stop=2)
    first_job.land_next()
    before = list_chunk_files(store)
    assert (len(before), store.manifest.read().count()) == (3, 2)

    assert [IngestJob(store, export_df, chunk_size=10).run() for _ in range(2)] == [
        3,
        0,
    ]
    assert before.items() < list_chunk_files(store).items()
    assert sum(steps_per_file(store), []) == list(range(45))
    run_by_chunk = collect_as_dict(
        store.manifest.read(details=True), "chunk_seq", "registered_by_run"
    )
    assert run_by_chunk == {0: 1, 1: 1, 2: 2, 3: 2, 4: 2}


def test_crash_between_lots_causes_no_data_loss(spark, store):
    export_df = make_sequential_payments(spark, 45)
    with crash_after_writes({store: 1}), pytest.raises(Crash):
        IngestJob(store, export_df, chunk_size=10, lot_size=2).run()
    assert IngestJob(store, export_df, chunk_size=10, lot_size=2).run() == 3
    assert sum(steps_per_file(store), []) == list(range(45))


def test_changed_export_requires_new_name(spark, store):
    IngestJob(store, make_sequential_payments(spark, 15), chunk_size=10).run()
    with pytest.raises(ValueError, match="new name"):
        IngestJob(store, make_sequential_payments(spark, 25), chunk_size=10)
    assert (
        IngestJob(
            store, make_sequential_payments(spark, 25), export="april", chunk_size=10
        ).run()
        == 3
    )
    assert store.manifest.read().select("chunk_id").distinct().count() == 5


def test_reusing_export_name_with_different_data_or_chunk_size_raises(spark, store):
    export_df = make_sequential_payments(spark, 30)
    job = IngestJob(store, export_df, chunk_size=10)
    job.run(stop=2)
    job.land_next()

    def modify_row(step):
        return export_df.withColumn(
            "customer", F.when(F.col("step") == step, "someone else")
        )

    for df, size in (
        (modify_row(3), 10),
        (modify_row(25), 10),
        (export_df.limit(0), 10),
        (export_df, 5),
    ):
        with pytest.raises(ValueError, match="new name"):
            IngestJob(store, df, chunk_size=size).run()
    assert IngestJob(store, export_df, chunk_size=10).run() == 1


def test_extreme_amounts_round_trip_through_ingest_and_archive(spark, store, tmp_path):
    amounts = [
        12345678.9,
        1e7,
        -1.5e300,
        1.2345678901234567e19,
        1e-3,
        -9.87e-4,
        5e-324,
        0.0,
        None,
    ]
    export_df = payments(spark, [{"step": 1, "amount": amount} for amount in amounts])
    IngestJob(store, export_df).run()
    manifest_df = store.manifest.read().withColumn("processed", F.lit(True))
    lines_df = read_lines(spark, store.root, [PAYMENT_FILE_LAYOUT.folder])
    archive = loading.archive_processed(
        manifest_df, lines_df, str(tmp_path / "archive")
    )
    assert row_multiset(archive.read(), "amount") == row_multiset(export_df, "amount")


@pytest.mark.parametrize(
    "bad_line", ["2,C,30,F,z,M,z,fo,od,5,0,x", "2,C,30,F,z,M,z,food,5,0"]
)
def test_malformed_export_line_is_rejected_or_quarantined(spark, tmp_path, bad_line):
    valid_line = "{},C,30,F,z,M,z,food,5,0,x"
    lines = [
        f"{PAYMENT_HEADER},note",
        valid_line.format(1),
        bad_line,
        valid_line.format(3),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_payments(spark, str(tmp_path / "export.csv"), "csv").collect()

    raw_df = read_lines(spark, str(tmp_path), ["export.csv"])
    loaded_df = loading.load_export(raw_df, f"{tmp_path}/load")
    assert collect_as_dict(loaded_df, "row_no", "step") == {1: 1, 2: 3}
    quarantine_df = spark.read.parquet(f"{tmp_path}/load/quarantine")
    assert list(row_multiset(quarantine_df, "path", "line")) == [
        ("export.csv", bad_line)
    ]


def test_list_files_includes_empty_files_without_per_file_py4j_calls(
    spark, tmp_path, monkeypatch
):
    files = {f"in/a +%{i}.csv": (int(i == 0), 1000 + i) for i in range(1000)}
    (tmp_path / "in").mkdir()
    for name, (size, mtime) in files.items():
        (tmp_path / name).write_text("x" * size)
        os.utime(tmp_path / name, (mtime, mtime))
    client = spark.sparkContext._gateway._gateway_client
    with monkeypatch.context() as patch:
        patch.setattr(
            client, "send_command", send_spy := Mock(wraps=client.send_command)
        )
        files_df = list_files(spark, str(tmp_path), ["in"])
    assert send_spy.call_count < len(files)
    rows = files_df.select(
        "path", "size_bytes", F.unix_seconds("modified_at")
    ).collect()
    assert sorted((path, (size, mtime)) for path, size, mtime in rows) == sorted(
        files.items()
    )


def test_list_files_can_skip_ingest_directories(spark, tmp_path):
    def list_paths():
        files_df = list_files(
            spark, str(tmp_path), ["in/", "absent"], skipped="export="
        )
        return {path.removeprefix("in/") for (path,) in row_multiset(files_df, "path")}

    def create_files(*names):
        for name in names:
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_text("x")

    create_files("export=a/lot=0/own.csv", "_temporary/half.csv")
    assert list_paths() == set()
    create_files(
        *(
            external_paths := {
                "a.csv",
                "e",
                "export/b.csv",
                "exports.csv",
                "sub/export=c.csv",
            }
        )
    )
    assert list_paths() == external_paths


def test_missing_columns_fail_ingest_before_writing(spark, store):
    with pytest.raises(MissingColumnsError, match="zipmerchant, fraud"):
        IngestJob(
            store, make_sequential_payments(spark, 1).drop("fraud", "zipmerchant")
        )
    assert not Path(store.root).exists()


def test_csv_export_resolves_columns_by_name_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    header = ",".join(["note", *reversed(PAYMENT_FILE_LAYOUT.header)])
    for name, steps in {"b.csv": range(300, 500), "a.csv": range(300)}.items():
        lines = [f"x,0,1.5,\"a,\"\"b\",'1',M,'2',F,n/a,C,{step}.0" for step in steps]
        (tmp_path / name).write_text("\n".join([header, *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    export_df = read_payments(session, str(tmp_path), "csv")
    assert collect_as_dict(export_df, "step", "row_no") == {
        step: step + 1 for step in range(500)
    }
    assert set(row_multiset(export_df.drop("row_no", "step"))) == {
        ("C", None, "F", "'2'", "M", "'1'", 'a,"b', 1.5, 0)
    }


def test_exports_with_missing_columns_are_rejected(spark, tmp_path):
    file = tmp_path / "importance.csv"
    file.write_text("fraud,Weight,typeTrans,Target,Source\n1,0.5,Purchase,M,C\n")
    assert list(row_multiset(read_importance(spark, str(file), "csv"))) == [
        ("C", "M", 0.5, "Purchase", 1)
    ]
    with pytest.raises(MissingColumnsError, match="step, customer"):
        read_payments(spark, str(file), "csv")


def test_sample_data_is_skewed_in_initial_rows(spark):
    payments_df = Sample(rows=100_000).payments(spark)
    row_no = F.col("row_no")
    assert payments_df.agg(
        F.count_distinct("customer"),
        F.count_distinct("merchant"),
        F.count_distinct(F.when(row_no < 10_000, F.col("customer"))),
        F.count_distinct(F.when(row_no < 50_000, F.col("merchant"))),
        F.count_if((row_no < 15_000) & (F.col("gender") != "M")),
        F.count_if((row_no < 20_000) & (F.col("amount") > 20)),
        F.bool_and(
            F.col("amount").between(1, 1_000)
            & F.col("customer").rlike("^C_[0-9A-Z]{8}$")
        ),
    ).first() == (2_000, 100, 50, 10, 0, 0, True)


def test_sample_data_depends_on_seed_but_not_parallelism(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
    importance_rows = row_multiset(Sample(rows=2_000).importance(spark))
    assert importance_rows == row_multiset(Sample(rows=2_000).importance(session))
    assert importance_rows != row_multiset(Sample(rows=2_000, seed=1).importance(spark))
    assert all(0.1 <= weight <= 1 for _, _, weight, _, _ in importance_rows)
