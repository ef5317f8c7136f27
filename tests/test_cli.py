"""End-to-end CLI tests, from sample data generation to store reports."""

import json

import pytest

from tillwatch.cli import main
from tillwatch.plans.catalog import PLANS


@pytest.fixture
def tillwatch(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def exports(tillwatch, tmp_path):
    tillwatch("sample", tmp_path, "--rows", 2_500)
    payments_args = ["--payments", tmp_path / "payments.parquet", "--chunk-size", 1_000]
    importance_args = [
        "--importance",
        tmp_path / "customer_importance.parquet",
        "--min-payments",
        6,
    ]
    return payments_args, importance_args


def test_run_output_supports_queries_reports_and_snapshot_restore(
    spark, tillwatch, exports, tmp_path
):
    store = tmp_path / "store"
    restored_store = tmp_path / "successor"
    report = json.loads(tillwatch("run", store, *exports[0], *exports[1]))
    assert report["chunks"] == 3
    for command in ("register", "repair", "export", "compact"):
        tillwatch(command, store)

    tillwatch("archive", store, tmp_path / "archive")
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 2_500
    tillwatch("merge-pairs", store, *exports[0][:2])
    sql_output = tillwatch(
        "sql", store, "SELECT sum(transaction_count) n FROM customer_merchant_stats"
    )
    assert "|2500|" in sql_output

    tillwatch("snapshot", store, tmp_path)
    for plan, row_count in {"reconcile_manifest": 0, "load_chunk_files": 2_500}.items():
        tillwatch("plan", plan, tmp_path, "--output", tmp_path / plan)
        assert spark.read.parquet(str(tmp_path / plan)).count() == row_count

    tillwatch("restore", restored_store, tmp_path)
    tillwatch("flush", restored_store, tmp_path / "prior_detections.parquet")
    query = "SELECT count(*) + ? AS n FROM pattern_detections WHERE pattern_id = ?"
    assert f"|{report['PatId2'] + 1_000}|" in tillwatch(
        "sql", restored_store, query, 1_000, "PatId2"
    )


def test_ingest_and_detection_run_separately(tillwatch, exports, tmp_path):
    store = tmp_path / "store"
    tillwatch("ingest", store, *exports[0], "--read-back")
    tillwatch("watch", store, *exports[1])
    assert json.loads(tillwatch("detect", store, *exports[1])) == {}

    tillwatch("ingest", store, *exports[0], "--export", "skipped")
    tillwatch("start-up", store, "--skip-backlog")
    tillwatch("ingest", store, *exports[0], "--export", "wanted")
    assert json.loads(tillwatch("detect", store, *exports[1]))["chunks"] == 3


def test_maintenance_commands_run_on_empty_store(tillwatch, tmp_path):
    store = tmp_path / "store"
    for command in ("start-up", "register", "repair", "export", "compact"):
        tillwatch(command, store)
    tillwatch("snapshot", store, tmp_path)
    assert "size_bytes" in tillwatch("plan", "new_files", tmp_path)


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])
    assert PLANS.keys() <= set(capsys.readouterr().out.splitlines())
