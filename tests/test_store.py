"""Tests for store tables, SQL access and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import Crash, row_multiset, make_df, collect_as_dict, opening
from tillwatch import workspace
from tillwatch.filesystem import Location
from tillwatch.parallel import run_concurrently
from tillwatch.store import Table
from tillwatch.store.table import TOMBSTONE_COLUMN

COLUMNS = {"key": "string", "value": "bigint"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), COLUMNS, key=["key"])


def values(spark, **rows):
    return make_df(spark, COLUMNS, rows.items())


def content(table):
    return dict(row_multiset(table.read()).elements())


def test_upsert_keeps_latest_value_and_applies_tombstones(spark, table):
    table.append(values(spark, a=1, b=1, c=1), "first")
    table.upsert(values(spark, a=2, d=2), "second")
    snapshot_df = table.read()
    table.upsert(
        values(spark, a=3, b=3).withColumn(TOMBSTONE_COLUMN, F.col("key") == "b"),
        "third",
    )
    assert sorted(row_multiset(table.read()).elements()) == [
        ("a", 3),
        ("c", 1),
        ("d", 2),
    ]

    with mock.patch("tillwatch.store.table.MAX_OPEN_UPSERTS", 3):
        table.upsert(values(spark, e=4), "fourth")
        table.upsert(values(spark, d=5), "fifth")
    assert sorted(row_multiset(table.read()).elements()) == [
        ("a", 3),
        ("c", 1),
        ("d", 5),
        ("e", 4),
    ]
    scanned_labels = {
        Path(file).parent.name.split("-", 2)[2] for file in table.read().inputFiles()
    }
    assert scanned_labels == {"first", "up-to-fourth", "fifth"}
    assert collect_as_dict(snapshot_df, "key", "value") == {
        "a": 2,
        "b": 1,
        "c": 1,
        "d": 2,
    }


def test_writes_are_idempotent_per_label_even_after_replace(spark, table):
    table.append(values(spark, a=1), "wave-1")
    table.replace(table.read())
    table.append(values(spark, b=1), "wave-1")
    table.append(values(spark, c=1), "1")
    assert content(table) == {"a": 1, "c": 1}


def test_write_cost_does_not_grow_with_table_history(spark, table, monkeypatch):
    monkeypatch.setattr("tillwatch.store.parts.PAGE_PARTS", 3)
    monkeypatch.setattr("tillwatch.store.table.MAX_SMALL_APPENDS", 4)
    monkeypatch.setattr("tillwatch.store.table.MAX_OPEN_UPSERTS", 4)
    original_names, listings = Location.names, []

    def record_listing(location, subfolder):
        listings.append(original_names(location, subfolder))
        return listings[-1]

    def write_batches(target_table):
        for i in range(12):
            target_table.append(values(spark, **{f"k{i}": i}).coalesce(1), f"batch-{i}")
            target_table.upsert(values(spark, last=i).coalesce(1), f"total-{i}")

    write_batches(table)
    next_part_number = table.next_number()
    monkeypatch.setattr(Location, "names", record_listing)
    write_batches(reopened := Table(spark, table.path, COLUMNS, key=["key"]))
    assert (
        len({name for names in listings for name in names}) <= 8
        and len(reopened.parts()) <= 14
    )
    assert reopened.next_number() == next_part_number
    assert row_multiset(reopened.read()) == {(f"k{n}", n): 1 for n in range(12)} | {
        ("last", 11): 1
    }
    assert not reopened.has("batch-12")

    retired_paths = reopened.retired_paths()
    active_files = table.read().inputFiles()
    assert len(retired_paths) > 15
    assert not any(
        Path(path).name in file for path in retired_paths for file in active_files
    )


def test_late_commit_becomes_visible(spark, table, monkeypatch):
    monkeypatch.setattr("tillwatch.store.parts.PAGE_PARTS", 1)
    table.append(values(spark, slow=1), "slow")
    (success_marker,) = Path(table.path).glob("*/_SUCCESS")
    success_marker.unlink()
    other_writer = Table(spark, table.path, COLUMNS, key=["key"])
    for i in range(4):
        other_writer.upsert(values(spark, quick=i), f"quick-{i}")
    assert content(other_writer) == {"quick": 3}
    success_marker.touch()
    assert content(other_writer) == {"slow": 1, "quick": 3}


def test_pair_stats_count_is_created_as_int_and_widens_on_first_write(spark, store):
    store.create()
    assert dict(store.pair_stats.read().dtypes)["transaction_count"] == "int"
    store.pair_stats.upsert(
        make_df(spark, store.pair_stats.columns, [("C", "M", 2**40)]), "large"
    )
    assert store.pair_stats.read().first().transaction_count == 2**40


def test_failed_write_is_not_visible_and_can_be_retried(spark, table):
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("task lost"))
    failing = spark.range(4, numPartitions=4).select(
        F.col("id").alias("key"), value.alias("value")
    )
    with pytest.raises(Exception, match="task lost"):
        table.append(failing, "load")
    assert (table.has("load"), content(table)) == (False, {})
    table.append(values(spark, a=1), "load")
    assert content(table) == {"a": 1}


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="may hold only"):
        table.append(values(spark, a=1), "../elsewhere")


def test_create_preserves_rows_and_omitted_columns_get_defaults(spark, store):
    store.manifest.append(make_df(spark, {"chunk_id": "string"}, [("c",)]), "bare")
    store.merchant_stats.append(
        make_df(spark, {"merchant_id": "string"}, [("m",)]), "bare"
    )
    store.create()
    store.create()
    assert [len(table.parts()) for table in store.tables.values()] == [1, 1, 1, 1]
    chunk = store.manifest.read().first()
    merchant = store.merchant_stats.read().first()
    assert (chunk[:3], merchant[:4]) == (("c", None, False), ("m", 0, 0, 0))
    assert chunk.created_at and merchant.last_updated


def test_bound_parameters_prevent_sql_injection(spark, store):
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1' = '1"
    store.merchant_stats.replace(opening(spark, **{"plain": 1, payload: 2}))
    query = "WITH m AS (SELECT * FROM merchant_stats) SELECT * FROM m WHERE merchant_id = ?;"
    assert [
        row.total_transactions for row in store.select(query, [payload]).collect()
    ] == [2]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW merchant_stats",
        "INSERT INTO merchant_stats SELECT * FROM merchant_stats",
        "WITH m AS (SELECT 1) INSERT OVERWRITE merchant_stats SELECT * FROM m",
        "SELECT 1; DELETE FROM merchant_stats",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_select_rejects_mutating_statements(store, statement):
    with pytest.raises(ValueError, match="SELECT"):
        store.select(statement)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope():
        (df,) = run_concurrently(spark, lambda: workspace.materialize(spark.range(3)))
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_iteration_state_keeps_only_latest_table(spark):
    state = workspace.IterationState(spark.range(3))
    initial_file = Path(state.rows.inputFiles()[0].removeprefix("file://"))
    state.advance(state.rows.filter("id > 0"))
    assert (state.rows.count(), initial_file.exists()) == (2, False)


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failing_step = mock.Mock(side_effect=Crash)
    counts = []
    with pytest.raises(Crash):
        run_concurrently(
            spark, failing_step, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
