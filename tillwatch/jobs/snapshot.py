"""Snapshot a store to a directory of input tables, and restore a new store from a snapshot."""

from tillwatch import schemas
from tillwatch.filesystem import Location
from tillwatch.schemas import IMPORTANCE_FILE_LAYOUT, PAYMENT_FILE_LAYOUT
from tillwatch.sources.folder import list_files, read_lines
from tillwatch.store import Store, Table
from tillwatch.workspace import scratch_scope


def snapshot(store: Store, data_dir: str) -> None:
    """Write all input tables except the two exports to ``data_dir``. Fails if any already exist."""
    for name, table in _get_store_tables(store).items():
        table.read().write.parquet(f"{data_dir}/{name}.parquet")
    folders = [PAYMENT_FILE_LAYOUT.folder, IMPORTANCE_FILE_LAYOUT.folder]
    list_files(store.spark, store.root, folders).write.parquet(
        f"{data_dir}/stored_files.parquet"
    )
    with scratch_scope():
        read_lines(store.spark, store.root, folders).write.parquet(
            f"{data_dir}/file_lines.parquet"
        )


def restore(store: Store, data_dir: str) -> None:
    """Restore the store's missing tables from ``data_dir``, creating any not found there empty."""
    inputs = Location(store.spark, data_dir)
    for name, table in _get_store_tables(store).items():
        if inputs.exists(f"{name}.parquet") and not table.parts():
            df = store.spark.read.parquet(f"{data_dir}/{name}.parquet")
            table.replace(schemas.conform_to_schema(df, table.columns, name))
    store.create()


def _get_store_tables(store: Store) -> dict[str, Table]:
    return {
        "chunk_manifest": store.manifest,
        "prior_detections": store.detections,
        "prior_merchant_stats": store.merchant_stats,
        "prior_pair_stats": store.pair_stats,
    }
