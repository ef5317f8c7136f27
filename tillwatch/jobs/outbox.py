"""Write detections to the detection table, then publish them from the table as CSV files."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.text import stable_key
from tillwatch.functions.times import format_ist_path_stamp, format_ist_timestamp
from tillwatch.operators.joins import join_null_safe
from tillwatch.session import get_shuffle_partitions, estimate_num_partitions
from tillwatch.sources.chunk_files import LOSSLESS_CSV_OPTIONS
from tillwatch.store import Store
from tillwatch.store.parts import Part
from tillwatch.store.table import APPEND
from tillwatch.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

TIME_COLUMNS = ("y_start_time", "detection_time")


def publish(store: Store) -> None:
    """Write CSV files for every unpublished append to the detection table.

    The files share the label of their append, so the next call recovers from a failure between
    the two writes, and nothing is published twice.
    """
    append_labels = [
        part.label for part in store.detections.parts() if part.kind == APPEND
    ]
    for label in store.detection_files.lacking(append_labels):
        _write_csv(store, store.detections.read_part(label), APPEND, label)


def flush(store: Store, buffer: DataFrame, flush_time: datetime) -> DataFrame:
    """Append the buffered detections that are not yet in the table, and return the new rows.

    Detections are deduplicated on all six columns, so it is safe to flush the whole buffer again
    after a failure. Nothing is appended if there are no new detections.
    """
    key_cols = list(schemas.DETECTION_SCHEMA)
    buffered = schemas.conform_to_schema(
        buffer, schemas.DETECTION_SCHEMA, "the detection buffer"
    ).distinct()
    existing = store.detections.read().select(*key_cols).distinct()
    key_exprs = [
        F.unix_micros(name) if name in TIME_COLUMNS else F.col(name)
        for name in key_cols
    ]
    label = f"flush-{store.detections.next_number()}"
    with scratch_scope():
        new_rows = materialize(
            join_null_safe(buffered, existing, key_cols, "left_anti")
        )
        if (count := new_rows.count()) == 0:
            log.info("no new detections to flush")
        else:
            metadata_cols = {
                "detection_id": stable_key(*key_exprs),
                "created_at": F.lit(flush_time),
            }
            num_partitions = estimate_num_partitions(
                store.spark, count, store.spark.sparkContext.defaultParallelism
            )
            store.detections.append(
                _repartition_by_run(
                    new_rows.withColumns(metadata_cols), num_partitions
                ),
                label,
            )
    publish(store)
    return store.detections.read_part(label).select(*schemas.STORED_DETECTION_SCHEMA)


def export(store: Store, detections: DataFrame) -> DataFrame:
    """Write stored detections as CSV partitioned by run, and return the rows read back."""
    repartitioned = _repartition_by_run(detections, get_shuffle_partitions(store.spark))
    part = _write_csv(
        store, repartitioned, "export", f"table-{store.detection_files.next_number()}"
    )
    columns = dict.fromkeys(["run_stamp", *schemas.DETECTION_SCHEMA], "string")
    reader = store.spark.read.schema(schemas.to_ddl(columns)).options(
        **LOSSLESS_CSV_OPTIONS
    )
    return reader.csv(store.detection_files.path_of(part)).select(*columns)


def _repartition_by_run(detections: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition detections by run and detection id.

    Each task writes one file per run, so this keeps a small run in one file and splits a large
    run across tasks.
    """
    return detections.repartitionByRange(num_partitions, "y_start_time", "detection_id")


def _write_csv(store: Store, detections: DataFrame, kind: str, label: str) -> Part:
    run_stamp = F.coalesce(
        format_ist_path_stamp("y_start_time"), F.lit("unknown")
    ).alias("run_stamp")
    formatted = detections.select(run_stamp, *schemas.DETECTION_SCHEMA).withColumns(
        {name: format_ist_timestamp(name) for name in TIME_COLUMNS}
    )
    writer = formatted.write.format("csv").options(
        **LOSSLESS_CSV_OPTIONS, emptyValue=""
    )
    return store.detection_files.add(kind, label, writer.partitionBy("run_stamp"))
