"""Shuffle wide rows as compressed Parquet batches, which are far smaller than individual rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

# A task flushes its buffered rows once they reach this size.
MAX_BUFFER_BYTES = 32 * 2**20


def repartition_in_batches(
    rows: DataFrame, num_partitions: int, partition_id: Column
) -> DataFrame:
    """Repartition like ``repartitionById``. ``partition_id`` must be below ``num_partitions``."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def serialize_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).sort_by("_task")
        partition_ranges = np.unique(
            table["_task"].to_numpy(), return_index=True, return_counts=True
        )
        table = table.drop_columns("_task")
        # Dictionary encoding would only add overhead for high-cardinality integers such as keys.
        integer_cols = [
            field.name for field in table.schema if pa.types.is_integer(field.type)
        ]
        encodings = {
            "use_dictionary": [
                name for name in table.column_names if name not in integer_cols
            ],
            "column_encoding": dict.fromkeys(integer_cols, "DELTA_BINARY_PACKED"),
        }
        for target_id, start, count in zip(*partition_ranges):
            partition = table.slice(start, count)
            sink = pa.BufferOutputStream()
            pq.write_table(
                partition, sink, compression="zstd", write_statistics=False, **encodings
            )
            payload = pa.array([sink.getvalue().to_pybytes()], pa.binary())
            yield pa.record_batch(
                {"task": pa.array([target_id], pa.int32()), "parcel": payload}
            )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffer_bytes := buffer_bytes + batch.nbytes) >= MAX_BUFFER_BYTES:
                yield from serialize_buffer(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from serialize_buffer(buffer)

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    serialized = rows.withColumn("_task", partition_id.cast("int")).mapInArrow(
        serialize_batches, "task int, parcel binary"
    )
    return serialized.repartitionById(num_partitions, "task").mapInArrow(
        deserialize_batches, rows.schema
    )
