"""Helpers for applying NumPy code to a DataFrame in Arrow batches that fit in the CPU cache."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import run_offsets
from tillwatch.session import is_local

SLICE_BYTES = 2**20

Columns = Mapping[str, Any]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def annotate(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of the ``text`` column.

    ``func`` receives Arrow arrays of the texts, with nulls replaced by empty strings, and of the
    columns named in ``also``. No other columns are serialised to the Python workers.
    """
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(col[chunk] for col in columns))
            for chunk in _slice_by_bytes(columns[0])
        ]
        batches = [pa.record_batch(dict(result), arrow_schema) for result in results]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic, or Spark may evaluate it for a filter and again for the output.
    batch_udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    return with_struct_fields(df, batch_udf(text_or_empty(), *also))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Transform each partition by passing ``func`` an iterator of its record batch slices."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk]
            for batch in batches
            for chunk in _slice_by_bytes(batch[sized_by])
        )
        for columns in func(slices):
            yield pa.record_batch(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. Groups must be of bounded size."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(dict(func(group)), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row of a ragged array into an Arrow binary array."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
    return [slice(start, end) for start, end in pairwise(offsets.tolist())]


def _prepare_arrow_udf(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a DDL schema to Arrow, and add this library to local workers' ``PYTHONPATH``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).parents[2])
        paths = [
            path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
    return to_arrow_schema(StructType.fromDDL(schema))
