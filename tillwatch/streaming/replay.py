"""Replay stored tables through a streaming job that requires ordered input."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.filesystem import Location
from tillwatch.streaming.job import SPLIT_BYTES, StreamJob, default_settings
from tillwatch.workspace import create_scratch_folder, scratch_scope

MIN_REPLAY_BATCHES = 2
BATCH_ROWS_PER_CORE = 5_000_000

# Concurrent writers let a task skip sorting by the partition column, which avoids spills.
_STAGING_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_STAGING_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(SPLIT_BYTES // 2),
}


def replay(
    job: StreamJob,
    sources: Sequence[tuple[DataFrame, str]],
    deliveries: int | None = None,
) -> None:
    """Stream every row of each source to a new job, ordered by that source's named column.

    Table files are unordered, so each source is staged once, range-partitioned but otherwise
    unchanged. The partitions are moved one at a time into a folder that the job reads as a file
    stream. The job processes the available data and stops after each move, so each partition is one
    micro-batch and every run after the first resumes from the checkpoint. ``deliveries`` sets the
    number of micro-batches; by default it is derived from the row count and cluster parallelism.
    """
    if deliveries is None:
        rows_per_batch = BATCH_ROWS_PER_CORE * job.spark.sparkContext.defaultParallelism
        row_count = sum(df.count() for df, _ in sources)
        deliveries = max(MIN_REPLAY_BATCHES, math.ceil(row_count / rows_per_batch))
    with scratch_scope():
        folders = [create_scratch_folder(job.spark) for _ in sources]
        streams = [
            _stage_as_stream(*source, deliveries, folder)
            for source, folder in zip(sources, folders)
        ]
        for batch_index in range(deliveries):
            for folder in folders:
                if folder.exists(staged_path := f"waiting/delivery={batch_index}"):
                    folder.move(staged_path, f"delivered/{batch_index}")
            job.start(*streams).awaitTermination()


def _stage_as_stream(
    df: DataFrame, order_column: str, num_batches: int, folder: Location
) -> DataFrame:
    """Stage ``df`` in range partitions of roughly equal size and return a file stream for them.

    ``order_column`` must contain non-null integers or timestamps.
    """
    spark = df.sparkSession
    key = F.col(order_column).cast("bigint")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(F.percentile_approx(key, quantiles, 50 * num_batches)).first()[0] or []
    )
    batched_df = df.withColumn("delivery", _get_range_index(key, boundaries[:-1]))
    writer = batched_df.write.options(**_STAGING_PARQUET_OPTIONS).partitionBy(
        "delivery"
    )
    with default_settings(spark, _STAGING_SETTINGS):
        writer.parquet(f"{folder.path}/waiting")
    Location(spark, input_path := f"{folder.path}/delivered").make_folder()
    return spark.readStream.schema(df.schema).parquet(
        input_path, recursiveFileLookup=True
    )


def _get_range_index(key: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the ascending ``boundaries`` below ``key``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    lower_index = _get_range_index(key, boundaries[:mid], offset)
    upper_index = _get_range_index(key, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(key > boundaries[mid], upper_index).otherwise(lower_index)
