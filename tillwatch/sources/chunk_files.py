"""CSV chunk files, written by the ingest job and read by the detection job.

Each chunk is a single file in ``input-chunks/export=<name>/lot=<n>/chunk_id=<id>/``. Chunk groups
(the ``lot`` partitions) keep directory listings bounded regardless of export size.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.filesystem import Location
from tillwatch.functions.csv_fields import format_plain_number
from tillwatch.functions.numbers import floor_div
from tillwatch.operators.chunking import CHUNK_SIZE, in_chunks
from tillwatch.operators.parcels import repartition_in_batches
from tillwatch.schemas import PAYMENT_FILE_LAYOUT
from tillwatch.session import get_group_row_limit, get_shuffle_partitions
from tillwatch.store.parts import validate_path_segment
from tillwatch.workspace import allocate_scratch_path

CHUNKS_PER_GROUP = 10_000

# Up to this many chunk groups, rescanning the export per group is cheaper than a shuffled copy.
_MAX_UNSTAGED_CHUNK_GROUPS = 3

# Each write task sorts its rows. This multiple of the group row limit still fits in task memory.
_GROUPS_PER_WRITER = 5

# Path prefix of every file written by the ingest job, relative to the store root.
INGESTED_PATH_PREFIX = f"{PAYMENT_FILE_LAYOUT.folder}export="

# Standard CSV quoting with no trimming or normalisation, so values round-trip unchanged.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Nulls are written as empty fields and empty strings as "". The reader parses both as null unless
# nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = LOSSLESS_CSV_OPTIONS | {
    "nullValue": uuid.uuid4().hex,
    "recursiveFileLookup": "true",
}
_PATH_DEPTH = 5


class ChunkFiles:
    """Reads and writes the chunk files of one export in the store at ``root``.

    ``export`` is the export name and must be unique within a store. Both ``export`` and
    ``lot_size`` (chunks per group) must stay the same across job restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export: str = "payments",
        lot_size: int = CHUNKS_PER_GROUP,
    ):
        self.spark = spark
        self.export = validate_path_segment(export)
        self._folder = f"{root}/{INGESTED_PATH_PREFIX}{export}/"
        self._id_prefix = f"chunk_{hashlib.sha256(export.encode()).hexdigest()[:16]}_"
        self._lot_size = lot_size

    def chunk_id(self) -> Column:
        """Build the chunk ID from ``chunk_seq``. Within an export, IDs sort in chunk order."""
        return F.concat(
            F.lit(self._id_prefix), F.lpad(F.col("chunk_seq").cast("string"), 12, "0")
        )

    def owns_chunk_id(self) -> Column:
        """Check whether ``chunk_id`` belongs to this export."""
        return F.col("chunk_id").startswith(self._id_prefix)

    def deal_into_lots(
        self, df: DataFrame, chunk_seqs: range
    ) -> Iterator[tuple[range, DataFrame]]:
        """Split a chunk range into chunk groups and yield each group with its rows from ``df``.

        With many groups, rows are first staged by group so that the export is scanned only once.
        """
        chunk_groups = list(self._lots(chunk_seqs))
        if len(chunk_groups) <= _MAX_UNSTAGED_CHUNK_GROUPS:
            yield from ((group, df.filter(in_chunks(group))) for group in chunk_groups)
            return
        staging_path = allocate_scratch_path(self.spark)
        staging_df = df.withColumn("lot", floor_div(F.col("chunk_seq"), self._lot_size))
        staging_df.hint("rebalance", "lot").write.partitionBy("lot").parquet(
            staging_path
        )
        for group in chunk_groups:
            folder = f"{staging_path}/lot={group.start // self._lot_size}"
            yield group, self.spark.read.schema(df.schema).parquet(folder)

    def write(
        self, df: DataFrame, chunk_group: range, chunk_size: int = CHUNK_SIZE
    ) -> None:
        """Write one file per chunk, sorted by ``row_no``. All rows must be in one chunk group.

        Chunks are assigned to tasks round-robin, so files complete roughly in chunk order.
        Spark's commit protocol ensures that partially written files are never visible.
        """
        chunks_per_task = max(
            1, _GROUPS_PER_WRITER * get_group_row_limit(self.spark) // chunk_size
        )
        min_tasks = math.ceil(len(chunk_group) / chunks_per_task)
        num_tasks = max(
            min_tasks, min(len(chunk_group), get_shuffle_partitions(self.spark))
        )
        (
            repartition_in_batches(df, num_tasks, F.col("chunk_seq") % num_tasks)
            .withColumn("chunk_id", self.chunk_id())
            .sortWithinPartitions("chunk_id", "row_no")
            .withColumn("amount", format_plain_number(F.col("amount")))
            .select(
                "chunk_id",
                *[
                    F.col(name.lower()).alias(name)
                    for name in PAYMENT_FILE_LAYOUT.header
                ],
            )
            .write.mode("append")
            .partitionBy("chunk_id")
            .options(**LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=0)
            .csv(self._lot_folder(chunk_group))
        )

    def read(self, chunk_seqs: range) -> DataFrame:
        """Read the given chunks, adding ``path`` and ``chunk_seq`` columns."""
        df = read_chunk_files(
            self.spark, [self._lot_folder(group) for group in self._lots(chunk_seqs)]
        )
        return _with_chunk_seq(df).filter(in_chunks(chunk_seqs))

    def read_numbered(self, chunk_seqs: range, chunk_size: int) -> DataFrame:
        """Like ``read``, but also add each row's zero-based ``position`` in the export."""
        # Each file is read sequentially by a single task, so these IDs increase within a chunk.
        df = self.read(chunk_seqs).withColumn(
            "position", F.monotonically_increasing_id()
        )
        row_offset = (
            F.row_number().over(Window.partitionBy("chunk_seq").orderBy("position")) - 1
        )
        return df.withColumn("position", F.col("chunk_seq") * chunk_size + row_offset)

    def listing(self, chunk_seqs: range) -> DataFrame:
        """List the ``path`` and ``chunk_seq`` of the given chunks without opening their files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = _with_path(
            reader.load([self._lot_folder(group) for group in self._lots(chunk_seqs)])
        )
        return (
            _with_chunk_seq(files_df)
            .filter(in_chunks(chunk_seqs))
            .select("path", "chunk_seq")
        )

    def landed(self, chunk_group: range) -> set[int]:
        """Return the sequence numbers in ``chunk_group`` that already have a file."""
        paths = Location(self.spark, self._lot_folder(chunk_group)).matches(
            "chunk_id=*/*.csv"
        )
        chunk_seqs = (int(path.split("/")[-2].rpartition("_")[2]) for path in paths)
        return {seq for seq in chunk_seqs if seq in chunk_group}

    def _lots(self, chunk_seqs: range) -> Iterator[range]:
        start = chunk_seqs.start
        while start < chunk_seqs.stop:
            stop = min(chunk_seqs.stop, (start // self._lot_size + 1) * self._lot_size)
            yield range(start, stop)
            start = stop

    def _lot_folder(self, chunk_group: range) -> str:
        return f"{self._folder}lot={chunk_group.start // self._lot_size:06d}"


def read_chunk_files(
    spark: SparkSession, paths: Sequence[str], strict: bool = True
) -> DataFrame:
    """Read files or folders written by the ingest job, using the fixed payment schema.

    Malformed rows fail a ``strict`` read. Otherwise they are dropped, which a row count can detect.
    """
    reader = spark.read.schema(schemas.to_ddl(PAYMENT_FILE_LAYOUT.columns)).options(
        **_READ_OPTIONS
    )
    return _with_path(
        reader.csv(list(paths), mode="FAILFAST" if strict else "DROPMALFORMED")
    )


def to_manifest_path(uri: Column | str) -> Column:
    """Convert an ingested file's URI to its manifest path, relative to the store root."""
    return F.substring_index(uri, "/", -_PATH_DEPTH)


def get_chunk_group_folder(path: Column | str) -> Column:
    """Extract the chunk group folder, relative to the store root, from a manifest path."""
    return F.substring_index(path, "/", _PATH_DEPTH - 2)


def build_chunk_range_glob(first_path: str, last_path: str) -> str:
    """Build a glob for the chunk folders between two manifest paths in one group, inclusive."""
    bounds = [
        path.rpartition("/")[0].rpartition("_") for path in (first_path, last_path)
    ]
    (prefix, _, low), (_, _, high) = bounds
    patterns, seq = [], int(low)
    while seq <= int(high):
        num_wildcards = 0
        while seq % 10 ** (num_wildcards + 1) == 0 and seq + 10 ** (
            num_wildcards + 1
        ) - 1 <= int(high):
            num_wildcards += 1
        patterns.append(
            str(seq).zfill(len(low))[: len(low) - num_wildcards] + "?" * num_wildcards
        )
        seq += 10**num_wildcards
    return f"{prefix}_{{{','.join(patterns)}}}"


def _with_path(df: DataFrame) -> DataFrame:
    return df.withColumn("path", to_manifest_path("_metadata.file_path"))


def _with_chunk_seq(df: DataFrame) -> DataFrame:
    chunk_folder = F.substring_index("path", "/", _PATH_DEPTH - 1)
    return df.withColumn(
        "chunk_seq", F.substring_index(chunk_folder, "_", -1).cast("bigint")
    )
