"""Readers that load the chunk files listed in the manifest for the detection job.

``wanted`` is always a materialized table with one row per ``path``. Its ``chunk_seq`` is a unique
number from 1 to ``count``, and its ``row_count`` is non-null if the ingest job wrote the file.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.filesystem import Location
from tillwatch.operators.chunking import Chunks, in_chunks
from tillwatch.operators.joins import Lookup
from tillwatch.schemas import PAYMENT_FILE_LAYOUT
from tillwatch.sources.chunk_files import (
    build_chunk_range_glob,
    get_chunk_group_folder,
    to_manifest_path,
    read_chunk_files,
)
from tillwatch.sources.folder import files_of, list_files, read_lines
from tillwatch.sources.landed import parse_files

# Limit the number of files per scan, since Spark needs the full file list to plan it.
FILES_PER_SCAN = 50_000


@dataclass(frozen=True)
class FileContents:
    """Payment rows and file metadata for a batch of chunk files.

    Attributes:
        chunks: payment rows, each with the ``chunk_seq`` of its source file.
        files: ``chunk_seq``, ``path``, ``data_lines`` and ``valid`` for each file that exists.
    """

    chunks: Chunks
    files: DataFrame


# A batch name that is stable across restarts, and a callable that reads the batch's files.
ReadBatch = tuple[str, Callable[[], FileContents]]


class ChunkReader(Protocol):
    """Interface for reading the contents of chunk files."""

    def portions(self, wanted: Lookup, count: int) -> Iterator[ReadBatch]:
        """Split the requested files into one or more read batches."""


@dataclass(frozen=True)
class LineTableReader:
    """Reads chunks from a table that holds the lines of the landed files.

    Attributes:
        listing: the files that exist. If omitted, empty files are treated as missing.
    """

    lines: DataFrame
    listing: DataFrame | None = None

    def portions(self, wanted: Lookup, count: int) -> Iterator[ReadBatch]:
        """Yield a single batch that parses each requested file using its own header."""
        yield "lines", partial(_parse_chunk_files, self.lines, wanted, self.listing)


@dataclass(frozen=True)
class FolderReader:
    """Reads chunks from the files under a store's root directory."""

    spark: SparkSession
    root: str
    files_per_scan: int = FILES_PER_SCAN

    def portions(self, wanted: Lookup, count: int) -> Iterator[ReadBatch]:
        """Yield separate batches for files written by the ingest job and external files.

        Ingest files are read by chunk group with the fixed schema. External files are parsed
        using their own headers.
        """
        group_folder = F.when(
            F.col("row_count").isNotNull(), get_chunk_group_folder("path")
        ).alias("folder")
        path_bounds = [F.min("path").alias("first"), F.max("path").alias("last")]
        for start_seq in range(1, count + 1, self.files_per_scan):
            seq_range = range(start_seq, start_seq + self.files_per_scan)
            files_df = wanted.table.filter(in_chunks(seq_range))
            groups = (
                files_df.groupBy(group_folder)
                .agg(*path_bounds, F.max("row_count").alias("rows"))
                .collect()
            )
            if ingest_groups := [row for row in groups if row.folder]:
                max_files = min(count, len(seq_range))
                yield f"own-{start_seq}", partial(
                    self._read_own, files_df.dropna(), ingest_groups, max_files
                )
            if len(ingest_groups) < len(groups):
                external_files_df = files_df.filter(F.col("row_count").isNull())
                yield f"foreign-{start_seq}", partial(
                    self._read_foreign, wanted, external_files_df
                )

    def _read_own(
        self, files_df: DataFrame, groups: list[Row], max_files: int
    ) -> FileContents:
        """Read files written by the ingest job.

        Scanning only each group's requested range keeps a small batch of a large export cheap.
        """
        globs = (build_chunk_range_glob(group.first, group.last) for group in groups)
        matched_globs = filter(Location(self.spark, self.root).has_match, globs)
        scan_df = read_chunk_files(
            self.spark,
            [f"{self.root}/{pattern}" for pattern in matched_globs],
            strict=False,
        )
        broadcast_files_df = F.broadcast(files_df)
        payments_df = scan_df.join(broadcast_files_df, "path")
        existing_files_df = (
            files_of(scan_df)
            .select(to_manifest_path("uri").alias("path"))
            .join(broadcast_files_df, "path")
        )
        return FileContents(
            # Files read in multiline mode are not splittable, so one task reads each whole file.
            chunks=Chunks(
                payments_df,
                max_files,
                max(group.rows for group in groups),
                unbroken=True,
            ),
            files=existing_files_df.selectExpr(
                "chunk_seq", "path", "row_count AS data_lines", "true AS valid"
            ),
        )

    def _read_foreign(self, wanted: Lookup, files_df: DataFrame) -> FileContents:
        paths = [
            row.path
            for row in files_df.filter(F.col("path") != "").select("path").collect()
        ]
        lines = read_lines(self.spark, self.root, paths)
        return _parse_chunk_files(
            lines, wanted, list_files(self.spark, self.root, paths)
        )


def _parse_chunk_files(
    lines: DataFrame, wanted: Lookup, listing: DataFrame | None
) -> FileContents:
    """Return metadata for all requested files found, and payments from the chunk folder only."""
    if listing is not None:
        wanted = Lookup.of(wanted.table.join(listing, "path", "left_semi"), ["path"])
    parsed = parse_files(
        wanted.attach(lines, "line_no"), replace(PAYMENT_FILE_LAYOUT, folder="")
    )
    payments_df = parsed.rows.filter(
        F.col("path").startswith(PAYMENT_FILE_LAYOUT.folder)
    )
    file_metadata_df = parsed.files.select("path", "data_lines", "valid")
    largest_file = file_metadata_df.orderBy(F.desc("data_lines")).first()
    files_df = wanted.table.join(
        file_metadata_df, "path", "inner" if listing is None else "left"
    )
    return FileContents(
        chunks=Chunks(
            payments_df, max_rows=largest_file.data_lines if largest_file else 0
        ),
        files=files_df.drop("row_count").fillna({"data_lines": 0, "valid": False}),
    )
