"""Read and write web pages as dictionary-compressed WARC archives."""

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.filesystem import Location
from tillwatch.llm import warc_format
from tillwatch.llm.batches import SLICE_BYTES, Columns, map_slices, text_or_empty
from tillwatch.llm.warc_format import Record
from tillwatch.operators.joins import Lookup
from tillwatch.session import get_shuffle_partitions

ARCHIVE_BYTES = 2**30
DICTIONARY_BYTES = 110 * 2**10

# Limits on the dictionary training sample: number of records, and characters per payload.
SAMPLE_RECORDS = 1000
SAMPLE_CHARACTERS = 2**14

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *(\d+)", re.IGNORECASE)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = "archive string, records long, bytes long"
_RECORD_SCHEMA = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "html": "string",
    "archive": "string",
    "offset": "long",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.zst`` files.

    A compression dictionary is trained on a bounded sample and written at the start of every file.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id (nulls last, ties broken by URL) becomes a response record and the others become revisit
    records. Only digests are shuffled to find duplicates.

    Null html is written as an empty payload. A null id or URL is omitted from the record and reads
    back as null. Rows that match in all three columns produce identical records. Empty input
    produces no archives, and the dictionary is omitted if there are too few pages to train it.
    Other columns are ignored.

    Args:
        output_dir: New directory that executors can write to with PyArrow.
        captured_at: Capture timestamp for all records. Defaults to the current time.
        archive_bytes: File size at which a task rolls over to a new file.

    Returns:
        The manifest, with ``archive``, ``records`` and ``bytes`` per file. Spark commits it to
        ``output_dir`` last. Orphan files from lost executors are not listed, so they are never read.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    normalized_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        text_or_empty("html"),
    )
    writer = _ArchiveWriter(
        Location(spark, output_dir).uri(),
        _train_dictionary(normalized_df, date),
        date,
        archive_bytes,
        compression_level,
    )
    manifest = map_slices(
        _with_originals(normalized_df, min_revisit_bytes),
        writer.write,
        _MANIFEST_SCHEMA,
        "html",
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a manifest written by ``write_archives``, resolving file names to their current URIs."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")
    uri = F.concat(F.lit(f"{Location(spark, archive_dir).uri()}/"), "archive")
    return manifest.withColumn("archive", uri)


def read_archives(manifest: DataFrame, with_html: bool = True) -> DataFrame:
    """Read response and revisit records from the file URIs in the ``archive`` column.

    Tasks stream the files and verify every frame checksum and response digest.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id), the
        full payload's ``payload_bytes`` and ``payload_digest``, ``html`` (null for revisits or if
        ``with_html`` is false), and the record's ``archive`` and ``offset``.
    """

    def read_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in slices
        ):
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_file(path) as file:
                for offset, record in warc_format.read_records(
                    io.BufferedReader(file, 2**22)
                ):
                    if record.fields["WARC-Type"] in ("response", "revisit"):
                        rows.append((*_record_to_page(record, with_html), uri, offset))
                        buffered_bytes += len(record.block)
                    if buffered_bytes >= 4 * SLICE_BYTES:
                        yield dict(zip(_RECORD_SCHEMA, zip(*rows)))
                        rows, buffered_bytes = [], 0
        if rows:
            yield dict(zip(_RECORD_SCHEMA, zip(*rows)))

    files_df = manifest.select("archive").dropna()
    repartitioned_df = files_df.repartition(
        get_shuffle_partitions(manifest.sparkSession)
    )
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in _RECORD_SCHEMA.items()
    )
    return map_slices(repartitioned_df, read_partition, schema, "archive")


@dataclass(frozen=True)
class _ArchiveWriter:
    folder_uri: str
    dictionary: bytes
    date: str
    archive_bytes: int
    level: int

    def write(self, slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Stream a partition to archives, rolling over by size, and yield their manifest rows."""
        pages = chain.from_iterable(batch.to_pylist() for batch in slices)
        records = (_page_to_record(date=self.date, **page) for page in pages)
        for first_record in records:
            yield self._write_file(chain([first_record], records))

    def _write_file(self, records: Iterable[Record]) -> Columns:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        record_count = 0
        compress = warc_format.create_record_compressor(
            self.dictionary, self.level
        ).compress
        fs, output_dir = FileSystem.from_uri(self.folder_uri)
        fs.create_dir(output_dir)
        with fs.open_output_stream(
            f"{output_dir}/{filename}", None, buffer_size=2**20
        ) as file:
            bytes_written = file.write(
                warc_format.build_dictionary_frame(self.dictionary)
            )
            bytes_written += file.write(
                compress(_build_warcinfo_record(filename, self.date).to_bytes())
            )
            for record_count, record in enumerate(records, 1):
                bytes_written += file.write(compress(record.to_bytes()))
                if bytes_written >= self.archive_bytes:
                    break
        return {
            "archive": [filename],
            "records": [record_count],
            "bytes": [bytes_written],
        }


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    num_buckets = max(1, pages.count() // SAMPLE_RECORDS)
    bucket_df = pages.filter(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(num_buckets)) == 0
    )
    truncated_cols = [
        F.substring(column, 1, SAMPLE_CHARACTERS) for column in ("url", "html")
    ]
    sample_df = (
        bucket_df.select("page_id", *truncated_cols)
        .orderBy(F.xxhash64("page_id"))
        .limit(SAMPLE_RECORDS)
    )
    records = [
        _page_to_record(*page, None, date).to_bytes() for page in sample_df.collect()
    ]
    dictionary_size = min(DICTIONARY_BYTES, max(2**10, sum(map(len, records)) // 20))
    return warc_format.train_dictionary(records, dictionary_size)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` struct (page id and URL) to each page with a duplicate payload."""
    hashed_df = pages.withColumn("payload_key", F.unhex(F.sha2("html", 256)))
    duplicates_df = (
        hashed_df.filter(F.octet_length("html") >= min_bytes)
        .groupBy("payload_key")
        .agg(F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
        .drop("pages")
    )
    joined_df = Lookup.of(duplicates_df, ["payload_key"]).attach(
        hashed_df, spread_by="page_id", how="left"
    )
    original = F.when(
        F.col("first") != _dedup_sort_key(), F.struct("first.page_id", "first.url")
    )
    return joined_df.select(*pages.columns, original.alias("original"))


def _dedup_sort_key() -> Column:
    return F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "url")


def _page_to_record(
    page_id: int | None, url: str | None, html: str, original: dict | None, date: str
) -> Record:
    payload = html.encode()
    digest = warc_format.payload_digest(payload)
    http_header = _HTTP_HEAD.format(len(payload)).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": _convert_nullable(str, page_id),
    }
    if not original:
        return Record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": _convert_nullable(str, original["page_id"]),
    }
    return Record(fields | revisit_fields, http_header)


def _record_to_page(record: Record, with_html: bool) -> tuple:
    """Convert a record to the ``_RECORD_SCHEMA`` columns up to and including ``html``."""
    fields, (http_header, _, payload) = record.fields, record.block.partition(
        b"\r\n\r\n"
    )
    algorithm, _, declared_digest = fields.get("WARC-Payload-Digest", "").partition(":")
    declared_digest = declared_digest if algorithm == "sha1" else None
    if fields["WARC-Type"] == "revisit":
        declared_length = _convert_nullable(
            lambda match: int(match[1]), _HTTP_LENGTH.search(http_header)
        )
        content = (declared_length, declared_digest, None)
    else:
        digest = warc_format.payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} has another digest"
            )
        content = (
            len(payload),
            digest,
            payload.decode(errors="replace") if with_html else None,
        )
    page_id = _convert_nullable(int, fields.get("Page-ID"))
    refers_to = _convert_nullable(int, fields.get("Refers-To-Page-ID"))
    return (
        page_id,
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        refers_to,
        *content,
    )


def _build_warcinfo_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: tillwatch\r\nformat: WARC File Format 1.1\r\n")


def _record_id(*key_parts: object) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    digest = hashlib.sha1(ascii(key_parts).encode()).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"


def _convert_nullable(convert: Callable, value: object) -> object:
    return None if value is None else convert(value)
