"""Serialization of WARC 1.1 records and Zstandard-compressed WARC files.

Each file starts with a skippable frame containing the compression dictionary. Every record is
compressed as a separate frame, so random access needs only the dictionary and the record's offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Skippable frame header: a magic number followed by the content length.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]")
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record, consisting of named header fields and a content block."""

    fields: Mapping[str, str | None]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record, omitting null fields and percent-encoding header control characters."""
        lines = [
            f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), value)}"
            for name, value in self.fields.items()
            if value is not None
        ]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])

    @classmethod
    def from_bytes(cls, data: bytes) -> "Record":
        """Parse exactly one record, or raise ``ValueError``."""
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name: value.removeprefix(" ") for name, _, value in pairs}
        length = int(fields.pop("Content-Length", len(body)))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("a frame doesn't hold exactly one WARC record")
        return cls(fields, body[:length])


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, or return empty bytes if given too few records."""
    try:
        return zstandard.train_dictionary(
            max_bytes, list(records), k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the file's leading skippable frame, or return empty bytes if there is no dictionary."""
    return (
        _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=level, dict_data=dict_data, write_checksum=True
    )


def read_records(
    file: BinaryIO, offset: int | None = None
) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` pairs from a seekable file, starting at ``offset`` if given.

    Raises ``zstandard.ZstdError`` for a corrupt frame and ``ValueError`` for a truncated file.
    """
    decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
    if offset is not None:
        file.seek(offset)
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        frame_offset = file.tell() - len(buffer)
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(chunk))
        buffer = frame.unused_data
        if data := b"".join(parts):
            yield frame_offset, Record.from_bytes(data)


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, length = _FRAME_HEADER.unpack(
        file.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    content = file.read(length)
    if len(content) < length:
        raise ValueError("the archive ends inside its dictionary")
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)
