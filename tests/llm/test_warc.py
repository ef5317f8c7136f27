"""Tests for lossless WARC round trips and the on-disk format, using synthetic pages."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import at, row_multiset, make_df
from tillwatch.llm import warc, warc_format

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def site(page_count):
    rng = random.Random(1)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in generate_text(rng, 40).split()
    )
    return [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<ul>{menu}</ul><p>{generate_text(rng, 30)}</p>",
        )
        for page_id in range(100, 100 + page_count)
    ]


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archives") / "site"
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [*site(200), (500, "https://example.org/again", site(1)[0][2])],
    )
    warc.write_archives(pages_df.coalesce(1), str(output_dir), captured_at=at(0))
    (archive_path,) = output_dir.glob("*.warc.zst")
    return archive_path.read_bytes()


def test_round_trip_preserves_pages_and_deduplicates_payloads(session, tmp_path):
    edge_case_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\0😀"
    originals = [
        *site(150),
        (1, None, None),
        (5, " u ", edge_case_html),
        (None, "", "x" * 3_000_000),
    ]
    duplicates = {
        (2, "e", ""): 1,
        (None, "n", edge_case_html): 5,
        (5, "v", edge_case_html): 5,
    }
    duplicates |= {(i, "copy", site(1)[0][2]): 100 for i in range(1_000, 1_100)}
    originals += originals[:1]
    pages_df = with_conflicting_columns(
        make_df(session, PAGE_SCHEMA, [*duplicates, *originals])
    ).repartition(3)

    manifest_df = warc.write_archives(
        pages_df, str(tmp_path / "a b%"), archive_bytes=30_000
    )
    expected = Counter()
    for page_id, url, html in [*duplicates, *originals]:
        original_id = duplicates.get((page_id, url, html))
        payload = html or ""
        record_type, stored_html = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected[
            page_id,
            url,
            record_type,
            original_id,
            len(payload.encode()),
            digest(payload),
            stored_html,
        ] += 1
    assert (
        row_multiset(warc.read_archives(manifest_df).drop("archive", "offset"))
        == expected
    )
    file_sizes = Counter(
        (path.stat().st_size,) for path in Path(tmp_path).rglob("*.warc.zst")
    )
    assert row_multiset(manifest_df, "bytes") == file_sizes and file_sizes.total() > 1


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(archive):
    magic, dict_size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
    offsets, records = zip(*warc_format.read_records(io.BytesIO(archive)))
    assert (magic, offsets[0]) == (0x184D2A5D, 8 + dict_size)

    size_without_dict = 0
    for start, end, record in zip(offsets, [*offsets[1:], len(archive)], records):
        frame = archive[start:end]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert (
            zstandard.ZstdDecompressor(dictionary).decompress(frame)
            == record.to_bytes()
        )
        size_without_dict += len(zstandard.compress(record.to_bytes()))
    assert len(archive) < size_without_dict / 2
    assert (
        next(warc_format.read_records(io.BytesIO(archive), offsets[77]))[1]
        == records[77]
    )

    response_headers = records[1].fields
    revisit_headers = records[-1].fields
    assert records[0].fields["WARC-Type"] == "warcinfo"
    assert response_headers["WARC-Date"] == "2025-03-01T00:00:00Z"
    assert (revisit_headers["WARC-Type"], revisit_headers["WARC-Refers-To"]) == (
        "revisit",
        response_headers["WARC-Record-ID"],
    )


def test_read_records_raises_on_truncated_or_corrupt_archive(archive):
    # The archive is corrupted on purpose.
    with pytest.raises(ValueError, match="ends inside a record"):
        list(warc_format.read_records(io.BytesIO(archive[:-5])))
    with pytest.raises(zstandard.ZstdError, match="checksum"):
        list(
            warc_format.read_records(
                io.BytesIO(archive[:-1] + bytes([archive[-1] ^ 1]))
            )
        )


def test_small_input_needs_no_dictionary_or_revisit_records(spark, tmp_path):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(1, "a\r\nWARC-Type: forged", "tiny"), (2, "b", "tiny")]
    )
    output_dir = tmp_path / "few"
    warc.write_archives(pages_df, str(output_dir), min_revisit_bytes=5)
    (output_dir / "left by a lost executor.warc.zst").write_bytes(b"half")
    records_df = warc.read_archives(warc.read_manifest(spark, str(output_dir)))
    assert set(row_multiset(records_df, "url", "record_type", "html")) == {
        ("a%0D%0AWARC-Type: forged", "response", "tiny"),
        ("b", "response", "tiny"),
    }
    assert warc.read_archives(
        warc.write_archives(pages_df.limit(0), str(tmp_path / "none"))
    ).isEmpty()
