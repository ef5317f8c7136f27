"""Detect duplicate chunk files that were redelivered under a different name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import over_groups, place
from tillwatch.schemas import PAYMENT_FILE_LAYOUT
from tillwatch.workspace import materialize

# A fingerprint uses four segments of a SHA-256 digest, each small enough to fit in a bigint.
DIGEST_PIECES = 4
HEX_DIGITS_PER_PIECE = 15

_CONTENT_KEYS = ["line_count", "fingerprint"]


def find_resent_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return chunk files with the same lines, in the same order, as an earlier file.

    Files are compared by a 240-bit fingerprint aggregated from per-line hashes, so a file never
    has to be collected in one place. Header-only files are never treated as duplicates.
    """
    chunk_lines = lines.filter(F.col("path").startswith(PAYMENT_FILE_LAYOUT.folder))
    candidate_lines = _find_duplicate_candidates(chunk_lines).attach(
        chunk_lines, "line_no", "left_semi"
    )
    files = materialize(
        _compute_fingerprints(candidate_lines).join(listing, "path", "left")
    )

    arrival_order = F.struct(F.col("modified_at").isNull(), "modified_at", "path")
    originals = files.groupBy(*_CONTENT_KEYS).agg(
        F.min_by("path", arrival_order).alias("original_path")
    )
    return (
        Lookup.of(originals, _CONTENT_KEYS)
        .attach(files, spread_by="path")
        .filter(F.col("path") != F.col("original_path"))
        .select("path", "original_path", "line_count")
    )


def _find_duplicate_candidates(lines: DataFrame) -> Lookup:
    """Prefilter files with a cheap, order-independent hash to avoid shuffling most lines."""
    files = materialize(
        lines.groupBy("path")
        .agg(
            F.count("*").alias("line_count"),
            F.bit_xor(F.xxhash64("line")).alias("fingerprint"),
        )
        .filter(F.col("line_count") > 1)
    )
    duplicate_keys = files.groupBy(*_CONTENT_KEYS).count().filter(F.col("count") > 1)
    candidates = Lookup.of(duplicate_keys, _CONTENT_KEYS).attach(
        files, spread_by="path", how="left_semi"
    )
    return Lookup.of(candidates.select("path"), ["path"])


def _compute_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint files by hashing each line with its row number, as ``line_no`` may have gaps."""
    numbered_lines = over_groups(lines, ["path"], ["line_no"], {"place": place()})
    digest = F.sha2(F.concat_ws(":", "place", "line"), 256)
    positions = range(1, DIGEST_PIECES * HEX_DIGITS_PER_PIECE, HEX_DIGITS_PER_PIECE)
    segments = [
        F.conv(F.substring("digest", pos, HEX_DIGITS_PER_PIECE), 16, 10)
        for pos in positions
    ]
    fingerprint = F.concat_ws(
        ":", *[F.bit_xor(segment.cast("bigint")) for segment in segments]
    )
    return (
        numbered_lines.select("path", digest.alias("digest"))
        .groupBy("path")
        .agg(F.count("*").alias("line_count"), fingerprint.alias("fingerprint"))
    )
