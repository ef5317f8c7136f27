"""Aggregate chunk files into digests (per-chunk summaries) and persist them in the store.

Digests are written in batches, so a restart does not reread completed batches. Later corrections
also use the digests and do not need the chunk files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.activity import (
    CHUNK_SUMMARY_SCHEMA,
    summarize_chunks,
    get_merchant_rows,
)
from tillwatch.operators.chunking import Chunks
from tillwatch.operators.joins import Lookup, join_in_tiles
from tillwatch.rules import Rules
from tillwatch.sources.chunk_readers import ChunkReader
from tillwatch.store import Store
from tillwatch.workspace import materialize

# A chunk's global sequence number packs ``turn`` into this many low bits, with ``wave`` above them.
_TURN_BITS = 32

# Maximum chunks per file for which a digest is replicated in place. Above it, a tiled join is used.
_FEW_NAMINGS = 8


@dataclass(frozen=True)
class History:
    """All chunks that contribute to the store's totals, in processing order.

    Attributes:
        chunks: their manifest rows, with a ``turn`` that orders them across waves.
        digest: their digest, using each chunk's ``turn`` as its ``chunk_seq``.
        opening: the merchant totals excluding these chunks.
    """

    chunks: DataFrame
    digest: Chunks
    opening: DataFrame

    @classmethod
    def of(cls, store: Store) -> "History":
        """Load the history from the store's tables."""
        stored = store.digests.read()
        processed = store.manifest.read(details=True).filter(
            "outcome = 'read' AND wave IS NOT NULL"
        )
        chunks = processed.withColumn(
            "turn", F.shiftleft("wave", _TURN_BITS) + F.col("turn")
        )
        digest = digest_to_chunks(join_digests_to_chunks(stored, chunks))
        negated = merchant_counts(digest.rows).withColumn(
            "added_count", -F.col("added_count")
        )
        totals = store.merchant_stats.read().select("merchant_id", "total_transactions")
        total_expr = F.sum("total_transactions").alias("total_transactions")
        return cls(
            chunks, digest, totals.union(negated).groupBy("merchant_id").agg(total_expr)
        )


def store_digests(
    store: Store,
    wave: int,
    chunks: DataFrame,
    count: int,
    reader: ChunkReader,
    rules: Rules,
) -> None:
    """Compute and store digests for the files referenced by the manifest rows in ``chunks``.

    The rows must include the detail columns and a ``turn`` up to ``count``. Each file is read once,
    even if several chunks reference it, and is stored under the lowest ``turn`` among them.
    """
    per_path = chunks.groupBy("path").agg(
        F.min("turn").alias("chunk_seq"), F.max("row_count").alias("row_count")
    )
    files_to_read = Lookup.of(per_path.dropna(subset=["path"]), ["path"])
    for batch_name, read_batch in reader.portions(files_to_read, count):
        if not store.digests.has(label := f"{batch_name}-wave-{wave}"):
            contents = read_batch()
            digest = summarize_chunks(contents.chunks, rules)
            combined = digest.unionByName(contents.files, allowMissingColumns=True)
            store.digests.append(combined.withColumn("wave", F.lit(wave)), label)


def get_processed_chunks(store: Store) -> DataFrame:
    """Return ``chunk_id``, ``outcome`` and ``row_count`` for every chunk closed by detection."""
    stored = store.digests.read()
    join_keys = ["wave", "chunk_seq"]
    counts = (
        get_merchant_rows(stored)
        .groupBy(*join_keys)
        .agg(F.sum("chunk_count").alias("row_count"))
    )
    row_counts = (
        filter_file_rows(stored)
        .join(counts, join_keys)
        .select("wave", "path", "row_count")
    )
    closed = store.manifest.read(details=True).dropna(subset=["wave"]).drop("row_count")
    joined = Lookup.of(row_counts, ["wave", "path"]).attach(
        closed, spread_by="chunk_id", how="left"
    )
    return joined.select(
        "chunk_id", "outcome", F.zeroifnull("row_count").alias("row_count")
    )


def read_wave_digests(store: Store, wave: int) -> DataFrame:
    """Read the ``store_digests`` output for the latest wave, skipping earlier waves' parts."""
    return store.digests.read_latest(f"-wave-{wave}").filter(F.col("wave") == wave)


def filter_file_rows(stored: DataFrame) -> DataFrame:
    """Return the file metadata rows of the stored digests, excluding customer rows."""
    return stored.dropna(subset=["path"]).select(
        "wave", "chunk_seq", "path", "data_lines", "valid"
    )


def join_digests_to_chunks(stored: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the digest of each chunk's file, with the chunk's ``turn`` as its ``chunk_seq``."""
    files = Lookup.of(
        filter_file_rows(stored).drop("data_lines", "valid"), ["wave", "path"]
    )
    join_keys = ["wave", "chunk_seq"]
    digest = stored.dropna(subset=["place"])
    file_refs = files.attach(chunks.select("wave", "path", "turn"), "turn")
    ref_lookup = Lookup.of(file_refs.drop("path"), join_keys)
    chunks_per_file = ref_lookup.table.groupBy(*join_keys).count()
    if chunks_per_file.filter(F.col("count") > _FEW_NAMINGS).isEmpty():
        joined = ref_lookup.attach(digest, spread_by="customer_name")
    else:
        joined = materialize(
            join_in_tiles(digest, ref_lookup.table, join_keys).select(
                "turn", *CHUNK_SUMMARY_SCHEMA
            )
        )
    return joined.withColumn("chunk_seq", F.col("turn")).select(*CHUNK_SUMMARY_SCHEMA)


def digest_to_chunks(digest: DataFrame) -> Chunks:
    """Wrap a stored digest as ``Chunks``, bounded by the maximum customers per merchant and chunk."""
    largest = digest.select("customer_count").orderBy(F.desc("customer_count")).first()
    return Chunks(digest, max_rows=largest[0] if largest else 0)


def merchant_counts(digest: DataFrame) -> DataFrame:
    """Return each merchant's payment count in a digest as ``added_count``."""
    merchant_rows = get_merchant_rows(digest).dropna(subset=["merchant_id"])
    return merchant_rows.groupBy("merchant_id").agg(
        F.sum("chunk_count").alias("added_count")
    )
