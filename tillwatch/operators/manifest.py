"""Work queue operations and reconciliation of the manifest with the landing directory.

A chunk is pending if ``processed`` is false. A null flag is neither pending nor processed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import ist_date
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import add_global_running_sum, add_global_row_number
from tillwatch.schemas import PAYMENT_FILE_LAYOUT


def is_pending() -> Column:
    """Return a predicate for manifest rows that are awaiting detection."""
    return ~F.col("processed")


def queue_order() -> list[Column]:
    """Return the sort keys for processing chunks: oldest first, null timestamps last."""
    return [F.col("created_at").isNull(), F.col("created_at"), F.col("chunk_id")]


def build_pending_queue(manifest: DataFrame) -> DataFrame:
    """Return the pending chunks with their queue position and the total queue length."""
    queue, length = add_global_row_number(
        manifest.filter(is_pending()), queue_order(), "queue_position"
    )
    pending_count = F.lit(length).cast("bigint").alias("pending_count")
    return queue.select(
        "chunk_id", "queue_position", "path", "created_at", pending_count
    )


def compute_daily_backlog(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Count landed chunks, pending chunks and pending bytes per day in Asia/Kolkata time."""
    counts = {
        "chunk_count": F.count("*"),
        "processed_count": F.count_if("processed"),
        "pending_count": F.count_if(is_pending()),
    }
    pending_bytes = F.zeroifnull(F.sum(F.col("pending_count") * F.col("size_bytes")))
    daily_totals = (
        manifest.groupBy(ist_date("created_at").alias("landed_date"), "path")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .join(listing, "path", "left")
        .groupBy("landed_date")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            pending_bytes.alias("pending_bytes")
        )
    )
    date_order = [F.col("landed_date").isNull(), "landed_date"]
    return add_global_running_sum(
        daily_totals, date_order, F.col("pending_count"), "pending_so_far"
    )[0]


def find_unprocessed_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return files in the chunk directory, registered or not, with no processed manifest row."""
    counts_by_path = manifest.groupBy("path").agg(
        F.count_if("processed").alias("processed_rows")
    )
    return (
        listing.filter(_in_chunk_folder())
        .join(counts_by_path, "path", "left")
        .filter(F.zeroifnull("processed_rows") == 0)
        .select(
            *listing.columns, F.col("processed_rows").isNotNull().alias("registered")
        )
    )


def find_manifest_mismatches(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return paths where the manifest and landing directory disagree, classified by ``problem``."""
    counts_by_path = (
        manifest.filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(
            F.count("*").alias("manifest_rows"),
            F.count_if(is_pending()).alias("pending_rows"),
        )
    )
    is_missing = F.col("size_bytes").isNull()
    problem = (
        F.when(is_missing & (F.col("pending_rows") > 0), "lost")
        .when(is_missing, "expired")
        .when(F.col("manifest_rows") == 0, "unregistered")
        .when(F.col("manifest_rows") > 1, "registered_twice")
        .when(F.col("size_bytes") == 0, "empty")
    )
    return (
        counts_by_path.join(listing, "path", "full")
        .fillna(0, ["manifest_rows", "pending_rows"])
        .filter(
            ((F.col("manifest_rows") > 0) | _in_chunk_folder()) & problem.isNotNull()
        )
        .select(
            "path",
            problem.alias("problem"),
            "manifest_rows",
            "pending_rows",
            "size_bytes",
        )
    )


def mark_processed(chunks: DataFrame, files: DataFrame, *extra_cols: str) -> DataFrame:
    """Mark manifest rows as processed and add the ``outcome`` and ``data_lines`` of their files.

    ``files`` has ``path``, ``data_lines``, ``valid`` and ``present`` for every known file, plus any
    ``extra_cols`` to pass through to the result.
    """
    outcome = (
        F.when(~F.col("present"), "missing")
        .when(F.col("data_lines") == 0, "empty")
        .when(~F.col("valid"), "bad_header")
        .otherwise("read")
    )
    lookup = Lookup.of(
        files.select("path", "data_lines", "valid", "present", *extra_cols), ["path"]
    )
    return (
        lookup.attach(chunks.drop("data_lines"), spread_by="chunk_id", how="left")
        .fillna({"data_lines": 0, "present": False})
        .withColumns({"processed": F.lit(True), "outcome": outcome})
        .drop("valid", "present")
    )


def _in_chunk_folder() -> Column:
    return F.col("path").startswith(PAYMENT_FILE_LAYOUT.folder)
