"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges, parent_row_indices
from tillwatch.llm.batches import Columns, map_slices, pack_binary_rows, text_or_empty
from tillwatch.llm.bin_plan import SlotRange, plan_bins, assign_slots
from tillwatch.llm.subwords import SubwordEncoder
from tillwatch.session import get_shuffle_partitions
from tillwatch.workspace import materialize

SEQUENCE_TOKENS = 2048


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it exceeds ``capacity``.

    Every piece after a document's first has exactly ``capacity`` tokens. Null or empty text yields
    one piece containing only ``eos_id``. Each row is a separate document, even if its ``doc_id`` is
    duplicated or null. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
        ``ids``, as little-endian unsigned 32-bit integers.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        SubwordEncoder(tokenizer_path)
    )

    def tokenize_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            ids, offsets = encoder.value.encode(batch["text"])
            full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
            row = parent_row_indices(full_pieces + 1)
            piece = concat_ranges(0, full_pieces + 1)
            end = remainder[row] + 1 + piece * capacity
            length = np.minimum(end, capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece,
                "start": end - length,
                "length": length,
                "ids": pack_binary_rows(ids_with_eos, lengths_to_offsets(length)),
            }

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()
    )
    return map_slices(
        texts,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset``.

    The sequence count is minimized heuristically over the whole corpus: dominant sets are fixed
    first, and the rest is placed by best fit. Planning uses the length histogram, so only
    ``capacity`` counts are collected and the broadcast plan's size is also bounded by the capacity.
    Each piece is then matched to a slot by its rank among pieces of the same length. Such pieces
    are interchangeable: their placement depends on the partitioning, but the sequence count does
    not. Empty input returns no rows.

    Args:
        pieces: must contain ``length``. Other columns are passed through, except ``sequence_id``
            and ``offset``, which are overwritten.

    Raises:
        ValueError: if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    nested = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    # Materialize a row id so that duplicate rows are distinguished consistently across task retries.
    numbered = materialize(nested.withColumn("serial", F.monotonically_increasing_id()))

    is_valid = F.col("length").between(1, capacity)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        numbered.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces don't have a length from 1 to {capacity}")
        counts[length] = count

    plan = np.array(list(assign_slots(plan_bins(counts))), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = spark.createDataFrame(pa.table(dict(zip(SlotRange._fields, plan.T))))
    return (
        _rank_within_length(numbered)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``length``, ``ids`` and ``doc_ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting because lengths may be skewed."""
    n_salts = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("serial"), F.lit(n_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_counts = salted.groupBy("length", "salt").count()
    offsets = group_counts.select(
        "length", "salt", (running_count - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("serial")
    )
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )
