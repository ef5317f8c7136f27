"""Split the payment export into ordered, fixed-size chunks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_div
from tillwatch.operators.ordered import add_global_running_sum
from tillwatch.session import get_shuffle_partitions, estimate_num_partitions
from tillwatch.workspace import materialize

CHUNK_SIZE = 20_000

# A bitmap word covers 2**6 consecutive row numbers and a block covers 2**14. Row numbers are
# unique, so neither can hold more rows than that, and joins on them are never skewed.
_WORD_BITS = 6
_BLOCK_BITS = 14

_LAST_BIT = 2**_WORD_BITS - 1
_BIT_IN_WORD = f"CAST(row_no & {_LAST_BIT} AS int)"


@dataclass(frozen=True)
class Chunks:
    """A chunked DataFrame, with size bounds that let window operations skip size checks.

    Attributes:
        rows: payments or payment aggregates; ``chunk_seq`` identifies and orders the chunks.
        count: the number of chunks, if known.
        max_rows: the maximum number of payments per chunk, if known.
        unbroken: whether each chunk's rows are known to be contiguous within one partition.
    """

    rows: DataFrame
    count: int | None = None
    max_rows: int | None = None
    unbroken: bool = False

    @property
    def tasks(self) -> int:
        """The recommended number of tasks for processing these chunks."""
        if self.count is None or self.max_rows is None:
            return get_shuffle_partitions(self.rows.sparkSession)
        return estimate_num_partitions(
            self.rows.sparkSession, self.count * self.max_rows
        )


class RowIndex:
    """A bitmap index of each payment's position in ``row_no`` order that avoids sorting payments.

    ``row_no`` has gaps, so it defines the order but not the position. A single scan of that
    column builds a bitmap of the row numbers in use, 64 per word, and a running bit count over
    the words gives the positions.

    Attributes:
        words: each ``_word`` with its ``_bits`` and their position range, ``[_start, _stop)``.
        row_count: the number of payments.
    """

    def __init__(self, payments: DataFrame):
        bit_mask = F.expr(f"shiftleft(1L, {_BIT_IN_WORD})")
        bitmap = payments.groupBy(_word().alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        words, self.row_count = add_global_running_sum(
            bitmap, ["_word"], F.bit_count("_bits"), "_stop"
        )
        self.words = words.withColumn("_start", F.col("_stop") - F.bit_count("_bits"))

    def with_positions(self, subset: DataFrame) -> DataFrame:
        """Add each payment's zero-based ``position`` in the full export."""
        rank_in_word = F.expr(f"bit_count(_bits & ~shiftleft(-1L, {_BIT_IN_WORD}))")
        return (
            subset.withColumn("_word", _word())
            .join(self.words, "_word")
            .select(*subset.columns, (F.col("_start") + rank_in_word).alias("position"))
        )


class ChunkPlan:
    """Chunk boundaries for splitting the export in ``row_no`` order.

    Boundaries are materialized as one span of row numbers per chunk and block. Payments are joined
    to the span table, which Spark broadcasts when it is small and otherwise shuffles by block.

    Attributes:
        row_count: the number of payments.
        chunk_count: the number of chunks. Only the last may be partial.
    """

    def __init__(self, payments: DataFrame, chunk_size: int = CHUNK_SIZE):
        if chunk_size < 1:
            raise ValueError(f"chunk_size must be positive, not {chunk_size}")
        index = RowIndex(payments)
        self._spans = materialize(_spans(index, chunk_size))
        self._payments = payments
        self._chunk_size = chunk_size
        self.row_count = index.row_count
        self.chunk_count = -(-self.row_count // chunk_size)

    def chunks(self) -> Chunks:
        """Return all payments with their zero-based ``chunk_seq``."""
        return Chunks(
            _join_chunk_spans(self._payments, self._spans),
            self.chunk_count,
            self._chunk_size,
        )

    def rows_of(self, chunk_range: range) -> DataFrame:
        """Return the payments in a range of chunks, limiting the scan to their row numbers."""
        if chunk_range == range(self.chunk_count):
            return self.chunks().rows
        spans = self._spans.filter(in_chunks(chunk_range))
        first, last = spans.agg(F.min("_first"), F.max("_last")).first()
        return _join_chunk_spans(
            self._payments.filter(F.col("row_no").between(first, last)), spans
        )

    def extents(self) -> DataFrame:
        """Return ``first_row_no``, ``last_row_no`` and ``row_count`` for each ``chunk_seq``."""
        remaining_rows = self.row_count - F.col("chunk_seq") * self._chunk_size
        return self._spans.groupBy("chunk_seq").agg(
            F.min("_first").alias("first_row_no"),
            F.max("_last").alias("last_row_no"),
            F.least(remaining_rows, F.lit(self._chunk_size)).alias("row_count"),
        )


def split_into_chunks(payments: DataFrame, chunk_size: int = CHUNK_SIZE) -> Chunks:
    """Split payments into chunks in ``row_no`` order. Only the last chunk may be partial."""
    return ChunkPlan(payments, chunk_size).chunks()


def as_one_chunk(payments: DataFrame) -> Chunks:
    """Treat the full history as a single chunk, so no pattern is split by a chunk boundary."""
    return Chunks(payments.withColumn("chunk_seq", F.lit(0).cast("bigint")), count=1)


def in_chunks(chunk_range: range) -> Column:
    """Return a predicate for rows whose ``chunk_seq`` is in a range of consecutive chunks."""
    return F.col("chunk_seq").between(chunk_range.start, chunk_range.stop - 1)


def _word() -> Column:
    return F.shiftright("row_no", _WORD_BITS)


def _spans(index: RowIndex, chunk_size: int) -> DataFrame:
    """Compute the row number range, ``_first`` to ``_last``, of each chunk in each ``_block``.

    Only words that contain the start or end of a chunk are scanned bit by bit.
    """
    start, stop = F.col("_start"), F.col("_stop")
    overlapping_chunks = F.sequence(
        floor_div(start, chunk_size), floor_div(stop - 1, chunk_size)
    )
    chunk_start = F.col("chunk_seq") * chunk_size
    chunk_end = F.least(chunk_start + chunk_size, F.lit(index.row_count)) - 1

    set_bits = F.expr(
        f"filter(sequence(0, {_LAST_BIT}), bit -> getbit(_bits, bit) = 1)"
    )
    first = F.when(
        chunk_start >= start, set_bits[(chunk_start - start).cast("int")]
    ).otherwise(0)
    last = F.when(
        chunk_end < stop, set_bits[(chunk_end - start).cast("int")]
    ).otherwise(_LAST_BIT)
    base_row_no = F.shiftleft("_word", _WORD_BITS)
    return (
        index.words.withColumn("chunk_seq", F.explode(overlapping_chunks))
        .groupBy(F.shiftright(base_row_no, _BLOCK_BITS).alias("_block"), "chunk_seq")
        .agg(
            F.min(base_row_no + first).alias("_first"),
            F.max(base_row_no + last).alias("_last"),
        )
    )


def _join_chunk_spans(payments: DataFrame, spans: DataFrame) -> DataFrame:
    in_block = F.shiftright("row_no", _BLOCK_BITS) == F.col("_block")
    in_span = F.col("row_no").between(F.col("_first"), F.col("_last"))
    return payments.join(spans, in_block & in_span).drop("_block", "_first", "_last")
