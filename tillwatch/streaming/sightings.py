"""Streaming deduplication that keeps each key's first occurrence, with no time limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.store import Table
from tillwatch.store.table import APPEND
from tillwatch.streaming.job import StreamJob
from tillwatch.workspace import materialize

# The highest row_no of any first occurrence, excluding and including the latest batch.
HIGH_WATER_MARKS_SCHEMA = {"before": "bigint", "through": "bigint"}


class FirstOccurrenceTracker:
    """Emits each key of a stream ordered by ``row_no`` once, in the batch where it first occurs.

    ``dropDuplicates`` would keep an arbitrary row of the batch and shuffle all duplicates to one
    task, whereas an aggregation combines them before the shuffle. The aggregation requires update
    output mode, which emits every key in a batch. A key is new if its minimum ``row_no`` exceeds
    the high-water mark of earlier batches. The mark is stored with each batch, so replaying a batch
    yields the same keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._marks = Table(spark, f"{folder}/marks", HIGH_WATER_MARKS_SCHEMA)

    @staticmethod
    def track(
        stream_df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
    ) -> DataFrame:
        """Build the streaming aggregation that tracks the minimum ``row_no`` per key."""
        return stream_df.groupBy(*keys).agg(
            F.min("row_no").alias("row_no"), *extra_aggs
        )

    def new_in(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Return the rows in a batch of ``track`` output whose keys were in no earlier batch."""
        materialized_df = materialize(batch_df)
        previous_mark = self._mark_before(label)
        previous_mark_col = F.lit(previous_mark).cast("bigint")
        new_mark = F.greatest(F.max("row_no"), previous_mark_col)
        self._marks.replace(
            materialized_df.agg(
                previous_mark_col.alias("before"), new_mark.alias("through")
            ),
            label,
        )
        return _filter_above_high_water_mark(materialized_df, previous_mark)

    def append_new(self, batch_df: DataFrame, table: Table, label: str) -> None:
        """Append the rows that ``new_in`` would return to ``table``.

        The table must receive these rows for every batch, and no other rows. The high-water mark
        is advanced from the table's latest append, so the batch is written only once.
        """
        if not self._marks.has(label):
            append_labels = [
                part.label for part in table.parts() if part.kind == APPEND
            ]
            latest_df = (
                table.read_part(append_labels[-1]) if append_labels else table.read()
            )
            new_mark = F.greatest(
                F.max("row_no"), F.lit(self._mark_before(label)).cast("bigint")
            )
            self._marks.replace(
                latest_df.agg(
                    *[new_mark.alias(name) for name in HIGH_WATER_MARKS_SCHEMA]
                ),
                label,
            )
        table.append(
            _filter_above_high_water_mark(batch_df, self._mark_before(label)), label
        )

    def _mark_before(self, label: str) -> int | None:
        latest_marks = self._marks.read().first()
        return (
            latest_marks
            and latest_marks["before" if self._marks.has(label) else "through"]
        )


def _filter_above_high_water_mark(
    df: DataFrame, high_water_mark: int | None
) -> DataFrame:
    return (
        df if high_water_mark is None else df.filter(F.col("row_no") > high_water_mark)
    )


class DistinctPayments(StreamJob):
    """Deduplicates a payment stream ordered by ``row_no``, appending only first occurrences."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/payments", schemas.PAYMENTS_SCHEMA)
        self._sightings = FirstOccurrenceTracker(spark, folder)

    def transform(self, payments_df: DataFrame) -> DataFrame:
        # Grouping normalizes -0.0 to 0.0, so the original amount is preserved separately.
        non_amount_columns = [
            name for name in schemas.PAYMENT_FILE_LAYOUT.columns if name != "amount"
        ]
        keys = [*non_amount_columns, F.col("amount").alias("amount_key")]
        return self._sightings.track(
            payments_df, keys, F.min_by("amount", "row_no").alias("amount")
        )

    def store_batch(self, batch_df: DataFrame, label: str) -> None:
        self._sightings.append_new(batch_df, self.table, label)
