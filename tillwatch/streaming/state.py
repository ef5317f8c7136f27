"""Bucketed state storage that lets a micro-batch read only the partitions it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.operators.joins import Lookup
from tillwatch.store import Table

DEFAULT_NUM_BUCKETS = 16


class BucketedTable(Table):
    """A table that supports upserts and is hash-partitioned by its first key column.

    The number of ``buckets`` must stay the same for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        key: Sequence[str],
        details: schemas.Columns | None = None,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        details = (details or {}) | {"bucket": "int"}
        super().__init__(
            spark, path, columns, [*key, "bucket"], details, partition_by=["bucket"]
        )
        self._bucket = F.pmod(F.hash(key[0]), F.lit(buckets))

    def upsert(self, df: DataFrame, label: str) -> None:
        super().upsert(
            df.withColumn("bucket", self._bucket).hint("rebalance", "bucket"), label
        )

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys_df``, joined with its columns.

        Other buckets are pruned, and unmatched rows are not shuffled.

        Args:
            keys_df: distinct values of the first key column, plus any additional columns.
        """
        lookup = Lookup.of(keys_df, self.key[:1])
        bucket_ids = [
            row[0] for row in lookup.table.select(self._bucket).distinct().collect()
        ]
        pruned_df = (
            self.read(details=True)
            .filter(F.col("bucket").isin(bucket_ids))
            .drop("bucket")
        )
        return lookup.attach(pruned_df, spread_by=self.key[1])
