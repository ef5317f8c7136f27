"""The folder of input tables read by the built-in plans."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas

BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class InputTables:
    """Parquet tables, each a file or a folder named ``<table>.parquet`` in ``folder``.

    Each table is loaded on first access, checked for required columns and cast to its schema.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def payments(self) -> DataFrame:
        """The payment export. ``row_no`` is its unique sort key."""
        return self._read("payments", schemas.PAYMENTS_SCHEMA)

    @cached_property
    def importance(self) -> DataFrame:
        """Weighted edges from customers (``source``) to merchants (``target``)."""
        return self._read("customer_importance", schemas.IMPORTANCE_SCHEMA)

    @cached_property
    def file_lines(self) -> DataFrame:
        """The raw text of the landed CSV files, one row per line."""
        return self._read("file_lines", schemas.FILE_LINES_SCHEMA)

    @cached_property
    def stored_files(self) -> DataFrame:
        """The file listing of the landing folder, one row per path."""
        return self._read("stored_files", schemas.STORED_FILES_SCHEMA)

    @cached_property
    def manifest(self) -> DataFrame:
        """The manifest of landed chunks, one row per ``chunk_id``."""
        return self._read("chunk_manifest", schemas.MANIFEST_SCHEMA)

    @cached_property
    def prior_merchant_stats(self) -> DataFrame:
        """The initial totals for each merchant."""
        return self._read("prior_merchant_stats", schemas.MERCHANT_STATS_SCHEMA)

    @cached_property
    def prior_pair_stats(self) -> DataFrame:
        """The initial totals for each customer-merchant pair."""
        return self._read("prior_pair_stats", schemas.PAIR_STATS_SCHEMA)

    @cached_property
    def prior_detections(self) -> DataFrame:
        """Detections written by previous runs."""
        return self._read("prior_detections", schemas.STORED_DETECTION_SCHEMA)

    @cached_property
    def detection_buffer(self) -> DataFrame:
        """Detections requeued after a failed write."""
        return self._read("detection_buffer", schemas.DETECTION_SCHEMA)

    def payment_stream(self) -> DataFrame:
        """Read the payment export as a file stream, in micro-batches sized to the cluster."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        schema = self.spark.read.parquet(f"{self.folder}/payments.parquet").schema
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # Use a glob pattern so the path can match either a single file or a folder.
        df = reader.parquet(f"{self.folder}/{{payments.parquet}}")
        return schemas.conform_to_schema(df, schemas.PAYMENTS_SCHEMA, "payments")

    def _read(self, table_name: str, schema: schemas.Columns) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")
        return schemas.conform_to_schema(df, schema, table_name)
