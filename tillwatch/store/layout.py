"""Table definitions and folder layout of a store."""

from collections.abc import Sequence
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.functions.numbers import MONEY_TOTAL_TYPE
from tillwatch.operators.activity import CHUNK_SUMMARY_SCHEMA
from tillwatch.parallel import run_concurrently
from tillwatch.store.parts import PartFolder
from tillwatch.store.table import Table

DETECTION_FOLDER = "pattern-detections"

# Chunk metadata recorded at ingest, plus the processing outcome once the chunk is closed.
MANIFEST_DETAILS_SCHEMA = {
    "chunk_seq": "bigint",
    "first_row_no": "bigint",
    "last_row_no": "bigint",
    "row_count": "bigint",
    "total_amount": MONEY_TOTAL_TYPE,
    "checksum": "bigint",
    "registered_by_run": "int",
    "wave": "bigint",
    "turn": "bigint",
    "outcome": "string",
    "data_lines": "bigint",
}

# The chunk that produced the detection.
DETECTION_DETAILS_SCHEMA = {"chunk_id": "string", "chunk_seq": "bigint"}

# Each file's summary is stored with one metadata row that has these columns and a null place.
PROCESSED_FILE_SCHEMA = {"path": "string", "data_lines": "bigint", "valid": "boolean"}

_NOW = "current_timestamp()"


class Store:
    """A folder containing the chunk files, the detection files and four tables.

    One ingest job and one detection job may run concurrently; they never write the same rows.

    Attributes:
        manifest: the manifest of landed chunks.
        detections: all detections, keyed by a unique id.
        merchant_stats: totals per merchant.
        pair_stats: totals per customer-merchant pair.
        detection_files: CSV exports of the detections, for users and downstream systems.
        waves: the chunks most recently claimed by the detection job.
        digests: summaries of the files read by the detection job, by wave.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table] = {}
        self.manifest = self._table(
            "transaction_chunks",
            columns=schemas.MANIFEST_SCHEMA,
            key=["chunk_id"],
            details=MANIFEST_DETAILS_SCHEMA,
            defaults={"processed": "false", "created_at": _NOW},
        )
        self.detections = self._table(
            "pattern_detections",
            columns=schemas.STORED_DETECTION_SCHEMA,
            key=["detection_id"],
            details=DETECTION_DETAILS_SCHEMA,
            defaults={"processed": "false", "created_at": _NOW},
        )
        self.merchant_stats = self._table(
            "merchant_stats",
            columns=schemas.MERCHANT_STATS_SCHEMA,
            key=["merchant_id"],
            defaults=_build_stats_defaults(
                "total_transactions", "male_customers", "female_customers"
            ),
        )
        self.pair_stats = self._table(
            "customer_merchant_stats",
            columns=schemas.PAIR_STATS_SCHEMA,
            key=["customer_name", "merchant_id"],
            defaults=_build_stats_defaults(
                "transaction_count", "total_amount", "avg_amount"
            ),
            created_as={"transaction_count": "int"},
        )
        waves_schema = (
            schemas.MANIFEST_SCHEMA
            | MANIFEST_DETAILS_SCHEMA
            | {"skip_damaged": "boolean"}
        )
        self.waves = Table(spark, f"{self.root}/detection_waves", waves_schema)
        digests_schema = (
            {"wave": "bigint"} | CHUNK_SUMMARY_SCHEMA | PROCESSED_FILE_SCHEMA
        )
        self.digests = Table(spark, f"{self.root}/chunk_digests", digests_schema)
        self.detection_files = PartFolder(spark, f"{self.root}/{DETECTION_FOLDER}")

    def create(self) -> None:
        """Create any missing tables. Existing tables are left unchanged."""
        run_concurrently(self.spark, *[table.create for table in self.tables.values()])

    def select(self, query: str, parameters: Sequence[Any] = ()) -> DataFrame:
        """Register each table as a temporary view under its name and run a SELECT query.

        Each ``?`` is bound to the next parameter as a value, never as SQL. The query runs as a
        subquery, where Spark's grammar does not allow statements that modify data.

        Raises:
            ValueError: if ``query`` is not a single valid query.
        """
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        subquery = query.strip().removesuffix(";")
        try:
            return self.spark.sql(
                f"SELECT * FROM (\n{subquery}\n)", args=list(parameters)
            )
        except ParseException as error:
            raise ValueError(
                f"only a single, valid SELECT is accepted: {error}"
            ) from error

    def _table(self, name: str, **table_kwargs: Any) -> Table:
        self.tables[name] = Table(self.spark, f"{self.root}/{name}", **table_kwargs)
        return self.tables[name]


def _build_stats_defaults(*counter_columns: str) -> dict[str, str]:
    """Return the defaults for a statistics table: zeroed counters and the current timestamp."""
    return dict.fromkeys(counter_columns, "0") | {"last_updated": _NOW}
