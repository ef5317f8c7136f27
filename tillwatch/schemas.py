"""Schemas for the inputs and stored tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

Columns = dict[str, str]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


@dataclass(frozen=True)
class FileLayout:
    """The landing folder, header names and column types for one kind of CSV file."""

    name: str
    folder: str
    header: Columns

    @property
    def columns(self) -> Columns:
        """The table schema: the header fields with lowercase names."""
        return {name.lower(): sql_type for name, sql_type in self.header.items()}


PAYMENT_FILE_LAYOUT = FileLayout(
    name="payments",
    folder="input-chunks/",
    header={
        "step": "bigint",
        "customer": "string",
        "age": "bigint",
        "gender": "string",
        "zipcodeOri": "string",
        "merchant": "string",
        "zipMerchant": "string",
        "category": "string",
        "amount": "double",
        "fraud": "bigint",
    },
)

IMPORTANCE_FILE_LAYOUT = FileLayout(
    name="customer importance",
    folder="importance/",
    header={
        "Source": "string",
        "Target": "string",
        "Weight": "double",
        "typeTrans": "string",
        "fraud": "bigint",
    },
)

PAYMENTS_SCHEMA = {"row_no": "bigint"} | PAYMENT_FILE_LAYOUT.columns
IMPORTANCE_SCHEMA = IMPORTANCE_FILE_LAYOUT.columns
FILE_LINES_SCHEMA = {"path": "string", "line_no": "bigint", "line": "string"}
STORED_FILES_SCHEMA = {
    "path": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}

MANIFEST_SCHEMA = {
    "chunk_id": "string",
    "path": "string",
    "processed": "boolean",
    "created_at": "timestamp",
}

DETECTION_SCHEMA = {
    "y_start_time": "timestamp",
    "detection_time": "timestamp",
    "pattern_id": "string",
    "action_type": "string",
    "customer_name": "string",
    "merchant_id": "string",
}

STORED_DETECTION_SCHEMA = (
    {"detection_id": "string"}
    | DETECTION_SCHEMA
    | {"processed": "boolean", "created_at": "timestamp"}
)

MERCHANT_STATS_SCHEMA = {
    "merchant_id": "string",
    "total_transactions": "bigint",
    "male_customers": "int",
    "female_customers": "int",
    "last_updated": "timestamp",
}

PAIR_STATS_SCHEMA = {
    "customer_name": "string",
    "merchant_id": "string",
    "transaction_count": "bigint",
    "total_amount": "decimal(15,2)",
    "avg_amount": "decimal(15,2)",
    "last_updated": "timestamp",
}


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    return [name for name in required if name.lower() not in present]


def conform_to_schema(df: DataFrame, schema: Columns, source: str) -> DataFrame:
    """Select the columns in ``schema`` by name and cast them, dropping any others.

    Values that cannot be cast become null.

    Raises:
        MissingColumnsError: if any columns are missing. The error lists all of them.
    """
    if missing := missing_columns(df, schema):
        raise MissingColumnsError(source, missing)
    casts = [
        f"try_cast(`{name}` AS {sql_type}) AS `{name}`"
        for name, sql_type in schema.items()
    ]
    return df.selectExpr(*casts)
