"""Readers for the payment and customer importance exports, in Parquet or CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.schemas import IMPORTANCE_FILE_LAYOUT, PAYMENT_FILE_LAYOUT, FileLayout
from tillwatch.sources.chunk_files import LOSSLESS_CSV_OPTIONS
from tillwatch.sources.folder import number_in_file_order

FORMATS = ("parquet", "csv", "multiline-csv")


def read_payments(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the payment export with its fixed schema, matching columns by name and dropping extras.

    If ``row_no`` is missing, rows are numbered by path, then by position within the file.
    Use ``multiline-csv`` if values may contain line breaks; each file is then read by one task.
    A CSV line with an unescaped quote or the wrong field count fails the read. To quarantine such
    lines instead, use ``jobs.loading.load_export``.

    Raises:
        MissingColumnsError: if required columns are missing. The error lists all of them.
    """
    df = _read(spark, path, file_format, PAYMENT_FILE_LAYOUT)
    if schemas.missing_columns(df, ["row_no"]):
        df = number_in_file_order(
            schemas.conform_to_schema(df, PAYMENT_FILE_LAYOUT.header, path), "row_no"
        )
    return schemas.conform_to_schema(df, schemas.PAYMENTS_SCHEMA, path)


def read_importance(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the importance export, enforcing its schema in the same way as ``read_payments``."""
    df = _read(spark, path, file_format, IMPORTANCE_FILE_LAYOUT)
    return schemas.conform_to_schema(df, IMPORTANCE_FILE_LAYOUT.header, path).toDF(
        *schemas.IMPORTANCE_SCHEMA
    )


def _read(
    spark: SparkSession, path: str, file_format: str, layout: FileLayout
) -> DataFrame:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; expected one of {', '.join(FORMATS)}"
        )
    if file_format == "parquet":
        return spark.read.parquet(path)
    # Without enforceSchema=False, a file whose header differs from the first would be misread.
    # With column pruning, Spark wouldn't detect lines with too many or too few fields.
    raw_df = spark.read.option("columnPruning", False).csv(
        path,
        header=True,
        escape=LOSSLESS_CSV_OPTIONS["escape"],
        enforceSchema=False,
        multiLine=file_format == "multiline-csv",
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    # DataFrame libraries write integer columns as floats (e.g. 34.0) when they contain nulls.
    integer_cols = [
        name for name in raw_df.columns if layout.columns.get(name.lower()) == "bigint"
    ]
    return raw_df.withColumns(
        {name: F.regexp_replace(name, r"\.0+\z", "") for name in integer_cols}
    )
