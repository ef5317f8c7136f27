"""Parse the lines of landed CSV files into typed rows, using each file's own header.

``lines_df`` always has ``path``, ``line_no`` and ``line`` columns. A file's lowest-numbered line
is its header, and each remaining line is one record.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.csv_fields import (
    parse_header,
    parse_value,
    split_record,
    unquote,
)
from tillwatch.functions.numbers import indicator
from tillwatch.operators.joins import Lookup
from tillwatch.schemas import FileLayout


@dataclass(frozen=True)
class ParsedFiles:
    """Parse results for the files of one layout, split into valid rows and rejected lines.

    Attributes:
        files: metadata for every file, as returned by ``describe_files``.
        rows: well-formed records from valid files, with typed columns replacing ``line``.
        bad_lines: ``path``, ``line_no``, ``line`` and ``reason`` of their rejected non-empty lines.
    """

    files: DataFrame
    rows: DataFrame
    bad_lines: DataFrame


def describe_files(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per file with its header, validated against the layout.

    ``data_lines`` counts the non-empty lines after the header. ``missing_columns`` lists the
    required columns absent from ``names``, comma-separated; ``valid`` is true if there are none.
    """
    header = F.min_by("line", "line_no")
    missing = F.array_except(_get_required_columns(layout), "names")
    return (
        lines_df.groupBy("path")
        .agg(
            header.alias("header"),
            F.min("line_no").alias("header_no"),
            (F.count_if(F.col("line") != "") - indicator(header != "")).alias(
                "data_lines"
            ),
        )
        .withColumn("names", parse_header(F.col("header")))
        .withColumns(
            {
                "valid": F.size(missing) == 0,
                "missing_columns": F.array_join(missing, ","),
            }
        )
    )


def check_headers(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Report missing and extra header columns for each file in the layout's folder."""
    extra_cols = F.filter("names", lambda name: ~name.isin(*layout.header))
    return describe_files(_filter_to_layout_folder(lines_df, layout), layout).select(
        "path",
        "valid",
        "missing_columns",
        F.size(extra_cols).cast("bigint").alias("extra_count"),
        (F.col("names") == _get_required_columns(layout)).alias("standard_layout"),
    )


def parse_files(lines_df: DataFrame, layout: FileLayout) -> ParsedFiles:
    """Parse the files in the layout's folder, matching fields by header name.

    If a header name is duplicated, its first occurrence is used. Lines are joined to their
    file's header, so a large file is parsed in parallel.
    """
    lines_df = _filter_to_layout_folder(lines_df, layout)
    positions = {
        name.lower(): F.array_position("names", name).cast("int")
        for name in layout.header
    }
    files_df = describe_files(lines_df, layout).withColumns(
        {
            "field_count": F.size("names"),
            "places": F.struct(*[positions[n].alias(n) for n in positions]),
        }
    )
    headers = Lookup.of(files_df.drop("names"), ["path"])
    is_record = (
        F.col("valid") & (F.col("line_no") > F.col("header_no")) & (F.col("line") != "")
    )
    # Wrap the split in a generator so it is evaluated once instead of inlined into every filter.
    fields = F.explode(F.array(split_record(F.col("line"))))
    records_df = (
        headers.attach(lines_df, "line_no")
        .filter(is_record)
        .withColumn("fields", fields)
    )

    reject_reason = (
        F.when(F.col("line") == F.col("header"), "repeated_header")
        .when(F.col("fields").isNull(), "malformed")
        .when(F.size("fields") != F.col("field_count"), "wrong_field_count")
    )
    raw_cols = [
        unquote(F.get("fields", F.col("places")[name] - 1)).alias(name)
        for name in positions
    ]
    typed_cols = [
        parse_value(F.col(name), sql_type).alias(name)
        for name, sql_type in layout.columns.items()
    ]
    metadata_cols = [name for name in lines_df.columns if name != "line"]
    valid_df = records_df.filter(reject_reason.isNull()).select(
        *metadata_cols, *raw_cols
    )
    return ParsedFiles(
        files=headers.table,
        rows=valid_df.select(*metadata_cols, *typed_cols),
        bad_lines=records_df.select(
            "path", "line_no", "line", reject_reason.alias("reason")
        ).dropna(),
    )


def _filter_to_layout_folder(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    return lines_df.filter(F.col("path").startswith(layout.folder))


def _get_required_columns(layout: FileLayout) -> Column:
    return F.lit(list(layout.header))
