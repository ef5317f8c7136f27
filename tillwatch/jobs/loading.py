"""Load raw input into typed tables, quarantining invalid records with a rejection reason."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.times import utc_date
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import add_global_row_number
from tillwatch.operators.quality import rejection_reasons
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import PAYMENT_FILE_LAYOUT, FileLayout
from tillwatch.sources.landed import parse_files
from tillwatch.store import Table
from tillwatch.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

LINE_ORIGIN = {"path": "string", "line_no": "bigint"}
BAD_LINES = schemas.FILE_LINES_SCHEMA | {"reason": "string"}
REJECTED_FILES = {"path": "string", "missing_columns": "string"}
REJECTED_PAYMENTS = schemas.PAYMENTS_SCHEMA | {"reasons": "string"}
ARCHIVE = LINE_ORIGIN | PAYMENT_FILE_LAYOUT.columns | {"landed_date": "date"}


@dataclass(frozen=True)
class LoadedFiles:
    """Output tables of a file load: typed rows, quarantined lines and files with bad headers."""

    rows: Table
    quarantine: Table
    refused_files: Table


@dataclass(frozen=True)
class ValidatedPayments:
    """Output tables of payment validation. Every payment is in exactly one of them."""

    accepted: Table
    quarantine: Table


def load_files(
    lines: DataFrame, layout: FileLayout, output_dir: str, strict: bool = False
) -> LoadedFiles:
    """Load the landed files of one layout into three tables under ``output_dir``.

    Raises:
        MissingColumnsError: if ``strict`` is set and a file's header is missing a column.
            Nothing is written in that case.
    """
    spark = lines.sparkSession
    loaded = LoadedFiles(
        rows=Table(spark, f"{output_dir}/rows", LINE_ORIGIN | layout.columns),
        quarantine=Table(spark, f"{output_dir}/quarantine", BAD_LINES),
        refused_files=Table(spark, f"{output_dir}/refused_files", REJECTED_FILES),
    )
    with scratch_scope():
        parsed = parse_files(lines, layout)
        rejected_files = parsed.files.filter(~F.col("valid"))
        if strict and (first := rejected_files.orderBy("path").first()):
            raise schemas.MissingColumnsError(
                first.path, first.missing_columns.split(",")
            )
        run_concurrently(
            spark,
            lambda: loaded.rows.replace(parsed.rows),
            lambda: loaded.quarantine.replace(parsed.bad_lines),
            lambda: loaded.refused_files.replace(rejected_files),
        )
    log.info(
        "loaded %s; refused files are listed in %s",
        layout.name,
        loaded.refused_files.path,
    )
    return loaded


def load_export(lines: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Load payments from a raw CSV export, with a 1-based ``row_no`` ordered by path and line.

    Every file in ``lines`` is treated as part of the export and parsed using its own header.
    Rejected files and bad lines are quarantined under ``output_dir``, as in ``load_files``, and
    are not numbered.
    """
    loaded = load_files(
        lines, replace(PAYMENT_FILE_LAYOUT, folder=""), output_dir, strict
    )
    numbered, _ = add_global_row_number(loaded.rows.read(), list(LINE_ORIGIN), "row_no")
    return materialize(numbered.select(*schemas.PAYMENTS_SCHEMA))


def validate_payments(payments: DataFrame, output_dir: str) -> ValidatedPayments:
    """Split the export into accepted rows and quarantined rows with their rejection reasons.

    Raises:
        MissingColumnsError: if the export is missing a required column.
    """
    spark = payments.sparkSession
    typed = schemas.conform_to_schema(
        payments, schemas.PAYMENTS_SCHEMA, PAYMENT_FILE_LAYOUT.name
    )
    checked = typed.withColumn("reasons", rejection_reasons())
    validated = ValidatedPayments(
        accepted=Table(spark, f"{output_dir}/accepted", schemas.PAYMENTS_SCHEMA),
        quarantine=Table(spark, f"{output_dir}/quarantine", REJECTED_PAYMENTS),
    )
    run_concurrently(
        spark,
        lambda: validated.accepted.replace(checked.filter(F.col("reasons") == "")),
        lambda: validated.quarantine.replace(checked.filter(F.col("reasons") != "")),
    )
    return validated


def archive_processed(manifest: DataFrame, lines: DataFrame, archive_dir: str) -> Table:
    """Append processed chunk files to a columnar archive partitioned by UTC landing date.

    Idempotent: each file is archived once, even if several chunks reference it. The source files
    are not modified.
    """
    archive = Table(
        lines.sparkSession, archive_dir, ARCHIVE, partition_by=["landed_date"]
    )
    unarchived_files = (
        manifest.filter("processed")
        .groupBy("path")
        .agg(F.min(utc_date("created_at")).alias("landed_date"))
        .join(archive.read().select("path").distinct(), "path", "left_anti")
    )
    with scratch_scope():
        dates = Lookup.of(unarchived_files, ["path"])
        if not dates.table.isEmpty():
            rows = parse_files(
                dates.attach(lines, spread_by="line_no"), PAYMENT_FILE_LAYOUT
            ).rows
            # Rebalance to coalesce small date partitions into few files and split large ones.
            archive.append(
                rows.hint("rebalance", "landed_date"), f"run-{archive.next_number()}"
            )
    return archive
