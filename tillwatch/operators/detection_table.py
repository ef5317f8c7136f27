"""Reporting and deduplication for the stored detections of all runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.numbers import ceil_div
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import group_sum, over_groups, running_sum

ACTION_KEYS = ["action_type", "customer_name", "merchant_id"]
RUN_PATTERN_KEYS = ["y_start_time", "pattern_id"]


def deduplicate_detections(detections: DataFrame) -> DataFrame:
    """Keep the earliest stored row per detection, with the original row count in ``copies``.

    The retained row is marked processed if any of its duplicates was.
    """
    metadata_columns = [
        name for name in detections.columns if name not in schemas.DETECTION_SCHEMA
    ]
    creation_order = F.struct(
        F.col("created_at").isNull(), "created_at", "detection_id"
    )
    return (
        detections.groupBy(*schemas.DETECTION_SCHEMA)
        .agg(
            F.min_by(F.struct(*metadata_columns), creation_order).alias("kept"),
            F.bool_or("processed").alias("acted_on"),
            F.count("*").alias("copies"),
        )
        .select("*", "kept.*")
        .withColumn(
            "processed", F.when(F.col("acted_on"), True).otherwise(F.col("processed"))
        )
        .select(*detections.columns, "copies")
    )


def map_duplicate_ids(detections: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each ID dropped by ``deduplicate_detections`` (``removed_id``) to its ``kept_id``."""
    canonical_rows = deduplicated.filter(F.col("copies") > 1).select(
        *schemas.DETECTION_SCHEMA, F.col("detection_id").alias("kept_id")
    )
    return (
        Lookup.of(canonical_rows, list(schemas.DETECTION_SCHEMA))
        .attach(detections, spread_by="detection_id")
        .filter(F.col("detection_id") != F.col("kept_id"))
        .select(F.col("detection_id").alias("removed_id"), "kept_id")
    )


def get_covered_detections(detections: DataFrame, completed: DataFrame) -> DataFrame:
    """Return detections made at or before the latest completed detection of the same action."""
    with_done_at = _get_latest_per_action(completed).attach(
        detections, spread_by="detection_id"
    )
    return with_done_at.filter(F.col("detection_time") <= F.col("done_at")).drop(
        "done_at"
    )


def get_open_detections(detections: DataFrame) -> DataFrame:
    """Return unprocessed detections newer than every processed detection of the same action."""
    valid_rows = detections.dropna(subset=["detection_time", "processed"])
    is_open = F.col("done_at").isNull() | (F.col("detection_time") > F.col("done_at"))
    return (
        _get_latest_per_action(valid_rows.filter("processed"))
        .attach(
            valid_rows.filter(~F.col("processed")), spread_by="detection_id", how="left"
        )
        .filter(is_open)
        .drop("done_at")
    )


def get_open_actions(detections: DataFrame) -> DataFrame:
    """Return actions that were never processed, or were detected again since last processed."""
    return (
        get_open_detections(detections)
        .groupBy(*ACTION_KEYS, "detection_time")
        .agg(F.min("detection_id").alias("detection_id"))
        .groupBy(*ACTION_KEYS)
        .agg(
            F.count("*").alias("open_count"),
            F.min("detection_time").alias("first_open_time"),
            F.max("detection_time").alias("last_open_time"),
            F.max_by("detection_id", "detection_time").alias("detection_id"),
        )
    )


def build_run_report(detections: DataFrame) -> DataFrame:
    """Report stored and distinct detection counts and exact median delay per run and pattern."""
    delay = F.unix_micros("detection_time") - F.unix_micros("y_start_time")
    has_delay = F.col("delay").isNotNull().cast("int")
    ranked = over_groups(
        detections.groupBy(*schemas.DETECTION_SCHEMA)
        .count()
        .withColumn("delay", delay),
        by=RUN_PATTERN_KEYS,
        order=["detection_time", *ACTION_KEYS],
        measures={
            "delay_rank": running_sum(has_delay),
            "delay_count": group_sum(has_delay),
        },
    )
    is_median = F.col("delay_rank") == ceil_div(F.col("delay_count"), 2)
    return ranked.groupBy(*RUN_PATTERN_KEYS).agg(
        F.sum("count").alias("stored_rows"),
        F.count("*").alias("detection_count"),
        F.count_distinct(F.nullif("merchant_id", F.lit(""))).alias("merchant_count"),
        F.count_distinct(F.nullif("customer_name", F.lit(""))).alias("customer_count"),
        F.max(F.when(is_median, F.col("delay"))).alias("median_delay_us"),
        F.max("delay").alias("max_delay_us"),
    )


def _get_latest_per_action(detections: DataFrame) -> Lookup:
    latest = detections.groupBy(*ACTION_KEYS).agg(
        F.max("detection_time").alias("done_at")
    )
    return Lookup.of(latest, ACTION_KEYS)
