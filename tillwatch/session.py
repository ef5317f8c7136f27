"""SparkSession setup and accessors for the library's tuning settings."""

from pyspark.sql import SparkSession

GROUP_ROW_LIMIT = "spark.tillwatch.groupRowLimit"
DEFAULT_GROUP_ROW_LIMIT = 100_000

BROADCAST_BYTE_LIMIT = "spark.tillwatch.broadcastByteLimit"
DEFAULT_BROADCAST_BYTE_LIMIT = 32 * 2**20

# Spark special-cases single-partition plans. With two partitions, small inputs get the same plan
# as large ones, so a run on a sample is representative of a cluster run.
MIN_TASKS = 2

# These settings don't affect results: every job also works in an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    # Batches and micro-batches repeat the same plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key in a task before windows and joins split the skewed key."""
    return int(spark.conf.get(GROUP_ROW_LIMIT, str(DEFAULT_GROUP_ROW_LIMIT)))


def get_broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a lookup table to broadcast."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTE_LIMIT, str(DEFAULT_BROADCAST_BYTE_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, row_count: int, at_least: int = MIN_TASKS
) -> int:
    """Estimate the partition count for ``row_count`` rows, capped at ``get_shuffle_partitions``."""
    return min(
        get_shuffle_partitions(spark),
        max(at_least, 4 * row_count // get_group_row_limit(spark)),
    )
