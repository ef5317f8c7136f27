"""Read a landing folder's file listing and raw lines as DataFrames."""

import re
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.filesystem import Location
from tillwatch.operators.joins import Lookup
from tillwatch.operators.ordered import add_global_running_sum, over_groups, running_sum
from tillwatch.workspace import materialize

_SPLIT_KEY = ["_file", "_split_start"]


def number_in_file_order(
    scan_df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by path, then position within ``_file``.

    Tasks read each file split sequentially, so only the per-split row counts need sorting.
    """
    metadata_cols = {
        "_file": F.col("_metadata.file_path"),
        "_split_start": F.col("_metadata.file_block_start"),
        "_read_as": F.monotonically_increasing_id(),
    }
    df = materialize(scan_df.withColumns(metadata_cols))
    splits_df = df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("_size"), F.max("_read_as").alias("_last")
    )
    if per_file:
        splits_df = over_groups(
            splits_df,
            _SPLIT_KEY[:1],
            _SPLIT_KEY[1:],
            {"_through": running_sum("_size")},
        )
    else:
        splits_df, _ = add_global_running_sum(
            splits_df, _SPLIT_KEY, F.col("_size"), "_through"
        )
    row_number = (F.col("_through") - (F.col("_last") - F.col("_read_as"))).alias(
        output_col
    )
    joined_df = Lookup.of(splits_df, _SPLIT_KEY).attach(df, spread_by="_read_as")
    return joined_df.select(*scan_df.columns, "_file", row_number)


def list_files(
    spark: SparkSession, root: str, paths: Sequence[str], skipped: str | None = None
) -> DataFrame:
    """List ``path``, ``size_bytes`` and ``modified_at`` for files or folders under ``root``.

    Paths are relative to ``root``. Hidden files are excluded, as in any Spark scan. Direct children
    of the folders whose names start with ``skipped`` are excluded without being traversed.
    """
    scan_df = _scan(
        spark,
        "binaryFile",
        root,
        paths,
        f"/{_build_exclude_prefix_glob(skipped)}" if skipped else "",
    )
    non_empty_files_df = scan_df.select(
        F.col("_metadata.file_path").alias("uri"), "length", "modificationTime"
    )
    # Scans skip zero-byte files, but Spark's file index still has their modification times.
    empty_files_df = _get_file_statuses(scan_df).filter("length = 0").hint("rebalance")
    return non_empty_files_df.unionByName(empty_files_df).select(
        _to_relative_path(spark, root, F.col("uri")).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def files_of(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files."""
    spark = scan_df.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    uris = to_scala_seq(scan_df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def read_lines(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read files or folders under ``root`` as ``path``, ``line_no`` (1-based) and ``line``."""
    numbered_df = number_in_file_order(
        _scan(spark, "text", root, paths), "line_no", per_file=True
    )
    path = _to_relative_path(spark, root, F.col("_file"))
    return numbered_df.select(path, "line_no", "value").toDF(*schemas.FILE_LINES_SCHEMA)


def _scan(
    spark: SparkSession,
    file_format: str,
    root: str,
    paths: Sequence[str],
    glob_suffix: str = "",
) -> DataFrame:
    """Scan the paths that exist. Paths are checked individually only after ``PATH_NOT_FOUND``."""
    escaped_root, *patterns = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in (root, *paths)
    )
    reader = spark.read.format(file_format).option("recursiveFileLookup", True)
    try:
        return reader.load(
            [f"{escaped_root}/{pattern}{glob_suffix}" for pattern in patterns]
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    location = Location(spark, root)
    matched_patterns = (
        pattern
        for path, pattern in zip(paths, patterns)
        if (
            location.matches(pattern + glob_suffix)
            if glob_suffix
            else location.exists(path)
        )
    )
    return reader.load(
        [f"{escaped_root}/{pattern}{glob_suffix}" for pattern in matched_patterns]
    )


def _get_file_statuses(scan_df: DataFrame) -> DataFrame:
    """Get ``uri``, ``length`` and ``modificationTime`` from the file index, with no extra I/O."""
    spark = scan_df.sparkSession
    jvm = spark._jvm
    package = "org.apache.spark.sql.catalyst.encoders.AgnosticEncoders"
    encoders = getattr(jvm, "org.apache.spark.sql.Encoders")
    option = getattr(jvm, "scala.Option")
    empty_metadata = getattr(jvm, "org.apache.spark.sql.types.Metadata").empty()

    def build_bean_encoder(class_name: str, **getter_encoders: Any) -> Any:
        """Build an encoder that converts an object to a struct with one field per getter."""
        encoder_field = getattr(jvm, f"{package}$EncoderField")
        fields = [
            encoder_field(
                name, encoder, True, empty_metadata, option.apply(name), option.empty()
            )
            for name, encoder in getter_encoders.items()
        ]
        class_tag = getattr(jvm, "scala.reflect.ClassTag").apply(
            jvm.java.lang.Class.forName(class_name)
        )
        return getattr(jvm, f"{package}$JavaBeanEncoder")(
            class_tag, jvm.PythonUtils.toSeq(fields)
        )

    uri_encoder = build_bean_encoder("java.net.URI", toString=encoders.STRING())
    status_encoder = build_bean_encoder(
        "org.apache.hadoop.fs.FileStatus",
        getPath=build_bean_encoder("org.apache.hadoop.fs.Path", toUri=uri_encoder),
        getLen=encoders.scalaLong(),
        getModificationTime=encoders.scalaLong(),
    )
    statuses = scan_df._jdf.queryExecution().analyzed().relation().location().allFiles()
    return DataFrame(
        spark._jsparkSession.createDataset(statuses, status_encoder).toDF(), spark
    ).select(
        F.col("getPath.toUri.toString").alias("uri"),
        F.col("getLen").alias("length"),
        F.timestamp_millis("getModificationTime").alias("modificationTime"),
    )


def _build_exclude_prefix_glob(prefix: str) -> str:
    """Build a glob matching non-hidden names that don't start with the literal ``prefix``."""
    stems = [(prefix[:length], prefix[length]) for length in range(1, len(prefix))]
    alternatives = [f"{stem},{stem}[^{next_char}]*" for stem, next_char in stems]
    return "{" + ",".join([f"[^._{prefix[0]}]*", *alternatives]) + "}"


def _to_relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    escaped_path = F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(escaped_path, F.lit("+"), F.lit("%2B")))
    return F.substr(
        path, F.lit(len(Location(spark, root).absolute_path().rstrip("/")) + 2)
    )
