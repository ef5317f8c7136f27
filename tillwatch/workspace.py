"""Materialize intermediate results in the cluster's shared checkpoint folder.

Intermediate results are written as Parquet rather than cached. This lets them survive executor
loss, truncates their lineage, and gives the planner accurate size statistics.
"""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwatch.filesystem import TemporaryFolder
from tillwatch.session import is_local

log = logging.getLogger(__name__)

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that should outlive the process."""
    path = f"{get_shared_folder(spark)}/tillwatch/{prefix}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", prefix, path)
    return path


def allocate_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder.

    It is cleaned up when the enclosing ``scratch_scope`` or the process exits.
    """
    return f"{create_scratch_folder(spark).path}/rows"


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so reuse or iteration doesn't recompute them.

    ``path`` must not already exist and defaults to a scratch path.
    """
    spark = rows.sparkSession
    path = path or allocate_scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationState:
    """Materialized state of an iterative computation. Only the latest version is kept.

    Attributes:
        rows: the latest materialized version.
    """

    def __init__(self, rows: DataFrame):
        self._folder: TemporaryFolder | None = None
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Materialize the next version, invalidating any plans that read the previous one."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        self.rows = materialize(rows, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.release()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scratch folders on exit, so long-running jobs use bounded storage."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.release()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty shared folder with the lifetime described in ``allocate_scratch_path``."""
    folder = TemporaryFolder(
        spark, f"{get_shared_folder(spark)}/tillwatch/scratch/{uuid.uuid4().hex}"
    )
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@cache
def _get_local_temp_folder() -> str:
    """Return the fallback shared folder for local sessions. It is deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="tillwatch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
