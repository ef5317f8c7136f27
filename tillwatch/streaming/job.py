"""Shared checkpointing, triggers and exactly-once batch handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.store import Table
from tillwatch.workspace import scratch_scope

POLL_INTERVAL = "2 seconds"

# Unbounded state must be stored off-heap. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each task groups its entire input split in memory, where rows take ten times their Parquet size.
SPLIT_BYTES = 16 * 2**20
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}

_settings_lock = Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``.

    Spark replays a failed micro-batch with the same batch id, and every write in the batch is
    labelled with that id. A replay therefore performs only the writes that were not committed.

    Attributes:
        table: the last table each batch writes. A batch is complete once this table has its label.
    """

    table: Table
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, name: str = "batch"):
        self.spark = spark
        self.folder = folder
        self._name = name

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful operations."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store_batch(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of ``transform``'s output under ``label``."""

    def start(self, *streams: DataFrame, keep_polling: bool = False) -> StreamingQuery:
        """Start or resume the query. Without ``keep_polling``, it stops once it has caught up."""
        with default_settings(self.spark, STATE_SETTINGS | _SCAN_SETTINGS):
            return (
                self.transform(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger(keep_polling))
                .foreachBatch(self._handle)
                .start()
            )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{self._name}-{batch_id}"
        if self.table.has(label):
            # Force evaluation, since Spark only commits its state store if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.store_batch(batch, label)


def trigger(keep_polling: bool) -> dict[str, str | bool]:
    """Return the trigger options: ``processingTime`` when polling, otherwise ``availableNow``."""
    return {"processingTime": POLL_INTERVAL} if keep_polling else {"availableNow": True}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    with _settings_lock:
        effective_settings = {
            key: spark.conf.get(key, value) for key, value in settings.items()
        }
        original_settings = {
            key: spark.conf.get(key, None) for key in effective_settings
        }
        _apply(spark, effective_settings)
        try:
            yield
        finally:
            _apply(spark, original_settings)


def _apply(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
