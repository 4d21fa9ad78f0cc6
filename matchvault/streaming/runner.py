"""Trigger configuration and micro-batch execution for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchvault.sources.tables import stream_table

BatchHandler = Callable[[DataFrame, int], None]

# Settings for a stream whose state may exceed executor memory.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a streaming job.

    Without ``every_seconds``, the job processes the available data and stops; a later run with the
    same output folder resumes from there. With it, the job triggers at that interval indefinitely.
    Batches are limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    """

    every_seconds: int | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30

    @property
    def batch_limit(self) -> dict[str, int]:
        """The batch size limit as a Spark file source option."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": self.bytes_per_batch}

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream with the configured batch size limit."""
        return stream_table(spark, data_dir, table, **self.batch_limit)

    def start(
        self,
        df: DataFrame,
        handler: BatchHandler,
        checkpoint: str,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each batch and its id to ``handler``. Failed batches replay."""
        writer = df.writeStream.outputMode(mode).foreachBatch(handler)
        return self.triggered(writer).start(checkpointLocation=checkpoint)

    def triggered(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Apply the configured trigger to a writer."""
        if self.every_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_seconds} seconds")

    def run(self, df: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
        """:meth:`start` the query and block until it terminates."""
        self.start(df, handler, checkpoint).awaitTermination()


AVAILABLE_NOW = Pace()
