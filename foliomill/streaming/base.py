"""Base class for checkpointed streaming jobs that run indefinitely or with ``availableNow``."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foliomill.workspace import scratch_scope


class StreamJob(ABC):
    """Incrementally updates the tables under ``folder`` from a stream.

    Writes are keyed by batch ID, so replaying a micro-batch after a restart is idempotent. The
    checkpoint is stored alongside the tables, since neither is usable without the other. To
    resume, recreate the job with the same folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Process rows as they arrive, until the returned query is stopped."""
        return self._writer(stream_df).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all currently available rows, then stop."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``foreachBatch``. Spark manages their state."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
