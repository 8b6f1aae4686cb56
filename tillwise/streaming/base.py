"""Base class for streaming tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import releasing_staged


class StreamingTable(ABC):
    """A table in `folder` that is updated from a stream with exactly-once semantics.

    Spark replays an unfinished micro-batch with the same batch ID and rows, and all of a batch's writes are
    keyed by that ID. No watermarks are used, because late data must always be counted.
    Staged tables are released after each batch, so a long-running stream does not fill the shared folder.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the table with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or with the `availableNow` trigger by default."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with releasing_staged(self.spark):
            self.apply_batch(batch_df, batch_id)
