"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailmart.sources.tables import empty_dataframe
from retailmart.workspace import scratch_scope

# Sentinel batch ID for initializing empty tables, lower than any ID Spark assigns.
_INITIAL_BATCH_ID = -1


class StreamJob(ABC):
    """A job that updates tables from a stream, storing them and its checkpoint under ``root``."""

    # The raw table this job consumes.
    source_table = "raw_events"
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @classmethod
    def for_raw_tables(cls, spark: SparkSession, raw_dir: str, root: str) -> Self:
        """Create the job, loading any static inputs from the raw tables in ``raw_dir``."""
        return cls(spark, root)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the merge."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a prepared micro-batch into the target tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. ``trigger`` is forwarded to Spark."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._merge_in_scope)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available data and stop. Tables are created even if there is no input."""
        query = self.start(stream_df, availableNow=True)
        query.awaitTermination()
        if not any(progress.numInputRows for progress in query.recentProgress):
            empty_df = self.prepare(empty_dataframe(self.spark, stream_df.schema))
            self._merge_in_scope(empty_df, _INITIAL_BATCH_ID)
        return self

    def _merge_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.merge(batch_df, batch_id)
