"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from memowatch.errors import MemowatchError
from memowatch.sources.storage import Output


class StreamJob(ABC):
    """A streaming query that writes each micro-batch idempotently, keyed by batch ID.

    Spark replays an unfinished micro-batch with the same ID, and writing an ID again overwrites it,
    so a restart neither loses nor duplicates data. Tables and checkpoints are stored under ``output``.

    Payments that arrive months late must still be counted, so no watermark could safely evict state.
    The queries are therefore stateless: each micro-batch looks up the affected rows in the job's own tables.
    """

    def __init__(self, output: Output):
        self.output = output

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the current contents of the job's main table, or None before the first micro-batch."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job. ``trigger_options`` go to ``DataStreamWriter.trigger``, e.g. ``processingTime="1 minute"``."""
        writer = self.transform(stream_df).writeStream.foreachBatch(self.store)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=(self.output / "progress").path)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return :meth:`result`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        result_df = self.result()
        if result_df is None:
            raise MemowatchError(f"no input has arrived yet for {self.output.path}")
        return result_df
