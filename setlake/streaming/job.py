"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from setlake.operators.materialize import cached
from setlake.sources.lake import Lake


class StreamJob(ABC):
    """A job that incrementally updates lake tables, checkpointing to ``<lake>/checkpoints/<name>``.

    Restarting with the same lake resumes from the checkpoint. Output directories are named after
    the checkpoint's batch IDs, so the checkpoint must be retained as long as the tables are.
    """

    name: str

    # Most jobs read a micro-batch several times; caching avoids parsing its files on every read.
    caches_batch = True

    def __init__(self, lake: Lake):
        self.lake = lake

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep triggering at the interval ``every``, e.g. ``"5 minutes"``."""
        process_batch = self._apply_cached if self.caches_batch else self.apply
        writer = self.prepare(*streams).writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=str(self.lake.folder / "checkpoints" / self.name)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the data that ``apply`` needs. Column pruning happens here, not inside a micro-batch."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Retrying the most recent batch must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table."""

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.apply(batch_df, batch_id)
