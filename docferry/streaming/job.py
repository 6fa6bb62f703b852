"""Shared infrastructure for streaming jobs: checkpointing and tables with exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docferry.runtime import temporary_scratch
from docferry.schemas import Table
from docferry.sources.tables import VersionedTable

MergeFunction = Callable[[DataFrame], DataFrame]

COMPACTION_THRESHOLD = 16


class MergeOnReadTable:
    """A table for streaming upserts whose write cost scales with the batch size rather than the table size.

    Each batch is appended to the existing rows, and ``merge`` reduces them to one row per key at
    read time. The table is periodically compacted by rewriting the merged result in full. Without
    ``merge``, the table is append-only.
    """

    def __init__(
        self,
        stored: VersionedTable,
        merge: MergeFunction | None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._stored = stored
        self._merge = merge
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the table, merged to one row per key if it has a merge function."""
        df = self.unmerged()
        return (
            self._stored.table.conform(self._merge(df))
            if self._merge and len(self._stored.tags()) > 1
            else df
        )

    def unmerged(self) -> DataFrame:
        """Return all stored rows, including superseded ones. Unlike ``read``, this never shuffles the table."""
        return self._stored.read()

    def has(self, batch_id: int) -> bool:
        """Return whether this batch is already committed. After a crash, Spark replays only the last batch."""
        return str(batch_id) in self._stored.tags()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed. ``df`` must have one row per key."""
        if self.has(batch_id):
            # Force evaluation: a stateful stream only commits its state when the batch is consumed.
            df.write.format("noop").mode("append").save()
        elif not self._merge or len(self._stored.tags()) < self._compact_after:
            self._stored.append(df, str(batch_id))
        else:
            combined_df = self._stored.read().union(self._stored.table.conform(df))
            self._stored.replace(self._merge(combined_df), str(batch_id))


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under one location.

    A new instance with the same location resumes from the checkpoint. Jobs never drop late data,
    and their results do not depend on arrival order or micro-batch boundaries.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the input processed so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if none is given."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.spark):
                self.process(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(
        self, table: Table, merge: MergeFunction | None = None
    ) -> MergeOnReadTable:
        """Return a merge-on-read table stored under the job's location."""
        return MergeOnReadTable(
            VersionedTable(self.spark, f"{self.location}/{table.name}", table), merge
        )
