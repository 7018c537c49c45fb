"""Base class and query lifecycle helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowrelay.storage import Folder, scratch_scope
from rowrelay.streaming.losses import record_lost_files

_POLL_SECONDS = 1


class StreamJob(ABC):
    """A streaming job that merges micro-batches into tables.

    Spark replays at most the last batch from its checkpoint, with the same ID and content, and the tables skip
    batch IDs they have already committed. Together, this gives exactly-once semantics. State is also kept in the
    tables: the jobs accept arbitrarily late records, so a state store would grow without bound. It would also
    send all rows for a hot key to one task.

    Input files that go missing before their batch completes are recorded in the `lost` folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the filter and projection to push down to the source."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch. Implementations must be idempotent."""

    def catch_up(self) -> None:
        """Process any backlog that earlier runs stored but did not finish. Called before the first batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Without a trigger `interval`, such as "10 seconds", it stops once caught up."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch, batch_id)
            record_lost_files(
                self.spark, self.folder / "checkpoint", batch_id, self.folder / "lost"
            )

        with scratch_scope(self.spark):
            self.catch_up()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.queryName(self.folder.path)
            .foreachBatch(process_batch)
        )
        return (
            writer.option("checkpointLocation", self.folder / "checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        await_all([self.start(stream)])


def await_all(queries: Iterable[StreamingQuery | None]) -> None:
    """Wait for all queries to terminate. If one fails, including at startup, stop the others and raise its error."""
    running: list[StreamingQuery] = []
    try:
        running.extend(filter(None, queries))
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
