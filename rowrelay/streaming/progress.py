"""Record input and duration metrics for each micro-batch in a group of streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import ArrayType, MapType

from rowrelay.model import INSTANT, LONG, TEXT, struct_of
from rowrelay.storage import Folder, create_empty_df

# The subset of Spark's StreamingQueryProgress fields used here.
_PROGRESS_SCHEMA = struct_of(
    name=TEXT,
    batchId=LONG,
    timestamp=INSTANT,
    numInputRows=LONG,
    durationMs=struct_of(triggerExecution=LONG, addBatch=LONG),
    sources=ArrayType(struct_of(metrics=MapType(TEXT, TEXT))),
)
_LAST_EVENT_TIMEOUT_SECONDS = 60


class _ProgressListener(StreamingQueryListener):
    def __init__(self, root: Folder):
        self.root = root
        self.running = set()
        self.changed = Condition()

    def _is_ours(self, query_name: str | None) -> bool:
        return (query_name or "").startswith(self.root / "")

    def onQueryStarted(self, event) -> None:
        if self._is_ours(event.name):
            with self.changed:
                self.running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if self._is_ours(progress.name) and "addBatch" in progress.durationMs:
            self.root.write_text(
                self.root / f"progress/{progress.runId}-{progress.batchId}.json",
                progress.json,
            )

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.running.discard(event.runId)
            self.changed.notify_all()


@contextmanager
def record_progress(spark: SparkSession, folder: str) -> Iterator[None]:
    """Save a progress report per batch for jobs that run in this context and store their state under `folder`."""
    listener = _ProgressListener(Folder(spark, folder))
    spark.streams.addListener(listener)
    try:
        yield
        # Events arrive in order on another thread, so a query's termination event means no reports are pending.
        with listener.changed:
            listener.changed.wait_for(
                lambda: not listener.running, _LAST_EVENT_TIMEOUT_SECONDS
            )
    finally:
        spark.streams.removeListener(listener)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of metrics per recorded batch. `stream` is the job's folder relative to `folder`.

    `offsets_behind` is the maximum offset lag across partitions, which is only available when reading from a broker.
    """
    root = Folder(spark, folder)
    reports = (
        spark.read.json(root / "progress", _PROGRESS_SCHEMA)
        if root.holds("progress")
        else create_empty_df(spark, _PROGRESS_SCHEMA)
    )
    return reports.select(
        F.substr("name", F.lit(len(root / "") + 1)).alias("stream"),
        F.expr("batchId AS batch_id"),
        F.expr("timestamp AS started_at"),
        F.expr("numInputRows AS input_rows"),
        F.expr("durationMs.triggerExecution AS duration_ms"),
        F.expr(
            "try_divide(numInputRows * 1000, durationMs.triggerExecution) AS rows_per_second"
        ),
        F.expr(
            "try_cast(try_element_at(get(sources, 0).metrics, 'maxOffsetsBehindLatest') AS LONG) AS offsets_behind"
        ),
    )
