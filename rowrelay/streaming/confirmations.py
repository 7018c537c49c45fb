"""Match a stream of write requests to the CDC events they are expected to produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.changes import DELETE, UPDATE
from rowrelay.functions.clock import MINUTE_MS, floor_div
from rowrelay.model import LONG, TEXT, struct_of
from rowrelay.operators.crud import route_requests
from rowrelay.operators.envelopes import filter_operation
from rowrelay.operators.skew import lookup
from rowrelay.operators.timelines import scan_timelines, next_non_null
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.storage import create_empty_df, stage
from rowrelay.streaming.job import StreamJob

_EVENT_SCHEMA = struct_of(id=LONG, op=TEXT, at_ms=LONG, request_id=LONG)
_WRITE_KEY_COLUMNS = ("id", "op")


def build_write_events(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Union requests and changes into `(id, op, at_ms, request_id)` events. `request_id` is null for changes."""
    write_requests = filter_operation(route_requests(requests), UPDATE, DELETE)
    write_changes = filter_operation(changes, UPDATE, DELETE).filter(
        "before.id IS NOT NULL AND source.ts_ms IS NOT NULL"
    )
    return (
        write_requests.selectExpr(
            "row_key", "op", "unix_millis(received_at)", "request_id"
        )
        .union(write_changes.selectExpr("before.id", "op", "source.ts_ms", "NULL"))
        .toDF(*_EVENT_SCHEMA.names)
    )


class Confirmations(StreamJob):
    """Tracks the delay from each request to the next change with the same `id` and `op` within `patience_ms`.

    The input comes from `build_write_events`. A request is stored immediately as unconfirmed and updated once its
    change is available, even if events arrive late or out of order. A stream-stream join would pair every request
    for a hot key with every change for that key. Instead, both event types are sorted into one timeline, where each
    request only checks the next change.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay_ms: int = MINUTE_MS):
        super().__init__(spark, folder)
        self.patience_ms = max_delay_ms
        self._events = AppendTable(spark, self.folder / "events", _EVENT_SCHEMA)
        empty_df = create_empty_df(
            spark, struct_of(request_id=LONG, id=LONG, delay_ms=LONG)
        )
        self.table = KeyedTable(self.folder / "requests", empty_df, ["request_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = self._events.append(batch_id, batch)
        delays = self._delays(
            events
            if self.table.last_batch() is None
            else self._with_neighbours(batch_id)
        )

        def merge_min_delay(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(delays)
                .groupBy("request_id", "id")
                .agg(F.min("delay_ms").alias("delay_ms"))
            )

        self.table.update(batch_id, delays, merge_min_delay)

    def read(self) -> DataFrame:
        """Return all requests received so far, with their `confirmed` flag and delay."""
        return self.table.read().selectExpr(
            "request_id", "id", "delay_ms IS NOT NULL AS confirmed", "delay_ms"
        )

    def _with_neighbours(self, batch_id: int) -> DataFrame:
        """Return events from any batch that are close enough in time to match an event in this batch."""
        events = self._events.batch(batch_id)
        time_bucket = floor_div(F.col("at_ms"), self.patience_ms)
        candidate_buckets = events.select(
            *_WRITE_KEY_COLUMNS,
            F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("slot"),
        ).distinct()
        nearby_events = self._events.around(
            batch_id, "at_ms", self.patience_ms
        ).withColumn("slot", time_bucket)
        return stage(
            lookup(
                nearby_events, candidate_buckets, candidate_buckets.columns, "left_semi"
            ).select(*_EVENT_SCHEMA.names)
        )

    def _delays(self, events: DataFrame) -> DataFrame:
        event_times = events.select(
            *_WRITE_KEY_COLUMNS,
            "at_ms",
            F.col("request_id").isNull().alias("is_change"),
        )
        measures = {
            "next_ms": next_non_null(F.when(F.col("is_change"), F.col("at_ms")))
        }
        with_next_change = scan_timelines(
            event_times, _WRITE_KEY_COLUMNS, ["at_ms"], measures, ties=["is_change"]
        ).filter("NOT is_change")
        confirmed = with_next_change.filter(
            F.col("next_ms") <= F.col("at_ms") + self.patience_ms
        )
        matched = lookup(
            events.filter("request_id IS NOT NULL"),
            confirmed,
            [*_WRITE_KEY_COLUMNS, "at_ms"],
        )
        return matched.selectExpr("request_id", "id", "next_ms - at_ms AS delay_ms")
