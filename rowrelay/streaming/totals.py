"""Incremental counts over a change stream that include late records and ignore duplicates."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.changes import CREATE, DELETE, WRITE_OPS
from rowrelay.functions.clock import HOUR_MS, floor_div, hour_start
from rowrelay.model import CHANGE_EVENT, POSITION_COLUMNS
from rowrelay.operators.envelopes import (
    complete_changes,
    drop_empty_changes,
    filter_operation,
)
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.storage import create_empty_df
from rowrelay.streaming.job import StreamJob


class RunningSummary(StreamJob):
    """Aggregates the new records in each batch and merges the result into a table keyed by `keys`.

    `prepare` must preserve the position columns and `msg_ts`, which are used for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.keys = keys
        empty_df = self.prepare(create_empty_df(spark, CHANGE_EVENT))
        self._counted = AppendTable(spark, self.folder / "counted", empty_df.schema)
        self.table = KeyedTable(
            self.folder / "summary",
            self.summarize(empty_df) if initial is None else initial,
            keys,
        )

    @abstractmethod
    def summarize(self, records: DataFrame) -> DataFrame:
        """Aggregate only the given deduplicated records into summary rows."""

    def merge(self, df: DataFrame) -> DataFrame:
        """Combine stored and new summary rows. By default, sum each non-key column per key."""
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in df.drop(*self.keys).columns)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        summary = self.summarize(
            self._counted.append_new(batch_id, batch, POSITION_COLUMNS, "msg_ts")
        )
        self.table.update(
            batch_id,
            summary,
            lambda existing: self.merge(existing.unionByName(summary)),
        )

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self.table.read()


class HourlyCounts(RunningSummary):
    """Counts changes by operation and UTC commit hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["window_start", "op"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = hour_start(floor_div(F.col("source.ts_ms"), HOUR_MS)).alias(
            "window_start"
        )
        timestamped_changes = drop_empty_changes(stream).filter(
            "source.ts_ms IS NOT NULL"
        )
        return timestamped_changes.select(
            *POSITION_COLUMNS, "msg_ts", window_start, "op"
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self.keys).agg(F.count("*").alias("changes"))


class GroupSizes(RunningSummary):
    """Counts a table's rows per value of `column` once, then updates the counts using only before and after images."""

    def __init__(self, folder: str, table: DataFrame, column: str):
        self.column = column
        initial_counts = (
            table.groupBy(column)
            .count()
            .selectExpr(column, "count AS initial", "0L AS added", "0L AS removed")
        )
        super().__init__(table.sparkSession, folder, [column], initial_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        image_values = [
            F.col(image)[self.column].alias(image) for image in ("before", "after")
        ]
        return complete_changes(stream).select(
            *POSITION_COLUMNS, "msg_ts", "op", *image_values
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        deltas = records.selectExpr(
            f"stack(2, after, op <> '{DELETE}', false, before, false, op <> '{CREATE}') AS (value, joins, leaves)"
        )
        return (
            deltas.filter("joins OR leaves")
            .groupBy(F.col("value").alias(self.column))
            .agg(
                F.expr("0L AS initial"),
                F.count_if("joins").alias("added"),
                F.count_if("leaves").alias("removed"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "*", "initial + added - removed AS row_count"
        )


class DeleteAlerts(RunningSummary):
    """Alerts on sliding windows in which most changes are deletes. Late records can trigger or clear an alert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
        min_deletes: int = 3,
    ):
        self.length, self.slide = length, slide
        self._is_alert = (F.col("deletes") >= min_deletes) & (
            F.col("deletes") * 2 > F.col("changes")
        )
        super().__init__(spark, folder, ["window_start"])
        self.alerts = KeyedTable(self.folder / "alerts", self.table.initial, self.keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_operation(stream, *WRITE_OPS).select(
            *POSITION_COLUMNS, "msg_ts", (F.col("op") == DELETE).alias("is_delete")
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        windows = records.groupBy(
            F.window("msg_ts", self.length, self.slide).start.alias("window_start")
        )
        return windows.agg(
            F.count("*").alias("changes"), F.count_if("is_delete").alias("deletes")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        affected_windows = self.summarize(self._counted.batch(batch_id))
        active_alerts = self.table.rows_of(affected_windows.select(*self.keys)).filter(
            self._is_alert
        )

        def refresh_alerts(alerts: DataFrame) -> DataFrame:
            return alerts.join(affected_windows, self.keys, "left_anti").unionByName(
                active_alerts
            )

        self.alerts.update(batch_id, affected_windows, refresh_alerts)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read()
