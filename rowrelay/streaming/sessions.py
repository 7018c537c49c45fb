"""Incrementally sessionize a change stream into edit sessions per row."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowrelay.functions.changes import DELETE, match_key
from rowrelay.functions.clock import floor_div
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.envelopes import complete_changes
from rowrelay.streaming.totals import RunningSummary


class EditSessions(RunningSummary):
    """Groups a row's consecutive changes at most `gap` apart into sessions. A late change may merge two sessions.

    Changes in the same time bucket of width `gap` always belong to the same session, so they are pre-aggregated
    per bucket on the map side. The window then processes at most one row per bucket, even for hot keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        self.gap_micros = gap // timedelta(microseconds=1)
        super().__init__(spark, folder, ["id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_delete = (F.col("op") == DELETE).alias("is_delete")
        return complete_changes(stream).select(
            *POSITION_COLUMNS, "msg_ts", match_key().alias("id"), is_delete
        )

    def summarize(self, records: DataFrame) -> DataFrame:
        time_buckets = records.groupBy(
            "id", floor_div(F.unix_micros("msg_ts"), self.gap_micros).alias("slot")
        )
        return time_buckets.agg(
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.count("*").alias("changes"),
            F.count_if("is_delete").alias("deletes"),
        ).drop("slot")

    def merge(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("id").orderBy("first_ts")
        previous_end_ts = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            F.unix_micros("first_ts") - F.unix_micros(previous_end_ts) > self.gap_micros
        )
        sessionized = partial_sessions.withColumn("opens", is_new_session).withColumn(
            "session", F.count_if("opens").over(window)
        )
        return (
            sessionized.groupBy("id", "session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("changes").alias("changes"),
                F.sum("deletes").alias("deletes"),
            )
            .drop("session")
        )
