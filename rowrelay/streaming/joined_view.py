"""Incrementally maintain a join of two source tables from their CDC streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import explode_affected_keys
from rowrelay.operators.envelopes import complete_changes
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.streaming.job import StreamJob
from rowrelay.streaming.upserts import build_sequence_key, with_initial_sequence_key

_SIDES = ("left", "right")


class JoinedView(StreamJob):
    """A materialized left join of two tables on a shared key, initialized from `left_df` and `right_df`.

    One stored row per key holds both sides, each with the sequence key of the change that wrote or deleted it, as in
    `LatestRows`. A change on either side is therefore merged into that row without a join, each batch commits both
    sides atomically, and the result is unaffected by arrival order or lag between the sides.

    The input stream contains changes for both tables, with `is_left` identifying the source table.
    """

    def __init__(
        self,
        folder: str,
        view_path: str,
        left_df: DataFrame,
        right_df: DataFrame,
        key: str = "id",
    ):
        super().__init__(left_df.sparkSession, folder)
        self.key = key
        initial_left, initial_right = (
            with_initial_sequence_key(df, key).toDF("row_key", side, f"{side}_stamp")
            for side, df in zip(_SIDES, (left_df, right_df))
        )
        self.table = KeyedTable(
            view_path, initial_left.join(initial_right, "row_key", "full"), ["row_key"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return complete_changes(stream, self.key).select(
            "is_left", "op", "before", "after", build_sequence_key()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns, agg_exprs = [], []
        for side, matches_side in zip(_SIDES, (F.col("is_left"), ~F.col("is_left"))):
            sequence_column = f"{side}_stamp"
            columns += [
                F.when(matches_side & F.col("writes"), F.col("after")).alias(side),
                F.when(matches_side, F.col("stamp")).alias(sequence_column),
            ]
            agg_exprs += [
                F.max_by(side, sequence_column).alias(side),
                F.max(sequence_column).alias(sequence_column),
            ]
        updates = batch.select("*", explode_affected_keys(self.key)).select(
            "row_key", *columns
        )
        self.table.update(
            batch_id,
            updates,
            lambda existing: existing.unionByName(updates)
            .groupBy("row_key")
            .agg(*agg_exprs),
        )

    def read(self) -> DataFrame:
        """Return each left table row as a `left` struct, with its match as a `right` struct (null if unmatched)."""
        return self.table.read().filter(F.col("left").isNotNull()).select(*_SIDES)
