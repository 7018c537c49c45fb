"""Streaming upserts into a keyed table that converges to the same state regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import source_position, explode_affected_keys
from rowrelay.model import INT, LONG, POSITION_COLUMNS, TEXT, struct_of
from rowrelay.operators.envelopes import complete_changes
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.streaming.job import StreamJob

SEQUENCE_KEY_SCHEMA = struct_of(
    commit_lsn=TEXT,
    change_lsn=TEXT,
    event_serial_no=LONG,
    partition_no=INT,
    offset_no=LONG,
)


def build_sequence_key() -> Column:
    """Build a `SEQUENCE_KEY_SCHEMA` struct that orders changes by source log position, then partition and offset."""
    return F.struct(*source_position(), *POSITION_COLUMNS).alias("stamp")


def with_initial_sequence_key(df: DataFrame, key: str) -> DataFrame:
    """Return `row_key`, the full `row` as a struct, and a sequence key (`stamp`) that sorts before any change."""
    null_sequence_key = F.struct(
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in SEQUENCE_KEY_SCHEMA
        )
    )
    return df.select(
        F.col(key).alias("row_key"),
        F.struct("*").alias("row"),
        null_sequence_key.alias("stamp"),
    )


class LatestRows(StreamJob):
    """Upserts changes on top of `initial`, keeping the latest change per key in source database log order.

    Each row is stored with the sequence key (`stamp`) of the change that wrote it. A deleted key is retained as a
    tombstone: a sequence key with a null row. As a result, a late change cannot overwrite a newer row or restore a
    deleted one, and reapplying a change is idempotent.
    """

    def __init__(self, folder: str, initial: DataFrame, key: str = "id"):
        super().__init__(initial.sparkSession, folder)
        self.key = key
        self.table = KeyedTable(
            self.folder / "rows", with_initial_sequence_key(initial, key), ["row_key"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return complete_changes(stream, self.key).select(
            "op", "before", "after", build_sequence_key()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("*", explode_affected_keys(self.key)).selectExpr(
            "row_key", "if(writes, after, NULL) AS row", "stamp"
        )

        def keep_latest(existing: DataFrame) -> DataFrame:
            versions_by_key = existing.unionByName(updates).groupBy("row_key")
            return versions_by_key.agg(
                F.max_by("row", "stamp").alias("row"), F.max("stamp").alias("stamp")
            )

        self.table.update(batch_id, updates, keep_latest)

    def read(self) -> DataFrame:
        """Return the non-deleted rows, each with the `commit_lsn` that wrote it."""
        return (
            self.table.read()
            .filter("row IS NOT NULL")
            .select("row.*", "stamp.commit_lsn")
        )
