"""A keyed table that applies source transactions atomically."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.model import INSTANT, LONG, TEXT, replay_schema, struct_of
from rowrelay.operators.envelopes import complete_changes
from rowrelay.operators.skew import lookup
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.storage import create_empty_df, stage
from rowrelay.streaming.upserts import (
    SEQUENCE_KEY_SCHEMA,
    LatestRows,
    build_sequence_key,
)

log = logging.getLogger(__name__)

_TRANSACTION_KEY = ["transaction_id"]


def with_end_markers(
    changes: DataFrame, markers: DataFrame, table_name: str
) -> DataFrame:
    """Union `changes` with a row per END marker giving the transaction's `expected` change count for `table_name`."""
    end_markers = markers.filter(F.upper(F.trim("status")) == "END").select(
        "transaction_id", F.inline("data_collections")
    )
    table_markers = end_markers.filter(F.col("data_collection") == table_name).dropna()
    expected_counts = table_markers.selectExpr(
        "struct(transaction_id AS id) AS transaction", "event_count AS expected"
    )
    return changes.unionByName(expected_counts, allowMissingColumns=True)


class TransactionalLatestRows(LatestRows):
    """`LatestRows` that buffers each source transaction until it is complete, then commits it atomically.

    A transaction is complete when its change ranks are contiguous up to the count in its end marker (see
    `with_end_markers`), regardless of arrival order. Changes outside a transaction are applied immediately.

    A transaction with no end marker is buffered indefinitely unless the `quiet` timeout is set. In that case, it is
    treated as complete once its ranks have no gaps and event time has advanced `quiet` past its last record. Changes
    that arrive after that are applied separately and reported in a warning.
    """

    def __init__(
        self,
        folder: str,
        initial: DataFrame,
        quiet: timedelta | None = None,
        key: str = "id",
    ):
        super().__init__(folder, initial, key)
        self.quiet = quiet
        metadata_schema = struct_of(
            msg_ts=INSTANT,
            transaction_id=TEXT,
            rank=LONG,
            expected=LONG,
            stamp=SEQUENCE_KEY_SCHEMA,
        )
        buffer_schema = StructType(
            [*metadata_schema, *replay_schema(initial.schema, key)]
        )
        self._held = KeyedTable(
            self.folder / "held",
            create_empty_df(self.spark, buffer_schema),
            _TRANSACTION_KEY,
            repeated_keys=True,
        )
        empty_released_ranks = create_empty_df(
            self.spark, struct_of(transaction_id=TEXT, released=LONG)
        )
        self._released = KeyedTable(
            self.folder / "released", empty_released_ranks, _TRANSACTION_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        transaction_columns = {
            "transaction_id": F.col("transaction.id"),
            "rank": F.col("transaction.data_collection_order"),
        }
        changes = stream.filter("op IS NOT NULL OR transaction IS NOT NULL")
        return changes.withColumns(
            {**transaction_columns, "stamp": build_sequence_key()}
        ).to(self._held.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The buffer is committed last, so a batch retried before then computes the same transaction statuses.
        if self._held.last_batch() == batch_id:
            return
        batch = stage(batch)
        # A timeout can release any buffered transaction, while a marker or change can only release its own.
        buffered = (
            self._held.read()
            if self.quiet
            else self._held.rows_of(batch.select(*_TRANSACTION_KEY).distinct())
        )
        pending = batch.unionByName(stage(buffered))
        statuses = stage(self._verdicts(pending))
        incomplete = statuses.filter("NOT is_whole")
        released, still_pending = (
            lookup(pending, incomplete, _TRANSACTION_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        super().process(complete_changes(released, self.key), batch_id)
        self._note_ranks(released, batch_id)
        self._report(statuses, batch_id)
        self._held.update(
            batch_id,
            statuses,
            lambda existing: lookup(
                existing, statuses, _TRANSACTION_KEY, "left_anti"
            ).unionByName(still_pending),
        )

    def held(self) -> DataFrame:
        """Return the buffered changes of incomplete transactions."""
        return self._held.read().filter("expected IS NULL").drop("expected")

    def _report(self, statuses: DataFrame, batch_id: int) -> None:
        pending_changes, pending_transactions, late_transactions = statuses.selectExpr(
            "sum(if(is_whole, 0, changes))",
            "count_if(NOT is_whole AND changes > 0)",
            "count_if(is_whole AND is_late_tail)",
        ).first()
        if pending_transactions:
            log.warning(
                "batch %d holds back %d changes of %d transactions",
                batch_id,
                pending_changes,
                pending_transactions,
            )
        if late_transactions:
            log.warning(
                "batch %d applies late changes of %d transactions on their own",
                batch_id,
                late_transactions,
            )

    def _verdicts(self, pending: DataFrame) -> DataFrame:
        """Return each transaction's pending change count, whether it is complete and whether it was partly applied."""
        ranks = pending.filter("transaction_id IS NOT NULL").select(
            *_TRANSACTION_KEY, "rank", "expected", "msg_ts"
        )
        ranks = lookup(
            ranks,
            self._released.rows_of(ranks.select(*_TRANSACTION_KEY).distinct()),
            _TRANSACTION_KEY,
        ).fillna({"released": 0})
        relative_rank = F.expr("if(rank > released, rank - released, NULL)")
        max_relative_rank = F.zeroifnull(F.max(relative_rank))
        max_released_rank = F.max("released")
        assume_ended = max_released_rank > 0
        if self.quiet is not None:
            max_event_time_us = pending.agg(F.unix_micros(F.max("msg_ts"))).first()[0]
            assume_ended |= (
                F.unix_micros(F.max("msg_ts")) + self.quiet // timedelta(microseconds=1)
                <= max_event_time_us
            )
        has_ended = F.coalesce(
            max_released_rank + max_relative_rank >= F.max("expected"), assume_ended
        )
        is_complete = (max_relative_rank == F.count_distinct(relative_rank)) & has_ended
        has_late_changes = (max_released_rank > 0) & (max_relative_rank > 0)
        change_count = F.count_if(F.isnull("expected")).alias("changes")
        return ranks.groupBy(*_TRANSACTION_KEY).agg(
            change_count,
            is_complete.alias("is_whole"),
            has_late_changes.alias("is_late_tail"),
        )

    def _note_ranks(self, released: DataFrame, batch_id: int) -> None:
        """Record each transaction's highest released rank, so late changes do not appear to follow a gap."""
        ranks = released.selectExpr("transaction_id", "rank AS released").dropna()

        def merge_max_ranks(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(ranks)
                .groupBy(*_TRANSACTION_KEY)
                .agg(F.max("released").alias("released"))
            )

        self._released.update(batch_id, ranks, merge_max_ranks)
