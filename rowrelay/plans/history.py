"""Jobs that derive row history and change dependencies from `change_events`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions.clock import midnight_ms
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators import (
    conflicts,
    erasure,
    history,
    moves,
    prefilter,
    transactions,
)
from rowrelay.operators.envelopes import audit_entries, flatten_structs
from rowrelay.plans.common import output_folder
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sources.tables import read_table
from rowrelay.storage import write_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_events")


def change_audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every create, update and delete to an audit table. Reruns append only new changes."""
    entries = audit_entries(_changes(spark, data_dir))
    table = AppendTable(spark, output_folder(spark, output, "audit"), entries.schema)
    last_batch_id = table.last_batch()
    table.append(
        0 if last_batch_id is None else last_batch_id + 1,
        table.unseen(entries, POSITION_COLUMNS, "msg_ts"),
    )
    return table.read().drop("batch_id")


def row_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row version with its validity interval (SCD Type 2)."""
    return write_table(
        history.row_history(_changes(spark, data_dir)),
        output_folder(spark, output, "history"),
    )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("2024-03-11", "2024-03-18", "2024-03-25"),
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the table at the start of each given UTC day."""
    table = read_table(spark, data_dir, "source_rows")
    return history.table_as_of(
        table, _changes(spark, data_dir), [date.fromisoformat(day) for day in days]
    )


def soft_delete_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a replica that flags deleted rows instead of removing them."""
    replica = history.soft_delete(
        read_table(spark, data_dir, "source_rows"), _changes(spark, data_dir)
    )
    return write_table(replica, output_folder(spark, output, "soft-delete"))


def column_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each update changed, with their old and new values."""
    return history.column_changes(_changes(spark, data_dir))


def undo_changes(
    spark: SparkSession, data_dir: str, day: str = "2024-03-25"
) -> DataFrame:
    """Use before images to derive the actions that roll the table back to the start of a UTC day."""
    return history.undo_actions(
        _changes(spark, data_dir), midnight_ms(date.fromisoformat(day))
    )


def erase_deleted_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log with the text of deleted rows redacted, including under earlier keys. Preserve all positions."""
    redacted = erasure.erase_deleted_history(_changes(spark, data_dir))
    written = write_table(redacted, output_folder(spark, output, "erased-log"))
    return flatten_structs(
        written.select(*POSITION_COLUMNS, "op", "erased", "before", "after")
    )


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes that conflict with the table state during replay, along with the existing row."""
    return conflicts.replay_conflicts(
        read_table(spark, data_dir, "source_rows"), _changes(spark, data_dir)
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that appear in the log after a newer commit to the same row."""
    return conflicts.out_of_order_changes(_changes(spark, data_dir))


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every original row through its key updates to its final id or its deletion."""
    return moves.key_lineage(
        read_table(spark, data_dir, "source_rows"), _changes(spark, data_dir)
    )


def linked_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids connected by key updates, since their changes must be replayed together."""
    return transactions.linked_key_groups(_changes(spark, data_dir))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source transactions across partitions and flag those with missing changes."""
    return transactions.transaction_summary(_changes(spark, data_dir))


def independent_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's transactions into groups that modify disjoint rows and can be replayed in parallel."""
    return transactions.independent_transaction_groups(_changes(spark, data_dir))


def changed_row_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter `source_rows` to the ids changed each day, using a bitmap of changed keys."""
    bitmaps = prefilter.changed_key_bitmaps(_changes(spark, data_dir))
    return prefilter.prefilter_rows(read_table(spark, data_dir, "source_rows"), bitmaps)


def sample_key_histories(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of ids with their full change history to test replication on a smaller dataset."""
    return history.sample_changes_by_key(_changes(spark, data_dir), fraction, seed)
