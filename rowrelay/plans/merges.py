"""Jobs that merge the stored `change_events` into a table in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions.changes import DELETE, UPDATE, has_source_position
from rowrelay.operators import moves, replay
from rowrelay.operators.documents import INSERTED_AT, replay_documents
from rowrelay.operators.envelopes import complete_changes, incomplete_changes
from rowrelay.plans.common import output_folder
from rowrelay.sources.tables import read_table
from rowrelay.storage import write_table


def _read_table_and_changes(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, table), read_table(
        spark, data_dir, "change_events"
    )


def apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge creates, updates and deletes in log order into `source_rows`, which has a unique key.

    Write the merged table to `snapshot` and the skipped incomplete changes to `incomplete`.
    """
    table, changes = _read_table_and_changes(spark, data_dir, "source_rows")
    output = output_folder(spark, output, "merge")
    incomplete_changes(changes).distinct().write.parquet(f"{output}/incomplete")
    return write_table(replay.apply_changes(table, changes), f"{output}/snapshot")


def apply_in_commit_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge in source commit order to handle redelivered changes and cross-partition key updates correctly.

    Write changes without a source log position to `unplaced`.
    """
    table, changes = _read_table_and_changes(spark, data_dir, "source_rows")
    output = output_folder(spark, output, "commit-order")
    complete_changes(changes).filter(~has_source_position()).distinct().write.parquet(
        f"{output}/unplaced"
    )
    return replay.apply_changes(table, replay.reorder_by_commit(changes), rekey=True)


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the row from each create event to `replica_rows` without checking for existing keys."""
    return replay.apply_inserts(
        *_read_table_and_changes(spark, data_dir, "replica_rows")
    )


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest update for each key to `replica_rows`, leaving keys unchanged."""
    return replay.apply_updates(
        *_read_table_and_changes(spark, data_dir, "replica_rows")
    )


def apply_key_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates, including key updates, to `replica_rows`, handling id chains, swaps and cycles."""
    return moves.apply_key_updates(
        *_read_table_and_changes(spark, data_dir, "replica_rows")
    )


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every row in `replica_rows` whose key was deleted at the source."""
    return replay.apply_deletes(
        *_read_table_and_changes(spark, data_dir, "replica_rows")
    )


def merge_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each update's fields, including the id, into the first matching document without upserting."""
    return replay_documents(
        *_read_table_and_changes(spark, data_dir, "replica_docs"), ops=[UPDATE]
    ).drop(INSERTED_AT)


def apply_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each update and delete to only the first document matching its key, leaving ids unchanged."""
    documents, changes = _read_table_and_changes(spark, data_dir, "replica_docs")
    return replay_documents(documents, changes, rekey=False, ops=[UPDATE, DELETE]).drop(
        INSERTED_AT
    )


def bootstrap_from_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write a new replica from snapshot reads and change events."""
    replica = replay.bootstrap(read_table(spark, data_dir, "change_events"))
    return write_table(replica, output_folder(spark, output, "bootstrap"))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to one net change per key, ready for a bulk merge into any keyed table."""
    return replay.net_changes(read_table(spark, data_dir, "change_events"))
