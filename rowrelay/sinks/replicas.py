"""Replica sinks, each pairing a target table with the logic for applying change batches to it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.changes import KNOWN_OPS, explode_affected_keys
from rowrelay.operators.actions import row_actions
from rowrelay.operators.documents import as_collection, replay_documents
from rowrelay.operators.replay import apply_changes
from rowrelay.sinks.jdbc import JdbcTable
from rowrelay.sinks.keyed_table import KeyedTable, TableWithDefaults


class Replica(Protocol):
    """A replication target with the row schema `image` and the key column `key`."""

    key: str
    image: StructType

    def last_batch(self) -> int | None:
        """Return the id of the last applied batch."""

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Replay a batch of complete changes in log order. Idempotent: reapplying the same batch has no effect."""


@dataclass(frozen=True)
class RowReplica:
    """A table replica in which a change affects every row matching its key. See `apply_changes` for the options.

    Tables that distinguish updates from deletes and inserts receive `row_actions`. Others have their rows rewritten.
    """

    table: KeyedTable | JdbcTable
    image: StructType
    key: str = "id"
    rekey: bool = False
    on_duplicate: str = "append"

    @classmethod
    def in_folder(
        cls, path: str, initial: DataFrame, key: str = "id", rekey: bool = False
    ) -> RowReplica:
        """Create a Parquet replica initialized from `initial`, with no unique key constraint."""
        return cls(
            KeyedTable(path, initial, [key], repeated_keys=True),
            initial.schema,
            key,
            rekey,
        )

    def last_batch(self) -> int | None:
        return self.table.last_batch()

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        keys = _touched_keys(changes, self.key)
        replay_kwargs = {
            "changes": changes,
            "key": self.key,
            "rekey": self.rekey,
            "on_duplicate": self.on_duplicate,
        }
        if isinstance(self.table, (JdbcTable, TableWithDefaults)):
            self.table.edit(batch_id, keys, partial(row_actions, **replay_kwargs))
        else:
            self.table.update(
                batch_id,
                keys,
                partial(apply_changes, load_snapshots=True, **replay_kwargs),
            )


@dataclass(frozen=True)
class DocumentReplica:
    """A Parquet-backed collection in which a change affects only the first document matching its key."""

    table: KeyedTable
    image: StructType
    key: str = "id"

    @classmethod
    def in_folder(
        cls, path: str, initial: DataFrame, image: StructType, key: str = "id"
    ) -> DocumentReplica:
        """Create a document replica initialized from `initial`."""
        return cls(
            KeyedTable(path, as_collection(initial), [key], repeated_keys=True),
            image,
            key,
        )

    def last_batch(self) -> int | None:
        return self.table.last_batch()

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        def replay_batch(documents: DataFrame) -> DataFrame:
            return replay_documents(
                documents, changes, self.key, ops=KNOWN_OPS, batch_id=batch_id
            )

        self.table.update(batch_id, _touched_keys(changes, self.key), replay_batch)


def _touched_keys(changes: DataFrame, key: str) -> DataFrame:
    return changes.select(explode_affected_keys(key)).select(
        F.col("row_key").alias(key)
    )
