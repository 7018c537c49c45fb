"""An append-only Parquet table with atomic, idempotent batch commits.

Each batch is written to a hidden staging directory and published under its batch id with a single rename. A failure
before the rename leaves nothing visible to readers, and already published batch ids are skipped. Concurrent writers
are not supported.

For data skipping, the table tracks each batch's *extent*: a few min/max ranges over a column that generally increases
with time. Lookups read only the overlapping batches, regardless of the length of the table's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.model import LONG, struct_of
from rowrelay.sinks.extents import Extent
from rowrelay.storage import Folder, create_empty_df, write_table


class AppendTable:
    """A table with one `batch_id=N` partition per batch, compatible with any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema.toNullable()
        # Extent cache keyed by column and batch id. The directory is listed once; extents are None until first needed.
        self._extents: dict[str, dict[int, Extent | None]] = {}

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self.folder.holds(f"batch_id={batch_id}")

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, or None if there is none."""
        return max(self._batch_ids(), default=None)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder / f"batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all committed rows, including the `batch_id` partition column."""
        schema = StructType([*self.schema, *struct_of(batch_id=LONG)])
        if not self.folder.holds():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder.path)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Commit `df` unless the batch is already committed, and return the stored batch."""
        self.folder.write_once(f"batch_id={batch_id}", df.to(self.schema).write.parquet)
        for extents in self._extents.values():
            extents.setdefault(batch_id, None)
        return self.batch(batch_id)

    def append_new(
        self,
        batch_id: int,
        df: DataFrame,
        key_columns: Sequence[str],
        cluster_column: str,
    ) -> DataFrame:
        """Append distinct rows with new keys. The input is computed once and rewritten only if some keys exist."""
        deduped_df = df.to(self.schema).distinct().sortWithinPartitions(cluster_column)
        if self.has(batch_id) or not self._known_extents(cluster_column):
            return self.append(batch_id, deduped_df)
        with self.folder.draft() as staging_path:
            staged_df = write_table(deduped_df, staging_path)
            extent = Extent.of(staged_df, cluster_column)
            existing_df = self._within(extent, cluster_column)
            if _null_safe_join(
                staged_df, existing_df, key_columns, "left_semi"
            ).isEmpty():
                self.folder.publish(staging_path, f"batch_id={batch_id}")
            else:
                self.append(
                    batch_id,
                    _null_safe_join(
                        staged_df, existing_df, key_columns, "left_anti"
                    ).sortWithinPartitions(cluster_column),
                )
        self._note_extent(batch_id, cluster_column, extent)
        return self.batch(batch_id)

    def unseen(
        self, df: DataFrame, key_columns: Sequence[str], cluster_column: str
    ) -> DataFrame:
        """Return the rows of `df` whose keys are not yet in the table. Duplicates within `df` may be dropped.

        Deduplicating against the table itself catches arbitrarily late duplicates without a growing state store.
        `cluster_column` must have the same value across duplicates and should generally increase with time.
        """
        if not self._known_extents(cluster_column):
            return df
        return _null_safe_join(
            df.distinct(),
            self._within(Extent.of(df, cluster_column), cluster_column),
            key_columns,
            "left_anti",
        )

    def around(self, batch_id: int, column: str, margin: int) -> DataFrame:
        """Return a superset of the rows whose numeric `column` is within `margin` of a committed batch's values."""
        return self._within(self._extent(batch_id, column).widened(margin), column)

    def _batch_ids(self) -> list[int]:
        return [int(name.removeprefix("batch_id=")) for name in self.folder.names()]

    def _within(self, extent: Extent, column: str) -> DataFrame:
        overlapping_ids = (
            batch_id
            for batch_id in self._known_extents(column)
            if self._extent(batch_id, column).overlaps(extent)
        )
        paths = [self.folder / f"batch_id={batch_id}" for batch_id in overlapping_ids]
        stored_df = (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )
        return stored_df.filter(extent.covers(self.schema[column]))

    def _known_extents(self, column: str) -> dict[int, Extent | None]:
        if column not in self._extents:
            self._extents[column] = dict.fromkeys(self._batch_ids())
        return self._extents[column]

    def _extent(self, batch_id: int, column: str) -> Extent:
        if self._known_extents(column)[batch_id] is None:
            if self.folder.holds(extent_path := _extent_file(batch_id, column)):
                self._extents[column][batch_id] = Extent(
                    *self.folder.load_json(extent_path)
                )
            else:
                self._note_extent(
                    batch_id, column, Extent.of(self.batch(batch_id), column)
                )
        return self._extents[column][batch_id]

    def _note_extent(self, batch_id: int, column: str, extent: Extent) -> None:
        self.folder.save_json(_extent_file(batch_id, column), extent)
        self._extents[column][batch_id] = extent


def _extent_file(batch_id: int, column: str) -> str:
    return f"batch_id={batch_id}/_extent.{column}.json"


def _null_safe_join(
    df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    """Join on a struct of `key_columns` so that null keys compare equal."""
    return df.join(
        existing_df.select(F.struct(*key_columns).alias("_seen")),
        F.struct(*key_columns) == F.col("_seen"),
        how,
    )
