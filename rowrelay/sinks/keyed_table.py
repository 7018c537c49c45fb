"""A Parquet table with atomic, exactly-once batch upserts and deletes by key.

Plain Parquet has no `MERGE`, so each batch writes a *delta* with the new rows for its affected keys, or periodically
a full *snapshot*. Both are written to a hidden temporary directory and published under the batch id by a single
rename. A table supports only one writer at a time.

Large snapshots are partitioned into buckets by key hash, and a batch reads only the buckets that contain its keys.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowrelay.model import FLAG, LONG, struct_of
from rowrelay.operators.actions import apply_actions
from rowrelay.operators.prefilter import bloom_filter_rows
from rowrelay.operators.skew import lookup
from rowrelay.session import BUCKET_BYTES, get_size_setting
from rowrelay.sizes import fits_broadcast, source_bytes
from rowrelay.storage import Folder, create_empty_df, stage, stage_if_large, write_table

Rewrite = Callable[[DataFrame], DataFrame]

_SNAPSHOT, _DELTA = "snapshot", "delta"
_EFFECTS = ("added", "removed", "changed")
# Compact when the deltas reach this fraction of the last snapshot's size, or this count regardless of size.
_DELTA_SHARE, _MOST_DELTAS = 0.1, 1_000
# Also compact when the snapshot's buckets exceed their target size by this factor, subject to this bucket limit.
_OVERFULL, _MOST_BUCKETS = 4, 65_536
_LAYOUT_FILE = "_layout.json"


class _Version(NamedTuple):
    batch_id: int
    kind: str

    def __str__(self) -> str:
        return f"{self.batch_id}.{self.kind}"


class _Layout(NamedTuple):
    """The bucket count and storage schema of a snapshot and its subsequent deltas."""

    buckets: int
    columns: StructType


class KeyedTable:
    """A keyed table stored at `path`. `initial` provides the schema, and the contents before the first batch.

    Write volume scales with the batch size rather than the table size. Compaction into a new snapshot waits for at
    least `min_deltas` deltas totaling 10% of the last snapshot's size, so large tables are rarely rewritten. Key
    matching is null-safe. Set `repeated_keys` if keys may be heavily skewed.

    The schema may evolve between runs. Stored values are cast to a column's new type, becoming null if the cast
    fails, and the next batch writes a snapshot with the new type.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        keys: Sequence[str],
        repeated_keys: bool = False,
        min_deltas: int = 16,
    ):
        self.spark = initial.sparkSession
        self.folder = Folder(initial.sparkSession, path)
        self.initial = initial
        self.schema = initial.schema
        self.keys = keys
        self.repeated_keys = repeated_keys
        self.min_deltas = min_deltas
        # Each delta row supersedes older rows with the same key. Marker rows are tombstones and carry no data.
        self._stored_schema = StructType(
            [*self.schema, *struct_of(_batch_id=LONG, _is_marker=FLAG)]
        ).toNullable()
        self._published: list[_Version] = []
        self._snapshot_sizes: dict[str, int] = {}

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch."""
        return max((version.batch_id for version in self._versions()), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch `as_of`, defaulting to the last committed batch."""
        chain = self._chain(as_of)
        if not chain and not self.folder.is_empty():
            raise ValueError(
                f"{self.folder.path} holds no version as old as batch {as_of}"
            )
        return self._current_rows(chain) if chain else self.initial

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`, which must be distinct."""
        chain = self._chain()
        return (
            self._current_rows(chain, keys)
            if chain
            else self._having(self.initial, keys)
        )

    def update(self, batch_id: int, keys: DataFrame, transform: Rewrite) -> None:
        """Apply `transform` to the rows matching `keys` and commit the result. Skip an already committed batch.

        `transform` may also receive rows with other keys, which it must return unchanged.
        """
        chain = self._chain()
        if chain and chain[-1].batch_id >= batch_id:
            return
        if not chain or self._is_snapshot_due(chain):
            self._commit(
                _Version(batch_id, _SNAPSHOT),
                _mark_as_data_rows(transform(self.read())),
                chain,
            )
        else:
            keys = stage_if_large(keys.select(*self.keys).distinct())
            affected = stage(self._current_rows(chain, keys))
            tombstones = keys.withColumn("_is_marker", F.lit(True))
            delta = _mark_as_data_rows(transform(affected)).unionByName(
                tombstones, allowMissingColumns=True
            )
            self._commit(_Version(batch_id, _DELTA), delta, chain)
        self._expire()

    def catch_up(
        self,
        batch_sizes: Mapping[int, int],
        compute_effects: Callable[[DataFrame, int], DataFrame],
    ) -> None:
        """Write the deltas for a backlog of batches in a single job, then commit them in order.

        `batch_sizes` maps each batch id to its record count. Committed batches are skipped, so it is safe to retry
        after a failure. Versions are immutable, so a batch is rejected if it has grown since its commit or arrives
        after a later batch was committed.

        `compute_effects` receives the table and the first pending batch id. For each batch from that id on, it returns
        one row per changed key: `batch_id`, `effect` (`added`, `removed` or `changed`) and the table's columns.
        """
        last_id = self.last_batch()
        if last_id is not None:
            committed_sizes = dict(
                self.history().select("batch_id", "records").fillna(0).collect()
            )
            grown_ids = (
                batch_id
                for batch_id, size in batch_sizes.items()
                if size > committed_sizes.get(batch_id, 0)
            )
            if late := sorted(
                batch_id for batch_id in grown_ids if batch_id <= last_id
            ):
                raise ValueError(
                    f"batches {late} have records that {self.folder.path} was built without; rebuild it"
                )
        pending_ids = sorted(
            batch_id
            for batch_id in batch_sizes
            if last_id is None or batch_id > last_id
        )
        if not pending_ids:
            return
        if last_id is None:
            self._commit(
                _Version(pending_ids[0] - 1, _SNAPSHOT),
                _mark_as_data_rows(self.initial),
                [],
            )
        table = self.read()
        deltas = compute_effects(table, pending_ids[0]).hint("rebalance", "batch_id")
        deltas = deltas.selectExpr(
            "*", "batch_id AS _batch_id", "effect = 'removed' AS _is_marker"
        )
        with self.folder.draft() as temp_path:
            sizes = (
                write_table(deltas, temp_path, ["batch_id"])
                .groupBy("batch_id", "effect")
                .count()
                .collect()
            )
            counts, row_count = (
                Counter({(batch_id, effect): size for batch_id, effect, size in sizes}),
                table.count(),
            )
            for batch_id in pending_ids:
                row_count += counts[batch_id, "added"] - counts[batch_id, "removed"]
                summary = {
                    "batch_id": batch_id,
                    "records": batch_sizes[batch_id],
                    "row_count": row_count,
                }
                summary |= {effect: counts[batch_id, effect] for effect in _EFFECTS}
                self.folder.write_text(
                    f"{temp_path}/batch_id={batch_id}/summary.json", json.dumps(summary)
                )
                self.folder.publish(
                    f"{temp_path}/batch_id={batch_id}", str(_Version(batch_id, _DELTA))
                )

    def history(self) -> DataFrame:
        """Return the change counts and resulting `row_count` for each batch committed by `catch_up`."""
        schema = struct_of(
            batch_id=LONG, records=LONG, row_count=LONG, **dict.fromkeys(_EFFECTS, LONG)
        )
        if self.folder.is_empty():
            return create_empty_df(self.spark, schema)
        return self.spark.read.json(
            self.folder.path,
            schema,
            pathGlobFilter="summary.json",
            recursiveFileLookup=True,
        )

    def _versions(self) -> list[_Version]:
        name_parts = (name.split(".") for name in self.folder.names())
        return sorted(_Version(int(batch_id), kind) for batch_id, kind in name_parts)

    def _chain(self, as_of: int | None = None) -> list[_Version]:
        """Return the version chain: the latest snapshot and its subsequent deltas."""
        versions = [
            version
            for version in self._versions()
            if as_of is None or version.batch_id <= as_of
        ]
        start = max(
            (
                index
                for index, version in enumerate(versions)
                if version.kind == _SNAPSHOT
            ),
            default=0,
        )
        return versions[start:]

    def _layout(self, chain: Sequence[_Version]) -> _Layout:
        """Load the layout from the latest version in `chain` that has a layout file."""
        for name in (f"{version}/{_LAYOUT_FILE}" for version in reversed(chain)):
            if self.folder.holds(name):
                num_buckets, schema_json = self.folder.load_json(name)
                return _Layout(num_buckets, StructType.fromJson(schema_json))
        return _Layout(1, self._stored_schema)

    def _retyped(self, layout: _Layout) -> dict[str, StructField]:
        """Return the stored fields whose type differs from the current schema, keyed by name."""
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        stored_fields = (field for field in layout.columns if field.name in types)
        return {
            field.name: field
            for field in stored_fields
            if field.dataType.simpleString() != types[field.name]
        }

    def _buckets_for(self, size_bytes: int) -> int:
        return min(
            _MOST_BUCKETS, size_bytes // get_size_setting(self.spark, BUCKET_BYTES) + 1
        )

    def _is_snapshot_due(self, chain: Sequence[_Version]) -> bool:
        (snapshot, *deltas), layout = map(str, chain), self._layout(chain)
        if self._retyped(layout):
            return True
        if snapshot not in self._snapshot_sizes:
            self._snapshot_sizes = {snapshot: self.folder.size_of(snapshot)}
        snapshot_bytes = self._snapshot_sizes[snapshot]
        if self._buckets_for(snapshot_bytes) > _OVERFULL * layout.buckets:
            return True
        if len(deltas) < self.min_deltas:
            return False
        return (
            len(deltas) >= _MOST_DELTAS
            or sum(map(self.folder.size_of, deltas)) >= _DELTA_SHARE * snapshot_bytes
        )

    def _current_rows(
        self, chain: Sequence[_Version], keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge the versions in `chain` into the latest rows for each key, optionally filtered to `keys`."""
        layout = self._layout(chain)
        deltas = list(map(str, chain[1:]))
        df = self._scan(
            self._parts(chain[0], layout, keys) + deltas, layout, keys
        ).filter("NOT _is_marker")
        if deltas:
            latest = (
                self._scan(deltas, layout, keys)
                .groupBy(self._key())
                .agg(F.max("_batch_id").alias("_newest"))
            )
            df = self._join(df, latest, "left").filter(
                "_newest IS NULL OR _newest = _batch_id"
            )
        return df.select(*self.schema.names)

    def _parts(
        self, snapshot: _Version, layout: _Layout, keys: DataFrame | None
    ) -> list[str]:
        """Return the snapshot directories to scan for `keys`, pruning buckets where worthwhile."""
        if keys is None or layout.buckets == 1 or self._retyped(layout):
            return [str(snapshot)]
        buckets = keys.select(self._bucket(layout.buckets)).distinct().collect()
        if 2 * len(buckets) > layout.buckets:
            return [str(snapshot)]
        return list(
            filter(
                self.folder.holds,
                (f"{snapshot}/_bucket={bucket}" for (bucket,) in buckets),
            )
        )

    def _scan(
        self, dir_names: Sequence[str], layout: _Layout, keys: DataFrame | None
    ) -> DataFrame:
        if not dir_names:
            return create_empty_df(self.spark, self._stored_schema)
        retyped = self._retyped(layout)
        reader = self.spark.read.schema(
            StructType(
                [retyped.get(field.name, field) for field in self._stored_schema]
            )
        )
        df = reader.parquet(
            *(self.folder / name for name in dir_names),
            pathGlobFilter="*.parquet",
            recursiveFileLookup=True,
        )
        if retyped:
            df = df.withColumns(
                {
                    name: F.col(name).try_cast(self.schema[name].dataType)
                    for name in retyped
                }
            )
        return df if keys is None else self._having(df, keys)

    def _having(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        candidates = df if fits_broadcast(keys) else bloom_filter_rows(df, keys)
        return self._join(candidates, keys.select(self._key()), "left_semi")

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(
                *(F.col(key).try_cast(self.schema[key].dataType) for key in self.keys)
            ),
            num_buckets,
        )

    def _key(self) -> Column:
        return F.struct(*self.keys).alias("_key")

    def _join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        join = lookup if self.repeated_keys else DataFrame.join
        return join(df.select("*", self._key()), lookup_df, ["_key"], how).drop("_key")

    def _commit(
        self, version: _Version, df: DataFrame, chain: Sequence[_Version]
    ) -> None:
        """Write and publish the next version after `chain`, along with its updated layout."""
        output = df.withColumn("_batch_id", F.lit(version.batch_id)).to(
            self._stored_schema
        )
        writer, schema = output.write, self._stored_schema
        if version.kind == _DELTA:
            num_buckets, previous_schema = self._layout(chain)
            schema = StructType(
                [
                    *schema,
                    *(
                        field
                        for field in previous_schema
                        if field.name not in schema.names
                    ),
                ]
            )
        else:
            size_bytes = (
                sum(self.folder.size_of(str(part)) for part in chain)
                if chain
                else source_bytes(self.initial)
            )
            if (num_buckets := self._buckets_for(size_bytes or 0)) > 1:
                # Rebalance so that one task writes each bucket, unless a hot key makes it large enough to split.
                bucketed = output.withColumn("_bucket", self._bucket(num_buckets)).hint(
                    "rebalance", "_bucket"
                )
                writer = bucketed.write.partitionBy("_bucket")
        with self.folder.draft() as temp_path:
            writer.parquet(temp_path)
            self.folder.write_text(
                f"{temp_path}/{_LAYOUT_FILE}",
                json.dumps([num_buckets, schema.jsonValue()]),
            )
            self.folder.publish(temp_path, str(version), removable=True)
        self._published.append(version)

    def _expire(self) -> None:
        """Delete this run's versions that predate its last two snapshots. Readers may still be using the others."""
        snapshot_indices = [
            index
            for index, version in enumerate(self._published)
            if version.kind == _SNAPSHOT
        ]
        if len(snapshot_indices) > 2:
            for version in reversed(self._published[: snapshot_indices[-2]]):
                self.folder.remove(str(version))
            del self._published[: snapshot_indices[-2]]


class TableWithDefaults(KeyedTable):
    """A `KeyedTable` modified by SQL-style row actions, with `defaults` for columns that an insert omits."""

    def __init__(
        self, path: str, initial: DataFrame, key: str, defaults: Mapping[str, object]
    ):
        super().__init__(path, initial, [key], repeated_keys=True)
        self.defaults = defaults

    def edit(self, batch_id: int, keys: DataFrame, plan_actions: Rewrite) -> None:
        """Call `plan_actions` with the `keys` that exist in the table, and commit the resulting `row_actions`."""

        def apply_plan(df: DataFrame) -> DataFrame:
            existing_keys = keys.select(*self.keys).intersect(df.select(*self.keys))
            return apply_actions(
                df,
                stage(plan_actions(stage(existing_keys))),
                self.keys[0],
                self.defaults,
            )

        self.update(batch_id, keys, apply_plan)


def _mark_as_data_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("_is_marker", F.lit(False))
