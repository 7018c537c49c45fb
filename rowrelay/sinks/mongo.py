"""A MongoDB replica sink. Requires `pymongo` on all nodes, and `_id` values of type ObjectId.

Executors fetch the `_id`s for the affected keys, Spark plans the write for each document, and executors send
the plan as unordered bulk writes. MongoDB does not support transactions of that size, so the plan is persisted
first. Its writes target `_id`s and are idempotent, so a retry replays the saved plan without re-reading the
partially written collection.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.changes import DELETE, KNOWN_OPS, explode_affected_keys
from rowrelay.model import LONG, TEXT, struct_of
from rowrelay.operators.documents import INSERTED_AT, with_last_change
from rowrelay.operators.numbering import number_rows
from rowrelay.session import pickle_module_by_value
from rowrelay.sinks.append_table import AppendTable
from rowrelay.storage import Folder, stage

pickle_module_by_value(__name__)

_BULK_SIZE = 1_000


@dataclass(frozen=True)
class Collection:
    """Connection settings for a MongoDB collection, including the limit on concurrent connections."""

    uri: str = field(repr=False)
    database: str
    name: str
    connections: int = 8

    def connect(self):
        """Create a `MongoClient` for use as a context manager."""
        import pymongo

        return pymongo.MongoClient(self.uri)


class MongoReplica:
    """Applies change batches with the row image schema `image` to a collection. Write plans are saved in `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        collection: Collection,
        folder: str,
        image: StructType,
        key: str = "id",
    ):
        self.collection = collection
        self.image = image
        self.key = key
        self.plans = AppendTable(
            spark,
            folder,
            struct_of(action=TEXT, base_id=TEXT, increment=LONG, fields=image),
        )
        self._sent = Folder(spark, f"{folder}/_sent")

    def last_batch(self) -> int | None:
        """Return the id of the last fully written batch."""
        return max(map(int, self._sent.names()), default=None)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Replay one batch of complete changes. Each update or delete affects only the first matching document."""
        plan = (
            self.plans.batch(batch_id)
            if self.plans.has(batch_id)
            else self._save_plan(batch_id, changes)
        )
        plan.coalesce(self.collection.connections).foreachPartition(
            partial(_bulk_write, self.collection)
        )
        self._sent.save_json(str(batch_id), True)

    def _save_plan(self, batch_id: int, changes: DataFrame) -> DataFrame:
        keys = (
            changes.select(explode_affected_keys(self.key)).select("row_key").distinct()
        )
        lookup_schema = struct_of(
            doc_id=TEXT, **{self.key: self.image[self.key].dataType}
        )
        fetch = partial(_fetch_documents, self.collection, self.key)
        existing = stage(
            keys.repartition(self.collection.connections).mapInArrow(
                fetch, lookup_schema
            )
        )
        documents = stage(
            with_last_change(
                existing,
                changes,
                self.key,
                rekey=True,
                ops=KNOWN_OPS,
                batch_id=batch_id,
            )
        )
        is_deleted = F.col("_hit.op").eqNullSafe(DELETE)

        updates_and_deletes = documents.filter(
            "doc_id IS NOT NULL AND _hit IS NOT NULL"
        ).select(
            F.when(is_deleted, "delete").otherwise("set"),
            "doc_id",
            F.lit(0),
            "_hit.image",
        )
        new_docs, _ = number_rows(
            documents.filter(F.col("doc_id").isNull() & ~is_deleted),
            [INSERTED_AT],
            "_increment",
        )
        latest_image = F.coalesce("_hit.image", F.struct(*self.image.names))
        inserts = new_docs.select(
            F.lit("insert"), F.lit(self._next_free_id()), "_increment", latest_image
        )
        return self.plans.append(
            batch_id, updates_and_deletes.union(inserts).toDF(*self.plans.schema.names)
        )

    def _next_free_id(self) -> str:
        """Return an ObjectId greater than all existing ones, so that `_id` order matches insertion order.

        An ObjectId is a 4-byte timestamp in seconds, a 5-byte client identifier and a 3-byte counter. Skipping the
        remaining counter range avoids collisions with the ids that the last client would generate next.
        """
        with self.collection.connect() as client:
            last_doc = client[self.collection.database][self.collection.name].find_one(
                {}, ["_id"], sort=[("_id", -1)]
            )
        min_next_id = (int(str(last_doc["_id"]), 16) | 0xFFFFFF) + 1 if last_doc else 0
        return f"{max(min_next_id, int(time.time()) << 64):024x}"


def _fetch_documents(
    collection: Collection, key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with collection.connect() as client:
        mongo_collection = client[collection.database][collection.name]
        for batch in batches:
            cursor = iter(
                mongo_collection.find(
                    {key: {"$in": batch["row_key"].to_pylist()}}, ["_id", key]
                )
            )
            while documents := list(islice(cursor, _BULK_SIZE)):
                keys = pa.array(
                    [document[key] for document in documents], batch["row_key"].type
                )
                yield pa.record_batch(
                    {
                        "doc_id": [str(document["_id"]) for document in documents],
                        key: keys,
                    }
                )


def _bulk_write(collection: Collection, steps: Iterator[Row]) -> None:
    from bson import ObjectId
    from pymongo import DeleteOne, UpdateOne

    def build_request(step: Row):
        id_filter = {"_id": ObjectId(f"{int(step.base_id, 16) + step.increment:024x}")}
        if step.action == "delete":
            return DeleteOne(id_filter)
        return UpdateOne(
            id_filter,
            {"$set": step["fields"].asDict(recursive=True)},
            upsert=step.action == "insert",
        )

    with collection.connect() as client:
        while requests := [build_request(step) for step in islice(steps, _BULK_SIZE)]:
            client[collection.database][collection.name].bulk_write(
                requests, ordered=False
            )
