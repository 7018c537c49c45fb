"""Configure and run a set of replications against live systems or their Parquet equivalents."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from string import Template
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from rowrelay.functions.avro_schema import parse_row_schema
from rowrelay.model import SCHEMA_VERSION, TEXT
from rowrelay.sinks.jdbc import Database, JdbcTable
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.mongo import Collection, MongoReplica
from rowrelay.sinks.replicas import DocumentReplica, Replica, RowReplica
from rowrelay.sources.registry import fetch_versions, latest_schema_text
from rowrelay.sources.topics import KafkaTopics, Offsets, StoredTopics, TopicSource
from rowrelay.storage import create_empty_df
from rowrelay.streaming.job import await_all
from rowrelay.streaming.progress import record_progress
from rowrelay.streaming.replication import STATUSES, open_journal, replicate_topic


@dataclass(frozen=True)
class SqlTarget:
    """A table in PostgreSQL, SQL Server or another SQL database."""

    kind: ClassVar[str] = "sql"
    database: Database
    table: str
    db_schema: str | None = None
    rekey: bool = False
    on_duplicate: str = "append"

    def open(
        self, spark: SparkSession, folder: str, image_schema: StructType, key: str
    ) -> Replica:
        table = JdbcTable(spark, self.database, self.table, [key], self.db_schema)
        return RowReplica(
            table,
            _shared_columns(image_schema, table.schema),
            key,
            self.rekey,
            self.on_duplicate,
        )


@dataclass(frozen=True)
class MongoTarget:
    """A MongoDB collection."""

    kind: ClassVar[str] = "mongodb"
    collection: Collection

    def open(
        self, spark: SparkSession, folder: str, image_schema: StructType, key: str
    ) -> Replica:
        return MongoReplica(
            spark, self.collection, f"{folder}/plans", image_schema, key
        )


@dataclass(frozen=True)
class ParquetTarget:
    """A table or, with `documents`, a collection in the replication folder, seeded from the Parquet path `initial`."""

    kind: ClassVar[str] = "parquet"
    initial: str | None = None
    documents: bool = False
    rekey: bool = False
    on_duplicate: str = "append"

    def open(
        self, spark: SparkSession, folder: str, image_schema: StructType, key: str
    ) -> Replica:
        table_schema = (
            StructType([StructField("doc_id", TEXT), *image_schema])
            if self.documents
            else image_schema
        )
        initial_df = (
            spark.read.parquet(self.initial)
            if self.initial
            else create_empty_df(spark, table_schema)
        )
        image_schema = _shared_columns(image_schema, initial_df.schema)
        if self.documents:
            return DocumentReplica.in_folder(
                f"{folder}/table", initial_df, image_schema, key
            )
        table = KeyedTable(
            f"{folder}/table",
            initial_df,
            [key],
            repeated_keys=self.on_duplicate == "append",
        )
        return RowReplica(table, image_schema, key, self.rekey, self.on_duplicate)


def _shared_columns(image_schema: StructType, table_schema: StructType) -> StructType:
    return StructType(
        [
            StructField(column.name, column.dataType)
            for column in table_schema
            if column.name in image_schema.names
        ]
    )


@dataclass(frozen=True)
class Route:
    """Maps one topic to one target, with options for `replicate_topic`. `name` is the route's state subfolder."""

    name: str
    topic: str
    target: SqlTarget | MongoTarget | ParquetTarget
    key: str = "id"
    load_snapshots: bool = False
    by_writer_schema: bool = False
    start: Offsets | None = None


@dataclass(frozen=True)
class Deployment:
    """Routes that share a source, a schema registry (a URL or a Parquet table) and a `state` folder."""

    source: TopicSource
    registry: str
    state: str
    routes: Sequence[Route]
    registry_headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_json(cls, text: str) -> Deployment:
        """Parse a JSON configuration (see the README), expanding `${NAME}` environment variables in values."""
        config = json.loads(text, object_hook=_expand_variables)
        source = (
            KafkaTopics(**config.pop("kafka"))
            if "kafka" in config
            else StoredTopics(**config.pop("stored"))
        )
        return cls(
            source,
            routes=[_build_route(**route) for route in config.pop("routes", [])],
            **config,
        )

    def versions(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Load schema versions from the registry. The result covers `topics` and may include other topics."""
        if self.registry.startswith(("http://", "https://")):
            return fetch_versions(spark, self.registry, topics, self.registry_headers)
        return spark.read.schema(SCHEMA_VERSION).parquet(self.registry)

    def run(self, spark: SparkSession, interval: str | None = None) -> DataFrame:
        """Run all routes concurrently until they catch up or, if `interval` is set, until one fails.

        Returns one row per route with its `target` type and its journal's batch count and change counts by status.
        """
        versions = self.versions(spark, [route.topic for route in self.routes])
        replicas = [self._open(route, versions) for route in self.routes]
        with record_progress(spark, self.state):
            await_all(
                self._start(route, replica, versions, interval)
                for route, replica in zip(self.routes, replicas)
            )
        summaries = (
            self._summary(spark, route, replica)
            for route, replica in zip(self.routes, replicas)
        )
        return reduce(DataFrame.union, summaries)

    def _folder(self, route: Route) -> str:
        return f"{self.state}/{route.name}"

    def _start(
        self, route: Route, replica: Replica, versions: DataFrame, interval: str | None
    ) -> StreamingQuery:
        return replicate_topic(
            self.source,
            versions,
            route.topic,
            replica,
            self._folder(route),
            load_snapshots=route.load_snapshots,
            by_writer_schema=route.by_writer_schema,
            start=route.start,
            interval=interval,
        )

    def _summary(
        self, spark: SparkSession, route: Route, replica: Replica
    ) -> DataFrame:
        status_counts = (
            F.count_if(F.col("status") == status).alias(status) for status in STATUSES
        )
        journal = open_journal(
            spark, self._folder(route), replica.image, route.key
        ).read()
        totals = journal.agg(
            F.count_distinct("batch_id").alias("batches"), *status_counts
        )
        labels = {
            "route": route.name,
            "topic": route.topic,
            "target": route.target.kind,
        }
        return totals.select(
            *(F.lit(label).alias(name) for name, label in labels.items()), "*"
        )

    def _open(self, route: Route, versions: DataFrame) -> Replica:
        row_schema = parse_row_schema(latest_schema_text(versions, route.topic))
        if row_schema is None or route.key not in row_schema.fields:
            raise ValueError(
                f"{route.topic} has no usable value schema whose rows hold {route.key}"
            )
        return route.target.open(
            versions.sparkSession,
            self._folder(route),
            row_schema.spark_type(),
            route.key,
        )


def _build_route(
    sql: dict[str, Any] | None = None,
    mongodb: dict[str, Any] | None = None,
    parquet: dict[str, Any] | None = None,
    **settings: Any,
) -> Route:
    if sum(target is not None for target in (sql, mongodb, parquet)) != 1:
        raise ValueError(
            f"route {settings.get('name')} needs exactly one of sql, mongodb and parquet"
        )
    if "start" in settings:
        settings["start"] = {
            int(partition): offset for partition, offset in settings["start"].items()
        }
    if sql is not None:
        return Route(
            target=SqlTarget(Database(**sql.pop("database")), **sql), **settings
        )
    return Route(
        target=(
            MongoTarget(Collection(**mongodb)) if mongodb else ParquetTarget(**parquet)
        ),
        **settings,
    )


def _expand_variables(members: dict[str, Any]) -> dict[str, Any]:
    return {
        name: (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
        for name, value in members.items()
    }
