"""Jobs that stream changes into replicas."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.bitmaps import pack_bits, word_index
from rowrelay.functions.clock import day_number
from rowrelay.model import DRAFT_ROW, ENVELOPE, ROW
from rowrelay.operators.decode import decode_changes
from rowrelay.operators.documents import INSERTED_AT
from rowrelay.operators.envelopes import drop_empty_changes
from rowrelay.operators.history import effects_by_batch
from rowrelay.plans.common import CATALOG, STOCK, output_folder, retry, stored_topics
from rowrelay.sinks.jdbc import Database, JdbcTable
from rowrelay.sinks.keyed_table import KeyedTable, TableWithDefaults
from rowrelay.sinks.mongo import Collection
from rowrelay.sinks.replicas import DocumentReplica, RowReplica
from rowrelay.sources.registry import is_blocked, latest_schema_text
from rowrelay.sources.tables import read_table, stream_table, table_path
from rowrelay.sources.topics import KafkaTopics
from rowrelay.storage import create_empty_df
from rowrelay.streaming.deployment import (
    Deployment,
    MongoTarget,
    ParquetTarget,
    Route,
    SqlTarget,
)
from rowrelay.streaming.job import await_all
from rowrelay.streaming.landing import ChangeTable
from rowrelay.streaming.mirror import Mirror
from rowrelay.streaming.replication import FanOut, Replication, replicate_topic

log = logging.getLogger(__name__)


def replicate_sql_keep_key(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = CATALOG,
    table: str = "catalog",
    database: Database | None = None,
) -> DataFrame:
    """Stream a topic into a table with no key constraint, leaving keys unchanged on update.

    The target is in `database` if given, otherwise it is a Parquet table initialized from `replica_rows`. The
    checkpoint and the full change journal are stored in the `state` subdirectory of `output`.
    """
    output = output_folder(spark, output, "keep-key")
    if database:
        replica = RowReplica(JdbcTable(spark, database, table), ROW)
    else:
        replica = RowReplica.in_folder(
            f"{output}/tables/{table}", read_table(spark, data_dir, "replica_rows")
        )
    return _replicate(spark, data_dir, topic, replica, output)


def replicate_sql_rekey(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = STOCK,
    db_schema: str = "dbo",
    table: str = "stock",
    database: Database | None = None,
) -> DataFrame:
    """Stream a topic into `db_schema`.`table`, allowing updates to change a row's key."""
    output = output_folder(spark, output, "rekey")
    if database:
        replica = RowReplica(
            JdbcTable(spark, database, table, db_schema=db_schema), ROW, rekey=True
        )
    else:
        initial_rows = read_table(spark, data_dir, "replica_rows")
        replica = RowReplica.in_folder(
            f"{output}/tables/{db_schema}/{table}", initial_rows, rekey=True
        )
    return _replicate(spark, data_dir, topic, replica, output)


def replicate_sql_in_place(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = STOCK,
    table: str = "stock",
    database: Database | None = None,
    child_table: str = "stock_tags",
) -> DataFrame:
    """Stream a topic into a table, preserving target-only columns and child rows on update.

    With `database`, rows in `child_table` reference their parent by `origin_doc_id`. Otherwise, the target is a Parquet
    table initialized from `replica_docs`, with tags as nested child rows and a default `view_count` of 0.
    """
    output = output_folder(spark, output, "in-place")
    if database:
        target = JdbcTable(spark, database, table)
    else:
        initial_rows = read_table(spark, data_dir, "replica_docs").withColumnRenamed(
            "doc_id", "origin_doc_id"
        )
        target = TableWithDefaults(
            f"{output}/tables/{table}", initial_rows, "id", {"view_count": 0}
        )
    rows = _replicate(
        spark, data_dir, topic, RowReplica(target, ROW, rekey=True), output
    )
    if database:
        child_rows = JdbcTable(spark, database, child_table, ["origin_doc_id"]).read()
        rows = rows.join(
            child_rows.groupBy("origin_doc_id").count(), "origin_doc_id", "left"
        )
    else:
        rows = rows.withColumn("count", F.array_size("tags").cast("long"))
    return rows.select(
        "origin_doc_id",
        *ROW.names,
        "view_count",
        F.zeroifnull("count").alias("child_rows"),
    )


def replicate_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = CATALOG,
    collection: str = "catalog",
) -> DataFrame:
    """Stream a topic into a collection, applying each change to one document and preserving target-only fields."""
    output = output_folder(spark, output, "documents")
    initial_docs = read_table(spark, data_dir, "replica_docs")
    replica = DocumentReplica.in_folder(
        f"{output}/collections/{collection}", initial_docs, ROW
    )
    documents = _replicate(spark, data_dir, topic, replica, output)
    return documents.drop(INSERTED_AT).withColumnRenamed("doc_id", "origin_doc_id")


def _replicate(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    replica: RowReplica | DocumentReplica,
    output: str,
) -> DataFrame:
    schema_versions = read_table(spark, data_dir, "schema_versions")
    await_all(
        [
            replicate_topic(
                stored_topics(data_dir),
                schema_versions,
                topic,
                replica,
                f"{output}/state",
            )
        ]
    )
    return replica.table.read()


def fan_out_replication(
    spark: SparkSession, data_dir: str, output: str | None = None, topic: str = CATALOG
) -> DataFrame:
    """Replicate a topic to a table and a collection with independent offsets, and return their rows tagged by `sink`.

    The table sink stops halfway through the backlog while the collection sink consumes all of it. Both are then
    restarted, and the table sink catches up from its own checkpoint.
    """
    output = output_folder(spark, output, "fan-out")
    replicas = {
        "sql": RowReplica.in_folder(
            f"{output}/sql", read_table(spark, data_dir, "replica_rows")
        ),
        "documents": DocumentReplica.in_folder(
            f"{output}/documents", read_table(spark, data_dir, "replica_docs"), ROW
        ),
    }
    schema_versions = read_table(spark, data_dir, "schema_versions")
    fan_out = FanOut(
        stored_topics(data_dir), schema_versions, topic, replicas, f"{output}/state"
    )

    await_all(
        [
            *fan_out.start("sql", least_commits=2, max_commits=1),
            *fan_out.start("documents"),
        ]
    )
    await_all(fan_out.start())
    tables = (
        replica.table.read().select(F.lit(sink).alias("sink"), *ROW.names)
        for sink, replica in replicas.items()
    )
    return reduce(DataFrame.union, tables)


def resume_from_checkpoint(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Stream a stored change log into `replica_rows` over several runs, each resuming from the previous checkpoint.

    The backlog is split into `runs` ranges of log positions. Each run commits one range and stops, sharing state only
    through `output`. A final run with no commit limit processes any remaining or newly arrived changes.
    """
    output = output_folder(spark, output, "resume")
    open_replica = partial(
        RowReplica.in_folder,
        f"{output}/table",
        read_table(spark, data_dir, "replica_rows"),
    )
    for max_commits in [1] * runs + [None]:
        job = Replication(
            spark,
            f"{output}/state",
            open_replica(),
            least_commits=runs,
            max_commits=max_commits,
        )
        job.drain(drop_empty_changes(stream_table(spark, data_dir, "change_events")))
    return open_replica().table.read()


def atomic_batch_commit(
    spark: SparkSession, data_dir: str, output: str | None = None, attempts: int = 3
) -> DataFrame:
    """Commit each UTC day of changes as one version of a copy of `source_rows`, and return the version history.

    A failure leaves the last committed version readable. Retries and reruns with the same `output` resume from the
    first uncommitted day. Late-arriving records dated on or before the last committed day raise an error, since every
    version from their day onward would have to be rewritten.
    """
    changes = read_table(spark, data_dir, "change_events")
    day = day_number("msg_ts")
    table = KeyedTable(
        output_folder(spark, output, "daily"),
        read_table(spark, data_dir, "source_rows"),
        ["id"],
    )
    bitmaps = changes.groupBy(
        day.alias("day"), "partition_no", word_index("offset_no")
    ).agg(pack_bits("offset_no").alias("bits"))
    daily_counts = dict(
        bitmaps.groupBy("day").agg(F.sum(F.bit_count("bits"))).collect()
    )

    def compute_daily_deltas(rows: DataFrame, first_day: int) -> DataFrame:
        return effects_by_batch(rows, changes.filter(day >= first_day), day)

    retry(partial(table.catch_up, daily_counts, compute_daily_deltas), attempts)
    batch_date = F.date_from_unix_date(F.col("batch_id").cast("int")).alias(
        "batch_date"
    )
    return table.history().select(
        batch_date, "row_count", "added", "removed", "changed"
    )


def mirror_all_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mirror each topic into its own table with schema evolution, and return all rows tagged by `topic`."""
    load_schema_versions = partial(read_table, spark, data_dir, "schema_versions")
    mirror = Mirror(spark, output_folder(spark, output, "mirror"), load_schema_versions)
    mirror.drain(stored_topics(data_dir).stream(spark))

    def align_schema(topic: str, table: DataFrame) -> DataFrame:
        values = (
            F.col(field.name) if field.name in table.columns else F.lit(None)
            for field in DRAFT_ROW
        )
        columns = (
            value.try_cast(field.dataType).alias(field.name)
            for value, field in zip(values, DRAFT_ROW)
        )
        return table.select(F.lit(topic).alias("topic"), *columns)

    tables = mirror.read() or {"": create_empty_df(spark, DRAFT_ROW)}
    return reduce(
        DataFrame.union, (align_schema(topic, table) for topic, table in tables.items())
    )


def append_changes_to_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = CATALOG,
    table: str = "changes",
    database: Database | None = None,
) -> DataFrame:
    """Stream a topic's decoded changes of all operation types into an append-only table, one flattened row each.

    If `database` is given, each batch is also appended to its `table`. Nothing is consumed without a usable schema.
    """
    schema_text = latest_schema_text(
        read_table(spark, data_dir, "schema_versions"), topic
    )
    jdbc_sink = JdbcTable(spark, database, table, keys=()) if database else None
    job = ChangeTable(
        spark, output_folder(spark, output, "change-table"), copy_to=jdbc_sink
    )
    if not is_blocked(topic, schema_text):
        job.drain(
            decode_changes(
                stored_topics(data_dir).stream(spark, topic), schema_text, ENVELOPE
            )
        )
    return job.read().drop("msg_ts")


def replicate_live_systems(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kafka: KafkaTopics | None = None,
    registry_url: str | None = None,
    postgres: Database | None = None,
    sql_server: Database | None = None,
    mongodb: Collection | None = None,
) -> DataFrame:
    """Run three replication streams concurrently until they catch up, and return the received counts for each.

    The catalog topic is replicated to PostgreSQL and MongoDB, and the stock topic to SQL Server. Any system without
    connection settings falls back to its Parquet table in `data_dir`, as reported in a warning and the result's
    `target` column. For other routes, use `Deployment` directly.
    """
    connections = {
        "kafka": kafka,
        "registry_url": registry_url,
        "postgres": postgres,
        "sql_server": sql_server,
        "mongodb": mongodb,
    }
    if missing := [name for name, config in connections.items() if not config]:
        log.warning(
            "Parquet tables stand in for what is not given: %s", ", ".join(missing)
        )
    rows_path = table_path(data_dir, "replica_rows")
    docs_path = table_path(data_dir, "replica_docs")
    keep_key_target = (
        SqlTarget(postgres, "catalog") if postgres else ParquetTarget(rows_path)
    )
    rekey_target = (
        SqlTarget(sql_server, "stock", "dbo", rekey=True)
        if sql_server
        else ParquetTarget(rows_path, rekey=True)
    )
    document_target = (
        MongoTarget(mongodb) if mongodb else ParquetTarget(docs_path, documents=True)
    )
    deployment = Deployment(
        source=kafka or stored_topics(data_dir),
        registry=registry_url or table_path(data_dir, "schema_versions"),
        state=output_folder(spark, output, "deployment"),
        routes=[
            Route("sql_keep", CATALOG, keep_key_target),
            Route("sql_rekey", STOCK, rekey_target),
            Route("documents", CATALOG, document_target),
        ],
    )
    return deployment.run(spark)
