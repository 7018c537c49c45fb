"""Streaming jobs whose results are independent of micro-batch boundaries and arrival order.

Each job processes all available input and stops. A rerun with the same `output` reads only new files.
`batch_files` limits the number of files in a micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.model import ENVELOPE, SOURCE_POSITION_COLUMNS, ROW, replay_schema
from rowrelay.operators.decode import decode_changes
from rowrelay.plans.common import CATALOG, STOCK, output_folder, stored_topics
from rowrelay.sources.registry import is_blocked, latest_schema_text
from rowrelay.sources.tables import read_table, stream_table, table_path
from rowrelay.sources.topics import StoredTopics
from rowrelay.storage import Folder
from rowrelay.streaming.confirmations import Confirmations, build_write_events
from rowrelay.streaming.joined_view import JoinedView
from rowrelay.streaming.landing import ChangeDeduplicator, TopicArchive
from rowrelay.streaming.progress import read_progress, record_progress
from rowrelay.streaming.sessions import EditSessions
from rowrelay.streaming.topic_tables import TopicTables
from rowrelay.streaming.totals import DeleteAlerts, GroupSizes, HourlyCounts
from rowrelay.streaming.transactions import TransactionalLatestRows, with_end_markers
from rowrelay.streaming.upserts import LatestRows


def archive_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Archive all raw topics beyond retention, partitioned by topic and date, and return each partition's size."""
    job = TopicArchive(spark, output_folder(spark, output, "archive"))
    job.drain(stream_table(spark, data_dir, "topic_records", batch_files))
    return (
        job.read()
        .groupBy("topic", "msg_date")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(msg_value IS NULL) AS tombstones"),
            F.expr("sum(coalesce(length(msg_key), 0)) AS key_bytes"),
            F.expr("sum(coalesce(length(msg_value), 0)) AS value_bytes"),
        )
    )


def stream_dedupe_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Deduplicate change events, which the connector redelivers after a restart."""
    job = ChangeDeduplicator(spark, output_folder(spark, output, "distinct-changes"))
    job.drain(stream_table(spark, data_dir, "change_events", batch_files))
    return job.read()


def stream_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Upsert into a replica of `source_rows`; late changes never overwrite newer rows or restore deleted ones."""
    job = LatestRows(
        output_folder(spark, output, "latest-rows"),
        read_table(spark, data_dir, "source_rows"),
    )
    job.drain(stream_table(spark, data_dir, "change_events", batch_files))
    return job.read()


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Count streaming changes by operation and commit hour, including late arrivals."""
    job = HourlyCounts(spark, output_folder(spark, output, "hourly-counts"))
    job.drain(stream_table(spark, data_dir, "change_events", batch_files))
    return job.read()


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each row's streaming changes with an inactivity gap of `gap_minutes`."""
    job = EditSessions(
        spark, output_folder(spark, output, "sessions"), timedelta(minutes=gap_minutes)
    )
    job.drain(stream_table(spark, data_dir, "change_events", batch_files))
    return job.read()


def stream_kategory_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Incrementally maintain row counts per `kategory` from before/after images, without rescanning the table."""
    snapshot_df = read_table(spark, data_dir, "source_rows")
    job = GroupSizes(
        output_folder(spark, output, "kategory-counts"), snapshot_df, "kategory"
    )
    job.drain(stream_table(spark, data_dir, "change_events", batch_files))
    return job.read()


def stream_delete_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Alert on possible mass deletes: one-hour windows, sliding every 15 minutes, that are dominated by deletes."""
    job = DeleteAlerts(spark, output_folder(spark, output, "delete-alerts"))
    job.drain(stream_table(spark, data_dir, "change_events", batch_files))
    return job.read()


def stream_request_confirmations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Match streaming update and delete requests to change events to confirm which writes reached the change log."""
    requests, changes = (
        stream_table(spark, data_dir, name, batch_files)
        for name in ("api_requests", "change_events")
    )
    job = Confirmations(spark, output_folder(spark, output, "confirmations"))
    job.drain(build_write_events(requests, changes))
    return job.read()


def stream_whole_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
    source_table: str = "shop.dbo.products",
    quiet_minutes: int | None = None,
) -> DataFrame:
    """Stream changes into a replica of `source_rows`, committing only complete source transactions.

    `transaction_markers` gives each transaction's expected change count for `source_table`. A transaction with missing
    changes is never applied; it is counted in the log and stays in the output's `held` table. The same applies to one
    with a missing marker, unless it has no gaps and `quiet_minutes` have elapsed. If the data directory has no markers,
    only gaps block a transaction.
    """
    changes = stream_table(spark, data_dir, "change_events", batch_files)
    if Folder(spark, table_path(data_dir, "transaction_markers")).holds():
        markers = stream_table(spark, data_dir, "transaction_markers", batch_files)
        changes = with_end_markers(changes, markers, source_table)
    else:
        quiet_minutes = quiet_minutes or 0
    output = output_folder(spark, output, "whole-transactions")
    snapshot_df = read_table(spark, data_dir, "source_rows")
    job = TransactionalLatestRows(
        output,
        snapshot_df,
        None if quiet_minutes is None else timedelta(minutes=quiet_minutes),
    )
    job.drain(changes)
    return job.read()


def stream_joined_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    catalog_topic: str = CATALOG,
    stock_topic: str = STOCK,
    view: str = "catalog_with_stock",
) -> DataFrame:
    """Maintain a join of the catalog and stock topics; a change on either side updates or retracts the joined row.

    Both tables are initialized from `source_rows`. If either topic lacks a usable schema, neither is consumed.
    """
    output = output_folder(spark, output, "joined-view")
    snapshot_df = read_table(spark, data_dir, "source_rows")
    job = JoinedView(
        f"{output}/state", f"{output}/views/{view}", snapshot_df, snapshot_df
    )
    versions = read_table(spark, data_dir, "schema_versions")
    records = stored_topics(data_dir).stream(spark)
    schemas = {
        topic: latest_schema_text(versions, topic)
        for topic in (catalog_topic, stock_topic)
    }
    envelope_schema = replay_schema(ROW).add(
        "source",
        StructType(
            [ENVELOPE["source"].dataType[name] for name in SOURCE_POSITION_COLUMNS]
        ),
    )

    def decode_topic(topic: str, is_left: bool) -> DataFrame:
        decoded_df = decode_changes(
            records.filter(F.col("topic") == topic), schemas[topic], envelope_schema
        )
        return decoded_df.withColumn("is_left", F.lit(is_left))

    if not any(
        is_blocked(topic, schema_text) for topic, schema_text in schemas.items()
    ):
        job.drain(
            decode_topic(catalog_topic, True).union(decode_topic(stock_topic, False))
        )
    stock_columns = (
        F.col("right")[name].alias(f"stock_{name}") for name in ("name", "kategory")
    )
    return job.read().select(
        "left.*", F.col("right").isNotNull().alias("has_stock"), *stock_columns
    )


def land_all_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream each topic into a change table and report partition progress; topics without a schema are `blocked`."""
    tables = TopicTables(
        spark, output_folder(spark, output, "topic-tables"), stored_topics(data_dir)
    )
    return tables.totals(tables.drain(read_table(spark, data_dir, "schema_versions")))


def stream_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = 1 << 30,
) -> DataFrame:
    """Replicate each topic into a change table and report row count, duration, throughput and backlog per batch.

    A batch reads at most `batch_bytes` in total; a larger file gets its own batch. The backlog is the topic's current
    row count minus the rows consumed through that batch. Topics without a usable schema are blocked and have no batches.
    """
    output = output_folder(spark, output, "progress")
    source = StoredTopics(
        table_path(data_dir, "topic_records"), max_bytes_per_batch=batch_bytes
    )
    tables = TopicTables(spark, output, source)
    with record_progress(spark, output):
        tables.drain(read_table(spark, data_dir, "schema_versions"))

    topic_counts = tables.partitions.groupBy("stream", "topic").agg(
        F.sum("rows").alias("rows")
    )
    batch_counts = (
        tables.consumed()
        .groupBy("stream", "batch_id")
        .agg(F.sum("input_rows").alias("input_rows"))
    )
    timings = read_progress(spark, output).select(
        "stream", "batch_id", "started_at", "duration_ms"
    )
    cumulative_rows = F.sum("input_rows").over(
        Window.partitionBy("stream").orderBy("batch_id")
    )
    return (
        batch_counts.join(timings, ["stream", "batch_id"], "left")
        .join(topic_counts, "stream")
        .select(
            "topic",
            "batch_id",
            "started_at",
            "input_rows",
            "duration_ms",
            F.expr("try_divide(input_rows * 1000, duration_ms) AS rows_per_second"),
            F.greatest(F.col("rows") - cumulative_rows, F.lit(0)).alias("backlog_rows"),
        )
    )
