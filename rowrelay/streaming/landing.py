"""Streaming jobs that land records in append-only tables, deduplicating them regardless of how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from rowrelay.functions.changes import WRITE_OPS, has_source_position, source_position
from rowrelay.functions.clock import utc_date
from rowrelay.model import (
    CHANGE_EVENT,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    TOPIC_RECORD,
    struct_of,
)
from rowrelay.operators.envelopes import (
    drop_empty_changes,
    filter_operation,
    flatten_structs,
)
from rowrelay.session import BLOCK_ROWS, get_size_setting
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sinks.jdbc import JdbcTable
from rowrelay.storage import create_empty_df
from rowrelay.streaming.job import StreamJob

_BLOCKS_PER_FILE = 64


class ChangeTable(StreamJob):
    """Appends each change as a flattened row to Parquet and, optionally, to the matching SQL table `copy_to`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType = CHANGE_EVENT,
        copy_to: JdbcTable | None = None,
    ):
        super().__init__(spark, folder)
        self.table = AppendTable(
            spark,
            self.folder / "changes",
            self.prepare(create_empty_df(spark, schema)).schema,
        )
        self.copy_to = copy_to

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flatten_structs(drop_empty_changes(stream))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        appended = self.table.append_new(batch_id, batch, POSITION_COLUMNS, "msg_ts")
        if self.copy_to:
            self.copy_to.append(batch_id, appended.select(*self.copy_to.schema.names))

    def read(self) -> DataFrame:
        """Return all changes ingested so far."""
        return self.table.read().drop("batch_id")


class ChangeDeduplicator(StreamJob):
    """Deduplicates database changes, including those that a restarted connector redelivers at a new offset.

    A change is identified by its source log position and content. Without a source position, only redeliveries of
    the same topic record can be detected.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType = CHANGE_EVENT
    ):
        super().__init__(spark, folder)
        self.table = AppendTable(
            spark,
            self.folder / "changes",
            self.prepare(create_empty_df(spark, schema)).schema,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        fallback_position = [
            F.when(~has_source_position(), F.col(name)).alias(name)
            for name in POSITION_COLUMNS
        ]
        writes = filter_operation(stream, *WRITE_OPS)
        return flatten_structs(
            writes.select(
                *source_position(), "op", "before", "after", *fallback_position
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append_new(batch_id, batch, batch.columns, "commit_lsn")

    def read(self) -> DataFrame:
        """Return the deduplicated changes ingested so far."""
        return self.table.read().drop("batch_id", *POSITION_COLUMNS)


class TopicArchive(StreamJob):
    """Archives raw records, partitioned by topic and UTC date.

    Each batch appends only records that are missing from the date partitions it touches. This removes duplicates
    and lets a retry complete a partially written batch.
    """

    SCHEMA = StructType([*TOPIC_RECORD, *struct_of(msg_date=DateType())])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*TOPIC_RECORD.names, utc_date("msg_ts").alias("msg_date"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("is_stored", F.lit(False))
        if self.folder.holds("archive"):
            batch_dates = [
                row.msg_date for row in batch.select("msg_date").distinct().collect()
            ]
            existing = self.read().filter(F.col("msg_date").isin(batch_dates))
            existing = existing.selectExpr(
                *RECORD_ID_COLUMNS, "msg_date", "true AS is_stored"
            )
            records = records.unionByName(existing, allowMissingColumns=True)
        # One shuffle co-locates duplicates, groups by output partition, and splits large partitions by offset range.
        offset_block = F.expr(
            f"offset_no div {_BLOCKS_PER_FILE * get_size_setting(self.spark, BLOCK_ROWS)}"
        )
        shuffle_keys = ["topic", "msg_date", "partition_no", "block"]
        # Count over the current and previous row instead of ranking, so that Spark only sorts after the shuffle.
        dedup_window = Window.partitionBy(*shuffle_keys, "offset_no").orderBy(
            F.desc("is_stored")
        )
        copy_number = F.count("*").over(dedup_window.rowsBetween(-1, 0))
        numbered = (
            records.withColumn("block", offset_block)
            .repartition(*shuffle_keys)
            .withColumn("copy_number", copy_number)
        )
        new_records = numbered.filter("copy_number = 1 AND NOT is_stored").select(
            *self.SCHEMA.names
        )
        new_records.write.parquet(
            self.folder / "archive", mode="append", partitionBy=["topic", "msg_date"]
        )

    def read(self) -> DataFrame:
        """Return the archived records, including `msg_date`."""
        if not self.folder.holds("archive"):
            return create_empty_df(self.spark, self.SCHEMA)
        archived = self.spark.read.schema(self.SCHEMA).parquet(self.folder / "archive")
        # Empty partition values are read back as null. Topics are never null, so restore the empty string.
        return archived.fillna({"topic": ""}).select(*self.SCHEMA.names)
