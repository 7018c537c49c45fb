"""One change table per topic, each with its own stream, so a topic with no schema does not block the others."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.model import (
    CHANGE_EVENT,
    ENVELOPE,
    INT,
    LONG,
    TEXT,
    TOPIC_PARTITION_COLUMNS,
    struct_of,
)
from rowrelay.operators.decode import decode_changes
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sources.registry import is_blocked, latest_schemas
from rowrelay.sources.topics import TopicSource
from rowrelay.storage import Folder, create_empty_df, stage
from rowrelay.streaming.job import StreamJob
from rowrelay.streaming.landing import ChangeTable

_PARALLEL_TOPICS = 8
_CONSUMED_OFFSETS_SCHEMA = struct_of(
    partition_no=INT, next_offset=LONG, input_rows=LONG
)


class _TopicTable(StreamJob):
    """Decodes raw records into a `ChangeTable` and records each batch's consumed offsets, including tombstones."""

    def __init__(self, spark: SparkSession, folder: str, schema_text: str):
        super().__init__(spark, folder)
        self._schema_text = schema_text
        self._changes = ChangeTable(spark, folder, CHANGE_EVENT)
        self._consumed = AppendTable(
            spark, self.folder / "consumed", _CONSUMED_OFFSETS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("msg_key", "ts_type")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._changes.process(
            self._changes.prepare(decode_changes(batch, self._schema_text, ENVELOPE)),
            batch_id,
        )
        offset_aggs = [
            (F.max("offset_no") + 1).alias("next_offset"),
            F.count("*").alias("input_rows"),
        ]
        self._consumed.append(batch_id, batch.groupBy("partition_no").agg(*offset_aggs))


class TopicTables:
    """Manages a change table per source topic, in subfolders of `folder` named by the topic's MD5 hash (`stream`)."""

    def __init__(self, spark: SparkSession, folder: str, source: TopicSource):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.source = source
        partition_counts = (
            source.scan(spark)
            .groupBy(*TOPIC_PARTITION_COLUMNS)
            .agg(F.count("*").alias("rows"))
        )
        self.partitions = stage(partition_counts.withColumn("stream", F.md5("topic")))

    def drain(self, schema_versions: DataFrame) -> list[str]:
        """Consume all available records, several topics at a time. Skip blocked topics and return their names."""

        @inheritable_thread_target(self.spark)
        def drain_topic(topic: Row) -> None:
            table = _TopicTable(
                self.spark, self.folder / topic.stream, topic.schema_text
            )
            table.drain(self.source.stream(self.spark, topic.topic))

        topic_streams = self.partitions.select("topic", "stream").distinct()
        topics = topic_streams.join(
            latest_schemas(schema_versions), "topic", "left"
        ).toLocalIterator()
        blocked_topics = []
        with ThreadPoolExecutor(_PARALLEL_TOPICS) as pool:
            while chunk := list(islice(topics, _PARALLEL_TOPICS)):
                blocked_in_chunk = [
                    topic.topic
                    for topic in chunk
                    if is_blocked(topic.topic, topic.schema_text)
                ]
                list(
                    pool.map(
                        drain_topic,
                        (
                            topic
                            for topic in chunk
                            if topic.topic not in blocked_in_chunk
                        ),
                    )
                )
                blocked_topics += blocked_in_chunk
        return blocked_topics

    def consumed(self) -> DataFrame:
        """Return `input_rows` and `next_offset` for each `stream`, `batch_id` and `partition_no`."""
        return self._read_all("consumed", _CONSUMED_OFFSETS_SCHEMA)

    def totals(self, blocked_topics: list[str]) -> DataFrame:
        """Return each source partition's `blocked` flag, current `next_offset` and number of stored `changes`."""
        join_keys = ["stream", "partition_no"]
        latest_offsets = (
            self.consumed()
            .groupBy(*join_keys)
            .agg(F.max("next_offset").alias("next_offset"))
        )
        change_counts = (
            self._read_all("changes", struct_of(partition_no=INT))
            .groupBy(*join_keys)
            .count()
        )
        joined = self.partitions.join(latest_offsets, join_keys, "left").join(
            change_counts, join_keys, "left"
        )
        blocked_flag = F.col("topic").isin(blocked_topics).alias("blocked")
        return joined.select(
            *TOPIC_PARTITION_COLUMNS,
            blocked_flag,
            "next_offset",
            F.zeroifnull("count").alias("changes"),
        )

    def _read_all(self, table_name: str, schema: StructType) -> DataFrame:
        """Read the named table across all streams in a single scan."""
        relative_paths = (f"{stream}/{table_name}" for stream in self.folder.names())
        paths = [
            self.folder / path for path in relative_paths if self.folder.holds(path)
        ]
        if not paths:
            return create_empty_df(
                self.spark,
                StructType([*struct_of(stream=TEXT, batch_id=LONG), *schema]),
            )
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        stream, batch_id = (
            F.regexp_extract(
                "_metadata.file_path", r"(\w+)/\w+/batch_id=(\d+)/[^/]+$", group
            )
            for group in (1, 2)
        )
        return df.select(
            stream.alias("stream"), batch_id.cast("long").alias("batch_id"), "*"
        )
