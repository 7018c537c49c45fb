"""Kafka and Parquet sources for raw topic records. Both produce the same seven columns."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.model import TOPIC_RECORD
from rowrelay.sources.tables import stream_files

# The columns of Spark's Kafka source, in the order of `TOPIC_RECORD`.
KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)

Offsets = Mapping[int, int]


class TopicSource(Protocol):
    """Reads one or all topics, from the earliest retained offsets or from per-partition starting offsets."""

    repeats_records: ClassVar[bool]
    """Whether the stream may redeliver a record in a later batch."""

    def scan(
        self,
        spark: SparkSession,
        topic: str | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        """Read existing and newly arriving records as a streaming DataFrame."""


@dataclass(frozen=True)
class StoredTopics:
    """A topic source backed by Parquet files.

    By default, a batch reads all available files, so file order does not matter. Set `max_files_per_batch` or
    `max_bytes_per_batch` only if files arrive in log order or the job tolerates out-of-order records. Files are never
    split across batches, so a file above the limit forms its own batch. Missing files are skipped by default, and
    `StreamJob` reports them.
    """

    path: str
    max_files_per_batch: int | None = None
    fail_on_data_loss: bool = False
    max_bytes_per_batch: int | None = None
    repeats_records: ClassVar[bool] = True

    def scan(
        self,
        spark: SparkSession,
        topic: str | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        return self._select(
            spark.read.schema(TOPIC_RECORD).options(**self._options).parquet(self.path),
            topic,
            start,
        )

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        rate_limit = (
            {"maxBytesPerTrigger": self.max_bytes_per_batch}
            if self.max_bytes_per_batch
            else {}
        )
        records = stream_files(
            spark,
            self.path,
            TOPIC_RECORD,
            self.max_files_per_batch,
            self._options | rate_limit,
        )
        return self._select(records, topic, start)

    @property
    def _options(self) -> dict[str, bool]:
        return {"ignoreMissingFiles": not self.fail_on_data_loss}

    @staticmethod
    def _select(
        records: DataFrame, topic: str | None, start: Offsets | None
    ) -> DataFrame:
        if topic is not None:
            records = records.filter(F.col("topic") == topic)
        if start:
            cases = " ".join(
                f"WHEN {partition:d} THEN offset_no >= {offset:d}"
                for partition, offset in start.items()
            )
            records = records.filter(f"CASE partition_no {cases} ELSE true END")
        return records


@dataclass(frozen=True)
class KafkaTopics:
    """A topic source backed by a Kafka cluster, using the `spark-sql-kafka` connector.

    `options` are passed to the connector; use `minPartitions` to split a large partition across several tasks.
    Starting offsets must cover every partition of the topic.
    """

    bootstrap_servers: str
    topic_pattern: str = ".*"
    max_offsets_per_batch: int | None = None
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    repeats_records: ClassVar[bool] = False

    def scan(
        self,
        spark: SparkSession,
        topic: str | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        return self._rename(
            spark.read.format("kafka").options(**self._options(topic, start)).load()
        )

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        start: Offsets | None = None,
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._options(topic, start))
        if self.max_offsets_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_offsets_per_batch)
        return self._rename(reader.load())

    def _options(self, topic: str | None, start: Offsets | None) -> dict[str, str]:
        if start and topic is None:
            raise ValueError("starting offsets belong to one topic")
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **(
                {"subscribePattern": self.topic_pattern}
                if topic is None
                else {"subscribe": topic}
            ),
            "startingOffsets": (
                json.dumps({topic: dict(start)}) if start else "earliest"
            ),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.options,
        }

    @staticmethod
    def _rename(records: DataFrame) -> DataFrame:
        return records.select(*KAFKA_COLUMNS).toDF(*TOPIC_RECORD.names)
