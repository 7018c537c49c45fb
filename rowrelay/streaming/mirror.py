"""Mirror all captured tables from a single stream of raw records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from rowrelay.functions.avro_schema import AvroType, parse_row_schema
from rowrelay.model import RECORD_ID_COLUMNS, TOPIC_RECORD, replay_schema
from rowrelay.operators.decode import decode_with_writer
from rowrelay.operators.envelopes import flatten_envelope
from rowrelay.operators.replay import get_latest_images, upsert_images
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sources.registry import subject_versions, topic_versions
from rowrelay.storage import Folder, create_empty_df, scratch_scope, stage
from rowrelay.streaming.job import StreamJob

log = logging.getLogger(__name__)

_PARALLEL_TOPICS = 8
_SEEN_RECORD_SCHEMA = StructType(
    [TOPIC_RECORD[name] for name in (*RECORD_ID_COLUMNS, "msg_ts")]
)
_PENDING_RECORD_SCHEMA = StructType([*_SEEN_RECORD_SCHEMA, TOPIC_RECORD["msg_value"]])


class Mirror(StreamJob):
    """Maintains one keyed table per topic, using the topic's latest schema.

    Each record is decoded with its writer schema. `load_versions` is called for every batch, so new topics and
    columns are picked up without a restart. A change deletes the key in its before image and upserts its after
    image, so a mirror can start from a snapshot or from the middle of the log. If `repeats_records` is set,
    record positions are tracked so that a redelivered record cannot overwrite a newer one.

    The stream cannot pause a single topic, so records for topics without a usable schema are buffered undecoded in
    the `parked` table. They are merged on the first batch or startup after a schema becomes available.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_versions: Callable[[], DataFrame],
        key: str = "id",
        repeats_records: bool = True,
    ):
        super().__init__(spark, folder)
        self.load_versions = load_versions
        self.key = key
        self.repeats_records = repeats_records
        self._tables = Folder(spark, self.folder / "tables")
        self._seen = AppendTable(spark, self.folder / "seen", _SEEN_RECORD_SCHEMA)
        self._parked = AppendTable(
            spark, self.folder / "parked", _PENDING_RECORD_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("msg_value IS NOT NULL").select(
            *RECORD_ID_COLUMNS, "msg_ts", "msg_value"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._seen.has(batch_id):
            return
        # Stage the batch partitioned by topic so it is reread once in total rather than once per topic. Empty
        # partition values are read back as null, so restore the empty string.
        records = stage(
            self._seen.unseen(batch, RECORD_ID_COLUMNS, "msg_ts"),
            partition_by=["topic"],
        ).fillna({"topic": ""})
        topics = [row.topic for row in records.select("topic").distinct().collect()]
        if blocked_topics := self._merge_topics(records, topics, batch_id):
            log.warning(
                "records of %s wait for a usable schema in %s",
                ", ".join(blocked_topics),
                self._parked.folder.path,
            )
            self._parked.append(
                batch_id, records.filter(F.col("topic").isin(blocked_topics))
            )
            self._last_parked.update(dict.fromkeys(blocked_topics, batch_id))
        if self.repeats_records:
            self._seen.append(batch_id, records)

    def catch_up(self) -> None:
        self._merge_topics(create_empty_df(self.spark, self._parked.schema), [], None)

    def read(self) -> dict[str, DataFrame]:
        """Return the mirrored table for each topic that has received records."""
        topics = [unquote(name.removeprefix("topic=")) for name in self._tables.names()]
        return {
            topic: table.read()
            for topic, table in self._open(self.load_versions(), topics).items()
        }

    @cached_property
    def _last_parked(self) -> dict[str, int]:
        """The ID of the last batch that buffered records, for each topic that may have pending records."""
        return dict(
            self._parked.read().groupBy("topic").agg(F.max("batch_id")).collect()
        )

    def _merge_topics(
        self, records: DataFrame, topics: Sequence[str], batch_id: int | None
    ) -> list[str]:
        """Merge decodable pending records, then `records` for `topics`. Return the topics without a usable schema."""
        if not topics and not self._last_parked:
            return []
        versions = self.load_versions()
        tables = self._open(versions, [*topics, *self._last_parked])

        @inheritable_thread_target(self.spark)
        def merge_topic(topic: str) -> None:
            table = tables[topic]
            writer_versions = subject_versions(versions, topic)
            matches_topic = F.col("topic") == topic
            with scratch_scope(self.spark):
                if topic in self._last_parked:
                    last_batch_id = table.last_batch()
                    pending_records = self._parked.read().filter(
                        matches_topic
                        & (
                            F.col("batch_id")
                            > (-1 if last_batch_id is None else last_batch_id)
                        )
                    )
                    self._merge(
                        table,
                        pending_records,
                        writer_versions,
                        self._last_parked[topic],
                    )
                    del self._last_parked[topic]
                if topic in topics:
                    self._merge(
                        table, records.filter(matches_topic), writer_versions, batch_id
                    )

        with ThreadPoolExecutor(_PARALLEL_TOPICS) as pool:
            list(pool.map(merge_topic, tables))
        return [topic for topic in topics if topic not in tables]

    def _merge(
        self, table: KeyedTable, records: DataFrame, versions: DataFrame, batch_id: int
    ) -> None:
        changes = flatten_envelope(
            decode_with_writer(records, versions, replay_schema(table.schema, self.key))
        )
        images = get_latest_images(changes, self.key)
        if table.last_batch() is not None:
            images = stage(images)
        table.update(
            batch_id, images, lambda existing: upsert_images(existing, images, self.key)
        )

    def _open(
        self, versions: DataFrame, topics: Sequence[str]
    ) -> dict[str, KeyedTable]:
        """Open each topic's table with its latest row schema that contains the key, skipping topics that have none."""
        registered_versions = (
            topic_versions(versions).filter(F.col("topic").isin(topics)).collect()
        )
        schemas_by_topic = {}
        for version in sorted(registered_versions, key=lambda row: row.version):
            row_schema = parse_row_schema(version.schema_text)
            if row_schema and self.key in row_schema.fields:
                schemas_by_topic[version.topic] = row_schema
        return {
            topic: KeyedTable(
                self._tables / f"topic={quote(topic, safe='')}",
                self._empty_table(row_schema),
                [self.key],
            )
            for topic, row_schema in schemas_by_topic.items()
        }

    def _empty_table(self, layout: AvroType) -> DataFrame:
        """Build an empty DataFrame with integer keys widened to long and defaults for columns missing in old files."""
        df = create_empty_df(self.spark, layout.spark_type())
        if isinstance(df.schema[self.key].dataType, IntegralType):
            df = df.withColumn(self.key, F.col(self.key).cast("long"))
        for name, default in layout.defaults.items():
            if (
                isinstance(default, (bool, int, float, str))
                and layout.fields[name].main.logical is None
            ):
                default_sql = f"CAST(decode(X'{str(default).encode().hex()}', 'UTF-8') AS {dict(df.dtypes)[name]})"
                df = df.withMetadata(name, {"EXISTS_DEFAULT": default_sql})
        return df
