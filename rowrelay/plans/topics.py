"""Jobs that read, decode, validate and rewrite raw topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowrelay.functions.changes import WRITE_OPS
from rowrelay.model import (
    DRAFT_ROW,
    ENVELOPE,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    ROW,
    change_schema,
)
from rowrelay.operators import decode, schemas, topic_logs
from rowrelay.operators.envelopes import (
    BRANCHES,
    deduplicate_records,
    filter_operation,
    flatten_envelope,
    flatten_structs,
    label_operation,
)
from rowrelay.plans.common import DRAFTS, PRODUCTS, output_folder, stored_topics
from rowrelay.sources.registry import KEY, VALUE, latest_schema_text, latest_version
from rowrelay.sources.tables import read_table
from rowrelay.storage import write_table

log = logging.getLogger(__name__)

_KEY_HEX = "hex(msg_key) AS key_hex"
_VALUE_HEX = "hex(msg_value) AS value_hex"


def _read_records_and_versions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "topic_records"), read_table(
        spark, data_dir, "schema_versions"
    )


def inspect_topic(
    spark: SparkSession, data_dir: str, topic: str = DRAFTS, count: int = 20
) -> DataFrame:
    """Preview the first raw records of a topic, and log its latest value schema."""
    schema_text = latest_schema_text(
        read_table(spark, data_dir, "schema_versions"), topic
    )
    log.info("latest value schema of %s: %s", topic, schema_text)
    preview_df = topic_logs.preview(stored_topics(data_dir).scan(spark, topic), count)
    return preview_df.selectExpr(
        _KEY_HEX, _VALUE_HEX, *RECORD_ID_COLUMNS, "msg_ts", "ts_type"
    )


def split_topic_by_operation(
    spark: SparkSession, data_dir: str, output: str | None = None, topic: str = DRAFTS
) -> DataFrame:
    """Decode a topic once and write its creates, updates and deletes to separate `branch=...` partitions."""
    schema_text = latest_schema_text(
        read_table(spark, data_dir, "schema_versions"), topic
    )
    target_schema = StructType([*change_schema(ROW), ENVELOPE["ts_ms"]])
    changes = decode.decode_changes(
        stored_topics(data_dir).scan(spark, topic), schema_text, target_schema
    )
    writes = deduplicate_records(
        filter_operation(changes, *WRITE_OPS), *target_schema.names
    )
    labeled_df = writes.select(
        label_operation(BRANCHES).alias("branch"),
        *POSITION_COLUMNS,
        "before",
        "after",
        "ts_ms",
    )
    return write_table(
        flatten_structs(labeled_df),
        output_folder(spark, output, "branches"),
        ["branch"],
    )


def split_wire_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every key and value into its schema id and its payload, without decoding."""
    return topic_logs.split_frames(read_table(spark, data_dir, "topic_records"))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and flatten every topic using its latest schema; `status` explains all-null rows."""
    records, versions = _read_records_and_versions(spark, data_dir)
    values = records.select(*RECORD_ID_COLUMNS, "msg_value").distinct()
    status_expr = "CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN envelope IS NULL THEN 'undecodable' ELSE 'decoded' END"
    decoded_df = decode.decode_with_latest(values, versions).selectExpr(
        *RECORD_ID_COLUMNS, f"{status_expr} AS status", "envelope"
    )
    return flatten_structs(flatten_envelope(decoded_df))


def decode_by_writer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record with its writer schema and conform the row to the latest schema."""
    records, versions = _read_records_and_versions(spark, data_dir)
    values = records.filter("msg_value IS NOT NULL")
    decoded_df = decode.decode_with_writer(
        values, versions, change_schema(DRAFT_ROW)
    ).filter("envelope IS NOT NULL")
    row_expr = "coalesce(envelope.after, envelope.before) AS row"
    return flatten_envelope(
        decoded_df.selectExpr(
            *RECORD_ID_COLUMNS, "writer_version", "envelope.op", row_expr
        ),
        "row",
    ).distinct()


def decode_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message key, including tombstone keys, and validate it against the row in the message value."""
    return topic_logs.check_record_keys(*_read_records_and_versions(spark, data_dir))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw records that cannot be replicated to a quarantine table, each with a `reason`."""
    invalid_df = topic_logs.find_bad_records(
        *_read_records_and_versions(spark, data_dir)
    )
    return write_table(
        invalid_df, output_folder(spark, output, "quarantine")
    ).selectExpr(*RECORD_ID_COLUMNS, "reason", _VALUE_HEX)


def compact_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write compacted topics with the latest record per key, dropping keys whose latest record is a tombstone."""
    compacted_df = topic_logs.compact(read_table(spark, data_dir, "topic_records"))
    stored_df = write_table(compacted_df, output_folder(spark, output, "compacted"))
    return stored_df.selectExpr(*RECORD_ID_COLUMNS, "msg_ts", _KEY_HEX, _VALUE_HEX)


def republish_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, topic: str = PRODUCTS
) -> DataFrame:
    """Encode stored changes with a topic's latest schemas and write them as raw records to backfill the topic."""
    versions = read_table(spark, data_dir, "schema_versions")
    key_version, value_version = (
        latest_version(versions, topic, part) for part in (KEY, VALUE)
    )
    changes = read_table(spark, data_dir, "change_events")
    records = decode.encode_changes(
        changes, topic, key_version, value_version
    ).distinct()
    return write_table(records, output_folder(spark, output, "republished")).selectExpr(
        *POSITION_COLUMNS, _KEY_HEX, _VALUE_HEX
    )


def unpaired_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deletes with no following tombstone and tombstones with no preceding delete; both leave stale keys."""
    return topic_logs.unpaired_deletes(*_read_records_and_versions(spark, data_dir))


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in multiple partitions and so cannot be safely replayed in offset order."""
    return topic_logs.keys_across_partitions(
        read_table(spark, data_dir, "topic_records")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranges of missing offsets, which consumers silently skip."""
    return topic_logs.offset_gaps(read_table(spark, data_dir, "topic_records"))


def latest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the latest value schema of every topic."""
    return schemas.current_schemas(*_read_records_and_versions(spark, data_dir))


def schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report writer schema versions per topic to identify records that the latest schema may decode incorrectly."""
    return schemas.schema_usage(*_read_records_and_versions(spark, data_dir))


def schema_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records that replication would drop or corrupt by decoding them with the latest schema."""
    return schemas.count_schema_misreads(
        *_read_records_and_versions(spark, data_dir), ROW
    )


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column changes for each captured table and flag those that break backward compatibility."""
    return schemas.schema_changes(read_table(spark, data_dir, "schema_versions"))
