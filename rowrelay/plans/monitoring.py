"""Jobs that monitor sink progress and topic traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.clock import HOUR_MS, midnight_ms
from rowrelay.model import RECORD_ID_COLUMNS
from rowrelay.operators import delivery, staleness, topic_logs, traffic
from rowrelay.sources.tables import read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _read_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sink_checkpoints")


def read_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sink's pending records from its checkpointed offsets, falling back to the earliest offset."""
    records = _read_records(spark, data_dir).select(
        *RECORD_ID_COLUMNS, "msg_ts", F.length("msg_value").alias("value_bytes")
    )
    return delivery.pending_records(records, _read_checkpoints(spark, data_dir))


def rewind_positions(
    spark: SparkSession, data_dir: str, day: str = "2024-03-25"
) -> DataFrame:
    """Find the offsets for replaying from the start of a UTC day, e.g. after restoring a backup."""
    return topic_logs.rewind_positions(
        _read_records(spark, data_dir), midnight_ms(date.fromisoformat(day))
    )


def sink_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per sink and partition."""
    return delivery.sink_lag(
        _read_records(spark, data_dir), _read_checkpoints(spark, data_dir)
    )


def stale_replica_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each read request would have returned stale data from a replica consuming the topic."""
    return staleness.detect_stale_reads(
        *(
            read_table(spark, data_dir, name)
            for name in ("api_requests", "change_events")
        )
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and changes received per sink and batch."""
    schema_versions = read_table(spark, data_dir, "schema_versions")
    return delivery.batch_row_counts(
        _read_records(spark, data_dir),
        schema_versions,
        _read_checkpoints(spark, data_dir),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a sink skipped or committed more than once after restarts and offset resets."""
    return delivery.delivery_faults(
        _read_records(spark, data_dir), _read_checkpoints(spark, data_dir)
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partition's size and key skew to help size and balance replication jobs."""
    return topic_logs.partition_load(_read_records(spark, data_dir))


def capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly commit-to-connector and commit-to-topic latency."""
    return traffic.capture_latency(read_table(spark, data_dir, "change_events"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 commit-to-topic latency."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return traffic.latency_quantiles(
        read_table(spark, data_dir, "change_events"), quantiles
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day counts of distinct changed keys per topic, for sizing merges."""
    return traffic.estimate_changed_keys(_read_records(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the hot keys in each topic that would skew a keyed merge."""
    return traffic.find_hot_keys(_read_records(spark, data_dir), share)


def change_volume_anomalies(
    spark: SparkSession, data_dir: str, tolerance: float = 5.0
) -> DataFrame:
    """Flag hours with unusually high or low topic volume, e.g. from a bulk edit or an outage."""
    return traffic.detect_volume_anomalies(_read_records(spark, data_dir), tolerance)


def forecast_topic_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-03-04",
    training_days: int = 21,
    forecast_days: int = 7,
) -> DataFrame:
    """Forecast each topic's hourly record count from its daily and weekly seasonality, for capacity planning."""
    first_hour = midnight_ms(date.fromisoformat(first_day)) // HOUR_MS
    return traffic.forecast_volume(
        _read_records(spark, data_dir),
        first_hour,
        24 * training_days,
        24 * forecast_days,
    )
