"""Readers for the Parquet tables in a data directory, using explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowrelay import model

SCHEMAS = {
    "topic_records": model.TOPIC_RECORD,
    "change_events": model.CHANGE_EVENT,
    "schema_versions": model.SCHEMA_VERSION,
    "source_rows": model.ROW,
    "replica_rows": model.ROW,
    "replica_docs": model.DOCUMENT,
    "api_requests": model.API_REQUEST,
    "sink_checkpoints": model.SINK_CHECKPOINT,
    "transaction_markers": model.TRANSACTION_MARKER,
}

# By default, file streams ignore files over a week older than the newest one, which could skip backfilled files.
_MAX_FILE_AGE = "1000000d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS` as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table listed in `SCHEMAS` as a stream that also picks up new files."""
    return stream_files(
        spark, table_path(data_dir, name), SCHEMAS[name], max_files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory. Spark's file source only accepts a single file as a glob pattern."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, **(options or {})
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if name.endswith(".parquet") else path
    )
