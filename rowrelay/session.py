"""SparkSession defaults and rowrelay configuration."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Skew threshold: a key with more rows than this is a hot key and is split across tasks.
HOT_ROWS = "spark.rowrelay.hotRows"
# Rows per block when splitting a hot key.
BLOCK_ROWS = "spark.rowrelay.blockRows"
# Maximum number of narrow rows (graph edges, queue operations) that a Python task holds in memory at once.
TASK_ROWS = "spark.rowrelay.taskRows"
# Bucket size for keyed tables. A batch reads only the buckets that contain its keys.
BUCKET_BYTES = "spark.rowrelay.bucketBytes"
# Approximate rows per replica commit. Larger change batches are split into multiple commits.
COMMIT_ROWS = "spark.rowrelay.commitRows"

_SIZE_DEFAULTS = {
    HOT_ROWS: 131_072,
    BLOCK_ROWS: 16_384,
    TASK_ROWS: 500_000,
    BUCKET_BYTES: 32 << 20,
    COMMIT_ROWS: 1 << 30,
}

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName("rowrelay").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Return a size setting from the session config, or its default. These settings never affect results."""
    return int(spark.conf.get(name, str(_SIZE_DEFAULTS[name])))


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
