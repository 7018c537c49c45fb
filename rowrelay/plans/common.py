"""Shared constants and helpers for jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from importlib.resources import files

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from rowrelay.sources.tables import table_path
from rowrelay.sources.topics import StoredTopics
from rowrelay.storage import new_folder

log = logging.getLogger(__name__)

# CDC topics of the source tables, used as job defaults.
CATALOG = "cdc.shop.dbo.catalog"
STOCK = "cdc.shop.dbo.stock"
DRAFTS = "cdc.lab..shop.dbo.drafts"
PRODUCTS = "cdc.shop.dbo.products"

_SQL_FOLDER = files("rowrelay.plans") / "sql"


def stored_topics(data_dir: str) -> StoredTopics:
    """Return a source for the raw topic records in `data_dir`."""
    return StoredTopics(table_path(data_dir, "topic_records"))


def output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return `output` if set, otherwise a new directory in shared storage."""
    output_dir = (output or new_folder(spark, label)).rstrip("/")
    log.info("%s: writing to %s", label, output_dir)
    return output_dir


def retry(operation: Callable[[], None], max_attempts: int) -> None:
    """Run an idempotent operation up to `max_attempts` times, retrying on storage or task failures."""
    for attempt in range(1, max_attempts):
        try:
            return operation()
        except (OSError, Py4JJavaError) as error:
            log.warning("attempt %d of %d failed: %s", attempt, max_attempts, error)
    return operation()


def has_equivalent_sql(job_name: str) -> bool:
    """Return whether the job has an equivalent SQL query. Some do not, e.g. because SQL cannot decode Avro."""
    return (_SQL_FOLDER / f"{job_name}.sql").is_file()


def equivalent_sql(job_name: str) -> str:
    """Return the job's equivalent DuckDB query for single-node validation. It expects views named after the tables."""
    return (_SQL_FOLDER / f"{job_name}.sql").read_text(encoding="utf-8")
