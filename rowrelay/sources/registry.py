"""Schema registry access as a DataFrame of versions: `(schema_id, subject, version, schema_text)`."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.avro_schema import parse_schema
from rowrelay.model import SCHEMA_VERSION
from rowrelay.sizes import is_small

log = logging.getLogger(__name__)

# A subject name is the topic name followed by one of these suffixes.
KEY, VALUE = "-key", "-value"

_TIMEOUT_SECONDS = 30


def fetch_versions(
    spark: SparkSession,
    url: str,
    topics: Sequence[str] | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fetch every schema version for `topics` (default: all subjects) from the registry's REST API."""

    def get_json(*segments: object):
        endpoint = "/".join(
            [url.rstrip("/"), *(quote(str(segment), safe="") for segment in segments)]
        )
        with urlopen(
            Request(endpoint, headers=dict(headers or {})), timeout=_TIMEOUT_SECONDS
        ) as response:
            return json.load(response)

    subjects = get_json("subjects")
    if topics is not None:
        subjects = sorted(
            {
                topic + suffix for topic in topics for suffix in (KEY, VALUE)
            }.intersection(subjects)
        )
    entries = (
        get_json("subjects", subject, "versions", version)
        for subject in subjects
        for version in get_json("subjects", subject, "versions")
    )
    rows = [
        (entry["id"], entry["subject"], entry["version"], entry["schema"])
        for entry in entries
    ]
    return spark.createDataFrame(rows, SCHEMA_VERSION)


def topic_versions(versions: DataFrame, part: str = VALUE) -> DataFrame:
    """Return the versions of all key or value subjects, replacing the `subject` column with `topic`."""
    # Coalesce a small registry to one partition so that grouping it avoids a shuffle.
    versions = versions.coalesce(1) if is_small(versions) else versions
    topic = F.expr(f"left(subject, length(subject) - {len(part)})").alias("topic")
    return versions.filter(F.col("subject").endswith(part)).select(
        topic, "version", "schema_id", "schema_text"
    )


def latest_schemas(versions: DataFrame, part: str = VALUE) -> DataFrame:
    """Return `(topic, version, schema_id, schema_text)` for each topic's latest schema version."""
    return _select_latest_versions(topic_versions(versions, part), "topic")


def writer_schemas(versions: DataFrame) -> DataFrame:
    """Return `(topic, schema_id, version, schema_text)` for each value schema id registered for each topic.

    If several versions of a subject share a schema id, only the latest is kept.
    """
    return _select_latest_versions(topic_versions(versions), "topic", "schema_id")


def _select_latest_versions(versions: DataFrame, *group_cols: str) -> DataFrame:
    value_cols = [name for name in versions.columns if name not in group_cols]
    return versions.groupBy(*group_cols).agg(
        *(F.max_by(name, "version").alias(name) for name in value_cols)
    )


def subject_versions(versions: DataFrame, topic: str, part: str = VALUE) -> DataFrame:
    """Return the versions of a topic's key or value subject."""
    return versions.filter(F.col("subject") == topic + part)


def latest_version(versions: DataFrame, topic: str, part: str = VALUE) -> Row | None:
    """Return a subject's latest version, or None if it has no versions."""
    return subject_versions(versions, topic, part).orderBy(F.desc("version")).first()


def latest_schema_text(versions: DataFrame, topic: str) -> str | None:
    """Return the text of a topic's latest value schema, or None if no schema is registered."""
    latest = latest_version(versions, topic)
    return latest.schema_text if latest else None


def is_blocked(topic: str, schema_text: str | None) -> bool:
    """Check whether a missing or unusable latest schema blocks consuming a topic, and log the reason if so."""
    if parse_schema(schema_text):
        return False
    reason = (
        "no value schema is registered"
        if schema_text is None
        else "its latest value schema is unusable"
    )
    log.warning("nothing of %s is consumed: %s", topic, reason)
    return True
