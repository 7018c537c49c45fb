"""Helpers for loading a data folder into Python objects and comparing results as multisets."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import cached_property

import duckdb
import pyarrow.parquet as pq

from rowrelay.sources.tables import SCHEMAS
from tests.support import avro

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def position(record):
    return record["partition_no"], record["offset_no"]


def in_log_order(records):
    deduplicated = {
        (record.get("topic"), *position(record)): record for record in records
    }
    return [deduplicated[key] for key in sorted(deduplicated)]


class DataFolder:
    def __init__(self, path):
        self.path = str(path)

    def table(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    @cached_property
    def records(self):
        return in_log_order(self.table("topic_records"))

    @cached_property
    def changes(self):
        return in_log_order(self.table("change_events"))

    @cached_property
    def requests(self):
        return sorted(
            self.table("api_requests"), key=lambda request: request["request_id"]
        )

    @cached_property
    def subjects(self):
        subjects = {}
        for version in sorted(
            self.table("schema_versions"), key=lambda version: version["version"]
        ):
            subjects.setdefault(version["subject"], []).append(version)
        return subjects

    def latest(self, subject):
        return self.subjects.get(subject, [{"schema_text": None}])[-1]

    def writer(self, record):
        """Return the writer schema version matching the schema ID in the record's frame header, or None."""
        header = (record["msg_value"] or b"")[:5]
        versions = self.subjects.get(record["topic"] + "-value", [])
        return next(
            (
                v
                for v in reversed(versions)
                if header == b"\0" + v["schema_id"].to_bytes(4, "big")
            ),
            None,
        )

    def decoded(self, record, version=None):
        """Decode the record's envelope with schema `version` (default: latest). Return None if null or undecodable."""
        version = version or self.latest(record["topic"] + "-value")
        return (
            None
            if record["msg_value"] is None
            else avro.decode(version["schema_text"], record["msg_value"][5:])
        )

    def topic_changes(self, topic):
        envelopes = (
            (record, self.decoded(record))
            for record in self.records
            if record["topic"] == topic
        )
        return [record | envelope for record, envelope in envelopes if envelope]

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{self.path}/{name}.parquet'"
                )
            return connection.sql(query).to_arrow_table().to_pylist()


def rows_of(df):
    return df.toArrow().to_pylist()


def comparable(value):
    if isinstance(value, dict):
        return tuple(sorted((name, comparable(item)) for name, item in value.items()))
    if isinstance(value, list):
        return tuple(map(comparable, value))
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of rows matches the expected rows, ignoring order."""
    actual = actual if isinstance(actual, list) else rows_of(actual)
    actual = Counter(map(comparable, actual))
    expected = Counter(map(comparable, expected))
    surplus = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"
