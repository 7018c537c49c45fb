"""Detect reads for which a replica fed by a topic would have returned a stale row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import explode_affected_keys
from rowrelay.functions.clock import floor_div
from rowrelay.operators.crud import READ, route_requests
from rowrelay.operators.envelopes import (
    complete_changes,
    filter_operation,
    union_by_name,
)
from rowrelay.operators.timelines import previous_max, scan_timelines

# Epoch milliseconds beyond this value overflow a timestamp.
_MAX_TIMESTAMP_MS = 2**63 // 1000


def detect_stale_reads(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each read with its row's latest commit time in the source and in the replica, and a `stale` flag.

    A change is visible in the source once committed, and in the replica once it is also published. Both events are
    merged with the reads into one timeline per row, so each read only compares two running maxima. This avoids
    joining every read of a hot key to each of its changes.
    """
    read_requests = filter_operation(route_requests(requests), READ)
    reads = read_requests.select(
        "row_key", F.unix_micros("received_at").alias("at"), "request_id"
    )

    commits = (
        complete_changes(changes)
        .filter("source.ts_ms IS NOT NULL")
        .select("source.ts_ms", "msg_ts", explode_affected_keys())
    )
    commit_us = (
        f"1000 * greatest(least(ts_ms, {_MAX_TIMESTAMP_MS}), -{_MAX_TIMESTAMP_MS})"
    )
    visibility_expr = f"stack(2, {commit_us}, NULL, greatest({commit_us}, unix_micros(msg_ts)), ts_ms) AS (at, sent_ms)"
    grouped = commits.selectExpr("row_key", "ts_ms", visibility_expr).groupBy(
        "row_key", "at"
    )
    latest_commits = grouped.agg(
        F.max("ts_ms").alias("ts_ms"), F.max("sent_ms").alias("sent_ms")
    )

    order_cols = {
        "at_ms": floor_div(F.col("at"), 1000),
        "is_read": F.isnotnull("request_id"),
    }
    events = union_by_name(latest_commits, reads).withColumns(order_cols)
    measures = {
        "source_ms": previous_max(F.col("ts_ms")),
        "replica_ms": previous_max(F.col("sent_ms")),
    }
    event_keys = commits.select("row_key").union(reads.select("row_key"))
    scanned = scan_timelines(
        events,
        ["row_key"],
        ["at_ms"],
        measures,
        ["at", "is_read", "request_id"],
        event_keys,
    )
    is_stale = "NOT source_ms <=> replica_ms AS stale"
    return scanned.filter("is_read").selectExpr(
        "request_id", "row_key AS id", "source_ms", "replica_ms", is_stale
    )
