"""Rewrite synthetic tables with boundary values: negative and very large numbers, pre-epoch timestamps, unusual names."""

from datetime import timedelta

# Maps each partition to (new partition number, offset shift).
PARTITIONS = {0: (-3, -70), 1: (2**31 - 1, 2**62), 4: (4, -(2**40)), 10: (10, 0)}
# 2**53 and 2**53 + 1 collide if cast to double.
KEYS = {-130: -(2**63), 64: 2**53, 100: 2**53 + 1, 250: 2**63 - 1000}
TOPICS = {"no schema": "", "007": "A/b=c%20 *"}
# The last two prefixes sort in opposite orders in UTF-8 and UTF-16.
DOC_ID_PREFIXES = ["", "Z", "é", "￿", "\U0001f600"]


def rekeyed(row):
    return row and row | {"id": KEYS.get(row["id"], row["id"])}


def remap_position(row, *offset_columns):
    partition, shift = PARTITIONS[row["partition_no"]]
    return (
        row
        | {"partition_no": partition}
        | {name: row[name] + shift for name in offset_columns}
    )


def to_extreme_change(change):
    offset = change["offset_no"]
    source = change["source"]
    commit_time_override = {0: {"ts_ms": None}, 1: {"ts_ms": -5}}.get(offset % 13, {})
    return remap_position(change, "offset_no") | {
        "before": rekeyed(change["before"]),
        "after": rekeyed(change["after"]),
        "source": source and source | commit_time_override,
        "msg_ts": change["msg_ts"] - timedelta(days=0 if offset % 11 else 20_440),
    }


def to_extreme_tables(tables):
    records = (
        remap_position(record, "offset_no") for record in tables["topic_records"]
    )
    checkpoints = (
        remap_position(row, "start_offset", "end_offset")
        for row in tables["sink_checkpoints"]
    )
    documents = enumerate(map(rekeyed, tables["replica_docs"]))
    return tables | {
        "topic_records": [
            record | {"topic": TOPICS.get(record["topic"], record["topic"])}
            for record in records
        ],
        "change_events": [
            to_extreme_change(change) for change in tables["change_events"]
        ],
        "source_rows": [rekeyed(row) for row in tables["source_rows"]],
        "replica_rows": [rekeyed(row) for row in tables["replica_rows"]],
        "replica_docs": [
            row | {"doc_id": DOC_ID_PREFIXES[i % 5] + row["doc_id"][:i]}
            for i, row in documents
        ],
        "sink_checkpoints": [
            row | {"batch_id": row["batch_id"] - 3} for row in checkpoints
        ],
    }
