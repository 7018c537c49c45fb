"""Raw topic log maintenance: previews, compaction, and checks for problems that would break replication.

Topic partitions can be arbitrarily skewed, so nothing here sorts or groups a whole partition in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.bitmaps import word_index
from rowrelay.functions.changes import DELETE, KNOWN_OPS, is_complete
from rowrelay.functions.wire import (
    HEADER_BYTES,
    bytes_to_uint_string,
    has_magic,
    schema_id_bytes,
    strip_wire_header,
)
from rowrelay.model import (
    LONG,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
    TEXT,
    TOPIC_PARTITION_COLUMNS,
    change_schema,
    struct_of,
)
from rowrelay.operators.decode import decode_with_latest, decode_with_writer
from rowrelay.operators.envelopes import flatten_envelope
from rowrelay.operators.timelines import previous_non_null, scan_timelines
from rowrelay.storage import stage_if_large

_KEY_IN_PARTITION = (*TOPIC_PARTITION_COLUMNS, "msg_key")


def preview(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` records of one topic in log order.

    These records fall within the first `limit` words of the offset bitmap. Filtering on the last offset in those
    words lets the scan that reads keys and values skip the rest of the topic.
    """
    bitmap_words = records.groupBy("partition_no", word_index("offset_no")).agg(
        F.max("offset_no").alias("offset_no")
    )
    first_words = bitmap_words.orderBy(*POSITION_COLUMNS).take(limit)
    if first_words:
        partition, _, offset = first_words[-1]
        records = records.filter(
            f"partition_no < {partition} OR partition_no = {partition} AND offset_no <= {offset}"
        )
    return records.distinct().orderBy(*POSITION_COLUMNS).limit(limit)


def split_frames(records: DataFrame) -> DataFrame:
    """Split each record's key and value into a decimal schema id and a hex payload, without validating or decoding."""
    frame_cols = []
    for part in ("key", "value"):
        frame_cols.append(
            bytes_to_uint_string(schema_id_bytes(f"msg_{part}")).alias(
                f"{part}_schema_id"
            )
        )
        frame_cols.append(
            F.hex(strip_wire_header(f"msg_{part}")).alias(f"{part}_payload_hex")
        )
    return (
        records.select(*RECORD_ID_COLUMNS, "msg_key", "msg_value")
        .distinct()
        .select(*RECORD_ID_COLUMNS, *frame_cols)
    )


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per key and partition, unless it is a tombstone. Records with null keys are dropped."""
    non_key_fields = F.struct(*records.drop(*_KEY_IN_PARTITION).columns)
    keyed = records.filter("msg_key IS NOT NULL")
    latest = keyed.groupBy(*_KEY_IN_PARTITION).agg(
        F.max_by(non_key_fields, "offset_no").alias("last")
    )
    return (
        flatten_envelope(latest, "last")
        .filter("msg_value IS NOT NULL")
        .select(*records.columns)
    )


def check_record_keys(
    records: DataFrame, versions: DataFrame, key: str = "id"
) -> DataFrame:
    """Compare the id in each record's key with the row id in its value."""
    key_schema = struct_of(**{key: LONG})
    decoded = decode_with_latest(
        records, versions, struct_of(before=key_schema, after=key_schema), key_schema
    )
    row_id = f"coalesce(envelope.after.`{key}`, envelope.before.`{key}`) AS row_id"
    status = """CASE WHEN no_key THEN 'no_key' WHEN key_id IS NULL THEN 'bad_key' WHEN row_id IS NULL THEN 'no_row'
                     WHEN key_id <> row_id THEN 'mismatch' ELSE 'ok' END AS status"""
    ids = decoded.selectExpr(
        *RECORD_ID_COLUMNS,
        f"key.`{key}` AS key_id",
        row_id,
        "msg_key IS NULL AS no_key",
    ).distinct()
    return ids.selectExpr(*RECORD_ID_COLUMNS, "key_id", "row_id", status)


def find_bad_records(
    records: DataFrame, versions: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the raw records that replication would drop or fail on, each with the first matching `reason`."""
    non_tombstones = records.filter("msg_value IS NOT NULL")
    decoded = decode_with_writer(
        non_tombstones, versions, change_schema(struct_of(**{key: TEXT}))
    ).select("*", "envelope.*")
    reason = (
        F.when(F.length("msg_value") < HEADER_BYTES, "short_frame")
        .when(~has_magic("msg_value"), "bad_magic")
        .when(F.col("writer_version").isNull(), "unknown_schema")
        .when(F.col("envelope").isNull(), "undecodable")
        .when(F.col("op").isNull() | ~F.col("op").isin(*KNOWN_OPS), "unknown_op")
        .when(~is_complete(key, KNOWN_OPS), "missing_image")
    )
    return (
        decoded.select(*records.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def unpaired_deletes(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Find, per key, deletes not directly followed by a tombstone and tombstones not directly preceded by a delete.

    Deletes and tombstones are grouped by offset, with each tombstone using the offset of the delete directly
    before it, if there is one. Groups with two entries are valid pairs.
    """
    keyed = records.filter("msg_key IS NOT NULL")
    flagged = decode_with_latest(keyed, versions, struct_of(op=TEXT)).selectExpr(
        *RECORD_ID_COLUMNS,
        "msg_key",
        "msg_value IS NULL AS is_tombstone",
        f"envelope.op <=> '{DELETE}' AS is_delete",
    )
    measures = {"prior": previous_non_null(F.struct("offset_no", "is_delete"))}
    scanned = scan_timelines(
        flagged, _KEY_IN_PARTITION, ["offset_no"], measures, weigh=keyed
    )
    candidates = scanned.filter("is_delete OR is_tombstone")
    pair_offset = F.expr(
        "if(is_tombstone AND prior.is_delete, prior.offset_no, offset_no) AS offset_no"
    )
    pair_counts = candidates.groupBy(*_KEY_IN_PARTITION, pair_offset).agg(
        F.count("*").alias("entries"), F.max("is_delete").alias("is_delete")
    )
    problem = "if(is_delete, 'no_tombstone', 'no_delete') AS problem"
    return pair_counts.filter("entries = 1").selectExpr(
        *RECORD_ID_COLUMNS, "hex(msg_key) AS key_hex", problem
    )


def keys_across_partitions(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions, with each key's main partition and the record count outside it."""
    keyed = (
        records.filter("msg_key IS NOT NULL")
        .select(*RECORD_ID_COLUMNS, "msg_key")
        .distinct()
    )
    partition_counts = keyed.groupBy(*_KEY_IN_PARTITION).count()
    key_stats = partition_counts.groupBy("topic", "msg_key").agg(
        F.count("*").alias("partition_count"),
        F.sum("count").alias("records"),
        F.min(F.struct(-F.col("count"), "partition_no")).partition_no.alias(
            "main_partition"
        ),
        (F.sum("count") - F.max("count")).alias("stray_records"),
    )
    return key_stats.filter("partition_count > 1").selectExpr(
        "topic", "hex(msg_key) AS key_hex", *key_stats.columns[2:]
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between retained records in each partition.

    Each record emits two boundaries (`seam`), at its offset and at the next one. An aggregation finds the few
    boundaries with a record on only one side, so only those need sorting.
    """
    boundary_expr = "stack(2, offset_no, NULL, msg_ts, try_add(offset_no, 1), msg_ts, NULL) AS (seam, ts_before, ts_after)"
    boundaries = records.selectExpr(*TOPIC_PARTITION_COLUMNS, boundary_expr).groupBy(
        *TOPIC_PARTITION_COLUMNS, "seam"
    )
    boundaries = boundaries.agg(
        F.max("ts_before").alias("ts_before"), F.max("ts_after").alias("ts_after")
    )
    range_bounds = stage_if_large(
        boundaries.filter(
            "seam IS NOT NULL AND (ts_before IS NULL OR ts_after IS NULL)"
        )
    )
    scanned = scan_timelines(
        range_bounds,
        TOPIC_PARTITION_COLUMNS,
        ["seam"],
        {"opening": previous_non_null(F.struct("seam", "ts_before"))},
    )
    return scanned.filter("opening.ts_before IS NOT NULL").selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "opening.seam AS first_missing",
        "seam - 1 AS last_missing",
        "seam - opening.seam AS missing",
        "opening.ts_before",
        "ts_after",
    )


def rewind_positions(records: DataFrame, since_ms: int) -> DataFrame:
    """Return the `start_offset` to seek to in each partition to reread all records sent at or after `since_ms`.

    Timestamps may be out of order, so this is the lowest matching offset, or `log_end` if no record matches.
    """
    in_time_range = F.unix_millis("msg_ts") >= since_ms
    log_end = F.max("offset_no") + 1
    start_offset = F.coalesce(F.min(F.when(in_time_range, F.col("offset_no"))), log_end)
    return records.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        start_offset.alias("start_offset"), log_end.alias("log_end")
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Report each partition's size, offset range, distinct key count and most frequent key."""
    sizes = records.select(
        *RECORD_ID_COLUMNS, "msg_key", F.length("msg_value").alias("size")
    ).distinct()
    key_stats = sizes.groupBy(*_KEY_IN_PARTITION).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("size").isNull()).alias("tombstones"),
        F.sum(F.zeroifnull("size")).alias("value_bytes"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )
    top_key = F.min(
        F.when(
            F.col("msg_key").isNotNull(),
            F.struct(-F.col("records"), "msg_key", "records"),
        )
    )
    return key_stats.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("records", "tombstones", "value_bytes")),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.count("msg_key").alias("distinct_keys"),
        F.hex(top_key.msg_key).alias("top_key_hex"),
        F.coalesce(top_key.records, F.lit(0)).alias("top_key_records"),
    )
