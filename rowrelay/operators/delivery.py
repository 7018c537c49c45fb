"""Reconcile the offset ranges consumed by sinks with the records retained in the topics.

Ranges may be huge, empty or overlap any number of times, so records are never joined directly to the ranges that
contain them. Instead, record offsets are packed into bitmaps and ranges are reduced to their endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.bitmaps import mask_below, pack_bits, explode_bits, word_index
from rowrelay.functions.changes import CREATE, DELETE, UPDATE
from rowrelay.model import RECORD_ID_COLUMNS, TEXT, TOPIC_PARTITION_COLUMNS, struct_of
from rowrelay.operators.decode import decode_with_latest
from rowrelay.operators.envelopes import union_by_name
from rowrelay.operators.ranges import add_covering_range_min_max, join_disjoint_ranges
from rowrelay.operators.skew import lookup
from rowrelay.operators.timelines import previous_non_null, scan_timelines, total
from rowrelay.storage import stage, stage_if_large

_CONSUMER_KEYS = ("sink", *TOPIC_PARTITION_COLUMNS)
_MIN_OFFSET = -(2**63)

# Maps each count column of `batch_row_counts` to the predicate that a record must satisfy.
_COUNT_CONDITIONS = {
    "records": "is_record",
    "received": "op <> ''",
    "creates": f"op = '{CREATE}'",
    "updates": f"op = '{UPDATE}'",
    "deletes": f"op = '{DELETE}'",
}


def committed_offsets(checkpoints: DataFrame) -> DataFrame:
    """Return each sink's `committed_offset` for each partition that it has read; null if no batch has committed."""
    committed_offset = "max_by(end_offset, if(committed_at IS NULL, NULL, batch_id)) AS committed_offset"
    return checkpoints.groupBy(*_CONSUMER_KEYS).agg(F.expr(committed_offset))


def pending_records(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the records that each `sink` would read after a restart, even if its committed offset no longer exists."""
    return (
        _join_committed_offsets(records, checkpoints)
        .filter("is_pending")
        .select("sink", *records.columns)
        .distinct()
    )


def sink_lag(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute consumer lag per sink and partition: the count and oldest timestamp of retained, pending records."""
    with_offsets = _join_committed_offsets(
        records.select(*RECORD_ID_COLUMNS, "msg_ts"), checkpoints
    )
    bitmaps = with_offsets.groupBy(
        *_CONSUMER_KEYS, "committed_offset", word_index("offset_no")
    ).agg(
        F.expr("max(offset_no) AS last_offset"),
        pack_bits("offset_no", "is_pending").alias("pending"),
        F.expr("min(if(is_pending, msg_ts, NULL)) AS oldest"),
    )
    return bitmaps.groupBy(*_CONSUMER_KEYS, "committed_offset").agg(
        F.expr("max(last_offset) + 1 AS log_end"),
        F.expr("sum(bit_count(pending)) AS pending"),
        F.expr("min(oldest) AS oldest_pending"),
    )


def _join_committed_offsets(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Join each record to every sink of its topic, adding the sink's `committed_offset` and an `is_pending` flag."""
    offsets = stage_if_large(committed_offsets(checkpoints))
    per_sink = lookup(
        records, offsets.select("sink", "topic").distinct(), ["topic"], "inner"
    )
    with_offsets = lookup(per_sink, offsets, _CONSUMER_KEYS)
    return with_offsets.withColumn(
        "is_pending",
        F.expr("committed_offset IS NULL OR offset_no >= committed_offset"),
    )


def batch_row_counts(
    records: DataFrame, versions: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Count the records in each sink's batches, in total and by operation.

    A range's count is the difference between the prefix sums at its end and start, so only those two are needed.
    """
    topics = stage_if_large(checkpoints.select("topic").distinct())
    topic_records = lookup(
        records.select(*RECORD_ID_COLUMNS, "msg_value"), topics, ["topic"], "left_semi"
    )
    ops = decode_with_latest(topic_records, versions, struct_of(op=TEXT)).selectExpr(
        *RECORD_ID_COLUMNS, "envelope.op", "true AS is_record"
    )
    endpoints_expr = "stack(2, start_offset, -1, greatest(start_offset, end_offset), 1) AS (offset_no, sign)"
    endpoints = checkpoints.selectExpr(
        "sink", "batch_id", *TOPIC_PARTITION_COLUMNS, endpoints_expr
    )

    # Endpoints set no bits; they are included so that each has a bitmap word to join to.
    bitmaps = union_by_name(ops, endpoints.select(*RECORD_ID_COLUMNS)).groupBy(
        *TOPIC_PARTITION_COLUMNS, word_index("offset_no")
    )
    bitmaps = stage_if_large(
        bitmaps.agg(
            *(
                pack_bits("offset_no", condition).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
    )
    prefix_sums = {
        f"earlier_{name}": total(F.bit_count(name)) for name in _COUNT_CONDITIONS
    }
    bitmaps = scan_timelines(bitmaps, TOPIC_PARTITION_COLUMNS, ["word_no"], prefix_sums)

    joined = lookup(
        endpoints.select("*", word_index("offset_no")),
        bitmaps,
        [*TOPIC_PARTITION_COLUMNS, "word_no"],
        "inner",
    )
    counts = (
        F.expr(f"sum(sign * (earlier_{name} + bit_count({name} & below))) AS {name}")
        for name in _COUNT_CONDITIONS
    )
    return (
        joined.withColumn("below", mask_below("offset_no"))
        .groupBy("sink", "batch_id")
        .agg(*counts)
    )


def delivery_faults(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Find the records below a sink's highest committed offset that it skipped or committed more than once."""
    committed = checkpoints.filter("committed_at IS NOT NULL")
    ranges = committed.selectExpr(
        *_CONSUMER_KEYS, "batch_id", "start_offset AS low", "end_offset AS high"
    )
    intervals = stage(_split_offset_ranges(ranges).filter("deliveries <> 1"))
    redelivered = add_covering_range_min_max(
        intervals.filter("deliveries > 1"),
        "first_offset",
        ranges,
        _CONSUMER_KEYS,
        "batch_id",
    )
    faults = stage(union_by_name(redelivered, intervals.filter("deliveries = 0")))

    bitmaps = records.groupBy(*TOPIC_PARTITION_COLUMNS, word_index("offset_no")).agg(
        pack_bits("offset_no").alias("bits")
    )
    word_ranges = faults.withColumns(
        {"low": word_index("first_offset"), "high": word_index("end_offset") + 1}
    )
    joined = join_disjoint_ranges(
        stage_if_large(bitmaps), "word_no", word_ranges, TOPIC_PARTITION_COLUMNS
    )
    interval_mask = mask_below("end_offset").bitwiseXOR(mask_below("first_offset"))
    return joined.withColumn("bits", interval_mask.bitwiseAND(F.col("bits"))).select(
        *_CONSUMER_KEYS,
        explode_bits("bits").alias("offset_no"),
        "deliveries",
        F.col("least").alias("first_batch"),
        F.col("greatest").alias("last_batch"),
    )


def _split_offset_ranges(ranges: DataFrame) -> DataFrame:
    """Split the offsets below each consumer's highest end offset into disjoint intervals at every range boundary.

    Each interval spans [`first_offset`, `end_offset`), and `deliveries` is the number of ranges that cover it.
    """
    endpoints_expr = "stack(2, least(low, high), 1, high, -1) AS (end_offset, step)"
    endpoints = (
        ranges.selectExpr(*_CONSUMER_KEYS, endpoints_expr)
        .groupBy(*_CONSUMER_KEYS, "end_offset")
        .agg(F.sum("step").alias("step"))
    )
    measures = {
        "first_offset": previous_non_null(F.col("end_offset")),
        "deliveries": total(F.col("step")),
    }
    intervals = scan_timelines(
        endpoints, _CONSUMER_KEYS, ["end_offset"], measures, weigh=ranges
    )
    return intervals.drop("step").withColumn(
        "first_offset", F.coalesce("first_offset", F.lit(_MIN_OFFSET))
    )
