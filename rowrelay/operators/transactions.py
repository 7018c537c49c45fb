"""Source transaction summaries and dependency analysis for parallel replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import UPDATE, explode_affected_keys
from rowrelay.functions.clock import utc_date
from rowrelay.operators.envelopes import (
    complete_changes,
    deduplicate_records,
    filter_operation,
)
from rowrelay.operators.graph import label_components
from rowrelay.operators.skew import lookup
from rowrelay.storage import stage


def transaction_summary(changes: DataFrame) -> DataFrame:
    """Summarize each source transaction's size, partition count and time range, and flag sequence gaps."""
    rank = F.col("transaction.data_collection_order").alias("rank")
    records = deduplicate_records(
        changes.filter("transaction.id IS NOT NULL"),
        "msg_ts",
        F.col("transaction.id").alias("transaction_id"),
        rank,
    )
    return records.groupBy("transaction_id").agg(
        F.expr("count(*) AS records"),
        F.expr("count(DISTINCT rank) AS changes"),
        F.expr(
            "coalesce(min(rank) <> 1 OR max(rank) <> count(DISTINCT rank), false) AS has_gap"
        ),
        F.expr("count(DISTINCT partition_no) AS partition_count"),
        F.expr("min(msg_ts) AS first_ts"),
        F.expr("max(msg_ts) AS last_ts"),
    )


def linked_key_groups(changes: DataFrame, key: str = "id") -> DataFrame:
    """Label each connected component of key updates with its minimum key, ignoring update direction and time."""
    edges = filter_operation(changes, UPDATE).select(
        F.col("before")[key].alias("a"), F.col("after")[key].alias("b")
    )
    return label_components(edges).withColumnRenamed("node", key)


def independent_transaction_groups(changes: DataFrame, key: str = "id") -> DataFrame:
    """Group each UTC day's transactions so that no two groups modify the same row.

    All transactions that modify a row are linked to the one with the lowest id. This star graph yields the same
    connected components as linking every pair, with only one edge per transaction and row.
    """
    affected_keys = complete_changes(changes, key).filter("transaction.id IS NOT NULL")
    affected_keys = affected_keys.select(
        F.concat_ws("/", utc_date("msg_ts"), "transaction.id").alias("node"),
        explode_affected_keys(key),
    )
    batch_date = F.substring_index("node", "/", 1).cast("date").alias("batch_date")
    affected_keys = stage(
        affected_keys.select("node", "row_key", batch_date).distinct()
    )
    hubs = affected_keys.groupBy("batch_date", "row_key").agg(
        F.min("node").alias("hub")
    )
    edges = lookup(affected_keys, hubs, ["batch_date", "row_key"], "inner").selectExpr(
        "node AS a", "hub AS b"
    )
    components = (
        affected_keys.select("node")
        .distinct()
        .join(label_components(edges), "node", "left")
    )
    return components.select(
        batch_date,
        F.expr("substr(node, instr(node, '/') + 1) AS transaction_id"),
        F.expr("substr(coalesce(group_id, node), instr(node, '/') + 1) AS group_id"),
        F.expr("coalesce(group_size, 1) AS group_size"),
    )
