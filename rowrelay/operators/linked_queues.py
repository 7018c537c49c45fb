"""Resolve the last change that matches each document, within groups of keys linked by key changes (moves).

A moved document keeps its rank in the queue of its new key, so which document a later change matches depends on
every earlier move in the group. Groups are independent, and each is processed in log order by a single task that
reads only keys and positions. A group with more than `TASK_ROWS` operations is first compacted in parallel to a size
that depends only on its moves (`queue_runs`). If it is still too large, it is processed in rounds of `TASK_ROWS`.

A *hop* is one queue operation in the group `leader`, at a log position. It dequeues the lowest document from the key
`source`, or supplies its own `doc` if that is null. It enqueues the document at `target`, or deletes it if that is null.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rowrelay.functions.changes import record_position, start_of_log
from rowrelay.functions.queues import serve_queues
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.numbering import number_rows_per_key
from rowrelay.operators.queue_runs import compact_hops
from rowrelay.operators.skew import lookup
from rowrelay.session import TASK_ROWS, get_size_setting
from rowrelay.storage import stage, stage_and_count

_HOP_COLUMNS = ("leader", *POSITION_COLUMNS, "source", "target", "doc")
_LAST_HOP_COLUMNS = ("doc", *POSITION_COLUMNS, "target")


def resolve_last_hops(hops: DataFrame, hop_count: int) -> DataFrame:
    """Return the position and `target` of the last hop for each `doc`, given `hop_count` staged, distinct hops.

    A document that is never dequeued may be omitted, and a deleted one may be attributed to another delete of its key.
    """
    small_groups, oversized = _split_groups_by_size(
        hops.select(*_HOP_COLUMNS), hop_count
    )
    if oversized is None:
        return _serve(small_groups)
    compacted, deleted = compact_hops(stage(oversized))
    small_compacted, still_oversized = _split_groups_by_size(
        *stage_and_count(compacted)
    )
    last_hops = _serve(small_groups.unionByName(small_compacted)).unionByName(
        deleted, allowMissingColumns=True
    )
    return (
        last_hops
        if still_oversized is None
        else last_hops.unionByName(_process_hops_in_rounds(still_oversized))
    )


def _split_groups_by_size(
    hops: DataFrame, hop_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split hops into groups that fit in one task and oversized groups (`None` if there are none)."""
    max_task_rows = get_size_setting(hops.sparkSession, TASK_ROWS)
    if hop_count <= max_task_rows:
        return hops, None
    oversized, oversized_count = stage_and_count(
        hops.groupBy("leader")
        .count()
        .where(F.col("count") > max_task_rows)
        .select("leader")
    )
    if not oversized_count:
        return hops, None
    return lookup(hops, oversized, ["leader"], "left_anti"), lookup(
        hops, oversized, ["leader"], "left_semi"
    )


def _serve(hops: DataFrame) -> DataFrame:
    output_schema = hops.select(*_LAST_HOP_COLUMNS).schema.toNullable()
    sorted_hops = (
        hops.select(*_HOP_COLUMNS)
        .repartition("leader")
        .sortWithinPartitions("leader", *POSITION_COLUMNS)
    )
    return sorted_hops.mapInArrow(
        partial(serve_queues, to_arrow_schema(output_schema)), output_schema
    )


def _process_hops_in_rounds(hops: DataFrame) -> DataFrame:
    """Process each group `TASK_ROWS` hops at a time, staging queue state as tables of last hops between rounds.

    Each round writes only the affected documents, as a new layer. Layers of similar size are merged, which keeps
    the layer count low and rewrites each document a logarithmic number of times.
    """
    numbered_hops = number_rows_per_key(
        stage(hops.where(_is_from_log())), "leader", POSITION_COLUMNS, "turn"
    )
    round_expr = F.expr(f"turn div {get_size_setting(hops.sparkSession, TASK_ROWS)}")
    numbered_hops = stage(
        numbered_hops.withColumn("wave", round_expr), partition_by=["wave"]
    )
    layers = [stage_and_count(hops.where(~_is_from_log()).select(*_LAST_HOP_COLUMNS))]
    for round_index in range(numbered_hops.agg(F.max("wave") + 1).first()[0] or 0):
        round_hops = numbered_hops.where(F.col("wave") == round_index)
        round_input = round_hops.unionByName(
            _get_reachable_documents(_merge_layers(layers), round_hops),
            allowMissingColumns=True,
        )
        layers.append(stage_and_count(_serve(round_input).where(_is_from_log())))
        while len(layers) > 1 and layers[-2][1] <= 2 * layers[-1][1]:
            layers[-2:] = [stage_and_count(_merge_layers(layers[-2:]))]
    return _merge_layers(layers)


def _merge_layers(layers: list[tuple[DataFrame, int]]) -> DataFrame:
    """Merge the layers, keeping each document's row from the latest layer that contains it."""
    layer_dfs = (df for df, _ in layers)
    return reduce(
        lambda older, newer: older.join(newer, "doc", "left_anti").unionByName(newer),
        layer_dfs,
    )


def _is_from_log() -> Column:
    return record_position() != F.struct(*start_of_log())


def _get_reachable_documents(
    queue_state: DataFrame, round_hops: DataFrame
) -> DataFrame:
    """Return enqueue hops for the documents a round can reach: n hops from a key reach only its first n documents."""
    dequeue_counts = (
        round_hops.where("source IS NOT NULL")
        .groupBy("leader", F.col("source").alias("target"))
        .count()
    )
    ranked_docs = number_rows_per_key(
        lookup(queue_state, dequeue_counts, ["target"], "inner"),
        "target",
        ["doc"],
        "ahead",
    )
    return ranked_docs.where(F.col("ahead") < F.col("count")).select(
        "leader", *start_of_log(), "target", "doc"
    )
