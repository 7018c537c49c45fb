"""Compact the hops of linked keys (see `linked_queues`) so that their count depends only on the number of moves.

A *run* is the sequence of events between two moves to or from a key. Within a run the key's queue is FIFO, so:

- An update matters only if it is the run's last update or delete; otherwise a later change supersedes it.
- Deletes can be batched into two *bursts*: one where deletes exceed arrivals the most, and one at the last delete.
  This preserves the number of deletes that encounter an empty queue.
- A move shifts the queue head by at most one document. For a key with `m` moves, a document more than `m` positions
  inside the range a burst would delete without moves is guaranteed to be deleted by it, and one more than `m` positions
  beyond all bursts is unreachable. Neither needs a hop, nor does the delete that removes the former.

At most `O(m * m)` hops remain per key, regardless of its number of creates, updates and deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import last_where, record_position, start_of_log
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.envelopes import union_by_name
from rowrelay.operators.numbering import number_rows_per_key
from rowrelay.operators.skew import lookup
from rowrelay.operators.timelines import (
    previous_max,
    previous_non_null,
    scan_timelines,
    total,
)
from rowrelay.storage import stage

_ARRIVAL, _DELETE, _UPDATE, _MOVE = range(4)


def compact_hops(hops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return compacted hops, equivalent for the documents they retain, and the last hops of other deleted documents."""
    is_move = F.col("source") != F.col("target")
    is_arrival = F.col("source").isNull()
    is_stored = record_position() == F.struct(*start_of_log())
    event_type = (
        F.when(is_arrival, _ARRIVAL)
        .when(F.col("target").isNull(), _DELETE)
        .when(is_move, _MOVE)
        .otherwise(_UPDATE)
    )
    row_key = F.explode(
        F.array_distinct(F.array_compact(F.array("source", "target")))
    ).alias("row_key")
    events = hops.select("leader", *POSITION_COLUMNS, event_type.alias("kind"), row_key)
    count_exprs = [
        F.count_if(is_stored).alias("stored"),
        (F.count_if(F.col("kind") == _MOVE) + 1).alias("margin"),
    ]
    key_stats = stage(events.groupBy("row_key").agg(*count_exprs))

    runs = stage(_summarize_runs(events.filter(~is_stored)))
    bursts = stage(_summarize_bursts(runs, key_stats))
    arrivals = stage(
        _match_arrivals_to_bursts(
            hops.filter(is_arrival).withColumnRenamed("target", "row_key"),
            bursts,
            key_stats,
        )
    )

    deletes = bursts.selectExpr(
        "leader",
        *POSITION_COLUMNS,
        "row_key AS source",
        "explode(array_repeat(0, hops))",
    )
    updates = runs.filter("last_update IS NOT NULL").selectExpr(
        "leader", "last_update.*", "row_key AS source", "row_key AS target"
    )
    reachable = arrivals.filter("taken_at IS NULL").withColumnRenamed(
        "row_key", "target"
    )
    compacted = union_by_name(hops.filter(is_move), deletes, updates, reachable).select(
        *hops.columns
    )
    return compacted, arrivals.filter("taken_at IS NOT NULL").select(
        "doc", "taken_at.*"
    )


def _summarize_runs(events: DataFrame) -> DataFrame:
    """Return each run's `peak` and `last` deletes, both with the key's running counts, and its `last_update`."""
    is_delete = F.col("kind") == _DELETE
    measures = {
        "run": total(F.col("kind") == _MOVE),
        "deletes": total(is_delete),
        "arrivals": total(F.col("kind") == _ARRIVAL),
    }
    running_counts = scan_timelines(events, ["row_key"], POSITION_COLUMNS, measures)
    excess_deletes = F.expr("deletes + 1 - arrivals AS lead")
    delete_stats = F.struct(
        *POSITION_COLUMNS, F.expr("deletes + 1 AS deletes"), excess_deletes
    )
    update_position = F.when(F.col("kind") == _UPDATE, record_position())
    return running_counts.groupBy("leader", "row_key", "run").agg(
        F.max_by(
            delete_stats, F.when(is_delete, F.struct(excess_deletes, *POSITION_COLUMNS))
        ).alias("peak"),
        last_where(delete_stats, is_delete).alias("last"),
        last_where(update_position, F.col("kind").isin(_DELETE, _UPDATE)).alias(
            "last_update"
        ),
    )


def _summarize_bursts(runs: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Return each burst's resulting `head` ignoring moves, guaranteed delete range and count of retained delete `hops`."""
    burst_ends = runs.filter("last IS NOT NULL").select(
        "leader", "row_key", F.inline(F.array("peak", "last"))
    )
    measures = {
        "earlier_deletes": previous_non_null(F.col("deletes")),
        "earlier_lead": previous_max(F.col("lead")),
    }
    bursts = lookup(
        scan_timelines(burst_ends, ["row_key"], POSITION_COLUMNS, measures),
        key_stats,
        ["row_key"],
        "inner",
        weigh=runs,
    )
    return bursts.selectExpr(
        "leader",
        "row_key",
        *POSITION_COLUMNS,
        "margin",
        "deletes - greatest(lead - stored, earlier_lead - stored, 0) AS head",
        "zeroifnull(earlier_deletes) - greatest(earlier_lead - stored, 0) + margin AS sure_from",
        "greatest(head - margin, sure_from) AS sure_until",
        # Deletes beyond this cap are guaranteed to encounter an empty queue.
        "int(least(deletes - zeroifnull(earlier_deletes) - (sure_until - sure_from), 4 * margin)) AS hops",
    )


def _match_arrivals_to_bursts(
    arrivals: DataFrame, bursts: DataFrame, key_stats: DataFrame
) -> DataFrame:
    """Return reachable arrivals, with `taken_at` set to the position of the burst guaranteed to delete each, if any."""
    queue_heads = bursts.groupBy("row_key").agg(F.max("head").alias("head"))
    rank_limits = key_stats.join(queue_heads, "row_key", "left").selectExpr(
        "row_key", "zeroifnull(head) + margin AS reach"
    )
    ranked = lookup(
        number_rows_per_key(arrivals, "row_key", ["doc"], "place"),
        rank_limits,
        ["row_key"],
        weigh=arrivals,
    )
    range_info = F.struct("sure_until", record_position().alias("at")).alias("sure")
    delete_ranges = bursts.filter("sure_until > sure_from").select(
        "row_key", F.col("sure_from").alias("place"), range_info
    )
    timeline = stage(
        union_by_name(ranked.filter("place < reach"), delete_ranges).withColumn(
            "is_document", F.isnull("sure")
        )
    )
    matched = scan_timelines(
        timeline,
        ["row_key"],
        ["place"],
        {"stretch": previous_non_null(F.col("sure"))},
        ["is_document"],
    )
    delete_position = F.expr(
        "if(place < stretch.sure_until, stretch.at, NULL) AS taken_at"
    )
    return matched.filter("is_document").select(*arrivals.columns, delete_position)
