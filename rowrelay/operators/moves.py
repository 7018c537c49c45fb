"""Replay changes where an update may change a row's key (a move) and applies to every row with the old key.

A row's history is a chain of *key intervals*. An interval starts when the row acquires a key (in the initial table,
by a create, or by a move) and ends at the next delete or move of that key. The links between intervals do not
depend on the table, so a single window finds them all, and pointer jumping resolves chains of any length.
In-place updates, which make up most of a log, are first reduced to the latest one per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import (
    DELETE,
    UPDATE,
    last_where,
    record_position,
    start_of_log,
    overlay_image,
)
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.envelopes import append_rows, extract_row_image, image_fields
from rowrelay.operators.graph import find_chain_ends
from rowrelay.operators.skew import lookup
from rowrelay.operators.timelines import scan_timelines, next_non_null
from rowrelay.storage import stage_and_count

# Event types for a key. The first three start an interval.
_INITIAL, _CREATED, _MOVED_IN, _LEFT, _OVERWRITTEN = range(5)


def replay_with_key_changes(
    target: DataFrame, edits: DataFrame, key: str, unique: bool
) -> DataFrame:
    """Apply `edits` to `target`. If the key is `unique`, a created or moved row replaces any row with that key."""
    fields = image_fields(edits)
    if unique and not set(target.columns) <= set(fields):
        raise ValueError(
            "moving rows of a table with a unique key needs images that hold all its columns"
        )
    existing_states, created_states = _resolve_final_states(edits, key)
    existing_rows = lookup(target, existing_states, [key]).filter(
        "_fate IS NULL OR _fate.image IS NOT NULL"
    )
    arrival_position = F.col("_fate.arrived").alias("_arrived")
    rows = append_rows(
        existing_rows.select(
            *overlay_image(target.columns, "_fate.image", fields), arrival_position
        ),
        created_states.filter("_fate.image IS NOT NULL").select(
            "_fate.image.*", arrival_position
        ),
    )
    if not unique:
        return rows.select(*target.columns)
    # A replaced row receives the same later changes as its replacement, so deduplication can wait until the end.
    latest_row = F.max_by(
        F.struct(*target.columns), F.coalesce("_arrived", F.struct(*start_of_log()))
    )
    return rows.groupBy(key).agg(latest_row.alias("_row")).select("_row.*")


def apply_key_updates(
    target: DataFrame, changes: DataFrame, key: str = "id"
) -> DataFrame:
    """Apply only the updates, including key changes, and record each row's original key in `origin_id`."""
    with_origin_id = target.select(F.col(key).alias("origin_id"), "*")
    return replay_with_key_changes(
        with_origin_id,
        extract_row_image(changes, key, [UPDATE], rekey=True),
        key,
        unique=False,
    )


def key_lineage(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Trace each row of a keyed table independently, returning its `final_id`, number of `moves` and `is_deleted`."""
    keys_only = changes.withColumns(
        {
            image_col: F.struct(F.col(image_col)[key].alias(key))
            for image_col in ("before", "after")
        }
    )
    final_states, _ = _resolve_final_states(
        extract_row_image(keys_only, key, [UPDATE, DELETE], rekey=True), key
    )
    return table.join(final_states, key, "left").selectExpr(
        f"`{key}` AS origin_id",
        f"coalesce(_fate.row_key, `{key}`) AS final_id",
        "coalesce(_moves, 0) AS moves",
        "_fate IS NOT NULL AND _fate.image IS NULL AS is_deleted",
    )


def _resolve_final_states(edits: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return `(key, _fate, _moves)` separately for the initial rows of each edited key and for created rows.

    `_fate` is the row's final state, taken from the last interval in its chain.
    """
    is_move = F.col("event") == _MOVED_IN
    is_link = is_move & F.col("next").isNotNull()
    intervals, link_count = stage_and_count(_build_key_intervals(edits, key), is_link)
    last_intervals = intervals.filter(is_move & ~is_link)
    chain_ends = find_chain_ends(intervals.filter(is_link), link_count)
    multi_move_chains = lookup(
        chain_ends, last_intervals.selectExpr("node AS end", "fate"), ["end"], "inner"
    )
    resolved_moves = multi_move_chains.selectExpr(
        "node AS next", "fate AS last_fate", "hops + 1 AS _moves"
    )
    resolved_moves = resolved_moves.union(
        last_intervals.selectExpr("node", "fate", "1L")
    )

    def get_final_states(start_event: int) -> DataFrame:
        chains = lookup(
            intervals.filter(F.col("event") == start_event), resolved_moves, ["next"]
        )
        return chains.selectExpr(
            f"fate.row_key AS `{key}`", "coalesce(last_fate, fate) AS _fate", "_moves"
        )

    return get_final_states(_INITIAL), get_final_states(_CREATED)


def _build_key_intervals(edits: DataFrame, key: str) -> DataFrame:
    """Return each interval with its start `event`. `node` and `next` identify the moves that start and end it, if any.

    `fate` is the final state of a row with no further moves: its `row_key`, the position at which it acquired
    that key (`arrived`) and its latest `image`, which is null if the row is deleted.
    """
    events, boundary_events = _events(edits, key)
    move_id = F.concat_ws(":", *POSITION_COLUMNS)
    departure = F.struct(F.when(F.col("image").isNotNull(), move_id).alias("next"))
    measures = {
        "departure": next_non_null(F.when(F.col("event") == _LEFT, departure)),
        "overwrite": next_non_null(
            F.when(F.col("event") == _OVERWRITTEN, F.col("image"))
        ),
    }
    intervals = scan_timelines(
        events, ["row_key"], POSITION_COLUMNS, measures, weigh=boundary_events
    ).filter(F.col("event") <= _MOVED_IN)
    latest_image = F.expr(
        "if(departure IS NULL, coalesce(overwrite, image), NULL) AS image"
    )
    final_state = F.struct(
        "row_key", record_position().alias("arrived"), latest_image
    ).alias("fate")
    return intervals.select(
        "event",
        F.when(F.col("event") == _MOVED_IN, move_id).alias("node"),
        "departure.next",
        final_state,
    )


def _events(edits: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return all events per `row_key` and, separately, the creates, moves and deletes, the only sources of skew."""
    new_key = F.col("image")[key]
    is_update_or_delete = F.col("op").isin(UPDATE, DELETE)
    is_in_place = (F.col("op") == UPDATE) & (new_key == F.col("row_key"))

    departure = F.struct("row_key", F.when(is_update_or_delete, _LEFT).alias("event"))
    arrival_event = F.when(F.col("op") == UPDATE, _MOVED_IN).when(
        ~is_update_or_delete, _CREATED
    )
    arrival = F.struct(new_key.alias("row_key"), arrival_event.alias("event"))
    exploded = edits.filter(~is_in_place).select(
        *POSITION_COLUMNS, "image", F.inline(F.array(departure, arrival))
    )
    boundary_events = exploded.filter("event IS NOT NULL")

    overwrite = F.struct(*POSITION_COLUMNS, "image", F.lit(_OVERWRITTEN).alias("event"))
    null_image = F.lit(None).cast(edits.schema["image"].dataType).alias("image")
    initial = F.struct(*start_of_log(), null_image, F.lit(_INITIAL).alias("event"))
    per_key_events = (
        edits.filter(is_update_or_delete)
        .groupBy("row_key")
        .agg(last_where(overwrite, is_in_place).alias("overwrite"))
    )
    per_key_events = per_key_events.select(
        "row_key", F.inline(F.array(initial, "overwrite"))
    ).filter("event IS NOT NULL")
    return boundary_events.unionByName(per_key_events), boundary_events
