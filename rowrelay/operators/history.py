"""Reconstruct a table's history from its change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.functions.changes import (
    CREATE,
    DELETE,
    KNOWN_OPS,
    UPDATE,
    record_position,
    explode_affected_keys,
)
from rowrelay.functions.clock import DAY_MS
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.conflicts import with_previous_row
from rowrelay.operators.envelopes import (
    complete_changes,
    extract_row_image,
    image_fields,
    image_values,
)
from rowrelay.operators.replay import (
    OVERWRITE,
    REPLACE,
    merge_net_edits,
    compute_net_edits,
)
from rowrelay.operators.timelines import scan_timelines, total, next_non_null

_SAMPLE_SLOTS = 1_000_000


def row_history(changes: DataFrame, key: str = "id") -> DataFrame:
    """Build an SCD Type 2 history, with each row version valid from its commit until the next change to its key."""
    events = complete_changes(changes, key, KNOWN_OPS).select(
        *POSITION_COLUMNS,
        "after",
        F.col("source.ts_ms").alias("commit_ms"),
        explode_affected_keys(key),
    )
    measures = {
        "earlier": total(F.col("writes")),
        "closed_by": next_non_null(F.struct("commit_ms")),
    }
    versions = scan_timelines(events, ["row_key"], POSITION_COLUMNS, measures).filter(
        "writes"
    )
    return versions.select(
        F.col("row_key").alias(key),
        (F.col("earlier") + 1).alias("version_no"),
        *image_values(changes, "after", key),
        F.col("commit_ms").alias("valid_from_ms"),
        F.col("closed_by.commit_ms").alias("valid_to_ms"),
        F.col("closed_by").isNull().alias("is_current"),
    )


def table_as_of(
    table: DataFrame, changes: DataFrame, days: Sequence[date], key: str = "id"
) -> DataFrame:
    """Return a snapshot of the keyed table at the start of each UTC day, in one pass over the preceding commits."""
    as_of_date = F.explode(
        F.array(*(F.lit(day.isoformat()).cast("date") for day in sorted(set(days))))
    ).alias("as_of")
    edits = extract_row_image(
        changes, key, keep=[F.col("source.ts_ms").alias("commit_ms"), as_of_date]
    )
    prior_edits = edits.filter(
        F.col("commit_ms") < F.unix_date("as_of").cast("long") * DAY_MS
    )
    return merge_net_edits(
        table.select(as_of_date, "*"),
        compute_net_edits(prior_edits, ["as_of"]),
        key,
        ["as_of"],
    )


def soft_delete(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Replay changes into a keyed table, retaining deleted rows marked with `is_deleted` and `deleted_at`."""
    edits = with_previous_row(
        table, extract_row_image(changes, key, keep=["msg_ts"]), key
    )
    is_deleted = F.col("op") == DELETE
    state = F.struct(
        F.coalesce("image", "held").alias("row"),
        is_deleted.alias("is_deleted"),
        F.when(is_deleted, F.col("msg_ts")).alias("deleted_at"),
    )
    effective_edits = edits.filter((F.col("op") == CREATE) | F.col("held").isNotNull())
    latest_states = effective_edits.groupBy("row_key").agg(
        F.max_by(state, record_position()).alias("state")
    )
    return latest_states.select("state.row.*", "state.is_deleted", "state.deleted_at")


def column_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per changed field of each update, with the old and new values as strings."""
    fields = image_fields(changes, "after")
    stack_args = ", ".join(
        f"'{name}', string(before.`{name}`), string(after.`{name}`)" for name in fields
    )
    stack_expr = (
        f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)"
    )
    updates = complete_changes(changes, key, [UPDATE])
    return (
        updates.selectExpr(*POSITION_COLUMNS, stack_expr)
        .filter("NOT old_value <=> new_value")
        .distinct()
    )


def undo_actions(changes: DataFrame, since_ms: int, key: str = "id") -> DataFrame:
    """Return a rollback action, `restore` or `remove`, for each key changed by a commit at or after `since_ms`.

    The first such change to a key provides its previous state, so the table itself is not needed.
    """
    key_events = (
        complete_changes(changes, key)
        .filter(F.col("source.ts_ms") >= since_ms)
        .select("*", explode_affected_keys(key))
    )
    before_image = F.when(
        (F.col("op") != CREATE) & (F.col("before")[key] == F.col("row_key")),
        F.col("before"),
    )
    original_rows = key_events.groupBy("row_key").agg(
        F.min_by(before_image, record_position()).alias("held")
    )
    action = F.expr("if(held IS NULL, 'remove', 'restore') AS action")
    return original_rows.select(
        F.col("row_key").alias(key), action, *image_values(original_rows, "held", key)
    )


def effects_by_batch(
    table: DataFrame, changes: DataFrame, batch_id: Column, key: str = "id"
) -> DataFrame:
    """Compute the net effect of each consecutive batch on a keyed table, in one pass over the table and changes.

    Each row has `batch_id`, `effect` (`added`, `removed` or `changed`), the key and its new values. The window
    runs over net edits, so even a hot key contributes only one row per batch.
    """
    edits = extract_row_image(
        changes, key, keep=[batch_id.cast("long").alias("batch_id")]
    )
    existing_rows = table.select(
        F.col(key).alias("row_key"), F.struct(*image_fields(edits)).alias("stored")
    )
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exists_after = F.when(F.col("action") != OVERWRITE, F.col("action") == REPLACE)
    net_edits = compute_net_edits(edits, ["batch_id"]).join(
        existing_rows, "row_key", "left"
    )
    net_edits = net_edits.withColumns(
        {
            "existed": F.coalesce(
                F.last(exists_after, True).over(preceding_window),
                F.col("stored").isNotNull(),
            ),
            "held": F.coalesce(F.last("image", True).over(preceding_window), "stored"),
        }
    ).withColumn("remains", F.coalesce(exists_after, "existed"))
    effect = F.expr("""CASE WHEN remains AND NOT existed THEN 'added'
                WHEN existed AND NOT remains THEN 'removed'
                WHEN remains AND image <> held THEN 'changed' END AS effect""")
    effects = net_edits.select(
        "batch_id",
        effect,
        F.col("row_key").alias(key),
        *image_values(edits, "image", key),
    )
    return effects.filter("effect IS NOT NULL")


def sample_changes_by_key(
    changes: DataFrame, fraction: float, seed: int = 0, key: str = "id"
) -> DataFrame:
    """Return all changes for about `fraction` of the keys, sampled by hash for consistency across runs and sinks."""
    edits = extract_row_image(changes, key)
    bucket = F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(_SAMPLE_SLOTS))
    return (
        edits.filter(bucket < fraction * _SAMPLE_SLOTS)
        .select(*POSITION_COLUMNS, F.col("row_key").alias(key), "op")
        .distinct()
    )
