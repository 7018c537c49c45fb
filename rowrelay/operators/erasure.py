"""Erase the data of deleted rows from a stored change log, including records under their previous keys.

A record is erased if its row is eventually deleted. In-place updates do not affect this, so the outcome depends on
the next *departure* from the record's key in commit order: a delete, or a key change, which is resolved recursively.
A single window finds the departures, and only chains of key changes are traversed, using pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import DELETE, UPDATE, source_position
from rowrelay.model import SOURCE_POSITION_COLUMNS, POSITION_COLUMNS
from rowrelay.operators.envelopes import deduplicate_records
from rowrelay.operators.graph import find_chain_ends
from rowrelay.operators.numbering import add_monotonic_id
from rowrelay.operators.skew import lookup
from rowrelay.operators.timelines import scan_timelines, next_non_null
from rowrelay.storage import stage_and_count


def erase_deleted_history(changes: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate the records, flag those of deleted rows as `erased` and set their non-key image fields to null.

    A later row that reuses a deleted key is not affected. The operation is idempotent.
    """
    joined = changes.dropDuplicates(list(POSITION_COLUMNS)).join(
        _positions_to_erase(changes, key), list(POSITION_COLUMNS), "left"
    )
    flagged = joined.withColumn(
        "erased", F.col("erased").isNotNull() | F.col("op").eqNullSafe(DELETE)
    )

    def redact_image(image_col: str) -> Column:
        redacted = F.col(image_col)
        for field in changes.schema[image_col].dataType:
            if field.name != key:
                redacted = redacted.withField(
                    f"`{field.name}`", F.lit(None).cast(field.dataType)
                )
        return F.when(F.col("erased"), redacted).otherwise(F.col(image_col))

    return flagged.withColumns(
        {image_col: redact_image(image_col) for image_col in ("before", "after")}
    )


def _positions_to_erase(changes: DataFrame, key: str) -> DataFrame:
    """Return the log positions of non-delete records whose row is later deleted."""
    old_key = F.col("before")[key]
    row_key = F.coalesce(F.col("after")[key], old_key)
    is_delete = F.col("op").eqNullSafe(DELETE)
    is_departure = is_delete | ((F.col("op") == UPDATE) & (row_key != old_key))
    key_columns = [
        F.when(~is_delete, row_key).alias("stays_at"),
        F.when(is_departure, old_key).alias("leaves"),
    ]
    records = deduplicate_records(
        changes,
        F.col("source.ts_ms").alias("commit_ms"),
        *source_position(),
        *key_columns,
    )
    ordered = add_monotonic_id(
        records, ["commit_ms", *SOURCE_POSITION_COLUMNS, *POSITION_COLUMNS], "node"
    )

    departure_expr = "struct(node AS next, stays_at IS NULL AS deletes)"
    stack_expr = (
        f"stack(2, stays_at, NULL, leaves, {departure_expr}) AS (row_key, departure)"
    )
    events = ordered.selectExpr(
        *POSITION_COLUMNS, "node", "leaves IS NOT NULL AS is_move", stack_expr
    ).filter("row_key IS NOT NULL")
    scanned = scan_timelines(
        events, ["row_key"], ["node"], {"fate": next_non_null(F.col("departure"))}
    )
    with_next = scanned.filter("departure IS NULL AND fate IS NOT NULL").select(
        *POSITION_COLUMNS, "node", "is_move", "fate.*"
    )
    is_link = F.expr("is_move AND NOT deletes")
    candidates, link_count = stage_and_count(with_next, is_link)

    last_moves = candidates.filter("is_move AND deletes").select("node")
    chain_ends = find_chain_ends(candidates.filter(is_link), link_count)
    deleted_row_moves = (
        lookup(chain_ends, last_moves.toDF("end"), ["end"], "left_semi")
        .select("node")
        .union(last_moves)
    )
    deleted_after_move = lookup(
        candidates.filter("NOT deletes"),
        deleted_row_moves.toDF("next"),
        ["next"],
        "left_semi",
    )
    return (
        candidates.filter("deletes")
        .unionByName(deleted_after_move)
        .selectExpr(*POSITION_COLUMNS, "true AS erased")
    )
