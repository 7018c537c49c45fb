"""Reduce a batch of changes to a minimal set of SQL-like insert, update and delete actions.

Remaining rows are updated in place rather than deleted and reinserted, which matters for a table with child rows,
triggers, defaults or extra columns. Changes affect all rows with the same key identically, so the replay runs on one
placeholder row per key and needs no stored values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import CREATE, DELETE, UPDATE, overlay_image
from rowrelay.operators.envelopes import append_rows, image_fields
from rowrelay.operators.replay import apply_changes
from rowrelay.operators.skew import lookup
from rowrelay.storage import stage

ACTION = "rowrelay_action"
ORIGIN = "rowrelay_origin"


def row_actions(
    held: DataFrame,
    changes: DataFrame,
    key: str = "id",
    *,
    rekey: bool = False,
    on_duplicate: str = "append",
) -> DataFrame:
    """Compute the actions that produce the same table as `apply_changes`.

    `held` contains the distinct keys that are affected by the changes and already exist in the table.

    Each action has the image's columns, an `ACTION` and an `ORIGIN`. A delete removes and an update overwrites the
    rows whose key was `ORIGIN` before the batch. A create has a null `ORIGIN` and inserts one row.
    """
    row_schema = changes.schema["after"].dataType
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in row_schema
        if field.name != key
    )
    placeholders = held.select(key, *null_columns)
    with_origin = placeholders.withColumns(
        {ORIGIN: F.col(key), "_written": F.lit(False)}
    )
    flagged_changes = changes.withColumn(
        "after", F.col("after").withField("_written", F.lit(True))
    )
    replace_on_rekey = rekey and on_duplicate == "replace"
    options = {"rekey": rekey, "load_snapshots": True}
    replayed = stage(
        apply_changes(
            with_origin,
            flagged_changes,
            key,
            on_duplicate="append" if replace_on_rekey else on_duplicate,
            **options,
        )
    )
    if replace_on_rekey:
        # Rows that collide on a unique key are all deleted and replaced by one new row.
        duplicate_keys = replayed.groupBy(key).count().filter("count > 1").select(key)
        replacements = apply_changes(placeholders, changes, key, **options).join(
            duplicate_keys, key, "left_semi"
        )
        non_conflicting = lookup(replayed, duplicate_keys, [key], "left_anti")
        replayed = stage(
            append_rows(
                non_conflicting, replacements.withColumn("_written", F.lit(True))
            )
        )

    upserts = replayed.filter("_written").withColumn(
        ACTION, F.when(F.col(ORIGIN).isNull(), CREATE).otherwise(UPDATE)
    )
    deletes = (
        with_origin.select(ORIGIN)
        .join(replayed, ORIGIN, "left_anti")
        .withColumn(ACTION, F.lit(DELETE))
    )
    return upserts.select(ACTION, ORIGIN, *row_schema.names).unionByName(
        deletes, allowMissingColumns=True
    )


def apply_actions(
    table: DataFrame, actions: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Apply the output of `row_actions` to `table`.

    Columns missing from the image are preserved in existing rows and set to their `defaults` in new rows.
    """
    image = F.struct(*actions.drop(ACTION, ORIGIN).columns).alias("_image")
    edits = actions.filter(F.col(ACTION) != CREATE).select(
        F.col(ORIGIN).alias(key), ACTION, image
    )
    retained = lookup(table, edits, [key]).filter(~F.col(ACTION).eqNullSafe(DELETE))
    default_columns = (
        F.lit(value).alias(name)
        for name, value in defaults.items()
        if name not in actions.columns
    )
    inserted = (
        actions.filter(F.col(ACTION) == CREATE)
        .drop(ACTION, ORIGIN)
        .select("*", *default_columns)
    )
    return append_rows(
        retained.select(
            overlay_image(table.columns, "_image", image_fields(edits, "_image"))
        ),
        inserted,
    )
