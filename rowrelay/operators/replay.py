"""Replay an ordered change log into a table using aggregations and joins instead of row-by-row processing.

The result always matches applying the changes sequentially in log order. Updating or deleting a missing row is
a no-op, so last-write-wins would be incorrect: an update after a delete must not recreate the row. Target
columns that are absent from the row images are preserved on update and are null in new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import (
    CREATE,
    DELETE,
    KNOWN_OPS,
    UPDATE,
    WRITE_OPS,
    has_source_position,
    last_where,
    source_position,
    record_position,
    start_of_log,
    explode_affected_keys,
    overlay_image,
)
from rowrelay.model import SOURCE_POSITION_COLUMNS, POSITION_COLUMNS
from rowrelay.operators.conflicts import with_previous_row
from rowrelay.operators.envelopes import (
    append_rows,
    complete_changes,
    deduplicate_records,
    extract_row_image,
    image_fields,
    image_values,
)
from rowrelay.operators.moves import replay_with_key_changes
from rowrelay.operators.numbering import add_monotonic_id
from rowrelay.operators.skew import lookup

REPLACE = "replace"
REMOVE = "delete"
OVERWRITE = "update"


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str = "id",
    *,
    rekey: bool = False,
    load_snapshots: bool = False,
    on_duplicate: str = "replace",
) -> DataFrame:
    """Apply the complete changes to `target` in log order. Duplicate records are applied once.

    `rekey` lets an update change a row's key to that of the after image; otherwise the key is preserved.
    `load_snapshots` treats snapshot reads as creates; otherwise they are ignored.
    `on_duplicate` controls how key conflicts are handled: `replace` the existing row (the key is unique),
    `append` another row (there is no constraint, and later changes apply to all rows with that key), or raise
    an `error`, as a primary key would. With `rekey`, `error` is unsupported, and `replace` requires images that
    contain all of the target's columns.
    """
    if on_duplicate not in ("replace", "append", "error"):
        raise ValueError(
            f"on_duplicate must be replace, append or error, not {on_duplicate!r}"
        )
    if on_duplicate == "error" and rekey:
        raise ValueError("on_duplicate='error' cannot be combined with rekey")
    edits = extract_row_image(
        changes, key, KNOWN_OPS if load_snapshots else WRITE_OPS, rekey=rekey
    )
    if on_duplicate == "error":
        _raise_on_duplicate_key(target, edits, key)
    if rekey:
        return replay_with_key_changes(
            target, edits, key, unique=on_duplicate != "append"
        )
    if on_duplicate == "append":
        return _replay_without_constraint(target, edits, key)
    return merge_net_edits(target, compute_net_edits(edits), key)


def compute_net_edits(edits: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Reduce edits to one `action` per `row_key` (and `group_cols`) in a single aggregation with map-side combine.

    The action is `replace` if the key's last create or delete is a create, `delete` if it is a delete, and
    `update` if there is neither. `image` is the latest row image, and `written_by` is the operation that wrote it.
    """
    action = F.when(F.col("op") == DELETE, REMOVE).otherwise(REPLACE)
    net_edits = edits.groupBy(*group_cols, "row_key").agg(
        F.coalesce(last_where(action, F.col("op") != UPDATE), F.lit(OVERWRITE)).alias(
            "action"
        ),
        last_where(F.struct("op", "image"), F.col("op") != DELETE).alias("written"),
        F.count("*").alias("changes"),
    )
    image = f"if(action = '{REMOVE}', NULL, written.image) AS image"
    return net_edits.selectExpr(
        *group_cols, "row_key", "action", image, "written.op AS written_by", "changes"
    )


def merge_net_edits(
    target: DataFrame,
    net_edits: DataFrame,
    key: str = "id",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge net edits into a table that is unique on `key` (and `group_cols`).

    Using a left join and a union instead of a full outer join lets Spark avoid shuffling a large target when
    there are few edits.
    """
    # Spark infers this filter on the join branch. Applying it to both branches lets them reuse one shuffle.
    net_edits = net_edits.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*group_cols, "row_key"))
    )
    pending = net_edits.select(
        *group_cols,
        F.col("row_key").alias(key),
        F.struct("action", "image").alias("_net"),
    )
    retained = target.join(pending, [*group_cols, key], "left").filter(
        f"_net IS NULL OR _net.action = '{OVERWRITE}'"
    )
    new_rows = net_edits.filter(F.col("action") == REPLACE).select(
        *group_cols, "image.*"
    )
    return append_rows(
        retained.select(
            overlay_image(target.columns, "_net.image", image_fields(net_edits))
        ),
        new_rows,
    )


def net_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per key with its net `action`, the values to write, and the number of `changes` aggregated."""
    net_edits = compute_net_edits(extract_row_image(changes, key).distinct())
    return net_edits.select(
        F.col("row_key").alias(key),
        "action",
        *image_values(net_edits, "image", key),
        "changes",
    )


def bootstrap(changes: DataFrame, key: str = "id") -> DataFrame:
    """Build a keyed table from the change log alone. `from_snapshot` flags rows last written by a snapshot read."""
    net_edits = compute_net_edits(extract_row_image(changes, key, KNOWN_OPS)).filter(
        F.col("action") == REPLACE
    )
    from_snapshot = (~F.col("written_by").isin(*WRITE_OPS)).alias("from_snapshot")
    return net_edits.select("image.*", from_snapshot)


def get_latest_images(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest `_image` (null if deleted) for each key affected by a complete change or snapshot read."""
    key_events = complete_changes(changes, key, KNOWN_OPS).select(
        "*", explode_affected_keys(key)
    )
    latest_image = F.max_by(
        F.when(F.col("writes"), F.col("after")), record_position()
    ).alias("_image")
    return key_events.groupBy(F.col("row_key").alias(key)).agg(latest_image)


def upsert_images(target: DataFrame, images: DataFrame, key: str = "id") -> DataFrame:
    """A keyed table after `last_images`. Unlike in `apply_changes`, an update of a missing row creates it."""
    return append_rows(
        target.join(images, key, "left_anti"),
        images.filter("_image IS NOT NULL").select("_image.*"),
    )


def apply_inserts(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Append the after image of every create without checking whether its key exists."""
    return append_rows(
        target,
        deduplicate_records(complete_changes(changes, key, [CREATE]), "after").select(
            "after.*"
        ),
    )


def apply_updates(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Apply each key's latest update to all matching rows, leaving the key unchanged."""
    updates = extract_row_image(changes, key, [UPDATE])
    latest = updates.groupBy(F.col("row_key").alias(key)).agg(
        F.max_by("image", record_position()).alias("_image")
    )
    return lookup(target, latest, [key]).select(
        overlay_image(target.columns, "_image", image_fields(updates))
    )


def apply_deletes(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Remove every row whose key matches a delete."""
    deleted_keys = (
        extract_row_image(changes, key, [DELETE])
        .select(F.col("row_key").alias(key))
        .distinct()
    )
    return lookup(target, deleted_keys, [key], "left_anti").select(*target.columns)


def reorder_by_commit(changes: DataFrame, key: str = "id") -> DataFrame:
    """Renumber the complete changes so that log order matches the source database's commit order.

    Redelivered changes are deduplicated to their first delivery, and changes without a source log position are
    dropped. The before image is reduced to its key, which is all that a replay needs.
    """
    positioned_changes = complete_changes(changes, key).filter(has_source_position())
    before = F.struct(F.col("before")[key].alias(key)).alias("before")
    first_delivery = F.min_by(F.struct("op", before, "after"), record_position()).alias(
        "change"
    )
    deduplicated = positioned_changes.groupBy(*source_position()).agg(first_delivery)
    return add_monotonic_id(deduplicated, SOURCE_POSITION_COLUMNS, "offset_no").select(
        F.lit(0).alias("partition_no"), "offset_no", "change.*"
    )


def _replay_without_constraint(
    target: DataFrame, edits: DataFrame, key: str
) -> DataFrame:
    """Replay edits into a table that allows duplicate keys.

    A row is dropped if its key is deleted after its insert. Otherwise it gets the latest update since its insert.
    """
    is_insert = ~F.col("op").isin(UPDATE, DELETE)
    inserts = deduplicate_records(edits.filter(is_insert), "image").select(
        "image.*", record_position().alias("_born")
    )
    rows = append_rows(target.withColumn("_born", F.struct(*start_of_log())), inserts)
    latest_edits = (
        edits.filter(~is_insert)
        .groupBy(F.col("row_key").alias(key))
        .agg(
            last_where(record_position(), F.col("op") == DELETE).alias("_deleted"),
            last_where(
                F.struct(record_position().alias("at"), "image"), F.col("op") == UPDATE
            ).alias("_updated"),
        )
    )
    retained = lookup(rows, latest_edits, [key]).filter(
        "_deleted IS NULL OR _deleted < _born"
    )
    retained = retained.withColumn(
        "_image", F.expr("if(_updated.at > _born, _updated.image, NULL)")
    )
    return retained.select(overlay_image(target.columns, "_image", image_fields(edits)))


def _raise_on_duplicate_key(target: DataFrame, edits: DataFrame, key: str) -> None:
    duplicates = with_previous_row(target, edits, key).filter(
        f"held IS NOT NULL AND op NOT IN ('{UPDATE}', '{DELETE}')"
    )
    first_duplicate = duplicates.orderBy(*POSITION_COLUMNS).first()
    if first_duplicate:
        position = f"partition {first_duplicate.partition_no}, offset {first_duplicate.offset_no}"
        raise ValueError(
            f"{key} {first_duplicate.row_key} already exists at {position}"
        )
