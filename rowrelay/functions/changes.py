"""Column expressions for CDC envelopes: rows with an `op` code and `before` and `after` row images."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowrelay.model import SOURCE_POSITION_COLUMNS, POSITION_COLUMNS

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT = "r"
WRITE_OPS = (CREATE, UPDATE, DELETE)
KNOWN_OPS = (*WRITE_OPS, SNAPSHOT)

# Sentinel partition number that sorts before every real partition.
BEFORE_FIRST_PARTITION = -(2**31)

# The row images that must contain the key for each operation.
_REQUIRED_IMAGES = {
    CREATE: ["after"],
    SNAPSHOT: ["after"],
    UPDATE: ["before", "after"],
    DELETE: ["before"],
}


def is_complete(key: str = "id", ops: Sequence[str] = WRITE_OPS) -> Column:
    """Check that `op` exactly matches one of `ops` and that the key is non-null in each image it requires."""
    conditions = (
        " AND ".join(
            [
                f"op <=> '{op}'",
                *(f"{image}.`{key}` IS NOT NULL" for image in _REQUIRED_IMAGES[op]),
            ]
        )
        for op in ops
    )
    return F.expr(" OR ".join(conditions))


def match_key(key: str = "id") -> Column:
    """Return the target row's key: from `before` for updates and deletes, otherwise from `after`."""
    return F.expr(f"if(op IN ('{UPDATE}', '{DELETE}'), before.`{key}`, after.`{key}`)")


def explode_affected_keys(key: str = "id") -> Column:
    """Explode a complete change into one `(row_key, writes)` row per affected key.

    A delete removes the `before` key and any other change upserts the `after` key. An update that changes the key
    does both.
    """
    delete_expr = f"named_struct('row_key', before.`{key}`, 'writes', false)"
    upsert_expr = f"named_struct('row_key', after.`{key}`, 'writes', true)"
    return F.expr(f"""inline(CASE WHEN op = '{DELETE}' THEN array({delete_expr})
                        WHEN op = '{UPDATE}' AND before.`{key}` <> after.`{key}` THEN array({delete_expr}, {upsert_expr})
                        ELSE array({upsert_expr}) END)""")


def record_position() -> Column:
    """Return a record's position as a struct that sorts in log order."""
    return F.struct(*POSITION_COLUMNS)


def source_position() -> list[Column]:
    """Return a change's position columns in the source transaction log. Sorting by them gives commit order."""
    return [F.col("source")[name].alias(name) for name in SOURCE_POSITION_COLUMNS]


def has_source_position() -> Column:
    """Check that all `source_position` columns are non-null."""
    return F.expr(
        " AND ".join(f"source.{name} IS NOT NULL" for name in SOURCE_POSITION_COLUMNS)
    )


def start_of_log() -> list[Column]:
    """Return position columns that sort before every record, for rows that predate the first change."""
    return [
        F.lit(BEFORE_FIRST_PARTITION).alias("partition_no"),
        F.lit(0).cast("long").alias("offset_no"),
    ]


def last_where(value: Column, condition: Column) -> Column:
    """Return an aggregate that selects `value` from the last record in log order matching `condition`."""
    return F.max_by(value, F.when(condition, record_position()))


def overlay_image(
    columns: Sequence[str], image: str, fields: Sequence[str]
) -> list[Column]:
    """Return `columns`, replacing those listed in `fields` with values from the `image` struct when it is non-null.

    A null field in a non-null image must overwrite the column, so `coalesce` cannot be used.
    """
    return [
        F.expr(
            f"if({image} IS NULL, `{name}`, {image}.`{name}`) AS `{name}`"
            if name in fields
            else f"`{name}`"
        )
        for name in columns
    ]
