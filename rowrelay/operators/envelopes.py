"""Filter and reshape change envelopes. Only `deduplicate_records` and its callers cause a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.changes import (
    CREATE,
    DELETE,
    UPDATE,
    WRITE_OPS,
    is_complete,
    match_key,
)
from rowrelay.model import POSITION_COLUMNS

BRANCHES = {CREATE: "creates", UPDATE: "updates", DELETE: "deletes"}
AUDIT_ACTIONS = {CREATE: "written", UPDATE: "updated", DELETE: "deleted"}


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the log position and `columns` of each record, and drop duplicates.

    Duplicates are identical in every column, so projecting first is safe and reduces shuffle size. They are also
    combined on the map side, so a heavily duplicated record cannot overload a single task.
    """
    return records.select(*POSITION_COLUMNS, *columns).distinct()


def flatten_envelope(decoded: DataFrame, struct_col: str = "envelope") -> DataFrame:
    """Expand the decoded struct into top-level columns."""
    return decoded.select(
        *(column for column in decoded.columns if column != struct_col),
        f"{struct_col}.*",
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten each struct column into `parent_field` columns, as required for SQL tables."""
    columns = []
    for field in df.schema:
        if isinstance(field.dataType, StructType):
            columns += [
                f"`{field.name}`.`{name}` AS `{field.name}_{name}`"
                for name in field.dataType.names
            ]
        else:
            columns.append(f"`{field.name}`")
    return df.selectExpr(*columns)


def drop_empty_changes(changes: DataFrame) -> DataFrame:
    """Drop the rows without an operation: tombstones, undecodable values and an empty `op`."""
    return changes.filter(F.col("op") != "")


def filter_operation(changes: DataFrame, *ops: str) -> DataFrame:
    """Return the changes whose `op` exactly matches one of `ops`, with or without row images."""
    return changes.filter(F.col("op").isin(*ops))


def split_by_operation(changes: DataFrame) -> dict[str, DataFrame]:
    """Split the changes into `creates`, `updates` and `deletes` DataFrames."""
    return {branch: filter_operation(changes, op) for op, branch in BRANCHES.items()}


def label_operation(labels: dict[str, str]) -> Column:
    """Map each row's `op` to its label, or to null if it has none."""
    return F.coalesce(
        *(F.when(F.col("op") == op, label) for op, label in labels.items())
    )


def complete_changes(
    changes: DataFrame, key: str = "id", ops: Sequence[str] = WRITE_OPS
) -> DataFrame:
    """Return the changes that have the row images and key required for replay."""
    return changes.filter(is_complete(key, ops))


def incomplete_changes(
    changes: DataFrame, key: str = "id", ops: Sequence[str] = WRITE_OPS
) -> DataFrame:
    """Return the changes that a replay must skip because a row image or its key is missing."""
    return filter_operation(changes, *ops).filter(~is_complete(key, ops))


def extract_row_image(
    changes: DataFrame,
    key: str = "id",
    ops: Sequence[str] = WRITE_OPS,
    keep: Sequence[Column | str] = (),
    rekey: bool = False,
) -> DataFrame:
    """Convert complete changes to *edits*, the input format for every replay.

    An edit contains the log position, `op`, the target `row_key` and the `image` to write, which is null for
    a delete. The image's key is set to `row_key` unless `rekey` allows updates to change the key.
    """
    after_image = (
        F.col("after")
        if rekey
        else F.col("after").withField(f"`{key}`", match_key(key))
    )
    image = F.when(F.col("op") != DELETE, after_image).alias("image")
    return complete_changes(changes, key, ops).select(
        *POSITION_COLUMNS, "op", match_key(key).alias("row_key"), image, *keep
    )


def image_fields(df: DataFrame, image_col: str = "image") -> list[str]:
    """Return the field names of a row image column."""
    return df.schema[image_col].dataType.names


def image_values(df: DataFrame, image_col: str, key: str) -> list[Column]:
    """Return the non-key fields of a row image as columns."""
    return [
        F.col(image_col)[name].alias(name)
        for name in image_fields(df, image_col)
        if name != key
    ]


def append_rows(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append `new_rows` to `target` by column name, filling missing target columns with null."""
    return target.unionByName(new_rows, allowMissingColumns=True).select(
        *target.columns
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def audit_entries(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return one audit entry per create, update and delete, with its action, match key and row image."""
    image = F.expr(f"if(op = '{DELETE}', before, after) AS image")
    action = label_operation(AUDIT_ACTIONS).alias("action")
    writes = filter_operation(changes, *WRITE_OPS)
    entries = deduplicate_records(
        writes, "msg_ts", action, match_key(key).alias("match_id"), image
    )
    return flatten_envelope(entries, "image")
