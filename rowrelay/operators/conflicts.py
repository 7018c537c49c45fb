"""Detect changes that conflict with the table state, or with each other, during replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import (
    CREATE,
    DELETE,
    SNAPSHOT,
    UPDATE,
    WRITE_OPS,
    start_of_log,
)
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.envelopes import extract_row_image, image_fields
from rowrelay.operators.timelines import previous_max, previous_non_null, scan_timelines


def with_previous_row(table: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Add a `held` column with the row stored under each edit's key just before the edit, or null if there was none.

    The keyed table's initial rows are also included, as creates that precede the log.
    """
    image = F.struct(*image_fields(edits)).alias("image")
    initial = table.select(
        *start_of_log(), F.lit(CREATE).alias("op"), F.col(key).alias("row_key"), image
    )
    events = edits.unionByName(initial, allowMissingColumns=True)
    exists_after = F.when(
        F.col("op").isin(CREATE, SNAPSHOT, DELETE), F.col("op") != DELETE
    )
    measures = {
        "exists": previous_non_null(exists_after),
        "written": previous_non_null(F.col("image")),
    }
    scanned = scan_timelines(
        events, ["row_key"], POSITION_COLUMNS, measures, weigh=edits
    )
    return scanned.withColumn("held", F.when(F.col("exists"), F.col("written"))).drop(
        "exists", "written"
    )


def replay_conflicts(
    table: DataFrame,
    changes: DataFrame,
    key: str = "id",
    ops: Sequence[str] = WRITE_OPS,
) -> DataFrame:
    """Find duplicate creates, changes to missing rows, and before images that differ from the current row."""
    edits = extract_row_image(changes, key, ops, keep=["before"])
    conflict = F.expr(
        f"""CASE WHEN op NOT IN ('{UPDATE}', '{DELETE}') THEN if(held IS NULL, NULL, 'duplicate_create')
                 WHEN held IS NULL THEN 'missing_row'
                 WHEN held <> before THEN 'stale_before' END AS conflict"""
    )
    previous_columns = [
        F.col("held")[name].alias(f"held_{name}")
        for name in image_fields(edits)
        if name != key
    ]
    classified = with_previous_row(table, edits, key).select(
        *POSITION_COLUMNS,
        "op",
        F.col("row_key").alias(key),
        conflict,
        *previous_columns,
    )
    return classified.filter("conflict IS NOT NULL")


def out_of_order_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """Find changes that follow a newer commit to the same row in log order, with that commit's LSN as `newest_lsn`."""
    commits = extract_row_image(changes, key, keep=["source.commit_lsn"]).filter(
        "commit_lsn IS NOT NULL"
    )
    commits = commits.select(
        *POSITION_COLUMNS, F.col("row_key").alias(key), "commit_lsn"
    )
    scanned = scan_timelines(
        commits,
        [key],
        POSITION_COLUMNS,
        {"newest_lsn": previous_max(F.col("commit_lsn"))},
    )
    return scanned.filter("newest_lsn > commit_lsn")
