"""Assign row numbers without a window that sends the whole dataset, or all rows of a hot key, to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.operators.skew import build_hot_key_condition, lookup
from rowrelay.storage import stage

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def add_monotonic_id(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add IDs that increase with the unique sort key `order_by`, with gaps between partitions.

    The result is staged so that the IDs remain stable across retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(sorted_df.withColumn(output_col, F.monotonically_increasing_id()))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively by the unique sort key `order_by`, and count them. Collects only partition sizes."""
    with_ids = add_monotonic_id(df, order_by, output_col)
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return with_ids.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << _ROW_BITS)
    ), sum(partition_sizes.values())


def number_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each key's rows from 0 by the unique sort key `order_by`. Hot keys are range-partitioned across tasks."""
    row_index = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)) - 1
    ).cast("long")
    is_hot_key = build_hot_key_condition(df, [key])
    if is_hot_key is None:
        return df.withColumn(output_col, row_index)
    numbered, _ = number_rows(
        df.filter(is_hot_key).withColumn("_key", F.struct(key)),
        [key, *order_by],
        output_col,
    )
    key_offsets = numbered.groupBy("_key").agg(F.min(output_col).alias("_first"))
    renumbered = lookup(numbered, key_offsets, ["_key"]).withColumn(
        output_col, F.col(output_col) - F.col("_first")
    )
    return (
        df.filter(~is_hot_key)
        .withColumn(output_col, row_index)
        .unionByName(renumbered.drop("_key", "_first"))
    )
