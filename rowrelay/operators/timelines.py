"""Compute running aggregates over each key's timeline without processing a hot key in a single task.

Regular keys use a standard window. Hot keys are split into blocks of consecutive positions. Each block is windowed
independently, then merged with the carryover from the other blocks, computed from one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.operators.skew import build_hot_key_condition
from rowrelay.session import BLOCK_ROWS, get_size_setting


@dataclass(frozen=True)
class Measure:
    """An aggregate of `value` over a key's rows strictly preceding (or following) the current row.

    `fold` aggregates values. `merge` combines two partial aggregates, taking the one nearer the current row first.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        """Aggregate `value` over a window. Lookahead sorts descending because a shrinking frame is quadratic."""
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if self.looks_ahead else F.asc, order_cols)
        )
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_block(self, order_cols: Sequence[str]) -> Column:
        """Aggregate the measure over a whole block, independently of input row order."""
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(
            self.value, F.when(self.value.isNotNull(), F.struct(*order_cols))
        )


def previous_non_null(value: Column) -> Measure:
    """Build a measure for the last non-null value before the current row."""
    return Measure(value, _last_non_null, F.coalesce)


def next_non_null(value: Column) -> Measure:
    """Build a measure for the first non-null value after the current row."""
    return Measure(value, _last_non_null, F.coalesce, looks_ahead=True)


def previous_max(value: Column) -> Measure:
    """Build a measure for the maximum value before the current row."""
    return Measure(value, F.max, F.greatest)


def total(value: Column) -> Measure:
    """Build a measure that sums an integer, or counts matches of a condition, over the preceding rows."""
    return Measure(
        value.cast("long"),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def scan_timelines(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Measure],
    ties: Sequence[str] = (),
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate `df` and add one column per measure, partitioned by `key_cols`.

    `order_cols` must end in an integer counter, such as an offset, which is used to assign blocks. Together with
    the tiebreakers in `ties`, it must be non-null and unique within a key. If `df` is expensive to compute, pass
    a cheaper DataFrame as `weigh` for hot key detection.
    """
    full_order = [*order_cols, *ties]
    is_hot_key = build_hot_key_condition(df if weigh is None else weigh, key_cols)
    if is_hot_key is None:
        window_input, partition_cols = df.repartition(*key_cols).distinct(), key_cols
        carryover = dict.fromkeys(measures, F.lit(None))
    else:
        blocks = _assign_blocks(df, key_cols, order_cols, is_hot_key)
        window_input, partition_cols = blocks.join(
            _compute_block_carryover(blocks, key_cols, full_order, measures),
            "_block",
            "left",
        ), ["_block"]
        carryover = {name: F.col("_carried")[name] for name in measures}
    measure_cols = (
        measure.merge(
            measure.over(measure.value, partition_cols, full_order), carryover[name]
        ).alias(name)
        for name, measure in measures.items()
    )
    return window_input.select(*df.columns, *measure_cols)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _assign_blocks(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    is_hot_key: Column,
) -> DataFrame:
    """Deduplicate `df` and assign each row a `_block`. All rows of a regular key share one block.

    `_is_hot` is an aggregate so that filters on it cannot be pushed below the shuffle. The rows and their
    summaries then reuse the same shuffle, and the input is computed once.
    """
    deduplicated = df.groupBy(*df.columns).agg(F.max(is_hot_key).alias("_is_hot"))
    range_index = F.expr(
        f"`{order_cols[-1]}` div {get_size_setting(df.sparkSession, BLOCK_ROWS)} AS stretch"
    )
    block_id = F.when(F.col("_is_hot"), F.struct(*order_cols[:-1], range_index)).alias(
        "number"
    )
    return deduplicated.withColumn("_block", F.struct(*key_cols, block_id))


def _compute_block_carryover(
    blocks: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """For each `_block` of a hot key, aggregate the key's preceding (or following) blocks into `_carried`."""
    block_aggs = (
        measure.of_block(order_cols).alias(name) for name, measure in measures.items()
    )
    summaries = blocks.filter("_is_hot").groupBy(*key_cols, "_block").agg(*block_aggs)
    carryover = (
        measure.over(F.col(name), key_cols, ["_block"]).alias(name)
        for name, measure in measures.items()
    )
    return summaries.select("_block", F.struct(*carryover).alias("_carried"))
