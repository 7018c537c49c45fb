"""Find the connected components of similar rows within groups, without enumerating all pairs.

Each task runs a breadth-first search over a *tile*: a block, or pair of blocks, of bounded size. It compares a row only
with unvisited rows and emits one edge per row, so a group of mutual near-duplicates costs one comparison per member.

Most groups fit in a single tile. An oversized group is hash-partitioned into blocks, and a small sample of its members
is replicated to every block to connect them. This usually connects nearly the whole group. Rows outside the largest
component are then compared with every block, which guarantees that no similar pair is split across components. Only
this last step is superlinear, costing the number of outside rows times the group size. If there are many outside rows,
as when documents share only boilerplate, those that provably have no further edges are pruned first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.components import connected_components
from rowrelay.llm.corpus import aggregate_for_skew_join
from rowrelay.llm.tasks.batches import flat_bytes, group_bounds, rebatch_by_group
from rowrelay.storage import stage, stage_and_count

# Target number of rows per block. A row with a large `sketch` counts as multiple rows.
BLOCK_ROWS_CONF = "spark.rowrelay.llm.blockRows"
_DEFAULT_BLOCK_ROWS = 1024
_ROW_BYTES = 4096
_PANEL_SHARE = 32
# With at most this many blocks outside the largest component, comparing them is cheaper than pruning first.
_FEW_BLOCKS = 4

_TILE_KEYS = ["group", "block", "other_block"]

# Takes a tile's sketch bytes and offsets and returns a function that tests which rows are similar to a given row.
Comparer = Callable[[np.ndarray, np.ndarray], Callable[[int, np.ndarray], np.ndarray]]
# Takes rows of `node` and its `known` component and returns the nodes that need no edge to any other component.
NodeFilter = Callable[[DataFrame], DataFrame]


def connect_similar(
    members: DataFrame, comparer: Comparer, find_isolated: NodeFilter
) -> DataFrame:
    """Return the `connected_components` of all similar pairs in `members` (`group`, `node`, binary `sketch`, `size`).

    `size` is the sketch length in bytes. A node may belong to multiple groups.
    """
    block_rows = int(
        members.sparkSession.conf.get(BLOCK_ROWS_CONF, str(_DEFAULT_BLOCK_ROWS))
    )
    weighted = members.withColumn("load", F.ceil(F.col("size") / _ROW_BYTES))
    block_counts = weighted.groupBy("group").agg(
        _block_count(F.lit(True), block_rows).alias("blocks")
    )
    large_groups, large_group_count = stage_and_count(
        block_counts.filter(F.col("blocks") > 1)
    )
    if not large_group_count:
        return connected_components(
            _walk(_assign_tiles(weighted, F.lit(0), F.lit(0)), comparer),
            "node",
            "component",
        )

    with_block_counts = weighted.join(large_groups, "group", "left").fillna(
        {"blocks": 1}
    )
    is_replicated = _assign_block(F.col("blocks") * _PANEL_SHARE, salt=1) == 0
    blocks = F.when(is_replicated, _block_indices(F.col("blocks"))).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    with_blocks = with_block_counts.withColumn("own", F.explode(blocks))
    components = connected_components(
        _walk(_assign_tiles(with_blocks, "own", "own"), comparer), "node", "component"
    )

    labelled = weighted.join(large_groups, "group", "left_semi").join(
        components, "node", "left"
    )
    labelled = labelled.withColumn("known", F.coalesce("component", "node"))
    split_groups, num_to_prune = stage_and_count(
        _split_groups(labelled, block_rows), F.col("outer") > _FEW_BLOCKS
    )
    if num_to_prune:
        labelled = labelled.join(
            stage(find_isolated(labelled.select("node", "known").distinct())),
            "node",
            "left_anti",
        )
        split_groups = stage(_split_groups(labelled, block_rows))
    new_edges, edge_count = stage_and_count(
        _walk(_outsider_tiles(labelled, split_groups), comparer)
    )
    return (
        connected_components(components.unionByName(new_edges), "node", "component")
        if edge_count
        else components
    )


def _split_groups(members: DataFrame, block_rows: int) -> DataFrame:
    """Find groups with multiple `known` components; count blocks in (`inner`) and outside (`outer`) the `largest`."""
    loads = members.groupBy("group", "known").agg(F.sum("load").alias("load"))
    largest = aggregate_for_skew_join(
        loads, ["group"], F.max(F.struct("load", "known"))["known"].alias("largest")
    )
    flagged = members.join(largest, "group").withColumn(
        "outside", F.col("known") != F.col("largest")
    )
    num_outer, num_inner = (
        _block_count(condition, block_rows)
        for condition in (F.col("outside"), ~F.col("outside"))
    )
    block_counts = flagged.groupBy("group", "largest").agg(
        num_outer.alias("outer"), num_inner.alias("inner")
    )
    return block_counts.filter(F.col("outer") > 0)


def _outsider_tiles(members: DataFrame, split_groups: DataFrame) -> DataFrame:
    """Build tiles that pair each block outside a group's largest component with every block in the group."""
    is_outside = F.col("known") != F.col("largest")
    block = F.when(is_outside, _assign_block(F.col("outer"))).otherwise(
        F.col("outer") + _assign_block(F.col("inner"))
    )
    other_blocks = _block_indices(
        F.when(is_outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer"))
    )
    paired = (
        members.join(split_groups, "group")
        .withColumn("own", block)
        .withColumn("other", F.explode(other_blocks))
    )
    return _assign_tiles(paired, "own", "other", known="known")


def _block_count(condition: Column, block_rows: int) -> Column:
    """Return the number of blocks for a group's rows matching `condition`, capped at one block per two rows."""
    load = F.sum(F.when(condition, F.col("load")).otherwise(0))
    return F.ceil(F.least(load / block_rows, F.count_if(condition) / 2))


def _assign_block(num_blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), num_blocks)


def _block_indices(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), num_blocks - 1)


def _assign_tiles(
    rows: DataFrame, block: Column | str, other: Column | str, known: str = "node"
) -> DataFrame:
    """Assign a tile key to each row. Rows with the same `known` node are already connected."""
    tile_cols = [
        F.least(block, other).alias("block"),
        F.greatest(block, other).alias("other_block"),
    ]
    return rows.select("group", *tile_cols, F.col(known).alias("known"), "sketch")


def _walk(tiles: DataFrame, comparer: Comparer) -> DataFrame:
    """Return edges from each `known` node to the minimum node reachable within its tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            known, (data, offsets) = batch["known"].to_numpy(), flat_bytes(
                batch["sketch"]
            )
            roots = known.copy()
            for start, end in pairwise(group_bounds(batch, _TILE_KEYS).tolist()):
                is_similar = comparer(
                    data[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )
                roots[start:end] = _component_roots(known[start:end], is_similar)
            edges = np.unique(np.column_stack([known, roots])[known != roots], axis=0)
            yield pa.record_batch({"node": edges[:, 0], "component": edges[:, 1]})

    # Small partitions can still be CPU-heavy, so set the count explicitly to stop AQE from coalescing them. Range
    # partitioning, unlike hash partitioning, avoids assigning several full tiles to one task.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartitionByRange(
        num_partitions, *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "known")
    return partitioned.mapInArrow(find_edges, "node long, component long")


def _component_roots(
    known: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the minimum `known` node in each row's component. `known` must be sorted in ascending order."""
    roots = known.copy()
    unvisited = np.arange(len(known))
    while len(unvisited):
        root = known[unvisited[0]]
        reached, frontier = known[unvisited] == root, []
        while True:
            if reached.any():
                roots[unvisited[reached]] = root
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]
            if not (frontier and len(unvisited)):
                break
            reached = is_similar(frontier.pop(), unvisited)
            if reached.any() and not reached.all():
                reached = np.isin(known[unvisited], known[unvisited[reached]])
    return roots
