"""Chain traversal and connected components, each in a logarithmic number of staged iterations.

Both algorithms shrink the unresolved part of the graph on each iteration. Once it fits within `TASK_ROWS`,
a single task finishes it, avoiding the many iterations that a few long chains would otherwise require.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.local_graphs import local_ends, local_leaders
from rowrelay.model import struct_of
from rowrelay.operators.skew import lookup
from rowrelay.session import TASK_ROWS, get_size_setting
from rowrelay.storage import stage, stage_and_count


def find_chain_ends(links: DataFrame, link_count: int) -> DataFrame:
    """Resolve `link_count` staged, acyclic links `(node, next)`, at most one per node, to `(node, end, hops)`.

    Uses pointer jumping: each iteration replaces a node's pointer with its successor's pointer, doubling the
    distance covered. A link is `open` until its `end` is known to be a terminal node.
    """
    active = links.selectExpr("node", "next AS end", "1L AS hops", "true AS open")
    resolved: list[DataFrame] = []
    while link_count > get_size_setting(links.sparkSession, TASK_ROWS):
        advanced, link_count = stage_and_count(
            _jump_pointers(active, [active, *resolved]), F.col("open")
        )
        resolved.append(advanced.filter("NOT open"))
        active = advanced.filter("open")
    remaining = active.drop("open").repartition(1)
    remaining = remaining.mapInArrow(local_ends, remaining.schema.toNullable())
    return (
        reduce(
            DataFrame.unionByName, resolved, _jump_pointers(remaining, resolved)
        ).drop("open")
        if resolved
        else remaining
    )


def _jump_pointers(active: DataFrame, known_links: list[DataFrame]) -> DataFrame:
    successors = reduce(DataFrame.unionByName, known_links).selectExpr(
        "node AS end", "struct(end, hops, open) AS ahead"
    )
    return lookup(active, successors, ["end"]).selectExpr(
        "node",
        "coalesce(ahead.end, end) AS end",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.open, false) AS open",
    )


def component_leaders(edges: DataFrame) -> DataFrame:
    """Return `(node, leader)` for each node linked to another by edges `(a, b)`; one member leads each component.

    Uses randomized contraction. Nodes are hashed to random priorities, and each task finds the components of its
    own bounded partition of the edges. Every node then adopts the lowest-hash leader that any task found for it,
    and the remaining edges between different leaders form the next, smaller graph.
    """
    max_task_rows = get_size_setting(edges.sparkSession, TASK_ROWS)
    edges, edge_count = stage_and_count(_normalize_edges(edges))
    leader_mappings: list[DataFrame] = []
    while edge_count > max_task_rows:
        seed = len(leader_mappings)
        partitioned = edges.repartitionByRange(
            math.ceil(edge_count / max_task_rows), "a", "b"
        )
        lowest_hash_leader = F.min_by(
            "leader", F.xxhash64("leader", F.lit(seed))
        ).alias("leader")
        leader_mappings.append(
            stage(
                _leaders_per_task(partitioned, seed)
                .groupBy("node")
                .agg(lowest_hash_leader)
            )
        )
        edges, edge_count = stage_and_count(
            _normalize_edges(_contract_edges(edges, leader_mappings[-1]))
        )
    final_leaders = stage(_leaders_per_task(edges.coalesce(1), len(leader_mappings)))
    return reduce(_compose_leaders, reversed(leader_mappings), final_leaders)


def label_components(edges: DataFrame) -> DataFrame:
    """Return `(node, group_id, group_size)` for each linked node; `group_id` is its component's smallest node."""
    members = component_leaders(edges)
    components = members.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, components, ["leader"], "inner").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _leaders_per_task(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_lot", f"xxhash64(b, {seed}) AS b_lot"
    )
    return hashed_edges.mapInArrow(
        local_leaders, struct_of(node=node_type, leader=node_type)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_a_leader = lookup(edges, leaders.toDF("a", "a_leader"), ["a"], "inner")
    with_a_leader = stage(with_a_leader.select("a_leader", "b"))
    return lookup(
        with_a_leader, leaders.toDF("b", "b_leader"), ["b"], "inner"
    ).selectExpr("a_leader AS a", "b_leader AS b")


def _compose_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    merged = lookup(
        earlier, later.selectExpr("node AS leader", "leader AS final"), ["leader"]
    )
    return stage(merged.selectExpr("node", "coalesce(final, leader) AS leader"))
