"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Both steps preserve connectivity and never increase the edge count. Each aggregates to find every node's minimum
neighbour and joins the result back to the edges, so no task holds a full adjacency list. The number of iterations is
logarithmic in component size, and the edges are staged after each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.corpus import aggregate_for_skew_join
from rowrelay.storage import stage, stage_and_count


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` with its `component` (the minimum reachable node), omitting the minimum nodes themselves.

    `df` is an undirected edge list and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    normalized = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = stage(normalized.filter(F.col("high") > F.col("low")).distinct())
    changed = True
    while changed:
        edges, changed = stage_and_count(
            _small_star(_large_star(edges)), F.col("changed")
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    changed = F.col("smallest").isNotNull().alias("changed")
    return edges.join(parents, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low"), changed
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    changed = F.col("low") != F.col("smallest")
    updated_edges = edges.join(_min_neighbours(edges), "high").select(
        F.when(changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        (F.col("changed") | changed).alias("changed"),
    )
    return updated_edges.groupBy("high", "low").agg(
        F.bool_or("changed").alias("changed")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("smallest"))
