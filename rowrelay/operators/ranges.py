"""Range joins between integers and half-open ranges `[low, high)`, implemented as equi-joins on aligned tiles.

A *tile* at level n is a bin of the `2 ** n` integers that differ only in their lowest n bits. Each integer belongs to
one tile per level, so it probes only a few tiles, and ranges are never exploded in proportion to their length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.operators.skew import lookup


def join_disjoint_ranges(
    points: DataFrame, point_col: str, ranges: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each row of `points` to the ranges that match on `join_keys` and contain its `point_col` value.

    The ranges should have little or no overlap. Each is indexed by the one or two tiles it intersects at the lowest
    level whose tile size is at least its length, so a probe returns few false positives.
    """
    leveled_ranges = ranges.filter("low < high").withColumn(
        "level", F.expr("length(bin(high - 1 - low))")
    )
    tiles = leveled_ranges.withColumn(
        "tile",
        F.expr(
            "explode(sequence(shiftright(low, level), shiftright(high - 1, level)))"
        ),
    )
    candidates = _join_points_to_tiles(
        points, point_col, tiles, leveled_ranges, join_keys
    )
    return candidates.filter(F.col(point_col).between(F.col("low"), F.col("high") - 1))


def add_covering_range_min_max(
    points: DataFrame,
    point_col: str,
    ranges: DataFrame,
    join_keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return each distinct point covered by a range, with the `least` and `greatest` `value_col` of its covering ranges.

    The ranges may overlap arbitrarily, so they are never joined directly to points. Each is decomposed exactly into
    at most two tiles per level, as in a segment tree, and the tiles are aggregated before the join.
    """
    levels = F.expr("explode(sequence(0, length(bin(high - low)) - 1))")
    leveled_ranges = ranges.filter("low < high").withColumn("level", levels)
    tile_bounds = leveled_ranges.selectExpr(
        *join_keys,
        value_col,
        "level",
        "-shiftright(-low, level) AS low",
        "shiftright(high, level) AS high",
    )
    boundary_tiles = F.expr(
        "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL)))"
    )
    tiles = (
        tile_bounds.filter("low < high")
        .withColumn("tile", boundary_tiles)
        .filter("tile IS NOT NULL")
        .groupBy(*join_keys, "level", "tile")
        .agg(F.min(value_col).alias("least"), F.max(value_col).alias("greatest"))
    )
    matches = _join_points_to_tiles(points, point_col, tiles, leveled_ranges, join_keys)
    return matches.groupBy(*points.columns).agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest")
    )


def _join_points_to_tiles(
    points: DataFrame,
    point_col: str,
    tiles: DataFrame,
    levels: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Join each point to its tile on every level that is in use."""
    probes = lookup(
        points, levels.select(*join_keys, "level").distinct(), join_keys, "inner"
    )
    probes = probes.withColumn("tile", F.expr(f"shiftright(`{point_col}`, level)"))
    return lookup(probes, tiles, [*join_keys, "level", "tile"], "inner").drop(
        "level", "tile"
    )
