"""Tests that skew-aware operators match their reference results and spread hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowrelay.functions.bitmaps import mask_below, pack_bits, explode_bits, word_index
from rowrelay.operators.graph import find_chain_ends, label_components
from rowrelay.operators.numbering import number_rows, number_rows_per_key
from rowrelay.operators.prefilter import bloom_filter_rows
from rowrelay.operators.ranges import add_covering_range_min_max, join_disjoint_ranges
from rowrelay.operators.skew import build_hot_key_condition, lookup
from rowrelay.operators.timelines import (
    previous_max,
    previous_non_null,
    scan_timelines,
    total,
    next_non_null,
)
from rowrelay.session import HOT_ROWS, TASK_ROWS
from tests.conftest import configured
from tests.support.data import assert_same_rows, rows_of
from tests.support.sequential import find_connected_components


@pytest.fixture
def skewed(strained):
    """Skewed DataFrame: half of the rows have key 7, a quarter have a null key, and the rest are evenly distributed."""
    key_expr = (
        "int(CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 150 END) AS key"
    )
    return strained.range(1200).selectExpr(
        key_expr, "id % 3 AS part", "id - 600 AS at", "nullif(hash(id) % 5, 0) AS value"
    )


def get_largest_task_fraction(df):
    partition_counts = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("count"), F.max(F.hash("*"))
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_condition_matches_only_hot_keys(skewed):
    assert {
        row.key
        for row in skewed.filter(build_hot_key_condition(skewed, ["key"])).collect()
    } == {7, None}
    assert build_hot_key_condition(skewed, ["at"]) is None


def test_large_uniform_dataset_has_no_hot_keys(strained):
    with configured(strained, {HOT_ROWS: "70"}):
        assert build_hot_key_condition(strained.range(4_000_000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(strained, skewed, how):
    lookup_df = strained.range(0, 100, 7).selectExpr(
        "id AS key", "explode(array('x', 'y')) AS label"
    )
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], how),
        rows_of(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_reduces_skew(strained, skewed):
    lookup_df = strained.range(100).selectExpr("id AS key", "-id AS label")
    assert get_largest_task_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert get_largest_task_fraction(lookup(skewed, lookup_df, ["key"])) < 0.35


def test_scan_timelines_matches_window_functions_and_reduces_skew(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("part", "at")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.withColumns(
        {
            "last": F.last(value, True).over(preceding),
            "next": F.first(value, True).over(following),
            "top": F.max(value).over(preceding),
            "positives": F.count_if(value > 0).over(preceding),
        }
    )
    measures = {
        "last": previous_non_null(value),
        "next": next_non_null(value),
        "top": previous_max(value),
        "positives": total(value > 0),
    }
    actual_df = scan_timelines(skewed.union(skewed), ["key"], ["part", "at"], measures)
    assert_same_rows(actual_df, rows_of(expected_df))
    assert get_largest_task_fraction(expected_df) > 0.5
    assert get_largest_task_fraction(actual_df) < 0.35


def test_rows_are_numbered_consecutively_across_partitions(skewed):
    numbered_df, row_count = number_rows(skewed, ["key", "at"], "number", first=-5)
    assert row_count == 1200
    assert [row.number for row in numbered_df.orderBy("key", "at").collect()] == list(
        range(-5, 1195)
    )


def test_number_rows_per_key_matches_row_number_and_reduces_skew(skewed):
    expected_df = skewed.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("key").orderBy("part", "at")) - 1,
    )
    numbered_df = number_rows_per_key(skewed, "key", ["part", "at"], "place")
    assert_same_rows(numbered_df, rows_of(expected_df))
    assert get_largest_task_fraction(numbered_df) < 0.35


@pytest.mark.parametrize("task_rows", [1, 30, 1000])
def test_find_chain_ends_follows_long_and_merging_chains(strained, task_rows):
    edges = (
        {node: node + 1 for node in range(40)}
        | {node: 20 for node in range(100, 160)}
        | {200: 201}
    )
    expected = [(node, 40, 40 - node) for node in range(40)] + [
        (node, 40, 21) for node in range(100, 160)
    ]
    with configured(strained, {TASK_ROWS: str(task_rows)}):
        chain_ends_df = find_chain_ends(
            strained.createDataFrame(edges.items(), "node LONG, next LONG"), len(edges)
        )
    assert sorted(chain_ends_df.collect()) == [*expected, (200, 201, 1)]


def test_label_components_on_path_star_and_random_graphs(strained):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(700, 900)
    ]
    edges += [tuple(rng.sample(range(2000, 2500), 2)) for _ in range(300)]
    expected = [
        (node, min(component), len(component))
        for node, component in find_connected_components(edges).items()
    ]
    edges_df = strained.createDataFrame(
        [*edges, *edges, (9000, 9000), (9001, None)], "a LONG, b LONG"
    )
    assert sorted(label_components(edges_df).collect()) == sorted(expected)


def test_bitmap_round_trip_and_masking(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 69, 70, 2**32, 2**63 - 1]
    df = spark.createDataFrame([(number,) for number in numbers * 2], "n LONG")
    bitmap_df = (
        df.groupBy(word_index("n"))
        .agg(pack_bits("n").alias("bits"))
        .withColumn("limit", F.lit(70))
    )
    bitmap_df = bitmap_df.withColumn(
        "low", mask_below("limit").bitwiseAND(F.col("bits"))
    )
    assert (
        sorted(row[0] for row in bitmap_df.select(explode_bits("bits")).collect())
        == numbers
    )
    assert sorted(
        row[0] for row in bitmap_df.select(explode_bits("low")).collect()
    ) == [n for n in numbers if n < 70]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(string(id % 3), '0') AS tag")
    keys_df = df.filter("id % 50 = 0").selectExpr("int(id) AS id", "tag")
    candidate_ids = {row.id for row in bloom_filter_rows(df, keys_df).collect()}
    assert candidate_ids >= set(range(0, 20_000, 50)) and len(candidate_ids) < 405


def test_range_joins_match_brute_force(strained):
    rng, points = Random(5), [*range(-40, 90), 2**40]
    bounds = [
        (low, low + rng.choice([-1, 0, 1, 2, 7, 8, 33]))
        for low in rng.choices(range(-30, 60), k=40)
    ]
    ranges = [
        ("a", range_id, *pair)
        for range_id, pair in enumerate([*bounds, (80, 2**41), (-(2**50), -35)])
    ]
    ranges_df = strained.createDataFrame(
        [*ranges, ("b", -1, 0, 9)], "log STRING, number INT, low LONG, high LONG"
    )
    points_df = strained.createDataFrame(
        [("a", point) for point in points], "log STRING, point LONG"
    )
    matches = {
        point: [range_id for _, range_id, low, high in ranges if low <= point < high]
        for point in points
    }

    joined_df = join_disjoint_ranges(points_df, "point", ranges_df, ["log"]).select(
        "point", "number"
    )
    assert sorted(joined_df.collect()) == [
        (point, range_id) for point in points for range_id in matches[point]
    ]
    min_max_df = add_covering_range_min_max(
        points_df, "point", ranges_df, ["log"], "number"
    ).drop("log")
    assert sorted(min_max_df.collect()) == [
        (point, min(ids), max(ids)) for point, ids in matches.items() if ids
    ]
