"""SimHash fingerprints and exact neighbour search within a Hamming radius (Manku et al., WWW 2007).

Each term's hash adds or subtracts the term's weight at each of 64 bit positions, so similar texts differ in few bits.
The search splits the bits into blocks. Two fingerprints within the radius differ in at most that many blocks, so they
share a key in the *table* keyed on a combination of their matching blocks. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.evaluation import let
from rowrelay.llm.corpus import deduplicate_by_id, aggregate_for_skew_join, select_texts
from rowrelay.llm.terms import extract_terms
from rowrelay.storage import stage

BITS = 64

# Upper bound on the average number of fingerprints collected into one row for comparison. Does not affect results.
BUCKET_ROWS_CONF = "spark.rowrelay.llm.bucketRows"
_DEFAULT_BUCKET_ROWS = 256

# A term's length is packed into the low bits of its hash while term frequencies are counted.
_LENGTH_BITS = 4
_MAX_LENGTH_WEIGHT = (1 << _LENGTH_BITS) - 1


def fingerprint_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys`, which must uniquely identify a row, and the 64-bit `fingerprint` of each row's `text`.

    A term's weight is its length, capped at 15, times `1 + log2` of its term frequency. Long words tend to be rare, so
    length approximates IDF, while a fingerprint depends only on its own text and stays comparable across corpora.
    A bit is set if its weighted sum is positive. A null text or one without terms has fingerprint 0.
    """
    terms = df.select(*keys, F.inline_outer(_weighted_terms(F.col("text"))))
    bit_sums = (
        f"sum(((shiftright(hash, {bit}) & 1) * 2 - 1) * weight)" for bit in range(BITS)
    )
    fingerprint_sql = " | ".join(
        f"if({total} > 0, shiftleft(1L, {bit}), 0L)"
        for bit, total in enumerate(bit_sums)
    )
    return terms.groupBy(*keys).agg(F.expr(fingerprint_sql).alias("fingerprint"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` (see `fingerprint_rows`). Input rows go through `deduplicate_by_id`."""
    return fingerprint_rows(deduplicate_by_id(select_texts(docs)), ["doc_id"])


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return each pair of distinct fingerprints within `radius` bits once, as `fingerprint`, `other` and `distance`."""
    distinct = stage(fingerprints.select("fingerprint").dropna().distinct())
    pairs = _neighbour_lists(distinct, radius, blocks).select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return pairs.filter(F.col("fingerprint") < F.col("other")).withColumn(
        "distance", distance
    )


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Count the other rows within `radius` bits of each (`doc_id`, `fingerprint`) row, without materializing pairs.

    Returns `doc_id`, `fingerprint`, `n_near` (the neighbour count) and `first_near_id` (the smallest id among the row
    and its neighbours). Duplicate fingerprints are searched only once. A null fingerprint has no neighbours.
    More `blocks` give more tables with longer keys; the default's 32-bit keys suit billions of rows.
    """
    docs = fingerprints.select("doc_id", "fingerprint")
    grouped = docs.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct = stage(
        grouped.agg(F.count("*").alias("rows"), F.min("doc_id").alias("first_id"))
    )
    neighbour_count = F.aggregate(
        "near.rows", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    neighbour_stats = _neighbour_lists(distinct, radius, blocks).select(
        "fingerprint", neighbour_count, F.array_min("near.first_id")
    )
    agg_exprs = [
        (F.sum("rows") - 1).alias("n_near"),
        F.min("first_id").alias("first_near_id"),
    ]
    counts = docs.join(
        aggregate_for_skew_join(
            distinct.union(neighbour_stats), ["fingerprint"], *agg_exprs
        ),
        "fingerprint",
        "left",
    )
    filled_cols = {
        "n_near": F.coalesce("n_near", F.lit(0)),
        "first_near_id": F.coalesce("first_near_id", "doc_id"),
    }
    return counts.withColumns(filled_cols).select("doc_id", "fingerprint", *filled_cols)


def _weighted_terms(text: Column) -> Column:
    """Return each distinct term's `hash` and `weight`. Terms are counted within the row, as runs of sorted hashes."""

    def encode_term(term: Column) -> Column:
        return F.shiftleft(F.xxhash64(term), _LENGTH_BITS) + F.least(
            F.length(term), F.lit(_MAX_LENGTH_WEIGHT)
        )

    def compute_weights(codes: Column) -> Column:
        def build_term(end: Column, start: Column) -> Column:
            code = F.get(codes, end - 1)
            weight = (
                code.bitwiseAND(_MAX_LENGTH_WEIGHT) * (1 + F.log2(end - start))
            ).cast("long")
            return F.struct(F.xxhash64(code).alias("hash"), weight.alias("weight"))

        run_ends = F.array_compact(
            F.transform(
                codes,
                lambda code, i: F.when(~code.eqNullSafe(F.get(codes, i + 1)), i + 1),
            )
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, i: build_term(
                    end, F.coalesce(F.get(ends, i - 1), F.lit(0))
                ),
            ),
        )

    return let(
        F.sort_array(F.transform(extract_terms(text), encode_term)), compute_weights
    )


def _table_masks(radius: int, blocks: int) -> list[int]:
    """Return the bitmask of each table's key, as a signed 64-bit integer."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {BITS}"
        )
    block_masks = [
        (1 << BITS * (block + 1) // blocks) - (1 << BITS * block // blocks)
        for block in range(blocks)
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _neighbour_lists(distinct: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Return rows of `fingerprint` and a `near` array. Across a fingerprint's rows, each neighbour occurs exactly once.

    Each bucket is split into slices of bounded size, and every fingerprint in the bucket probes every slice. To avoid
    duplicates, a neighbour is reported only in the first table where the two keys match.
    """
    masks = _table_masks(radius, blocks)
    bucket_rows = int(
        distinct.sparkSession.conf.get(BUCKET_ROWS_CONF, str(_DEFAULT_BUCKET_ROWS))
    )
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    entries = distinct.select(
        F.struct("*").alias("row"), F.posexplode(keys).alias("table", "key")
    )
    bucket_sizes = aggregate_for_skew_join(
        entries, ["table", "key"], F.count("*").alias("size")
    ).filter(F.col("size") > 1)
    candidates = stage(
        entries.join(bucket_sizes, ["table", "key"]).withColumn(
            "slices", F.ceil(F.col("size") / bucket_rows)
        )
    )

    slice_id = F.pmod(F.xxhash64("row.fingerprint"), F.col("slices")).alias("slice")
    slices = aggregate_for_skew_join(
        candidates.select("*", slice_id),
        ["table", "key", "slice"],
        F.collect_list("row").alias("rows"),
    )
    all_slice_ids = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    ).alias("slice")
    probes = candidates.select("table", "key", "row.fingerprint", all_slice_ids)

    def is_new_neighbour(row: Column) -> Column:
        diff_bits = row["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        matching_tables = (
            F.when(diff_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        )
        return F.bit_count(diff_bits).between(1, radius) & (
            reduce(F.coalesce, matching_tables) == F.col("table")
        )

    joined = probes.join(slices, ["table", "key", "slice"])
    return joined.select(
        "fingerprint", F.filter("rows", is_new_neighbour).alias("near")
    )
