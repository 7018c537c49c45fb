"""Finding short test items inside long documents, by a size-partitioned MinHash containment search.

Jaccard signatures cannot see an item of a dozen shingles in a document of a million, so the sketches here are lopsided.
An item keeps its `k` least shingle hashes. A document keeps all of its hashes up to a ceiling, which makes its sketch
grow with its size. The share of an item's minima that a document holds estimates the item's containment in it.

Items are partitioned by size, and each partition gets its own `k` and ceiling. `k` exceeds the number of shingles that
the partition's largest item may lack, so a document that contains enough of an item always holds some of its minima:
the search misses nothing. A document is sketched only for the partitions whose items it is large enough to contain.
Candidates are then verified on the shingles themselves.

Everything is a built-in expression. No text is shuffled while the candidates are few enough to broadcast.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowrelay.functions.evaluation import let
from rowrelay.llm.corpus import broadcast_if_small, deduplicate_by_id, select_texts
from rowrelay.llm.terms import extract_terms
from rowrelay.storage import stage, stage_and_count

# What `find_contamination` returns by default, for DuckDB on small tables whose items have five words or more.
CONTAINMENT_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS t FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, unnest([array_to_string(t[i:i + 4], ' ') FOR i IN range(1, len(t) - 3)]) AS s
    FROM terms
), items AS (
    SELECT id AS item_id, s, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (s) WHERE NOT is_item
GROUP BY id, item_id, item_shingles HAVING 4 * count(*) >= 3 * item_shingles
"""


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    least_hits: int = 3,
) -> DataFrame:
    """Every pair of a document and a test item (`item_id`, `text`) with at least `threshold` of the item's shingles.

    Shingles are runs of `shingle_words` terms, so case and punctuation do not hide an item. A shorter item is one
    shingle and must occur whole. Returns `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment`.
    A candidate must hold `least_hits` of an item's minima or more, which changes the work and not the result.

    Documents and items without terms match nothing. Documents count as `one_per_id` says. Repeated items count once,
    and items that only share an id, or have none, are each searched on their own.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    share = Fraction(str(threshold))
    texts = deduplicate_by_id(select_texts(docs))
    sketched = stage(_sketch_items(items, share, shingle_words, least_hits))
    bounds = [
        F.min("needed").alias("needed"),
        F.max(F.array_max("minima")).alias("ceiling"),
    ]
    partitions = sketched.groupBy("width", "size_limit").agg(*bounds).collect()
    widths = sorted({partition.width for partition in partitions} | {shingle_words})

    minima = broadcast_if_small(
        *stage_and_count(
            sketched.select("item", "least_hits", F.explode("minima").alias("hash"))
        )
    )
    probes = texts.select(
        "doc_id", F.explode(_sketch_document(partitions, widths)).alias("hash")
    )
    pairs = probes.join(minima, "hash").groupBy("doc_id", "item", "least_hits")
    hits = pairs.agg(F.count_distinct("hash").alias("hits"))
    candidates, count = stage_and_count(
        hits.filter(F.col("hits") >= F.col("least_hits")).select("doc_id", "item")
    )

    suspects = texts.join(
        broadcast_if_small(candidates.select("doc_id"), count), "doc_id", "left_semi"
    )
    return _verify_candidates(candidates, suspects, sketched, widths)


def _sketch_items(
    items: DataFrame, share: Fraction, shingle_words: int, least_hits: int
) -> DataFrame:
    """Per item: its `shingles`, how many are `needed`, its partition (`width`, `size_limit`) and its `minima`."""

    def needed_of(size: Column) -> Column:
        return F.ceil(size.cast("long") * share.numerator / share.denominator)

    distinct = (
        items.select("item_id", extract_terms("text").alias("terms"))
        .filter(F.size("terms") > 0)
        .distinct()
    )
    width = F.least(F.size("terms"), F.lit(shingle_words))
    starts = F.sequence(F.lit(1), F.size("terms") - width + 1)
    shingles = F.array_distinct(
        F.transform(starts, lambda start: F.slice("terms", start, width))
    )
    named = F.to_json(
        F.struct("item_id", F.md5(F.array_join("terms", " ")).alias("digest"))
    )
    sets = distinct.select(
        "item_id", named.alias("item"), width.alias("width"), shingles.alias("shingles")
    )

    size = F.size("shingles")
    size_limit = F.pow(2, F.ceil(F.log2(size))).cast("long")
    sketch_size = (size_limit - needed_of(size_limit) + least_hits).cast("int")
    hashes = F.array_distinct(
        F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    )
    sized = {
        "needed": needed_of(size),
        "size_limit": size_limit,
        "minima": F.slice(F.sort_array(hashes), 1, sketch_size),
    }
    return sets.withColumns(sized).withColumn(
        "least_hits", F.size("minima") - (size - F.col("needed"))
    )


def _sketch_document(partitions: list[Row], widths: list[int]) -> Column:
    """The hashes of a text's shingles up to the highest ceiling of any partition that it is large enough for."""

    def low_hashes(terms: Column, width: int) -> Column:
        fitting = (
            F.when(F.size(terms) - width + 1 >= p.needed, p.ceiling)
            for p in partitions
            if p.width == width
        )
        ceiling = reduce(F.greatest, fitting, F.lit(None).cast("long"))
        hashes = _map_shingles(terms, width, lambda words: F.xxhash64(*words))
        return let(
            ceiling, lambda highest: F.filter(hashes, lambda value: value <= highest)
        )

    return let(
        extract_terms("text"),
        lambda terms: F.concat(*(low_hashes(terms, width) for width in widths)),
    )


def _verify_candidates(
    candidates: DataFrame, suspects: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the shingles that each candidate pair shares, word for word, and keep the pairs with enough."""

    def phrases(terms: Column) -> Column:
        return F.concat(
            *(
                _map_shingles(terms, width, lambda words: F.concat_ws(" ", *words))
                for width in widths
            )
        )

    phrase = F.explode(
        F.transform("shingles", lambda shingle: F.array_join(shingle, " "))
    ).alias("phrase")
    wanted = items.select(
        "item",
        "item_id",
        "needed",
        F.size("shingles").cast("long").alias("item_shingles"),
        phrase,
    )
    any_wanted = broadcast_if_small(
        *stage_and_count(wanted.select(F.xxhash64("phrase").alias("hash")).distinct())
    )
    present = suspects.select(
        "doc_id",
        F.explode(F.array_distinct(let(extract_terms("text"), phrases))).alias(
            "phrase"
        ),
    )
    relevant = present.join(
        any_wanted, F.xxhash64("phrase") == F.col("hash"), "left_semi"
    )

    shared = candidates.join(wanted, "item").join(
        relevant, ["doc_id", "phrase"], "left_semi"
    )
    counted = shared.groupBy(
        "doc_id", "item", "item_id", "item_shingles", "needed"
    ).count()
    return counted.filter(F.col("count") >= F.col("needed")).select(
        "doc_id",
        "item_id",
        F.col("count").alias("shared_shingles"),
        "item_shingles",
        (F.col("count") / F.col("item_shingles")).alias("containment"),
    )


def _map_shingles(terms: Column, width: int, function) -> Column:
    """`function` of the list of words of each shingle."""
    firsts = F.slice(terms, 1, F.greatest(F.size(terms) - width + 1, F.lit(0)))
    return F.transform(
        firsts,
        lambda word, at: function(
            [word, *(F.get(terms, at + step) for step in range(1, width))]
        ),
    )
