"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute each document's MinHash signature in one pass, applying universal hash functions to its shingles.
2. Deduplicate documents with identical shingle sets, so exact duplicates add no cost to later steps.
3. Bucket documents that match on an entire signature band. Verify pairs within each bucket on their signatures,
   with a generous margin, to form candidate *clusters*.
4. Re-read only the candidates' texts and confirm the edges within each cluster on the full shingle sets.

Steps 3 and 4 never enumerate pairs (see `linking`), and compute connected components with large-star and small-star.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    aggregate_for_skew_join,
    select_texts,
)
from rowrelay.llm.linking import Comparer, connect_similar
from rowrelay.llm.tasks.batches import (
    binary_array,
    list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_bounds,
    slice_batches,
)
from rowrelay.llm.tasks.words import mix64, split_words, window_hashes
from rowrelay.storage import stage, stage_and_count

# Maximum probability that signature verification rejects a pair at the similarity threshold.
_MAX_FALSE_NEGATIVE_RATE = 1e-6
# Apply all hash functions to this many shingles at a time, so each chunk stays in the CPU cache.
_CACHED_SHINGLES = 1 << 15

# DuckDB reference query for `near_duplicate_components` with defaults. Assumes a small `documents` table.
COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


class MinHash(NamedTuple):
    """Similarity and LSH banding settings for near-duplicate detection.

    A pair with similarity `s` shares no bucket with probability `(1 - s ** band_rows) ** bands`. With the defaults,
    that is about 2e-6 at the threshold and 5e-9 at a similarity of 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    @property
    def hash_count(self) -> int:
        """Number of hash values in a signature."""
        return self.bands * self.band_rows


def near_duplicate_components(
    docs: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity at or above the threshold.

    Text is ASCII-lowercased and split on ASCII whitespace. Documents are compared on the 64-bit hashes of their
    distinct shingles; a text shorter than the shingle width is one shingle. Null or blank text never matches.
    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` (whether `doc_id`
    equals `component_id`). Input rows are first deduplicated with `deduplicate_by_id`.
    """
    texts = deduplicate_by_id(select_texts(docs))
    signatures = stage(_compute_signatures(texts, settings))
    canonical_ids = aggregate_for_skew_join(
        signatures.filter(F.col("n_shingles") > 0),
        ["digest"],
        F.min("doc_id").alias("node"),
    )
    doc_nodes = stage(
        signatures.join(canonical_ids, "digest", "left").select(
            "doc_id", "n_shingles", "node"
        )
    )

    deduped = signatures.join(
        doc_nodes.filter(F.col("doc_id") == F.col("node")).select("doc_id", "node"),
        "doc_id",
    )
    find_isolated = partial(_find_isolated_nodes, texts, settings)
    clusters = connect_similar(
        _candidate_buckets(deduped, settings),
        _signature_comparer(settings),
        find_isolated,
    )
    components = connect_similar(
        _cluster_shingle_sets(texts, clusters, settings),
        _jaccard_comparer(settings),
        find_isolated,
    )

    joined = doc_nodes.withColumn("node", F.coalesce("node", "doc_id")).join(
        components, "node", "left"
    )
    labelled = joined.select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    return labelled.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _compute_signatures(texts: DataFrame, settings: MinHash) -> DataFrame:
    """Compute each document's shingle set `digest`, `sketch` (one byte per min-hash) and `bands` (eight bytes each)."""
    rng = np.random.default_rng(settings.seed)
    multipliers, increments = rng.integers(
        1 << 32, size=(2, settings.hash_count), dtype=np.uint32
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = _shingle_sets(batch["text"], settings.shingle_words)
            min_hashes = _hash_minima(
                shingles.astype(np.uint32), offsets, multipliers | 1, increments
            )
            mixed = mix64(
                min_hashes.astype(np.uint64) << 32
                | np.arange(settings.hash_count, dtype=np.uint64)
            )
            bands = mixed.reshape(len(batch), settings.bands, settings.band_rows).sum(
                axis=2
            )
            row_bounds = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "sketch": binary_array(
                        mixed.astype(np.uint8).ravel(), row_bounds * settings.hash_count
                    ),
                    "bands": binary_array(bands.ravel(), row_bounds * settings.bands),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, digest binary, sketch binary, bands binary",
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than `width` still produces a full shingle.
    padded_offsets = sizes_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(window_hashes(padded, width)[ranges(padded_offsets[:-1], counts)])
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = run_bounds(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _hash_minima(
    values: np.ndarray,
    offsets: np.ndarray,
    multipliers: np.ndarray,
    increments: np.ndarray,
) -> np.ndarray:
    """Return the minimum `(a * x + b) mod 2 ** 32` per ragged row, for each odd multiplier `a` and increment `b`."""
    min_hashes = np.zeros((len(offsets) - 1, len(multipliers)), np.uint32)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    for start, end in pairwise(run_bounds(offsets[nonempty_rows] // _CACHED_SHINGLES)):
        rows = nonempty_rows[start:end]
        chunk = values[offsets[rows[0]] : offsets[rows[-1] + 1]]
        row_starts = offsets[rows] - offsets[rows[0]]
        for hash_index, (multiplier, increment) in enumerate(
            zip(multipliers, increments)
        ):
            min_hashes[rows, hash_index] = np.minimum.reduceat(
                chunk * multiplier + increment, row_starts
            )
    return min_hashes


def _candidate_buckets(signatures: DataFrame, settings: MinHash) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes, deduplicating buckets with identical members."""
    band_keys = [
        F.xxhash64(F.substring("bands", 8 * band + 1, 8))
        for band in range(settings.bands)
    ]
    banded = signatures.select("node", F.explode(F.array(*band_keys)).alias("group"))
    buckets = banded.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    unique_buckets = (
        buckets.filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    bucket_ids = broadcast_if_small(*stage_and_count(unique_buckets.select("group")))
    members = banded.join(bucket_ids, "group").join(
        signatures.select("node", "sketch"), "node"
    )
    return stage(members.withColumn("size", F.lit(settings.hash_count)))


def _cluster_shingle_sets(
    texts: DataFrame, clusters: DataFrame, settings: MinHash
) -> DataFrame:
    """Return the members of each cluster with their full shingle sets in `sketch`."""
    members = clusters.select(
        F.explode(F.array("node", "component")).alias("doc_id"), "component"
    ).distinct()

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sketches = binary_array(
                *_shingle_sets(batch["text"], settings.shingle_words)
            )
            yield pa.record_batch(
                {
                    "group": batch["component"],
                    "node": batch["doc_id"],
                    "sketch": sketches,
                }
            )

    candidate_docs = texts.join(broadcast_if_small(*stage_and_count(members)), "doc_id")
    shingle_sets = candidate_docs.mapInArrow(
        compute_shingles, "group long, node long, sketch binary"
    )
    return stage(shingle_sets.withColumn("size", F.length("sketch")))


def _find_isolated_nodes(
    texts: DataFrame, settings: MinHash, nodes: DataFrame
) -> DataFrame:
    """Return the `nodes` that share too few shingles with all other `known` components combined to match any."""
    numerator, denominator = Fraction(str(settings.threshold)).as_integer_ratio()

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = _shingle_sets(batch["text"], settings.shingle_words)
            yield batch.select(["node", "known"]).append_column(
                "shingles", list_array(shingles.view(np.int64), offsets)
            )

    members = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(*stage_and_count(nodes)), "node"
    )
    shingle_sets = stage(
        members.mapInArrow(
            compute_shingles, "node long, known long, shingles array<long>"
        )
    )
    exploded = shingle_sets.select(
        "node", "known", F.explode("shingles").alias("shingle")
    )
    shared = aggregate_for_skew_join(
        exploded, ["shingle"], (F.min("known") < F.max("known")).alias("is_shared")
    ).filter("is_shared")
    is_isolated = denominator * F.count("is_shared") < numerator * F.count("*")
    flagged = (
        exploded.join(shared, "shingle", "left")
        .groupBy("node")
        .agg(is_isolated.alias("alone"))
    )
    return flagged.filter("alone").select("node")


def _signature_comparer(settings: MinHash) -> Comparer:
    """Build a comparer that rejects signatures with too few matches, based on the binomial tail at the threshold."""
    n, p = settings.hash_count, settings.threshold
    pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
    min_matches = sum(tail <= _MAX_FALSE_NEGATIVE_RATE for tail in accumulate(pmf))

    def comparer(data: np.ndarray, _: np.ndarray):
        signatures = data.reshape(-1, n)
        return (
            lambda row, others: (signatures[others] == signatures[row]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    return comparer


def _jaccard_comparer(settings: MinHash) -> Comparer:
    """Build an exact Jaccard comparer using integer arithmetic and bitmaps of the shingles shared within a tile."""
    numerator, denominator = Fraction(str(settings.threshold)).as_integer_ratio()

    def comparer(data: np.ndarray, byte_offsets: np.ndarray):
        offsets = byte_offsets // 8
        _, shingle_ids, counts = np.unique(
            data.view(np.uint64), return_inverse=True, return_counts=True
        )
        bit_positions = sizes_to_offsets(counts > 1)
        is_shared = counts[shingle_ids] > 1
        bits = bit_positions[shingle_ids[is_shared]].astype(np.uint64)
        sizes = np.diff(offsets)
        bitmaps = np.zeros((len(sizes), bit_positions[-1] // 64 + 1), np.uint64)
        np.add.at(
            bitmaps,
            (offsets_to_row_indices(offsets)[is_shared], bits >> 6),
            np.uint64(1) << (bits & 63),
        )

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            nonzero = np.flatnonzero(bitmaps[row])
            overlap = np.bitwise_count(
                bitmaps[np.ix_(others, nonzero)] & bitmaps[row, nonzero]
            ).sum(axis=1, dtype=np.int64)
            return denominator * overlap >= numerator * (
                sizes[others] + sizes[row] - overlap
            )

        return is_similar

    return comparer
