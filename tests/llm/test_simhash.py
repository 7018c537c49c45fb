"""Tests SimHash fingerprints against a reference implementation, and neighbour search against brute force."""

import math
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
import regex
import xxhash

from rowrelay.llm.simhash import (
    count_neighbours,
    fingerprint_documents,
    near_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents

SPARK_SEED = 42


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def by_voting(text):
    bit_weights = [0] * 64
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ).items():
        length = min(len(term), 15)
        encoded_term = (
            xxhash.xxh64_intdigest(term.encode(), SPARK_SEED) << 4 | length
        ) % 2**64
        term_hash = xxhash.xxh64_intdigest(
            encoded_term.to_bytes(8, "little"), SPARK_SEED
        )
        for bit in range(64):
            bit_weights[bit] += int(length * (1 + math.log2(count))) * (
                1 if term_hash >> bit & 1 else -1
            )
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab cd",
        "x " * 70_000 + "y",
        "a" * 40,
        *(TextGenerator(size).prose(size, 300) for size in (5, 50, 5000)),
    ]
    docs = documents(
        spark, [*texts, texts[-1], "no id"], [*range(len(texts)), len(texts) - 1, None]
    )
    assert sorted(fingerprint_documents(docs).collect()) == list(
        enumerate(map(by_voting, texts))
    )


def test_hamming_distance_increases_with_edit_count(spark):
    generator = TextGenerator(6)
    texts = [
        generator.edited(base_text, num_edits)
        for base_text in (generator.prose(300) for _ in range(20))
        for num_edits in (0, 2, 100, 3000)
    ]
    fingerprints = dict(fingerprint_documents(documents(spark, texts)).collect())
    minor_edit_distance, major_edit_distance, rewrite_distance = (
        mean(
            hamming_distance(fingerprints[i], fingerprints[i + offset])
            for i in range(0, 80, 4)
        )
        for offset in (1, 2, 3)
    )
    assert (
        minor_edit_distance < 4
        and 10 < major_edit_distance < 20
        and 28 < rewrite_distance < 36
    )


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 7), (0, 1)])
def test_finds_all_neighbours_within_radius(session, radius, blocks):
    generator = TextGenerator(7)
    centres = [0, 2**64 - 1, generator.getrandbits(64)]
    flip_masks = (
        sum(
            1 << bit
            for bit in generator.sample(range(0, 64, 3), generator.randrange(5))
        )
        for _ in range(150)
    )
    values = [to_signed_int64(generator.choice(centres) ^ mask) for mask in flip_masks]
    fingerprints = session.createDataFrame(
        [(*row, 0) for row in enumerate([*values, None])],
        "doc_id long, fingerprint long, rows int",
    )

    expected_pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert (
        sorted(near_fingerprints(fingerprints, radius, blocks).collect())
        == expected_pairs
    )
    neighbour_ids = [
        [
            doc_id
            for doc_id, other in enumerate(values)
            if hamming_distance(value, other) <= radius
        ]
        for value in values
    ]
    expected = [
        (doc_id, value, len(ids) - 1, ids[0])
        for doc_id, (value, ids) in enumerate(zip(values, neighbour_ids))
    ]
    assert sorted(count_neighbours(fingerprints, radius, blocks).collect()) == [
        *expected,
        (150, None, 0, 150),
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_neighbours(fingerprint_documents(documents(spark, []))).count() == 0
