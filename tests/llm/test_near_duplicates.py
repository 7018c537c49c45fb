"""Tests near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations, pairwise

import pytest

from rowrelay.llm import linking
from rowrelay.llm.components import connected_components
from rowrelay.llm.near_duplicates import MinHash, near_duplicate_components
from tests.conftest import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    find_connected_components,
    words_of,
)
from tests.support.data import assert_same_rows


def brute_force_duplicate_groups(texts, shingle_size=5, threshold_percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
        > 0
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def corpus():
    generator = TextGenerator(1)
    base_text = generator.prose(120)
    boilerplate = generator.prose(60)
    long_text = generator.prose(40_000)
    threshold_words = generator.prose(44).split()
    sliding_window_words = generator.prose(400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 30,
        *(generator.edited(base_text, generator.randrange(1, 7)) for _ in range(60)),
        *(f"{boilerplate} {generator.prose(length)}" for length in range(3, 40)),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 12)
        ),
        *(
            " ".join(words)
            for words in (threshold_words, threshold_words[:34], threshold_words[11:])
        ),
        long_text,
        generator.edited(long_text, 500),
        "a a a a a a a a",
        "A\ta a  a a",
    ]
    return dict(zip(generator.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


def test_duplicate_groups_match_brute_force(session):
    texts = corpus()
    result = near_duplicate_components(documents(session, list(texts.values()), texts))
    assert_same_rows(result, brute_force_duplicate_groups(texts))


def test_shared_boilerplate_does_not_trigger_blockwise_comparison(spark, monkeypatch):
    generator = TextGenerator(3)
    tile_row_counts = []
    original_outsider_tiles = linking._outsider_tiles
    monkeypatch.setattr(
        linking,
        "_outsider_tiles",
        lambda *args: tile_row_counts.append(original_outsider_tiles(*args).count())
        or original_outsider_tiles(*args),
    )
    boilerplate = generator.prose(100)
    texts = [f"{boilerplate} {generator.prose(45)}" for _ in range(300)]
    texts += [generator.edited(text, 1) for text in texts[:30]]
    with configured(spark, {linking.BLOCK_ROWS_CONF: "6"}):
        assert_same_rows(
            near_duplicate_components(documents(spark, texts)),
            brute_force_duplicate_groups(dict(enumerate(texts))),
        )
    assert tile_row_counts == [0]


def test_custom_shingle_size_and_threshold(spark):
    texts = corpus()
    settings = MinHash(shingle_words=3, threshold=0.5, bands=64, band_rows=2)
    result = near_duplicate_components(
        documents(spark, list(texts.values()), texts), settings
    )
    assert_same_rows(result, brute_force_duplicate_groups(texts, 3, 50))


def test_deduplicates_doc_ids_and_drops_null_ids(spark):
    docs = documents(spark, ["b", "b", "a", None, "b", "b"], [1, 1, 2, 2, 2, None])
    assert_same_rows(
        near_duplicate_components(docs), brute_force_duplicate_groups({1: "b", 2: "b"})
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert_same_rows(
        near_duplicate_components(documents(spark, texts)),
        brute_force_duplicate_groups(dict(enumerate(texts))),
    )


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = TextGenerator(2).sample(range(1000, 2000), 200)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(50)),
        (60, 61),
        (61, 60),
        (70, 70),
    ]
    result = connected_components(
        spark.createDataFrame([*edges, (80, None)], "a long, b long"), "a", "b"
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result.collect()) == sorted(
        (node, root) for node, root in components.items() if node != root
    )
