"""Tests the containment search against a brute-force comparison of every benchmark item with every document."""

import pytest
import regex

from rowrelay.llm.decontamination import find_contamination
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support.data import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string, hash string"


def terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles(words, shingle_size):
    return {
        tuple(words[i : i + shingle_size]) for i in range(len(words) - shingle_size + 1)
    }


def brute_force_matches(texts, items, threshold_percent):
    for item_id, words in {
        (item_id, tuple(terms(text))) for item_id, text in items if terms(text)
    }:
        shingle_size = min(5, len(words))
        item_shingles = shingles(words, shingle_size)
        for doc_id, text in enumerate(texts):
            shared_count = len(item_shingles & shingles(terms(text), shingle_size))
            if 100 * shared_count >= threshold_percent * len(item_shingles):
                metrics = {
                    "shared_shingles": shared_count,
                    "item_shingles": len(item_shingles),
                    "containment": shared_count / len(item_shingles),
                }
                yield {"doc_id": doc_id, "item_id": item_id, **metrics}


def create_items_df(spark, items):
    return spark.createDataFrame([(*item, "clashing") for item in items], ITEMS_SCHEMA)


@pytest.mark.parametrize("percent", [75, 30])
def test_contamination_matches_brute_force(session, percent):
    generator = TextGenerator(5)
    items = list(
        enumerate(
            generator.prose(length)
            for length in (2, 4, 5, 6, 8, 12, 20, 21, 36, 70, 300)
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generator.prose(5000)} {items[5][1]} {generator.prose(5000)}",
    ]
    for _, item in items:
        words = item.split()
        texts += [
            f"{generator.prose(30)} {' '.join(words[:-num_dropped])} {generator.prose(30)}"
            for num_dropped in (1, 2, 4, 5, 8, 9, 74, 75)
        ]
        texts += [
            item,
            "!! ".join(words).upper(),
            generator.edited(item, 2),
            f"{item}\n{item} {items[7][1]}",
        ]
    items += [
        items[6],
        (6, items[8][1]),
        (None, items[4][1]),
        (50, None),
        (51, "?!"),
        (52, "É"),
    ]
    result = find_contamination(
        documents(session, texts), create_items_df(session, items), percent / 100
    )
    assert_same_rows(result, brute_force_matches(texts, items, percent))


def test_deduplicates_doc_ids_and_drops_null_ids(spark):
    result = find_contamination(
        documents(spark, ["a b c"] * 3, [0, 0, None]),
        create_items_df(spark, [(1, "b c")]),
    )
    assert_same_rows(result, brute_force_matches(["a b c"], [(1, "b c")], 75))


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a b c d e")]), (["a b c d e"], [])]
)
def test_empty_input_returns_no_matches(spark, texts, items):
    assert (
        find_contamination(
            documents(spark, texts), create_items_df(spark, items)
        ).count()
        == 0
    )
