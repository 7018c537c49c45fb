"""Tests repeated passage removal against a brute-force count of every sliding window of words."""

from collections import Counter
from itertools import groupby

import pytest

from rowrelay.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents, words_of
from tests.support.data import assert_same_rows


def brute_force_remove_passages(texts, width):
    words_by_doc = [words_of(text) for text in texts]
    windows_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for doc_id, (words, windows) in enumerate(zip(words_by_doc, windows_by_doc)):
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed),
            "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept_text": " ".join(
                word for i, word in enumerate(words) if i not in removed
            ),
        }


def test_removes_passages_repeated_across_and_within_documents(session):
    generator = TextGenerator(3)
    passage = generator.prose(80)
    line = generator.prose(20)
    long_text = generator.prose(9000)
    min_length_passage = generator.prose(35)
    short_passage = generator.prose(34)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generator.prose(n)}\n{passage}\t{generator.prose(20 - n)}"
            for n in range(12)
        ),
        *(f"{generator.prose(25)} {line} {generator.prose(25)}" for _ in range(12)),
        *(generator.edited(passage, 2) for _ in range(6)),
        *(
            f"{generator.prose(9)} {words} {generator.prose(9)}"
            for words in (min_length_passage, short_passage, short_passage)
        ),
        min_length_passage,
        min_length_passage.upper(),
        *(
            " ".join(
                (generator.prose(period).split() * 40)[: 35 + period - num_dropped]
            )
            for period in (1, 2, 7, 23, 40)
            for num_dropped in (0, 1)
        ),
        long_text,
        generator.edited(long_text, 150),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(session, texts)),
        brute_force_remove_passages(texts, 35),
    )


@pytest.mark.parametrize("width, vocabulary", [(1, 900), (4, 6), (11, 2)])
def test_small_vocabulary_texts_match_brute_force(session, width, vocabulary):
    generator = TextGenerator(width)
    texts = [generator.prose(generator.randrange(60), vocabulary) for _ in range(40)]
    assert_same_rows(
        remove_repeated_passages(documents(session, texts), width),
        brute_force_remove_passages(texts, width),
    )


def test_duplicate_rows_are_not_treated_as_repeated_passages(spark):
    text = TextGenerator(4).prose(50)
    assert_same_rows(
        remove_repeated_passages(documents(spark, [text] * 3, [0, 0, None])),
        brute_force_remove_passages([text], 35),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
