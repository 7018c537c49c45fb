"""Tests for toxicity model training and span tagging. The insults are synthetic nonsense words."""

import pytest
from pyspark.sql import functions as F

from rowrelay.llm.corpus import read_table
from rowrelay.llm.queries import toxicity_scores
from rowrelay.llm.toxicity import fit_on_documents, fit_on_tokens, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents

INSULTS = ["grobnik", "grobnak", "snërf", "zzarg"]
LABELS_SCHEMA = "doc_id long, toxic int"


def labelled_corpus(spark):
    generator, texts = TextGenerator(9), []
    for doc_id in range(400):
        words = generator.prose(60, 500).split() + generator.choices(
            INSULTS, k=2 * (doc_id % 5 == 0)
        )
        texts.append(" ".join(generator.sample(words, len(words))))
    mislabelled = [(1, 1), (2, 1)]
    edge_cases = [(0, 0), (3, None), (None, 1), (9999, 1), (400, 1), (401, 0)]
    labels = spark.createDataFrame(
        [
            *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
            *mislabelled,
            *edge_cases,
        ],
        LABELS_SCHEMA,
    )
    return documents(spark, [*texts, *EDGE_CASE_TEXTS]), labels


@pytest.fixture(scope="module")
def model(spark):
    return fit_on_documents(*labelled_corpus(spark))


def collect_toxicity_scores(spark, model, texts, doc_ids=None):
    return (
        score_toxicity(documents(spark, texts, doc_ids), model)
        .orderBy("doc_id")
        .collect()
    )


def test_span_offsets_match_toxic_words(session, model):
    texts = [
        "\U0001f600 w1 é w2,SNËRF! w3 w4 zzarg grobnik",
        "w1 w2 " * 100_000,
        "w5 " * 5000 + "grobnak",
    ]
    toxic_doc, clean_doc, long_doc = collect_toxicity_scores(session, model, texts)
    assert [texts[0][span.start : span.end] for span in toxic_doc.spans] == [
        "SNËRF",
        "zzarg grobnik",
    ]
    assert toxic_doc.score > 0.9 and clean_doc.score < 0.5 and clean_doc.spans == []
    assert [span[:2] for span in long_doc.spans] == [(15_000, 15_007)]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    rows = collect_toxicity_scores(
        spark, model, EDGE_CASE_TEXTS, [None, 1, 1, *range(2, 8)]
    )
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        row.score < 0.5 and not row.spans for row in rows
    )
    assert collect_toxicity_scores(spark, model, []) == []


def test_training_sample_respects_size_limits(spark):
    docs, labels = labelled_corpus(spark)
    assert (
        collect_toxicity_scores(
            spark, fit_on_documents(docs, labels, max_bytes=10), ["zzarg zzarg"]
        )[0].score
        < 0.5
    )
    assert (
        collect_toxicity_scores(
            spark, fit_on_documents(docs, labels, max_documents=160), ["zzarg zzarg"]
        )[0].score
        > 0.5
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_predicts_non_toxic_with_insufficient_labels(spark, labels):
    model = fit_on_documents(
        documents(spark, ["zzarg w1"]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert collect_toxicity_scores(spark, model, ["zzarg w1"])[0].score < 0.5


def test_fit_on_tokens_learns_context(spark):
    generator = TextGenerator(10)
    sentences = [(None, None), (["a"], [1, 1]), ([None], [None]), ([], [])]
    for i in range(300):
        is_insult = i % 2
        tokens = [
            *generator.prose(3, 50).split(),
            "you" if is_insult else "the",
            "Blorp",
            *generator.prose(3, 50).split(),
        ]
        sentences.append((tokens, [0, 0, 0, 0, is_insult, 0, 0, 0]))
    model = fit_on_tokens(
        spark.createDataFrame(sentences, "tokens array<string>, toxic array<int>")
    )
    insult, mention = collect_toxicity_scores(
        spark, model, ["w1 you blorp w2", "w1 the blorp w2"]
    )
    assert [span[:2] for span in insult.spans] == [
        (7, 12)
    ] and insult.score > 0.5 > mention.score


def test_held_out_precision_and_recall(spark, large_sample):
    held_out_df = toxicity_scores(spark, large_sample.path).filter("held_out")
    labelled_df = held_out_df.join(
        read_table(spark, large_sample.path, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )
