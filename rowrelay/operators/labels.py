"""Predict missing labels from text with a decision list classifier.

The model is a table with one rule per word: the word's most frequent label and a confidence score.
A text is assigned the label of its highest-confidence word. Training takes two aggregations and
prediction one join, so neither the vocabulary nor the label set has to fit in memory.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.operators.skew import lookup

# Added to every text, so its rule predicts the most frequent label and serves as the fallback.
_WILDCARD_TOKEN = "*"
# Pseudocount of counterexamples added to each rule, which lowers the confidence of rare words.
_CONFIDENCE_SMOOTHING = 2


def train_rules(examples: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Train `(word, label, trust)` rules from labelled examples, where `trust` is the confidence score."""
    counts = (
        examples.select(_explode_words(text_col), F.col(label_col).alias("label"))
        .groupBy("word", "label")
        .count()
    )
    return counts.groupBy("word").agg(
        F.min(F.struct(-F.col("count"), "label")).label.alias("label"),
        (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias("trust"),
    )


def predict_labels(
    df: DataFrame, rules: DataFrame, text_col: str, key: str = "id"
) -> DataFrame:
    """Add a `predicted` label column to a keyed table; it is null only if there are no rules."""
    matched_rules = lookup(
        df.select(key, _explode_words(text_col)), rules, ["word"], "inner"
    )
    predictions = matched_rules.groupBy(key).agg(
        F.min(F.struct(-F.col("trust"), "label")).label.alias("predicted")
    )
    return df.join(predictions, key, "left")


def _explode_words(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}]+"), 0)
    return F.explode(F.array_append(F.array_distinct(words), _WILDCARD_TOKEN)).alias(
        "word"
    )
