"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

The CRF is trained on token labels. If only document labels are available, token labels are inferred first: a Bayesian
test finds words that occur in toxic documents but rarely elsewhere, and their occurrences in toxic documents are
labelled toxic. Training uses a bounded sample. Scoring runs in a single pass without a shuffle.
"""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.corpus import select_texts
from rowrelay.llm.tasks.batches import (
    flat_bytes,
    find_true_runs,
    sizes_to_offsets,
    offsets_to_row_indices,
    struct_list_array,
    slice_batches,
)
from rowrelay.llm.tasks.crf import LinearChainCRF, fit_crf
from rowrelay.llm.tasks.words import (
    WHITE_SPACE,
    Words,
    mix64,
    split_words,
    window_hashes,
)
from rowrelay.storage import stage

_SEPARATORS = WHITE_SPACE + string.punctuation
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿"
_STEM_LENGTHS = (4, 5)

# Token label inference: the prior that a term or stem family is toxic, the prior for a term in a toxic family, and
# the probability that a text containing a toxic term is labelled clean.
_PRIOR = 1e-5
_FAMILY_PRIOR = 0.3
_WRONG_LABELS = 0.03
_PHRASE_TERMS, _PROBED_PHRASES = 5, 24

# The CRF is trained on context windows around toxic tokens and tokens that share their term or stem, plus a background
# sample of similar size.
_CONTEXT_RADIUS = 2
_MIN_BACKGROUND_SIZE = 10_000
_OWN_PENALTY, _NEIGHBOUR_PENALTY = 0.01, 2.0

# Without document labels for calibration, one high-probability toxic token is enough to classify a text as toxic.
_DEFAULT_CALIBRATION = (-4.0, 10.0, 0.0)
_CALIBRATION_PENALTY, _CALIBRATION_STEPS = 0.1, 50

_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"


class _TokenizedTexts(NamedTuple):
    """The dictionary-encoded tokens of a batch of texts."""

    terms: pa.Array  # distinct terms
    codes: np.ndarray
    offsets: np.ndarray


class ToxicityModel(NamedTuple):
    """A token tagger and the calibration weights that convert its marginals to a document score."""

    known: tuple[
        pa.Array, ...
    ]  # feature vocabularies: words, stems of each length, previous words, next words
    chain: LinearChainCRF
    calibration: tuple[float, ...] = (
        _DEFAULT_CALIBRATION  # logistic regression weights for `_calibration_features`
    )

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's probability of being toxic, or zeros if the training data had no toxic tokens."""
        if not len(self.known[0]):
            return np.zeros(len(words.codes))
        sample = _TokenizedTexts(
            _normalize_words(words.vocabulary), words.codes, words.offsets
        )
        return self.chain.marginals(
            _extract_features(self.known, sample), words.offsets
        )


def fit_on_tokens(tagged_df: DataFrame, max_rows: int = 50_000) -> ToxicityModel:
    """Fit on up to `max_rows` hash-sampled sentences with array columns `tokens` and `toxic` (0 or 1 per token).

    Rows whose arrays are null or differ in length are skipped. Null tokens are treated as empty and null labels as 0.
    """
    valid_df = (
        tagged_df.select("tokens", "toxic")
        .filter(F.size("tokens") == F.size("toxic"))
        .dropna()
    )
    rows = valid_df.orderBy(F.xxhash64("tokens", "toxic")).limit(max_rows).toArrow()
    tokens, labels = (rows[name].combine_chunks() for name in ("tokens", "toxic"))
    encoded = _normalize_words(tokens.flatten().fill_null("")).dictionary_encode()
    sample = _TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(tokens.value_lengths().to_numpy()),
    )
    return _fit_tagger(
        sample,
        labels.flatten().fill_null(0).to_numpy() > 0,
        np.ones(len(sample.codes), bool),
    )


def fit_on_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 20_000_000,
) -> ToxicityModel:
    """Fit on the documents labelled in `labels_df` (`doc_id`, `toxic` 0 or 1).

    Up to half of `max_documents` are sampled from each class by id hash, and their untruncated texts are limited to
    `max_bytes` in total. Null labels and unknown ids are skipped, ids with conflicting labels are treated as toxic,
    and identical texts are deduplicated.
    """
    classes_df = (
        labels_df.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    ranked_df = classes_df.withColumn("rank", F.xxhash64("doc_id"))
    matched_df = ranked_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    toxic_df, clean_df = (
        matched_df.filter(F.col("toxic") == label)
        .orderBy("rank")
        .limit(max_documents // 2)
        for label in (True, False)
    )
    sampled_df = select_texts(docs_df).join(
        F.broadcast(toxic_df.unionByName(clean_df)), "doc_id"
    )
    rows = _collect_within_budget(
        sampled_df.groupBy("text").agg(F.bool_or("toxic").alias("toxic")), max_bytes
    )

    sample = _tokenize_rows(rows)
    is_toxic = rows["toxic"].to_numpy()
    doc_indices = offsets_to_row_indices(sample.offsets)
    token_labels = (
        _infer_toxic_terms(sample, is_toxic)[sample.codes] & is_toxic[doc_indices]
    )
    has_toxic_token = (
        np.bincount(doc_indices[token_labels], minlength=len(is_toxic)) > 0
    )
    model = _fit_tagger(
        sample, token_labels, (has_toxic_token | ~is_toxic)[doc_indices]
    )
    return model._replace(calibration=_calibrate(model, rows))


def toxic_spans(
    text: Column | str, model: ToxicityModel, threshold: float = 0.5
) -> Column:
    """Return a struct column with the text's `score` and toxic `spans` (`start`, `end`, `probability`).

    The score, from 0 to 1, is a logistic function of the count and density of toxic tokens. A span is a run of tokens
    whose marginals are at least `threshold`. Span offsets are zero-based code point indices, and `end` is exclusive.
    Null texts and texts without words score 0.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def tag(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_tag_texts(batch["text"], model, threshold) for batch in slices]
        )

    return tag(text)


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id` and the `toxic_spans` fields for every row, including duplicates and rows with a null id."""
    scored_df = select_texts(docs_df).select(
        "doc_id", toxic_spans("text", model, threshold).alias("verdict")
    )
    return scored_df.select("doc_id", "verdict.score", "verdict.spans")


def _tag_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    marginals = model.marginals(words)
    scores = _logistic(
        _calibration_features(marginals, words.offsets) @ model.calibration
    ) * (np.diff(words.offsets) > 0)

    is_toxic = marginals >= threshold
    rows, starts, ends = find_true_runs(is_toxic, words.offsets)
    max_marginals = np.maximum.reduceat(
        marginals[is_toxic], sizes_to_offsets(ends - starts)[:-1]
    )
    start, end = _code_point_offsets(texts, words, rows, starts, ends)
    spans = struct_list_array(
        rows, len(texts), start=start, end=end, probability=max_marginals
    )
    return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and the log-scaled toxic token count and density per 100 tokens.

    Marginals are squared so that small probabilities do not accumulate over a long clean text.
    """
    soft_counts = np.bincount(
        offsets_to_row_indices(offsets), marginals**2, len(offsets) - 1
    )
    density = 100 * soft_counts / np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        [np.ones(len(soft_counts)), np.log1p(soft_counts), np.log1p(density)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(model: ToxicityModel, rows: pa.Table) -> tuple[float, ...]:
    """Fit a logistic regression of the document labels on `_calibration_features`.

    Uses damped Newton steps with L2 regularization towards `_DEFAULT_CALIBRATION`.
    """
    word_batches = (
        split_words(batch["text"], _SEPARATORS)
        for batch in slice_batches(rows.to_batches())
    )
    feature_batches = (
        _calibration_features(model.marginals(words), words.offsets)
        for words in word_batches
    )
    features = np.concatenate([np.zeros((0, 3)), *feature_batches])
    weights = np.zeros(3)
    for _ in range(_CALIBRATION_STEPS):
        scores = _logistic(features @ weights)
        gradient = features.T @ (
            rows["toxic"].to_numpy() - scores
        ) - _CALIBRATION_PENALTY * (weights - _DEFAULT_CALIBRATION)
        hessian = features.T * (
            scores * (1 - scores)
        ) @ features + _CALIBRATION_PENALTY * np.eye(3)
        weights += np.linalg.solve(hessian, gradient) / 2
    # Cap the intercept so texts without toxic tokens score as clean, even if the tagger misses many toxic texts.
    return min(float(weights[0]), -1.0), *weights[1:].tolist()


def _code_point_offsets(
    texts: pa.Array,
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Convert word ranges to code point offsets within each text (byte offsets minus UTF-8 continuation bytes)."""
    data, text_starts = flat_bytes(texts)
    word_offsets = words.offsets[rows]
    positions = np.stack(
        [
            words.byte_starts[word_offsets + starts],
            words.byte_ends[word_offsets + ends - 1],
            text_starts[rows],
        ]
    )
    positions -= np.searchsorted(np.flatnonzero(data >> 6 == 2), positions)
    return positions[:2] - positions[2]


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _UNICODE_PUNCTUATION)


def _terms_and_stems(terms: pa.Array) -> list[pa.Array]:
    """Return the terms followed by their stems (fixed-length prefixes)."""
    return [
        terms,
        *(pc.utf8_slice_codeunits(terms, 0, length) for length in _STEM_LENGTHS),
    ]


def _extract_features(
    vocabs: tuple[pa.Array, ...], sample: _TokenizedTexts
) -> np.ndarray:
    """Return one row of feature ids per feature type: the bias (id 1), then one row for each of `vocabs`."""
    base_ids = 2 + sizes_to_offsets([len(vocab) for vocab in vocabs])
    feature_types = zip(
        [*_terms_and_stems(sample.terms), sample.terms, sample.terms],
        vocabs,
        base_ids.tolist(),
    )
    ids_by_term = (
        pc.add(pc.index_in(values, vocab), base_id).fill_null(0).to_numpy()
        for values, vocab, base_id in feature_types
    )
    *current_ids, prev_ids, next_ids = (ids[sample.codes] for ids in ids_by_term)
    is_nonempty = np.diff(sample.offsets) > 0
    prev_ids[sample.offsets[1:][is_nonempty] - 1] = next_ids[
        sample.offsets[:-1][is_nonempty]
    ] = 0
    return np.stack(
        [
            np.ones_like(prev_ids),
            *current_ids,
            np.roll(prev_ids, 1),
            np.roll(next_ids, -1),
        ]
    )


def _fit_tagger(
    sample: _TokenizedTexts, labels: np.ndarray, is_reliable: np.ndarray
) -> ToxicityModel:
    """Fit the CRF on snippets of reliably labelled tokens. Only features seen on a toxic token get a weight."""
    toxic_indices = np.flatnonzero(labels)
    token_vocabs = [
        form.take(sample.codes[toxic_indices]).unique()
        for form in _terms_and_stems(sample.terms)
    ]
    context_vocabs = [
        sample.terms.take(
            sample.codes.take(toxic_indices + shift, mode="clip")
        ).unique()
        for shift in (-1, 1)
    ]
    vocabs = (*token_vocabs, *context_vocabs)

    in_vocab = np.any(
        [
            pc.is_in(form, vocab)
            for form, vocab in zip(_terms_and_stems(sample.terms), token_vocabs)
        ],
        axis=0,
    )
    is_anchor = in_vocab[sample.codes]
    is_anchor[
        :: max(1, len(is_anchor) // max(_MIN_BACKGROUND_SIZE, len(toxic_indices)))
    ] = True
    train_mask = is_reliable & np.any(
        [
            np.roll(is_anchor, shift)
            for shift in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
        ],
        axis=0,
    )
    _, starts, ends = find_true_runs(train_mask, sample.offsets)
    snippets = _TokenizedTexts(
        sample.terms, sample.codes[train_mask], sizes_to_offsets(ends - starts)
    )

    feature_counts = [2 + sum(map(len, token_vocabs)), sum(map(len, context_vocabs))]
    penalties = np.repeat([_OWN_PENALTY, _NEIGHBOUR_PENALTY], feature_counts)
    return ToxicityModel(
        vocabs,
        fit_crf(
            _extract_features(vocabs, snippets),
            snippets.offsets,
            labels[train_mask],
            penalties,
        ),
    )


def _collect_within_budget(df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect rows in text hash order, skipping texts that would push the total over `max_bytes`.

    `df` must have a bounded row count, since every row's hash and size is collected to the driver.
    """
    hashed_df = stage(df.withColumn("hash", F.xxhash64("text")))
    selected_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sorted(
        hashed_df.select("hash", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_hashes.append((text_hash,))
            remaining_bytes -= size
    selected_df = F.broadcast(
        df.sparkSession.createDataFrame(selected_hashes, "hash long")
    )
    return hashed_df.join(selected_df, "hash", "left_semi").toArrow().sort_by("hash")


def _tokenize_rows(rows: pa.Table) -> _TokenizedTexts:
    vocabularies = [pa.array([], pa.string())]
    codes = [np.zeros(0, np.int32)]
    sizes = []
    for batch in slice_batches(rows.to_batches()):
        words = split_words(batch["text"], _SEPARATORS)
        codes.append(words.codes + sum(map(len, vocabularies)))
        vocabularies.append(_normalize_words(words.vocabulary))
        sizes.extend(np.diff(words.offsets))
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    return _TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[np.concatenate(codes)],
        sizes_to_offsets(sizes),
    )


def _infer_toxic_terms(sample: _TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the terms whose posterior probability of being toxic exceeds 0.5.

    Each term is scored by the log-likelihood ratio of its documents' labels under the toxic and non-toxic hypotheses.
    Toxic terms are rare, so the prior is low. They often share a stem, however, so terms get a higher prior when their
    stem family as a whole is likely to be toxic.
    """
    is_original = _is_original(sample)
    term_count = len(sample.terms)
    doc_freqs = np.zeros((2, term_count))
    for doc_index, (start, end) in enumerate(pairwise(sample.offsets)):
        doc_freqs[int(is_toxic[doc_index]), sample.codes[start:end]] += is_original[
            doc_index
        ]
    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)
    log_likelihood_ratio = (
        np.log([_WRONG_LABELS / (1 - base_rate), (1 - _WRONG_LABELS) / base_rate])
        @ doc_freqs
    )

    family_evidence, baseline_evidence = (
        np.logaddexp(np.log(p) + log_likelihood_ratio, np.log1p(-p))
        for p in (_FAMILY_PRIOR, _PRIOR)
    )
    prior = np.full(term_count, _PRIOR)
    for stems in _terms_and_stems(sample.terms)[1:]:
        stem_ids = stems.dictionary_encode().indices.to_numpy()
        prior[
            (
                np.bincount(stem_ids, family_evidence - baseline_evidence)
                + np.log(_PRIOR)
                > 0
            )[stem_ids]
        ] = _FAMILY_PRIOR
    return log_likelihood_ratio + np.log(prior / (1 - prior)) > 0


def _is_original(sample: _TokenizedTexts) -> list[bool]:
    """Flag texts that share at most half of their sampled shingles with earlier texts.

    This keeps near-duplicates from being counted as independent evidence.
    """
    seen, flags = set(), []
    for start, end in pairwise(sample.offsets):
        shingle_hashes = window_hashes(
            mix64(sample.codes[start:end].astype(np.uint64) + 1), _PHRASE_TERMS
        )
        sketch = set(np.sort(shingle_hashes)[:_PROBED_PHRASES].tolist())
        flags.append(2 * len(sketch & seen) <= len(sketch))
        seen |= sketch
    return flags
