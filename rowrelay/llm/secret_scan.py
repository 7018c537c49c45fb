"""Detect credentials in text using regex patterns and a compression-based novelty score.

The patterns match well-known formats. In addition, any long string shortly after a sensitive keyword is a candidate.
Zstandard, using a dictionary of identifiers, compresses the surrounding context with and without the candidate. An
identifier or placeholder consists of substrings already in the dictionary or context and adds few bytes, while a
random key adds nearly its full length. Scanning does not require a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from functools import partial
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.corpus import select_texts

# Span kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
NOVEL = "novel"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_STRING = r"[0-9a-f]{16,}"

# A context is sensitive if it contains a credential keyword or the username part of a URL.
_SENSITIVE_KEYWORD = r"(?i)passw|pwd|passphrase|secret|token|key|auth|bearer|credential|signature|session|://[\w.-]{1,64}:"
_CANDIDATE = r"[A-Za-z0-9+/_~-]{16,}={0,2}"
_MAX_KEYWORD_DISTANCE = 48
_CONTEXT_LENGTH = 1024

# A random string costs one byte per character up to about this length, and at least half a byte beyond it, where entropy
# coding takes effect. Hexadecimal strings may reach that rate at any length.
_UNCODED_LENGTH = 40
# Padding that makes even the shortest context compressible, so that both measurements have the same overhead.
_FILLER = " " * 64

# Words and placeholders that commonly appear in identifiers and non-secret values near credentials.
COMMON_IDENTIFIERS = tuple("""
    access account address admin algorithm application authentication authorization bearer builder cache certificate
    change_me client config configuration connection context controller cookie credentials current database default
    development directory encrypted encryption endpoint environment example exception expiration factory filename
    generate handler header identifier index insert instance interface invalid length local manager message missing
    name parameter password path placeholder private production property provider public redacted refresh replace
    repository request required resource response secret security server service session settings signature storage
    string temporary timeout token update username validation value variable version your_api_key_here
    0123456789 abcdefghijklmnopqrstuvwxyz
    """.split())

_COMPOUND_IDENTIFIER = r"\b[A-Za-z][a-z]{1,15}(?:[_A-Z][a-z]{2,15}){1,7}\b"
_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("novelty", pa.float64()),
]
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, novelty: double>>"


def frequent_identifiers(
    docs: DataFrame, limit: int = 2048, min_doc_freq: int = 3
) -> list[str]:
    """Return the top `limit` camelCase and snake_case identifiers by document frequency.

    They contain no digits, so they are unlikely to be secrets.
    """
    names = F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(_COMPOUND_IDENTIFIER), 0))
    ).alias("name")
    doc_freqs = (
        docs.select(names)
        .groupBy("name")
        .count()
        .filter(F.col("count") >= min_doc_freq)
    )
    return [
        name
        for name, _ in doc_freqs.orderBy(F.desc("count"), "name").limit(limit).collect()
    ]


def secret_spans(
    text: Column | str, identifiers: Sequence[str] = (), min_novelty: float = 0.8
) -> Column:
    """Return the secrets in a text as structs of `kind`, `start`, `end` and `novelty`, ordered by start, then kind.

    Offsets are zero-based code point indices, and `end` is exclusive. `novelty` is the compressed size that the span
    adds, given its context, the `COMMON_IDENTIFIERS` and the corpus-specific `identifiers`, as a fraction of what a
    random string would add. Matches of the `PATTERN_KINDS` are always reported. A candidate they do not fully cover is
    reported as `NOVEL` if it mixes character classes and reaches `min_novelty`. A null or empty text has no spans.
    """
    return _make_scanner_udf(_Scanner.spans, _SPANS_SCHEMA, identifiers, min_novelty)(
        text
    )


def redacted(
    text: Column | str,
    identifiers: Sequence[str] = (),
    min_novelty: float = 0.8,
    mark: str = "[REDACTED]",
) -> Column:
    """Replace each of the text's `secret_spans` with `mark`, merging overlaps. Return null if there are none."""
    return _make_scanner_udf(
        partial(_Scanner.redacted, mark=mark), "string", identifiers, min_novelty
    )(text)


def scan_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = 0.8
) -> DataFrame:
    """Return `doc_id` and the `secret_spans` as `spans` for every row, including rows with duplicate or null ids."""
    return select_texts(docs).select(
        "doc_id", secret_spans("text", identifiers, min_novelty).alias("spans")
    )


def _make_scanner_udf(
    method: Callable, return_type: str, identifiers: Sequence[str], min_novelty: float
) -> Callable:
    """Build an Arrow UDF that applies a `_Scanner` method to a text column, creating one scanner per task."""

    @F.arrow_udf(return_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(identifiers, min_novelty)
        for texts in batches:
            yield method(scanner, texts)

    return scan


class _Scanner:
    """Per-task secret scanner that applies the patterns and reuses a single compressor."""

    def __init__(self, identifiers: Sequence[str], min_novelty: float):
        case_variants = (
            to_case(word)
            for to_case in (str.upper, str.title, str.lower)
            for word in COMMON_IDENTIFIERS
        )
        dict_bytes = "_".join([*identifiers, *case_variants]).encode()
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            level=6, dict_data=zstd_dict, write_content_size=False
        ).compress
        self._least_novelty = min_novelty

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans of each text."""
        return pa.array(
            [self._scan(text) if text else [] for text in _prefilter_texts(texts)],
            pa.list_(pa.struct(_SPAN_FIELDS)),
        )

    def redacted(self, texts: pa.Array, mark: str) -> pa.Array:
        """Return each text with its secrets replaced by `mark`, or null if it has none."""
        return pa.array(
            [
                self._redact(text, mark) if text else None
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    def _redact(self, text: str, mark: str) -> str | None:
        segments, cursor = [], 0
        for _, start, end, _ in self._scan(text):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mark.join([*segments, text[cursor:]]) if segments else None

    def _scan(self, text: str) -> list[tuple[str, int, int, float]]:
        assignments = (
            match
            for match in _find_matches(_ASSIGNMENT, text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        )
        by_kind = zip(
            PATTERN_KINDS,
            (
                assignments,
                _find_matches(_ACCESS_KEY, text),
                _find_matches(_HEX_STRING, text),
            ),
        )
        spans = [
            (kind, *match.span(), self._novelty(match))
            for kind, matches in by_kind
            for match in matches
        ]
        covered = bytearray(len(text))
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        for match in _find_matches(_CANDIDATE, text):
            start, end = match.span()
            left_context = text[max(0, start - _MAX_KEYWORD_DISTANCE) : start]
            if (
                _has_mixed_char_classes(match[0])
                and not all(covered[start:end])
                and any(_find_matches(_SENSITIVE_KEYWORD, left_context))
            ):
                if (novelty := self._novelty(match)) >= self._least_novelty:
                    spans.append((NOVEL, start, end, novelty))
        return sorted(spans, key=lambda span: span[1])

    def _novelty(self, match: re.Match) -> float:
        """Score a match's novelty. Its repeats are removed from the context so that a reused key is still detected."""
        text, (start, end) = match.string, match.span()
        raw_context = (
            text[max(0, start - _CONTEXT_LENGTH) : start]
            + text[end : end + _CONTEXT_LENGTH]
        )
        context = (_FILLER + raw_context.replace(match[0], "")).encode()
        added_bytes = len(self._compress(context + match[0].encode())) - len(
            self._compress(context)
        )
        uncoded_length = (
            min(end - start, _UNCODED_LENGTH)
            if match[0].strip(string.hexdigits + "-")
            else 0
        )
        return 2 * added_bytes / (end - start + uncoded_length)


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text if it may contain a secret, else None. The regex runs in Arrow, so only matches reach Python."""
    mask = pc.match_substring_regex(
        texts, f"{_ACCESS_KEY}|{_HEX_STRING}|{_SENSITIVE_KEYWORD}"
    ).to_pylist()
    return (
        texts[index].as_py() if is_match else None
        for index, is_match in enumerate(mask)
    )


def _find_matches(pattern: str, text: str) -> Iterator[re.Match]:
    return re.finditer(pattern, text, re.ASCII)


def _has_mixed_char_classes(candidate: str) -> bool:
    """Return whether the candidate mixes letters and digits, or mixes case more than a typical word or identifier."""
    n_upper, n_lower, n_digits = (
        sum(map(predicate, candidate))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )
    return (
        bool(n_digits and n_upper + n_lower)
        or min(n_upper, n_lower) >= len(candidate) / 4
    )
