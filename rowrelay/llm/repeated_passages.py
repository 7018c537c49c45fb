"""Remove every passage that occurs more than once in a corpus, using sharded Aho-Corasick automata.

Running every document through every automaton would be quadratic in the corpus size, so text is routed only to the
shard whose automaton could match it:

1. Each window of words is represented by its *anchor* (a minimizer): the phrase in it with the smallest hash. Equal
   windows have equal anchors, and adjacent windows usually share one, so only about one anchor per 12 words is counted.
2. Windows with a unique anchor cannot recur. The rest are routed to the anchor's shard, identified by the document
   block where it first occurs. Copies of a long passage are therefore co-located as whole excerpts.
3. A *hot* anchor has too many occurrences for one shard, so its windows are confirmed by 128-bit hashes instead: first
   within each batch, which resolves all frequent windows, then in bins of bounded size. These windows are marked as
   *known* to recur and are sharded by their own document, which keeps the size of every shard bounded.
4. Each shard compiles its recurring passages and streams its excerpts through the automata (`tasks/automata.py`),
   which match words exactly.

The texts are shuffled once, by `doc_id`, and Spark reuses that shuffle for every join against them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.corpus import deduplicate_by_id, aggregate_for_skew_join, select_texts
from rowrelay.llm.tasks.automata import covered_words, locate_repeats
from rowrelay.llm.tasks.batches import (
    binary_array,
    flat_bytes,
    find_true_runs,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_bounds,
    struct_list_array,
    rebatch_by_group,
    slice_batches,
)
from rowrelay.llm.tasks.words import mix64, split_words, window_hashes, window_minima
from rowrelay.storage import stage, stage_and_count

# Anchors with more occurrences than this are hot and are not routed to a single shard. Does not affect results.
HOT_ANCHOR_THRESHOLD_CONF = "spark.rowrelay.llm.crowd"
_DEFAULT_HOT_ANCHOR_THRESHOLD = 256
_BLOCK_WORDS = 2048

# A window run: `windows` consecutive windows of a document that share a `key`, starting at word index `first`.
_WINDOW_RUN_SCHEMA = "key long, doc_id long, first int, windows int"
# Window records shuffled for counting: their hash, their position, and whether they are already `known` to recur.
_WINDOW_RECORD_DTYPE = np.dtype(
    [
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc_id", "<i8"),
        ("first", "<i4"),
        ("windows", "<i4"),
        ("known", "?"),
    ]
)
_WINDOW_RUNS_PER_BIN = 100_000
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string"

# DuckDB query for a digest of the words that `remove_repeated_passages` keeps by default, on a small `documents` table.
KEPT_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, count(phrase) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows
), judged AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs elsewhere in any document.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first, and repeats are detected on the original input. Returns `doc_id`, `n_words`, `n_removed`, the removed `spans`
    (zero-based word indices, end exclusive) and `kept_text` (the remaining words, joined by single spaces). A null text
    has no words, and a text shorter than a window keeps all its words. Input rows go through `deduplicate_by_id`.
    """
    hot_threshold = int(
        docs.sparkSession.conf.get(
            HOT_ANCHOR_THRESHOLD_CONF, str(_DEFAULT_HOT_ANCHOR_THRESHOLD)
        )
    )
    texts = deduplicate_by_id(select_texts(docs))

    # These shuffles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    anchors = stage(
        texts.mapInArrow(
            lambda batches: _extract_anchor_runs(batches, window_words),
            _WINDOW_RUN_SCHEMA,
        )
    )
    sharded_runs, hot_run_count = stage_and_count(
        _assign_shards(anchors, hot_threshold), F.col("crowded")
    )
    hot_texts = _with_window_runs(
        texts, sharded_runs.filter("crowded").select("doc_id", "first", "windows")
    )
    known_runs = _recurring_windows(
        hot_texts,
        window_words,
        max(num_partitions, hot_run_count // _WINDOW_RUNS_PER_BIN),
    )
    routed_runs = (
        sharded_runs.filter(~F.col("crowded"))
        .withColumnRenamed("crowded", "known")
        .unionByName(known_runs)
    )

    excerpts = _with_window_runs(texts, routed_runs).mapInArrow(
        lambda batches: _extract_excerpts(batches, window_words),
        "shard long, known boolean, doc_id long, first int, text string",
    )
    shards = excerpts.repartition(num_partitions, "shard").sortWithinPartitions("shard")
    spans = shards.mapInArrow(
        lambda batches: _find_repeated_spans(batches, window_words),
        "doc_id long, first int, words int",
    )
    return _with_window_runs(texts, spans, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _assign_shards(runs: DataFrame, hot_threshold: int) -> DataFrame:
    """Return the window runs whose anchor recurs, with the anchor's `shard` and a `crowded` flag for hot anchors."""
    anchors = aggregate_for_skew_join(
        runs,
        ["key"],
        F.count("*").alias("count"),
        F.min(_source_block()).alias("shard"),
    )
    recurring = runs.join(
        anchors.filter(F.col("count") > 1).hint("shuffle_hash"), "key"
    )
    return recurring.select(
        "doc_id",
        "first",
        "windows",
        "shard",
        (F.col("count") > hot_threshold).alias("crowded"),
    )


def _source_block() -> Column:
    """Return a window run's block id. Ids sort by document hash, so all anchors of a passage get the same shard."""
    return F.shiftleft(F.xxhash64("doc_id"), 16).bitwiseXOR(
        F.expr(f"first div {_BLOCK_WORDS}")
    )


def _recurring_windows(texts: DataFrame, width: int, num_bins: int) -> DataFrame:
    """Find the windows that recur among the texts' window runs, mark them `known` and shard them by source block."""
    records = texts.mapInArrow(
        lambda batches: _bin_window_records(batches, width, num_bins),
        "bin int, tallies binary",
    )
    recurring = records.repartitionById(num_bins, "bin").mapInArrow(
        _confirm_recurring_windows, "doc_id long, first int, windows int"
    )
    return recurring.withColumns({"shard": _source_block(), "known": F.lit(True)})


def _with_window_runs(
    texts: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each text to a sorted `stretches` array of its runs. A text has at most two runs per word."""
    sorted_runs = F.sort_array(F.collect_list(F.struct(*runs.columns[1:]))).alias(
        "stretches"
    )
    return texts.join(
        runs.groupBy("doc_id").agg(sorted_runs).hint("merge"), "doc_id", how
    )


def _flatten_window_runs(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a batch's `stretches` column into each run's row index and one array per struct field."""
    lists = batch["stretches"]
    structs = lists.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)
        for field in structs.type
    }
    return (
        offsets_to_row_indices(
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ),
        fields,
    )


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows with the same anchor.

    Two windows in the same run can be equal only if the run contains the anchor twice. Such a run is emitted twice, so
    that its anchor counts as recurring.
    """
    phrase_words = (width + 2) // 3
    phrases_per_window = width - phrase_words + 1
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        phrase_hashes = mix64(window_hashes(words.hashes(), phrase_words))
        starts, offsets = words.window_starts(width)
        rows = offsets_to_row_indices(offsets)
        anchors = window_minima(phrase_hashes, phrases_per_window)[starts]
        positions = starts - words.offsets[rows]
        bounds = run_bounds(anchors, rows, positions // _BLOCK_WORDS)
        run_starts, sizes = bounds[:-1], np.diff(bounds)
        phrase_counts = sizes + phrases_per_window - 1
        is_anchor = phrase_hashes[
            ranges(starts[run_starts], phrase_counts)
        ] == np.repeat(anchors[run_starts], phrase_counts)
        run_indices = np.repeat(
            np.arange(len(run_starts)),
            np.minimum(
                np.diff(sizes_to_offsets(is_anchor)[sizes_to_offsets(phrase_counts)]), 2
            ),
        )
        run_starts = run_starts[run_indices]
        sizes = sizes[run_indices]
        range_cols = {
            "first": positions[run_starts].astype(np.int32),
            "windows": sizes.astype(np.int32),
        }
        yield pa.record_batch(
            {
                "key": anchors[run_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(rows[run_starts]),
                **range_cols,
            }
        )


def _bin_window_records(
    batches: Iterator[pa.RecordBatch], width: int, num_bins: int
) -> Iterator[pa.RecordBatch]:
    """Serialize the windows of each text's runs as `_WINDOW_RECORD_DTYPE` records, binned by hash.

    Windows that recur within the batch are merged into runs marked `known`. Each of their hashes is still emitted once,
    with `windows` set to 0, so that a single occurrence in another batch can match it.
    """
    for batch in slice_batches(batches):
        words, (run_rows, runs) = split_words(batch["text"]), _flatten_window_runs(
            batch
        )
        window_mask = covered_words(
            words.offsets[run_rows] + runs["first"], runs["windows"], len(words.codes)
        )
        starts, hashes, doc_ids = (
            np.flatnonzero(window_mask),
            words.hashes(),
            batch["doc_id"].to_numpy(),
        )
        rows = offsets_to_row_indices(words.offsets)[starts]
        windows = np.zeros(len(starts), _WINDOW_RECORD_DTYPE)
        windows["high"], windows["low"] = (
            window_hashes(values, width)[starts] for values in (hashes, mix64(~hashes))
        )
        windows["doc_id"], windows["first"] = (
            doc_ids[rows],
            starts - words.offsets[rows],
        )
        is_duplicate, distinct_indices = _find_duplicate_hashes(windows)
        windows["windows"], window_mask[starts] = ~is_duplicate, is_duplicate

        rows, run_starts, run_ends = find_true_runs(window_mask, words.offsets)
        known_runs = np.zeros(len(rows), _WINDOW_RECORD_DTYPE)
        (
            known_runs["doc_id"],
            known_runs["first"],
            known_runs["windows"],
            known_runs["known"],
        ) = (doc_ids[rows], run_starts, run_ends - run_starts, True)
        known_runs["high"] = mix64(doc_ids[rows].view(np.uint64))

        records = np.concatenate([windows[distinct_indices], known_runs])
        records = records[np.argsort(records["high"] % num_bins)]
        bin_ids = (records["high"] % num_bins).astype(np.int32)
        bounds = run_bounds(bin_ids)
        yield pa.record_batch(
            {"bin": bin_ids[bounds[:-1]], "tallies": binary_array(records, bounds)}
        )


def _confirm_recurring_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the recurring windows of one bin."""
    records = np.frombuffer(
        b"".join(flat_bytes(batch["tallies"])[0].tobytes() for batch in batches),
        _WINDOW_RECORD_DTYPE,
    )
    recurring = records[
        (_find_duplicate_hashes(records)[0] | records["known"])
        & (records["windows"] > 0)
    ]
    yield pa.record_batch(
        {name: recurring[name].copy() for name in ("doc_id", "first", "windows")}
    )


def _find_duplicate_hashes(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the records whose hash is duplicated, and the index of one record per distinct hash."""
    order = np.lexsort([records["low"], records["high"]])
    bounds = run_bounds(records["high"][order], records["low"][order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    return is_duplicate, order[bounds[:-1]]


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same `shard` and `known` into text excerpts. No window starts in two excerpts."""
    for batch in slice_batches(batches):
        words, (run_rows, runs) = split_words(batch["text"]), _flatten_window_runs(
            batch
        )
        starts = words.offsets[run_rows] + runs["first"]
        ends = starts + runs["windows"]
        island_ids = sizes_to_offsets(starts[1:] > ends[:-1])
        bounds = run_bounds(island_ids, run_rows, runs["shard"], runs["known"])
        first_runs = bounds[:-1]
        sizes = ends[bounds[1:] - 1] - starts[first_runs] + width - 1
        routing_cols = {name: runs[name][first_runs] for name in ("shard", "known")}
        source_cols = {
            "doc_id": batch["doc_id"].take(run_rows[first_runs]),
            "first": runs["first"][first_runs],
        }
        yield pa.record_batch(
            {
                **routing_cols,
                **source_cols,
                "text": words.joined(
                    ranges(starts[first_runs], sizes), sizes_to_offsets(sizes)
                ),
            }
        )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit the word spans covered by recurring passages. The input excerpts must be sorted by shard."""
    for batch in rebatch_by_group(slice_batches(batches), ["shard"]):
        words = split_words(batch["text"])
        is_repeated = locate_repeats(
            words, batch["known"].to_numpy(zero_copy_only=False), width
        )
        rows, starts, ends = find_true_runs(is_repeated, words.offsets)
        doc_positions = batch["first"].to_numpy()[rows] + starts
        range_cols = {
            "first": doc_positions.astype(np.int32),
            "words": (ends - starts).astype(np.int32),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), **range_cols})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, (span_rows, spans) = split_words(batch["text"]), _flatten_window_runs(
            batch
        )
        is_removed = covered_words(
            words.offsets[span_rows] + spans["first"], spans["words"], len(words.codes)
        )
        rows, starts, ends = find_true_runs(is_removed, words.offsets)
        removed_offsets = sizes_to_offsets(is_removed)[words.offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(removed_offsets),
                "spans": struct_list_array(rows, len(batch), start=starts, end=ends),
                "kept_text": words.joined(
                    np.flatnonzero(~is_removed), words.offsets - removed_offsets
                ),
            }
        )
