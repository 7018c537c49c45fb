"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only when necessary, into full-length segments and one remainder. Segments are hash-partitioned into
random groups in the job's only shuffle, and each group is packed independently, longest segment first. Each task
streams its segments and tracks only the remaining capacity of the current group's sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.corpus import select_texts
from rowrelay.llm.tasks.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    slice_batches,
)
from rowrelay.llm.tokenizer import Tokenizer

_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Number of low bits in a sequence id that hold its index within the group. The high bits hold the group id.
_SEQUENCE_BITS = 32


class FirstFit:
    """First-fit packer over unlimited equal-size bins. A tournament tree tracks the maximum free space per subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin with enough free space and return the bin index and the item's offset."""
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves = len(bins)
        self._room = [0] * self._leaves + bins
        for node in range(self._leaves - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    sequence_length: int = 2048,
    group_documents: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and pack the tokens into sequences of at most `sequence_length`.

    Returns one row per segment: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `ids`
    (little-endian uint32), `sequence_id` (unique, not consecutive) and `offset` (in the sequence, contiguous from 0).
    Groups hold about `group_documents` documents; larger groups need less padding. Segments of a very long document
    are spread across groups. The result depends on the rows and `seed`, not on input order or partitioning.

    All rows are packed, including duplicates and rows with a null id. Null or empty text produces only `eos_id`.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"], eos_id)
            token_counts = np.diff(offsets)
            segment_counts = -(-token_counts // sequence_length)
            doc_indices = offsets_to_row_indices(sizes_to_offsets(segment_counts))
            starts = (
                ranges(np.zeros_like(token_counts), segment_counts) * sequence_length
            )
            lengths = np.minimum(token_counts[doc_indices] - starts, sequence_length)
            span_cols = {
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
            }
            segment_tokens = binary_array(ids, sizes_to_offsets(lengths))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    **span_cols,
                    "ids": segment_tokens,
                }
            )

    token_dtype = tokenizer.dtype

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, bins = None, None
        for batch in slice_batches(batches, "ids"):
            sequence_ids, positions = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    bins = FirstFit(sequence_length)
                bin_index, offset = bins.place(length)
                sequence_ids.append(group << _SEQUENCE_BITS | bin_index)
                positions.append(offset)
            data, offsets = flat_bytes(batch["ids"])
            uint32_ids = binary_array(
                data.view(token_dtype).astype("<u4"), offsets // token_dtype.itemsize
            )
            segment_cols = {
                name: batch[name]
                for name in ("doc_id", "start", "length", "doc_tokens")
            }
            yield pa.record_batch(
                {
                    **segment_cols,
                    "ids": uint32_ids,
                    "sequence_id": sequence_ids,
                    "offset": positions,
                }
            )

    texts = select_texts(docs)
    group_count = max(1, math.ceil(texts.count() / group_documents))
    group = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "ids"), F.lit(group_count)
    )
    segments = (
        texts.mapInArrow(split_documents, _SEGMENT_SCHEMA)
        .withColumn("group", group)
        .repartition("group")
    )
    sorted_segments = segments.sortWithinPartitions(
        "group", F.desc("length"), "doc_id", "start", "ids"
    )
    return sorted_segments.mapInArrow(
        pack_segments, f"{_SEGMENT_SCHEMA}, sequence_id long, offset long"
    )
