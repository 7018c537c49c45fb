"""Write a corpus as binary shards in training order.

The documents' token ids are concatenated in `doc_id` order and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a *slot*, its index in the training order. Shard `k` stores a fixed range of slots
at a fixed stride, so a trainer reads sequentially and can resume at any step with a single seek.

Tokens are encoded once and shuffled once. They are staged in compressed flat files while a prefix sum over just the
token counts computes each document's position in the token stream.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.llm.corpus import deduplicate_by_id, select_texts, with_running_total
from rowrelay.llm.tasks.batches import (
    WORKING_BYTES,
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_bounds,
    struct_list_array,
    rebatch_by_group,
)
from rowrelay.llm.tasks.feistel import FeistelPermutation
from rowrelay.llm.tasks.files import open_seekable, open_stream, published
from rowrelay.llm.tokenizer import Tokenizer, write_token_files
from rowrelay.storage import Folder, scratch_scope, write_table

LAYOUT_FILE = "layout.json"
INDEX_TABLE = "index"

_SEGMENT_SCHEMA = "slot long, offset int, doc_id long, start long, ids binary"
_SEQUENCE_SCHEMA = """slot long, sequence_no long, shard long, byte_offset long, n_tokens long, ids_crc32 long,
    pieces array<struct<doc_id: long, start: long, length: long>>"""


class ShardLayout(NamedTuple):
    """The metadata that a reader needs to locate a slot."""

    sequence_count: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.sequence_count, self.key)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
) -> DataFrame:
    """Write shards, their `LAYOUT_FILE` and an `INDEX_TABLE` into the new or empty `folder`, and return the index.

    The index has one row per sequence: `slot`, `sequence_no` (in the token stream), `shard`, `byte_offset`,
    `n_tokens` (before padding), `ids_crc32` (of the padded sequence) and `pieces` (its document segments, in order).
    Every document ends in `end_id`, which also pads the stream's last sequence. The output bytes are deterministic
    given the documents and `key`. The layout file is written last and marks the folder as complete.

    A null or empty text is encoded as just `end_id`. Rows are deduplicated with `deduplicate_by_id`. Empty input
    produces a layout with no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if not target.is_empty():
        raise FileExistsError(
            f"{folder} is not empty, and training shards are never replaced"
        )
    with target.draft() as staging_dir, scratch_scope(spark):
        tokenized = write_token_files(
            deduplicate_by_id(select_texts(docs)),
            staging_dir,
            tokenizer,
            end_id,
            compress=True,
        )
        positioned, token_count = with_running_total(
            tokenized, "doc_id", "n_tokens", "position"
        )
        sequence_count = math.ceil(token_count / sequence_length)
        layout = ShardLayout(
            sequence_count,
            sequence_length,
            shard_sequences,
            tokenizer.dtype.str,
            end_id,
            key,
        )

        by_file = positioned.repartition(
            max(1, tokenized.select("path").distinct().count()), "path"
        )
        segments = by_file.sortWithinPartitions("path", "ordinal").mapInArrow(
            lambda batches: _split_at_sequence_boundaries(batches, layout),
            _SEGMENT_SCHEMA,
        )
        shard_count = max(1, math.ceil(sequence_count / shard_sequences))
        by_shard = segments.repartitionById(
            shard_count, F.expr(f"cast(slot div {shard_sequences} as int)")
        )
        sorted_segments = by_shard.sortWithinPartitions("slot", "offset")
        sequences = sorted_segments.mapInArrow(
            partial(_write_shard, folder=target.uri, layout=layout), _SEQUENCE_SCHEMA
        )
        index = write_table(sequences, target / INDEX_TABLE)
    target.write_text(target / LAYOUT_FILE, json.dumps(layout._asdict()))
    return index


def read_layout(folder: str) -> ShardLayout:
    """Read the layout of a fully written shard folder."""
    with open_stream(f"{folder}/{LAYOUT_FILE}") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Runs in the trainer and needs no Spark session."""
    layout = read_layout(folder)
    for shard, slots in groupby(
        range(first_slot, layout.sequence_count),
        lambda slot: slot // layout.shard_sequences,
    ):
        with open_seekable(shard_path(folder, shard)) as file:
            for slot in slots:
                sequence_bytes = file.read_at(
                    layout.stride, slot % layout.shard_sequences * layout.stride
                )
                yield np.frombuffer(sequence_bytes, layout.dtype)


def shard_path(folder: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{folder}/shard-{shard:08d}.bin"


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Read each token file sequentially and split its documents' token ids into segments at sequence boundaries."""
    length = layout.sequence_length
    dtype = np.dtype(layout.dtype)
    for path, chunks in groupby(
        chain.from_iterable(map(_split_batch_by_file, batches)), itemgetter(0)
    ):
        with open_stream(path) as file:
            for _, chunk in chunks:
                positions, sizes = (
                    chunk["position"].to_numpy(),
                    chunk["n_tokens"].to_numpy(),
                )
                token_ids = np.frombuffer(
                    file.read(int(sizes.sum()) * dtype.itemsize), dtype, sizes.sum()
                )
                segment_counts = (
                    (positions + sizes - 1) // length - positions // length + 1
                )
                sequence_indices, doc_indices = ranges(
                    positions // length, segment_counts
                ), offsets_to_row_indices(sizes_to_offsets(segment_counts))
                starts = np.maximum(
                    sequence_indices * length - positions[doc_indices], 0
                )
                yield pa.record_batch(
                    {
                        "slot": layout.permutation.forward(sequence_indices),
                        "offset": ((positions[doc_indices] + starts) % length).astype(
                            np.int32
                        ),
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "start": starts,
                        "ids": binary_array(
                            token_ids,
                            np.append(
                                sizes_to_offsets(sizes)[doc_indices] + starts,
                                len(token_ids),
                            ),
                        ),
                    }
                )


def _split_batch_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    file_ids = batch["path"].dictionary_encode().indices.to_numpy()
    chunk_ids = sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1] // WORKING_BYTES
    for start, end in pairwise(run_bounds(file_ids, chunk_ids)):
        yield batch["path"][start].as_py(), batch.slice(start, end - start)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write one shard from its sorted segments. The write is idempotent: every task attempt produces the same bytes."""
    sequence_batches = rebatch_by_group(batches, ["slot"])
    if (first_batch := next(sequence_batches, None)) is None:
        return
    shard = first_batch["slot"][0].as_py() // layout.shard_sequences
    dtype = np.dtype(layout.dtype)
    with published(shard_path(folder, shard)) as file:
        for batch in chain([first_batch], sequence_batches):
            slots, slot_indices = np.unique(
                batch["slot"].to_numpy(), return_inverse=True
            )
            data, byte_offsets = flat_bytes(batch["ids"])
            lengths = np.diff(byte_offsets) // dtype.itemsize
            token_counts = np.bincount(slot_indices, lengths).astype(np.int64)
            padded_sequences = np.full(
                (len(slots), layout.sequence_length), layout.end_id, dtype
            )
            padded_sequences[
                np.arange(layout.sequence_length) < token_counts[:, None]
            ] = data.view(dtype)
            file.write(padded_sequences.ravel())
            yield pa.record_batch(
                {
                    "slot": slots,
                    "sequence_no": layout.permutation.inverse(slots),
                    "shard": np.full(len(slots), shard),
                    "byte_offset": slots % layout.shard_sequences * layout.stride,
                    "n_tokens": token_counts,
                    "ids_crc32": [
                        zlib.crc32(sequence) for sequence in padded_sequences
                    ],
                    "pieces": struct_list_array(
                        slot_indices,
                        len(slots),
                        doc_id=batch["doc_id"],
                        start=batch["start"],
                        length=lengths,
                    ),
                }
            )
