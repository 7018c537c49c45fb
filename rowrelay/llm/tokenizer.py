"""Tokenize documents on the executors. The vocabulary file only needs to exist on the driver."""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import zstandard
from pyspark.sql import DataFrame, SparkSession

from rowrelay.llm.corpus import select_texts
from rowrelay.llm.tasks.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    slice_batches,
)
from rowrelay.llm.tasks.files import published
from rowrelay.llm.tasks.words import split_words
from rowrelay.storage import Folder, stage

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = "<|endoftext|>"

# Words longer than this are not cached.
_MAX_CACHED_WORD_BYTES = 32
_WHITE_SPACE_PROBE = " It's  a\tprobe,\nof\v12\fwords'\r\n spacing . "
_PUNCTUATION_PROBE = (
    "a{0} It{0}s don{0}t e{0}g{0} WWW{0}Example{0}com v{0}1 so{0}{0} http{0}//x"
)
_COMPRESSION_LEVEL = 9


def vocabulary_path(name: str) -> Path:
    """Return `name` as a path if it includes a directory; otherwise resolve it under `$TOKENIZER_DIR`."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


class Tokenizer:
    """A tokenizer loaded from a `tokenizers` JSON file and broadcast for use in Spark tasks.

    With `plain_specials`, special token strings are encoded as ordinary text, so documents cannot inject a separator.
    If the tokenizer discards whitespace and encodes words independently, word encodings are cached per worker, which
    produces the same ids several times faster. The cache holds up to `remembered_words` entries of about 170 bytes
    each. Punctuation that never merges with the preceding word is looked up separately to reduce cache misses.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: str = DEFAULT_VOCABULARY,
        plain_specials: bool = True,
        remembered_words: int = 600_000,
    ):
        definition = vocabulary_path(vocabulary).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        self._remembered_words = remembered_words
        model = self._load(definition)
        self.dtype = np.dtype(
            "<u2" if max(model.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self.end_of_text: int | None = model.token_to_id(END_OF_TEXT)
        full_text_ids, per_word_ids = (
            self._encode(model, texts)[0]
            for texts in ([_WHITE_SPACE_PROBE], _WHITE_SPACE_PROBE.split())
        )
        self._by_word = np.array_equal(full_text_ids, per_word_ids)
        self._marks = _detect_split_punctuation(model)
        # Workers reuse their copy of a broadcast value across tasks, so it also serves as a per-worker cache.
        self._worker_state = spark.sparkContext.broadcast(
            {"definition": definition, "words": {}}
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        state = self._worker_state.value
        if "model" not in state:
            state["model"] = self._load(state["definition"])
        if self._by_word:
            ids, offsets = self._encode_by_word(state["model"], state["words"], texts)
        else:
            ids, offsets = self._encode(state["model"], texts.to_pylist())
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _load(self, definition: str) -> tokenizers.Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_str(definition)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = self._plain_specials
        return model

    def _encode(
        self, model: tokenizers.Tokenizer, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = (texts[start : start + 64] for start in range(0, len(texts), 64))
        ids = [
            encoding.ids
            for chunk in chunks
            for encoding in model.encode_batch_fast(chunk, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), self.dtype), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_word(
        self, model: tokenizers.Tokenizer, cache: dict[str, bytes], texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, marks=self._marks)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(cache.get, vocabulary), object, len(vocabulary))
        is_miss = np.equal(encoded, None)
        encoded[is_miss] = binary_array(
            *self._encode(model, vocabulary[is_miss].tolist())
        ).to_numpy(zero_copy_only=False)
        is_cacheable = is_miss & (
            pc.binary_length(words.vocabulary).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        cache.update(
            islice(
                zip(vocabulary[is_cacheable], encoded[is_cacheable]),
                self._remembered_words - len(cache),
            )
        )
        data, word_offsets = flat_bytes(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        return data.view(self.dtype), word_offsets[words.offsets] // self.dtype.itemsize


def _detect_split_punctuation(model: tokenizers.Tokenizer) -> str:
    """Return the punctuation that the pre-tokenizer splits from a preceding letter as if separated by a space.

    Characters that appear in an added token are excluded.
    """
    if model.pre_tokenizer is None:
        return ""

    def pre_tokenize(text: str) -> list[str]:
        normalized = model.normalizer.normalize_str(text) if model.normalizer else text
        return [piece for piece, _ in model.pre_tokenizer.pre_tokenize_str(normalized)]

    def starts_new_word(char: str) -> bool:
        probe = _PUNCTUATION_PROBE.format(char)
        words = split_words(pa.array([probe]), marks=char)
        return pre_tokenize(probe) == list(
            chain.from_iterable(
                map(pre_tokenize, words.vocabulary.take(words.codes).to_pylist())
            )
        )

    reserved = "".join(
        token.content for token in model.get_added_tokens_decoder().values()
    )
    return "".join(
        char
        for char in string.punctuation
        if char not in reserved and starts_new_word(char)
    )


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    compress: bool = False,
) -> DataFrame:
    """Write each partition's documents as one flat file of little-endian ids, with `end_id` after every document.

    Returns `doc_id`, `path`, `ordinal` (the document's index within the file) and `n_tokens` (including `end_id`) for
    every row. Each task attempt writes its own file, and only files from successful attempts appear in the result.
    With `compress`, the files are Zstandard streams, which are not seekable.
    """
    target = Folder(docs_df.sparkSession, folder)
    uri = target.uri
    suffix = ".bin.zst" if compress else ".bin"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{uri}/tokens-{uuid.uuid4().hex}{suffix}"
        rows_written = 0
        with published(path) as stream:
            for batch in slice_batches(batches):
                ids, offsets = tokenizer.encode(batch["text"], end_id)
                stream.write(
                    zstandard.compress(ids.tobytes(), _COMPRESSION_LEVEL)
                    if compress
                    else ids
                )
                locations = {
                    "path": pa.repeat(path, len(batch)),
                    "ordinal": rows_written + np.arange(len(batch)),
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **locations,
                        "n_tokens": np.diff(offsets),
                    }
                )
                rows_written += len(batch)

    index_df = stage(
        select_texts(docs_df).mapInArrow(
            write_partition, "doc_id long, path string, ordinal long, n_tokens long"
        )
    )
    target.write_text(target / "_SUCCESS", "")
    return index_df
