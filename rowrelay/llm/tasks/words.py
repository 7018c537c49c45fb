"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowrelay.llm.tasks.batches import (
    binary_array,
    flat_bytes,
    list_array,
    sizes_to_offsets,
    ranges,
)

WHITE_SPACE = " \t\n\v\f\r"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    offsets: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    byte_starts: (
        np.ndarray
    )  # start and end byte offsets of each word in the concatenated texts
    byte_ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of the `width`-word windows within each text, and per-text offsets into them."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words in each ragged row of `word_indices` into a space-separated string."""
        return pc.binary_join(
            list_array(self.vocabulary.take(self.codes[word_indices]), offsets), " "
        )


def split_words(
    texts: pa.Array, separators: str = WHITE_SPACE, marks: str = ""
) -> Words:
    """Split texts on runs of the ASCII characters in `separators`. Null texts produce no words.

    An ASCII character in `marks` starts a new word when it follows an ASCII letter.
    """
    data, bounds = flat_bytes(texts)
    in_word = ~_char_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    if marks:
        continues_word[1:-1] &= ~(
            _char_mask(data[:-1], string.ascii_letters) & _char_mask(data[1:], marks)
        )
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.string())
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, bounds),
        starts,
        ends,
    )


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` hashes starting at each index. Results for incomplete windows are undefined."""
    return _reduce_windows(hashes, width, lambda left, right: mix64(left) + right)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the `width` values starting at each index. Results for incomplete windows are undefined."""
    return _reduce_windows(values, width, np.minimum)


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce sliding windows by repeatedly doubling their width. The last step may combine overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values, np.roll(values, -step))
        current_width += step
    return values
