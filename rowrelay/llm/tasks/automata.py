"""Compile a shard's recurring passages into Aho-Corasick automata and locate all their occurrences."""

from __future__ import annotations

from itertools import chain, pairwise

import ahocorasick
import numpy as np

from rowrelay.llm.tasks.batches import (
    sizes_to_offsets,
    offsets_to_row_indices,
    run_bounds,
)
from rowrelay.llm.tasks.words import Words, mix64, window_hashes

# Target number of passage words per automaton, which takes about 60 MB of memory.
_AUTOMATON_WORDS = 1 << 18
# The automaton scans a state's transitions linearly, so each word is encoded as a few symbols from small alphabets.
_SYMBOL_BITS = 6


def locate_repeats(words: Words, known: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words in passages of at least `width` words that match at least twice in these texts.

    An occurrence counts twice if its text is `known` to recur elsewhere.
    """
    weights = np.where(known, 2, 1)[offsets_to_row_indices(words.offsets)]
    starts, sizes = _recurring_passages(words, weights, width)
    encoded, symbols_per_word = _encode_words(words)
    is_repeated = np.zeros(len(words.codes), bool)
    for chunk_start, chunk_end in pairwise(
        run_bounds(sizes_to_offsets(sizes)[:-1] // _AUTOMATON_WORDS)
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in range(chunk_start, chunk_end):
            automaton.add_word(
                encoded[
                    symbols_per_word
                    * starts[i] : symbols_per_word
                    * (starts[i] + sizes[i])
                ],
                i,
            )
        automaton.make_automaton()
        text_bounds = pairwise((symbols_per_word * words.offsets).tolist())
        matches = chain.from_iterable(
            _find_matches(automaton, encoded, start, end) for start, end in text_bounds
        )
        end_indices, passage_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        match_starts = (end_indices + 1) // symbols_per_word - sizes[passage_ids]
        is_confirmed = np.bincount(passage_ids, weights[match_starts])[passage_ids] > 1
        is_repeated |= covered_words(
            match_starts[is_confirmed],
            sizes[passage_ids[is_confirmed]],
            len(is_repeated),
        )
    return is_repeated


def covered_words(starts: np.ndarray, sizes: np.ndarray, word_count: int) -> np.ndarray:
    """Return a mask of length `word_count` marking the words covered by any of the given ranges."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=word_count + 1)
        for positions in (starts, starts + sizes)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _find_matches(
    automaton: ahocorasick.Automaton, encoded: str, start: int, end: int
) -> list[tuple[int, int]]:
    return [
        (start + end_index, passage_id)
        for end_index, passage_id in automaton.iter(encoded[start:end])
    ]


def _recurring_passages(
    words: Words, weights: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of one occurrence per passage. Every recurring window is in exactly one passage.

    A passage is extended as long as the next window always follows the previous one and never occurs without it.
    An occurrence of any of its windows therefore implies an occurrence of the whole passage.
    """
    starts, _ = words.window_starts(width)
    hashes = window_hashes(mix64(words.codes.astype(np.uint64) + 1), width)[starts]
    _, first_indices, window_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    prev_ids = np.where(np.isin(starts, words.offsets), -1, np.roll(window_ids, 1))
    has_single_predecessor = (
        np.bincount(window_ids, prev_ids == prev_ids[first_indices][window_ids])
        == counts
    )
    is_recurring = np.bincount(window_ids, weights[starts]) > 1
    predecessors = prev_ids[first_indices]
    is_continuation = (
        (predecessors >= 0) & has_single_predecessor & (counts[predecessors] == counts)
    )

    recurring_indices = np.sort(first_indices[is_recurring])
    passage_starts = np.flatnonzero(~is_continuation[window_ids[recurring_indices]])
    return (
        starts[recurring_indices[passage_starts]],
        np.diff(passage_starts, append=len(recurring_indices)) + width - 1,
    )


def _encode_words(words: Words) -> tuple[str, int]:
    """Return all words encoded as one string, and the number of symbols per word. Each symbol position has its own
    alphabet, which keeps matches aligned to word boundaries."""
    positions = np.arange(
        max(1, -(-len(words.vocabulary).bit_length() // _SYMBOL_BITS)), dtype=np.int32
    )
    digits = words.codes[:, None] >> (_SYMBOL_BITS * positions) & (
        (1 << _SYMBOL_BITS) - 1
    )
    return (digits + (positions << _SYMBOL_BITS) + 1).astype("<u2").tobytes().decode(
        "utf-16-le"
    ), len(positions)
