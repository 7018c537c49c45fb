"""Tests for executor-side helpers, compared against naive reference implementations."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowrelay.llm.packing import FirstFit
from rowrelay.llm.tasks import automata, batches
from rowrelay.llm.tasks.crf import LinearChainCRF
from rowrelay.llm.tasks.feistel import FeistelPermutation
from rowrelay.llm.tasks.files import published
from rowrelay.llm.tasks.words import split_words, window_minima
from tests.llm.support import words_of

hypothesis_settings = settings(max_examples=150, deadline=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text(" \t\n\v\x1c ab\0é\U0001f600", max_size=12)))
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded[start:end] for start, end in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 50)), st.integers(1, 9))
def test_window_minima(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert window_minima(np.array(values), width)[: len(expected)].tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_group_preserves_rows_and_keeps_groups_together(keys, batch_rows):
    input_batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    regrouped = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, ["key"])
    ]
    assert sum(regrouped, []) == sorted(keys)
    assert all(batch[-1] != next_batch[0] for batch, next_batch in pairwise(regrouped))


def test_slice_batches_limits_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "WORKING_BYTES", 4)
    texts = ["ab", None, "cd", "a very long one", "e", ""]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.slice_batches([pa.record_batch({"text": texts})])
    ]
    assert slices == [["ab", None, "cd"], ["a very long one"], ["e"], [""]]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == indices.tolist()
    assert (
        permutation.inverse(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_shuffles_by_key_and_supports_large_domains():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = FeistelPermutation(2**61 + 1, "a")
    assert (
        large_permutation.inverse(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(ValueError, match="only"):
        FeistelPermutation(3, "a").forward([3])


@hypothesis_settings
@given(st.lists(st.integers(1, 20)))
def test_first_fit_selects_first_bin_with_capacity(sizes):
    tree, bin_usage = FirstFit(20), [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, used in enumerate(bin_usage) if used + size <= 20
        )
        assert tree.place(size) == (expected_bin, bin_usage[expected_bin])
        bin_usage[expected_bin] += size


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=14), st.booleans()), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_locate_repeats_marks_exactly_the_repeated_windows(rows, width):
    texts, duplicate_flags = zip(*rows)
    windows = [
        text[i : i + width]
        for text, is_duplicate in rows
        for i in range(len(text) - width + 1)
        for _ in range(1 + is_duplicate)
    ]
    expected = [
        any(
            windows.count(text[start : start + width]) > 1
            for start in range(max(0, i - width + 1), i + 1)
        )
        for text in texts
        for i in range(len(text))
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(automata, "_AUTOMATON_WORDS", 8)
        words = split_words(pa.array([" ".join(text) for text in texts]))
        assert (
            automata.locate_repeats(words, np.array(duplicate_flags), width).tolist()
            == expected
        )


@pytest.mark.parametrize("sizes", [[], [1], [0, 3, 0, 1, 9, 2, 0], [11, 5]])
def test_forward_backward_matches_brute_force_enumeration(sizes):
    rng = np.random.default_rng(1)
    offsets = batches.sizes_to_offsets(sizes)
    crf = LinearChainCRF(rng.normal(0, 3, 6), rng.normal(0, 2, (2, 2)))
    features = rng.integers(6, size=(2, offsets[-1]))
    marginals, transitions = [], np.zeros((2, 2))
    for start, end in pairwise(np.unique(offsets)):
        scores = crf.weights[features[:, start:end]].sum(axis=0)
        taggings = np.array(list(product([0, 1], repeat=len(scores))))
        probs = np.exp(
            taggings @ scores
            + crf.transitions[taggings[:, :-1], taggings[:, 1:]].sum(axis=1)
        )
        probs /= probs.sum()
        marginals.extend(probs @ taggings)
        np.add.at(transitions, (taggings[:, :-1], taggings[:, 1:]), probs[:, None])
    actual_marginals, actual_transitions = crf.expectations(features, offsets)
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_transitions == pytest.approx(transitions)


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(RuntimeError), published(f"file://{tmp_path}/shard.bin") as file:
        file.write(b"half")
        raise RuntimeError
    assert not list(tmp_path.iterdir())


def test_failed_write_preserves_existing_file(tmp_path):
    with published(f"{tmp_path}/shard.bin") as file:
        file.write(b"whole")
    with pytest.raises(RuntimeError), published(f"{tmp_path}/shard.bin") as file:
        file.write(b"half")
        raise RuntimeError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
