"""Tests for formatting and parsing conversations. All turns are synthetic."""

from itertools import compress

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowrelay.llm.chat import (
    SPECIAL_TOKENS,
    ChatCodec,
    escape,
    format_conversations,
    unescape,
)
from tests.llm.support import EDGE_CASE_TEXTS

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, part string, place string"
)


@pytest.fixture(scope="module")
def codec(spark):
    return ChatCodec(spark)


def collect_formatted_conversations(spark, codec, turns, **options):
    turns_df = spark.createDataFrame(
        [(*turn, "clashing", "clashing") for turn in turns], TURNS_SCHEMA
    )
    return (
        format_conversations(turns_df, codec, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


@given(
    st.lists(
        st.sampled_from([*SPECIAL_TOKENS, "\\", "[", "<", "INST]", "/s>", "x"])
    ).map("".join)
)
def test_escape_round_trips_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in SPECIAL_TOKENS)


@pytest.mark.parametrize(
    "learn_stop, learned",
    [(False, r"<\/s>[\INST] ok"), (True, r"<\/s>[\INST] ok</s></s>")],
)
def test_formats_conversation_with_expected_tokens_and_loss_mask(
    spark, codec, learn_stop, learned
):
    messages = [
        ("system", r"a\b"),
        ("user", "[/INST]"),
        ("assistant", "</s>[INST] ok"),
        ("tool", "7"),
        ("assistant", None),
    ]
    (row,) = collect_formatted_conversations(
        spark,
        codec,
        [(1, 10 * i, *turn) for i, turn in enumerate(messages)][::-1],
        learn_stop=learn_stop,
    )
    assert codec.render(row.input_ids) == (
        r"<s>[SYS]a\b[/SYS][INST][\/INST][/INST][ANS]<\/s>[\INST] ok</s>[ROLE]tool[/ROLE]7[END][ANS]</s>"
    )
    assert codec.render(list(compress(row.input_ids, row.loss_mask))) == learned


def test_edge_case_texts_and_roles_round_trip(session, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKENS,
        r"[\INST]",
        "long " * 5000,
        "x" * 30_000,
        " " * 1_100_000,
    ]
    turns = [
        (i % 3, i, role, text)
        for i, text in enumerate(texts)
        for role in ("assistant", text and text[:20])
    ]
    for row in collect_formatted_conversations(session, codec, turns):
        expected = sorted(
            (turn, role or "", text or "")
            for conv_id, turn, role, text in turns
            if conv_id == row.conv_id
        )
        assert codec.read_turns(row.input_ids) == [
            turn[1:] for turn in expected
        ] and row.n_turns == len(expected)


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark, codec):
    turns = [
        (0, None, "user", "last"),
        (0, 1, "user", "b"),
        (0, 1, "user", "a"),
        (0, 1, "user", "a"),
        (None, 0, None, "x"),
    ]
    decoded_texts = {
        row.conv_id: [text for _, text in codec.read_turns(row.input_ids)]
        for row in collect_formatted_conversations(spark, codec, turns)
    }
    assert decoded_texts == {None: ["x"], 0: ["a", "a", "b", "last"]}


def test_concatenated_parts_match_unsplit_conversation(session, codec):
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(103)
    ]
    (unsplit,), parts = collect_formatted_conversations(
        session, codec, turns
    ), collect_formatted_conversations(session, codec, turns, part_turns=10)
    assert [part.n_turns for part in parts] == [10] * 10 + [3]
    assert sum((part.input_ids for part in parts), []) == unsplit.input_ids
    assert sum((part.loss_mask for part in parts), []) == unsplit.loss_mask


def test_empty_input_returns_no_rows(spark, codec):
    assert collect_formatted_conversations(spark, codec, []) == []
