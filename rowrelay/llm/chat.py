"""Format conversations as token ids with a loss mask by applying a chat template at the token level.

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANS]assistant text</s>[ROLE]tool[/ROLE]any other text[END]

Each text is encoded separately, so no token crosses a turn boundary. Special tokens are inserted between the texts as
reserved ids above the vocabulary, which no input text can produce. The loss mask is a prefix sum over the tokens that
open and close an assistant turn. Special tokens inside a text are also escaped to keep the decoded string unambiguous.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowrelay.llm.tasks.batches import (
    group_bounds,
    list_array,
    sizes_to_offsets,
    rebatch_by_group,
    slice_batches,
)
from rowrelay.llm.tokenizer import vocabulary_path
from rowrelay.operators.numbering import number_rows_per_key
from rowrelay.operators.skew import build_hot_key_condition

MAX_TURNS_PER_PART = 1024

# Special tokens, ordered by reserved id.
SPECIAL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SYS]",
    "[/SYS]",
    "[ANS]",
    "[ROLE]",
    "[/ROLE]",
    "[END]",
)
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}

# Pre-tokenization pattern for GPT-2 style byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encoding time is quadratic in word length, so text is encoded in chunks. Where possible, a chunk ends before a space
# between two words, which leaves the tokenization unchanged.
_CHUNK_PATTERN = r"(?s).{1,8192}(?:\Z|(?<=\S)(?= \S))|.{8192}"

_SPECIAL_TOKEN_START_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in SPECIAL_TOKENS
)
# Non-null numeric key columns that identify a conversation part.
_PART_KEYS = ("is_unnamed", "name", "part")
_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    r"""Escape each special token with a backslash, as in `[\INST]`. Already escaped tokens get another backslash."""
    return re.sub(f"({_SPECIAL_TOKEN_START_PATTERN})", r"\1\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by `escape`."""
    return re.sub(rf"({_SPECIAL_TOKEN_START_PATTERN})\\", r"\1", text)


class ChatCodec:
    """Encodes and decodes turns with a lossless byte-level `tiktoken` vocabulary extended with `SPECIAL_TOKENS`."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: str = "byte_bpe_multi_50k.tiktoken",
        pattern: str = _SPLIT_PATTERN,
    ):
        lines = map(bytes.split, vocabulary_path(vocabulary).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.marker_ids = {
            token: token_id
            for token_id, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        self._pattern = pattern
        # Workers reuse their copy of a broadcast variable across tasks, so it also serves as a per-worker cache.
        self._worker_state = spark.sparkContext.broadcast({"ranks": ranks})

    def encode_turn(self, role: str, text: str) -> list[int]:
        """Encode one turn, wrapped in the delimiter tokens for its role."""
        special_ids = self.marker_ids
        content = self._encode(text)
        if role in _ROLE_DELIMITERS:
            return [
                special_ids[_ROLE_DELIMITERS[role][0]],
                *content,
                special_ids[_ROLE_DELIMITERS[role][1]],
            ]
        return [
            special_ids["[ROLE]"],
            *self._encode(role),
            special_ids["[/ROLE]"],
            *content,
            special_ids["[END]"],
        ]

    def loss_mask(self, ids: np.ndarray, learn_stop: bool) -> np.ndarray:
        """Return a mask that is true for assistant response tokens, including the stop token if `learn_stop` is set."""
        is_start, is_stop = (
            ids == self.marker_ids[token] for token in _ROLE_DELIMITERS["assistant"]
        )
        in_response = (np.cumsum(is_start) - np.cumsum(is_stop) > 0) & ~is_start
        return in_response | is_stop if learn_stop else in_response

    def render(self, ids: Sequence[int]) -> str:
        """Decode token ids to a string, preserving special tokens and escapes."""
        return self._encoding.decode(np.asarray(ids).tolist())

    def read_turns(self, ids: Sequence[int]) -> list[tuple[str, str]]:
        """Decode a formatted conversation into the role and original text of each turn."""
        ids = np.asarray(ids)
        min_special_id = self.marker_ids[SPECIAL_TOKENS[0]]
        role_by_token = {
            start_token: role for role, (start_token, _) in _ROLE_DELIMITERS.items()
        }
        turns = []
        for pos, next_pos in pairwise(np.flatnonzero(ids >= min_special_id)):
            token = SPECIAL_TOKENS[ids[pos] - min_special_id]
            content = unescape(self.render(ids[pos + 1 : next_pos]))
            if token == "[ROLE]":
                role_by_token["[/ROLE]"] = content
            elif token in role_by_token:
                turns.append((role_by_token[token], content))
        return turns

    def _encode(self, text: str) -> Iterator[int]:
        return chain.from_iterable(
            map(
                self._encoding.encode_ordinary, re.findall(_CHUNK_PATTERN, escape(text))
            )
        )

    @property
    def _encoding(self) -> tiktoken.Encoding:
        state = self._worker_state.value
        if "encoding" not in state:
            vocabulary = {
                "mergeable_ranks": state["ranks"],
                "special_tokens": self.marker_ids,
            }
            state["encoding"] = tiktoken.Encoding(
                "chat", pat_str=self._pattern, **vocabulary
            )
        return state["encoding"]


def format_conversations(
    turns: DataFrame,
    codec: ChatCodec,
    learn_stop: bool = False,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Encode `turns` (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `n_turns`, `input_ids`, `loss_mask`.

    The loss mask covers assistant responses, plus their stop tokens if `learn_stop` is set. A conversation with more
    than `part_turns` turns is split into multiple rows, indexed by `part` from 0, which separate tasks can encode.

    Each input row is one turn, and duplicates are kept. Turns are ordered by `turn` (nulls last), then by role and
    text. A null role or text is treated as empty. Rows with a null `conv_id` form one conversation with a null id.
    """

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bos_ids = [codec.marker_ids["<s>"]]
        for batch in rebatch_by_group(slice_batches(batches), _PART_KEYS):
            columns = (batch[name].to_pylist() for name in ("place", "role", "text"))
            encoded_turns = [
                (bos_ids if index == 0 else []) + codec.encode_turn(role, text)
                for index, role, text in zip(*columns)
            ]
            ids = np.fromiter(chain.from_iterable(encoded_turns), np.int32)
            bounds = group_bounds(batch, _PART_KEYS)
            offsets = sizes_to_offsets(list(map(len, encoded_turns)))[bounds]
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"].take(bounds[:-1]),
                    "part": batch["part"].take(bounds[:-1]),
                    "n_turns": np.diff(bounds),
                    "input_ids": list_array(ids, offsets),
                    "loss_mask": list_array(codec.loss_mask(ids, learn_stop), offsets),
                }
            )

    return _partition_turns(turns, part_turns).mapInArrow(
        encode_parts, _FORMATTED_SCHEMA
    )


def _partition_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the turn index `place`, then co-locate and sort turns by `_PART_KEYS`. Only hot keys are shuffled twice."""
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    df = turns.select(
        F.expr("bigint(conv_id) AS conv_id"),
        F.isnull("turn").alias("unplaced"),
        "turn",
        *filled_cols,
    )
    sort_cols = ["unplaced", "turn", "role", "text"]
    key_cols = dict(
        zip(
            _PART_KEYS,
            map(
                F.expr,
                [
                    "int(conv_id IS NULL)",
                    "zeroifnull(conv_id)",
                    f"place div {part_turns}",
                ],
            ),
        )
    )

    turn_index = (
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols)) - 1
    )
    parts = df.withColumn("place", turn_index).withColumns(key_cols)
    is_hot = build_hot_key_condition(df, ["conv_id"])
    if is_hot is not None:
        hot_parts = (
            number_rows_per_key(df.filter(is_hot), "conv_id", sort_cols, "place")
            .withColumns(key_cols)
            .repartition(*_PART_KEYS)
        )
        parts = parts.filter(~is_hot).unionByName(hot_parts)
    return parts.sortWithinPartitions(*_PART_KEYS, "place")
