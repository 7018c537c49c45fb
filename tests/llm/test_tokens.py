"""Tests for token encoding, counting, packing and writing, compared against the reference tokenizer."""

import string
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rowrelay.llm.packing import pack_documents
from rowrelay.llm.token_counts import count_tokens, list_token_files
from rowrelay.llm.tokenizer import (
    DEFAULT_VOCABULARY,
    Tokenizer,
    vocabulary_path,
    write_token_files,
)
from rowrelay.llm.training_order import (
    read_layout,
    read_sequences,
    write_training_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support.data import assert_same_rows, rows_of

END = 49407
EDGE_CASE_CHARS = " \t\n\v\f\r\x1c\x85\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}'sΣİ"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(TextGenerator(seed).prose(seed % 17) for seed in range(60)),
    TextGenerator(0).prose(3000),
]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")))
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encode, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), END)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [*encode(text), END] for text in texts
    ]


@pytest.mark.parametrize("plain_specials", [True, False])
def test_separate_punctuation_lookup_preserves_token_ids(spark, plain_specials):
    model = tokenizers.Tokenizer.from_file(str(vocabulary_path(DEFAULT_VOCABULARY)))
    generator = TextGenerator(3)
    model.encode_special_tokens = plain_specials
    parts = [
        *string.punctuation,
        *EDGE_CASE_CHARS,
        *["It", "re", "ll", "J"] * 8,
        "7",
        "é",
        "\u0338",
        "<|endoftext|>",
    ]
    texts = ["".join(generator.choices(parts, k=size % 12)) for size in range(20_000)]
    ids, offsets = Tokenizer(spark, plain_specials=plain_specials).encode(
        pa.array(texts), END
    )
    expected = [
        [*encoding.ids, END]
        for encoding in model.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_punctuation_is_not_split_when_vocabulary_attaches_it_to_words(spark, tmp_path):
    model = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "so": 1, ",": 2, "so,": 3}, unk_token="?")
    )
    model.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    model.save(str(tmp_path / "words.json"))
    ids, _ = Tokenizer(spark, str(tmp_path / "words.json")).encode(
        pa.array(["so, so ,"]), 0
    )
    assert ids.tolist() == [3, 1, 2, 0]


def test_text_is_not_split_when_vocabulary_preserves_whitespace(spark):
    model = tokenizers.Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    text = "two  words\n"
    ids, _ = Tokenizer(spark, "byte_bpe_50k.json").encode(pa.array([text]), 0)
    assert ids.tolist() == [*model.encode(text).ids, 0]


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u2", 4), (">u4", 1000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, dtype, block_tokens
):
    # Adjacent IDs 1 and 256 contain the separator's byte pattern across their token boundary.
    contents = {
        "a": [5, 5, 5, 0, 0, *[7] * 19, 0, 1, 256],
        "b": [0],
        "c d%": [9] * 9,
        "empty": [],
    }
    for name, ids in contents.items():
        (tmp_path / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\0" * (name == "b")
        )
    files_df = list_token_files(spark, str(tmp_path))
    dirty_files_df = files_df.union(files_df).union(
        spark.createDataFrame(
            [(None, 8), ("unsized", None)], files_df.schema.toNullable()
        )
    )
    counts = count_tokens(
        dirty_files_df.selectExpr("*", "1 AS first"), 0, dtype, block_tokens
    ).collect()
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in counts) == [
        ("a", 0, 0, 3, True),
        ("a", 1, 4, 0, True),
        ("a", 2, 5, 19, True),
        ("a", 3, 25, 2, False),
        ("b", 0, 0, 0, True),
        ("c d%", 0, 0, 9, False),
    ]


def test_token_counts_match_written_documents(session, tokenizer, encode, tmp_path):
    written = rows_of(
        write_token_files(documents(session, TEXTS), f"file:{tmp_path}", tokenizer, END)
    )
    counts = count_tokens(
        list_token_files(session, str(tmp_path)), END, block_tokens=100
    ).collect()
    sizes = {(row.path, row.ordinal): row.n_tokens for row in counts}
    assert len(sizes) == len(TEXTS)
    assert all(
        sizes[row["path"], row["ordinal"]] == len(encode(TEXTS[row["doc_id"]]))
        for row in written
    )


def test_packing_includes_every_token_once_without_gaps(session, tokenizer, encode):
    doc_ids = [*range(len(TEXTS)), 20, None]
    texts = [*TEXTS, TEXTS[20], "no id"]
    pieces = rows_of(
        pack_documents(
            documents(session, texts, doc_ids), tokenizer, 1, 64, group_documents=25
        )
    )

    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "doc_tokens": len(tokens),
            "ids": tokens[start : start + 64].tobytes(),
        }
        for doc_id, text in zip(doc_ids, texts)
        for tokens in [np.array([*encode(text), 1], "<u4")]
        for start in range(0, len(tokens), 64)
    ]
    assert_same_rows(
        [{name: piece[name] for name in expected[0]} for piece in pieces], expected
    )
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["length"] == len(piece["ids"]) // 4 and piece["offset"] == sum(
            sequences[piece["sequence_id"]]
        )
        sequences[piece["sequence_id"]].append(piece["length"])
    assert all(
        sum(lengths) <= 64 and lengths == sorted(lengths, reverse=True)
        for lengths in sequences.values()
    )
    assert sum(map(sum, sequences.values())) > 0.97 * 64 * len(sequences)


def test_packing_does_not_depend_on_partitioning(spark, tokenizer):
    docs = documents(spark, TEXTS)
    coalesced_df, repartitioned_df = (
        pack_documents(df, tokenizer, 1, 64, 25)
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert_same_rows(coalesced_df, rows_of(repartitioned_df))


def test_shards_contain_full_token_stream_in_shuffled_order(
    session, tokenizer, encode, tmp_path
):
    docs = documents(
        session, [*TEXTS, TEXTS[20], "no id"], [*range(len(TEXTS)), 20, None]
    )
    index = rows_of(
        write_training_shards(
            docs, str(tmp_path), tokenizer, END, "key", 50, 32
        ).orderBy("slot")
    )
    sequences = list(read_sequences(str(tmp_path)))

    encoded = [[*encode(text), END] for text in TEXTS]
    stream = sum(encoded, [])
    assert (
        [row["slot"] for row in index]
        == sorted(row["sequence_no"] for row in index)
        == list(range(len(sequences)))
    )
    assert sum(row["n_tokens"] for row in index) == len(stream)
    assert sum(row["slot"] == row["sequence_no"] for row in index) < 10
    for row, ids in zip(index, sequences):
        assert ids.tolist() == (stream + [END] * 50)[50 * row["sequence_no"] :][:50]
        stored = (tmp_path / f"shard-{row['shard']:08d}.bin").read_bytes()[
            row["byte_offset"] :
        ][:100]
        assert zlib.crc32(stored) == row["ids_crc32"] and stored == ids.tobytes()
        ends = accumulate(piece["length"] for piece in row["pieces"])
        for piece, end in zip(row["pieces"], ends):
            expected_ids = encoded[piece["doc_id"]][piece["start"] :][: piece["length"]]
            assert ids[end - piece["length"] : end].tolist() == expected_ids
    assert np.array_equal(
        list(read_sequences(str(tmp_path), first_slot=45)), sequences[45:]
    )
    assert not list(tmp_path.rglob("tokens-*"))


def test_shards_are_deterministic_per_key_and_never_overwritten(
    spark, tokenizer, tmp_path
):
    def write_and_read(name, docs, key):
        write_training_shards(docs, str(tmp_path / name), tokenizer, END, key, 50, 100)
        return b"".join(ids.tobytes() for ids in read_sequences(str(tmp_path / name)))

    docs = documents(spark, TEXTS)
    assert (
        write_and_read("a", docs, "one")
        == write_and_read("b", docs.repartition(3), "one")
        != write_and_read("c", docs, "two")
    )
    with pytest.raises(FileExistsError):
        write_and_read("a", docs, "two")


def test_empty_input_produces_no_tokens(spark, tokenizer, tmp_path):
    empty_df = documents(spark, [])
    assert pack_documents(empty_df, tokenizer, 1).count() == 0
    assert count_tokens(list_token_files(spark, str(tmp_path)), END).count() == 0
    assert (
        write_training_shards(empty_df, str(tmp_path), tokenizer, END, "key").count()
        == 0
    )
    assert read_layout(str(tmp_path)).sequence_count == 0 and not list(
        read_sequences(str(tmp_path))
    )
