"""Test set-based replay against hand-computed cases and sequential reference implementations."""

from random import Random

import pytest
from pyspark.sql.types import StructType

from rowrelay.model import (
    CHANGE_EVENT,
    DOCUMENT,
    INT,
    LONG,
    ROW,
    change_schema,
    struct_of,
)
from rowrelay.operators.documents import INSERTED_AT, replay_documents
from rowrelay.operators.envelopes import split_by_operation
from rowrelay.operators.reconcile import apply_repairs, plan_document_repairs
from rowrelay.operators.replay import apply_changes
from rowrelay.session import TASK_ROWS
from tests.conftest import configured
from tests.support import logs
from tests.support.awkward import EdgeCaseGenerator
from tests.support.data import assert_same_rows, in_log_order, rows_of
from tests.support.expected import select_fields
from tests.support.sequential import (
    filter_complete_changes,
    replay_collection,
    replay_keyed,
    replay_unkeyed,
)

APPEND = {"on_duplicate": "append"}
REKEY = {"rekey": True}

REPLAY_CASES = {
    "whole life": ("", "c 1:a, u 1>1:b, d 1", {}, ""),
    "last update wins": ("1:a", "u 1>1:b, u 1>1:c", {}, "1:c"),
    "update of a missing row": ("", "u 1>1:b", {}, ""),
    "update after delete": ("1:a", "d 1, u 1>1:b", {}, ""),
    "create again": ("1:a", "d 1, c 1:b", {}, "1:b"),
    "update to null": ("1:a", "u 1>1:", {}, "1:"),
    "quotes are data": ("", "c 1:O'é", {}, "1:O'é"),
    "snapshot ignored": ("", "r 1:a", {}, ""),
    "snapshot loaded": ("", "r 1:a", {"load_snapshots": True}, "1:a"),
    "duplicate replaced": ("1:a", "c 1:b", {}, "1:b"),
    "duplicate kept": ("1:a", "u 1>1:b, c 1:c", APPEND, "1:b, 1:c"),
    "delete takes all matches": ("1:a", "c 1:b, d 1", APPEND, ""),
    "key kept": ("1:a", "c 3:c, u 1>2:b, u 3>4:d", {}, "1:b, 3:d"),
    "chain of moves": ("1:a", "u 1>2:b, u 2>3:c", REKEY, "3:c"),
    "chain from a missing row": ("3:a", "u 1>2:b, u 2>3:c", REKEY, "3:a"),
    "swap": ("1:a, 2:b", "u 1>9:a, u 2>1:b, u 9>2:a", REKEY, "1:b, 2:a"),
    "move replaces": ("1:a, 2:b", "u 2>2:x, u 1>2:c", REKEY, "2:c"),
    "move joins": ("1:a, 2:b", "u 2>2:x, u 1>2:c", REKEY | APPEND, "2:c, 2:x"),
    "joined rows move together": (
        "1:a, 2:b",
        "u 1>2:c, u 2>3:d",
        REKEY | APPEND,
        "3:d, 3:d",
    ),
}


@pytest.mark.parametrize(
    "table, log, options, result", REPLAY_CASES.values(), ids=REPLAY_CASES
)
def test_apply_changes_returns_expected_rows(spark, table, log, options, result):
    assert_same_rows(
        apply_changes(logs.table(spark, table), logs.changes(spark, log), **options),
        logs.rows(result),
    )


def test_splits_log_into_creates_updates_and_deletes(spark):
    dfs_by_operation = split_by_operation(
        logs.changes(spark, "c 1:a, r 2:b, u 1>1:c, d 1, c 3:d")
    )
    offsets = {
        operation: [row.offset_no for row in df.collect()]
        for operation, df in dfs_by_operation.items()
    }
    assert offsets == {"creates": [0, 4], "updates": [2], "deletes": [3]}


def test_duplicate_create_raises_in_error_mode(spark):
    table_df = logs.table(spark, "1:a")
    assert_same_rows(
        apply_changes(
            table_df, logs.changes(spark, "d 1, c 1:b"), on_duplicate="error"
        ),
        logs.rows("1:b"),
    )
    with pytest.raises(
        ValueError, match="id 1 already exists at partition 0, offset 1"
    ):
        apply_changes(
            table_df, logs.changes(spark, "c 2:b, c 1:b"), on_duplicate="error"
        )


@pytest.mark.parametrize("options", [{}, APPEND, REKEY | APPEND])
def test_updates_preserve_columns_not_in_row_image(spark, options):
    table_df = logs.table(spark, "1:a").selectExpr("'kept' AS note", "*")
    result_df = apply_changes(
        table_df, logs.changes(spark, "u 1>1:b, c 2:c"), **options
    )
    assert sorted(result_df.collect(), key=lambda row: row.id) == [
        ("kept", 1, "b", None),
        (None, 2, "c", None),
    ]


@pytest.mark.parametrize("options", [{}, APPEND, REKEY, REKEY | APPEND])
def test_supports_custom_key_name_and_type(strained, options):
    schema = "STRUCT<price: INT, sku: STRING>"
    changes_df = strained.createDataFrame(
        [
            (0, 0, "u", (1, "a"), (2, "b")),
            (0, 1, "c", None, (3, "c")),
            (0, 2, "d", (0, "z"), None),
        ],
        f"partition_no INT, offset_no LONG, op STRING, before {schema}, after {schema}",
    )
    result_df = apply_changes(
        strained.createDataFrame([(1, "a"), (0, "z")], schema),
        changes_df,
        "sku",
        **options,
    )
    assert sorted(result_df.collect()) == [
        (2, "b" if "rekey" in options else "a"),
        (3, "c"),
    ]


@pytest.mark.parametrize("options", [{}, APPEND, REKEY, REKEY | APPEND, None])
def test_input_columns_do_not_collide_with_internal_columns(spark, options):
    columns = [
        "id",
        "op",
        "image",
        "row_key",
        "offset_no",
        "action",
        "fate",
        "moves",
        "arrived",
        "hit",
        "doc",
        "leader",
    ]
    row_schema = struct_of(**dict.fromkeys(columns, LONG))
    original, updated, inserted = (
        (key, *[value] * (len(columns) - 1)) for key, value in [(1, 5), (1, 6), (2, 7)]
    )
    log_schema = StructType(
        [*struct_of(partition_no=INT, offset_no=LONG), *change_schema(row_schema)]
    )
    changes_df = spark.createDataFrame(
        [(0, 0, original, updated, "u"), (0, 1, None, inserted, "c")], log_schema
    )
    table_df = spark.createDataFrame([original], row_schema)
    if options is None:
        result_df = replay_documents(
            table_df.selectExpr("*", "'first' AS doc_id"), changes_df
        ).select(*columns)
    else:
        result_df = apply_changes(table_df, changes_df, **options)
    assert sorted(result_df.collect()) == [updated, inserted]


@pytest.mark.parametrize("options", [{}, APPEND, REKEY, REKEY | APPEND])
def test_batched_replay_matches_sequential_replay(strained, options):
    tables = EdgeCaseGenerator(seed=len(str(options))).tables()
    log = in_log_order(tables["change_events"])
    rows = tables["source_rows"]
    reference_replay = replay_unkeyed if "on_duplicate" in options else replay_keyed
    expected = reference_replay(
        rows, filter_complete_changes(log, "crud"), "rekey" in options
    )
    for batch in (log[:110], log[110:]):
        input_dfs = logs.create_df(strained, rows, ROW), logs.create_df(
            strained, batch[::-1], CHANGE_EVENT
        )
        result_df = apply_changes(*input_dfs, load_snapshots=True, **options)
        rows = rows_of(result_df)
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def short_stories():
    """Return initial documents and a log with a few random changes for each of hundreds of small key groups."""
    rng, row_specs, changes = Random(7), [], []
    for group_id in range(600):
        keys = range(10 * group_id, 10 * group_id + rng.choice([1, 1, 2, 3]))
        row_specs += [
            f"{rng.choice(keys)}:stored{index}" for index in range(rng.randrange(4))
        ]
        for step in range(rng.randrange(12)):
            old_key, new_key = rng.choices(keys, k=2)
            changes.append(
                rng.choice(
                    [
                        f"c {new_key}:{step}",
                        f"u {old_key}>{new_key}:{step}",
                        f"d {old_key}",
                    ]
                )
            )
    initial_docs = [
        row | {"doc_id": f"{rng.getrandbits(60):x}"}
        for row in logs.rows(", ".join(row_specs))
    ]
    return initial_docs, logs.log(", ".join(changes), first_offset=-1000)


@pytest.mark.parametrize("options", [{}, APPEND, REKEY, REKEY | APPEND])
def test_random_row_changes_match_sequential_replay(spark, short_stories, options):
    docs, log = short_stories
    rows, reference_replay = [
        select_fields(document, ROW.names) for document in docs
    ], replay_unkeyed
    if "on_duplicate" not in options:
        rows, reference_replay = (
            list({row["id"]: row for row in rows}.values()),
            replay_keyed,
        )
    result_df = apply_changes(
        logs.create_df(spark, rows, ROW),
        logs.create_df(spark, log, CHANGE_EVENT),
        **options,
    )
    assert_same_rows(result_df, reference_replay(rows, log, "rekey" in options))


@pytest.mark.parametrize("rekey", [False, True])
def test_random_document_changes_match_sequential_replay(
    strained, short_stories, rekey
):
    docs, log = short_stories
    input_dfs = logs.create_df(strained, docs, DOCUMENT), logs.create_df(
        strained, log, CHANGE_EVENT
    )
    assert_same_rows(
        replay_documents(*input_dfs, rekey=rekey).drop(INSERTED_AT),
        replay_collection(docs, log, rekey),
    )


def test_rekey_chain_has_no_length_limit(spark):
    log = ", ".join(f"u {key}>{key + 1}:{key}" for key in range(1, 1500))
    assert_same_rows(
        apply_changes(logs.table(spark, "1:a"), logs.changes(spark, log), **REKEY),
        logs.rows("1500:1499"),
    )


def documents(spark, text):
    return logs.create_df(
        spark,
        [row | {"doc_id": str(i)} for i, row in enumerate(logs.rows(text))],
        DOCUMENT,
    )


DOCUMENT_REPLAY_CASES = {
    "the next match steps up": ("1:a, 1:b", "d 1, u 1>1:c", [("1", 1, "c")]),
    "a miss is not saved up": ("", "d 1, c 1:a, c 1:b, d 1", [(None, 1, "b")]),
    "a moved document keeps its rank": ("1:a, 2:b", "u 1>2:c, d 2", [("1", 2, "b")]),
    "a new document ranks last": ("2:a", "c 1:b, u 1>2:c, d 2", [(None, 2, "c")]),
}


@pytest.mark.parametrize(
    "collection, log, result", DOCUMENT_REPLAY_CASES.values(), ids=DOCUMENT_REPLAY_CASES
)
def test_replay_documents_returns_expected_rows(spark, collection, log, result):
    replayed_df = replay_documents(
        documents(spark, collection), logs.changes(spark, log)
    )
    assert replayed_df.select("doc_id", "id", "name").collect() == result


def test_replay_documents_adds_missing_fields_from_row_images(spark):
    replayed_df = replay_documents(
        documents(spark, "1:a, 2:b").drop("name"), logs.changes(spark, "u 1>1:c, c 3:d")
    )
    assert sorted(replayed_df.select("id", "name").collect()) == [
        (1, "c"),
        (2, None),
        (3, "d"),
    ]


def test_oversized_group_of_linked_keys_is_replayed_iteratively(spark):
    tables = EdgeCaseGenerator(seed=5).tables()
    docs = tables["replica_docs"]
    log = in_log_order(tables["change_events"])[:150]
    with configured(spark, {TASK_ROWS: "25"}):
        replayed_df = replay_documents(
            logs.create_df(spark, docs, DOCUMENT),
            logs.create_df(spark, log, CHANGE_EVENT),
        )
    assert_same_rows(
        replayed_df.drop(INSERTED_AT),
        replay_collection(docs, filter_complete_changes(log)),
    )


def test_collection_repair_is_idempotent_and_preserves_extra_fields(spark, dirty):
    replica_df, source_df = (
        spark.read.parquet(f"{dirty.path}/{name}.parquet")
        for name in ("replica_docs", "source_rows")
    )
    repaired_df = logs.create_df(
        spark,
        rows_of(
            apply_repairs(replica_df, plan_document_repairs(replica_df, source_df))
        ),
        DOCUMENT,
    )
    assert plan_document_repairs(repaired_df, source_df).isEmpty()
    extra_columns = ["doc_id", "tags", "view_count"]
    assert (
        repaired_df.join(replica_df, "doc_id", "left_semi")
        .select(extra_columns)
        .exceptAll(replica_df.select(extra_columns))
        .isEmpty()
    )
