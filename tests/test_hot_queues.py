"""Test document replay for hot keys linked by key changes: correctness and the amount of sequential work."""

from random import Random

import pytest

from rowrelay.model import DOCUMENT
from rowrelay.operators import linked_queues
from rowrelay.operators.documents import INSERTED_AT, replay_documents
from rowrelay.session import TASK_ROWS
from tests.conftest import configured
from tests.support import logs
from tests.support.data import assert_same_rows
from tests.support.sequential import replay_collection


def generate_key_changes(rng, key, count):
    """Generate randomly weighted creates, updates and deletes for one key, so its queue grows, shrinks or empties."""
    templates = rng.choices(
        ["c {0}:{1}", "u {0}>{0}:{1}", "d {0}"],
        [rng.uniform(1, 3) for _ in range(3)],
        k=count,
    )
    return [template.format(key, rng.getrandbits(30)) for template in templates]


def assert_replay_matches_reference(spark, rng, keys, changes):
    initial_docs = [
        {
            "doc_id": f"{rng.getrandbits(96):024x}",
            "tags": None,
            "view_count": 1,
            **logs.row(f"{key}:old"),
        }
        for key in keys
    ]
    documents_df = logs.create_df(spark, initial_docs, DOCUMENT)
    log = ", ".join(changes)
    replayed_df = replay_documents(documents_df, logs.changes(spark, log)).drop(
        INSERTED_AT
    )
    assert_same_rows(replayed_df, replay_collection(initial_docs, logs.log(log)))


@pytest.mark.parametrize("size", [300, 3000])
def test_single_rekey_needs_few_sequential_steps_regardless_of_skew(
    strained, monkeypatch, size
):
    rng = Random(size)
    step_counts = []
    original_serve = linked_queues._serve
    monkeypatch.setattr(
        linked_queues,
        "_serve",
        lambda df: step_counts.append(df.count()) or original_serve(df),
    )
    other_changes = [
        change
        for key in range(10, 30)
        for change in generate_key_changes(rng, key, size // 10)
    ]
    changes = [
        *generate_key_changes(rng, 7, size // 2),
        "u 7>8:moved",
        *generate_key_changes(rng, 7, size // 2),
        *other_changes,
    ]
    assert_replay_matches_reference(strained, rng, [7] * 40 + [8], changes)
    assert sum(step_counts) < 60


def test_many_hot_key_groups_with_few_rekeys_match_sequential_replay(spark):
    rng, keys, changes = Random(1), [], []
    for base_key in range(0, 900, 3):
        group_keys = [base_key, base_key + 1, base_key + 2]
        keys += rng.choices(group_keys, k=rng.choice([0, 3, 60]))
        for _ in range(rng.randrange(1, 5)):
            changes += [
                change
                for key in group_keys
                for change in generate_key_changes(
                    rng, key, rng.choice([0, 2, 40, 120])
                )
            ]
            changes += [
                "u {}>{}:moved".format(*rng.sample(group_keys, 2))
            ] * rng.choice([1, 1, 2])
        changes += [
            change
            for key in group_keys
            for change in generate_key_changes(rng, key, rng.choice([0, 2, 40]))
        ]
    with configured(spark, {TASK_ROWS: "200"}):
        assert_replay_matches_reference(spark, rng, keys, changes)
