"""Tests for atomic, idempotent commits to Parquet tables and for shared storage requirements."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from rowrelay import storage
from rowrelay.model import DELIVERY, POSITION_COLUMNS, ROW
from rowrelay.plans import history, merges, replication
from rowrelay.session import BUCKET_BYTES
from rowrelay.sinks.append_table import AppendTable
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.storage import Folder
from tests.conftest import configured
from tests.support import awkward, logs
from tests.support.awkward import START
from tests.support.data import assert_same_rows
from tests.support.expected import expected_rows
from tests.support.sequential import filter_complete_changes

ALLOW_CORE_SETTINGS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def upsert_batch(table, batch_id, rows_spec):
    changes_df = logs.table(table.spark, rows_spec)
    upserts_df = changes_df.filter("name IS NOT NULL")
    table.update(
        batch_id,
        changes_df,
        lambda target_df: target_df.join(changes_df, "id", "left_anti").union(
            upserts_df
        ),
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_reads_are_correct_across_deltas_snapshots_and_version_expiry(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    table = KeyedTable(
        str(tmp_path),
        logs.table(spark, "1:a, 1:a, 2:b, 9:z"),
        ["id"],
        repeated_keys=True,
        min_deltas=2,
    )
    steps = {
        "3:c": "1:a, 1:a, 2:b, 3:c",
        "1:": "2:b, 3:c",
        "1:d, 3:e, 3:e": "1:d, 2:b, 3:e, 3:e",
        "2:": "1:d, 3:e, 3:e",
        "3:f": "1:d, 3:f",
        "": "1:d, 3:f",
        "4:g": "1:d, 3:f, 4:g",
    }
    for batch_id, (change, expected) in enumerate(steps.items()):
        upsert_batch(table, batch_id, change)
        upsert_batch(table, batch_id, "9:")
        assert_same_rows(table.read(), logs.rows(f"{expected}, 9:z"))
    assert table.folder.names() == ["3.snapshot", "4.delta", "5.delta", "6.snapshot"]
    assert_same_rows(table.read(as_of=3), logs.rows("1:d, 3:e, 3:e, 9:z"))
    with pytest.raises(ValueError, match="no version as old"):
        table.read(as_of=2)


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    initial_df = spark.range(20_000).selectExpr(
        "id", "sha2(string(id), 256) AS name", "string(NULL) AS kategory"
    )
    table = KeyedTable(str(tmp_path), initial_df, ["id"], min_deltas=1)
    for batch_id, change in enumerate(["1:a", "2:b", "1:c, 0:"]):
        upsert_batch(table, batch_id, change)
    assert table.folder.names() == ["0.snapshot", "1.delta", "2.delta"]
    assert_same_rows(table.read().filter("id < 3"), logs.rows("1:c, 2:b"))


def test_key_lookup_prunes_files_of_large_table(spark, tmp_path):
    initial_df = spark.range(20_000).selectExpr(
        "id", "sha2(string(id), 256) AS name", "string(NULL) AS kategory"
    )
    with configured(spark, {BUCKET_BYTES: "20000"}):
        table = KeyedTable(str(tmp_path), initial_df, ["id"])
        for batch_id, change in enumerate(["1:a", "2:b", "3:, 20001:c"]):
            upsert_batch(table, batch_id, change)
    assert table.folder.names() == ["0.snapshot", "1.snapshot", "2.delta"]
    matched_df = table.rows_of(logs.table(spark, "1, 3, 20001").select("id"))
    assert_same_rows(matched_df, logs.rows("1:a, 20001:c"))
    assert (
        len(matched_df.inputFiles()) < len(table.read().inputFiles()) / 8
        and table.read().count() == 20_000
    )


def test_append_with_late_record_prunes_batches_by_timestamp(
    spark, tmp_path, monkeypatch
):
    def create_batch(*days):
        records = [
            {"partition_no": 0, "offset_no": day, "msg_ts": START + timedelta(days=day)}
            for day in days
        ]
        return logs.create_df(spark, records, DELIVERY)

    for day in range(6):
        AppendTable(spark, str(tmp_path), DELIVERY).append_new(
            day, create_batch(day, -day), POSITION_COLUMNS, "msg_ts"
        )
    scanned_paths = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: scanned_paths.extend(paths)
        or original_read(reader, *paths),
    )
    appended_df = AppendTable(spark, str(tmp_path), DELIVERY).append_new(
        6, create_batch(-30, 1, 5, 6), POSITION_COLUMNS, "msg_ts"
    )
    assert sorted(row.offset_no for row in appended_df.collect()) == [-30, 6]
    assert {path[-1] for path in scanned_paths if "batch_id=" in path} == {
        "1",
        "5",
        "6",
    }


def test_daily_commit_rejects_late_records(spark, dirty, tmp_path):
    first_day = min(change["msg_ts"].date() for change in dirty.changes)
    initial_rows = dirty.table("source_rows")
    without_first_day = [
        change for change in dirty.changes if change["msg_ts"].date() != first_day
    ]
    for scenario, on_time_changes in {
        "day": without_first_day,
        "record": dirty.changes[1:],
    }.items():
        folder = awkward.write_folder(
            tmp_path / scenario,
            {"change_events": on_time_changes, "source_rows": initial_rows},
        )
        replication.atomic_batch_commit(spark, str(folder), str(folder / "out"))
        with pytest.raises(ValueError, match="was built without"):
            replication.atomic_batch_commit(spark, dirty.path, str(folder / "out"))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(str(tmp_path), logs.table(spark, "1:a"), ["id"])
    upsert_batch(table, 0, "2:b")
    with pytest.raises(Exception, match="simulated failure"):
        table.update(
            1,
            table.read(),
            lambda df: df.filter("raise_error('simulated failure') IS NULL"),
        )
    assert table.last_batch() == 0
    assert_same_rows(table.read(), logs.rows("1:a, 2:b"))


def test_daily_commits_recover_from_failure_and_are_idempotent(
    spark, sample, tmp_path, monkeypatch
):
    expected = expected_rows("atomic_batch_commit", sample)
    output = str(tmp_path)
    original_publish = Folder.publish

    def fail_on_sixth_day(folder, *args, **kwargs):
        if len(folder.names()) > 5:
            raise OSError("simulated failure")
        original_publish(folder, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated failure"
    ):
        patch.setattr(Folder, "publish", fail_on_sixth_day)
        replication.atomic_batch_commit(spark, sample.path, output)
    table = KeyedTable(output, storage.create_empty_df(spark, ROW), ["id"])
    assert table.history().count() == 5
    assert table.read().count() == expected[4]["row_count"]

    for _ in range(2):
        assert_same_rows(
            replication.atomic_batch_commit(spark, sample.path, output), expected
        )
        assert table.read().count() == expected[-1]["row_count"]


def test_transient_failure_is_retried_within_same_run(spark, sample, monkeypatch):
    original_publish = Folder.publish
    call_counter = count()

    def fail_once(folder, *args, **kwargs):
        if next(call_counter) == 9:
            raise OSError("simulated failure")
        original_publish(folder, *args, **kwargs)

    monkeypatch.setattr(Folder, "publish", fail_once)
    assert_same_rows(
        replication.atomic_batch_commit(spark, sample.path),
        expected_rows("atomic_batch_commit", sample),
    )


def test_folder_does_not_overwrite_or_remove_unmanaged_paths(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(OSError, match="cannot publish"), folder.draft() as staging_dir:
        folder.write_text(f"{staging_dir}/note", "text")
        folder.publish(staging_dir, "theirs", removable=True)
    with pytest.raises(ValueError, match="not made by this job"):
        folder.remove("theirs")
    assert folder.names() == ["theirs"] and not list(tmp_path.rglob("note"))


def test_change_audit_log_is_idempotent(spark, dirty, tmp_path):
    for _ in range(2):
        audit_df = history.change_audit_log(spark, dirty.path, str(tmp_path))
        assert_same_rows(audit_df, expected_rows("change_audit_log", dirty))


def test_merge_reports_incomplete_changes_and_does_not_overwrite_output(
    spark, dirty, tmp_path
):
    merges.apply_changes(spark, dirty.path, str(tmp_path))
    dml_changes = [
        change for change in dirty.changes if change["op"] in ("c", "u", "d")
    ]
    assert (
        spark.read.parquet(str(tmp_path / "incomplete")).count()
        == len(dml_changes) - len(filter_complete_changes(dml_changes))
        > 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        merges.apply_changes(spark, dirty.path, str(tmp_path))


def test_stage_writes_to_configured_shared_folder(spark, tmp_path):
    with configured(spark, ALLOW_CORE_SETTINGS), configured(
        spark, {storage.SHARED_FOLDER: str(tmp_path)}
    ):
        staged_df = storage.stage(spark.range(3))
    assert staged_df.inputFiles() and all(
        str(tmp_path) in path for path in staged_df.inputFiles()
    )


def test_cluster_requires_shared_folder_config(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with configured(spark, ALLOW_CORE_SETTINGS), configured(
        spark, {storage.SHARED_FOLDER: ""}
    ):
        with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER):
            storage.shared_folder(spark)
