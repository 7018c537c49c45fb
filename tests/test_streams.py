"""Tests for streaming jobs across multiple micro-batches, with restarts, crashes and late-arriving duplicates."""

import json
import logging
import os
import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from rowrelay import storage
from rowrelay.model import CHANGE_EVENT, ROW, SCHEMA_VERSION
from rowrelay.plans import replication, streams
from rowrelay.plans.catalogue import JOBS
from rowrelay.plans.common import CATALOG, DRAFTS, stored_topics
from rowrelay.session import COMMIT_ROWS
from rowrelay.sinks.replicas import RowReplica
from rowrelay.sources.tables import SCHEMAS, read_table, stream_table
from rowrelay.streaming.commits import CommitPlan
from rowrelay.streaming.job import StreamJob, await_all
from rowrelay.streaming.mirror import Mirror
from rowrelay.streaming.replication import (
    STATUSES,
    Replication,
    open_journal,
    replicate_topic,
)
from rowrelay.streaming.transactions import TransactionalLatestRows
from tests.conftest import configured, run_concurrently
from tests.support import avro, awkward, logs
from tests.support.data import DataFolder, assert_same_rows, position, rows_of
from tests.support.expected import (
    decode_with_writer_schema,
    expected_rows,
    select_fields,
)
from tests.support.sequential import filter_complete_changes, replay_unkeyed

STREAMED_TABLES = (
    "topic_records",
    "change_events",
    "api_requests",
    "transaction_markers",
)

ORDER_DEPENDENT_JOBS = [
    "fan_out_replication",
    "mirror_all_topics",
    "replicate_documents",
    "replicate_sql_in_place",
    "replicate_sql_keep_key",
    "replicate_sql_rekey",
    "resume_from_checkpoint",
]
ORDER_INDEPENDENT_JOBS = [
    "append_changes_to_table",
    "archive_topics",
    "land_all_topics",
    "stream_dedupe_changes",
    "stream_delete_alerts",
    "stream_edit_sessions",
    "stream_joined_view",
    "stream_kategory_counts",
    "stream_request_confirmations",
    "stream_upsert_latest",
    "stream_window_counts",
]
SCHEMA_DEPENDENT_JOBS = [
    "append_changes_to_table",
    "land_all_topics",
    "mirror_all_topics",
    "replicate_documents",
    "replicate_sql_keep_key",
    "stream_joined_view",
]


class IncrementalDataFolder:
    """A copy of a data folder whose streamed tables arrive in three parts, with some earlier rows duplicated.

    Each part's modification time is 30 days before the previous part's, to simulate a backfill moved into the folder.
    """

    def __init__(self, source, folder, ordered):
        self.folder = folder
        self.path = str(folder)
        self.parts = 0
        self.rows = {name: source.table(name) for name in STREAMED_TABLES}
        for name in ("topic_records", "change_events") if ordered else ():
            self.rows[name].sort(key=position)
        for name in SCHEMAS.keys() - STREAMED_TABLES:
            awkward.write_rows(
                folder / f"{name}.parquet", source.table(name), SCHEMAS[name]
            )

    def deliver(self):
        for name, rows in self.rows.items():
            start, end = (
                len(rows) * tenths // 10
                for tenths in (0, 5, 8, 10)[self.parts : self.parts + 2]
            )
            duplicates = [] if name == "api_requests" else rows[:start:5]
            part_path = self.folder / f"{name}.parquet" / f"{self.parts}.parquet"
            awkward.write_rows(part_path, rows[start:end] + duplicates, SCHEMAS[name])
            os.utime(
                part_path,
                (0, time.time() - timedelta(days=30 * self.parts).total_seconds()),
            )
        self.parts += 1


@pytest.fixture(scope="module")
def after_restarts(spark, dirty, tmp_path_factory, request):
    """Each job's output after three runs; the second crashes after its last write, before Spark commits the batch."""
    original_start = StreamJob.start
    failing_outputs = set()

    def start_with_fault_injection(job, *args):
        original_process = job.process

        def process_then_crash(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("simulated crash")

        if job.folder.path.startswith(tuple(failing_outputs)):
            job.process = process_then_crash
        return original_start(job, *args)

    def run_with_restarts(name):
        folder = tmp_path_factory.mktemp(name)
        source = IncrementalDataFolder(
            dirty, folder / "data", ordered=name in ORDER_DEPENDENT_JOBS
        )
        output = str(folder / "out")

        def deliver_and_run():
            source.deliver()
            return JOBS[name](spark, source.path, output=output)

        deliver_and_run()
        failing_outputs.add(output)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            deliver_and_run()
        failing_outputs.remove(output)
        return rows_of(deliver_and_run())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "start", start_with_fault_injection)
        return run_concurrently(request, run_with_restarts)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS + ORDER_INDEPENDENT_JOBS)
def test_job_is_idempotent_across_restarts_and_batch_redelivery(
    after_restarts, dirty, name
):
    assert_same_rows(after_restarts[name].result(), expected_rows(name, dirty))


def test_restart_reads_only_new_input_and_cleans_up_staging_files(
    spark, dirty, tmp_path, monkeypatch
):
    source = IncrementalDataFolder(dirty, tmp_path / "data", ordered=True)
    output = str(tmp_path / "out")
    # Use an isolated folder, since other sessions may be writing to the default shared folder.
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(shared_dir))
    for _ in range(3):
        source.deliver()
        replication.replicate_sql_keep_key(spark, source.path, output)
    replica_df = replication.replicate_sql_keep_key(spark, source.path, output)

    assert_same_rows(replica_df, expected_rows("replicate_sql_keep_key", dirty))
    assert shared_dir.exists() and not list(shared_dir.rglob("*.parquet"))
    journal = rows_of(open_journal(spark, f"{output}/state", ROW).read())
    assert {entry["batch_id"] for entry in journal} == {0, 1, 2}
    expected_counts = expected_rows("replicate_live_systems", dirty)[0]
    status_counts = Counter(entry["status"] for entry in journal)
    assert status_counts == {status: expected_counts[status] for status in STATUSES}


@pytest.fixture(scope="module")
def after_waiting(spark, dirty, tmp_path_factory, request):
    """Each job's output after one run with no schemas, one with invalid schemas, and two with valid schemas."""

    def run_with_late_schemas(name):
        folder = tmp_path_factory.mktemp(name)
        source = IncrementalDataFolder(dirty, folder / "data", ordered=True)
        versions = awkward.schema_versions()
        invalid_versions = [
            version | {"schema_text": '{"type": "enum"}'} for version in versions
        ]
        for registry, num_parts in [
            ([], 1),
            (invalid_versions, 2),
            (versions, 0),
            (versions, 0),
        ]:
            for _ in range(num_parts):
                source.deliver()
            awkward.write_rows(
                folder / "data" / "schema_versions.parquet", registry, SCHEMA_VERSION
            )
            rows = rows_of(JOBS[name](spark, source.path, output=str(folder / "out")))
        return rows

    return run_concurrently(request, run_with_late_schemas)


@pytest.mark.parametrize("name", SCHEMA_DEPENDENT_JOBS)
def test_records_are_deferred_until_schema_is_available(after_waiting, dirty, name):
    assert_same_rows(after_waiting[name].result(), expected_rows(name, dirty))


def test_replication_stops_at_max_commits_and_lagging_replicas_catch_up(
    spark, dirty, tmp_path
):
    def run_replication(table_name, **options):
        replica = RowReplica.in_folder(
            str(tmp_path / table_name), read_table(spark, dirty.path, "replica_rows")
        )
        job = Replication(spark, str(tmp_path / "state"), replica, **options)
        job.drain(stream_table(spark, dirty.path, "change_events"))
        return replica

    with configured(spark, {COMMIT_ROWS: "80"}):
        lagging_replica = run_replication("table", max_commits=1)
    first_commit, *pending_commits = CommitPlan(
        spark, str(tmp_path / "state" / "commits")
    ).after(None)
    applied = [
        change
        for change in filter_complete_changes(dirty.changes)
        if position(change) < tuple(first_commit.end)
    ]
    assert lagging_replica.last_batch() == 0 and len(pending_commits) == 2 and applied
    assert_same_rows(
        lagging_replica.table.read(),
        replay_unkeyed(dirty.table("replica_rows"), applied),
    )
    for table_name in ("table", "restored from a backup"):
        assert_same_rows(
            run_replication(table_name).table.read(),
            expected_rows("resume_from_checkpoint", dirty),
        )


def test_missing_input_file_is_skipped_and_recorded(
    spark, dirty, tmp_path, monkeypatch
):
    source = IncrementalDataFolder(dirty, tmp_path / "the data", ordered=True)
    original_process = Replication.process
    file_to_delete = source.folder / "topic_records.parquet" / "1.parquet"
    for _ in range(2):
        source.deliver()
    monkeypatch.setattr(
        Replication,
        "process",
        lambda *args: file_to_delete.unlink() or original_process(*args),
    )
    replica_df = replication.replicate_sql_keep_key(
        spark, source.path, str(tmp_path / "out")
    )
    assert_same_rows(
        replica_df, expected_rows("replicate_sql_keep_key", DataFolder(source.path))
    )
    missing_files_report = json.loads((tmp_path / "out/state/lost/0.json").read_text())
    assert missing_files_report == {
        "batch_id": 0,
        "files": [f"file://{file_to_delete}"],
    }


def test_replication_logs_batch_record_counts(spark, dirty, caplog):
    with caplog.at_level(logging.INFO, "rowrelay"):
        replication.replicate_sql_keep_key(spark, dirty.path)
    counts = expected_rows("replicate_live_systems", dirty)[0]
    received = counts["applied"] + counts["incomplete"] + counts["skipped"]
    assert (
        f"batch 0 received {received} changes and applies {counts['applied']};"
        in caplog.text
    )
    assert (
        f"batch 0 passes over {counts['incomplete']} incomplete records" in caplog.text
    )


def test_existing_replica_rejects_new_checkpoint(spark, tmp_path):
    replica = RowReplica.in_folder(str(tmp_path / "table"), logs.table(spark, ""))

    def process_first_batch(checkpoint):
        job = Replication(spark, str(tmp_path / checkpoint), replica)
        job.process(job.prepare(logs.changes(spark, "c 1:a")), 0)

    process_first_batch("old")
    with pytest.raises(RuntimeError, match="another checkpoint"):
        process_first_batch("new")


def test_replication_supports_starting_offsets_and_writer_schema_decoding(
    spark, dirty, tmp_path
):
    offsets = {0: 12, 1: 30}
    replica = RowReplica.in_folder(str(tmp_path / "table"), logs.table(spark, ""))
    source = stored_topics(dirty.path)
    versions = read_table(spark, dirty.path, "schema_versions")
    checkpoint = str(tmp_path / "state")
    await_all(
        [
            replicate_topic(
                source,
                versions,
                DRAFTS,
                replica,
                checkpoint,
                by_writer_schema=True,
                start=offsets,
            )
        ]
    )

    drafts = (
        change
        for change in decode_with_writer_schema(dirty)
        if change["topic"] == DRAFTS
    )
    consumed = filter_complete_changes(
        change
        for change in drafts
        if change["offset_no"] >= offsets.get(change["partition_no"], 0)
    )
    assert len({change["writer_version"] for change in consumed}) > 1
    assert_same_rows(
        replica.table.read(),
        [select_fields(row, ROW.names) for row in replay_unkeyed([], consumed)],
    )


def test_large_date_partition_is_archived_by_multiple_tasks(strained, dirty, tmp_path):
    streams.archive_topics(strained, dirty.path, str(tmp_path))
    largest_partition = (
        tmp_path / "archive" / f"topic={CATALOG}" / f"msg_date={awkward.START.date()}"
    )
    assert len(list(largest_partition.glob("*.parquet"))) > 1


def test_mirror_adds_columns_from_new_schema_version(spark, dirty, tmp_path):
    drafts = [record for record in dirty.records if record["topic"] == DRAFTS]
    v2_records = [
        record
        for record in drafts[:90]
        if (dirty.writer(record) or {}).get("version") == 2
    ]
    data_dir = tmp_path / "data"
    output = str(tmp_path / "out")
    for part, (records, max_version) in enumerate([(v2_records, 2), (drafts[110:], 5)]):
        versions = [
            version
            for version in awkward.schema_versions()
            if version["version"] <= max_version
        ]
        awkward.write_rows(
            data_dir / "schema_versions.parquet", versions, SCHEMA_VERSION
        )
        awkward.write_rows(
            data_dir / "topic_records.parquet" / f"{part}.parquet",
            records,
            SCHEMAS["topic_records"],
        )
        mirror_df = replication.mirror_all_topics(spark, str(data_dir), output)
        assert_same_rows(
            mirror_df, expected_rows("mirror_all_topics", DataFolder(data_dir))
        )
    assert (
        mirror_df.filter("revision = 1").count()
        == sum(row["revision"] == 1 for row in rows_of(mirror_df))
        > 0
    )


def test_mirror_handles_schema_evolution_between_batches(spark, tmp_path):
    payloads = [
        {"size": 7, "gone": "x"},
        {"size": "large", "added": 1},
        {"size": "12", "added": "two"},
        {"size": 3, "gone": 4},
    ]
    data_dir, versions = tmp_path / "data", []
    for index, row in enumerate(payloads):
        fields = (
            awkward.optional(name, "string" if isinstance(value, str) else "int")
            for name, value in row.items()
        )
        schema = awkward.envelope_schema(awkward.required("id", "int"), *fields)
        versions.append(
            {
                "schema_id": index,
                "subject": "t-value",
                "version": index,
                "schema_text": json.dumps(schema),
            }
        )
        change = awkward.EdgeCaseGenerator(0).change() | {
            "op": "c",
            "before": None,
            "after": {"id": index, **row},
        }
        record = logs.log("d 0", index)[0] | {
            "topic": "t",
            "msg_value": avro.encode_frame(index, schema, change),
        }
        awkward.write_rows(
            data_dir / "topic_records.parquet" / f"{index}.parquet",
            [record],
            SCHEMAS["topic_records"],
        )

        def run_mirror(folder):
            mirror = Mirror(
                spark,
                str(tmp_path / folder),
                lambda: logs.create_df(spark, versions, SCHEMA_VERSION),
            )
            mirror.drain(stored_topics(str(data_dir)).stream(spark))
            return rows_of(mirror.read()["t"])

        assert_same_rows(
            incremental_rows := run_mirror("stepwise"), run_mirror(f"at once {index}")
        )
    assert {row["id"]: row["size"] for row in incremental_rows} == {
        0: 7,
        1: None,
        2: 12,
        3: 3,
    }


def test_transaction_without_markers_is_buffered_until_contiguous_and_idle(
    spark, tmp_path, caplog
):
    job = TransactionalLatestRows(
        str(tmp_path), logs.table(spark, ""), quiet=timedelta(minutes=10)
    )

    def process_and_get_ids(batch_id, minute, *events):
        timestamp_field = {"msg_ts": awkward.START + timedelta(minutes=minute)}
        changes = [
            logs.log(f"c {key}:x", key)[0]
            | timestamp_field
            | {"transaction": {"id": txn_id, "data_collection_order": rank}}
            for key, txn_id, rank in events
        ]
        for _ in range(2):
            job.process(
                job.prepare(logs.create_df(spark, changes, CHANGE_EVENT)), batch_id
            )
        return sorted(row.id for row in job.read().collect())

    assert process_and_get_ids(
        0, 0, (1, "short", 1), (11, "gappy", 1), (13, "gappy", 3), (20, None, None)
    ) == [20]
    assert process_and_get_ids(1, 5, (2, "short", 2)) == [20]
    assert process_and_get_ids(2, 15, (21, None, None)) == [1, 2, 20, 21]
    assert sorted(row.rank for row in job.held().collect()) == [1, 3]
    job.quiet = timedelta(0)
    assert process_and_get_ids(3, 16, (12, "gappy", 2), (3, "short", 3)) == [
        1,
        2,
        3,
        11,
        12,
        13,
        20,
        21,
    ]
    assert "batch 2 holds back 2 changes of 1 transactions" in caplog.text
    assert "batch 3 applies late changes of 1 transactions on their own" in caplog.text


def test_only_complete_transactions_are_applied_regardless_of_arrival_order(
    spark, sample, tmp_path
):
    ranks_by_txn, event_counts = defaultdict(set), {}
    for txn in filter(None, (change["transaction"] for change in sample.changes)):
        ranks_by_txn[txn["id"]].add(txn["data_collection_order"])
    for marker in sample.table("transaction_markers"):
        for collection in (
            marker["data_collections"] or []
            if (marker["status"] or "").strip().upper() == "END"
            else []
        ):
            if (
                collection["data_collection"] == "shop.dbo.products"
                and collection["event_count"] is not None
            ):
                event_counts[marker["transaction_id"]] = collection["event_count"]
    eligible_txn_ids = {None} | {
        txn_id
        for txn_id, count in event_counts.items()
        if ranks_by_txn[txn_id] >= set(range(1, count + 1))
    }
    expected_changes = [
        change
        for change in sample.changes
        if (change["transaction"] or {}).get("id") in eligible_txn_ids
    ]
    assert len(sample.changes) / 2 < len(expected_changes) < len(sample.changes)
    folder = awkward.write_folder(
        tmp_path,
        {"change_events": expected_changes, "source_rows": sample.table("source_rows")},
    )

    source = IncrementalDataFolder(sample, tmp_path / "data", ordered=False)
    for _ in range(3):
        source.deliver()
        actual_df = streams.stream_whole_transactions(
            spark, source.path, str(tmp_path / "out")
        )
    assert_same_rows(
        actual_df, expected_rows("stream_upsert_latest", DataFolder(folder))
    )


def test_progress_metrics_count_all_rows_with_batch_limit_and_restart(
    spark, sample, tmp_path
):
    source = IncrementalDataFolder(sample, tmp_path / "data", ordered=False)
    batches_by_topic = defaultdict(list)
    for num_parts in (2, 1):
        for _ in range(num_parts):
            source.deliver()
        progress_df = streams.stream_progress_metrics(
            spark, source.path, str(tmp_path / "out"), batch_bytes=1000
        )
    for batch in progress_df.orderBy("batch_id").collect():
        assert batch.duration_ms > 0 and batch.rows_per_second > 0
        batches_by_topic[batch.topic].append(batch)
    assert len(batches_by_topic[CATALOG]) == 3
    for topic, total in Counter(
        record["topic"] for record in DataFolder(source.path).table("topic_records")
    ).items():
        cumulative_counts = list(
            accumulate(batch.input_rows for batch in batches_by_topic[topic])
        )
        assert cumulative_counts[-1] == total
        assert [batch.backlog_rows for batch in batches_by_topic[topic]] == [
            total - count for count in cumulative_counts
        ]
