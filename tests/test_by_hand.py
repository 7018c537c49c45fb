"""Small test cases with hand-computed results, to catch bugs shared by a job and its equivalent SQL."""

import logging
from datetime import date, timedelta

import pytest

from rowrelay.plans.catalogue import JOBS
from rowrelay.plans.common import DRAFTS
from tests.support import awkward, logs
from tests.support.awkward import START
from tests.support.data import assert_same_rows, to_epoch_millis, rows_of

MIDNIGHT_MS = to_epoch_millis(START + timedelta(hours=3))


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(job_name, expected, **tables):
        result_df = JOBS[job_name](spark, str(awkward.write_folder(tmp_path, tables)))
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return run_and_compare


def at(minutes=0, **kwargs):
    return START + timedelta(minutes=minutes, **kwargs)


def make_changes_with_commit_times(text, *commit_times):
    return [
        change | {"source": {"ts_ms": ts_ms}}
        for change, ts_ms in zip(logs.log(text), commit_times, strict=True)
    ]


def with_send_times(changes, *timestamps):
    return [
        change | {"msg_ts": timestamp}
        for change, timestamp in zip(changes, timestamps, strict=True)
    ]


def records(*offsets, partition=0):
    return [
        {
            "topic": "t",
            "partition_no": partition,
            "offset_no": offset,
            "msg_ts": at(-offset),
        }
        for offset in offsets
    ]


def make_checkpoints(*offset_ranges, failed=()):
    return [
        {
            "sink": "s",
            "topic": "t",
            "partition_no": 0,
            "batch_id": batch_id,
            "start_offset": start,
            "end_offset": end,
        }
        | {"started_at": START, "committed_at": None if batch_id in failed else START}
        for batch_id, (start, end) in enumerate(offset_ranges)
    ]


def requests(*calls):
    return [
        {
            "request_id": request_id,
            "received_at": received_at,
            "http_method": method,
            "url_path": f"/data/{key}",
        }
        for request_id, (method, key, received_at) in enumerate(calls)
    ]


def test_row_version_is_closed_by_update_key_change_or_delete(check):
    changes = make_changes_with_commit_times(
        "r 1:a, u 1>1:a, u 1>2:b, d 2, c 1:c", 10, 20, 15, None, 50
    )
    expected = [
        (1, 1, "a", None, 10, 20, False),
        (1, 2, "a", None, 20, 15, False),
        (2, 1, "b", None, 15, None, False),
        (1, 3, "c", None, 50, None, True),
    ]
    check("row_history", expected, change_events=changes * 2)


def test_snapshot_includes_only_changes_committed_strictly_before_its_date(check):
    week_before_ms = MIDNIGHT_MS - 7 * 86_400_000
    changes = make_changes_with_commit_times(
        "u 1>5:b, d 2, u 2>2:gone, c 3:late, c 4:untimed",
        week_before_ms - 1,
        week_before_ms,
        MIDNIGHT_MS - 1,
        MIDNIGHT_MS,
        None,
    )
    snapshots = {11: "1:a, 2:x", 18: "1:b, 2:x", 25: "1:b"}
    expected = [
        (date(2024, 3, day), *row.values())
        for day, text in snapshots.items()
        for row in logs.rows(text)
    ]
    check(
        "table_as_of",
        expected,
        change_events=changes,
        source_rows=logs.rows("1:a, 2:x"),
    )


def test_first_change_since_midnight_determines_undo_action(check):
    changes = make_changes_with_commit_times(
        "d 9:early, d 1:old, c 1:new, u 2>3:moved, d 3:moved, d 8:untimed",
        MIDNIGHT_MS - 1,
        *[MIDNIGHT_MS] * 4,
        None,
    )
    check(
        "undo_changes",
        [
            (1, "restore", "old", None),
            (2, "restore", None, None),
            (3, "remove", None, None),
        ],
        change_events=changes,
    )


def test_lag_counts_records_after_last_committed_batch(check):
    expected = [("s", "t", 0, 2, 8, 3, at(-7)), ("s", "t", 1, None, 5, 1, at(-4))]
    topic_records = records(0, 1, 2, 2, 3, 7) + records(4, partition=1)
    check(
        "sink_lag",
        expected,
        topic_records=topic_records,
        sink_checkpoints=make_checkpoints((0, 4), (0, 2), (2, 8), failed=[2]),
    )


def test_delivery_audit_reports_duplicate_and_skipped_deliveries(check):
    expected = [("s", "t", 0, 1, 2, 0, 1), ("s", "t", 0, 3, 0, None, None)]
    checkpoints = make_checkpoints((0, 2), (1, 3), (3, 5), (5, 6), failed=[2])
    check(
        "delivery_audit",
        expected,
        topic_records=records(0, 1, 1, 2, 3, 5, 6),
        sink_checkpoints=checkpoints,
    )


def test_offset_gaps_are_detected_per_partition(check):
    expected = [
        ("t", 0, 7, 7, 1, at(-6), at(-8)),
        ("t", 0, 9, 199, 191, at(-8), at(-200)),
    ]
    check(
        "offset_gaps",
        expected,
        topic_records=records(5, 6, 6, 8, 200) + records(7, partition=1),
    )


def test_session_ends_when_gap_exceeds_30_minutes(check):
    changes = with_send_times(
        logs.log("c 1:a, d 1, u 1>2:b, u 1>1:c, r 1:d"),
        at(0),
        at(60),
        at(30),
        at(90, microseconds=1),
        at(75),
    )
    expected = [
        (1, at(0), at(60), 3, 1),
        (1, at(90, microseconds=1), at(90, microseconds=1), 1, 0),
    ]
    check("stream_edit_sessions", expected, change_events=changes * 2)


def test_matching_change_within_one_minute_confirms_request(check):
    start_ms = to_epoch_millis(START)
    changes = make_changes_with_commit_times(
        "u 1>1:a, u 1>1:b, u 1>1:c, d 2, d 3",
        start_ms - 1,
        start_ms + 5,
        start_ms + 9,
        start_ms + 60_000,
        start_ms + 60_001,
    )
    api_requests = requests(
        ("PUT", 1, at(microseconds=999)),
        ("DELETE", 2, START),
        ("DELETE", 3, START),
        ("DELETE", 1, START),
        ("GET", 1, START),
    )
    expected = [
        (0, 1, True, 5),
        (1, 2, True, 60_000),
        (2, 3, False, None),
        (3, 1, False, None),
    ]
    check(
        "stream_request_confirmations",
        expected,
        change_events=changes,
        api_requests=api_requests,
    )


def test_delete_erases_history_across_key_changes_but_not_rows_reusing_a_key(check):
    changes = make_changes_with_commit_times(
        "d 3:c, c 1:a, u 1>2:b, u 2>3:c, c 3:new, c 1:other", 4, 1, 2, 3, 5, 6
    )
    expected = [
        (0, 0, "d", True, 3, None, None, None, None, None),
        (0, 1, "c", True, None, None, None, 1, None, None),
        (0, 2, "u", True, 1, None, None, 2, None, None),
        (0, 3, "u", True, 2, None, None, 3, None, None),
        (0, 4, "c", False, None, None, None, 3, "new", None),
        (0, 5, "c", False, None, None, None, 1, "other", None),
    ]
    check("erase_deleted_history", expected, change_events=changes * 2)


def test_read_is_stale_between_commit_time_and_send_time(check):
    first_commit_ms = to_epoch_millis(at(0))
    second_commit_ms = to_epoch_millis(at(10))
    changes = with_send_times(
        make_changes_with_commit_times(
            "c 1:a, u 1>2:b", first_commit_ms, second_commit_ms
        ),
        at(1),
        at(20),
    )
    api_requests = requests(
        ("GET", 1, at(microseconds=-1)),
        ("GET", 1, at(0)),
        ("GET", 1, at(1)),
        ("GET", 1, at(15)),
        ("GET", 2, at(20)),
    )
    expected = [
        (0, 1, None, None, False),
        (1, 1, first_commit_ms, None, True),
        (2, 1, first_commit_ms, first_commit_ms, False),
        (3, 1, second_commit_ms, first_commit_ms, True),
        (4, 2, second_commit_ms, second_commit_ms, False),
    ]
    check(
        "stale_replica_reads",
        expected,
        change_events=changes,
        api_requests=api_requests,
    )


def test_changes_without_source_position_are_reported(spark, tmp_path):
    with_position, without_position, snapshot_read = logs.log("c 1:a, c 2:b, r 3:c")
    changes = [
        with_position
        | {"source": {"commit_lsn": "1", "change_lsn": "1", "event_serial_no": 1}},
        without_position,
        without_position,
        snapshot_read,
    ]
    data_dir = awkward.write_folder(tmp_path, {"change_events": changes})
    assert_same_rows(
        JOBS["apply_in_commit_order"](spark, str(data_dir), str(data_dir / "out")),
        logs.rows("1:a"),
    )
    assert [
        row["offset_no"]
        for row in rows_of(spark.read.parquet(str(data_dir / "out/unplaced")))
    ] == [1]


def test_inspect_topic_logs_latest_schema(spark, dirty, caplog):
    with caplog.at_level(logging.INFO, "rowrelay"):
        JOBS["inspect_topic"](spark, dirty.path)
    assert dirty.latest(f"{DRAFTS}-value")["schema_text"] in caplog.text


@pytest.mark.parametrize("job", ["answer_crud_requests", "changes_from_requests"])
def test_id_sequence_resumes_from_previous_run(spark, tmp_path, job):
    create_request = {
        "request_id": 1,
        "received_at": START,
        "http_method": "POST",
        "url_path": "/data",
        "body": "{}",
    }
    data_dir = awkward.write_folder(
        tmp_path, {"api_requests": [create_request], "source_rows": logs.rows("5:a")}
    )
    JOBS[job](spark, str(data_dir), str(data_dir / "first"))
    result_df = JOBS["replay_crud_requests"](
        spark, str(data_dir), previous=str(data_dir / "first")
    )
    assert sorted(row.id for row in result_df.collect()) == [5, 7]
