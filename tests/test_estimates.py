"""Test sketches, samples, checksums and models against exactly computed results."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from rowrelay.model import ROW
from rowrelay.operators.labels import predict_labels, train_rules
from rowrelay.operators.reconcile import range_checksums
from rowrelay.plans import history, monitoring, repairs
from tests.support import awkward
from tests.support.data import assert_same_rows, to_epoch_millis, position, rows_of
from tests.support.sequential import addressed, filter_complete_changes

FORECAST_START = datetime(2024, 3, 25, tzinfo=timezone.utc)


@pytest.fixture(params=["large_sample", "dirty"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_sample", "large_sample"])
def realistic(request):
    return request.getfixturevalue(request.param)


def test_changed_key_estimates_are_within_five_percent(spark, data):
    keys_by_day = defaultdict(set)
    for record in data.records:
        if record["msg_key"] is not None:
            keys_by_day[record["topic"], record["msg_ts"].date()].add(record["msg_key"])
    estimates = rows_of(monitoring.approx_changed_keys(spark, data.path))
    assert sorted((row["topic"], row["msg_date"]) for row in estimates) == sorted(
        keys_by_day
    )
    for row in estimates:
        daily_keys = [
            keys_by_day.get((row["topic"], row["msg_date"] - timedelta(lag)), set())
            for lag in range(7)
        ]
        assert row["day_keys"] == pytest.approx(len(daily_keys[0]), rel=0.05, abs=2)
        assert row["week_keys"] == pytest.approx(
            len(set().union(*daily_keys)), rel=0.05, abs=2
        )


def test_hot_keys_have_no_false_negatives_and_bounded_error(spark, data):
    keyed_records = [
        record
        for record in data.table("topic_records")
        if record["msg_key"] is not None
    ]
    key_counts = Counter(
        (record["topic"], record["msg_key"].hex().upper()) for record in keyed_records
    )
    topic_counts = Counter(record["topic"] for record in keyed_records)
    estimates = {
        (topic, key): count
        for topic, key, count in monitoring.approx_hot_keys(spark, data.path).collect()
    }
    assert {
        key for key, count in key_counts.items() if 100 * count >= topic_counts[key[0]]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            200 * key_counts[key]
            >= topic_counts[key[0]]
            >= 200 * abs(estimate - key_counts[key])
        )


def test_low_hot_key_threshold_uses_larger_sketch_or_raises(spark, large_sample):
    actual = (
        monitoring.approx_hot_keys(spark, large_sample.path, share=0.0001)
        .select("topic", "key_hex")
        .collect()
    )
    expected = large_sample.sql(
        """SELECT topic, hex(msg_key) FROM topic_records WHERE msg_key IS NOT NULL GROUP BY 1, 2
           QUALIFY 10000 * count(*) >= sum(count(*)) OVER (PARTITION BY topic)"""
    )
    assert len(expected) > 4096 and {tuple(row.values()) for row in expected} <= set(
        actual
    )
    with pytest.raises(ValueError, match="count the keys exactly"):
        monitoring.approx_hot_keys(spark, large_sample.path, share=1e-7)


def test_latency_quantiles_have_bounded_rank_error(spark, data):
    latencies = defaultdict(list)
    for change in data.table("change_events"):
        if change["op"] in ("c", "u", "d") and change["source"]:
            latencies[change["msg_ts"].date()].append(
                to_epoch_millis(change["msg_ts"]) - change["source"]["ts_ms"]
            )
    estimates = rows_of(monitoring.approx_latency_quantiles(spark, data.path))
    assert {row["msg_date"]: row["changes"] for row in estimates} == {
        day: len(vals) for day, vals in latencies.items()
    }
    for row in estimates:
        ranked = list(enumerate(sorted(latencies[row["msg_date"]]), 1))
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            rank_error = min(
                abs(rank - quantile * len(ranked))
                for rank, latency in ranked
                if latency == row[column]
            )
            assert rank_error <= 0.005 * len(ranked) + 1


def test_sample_contains_full_history_for_ten_percent_of_ids(spark, data):
    changes = filter_complete_changes(data.changes)
    sampled = rows_of(history.sample_key_histories(spark, data.path))
    all_ids = set(map(addressed, changes))
    sampled_ids = {row["id"] for row in sampled}
    assert (
        abs(len(sampled_ids) - len(all_ids) / 10) <= 1.5 * math.sqrt(len(all_ids)) + 1
    )
    assert sorted(map(position, sampled)) == [
        position(event) for event in changes if addressed(event) in sampled_ids
    ]


def test_checksums_match_if_and_only_if_ranges_match(spark, data):
    table_ranges = [defaultdict(Counter), defaultdict(Counter)]
    for ranges, table_name in zip(table_ranges, ("source_rows", "replica_rows")):
        for row in data.table(table_name):
            if row["id"] is not None:
                ranges[row["id"] // 100][tuple(row.values())] += 1
    summary = rows_of(repairs.range_checksums(spark, data.path))
    assert sorted(row["range_no"] for row in summary) == sorted(
        table_ranges[0].keys() | table_ranges[1].keys()
    )
    for row in summary:
        source, replica = (ranges[row["range_no"]] for ranges in table_ranges)
        assert (row["source_count"], row["replica_count"]) == (
            source.total(),
            replica.total(),
        )
        assert (
            row["in_sync"]
            == (source == replica)
            == (row["source_checksum"] == row["replica_checksum"])
        )
        assert (row["source_checksum"] is None, row["replica_checksum"] is None) == (
            not source,
            not replica,
        )


def test_checksums_detect_duplicate_rows_and_shifted_nulls(spark):
    source = [
        (1, "a", None),
        (11, "ab", "c"),
        (21, "a", "b"),
        (31, "a", "b"),
        (32, None, ""),
    ]
    replica = [
        (1, None, "a"),
        (11, "a", "bc"),
        *[(21, "a", "b")] * 3,
        (32, None, ""),
        (31, "a", "b"),
    ]
    summary_df = range_checksums(
        spark.createDataFrame(source, ROW), spark.createDataFrame(replica, ROW), 10
    )
    assert {row.range_no: row.in_sync for row in summary_df.collect()} == {
        0: False,
        1: False,
        2: False,
        3: True,
    }


def test_forecast_outperforms_hourly_mean_baseline(spark, realistic):
    actuals = Counter(
        (r["topic"], r["msg_ts"].replace(minute=0, second=0, microsecond=0))
        for r in realistic.records
    )
    train_counts = Counter(
        r["topic"] for r in realistic.records if r["msg_ts"] < FORECAST_START
    )
    forecasts = rows_of(monitoring.forecast_topic_volume(spark, realistic.path))
    assert len(forecasts) == 168 * len(train_counts)
    assert all(
        row["actual"] == actuals[row["topic"], row["hour_start"]] for row in forecasts
    )
    total_error = sum(abs(row["forecast"] - row["actual"]) for row in forecasts)
    assert total_error <= 0.9 * sum(
        abs(train_counts[row["topic"]] / 504 - row["actual"]) for row in forecasts
    )


def test_forecast_has_no_data_leakage_from_predicted_week(strained, dirty, tmp_path):
    train_records = [
        record for record in dirty.records if record["msg_ts"] < FORECAST_START
    ]
    train_only_df = monitoring.forecast_topic_volume(
        strained, str(awkward.write_folder(tmp_path, {"topic_records": train_records}))
    )
    full_data_df = monitoring.forecast_topic_volume(strained, dirty.path)
    assert_same_rows(train_only_df.drop("actual"), rows_of(full_data_df.drop("actual")))


def test_predicted_kategory_outperforms_majority_class_on_held_out_rows(
    spark, realistic
):
    rows = realistic.table("source_rows")
    train_counts = Counter(
        row["kategory"] for row in rows if row["kategory"] and row["id"] % 5
    )
    predictions = rows_of(repairs.fill_missing_kategory(spark, realistic.path))
    assert len(predictions) == len(rows) - train_counts.total()
    assert {row["predicted"] for row in predictions} <= train_counts.keys()
    held_out = [row for row in predictions if row["held_out"]]
    model_correct = sum(row["predicted"] == row["kategory"] for row in held_out)
    baseline_correct = sum(
        row["kategory"] == train_counts.most_common(1)[0][0] for row in held_out
    )
    assert model_correct - baseline_correct >= 0.15 * len(held_out)


def test_unknown_words_fall_back_to_majority_class(strained):
    tool_rows = [(row_id, f"nail {row_id}", "tool") for row_id in range(3, 6)]
    examples_df = strained.createDataFrame(
        [(1, "Red apple", "fruit"), (2, "green APPLE", "fruit"), *tool_rows], ROW
    )
    unlabeled_df = strained.createDataFrame(
        [(1, "apple pie", None), (2, "unheard of", None), (3, None, None)], ROW
    )

    def train_and_predict(train_df):
        rules = train_rules(train_df, "name", "kategory")
        return dict(
            predict_labels(unlabeled_df, rules, "name")
            .select("id", "predicted")
            .collect()
        )

    assert train_and_predict(examples_df) == {1: "fruit", 2: "tool", 3: "tool"}
    assert train_and_predict(examples_df.limit(0)) == {1: None, 2: None, 3: None}
