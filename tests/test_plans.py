"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from rowrelay.model import ROW, change_schema
from rowrelay.operators.decode import decode_changes
from rowrelay.operators.replay import apply_changes
from rowrelay.plans.catalogue import JOBS
from rowrelay.plans.common import CATALOG, stored_topics
from rowrelay.sources.tables import read_table
from tests.conftest import configured


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def test_topic_filter_is_pushed_down_and_records_are_decoded_once_without_shuffle(
    spark, sample
):
    schema_text = sample.latest(f"{CATALOG}-value")["schema_text"]
    changes_df = decode_changes(
        stored_topics(sample.path).scan(spark, CATALOG), schema_text, change_schema(ROW)
    )
    plan = executed_plan(changes_df.filter("op = 'u' AND before.id <> after.id"))
    assert f"EqualTo(topic,{CATALOG})" in plan
    assert "msg_key" not in plan and "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["decode_envelopes", "decode_message_keys", "decode_by_writer_schema"]
)
def test_decode_jobs_evaluate_python_udf_once(spark, sample, name):
    assert executed_plan(JOBS[name](spark, sample.path)).count("EvalPython") == 1


def test_merge_scans_change_log_once_and_prunes_columns(spark, sample):
    input_dfs = (
        read_table(spark, sample.path, name)
        for name in ("source_rows", "change_events")
    )
    plan = executed_plan(apply_changes(*input_dfs))
    assert plan.count("change_events.parquet") == 1
    assert "commit_lsn" not in plan and "msg_ts" not in plan


def test_splitting_hot_keys_does_not_decode_twice(strained, dirty):
    plan = executed_plan(JOBS["unpaired_deletes"](strained, dirty.path))
    assert "_block" in plan
    assert plan.count("EvalPython") == 1


@pytest.mark.parametrize(
    "name",
    ["sink_lag", "offset_gaps", "change_volume_anomalies", "keys_across_partitions"],
)
def test_metadata_reports_do_not_read_message_values(spark, sample, name):
    assert "msg_value" not in executed_plan(JOBS[name](spark, sample.path))


@pytest.mark.parametrize(
    "name",
    [
        "apply_first_match",
        "batch_row_counts",
        "delivery_audit",
        "insert_with_identity",
        "merge_document_fields",
        "stale_replica_reads",
        "table_as_of",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_broadcast(strained, dirty, name):
    plan = executed_plan(JOBS[name](strained, dirty.path))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BroadcastExchange", plan
    )
