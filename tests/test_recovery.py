"""Test that job results are unaffected by repeated loss of shuffle output, as happens when executors are lost."""

from contextlib import contextmanager
from random import Random
from threading import Event, Thread

import pytest

from rowrelay.plans.catalogue import JOBS
from tests.conftest import LARGE_INPUT_SETTINGS, configured, run_concurrently
from tests.support.data import assert_same_rows, rows_of
from tests.support.expected import expected_rows

# Together, these jobs cover salting, row numbering, staging, counting and streaming.
JOB_NAMES = [
    "answer_crud_requests",
    "apply_in_commit_order",
    "independent_transaction_groups",
    "replicate_documents",
]


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map output of the single local executor at random intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()
    rng = Random(1)

    def remove_map_outputs():
        while not stop_event.wait(rng.expovariate(1.0)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.fixture(scope="module")
def after_losses(spark, dirty, request):
    with configured(spark, LARGE_INPUT_SETTINGS), losing_shuffle_output(spark):
        return run_concurrently(
            request, lambda name: rows_of(JOBS[name](spark, dirty.path))
        )


@pytest.mark.parametrize("name", JOB_NAMES)
def test_lost_shuffle_output_does_not_affect_results(spark, after_losses, dirty, name):
    assert_same_rows(after_losses[name].result(), expected_rows(name, dirty))
    assert not spark.sparkContext._jsc.getPersistentRDDs()
