"""Test every job with an exact result against its equivalent SQL, its brute-force implementation or both."""

from pathlib import Path

import pytest

from rowrelay.plans.catalogue import JOBS
from rowrelay.plans.common import equivalent_sql, has_equivalent_sql
from tests.conftest import LARGE_INPUT_SETTINGS, configured, run_concurrently
from tests.support.data import assert_same_rows, rows_of
from tests.support.expected import EXPECTED, expected_rows

# These jobs have no single correct result; other modules test their properties.
APPROXIMATE_JOBS = {
    "approx_changed_keys",
    "approx_hot_keys",
    "approx_latency_quantiles",
    "fill_missing_kategory",
    "forecast_topic_volume",
    "range_checksums",
    "sample_key_histories",
    "stream_progress_metrics",
    "stream_whole_transactions",
}
EXACT_JOBS = [name for name in JOBS if name not in APPROXIMATE_JOBS]

# Output columns that downstream consumers depend on, keyed by job name.
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in (Path(__file__).parent / "support/columns.txt").read_text().splitlines()
)


def assert_job_result(name, dataset, rows):
    assert_same_rows(rows, expected_rows(name, dataset))
    if name in EXPECTED and has_equivalent_sql(name):
        assert_same_rows(rows, dataset.sql(equivalent_sql(name)))


def run_jobs(dataset, spark, request):
    return run_concurrently(
        request, lambda name: rows_of(JOBS[name](spark, dataset.path))
    )


@pytest.fixture(scope="module")
def on_sample(spark, sample, request):
    return run_jobs(sample, spark, request)


@pytest.fixture(scope="module")
def on_dirty(spark, dirty, request):
    with configured(spark, LARGE_INPUT_SETTINGS):
        return run_jobs(dirty, spark, request)


@pytest.fixture(scope="module")
def on_extreme(spark, extreme, request):
    return run_jobs(extreme, spark, request)


@pytest.fixture(scope="module")
def on_empty(spark, empty, request):
    def run_and_check_schema(name):
        result_df = JOBS[name](spark, empty.path)
        columns = ", ".join(map(" ".join, result_df.dtypes))
        assert columns == EXPECTED_COLUMNS.get(name, columns)
        return rows_of(result_df)

    return run_concurrently(request, run_and_check_schema)


@pytest.mark.parametrize("name", sorted(APPROXIMATE_JOBS))
def test_approximate_jobs_return_no_rows_for_empty_input(on_empty, name):
    assert on_empty[name].result() == []
