import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from rowrelay.session import BLOCK_ROWS, HOT_ROWS, TASK_ROWS, build_session
from tests.support import awkward
from tests.support.data import DataFolder
from tests.support.extremes import to_extreme_tables

# Disable whole-stage code generation because compilation dominates the runtime on tiny inputs.
SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.wholeStage": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.stage.maxConsecutiveAttempts": "100",
    "spark.driver.memory": "4g",
}

# Exercise large-input code paths with a few hundred rows: hot keys, many tasks, no broadcasts. The time zone has a
# fractional-hour UTC offset to expose any dependence on the session time zone.
LARGE_INPUT_SETTINGS = {
    HOT_ROWS: "8",
    BLOCK_ROWS: "8",
    TASK_ROWS: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def run_concurrently(request, run_job):
    """Call `run_job` with the `name` of each selected test using the requesting fixture and return completed futures.

    Query planning dominates the runtime on tiny inputs, so running jobs concurrently is much faster.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    names = [
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in names}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark):
    with configured(spark, LARGE_INPUT_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def sample():
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory):
    return DataFolder(
        awkward.write_folder(
            tmp_path_factory.mktemp("dirty"), awkward.EdgeCaseGenerator(seed=2).tables()
        )
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory):
    tables = to_extreme_tables(awkward.EdgeCaseGenerator(seed=12).tables())
    return DataFolder(awkward.write_folder(tmp_path_factory.mktemp("extreme"), tables))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    tables = {"schema_versions": awkward.schema_versions()}
    return DataFolder(awkward.write_folder(tmp_path_factory.mktemp("empty"), tables))
