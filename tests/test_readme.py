"""Test that the README stays in sync with the code."""

import re
from pathlib import Path

from rowrelay.plans.catalogue import JOBS
from rowrelay.streaming.deployment import Deployment
from tests.support.data import assert_same_rows
from tests.support.expected import expected_rows

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def extract_code_block(language):
    return re.search(rf"```{language}\n(.*?)```", README, re.DOTALL)[1]


def test_every_job_is_listed():
    assert [name for name in JOBS if f"| `{name}` |" not in README] == []


def test_example_config_is_valid(monkeypatch):
    # The password is a dummy test value.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    assert len(Deployment.from_json(extract_code_block("json")).routes) == 4


def test_example_code_replays_stock_topic(spark, dirty):
    namespace = {"spark": spark, "data_dir": dirty.path}
    exec(extract_code_block("python"), namespace)
    assert_same_rows(namespace["replica"], expected_rows("replicate_sql_rekey", dirty))
