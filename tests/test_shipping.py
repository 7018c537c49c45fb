"""Test that task code is pickled by value, so executors do not need the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from rowrelay.functions import avro, avro_writer, local_graphs, queues
from rowrelay.sinks import mongo

LOAD_WITHOUT_PACKAGE = (
    "import pickle, sys; sys.modules['rowrelay'] = None; pickle.load(sys.stdin.buffer)"
)


def test_task_code_unpickles_without_package_installed():
    avro_funcs = [avro._decode_payloads, avro_writer.write_datums]
    graph_funcs = [
        local_graphs.local_ends,
        local_graphs.local_leaders,
        queues.serve_queues,
    ]
    pickled = cloudpickle.dumps(
        [
            *avro_funcs,
            *graph_funcs,
            mongo.Collection,
            mongo._fetch_documents,
            mongo._bulk_write,
        ]
    )
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=pickled,
        check=True,
        timeout=120,
    )
