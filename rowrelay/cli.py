"""Command-line interface for running built-in jobs or the replications defined in a configuration file."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from rowrelay.operators.topic_logs import preview
from rowrelay.plans.catalogue import JOBS
from rowrelay.session import build_session
from rowrelay.sinks.jdbc import Database
from rowrelay.sinks.mongo import Collection
from rowrelay.sources.registry import latest_schema_text
from rowrelay.sources.topics import KafkaTopics
from rowrelay.storage import scratch_scope, write_table
from rowrelay.streaming.deployment import Deployment
from rowrelay.streaming.job import await_all
from rowrelay.streaming.mirror import Mirror

# Job parameters that configure external connections. Each is passed as a JSON object of the class's fields.
_CONNECTIONS = {
    "kafka": KafkaTopics,
    "database": Database,
    "postgres": Database,
    "sql_server": Database,
    "mongodb": Collection,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowrelay").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowrelay", description="Change data capture on Spark."
    )
    parser.add_argument("--master", help="Spark master URL")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)
    run = add_command("run", _run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("data_dir", help="the folder that holds the Parquet tables")
    run.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="the job's own parameters; see `list`",
    )
    run.add_argument("--result", help="a new folder to write the result to, as Parquet")
    replicate = add_command("replicate", _replicate)
    mirror = add_command("mirror", _mirror)
    show = add_command("inspect", _inspect_topic)
    for subparser in (replicate, mirror, show):
        subparser.add_argument(
            "config",
            type=Path,
            help="a JSON file that names the source and the registry",
        )
    for subparser in (replicate, mirror):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, such as every "10 seconds"',
        )
    show.add_argument("topic")
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs and their parameters."""
    for name, job in JOBS.items():
        parameters = list(inspect.signature(job).parameters.values())[2:]
        print(
            name,
            *(f"[{parameter.name}={parameter.default}]" for parameter in parameters),
        )
        print(f"    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a data folder and show the first rows of its result."""
    parameters = {
        name: _parse_parameter(name, value)
        for name, value in _parse_key_value_pairs(options.parameters).items()
    }
    spark = _create_session(options)
    with scratch_scope(spark):
        result_df = JOBS[options.job](spark, options.data_dir, **parameters)
        (write_table(result_df, options.result) if options.result else result_df).show()


def _replicate(options: argparse.Namespace) -> None:
    """Run the routes of a configuration."""
    _load_deployment(options).run(_create_session(options), options.every).show(
        truncate=False
    )


def _mirror(options: argparse.Namespace) -> None:
    """Mirror every topic of a configuration's source into the folder `mirror` of its state."""
    spark = _create_session(options)
    deployment = _load_deployment(options)
    source = deployment.source
    load_versions = partial(deployment.versions, spark)
    mirror = Mirror(
        spark,
        f"{deployment.state}/mirror",
        load_versions,
        repeats_records=source.repeats_records,
    )
    await_all([mirror.start(source.stream(spark), options.every)])


def _inspect_topic(options: argparse.Namespace) -> None:
    """Show a topic's latest value schema and its first raw records."""
    spark = _create_session(options)
    deployment = _load_deployment(options)
    print(
        latest_schema_text(deployment.versions(spark, [options.topic]), options.topic)
    )
    preview(deployment.source.scan(spark, options.topic)).show()


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, _parse_key_value_pairs(options.conf))


def _load_deployment(options: argparse.Namespace) -> Deployment:
    return Deployment.from_json(options.config.read_text(encoding="utf-8"))


def _parse_key_value_pairs(assignments: Sequence[str]) -> dict[str, str]:
    malformed = [assignment for assignment in assignments if "=" not in assignment]
    if malformed:
        raise SystemExit(f"expected NAME=VALUE, not {malformed[0]!r}")
    return dict(assignment.split("=", 1) for assignment in assignments)


def _parse_parameter(name: str, raw_value: str) -> object:
    """Parse a job parameter as a connection config or a JSON value. Other values are returned as strings."""
    if name in _CONNECTIONS:
        return _CONNECTIONS[name](**json.loads(raw_value))
    try:
        return json.loads(raw_value)
    except ValueError:
        return raw_value
