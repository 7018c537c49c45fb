"""Jobs that replay the `api_requests` log against `source_rows`.

Jobs that generate ids save a high-water mark to `highest_id` in their output. Pass that output as `previous` in the
next run to prevent id reuse, even for deleted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.json_records import render_record
from rowrelay.model import ROW
from rowrelay.operators import crud
from rowrelay.operators.envelopes import flatten_structs
from rowrelay.plans.common import output_folder
from rowrelay.sources.tables import read_table
from rowrelay.storage import write_table


def _read_table_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "source_rows"), read_table(
        spark, data_dir, "api_requests"
    )


def _load_highest_id(spark: SparkSession, previous: str | None) -> int | None:
    return spark.read.parquet(f"{previous}/highest_id").first().id if previous else None


def _save_highest_id(spark: SparkSession, output: str, highest: int) -> None:
    spark.range(highest, highest + 1, numPartitions=1).write.parquet(
        f"{output}/highest_id"
    )


def _serve(
    spark: SparkSession, data_dir: str, output: str, previous: str | None
) -> crud.RequestLog:
    request_log = crud.RequestLog(
        *_read_table_and_requests(spark, data_dir), _load_highest_id(spark, previous)
    )
    _save_highest_id(spark, output, request_log.highest_id)
    return request_log


def replay_crud_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Replay write requests in order. Write the resulting `table` and the `rejected` requests with their reasons."""
    output = output_folder(spark, output, "requests")
    request_log = _serve(spark, data_dir, output, previous)
    request_log.rejected().write.parquet(f"{output}/rejected")
    return write_table(request_log.final_table(), f"{output}/table")


def answer_crud_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Write each request's result and JSON `response` to `answers`. Reads reflect all earlier writes."""
    output = output_folder(spark, output, "responses")
    return write_table(
        _serve(spark, data_dir, output, previous).answers(), f"{output}/answers"
    ).drop("response")


def changes_from_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Derive change events from write requests to backfill CDC data after a connector outage."""
    return flatten_structs(
        _serve(
            spark, data_dir, output_folder(spark, output, "changes"), previous
        ).changes()
    )


def insert_with_identity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Bulk-insert rows from valid create requests, assigning consecutive ids in request order."""
    table, highest_id = crud.insert_with_identity(
        *_read_table_and_requests(spark, data_dir), _load_highest_id(spark, previous)
    )
    _save_highest_id(spark, output_folder(spark, output, "identity"), highest_id)
    return table


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each read request's id in the table without applying any writes."""
    return crud.lookup_by_key(*_read_table_and_requests(spark, data_dir))


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite rows with the latest valid update for each id."""
    return crud.update_by_key(*_read_table_and_requests(spark, data_dir))


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rows whose id matches a delete request."""
    return crud.delete_by_key(*_read_table_and_requests(spark, data_dir))


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each POST and PUT body into a typed record, flagging valid ones as `accepted`."""
    requests = read_table(spark, data_dir, "api_requests").filter(
        F.col("http_method").isin("POST", "PUT")
    )
    parsed = crud.parse_json_records(requests, "body", ROW)
    return parsed.selectExpr("request_id", "record IS NOT NULL AS accepted", "record.*")


def render_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the table in JSON Lines format."""
    serialized = read_table(spark, data_dir, "source_rows").select(
        "id", render_record(ROW.names).alias("json_text")
    )
    serialized.select("json_text").write.text(output_folder(spark, output, "json"))
    return serialized
