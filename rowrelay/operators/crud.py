"""Process a log of create, read, update and delete requests against a keyed table.

The routes are `POST /data`, and `GET`, `PUT` and `DELETE /data/N`. Results match those of a service that
handles one request at a time in `request_id` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.changes import CREATE, DELETE, UPDATE, WRITE_OPS, overlay_image
from rowrelay.functions.evaluation import pushdown_barrier
from rowrelay.functions.json_records import parse_record, render_record
from rowrelay.model import ROW
from rowrelay.operators.conflicts import with_previous_row
from rowrelay.operators.envelopes import (
    filter_operation,
    label_operation,
    union_by_name,
)
from rowrelay.operators.numbering import number_rows
from rowrelay.operators.replay import merge_net_edits, compute_net_edits
from rowrelay.operators.skew import lookup
from rowrelay.storage import stage

READ = "get"
UNROUTED, BAD_BODY = "unrouted", "bad_body"

_COLLECTION_PATH = "/data"
_ROW_PATH = r"\A/data/[0-9]{1,18}\z"
_ROW_METHODS = {"GET": READ, "PUT": UPDATE, "DELETE": DELETE}
_WRITE_OUTCOMES = {CREATE: "created", UPDATE: "updated", DELETE: "deleted"}


def parse_json_records(
    df: DataFrame, column: str, schema: StructType, name: str = "record"
) -> DataFrame:
    """Replace the JSON string in `column` with the struct `name`, which is null where `parse_record` rejects it."""
    return df.withColumn(
        name, pushdown_barrier(parse_record(F.col(column), schema))
    ).drop(column)


def route_requests(requests: DataFrame) -> DataFrame:
    """Replace the HTTP method and path with the requested `op` (null if no route matches) and the path's `row_key`."""
    row_key = F.when(
        F.col("url_path").rlike(_ROW_PATH),
        F.substring_index("url_path", "/", -1).cast("long"),
    )
    op = F.when(
        (F.col("http_method") == "POST") & (F.col("url_path") == _COLLECTION_PATH),
        CREATE,
    )
    for method, row_op in _ROW_METHODS.items():
        op = op.when((F.col("http_method") == method) & row_key.isNotNull(), row_op)
    return requests.withColumns({"op": op, "row_key": row_key}).drop(
        "http_method", "url_path"
    )


def validate_requests(routed: DataFrame, schema: StructType = ROW) -> DataFrame:
    """Parse the bodies of routed requests into `record`, and store any rejection reason in `rejected`."""
    rejection_reason = f"""CASE WHEN op IS NULL THEN '{UNROUTED}'
                        WHEN op IN ('{CREATE}', '{UPDATE}') AND record IS NULL THEN '{BAD_BODY}' END AS rejected"""
    return parse_json_records(routed, "body", schema).selectExpr(
        "request_id", "op", "row_key", "record", rejection_reason
    )


def accepted_requests(
    requests: DataFrame, op: str, schema: StructType = ROW
) -> DataFrame:
    """Return the valid requests for one operation, without parsing the bodies of other operations."""
    return validate_requests(
        filter_operation(route_requests(requests), op), schema
    ).filter("rejected IS NULL")


def assign_ids(
    table: DataFrame, creates: DataFrame, last_issued_id: int | None, key: str
) -> tuple[DataFrame, int]:
    """Assign consecutive new `row_key`s to `creates` in request order, and return them with the highest id issued.

    Ids continue from the greater of the table's maximum id and an earlier run's `last_issued_id`, so that deleted
    ids are never reused.
    """
    max_stored_id = table.agg(F.max(key)).first()[0]
    last_id = max(
        (value for value in (max_stored_id, last_issued_id) if value is not None),
        default=0,
    )
    numbered, count = number_rows(creates, ["request_id"], "row_key", first=last_id + 1)
    return numbered, last_id + count


class RequestLog:
    """A log of `requests` applied to `table`. Bodies are parsed and ids assigned once, then reused for all results."""

    def __init__(
        self,
        table: DataFrame,
        requests: DataFrame,
        last_issued_id: int | None = None,
        key: str = "id",
    ):
        self.table, self.key = table, key
        self._validated = stage(
            validate_requests(route_requests(requests), table.schema)
        )
        accepted = self._validated.filter("rejected IS NULL")
        creates, self.highest_id = assign_ids(
            table, filter_operation(accepted, CREATE), last_issued_id, key
        )
        image = F.when(
            F.col("op").isin(CREATE, UPDATE),
            F.col("record").withField(key, F.col("row_key")),
        )
        # Model requests as edits in one partition, with the request id as the offset, so they replay as a change log.
        self._edits = (
            creates.unionByName(accepted.filter(F.col("op") != CREATE))
            .withColumn("image", image)
            .selectExpr(
                "request_id",
                "0 AS partition_no",
                "request_id AS offset_no",
                "op",
                "row_key",
                "image",
            )
        )

    def rejected(self) -> DataFrame:
        """Return the requests `rejected` for an unknown route or invalid body. They do not affect the table."""
        return self._validated.filter("rejected IS NOT NULL").select(
            "request_id", "rejected"
        )

    def final_table(self) -> DataFrame:
        """Return the table after all writes."""
        return merge_net_edits(
            self.table,
            compute_net_edits(filter_operation(self._edits, *WRITE_OPS)),
            self.key,
        )

    def changes(self) -> DataFrame:
        """Return a change with before and after images per write, skipping updates and deletes of missing rows."""
        writes = self._with_held_row(filter_operation(self._edits, *WRITE_OPS))
        effective = writes.filter((F.col("op") == CREATE) | F.col("held").isNotNull())
        return effective.selectExpr(
            "request_id", "op", "held AS before", "image AS after"
        )

    def answers(self) -> DataFrame:
        """Return each request's `outcome` and its result row, if any, both as columns and as a JSON `response`."""
        read_outcome = F.when(F.col("held").isNull(), "missing").otherwise("found")
        outcome = F.coalesce(label_operation(_WRITE_OUTCOMES), read_outcome).alias(
            "outcome"
        )
        row = F.when(F.col("op") == READ, F.col("held")).otherwise(F.col("image"))
        values = [
            (F.col("row_key") if name == self.key else row[name]).alias(name)
            for name in self.table.columns
        ]
        response = F.when(row.isNotNull(), render_record(values)).alias("response")
        responses = self._with_held_row(self._edits).select(
            "request_id", outcome, *values, response
        )
        return union_by_name(
            responses, self.rejected().withColumnRenamed("rejected", "outcome")
        )

    def _with_held_row(self, edits: DataFrame) -> DataFrame:
        return with_previous_row(self.table, edits, self.key).filter(
            "request_id IS NOT NULL"
        )


def insert_with_identity(
    table: DataFrame,
    requests: DataFrame,
    last_issued_id: int | None = None,
    key: str = "id",
) -> tuple[DataFrame, int]:
    """Append one row, with its `request_id`, per valid create. Return the new table and the highest id issued."""
    creates, highest_id = assign_ids(
        table,
        stage(accepted_requests(requests, CREATE, table.schema)),
        last_issued_id,
        key,
    )
    new_rows = (
        creates.select("record.*", "request_id", "row_key")
        .withColumn(key, F.col("row_key"))
        .drop("row_key")
    )
    return union_by_name(table, new_rows), highest_id


def lookup_by_key(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Look up read requests in the table, ignoring writes. `found` distinguishes a missing row from a row of nulls."""
    reads = filter_operation(route_requests(requests), READ).select(
        "request_id", F.col("row_key").alias(key)
    )
    results = lookup(reads, table.withColumn("found", F.lit(True)), [key]).fillna(
        {"found": False}
    )
    return results.select("request_id", key, "found", *table.drop(key).columns)


def update_by_key(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Apply the latest valid update to each row and add its `request_id`. The key comes from the URL path."""
    updates = accepted_requests(requests, UPDATE, table.schema)
    latest_updates = updates.groupBy(F.col("row_key").alias(key)).agg(
        F.max_by("record", "request_id").alias("_record"),
        F.max("request_id").alias("request_id"),
    )
    columns = overlay_image(table.columns, "_record", table.drop(key).columns)
    return table.join(latest_updates, key, "left").select(*columns, "request_id")


def delete_by_key(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Remove the rows whose key matches a delete request."""
    deleted_keys = (
        filter_operation(route_requests(requests), DELETE)
        .select(F.col("row_key").alias(key))
        .distinct()
    )
    return table.join(deleted_keys, key, "left_anti")
