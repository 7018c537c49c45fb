"""Build small tables and change logs from shorthand: `1:a` is a row, and `u 1>2:b` updates id 1 to the row `2:b`."""

import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from rowrelay.model import CHANGE_EVENT, ROW
from tests.support.awkward import START


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def row(text):
    key, _, name = text.partition(":")
    return {"id": int(key), "name": name or None, "kategory": None}


def rows(text):
    return [row(item) for item in text.split(", ") if item]


def log(text, first_offset=0):
    changes = []
    for offset, (op, before, after) in enumerate(
        re.findall(r"(\w) (?:(\d+)>)?([^,]+)", text), first_offset
    ):
        before, after = (after, None) if op == "d" else (before, after)
        images = {
            "before": row(before) if before else None,
            "after": row(after) if after else None,
        }
        changes.append(
            {
                "partition_no": 0,
                "offset_no": offset,
                "msg_ts": START,
                "op": op,
                **images,
            }
        )
    return changes


def table(spark, text):
    return create_df(spark, rows(text), ROW)


def changes(spark, text, first_offset=0):
    return create_df(spark, log(text, first_offset), CHANGE_EVENT)
