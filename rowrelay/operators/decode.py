"""Decode and encode the wire-format keys and values of raw records using schemas from the schema registry.

None of these functions shuffle the records. The `as_type` arguments prune the decoding: only the requested fields
are decoded and cast to their types. Fields missing from a schema are set to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.avro import from_avro, from_avro_by_decode_spec, to_avro
from rowrelay.functions.avro_schema import require_schema
from rowrelay.functions.wire import add_wire_header, frame_schema_id, strip_wire_header
from rowrelay.model import ENVELOPE, POSITION_COLUMNS
from rowrelay.operators.envelopes import drop_empty_changes, flatten_envelope
from rowrelay.operators.skew import lookup
from rowrelay.sources.registry import KEY, VALUE, latest_schemas, writer_schemas

# Schemas within both limits are sent to every task. A larger registry is joined to the records instead.
MAX_SHIPPED_SCHEMAS = 2_000
MAX_SHIPPED_SCHEMA_BYTES = 64 * 1024


def decode_avro(
    records: DataFrame,
    schema_text: str | None,
    as_type: StructType | None = None,
    column: str = "msg_value",
    name: str = "envelope",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Decode `column` into the struct `name` with a single schema, ignoring the schema id in the wire header.

    A tombstone decodes to null. An undecodable value becomes null in `PERMISSIVE` mode and fails the job in
    `FAILFAST` mode. `as_type` defaults to the type derived from the schema.
    """
    return records.withColumn(
        name, from_avro(strip_wire_header(column), schema_text, as_type, mode)
    )


def decode_changes(
    records: DataFrame, schema_text: str | None, envelope_schema: StructType
) -> DataFrame:
    """Decode one topic's raw records into changes (position, `msg_ts` and envelope fields), dropping non-changes."""
    decoded = decode_avro(
        records.filter("msg_value IS NOT NULL"), schema_text, envelope_schema
    )
    return drop_empty_changes(
        flatten_envelope(decoded.select(*POSITION_COLUMNS, "msg_ts", "envelope"))
    )


def decode_with_latest(
    records: DataFrame,
    versions: DataFrame,
    as_type: StructType = ENVELOPE,
    key_type: StructType | None = None,
) -> DataFrame:
    """Add `envelope` and, if `key_type` is given, `key`, decoded with the latest schemas of each record's `topic`.

    The wire header is ignored, so a record written with an older, different schema version is usually undecodable.
    """
    df, value = _build_decoder(
        records, latest_schemas(versions, VALUE), ["topic"], "msg_value", as_type
    )
    decoded_columns = [value.datum.alias("envelope")]
    if key_type is not None:
        df, key = _build_decoder(
            df, latest_schemas(versions, KEY), ["topic"], "msg_key", key_type
        )
        decoded_columns.append(key.datum.alias("key"))
    return df.select(*records.columns, *decoded_columns)


def decode_with_writer(
    records: DataFrame, versions: DataFrame, as_type: StructType = ENVELOPE
) -> DataFrame:
    """Add `writer_version` and `envelope`, decoded with the writer schema identified by each value's wire header.

    Fields missing from the writer schema take the latest version's defaults. `writer_version` is null if the header
    is malformed or its schema id is not registered under the topic's value subject.
    """
    latest_text = F.first("schema_text").over(
        Window.partitionBy("topic").orderBy(F.desc("version"))
    )
    schemas = writer_schemas(versions).withColumn("reader_text", latest_text)
    with_schema_id = records.withColumn("schema_id", frame_schema_id("msg_value"))
    df, value = _build_decoder(
        with_schema_id, schemas, ["topic", "schema_id"], "msg_value", as_type
    )
    decoded = df.select(*records.columns, value.alias("_value"))
    return decoded.selectExpr(
        "* EXCEPT (_value)",
        "_value.version AS writer_version",
        "_value.datum AS envelope",
    )


def _build_decoder(
    records: DataFrame,
    schemas: DataFrame,
    join_keys: Sequence[str],
    column: str,
    as_type: StructType,
) -> tuple[DataFrame, Column]:
    """Return a DataFrame and an expression over it that decodes `column` with the schema matched on `join_keys`."""
    decode_spec = F.to_json(F.struct(*schemas.drop(*join_keys).columns))
    spec_key = F.concat_ws(
        "/", *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in join_keys)
    )
    spec_within_limit = F.when(
        F.octet_length(decode_spec) <= MAX_SHIPPED_SCHEMA_BYTES, decode_spec
    )
    decode_specs = dict(
        schemas.select(spec_key, spec_within_limit).take(MAX_SHIPPED_SCHEMAS + 1)
    )
    payload = strip_wire_header(column)
    if len(decode_specs) <= MAX_SHIPPED_SCHEMAS and None not in decode_specs.values():
        return records, from_avro_by_decode_spec(
            payload, spec_key, as_type, decode_specs
        )
    joined = lookup(
        records,
        schemas.select(*join_keys, decode_spec.alias(f"_{column}_recipe")),
        join_keys,
    )
    return joined, from_avro_by_decode_spec(
        payload, F.col(f"_{column}_recipe"), as_type
    )


def encode_changes(
    changes: DataFrame, topic: str, key_version: Row | None, value_version: Row | None
) -> DataFrame:
    """Encode changes as raw records of `topic`, given the registry rows of its key and value schemas.

    Changes that do not conform to the value schema are dropped. The key takes its fields from `after`, falling back
    to `before`, and is null if it does not conform to the key schema.
    """
    if key_version is None or value_version is None:
        raise ValueError(f"{topic} needs both a key schema and a value schema")
    key_fields, value_fields = (
        require_schema(version.schema_text).fields
        for version in (key_version, value_version)
    )
    key = F.struct(
        *(
            F.coalesce(F.col("after")[name], F.col("before")[name]).alias(name)
            for name in key_fields
        )
    )
    value = F.struct(*(name for name in value_fields if name in changes.columns))
    records = changes.select(
        add_wire_header(
            key_version.schema_id, to_avro(key, key_version.schema_text)
        ).alias("msg_key"),
        add_wire_header(
            value_version.schema_id, to_avro(value, value_version.schema_text)
        ).alias("msg_value"),
        F.lit(topic).alias("topic"),
        *POSITION_COLUMNS,
        "msg_ts",
        F.lit(0).alias("ts_type"),
    )
    return records.filter("msg_value IS NOT NULL")
