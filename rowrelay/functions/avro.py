"""Column functions for decoding and encoding Avro in batch and streaming queries.

Spark's built-in `from_avro` and `to_avro` need an extra jar, support only one schema per column and accept invalid
UTF-8. These replacements are Arrow UDFs. They are marked nondeterministic only to prevent Catalyst from
re-evaluating them for each filter on their result.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from rowrelay.functions.avro_reader import read_datums
from rowrelay.functions.avro_schema import parse_schema, require_schema
from rowrelay.functions.avro_writer import write_datums
from rowrelay.model import BYTES, INT, struct_of
from rowrelay.session import pickle_module_by_value

pickle_module_by_value(__name__)


def from_avro(
    payload: Column | str,
    schema_text: str | None,
    as_type: StructType | None = None,
    mode: str = "PERMISSIVE",
) -> Column:
    """Decode payloads that share a single writer schema. Trailing bytes after the datum are ignored.

    `as_type` defaults to the schema's Spark type. Only its fields are materialized and cast to its types; fields
    missing from the schema are null. An undecodable payload returns null, or fails the job in `FAILFAST` mode.
    """
    if mode not in ("PERMISSIVE", "FAILFAST"):
        raise ValueError(f"mode must be PERMISSIVE or FAILFAST, not {mode!r}")
    as_type = _normalize_type(as_type or require_schema(schema_text).spark_type())
    arrow_type = to_arrow_type(as_type)

    def decode_avro(payloads: pa.Array) -> pa.Array:
        datums = _decode_payloads(payloads, arrow_type, schema_text)
        if mode == "FAILFAST" and datums.null_count > payloads.null_count:
            raise ValueError(
                "a record does not decode with its schema; PERMISSIVE mode gives null for it"
            )
        return datums

    return F.arrow_udf(decode_avro, as_type).asNondeterministic()(payload)


def from_avro_by_decode_spec(
    payload: Column,
    decode_spec: Column,
    as_type: StructType,
    specs_by_name: Mapping[str, str] | None = None,
) -> Column:
    """Decode mixed-schema payloads into `(version, datum)` using a per-row decode spec.

    A spec is a JSON object with the writer's `schema_text` and `version`, plus an optional `reader_text` that
    supplies defaults for fields missing from the writer schema. `decode_spec` holds the spec itself, or its key
    when `specs_by_name` is provided.
    """
    as_type = _normalize_type(as_type)
    arrow_type = to_arrow_type(as_type)

    def decode_group(payloads: pa.Array, spec_key: str | None) -> pa.Array:
        spec = json.loads(
            (spec_key if specs_by_name is None else specs_by_name.get(spec_key)) or "{}"
        )
        datums = _decode_payloads(
            payloads, arrow_type, spec.get("schema_text"), spec.get("reader_text")
        )
        version = pa.repeat(pa.scalar(spec.get("version"), pa.int32()), len(payloads))
        return pa.StructArray.from_arrays([version, datums], ["version", "datum"])

    def decode_avro(payloads: pa.Array, spec_keys: pa.Array) -> pa.Array:
        if specs_by_name is not None:
            # Corrupt headers can reference arbitrarily many unknown schemas, so handle them as a single group.
            spec_keys = pc.if_else(
                pc.is_in(spec_keys, pa.array(specs_by_name.keys(), spec_keys.type)),
                spec_keys,
                None,
            )
        spec_keys = pc.dictionary_encode(spec_keys, null_encoding="encode")
        group_ids = spec_keys.indices.to_numpy()
        groups = (
            decode_group(payloads.filter(group_ids == group_id), spec_key)
            for group_id, spec_key in enumerate(spec_keys.dictionary.to_pylist())
        )
        return pa.concat_arrays(groups).take(
            np.argsort(np.argsort(group_ids, kind="stable"), kind="stable")
        )

    return F.arrow_udf(
        decode_avro, struct_of(version=INT, datum=as_type)
    ).asNondeterministic()(payload, decode_spec)


def to_avro(value: Column | str, schema_text: str | None) -> Column:
    """Encode a struct as Avro, matching fields by name and writing integers as minimal-length varints.

    Return null for values that do not conform to the schema: a required field is null or missing, or a number
    overflows its type.
    """
    avro_type = require_schema(schema_text)

    def encode_avro(values: pa.Array) -> pa.Array:
        return write_datums(values, avro_type).cast(pa.binary())

    return F.arrow_udf(encode_avro, BYTES).asNondeterministic()(value)


def _normalize_type(data_type: DataType) -> DataType:
    """Make struct fields nullable and drop their metadata to match the type returned from Arrow."""
    if not isinstance(data_type, StructType):
        return data_type
    return struct_of(
        **{field.name: _normalize_type(field.dataType) for field in data_type}
    )


def _decode_payloads(
    payloads: pa.Array,
    wanted: pa.StructType,
    text: str | None,
    reader_text: str | None = None,
) -> pa.Array:
    writer_schema = parse_schema(text)
    if writer_schema is None:
        return pa.nulls(len(payloads), wanted)
    return read_datums(payloads, writer_schema, wanted, parse_schema(reader_text))
