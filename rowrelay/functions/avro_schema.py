"""Avro schema parsing for table rows and change envelopes: records, unions, primitives and common logical types."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type

from rowrelay.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The Spark type of each Avro primitive, narrowest first. A union is read as its widest branch.
PRIMITIVES = {
    "null": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "bytes": BinaryType(),
}

# NumPy dtypes matching the binary encoding of Avro's fixed-width primitives.
FIXED_WIDTH = {"boolean": "u1", "float": "<f4", "double": "<f8"}

# Arrow date and timestamp types, keyed by (Avro type, logical type).
_CALENDAR_TYPES = {
    ("int", "date"): pa.date32(),
    ("long", "timestamp-millis"): pa.timestamp("ms", "UTC"),
    ("long", "timestamp-micros"): pa.timestamp("us", "UTC"),
}


@dataclass(frozen=True)
class AvroType:
    """An Avro type with named references resolved. `logical` holds a primitive's logical type, if any."""

    kind: str
    branches: tuple[AvroType, ...] = ()
    fields: dict[str, AvroType] = field(default_factory=dict)
    defaults: dict[str, Any] = field(default_factory=dict)
    logical: pa.DataType | None = None

    @property
    def main(self) -> AvroType:
        """The type itself, or the widest branch of a union."""
        return max(
            self.branches,
            key=lambda branch: [*PRIMITIVES, "record"].index(branch.kind),
            default=self,
        )

    def spark_type(self) -> DataType:
        """Return the Spark type that can represent every value of this type."""
        if self.main.logical is not None:
            return from_arrow_type(self.main.logical)
        if self.main.kind != "record":
            return PRIMITIVES[self.main.kind]
        return StructType(
            [
                StructField(name, field_type.spark_type())
                for name, field_type in self.main.fields.items()
            ]
        )


def parse_schema(schema_text: str | None) -> AvroType | None:
    """Parse a record schema. Return None if it is missing, malformed, recursive or uses unsupported types."""
    try:
        avro_type = _resolve_type(json.loads(schema_text), "", {})
    except (TypeError, ValueError, KeyError, AttributeError):
        return None
    return avro_type if avro_type.kind == "record" else None


def require_schema(schema_text: str | None) -> AvroType:
    """Parse a record schema, raising `ValueError` where `parse_schema` would return None."""
    avro_type = parse_schema(schema_text)
    if avro_type is None:
        raise ValueError(
            "the schema is missing, or is not an Avro record of records, unions and primitives"
        )
    return avro_type


def parse_row_schema(envelope_text: str | None) -> AvroType | None:
    """Return the record type of an envelope schema's row images, or None if it has none."""
    envelope = parse_schema(envelope_text)
    image = envelope.fields.get("after") if envelope else None
    return image.main if image and image.main.kind == "record" else None


def _resolve_type(
    schema: Any, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(schema, list):
        branches = tuple(
            _resolve_type(branch, namespace, named_types) for branch in schema
        )
        if not branches or any(branch.kind == "union" for branch in branches):
            raise ValueError("a union needs branches that are not unions")
        return AvroType("union", branches)
    if isinstance(schema, str):
        return (
            AvroType(schema)
            if schema in PRIMITIVES
            else named_types.get(_full_name(schema, namespace)) or named_types[schema]
        )
    if schema["type"] != "record":
        base_type = _resolve_type(schema["type"], namespace, named_types)
        return replace(base_type, logical=_logical_type(base_type.kind, schema))
    name = _full_name(schema["name"], schema.get("namespace", namespace))
    named_types[name] = AvroType(
        "record",
        fields={
            item["name"]: _resolve_type(
                item["type"], name.rpartition(".")[0], named_types
            )
            for item in schema["fields"]
        },
        defaults={
            item["name"]: item["default"]
            for item in schema["fields"]
            if "default" in item
        },
    )
    return named_types[name]


def _logical_type(kind: str, schema: dict[str, Any]) -> pa.DataType | None:
    """Return the Arrow type for a supported logical type, or None to use the underlying type.

    The Avro spec requires this fallback for unknown logical types. It also applies to decimals that exceed Spark's
    maximum precision.
    """
    type_key = (kind, schema.get("logicalType"))
    if type_key == ("bytes", "decimal") and 0 < schema.get("precision", 0) <= 38:
        return pa.decimal128(schema["precision"], schema.get("scale", 0))
    return _CALENDAR_TYPES.get(type_key)


def _full_name(name: str, namespace: str | None) -> str:
    return f"{namespace}.{name}" if namespace and "." not in name else name
