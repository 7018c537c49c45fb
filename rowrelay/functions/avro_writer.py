"""Vectorized Avro encoder for `functions.avro`. Encodes an Arrow batch one field at a time across all rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowrelay.functions.avro_schema import FIXED_WIDTH, AvroType
from rowrelay.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Predicates that check whether an Arrow type can be written as each Avro type.
_TYPE_CHECKS = {
    "boolean": pa.types.is_boolean,
    "int": pa.types.is_integer,
    "long": pa.types.is_integer,
    "float": pa.types.is_floating,
    "double": pa.types.is_floating,
    "string": lambda arrow_type: arrow_type in (pa.string(), pa.large_string()),
    "bytes": lambda arrow_type: arrow_type in (pa.binary(), pa.large_binary()),
    "record": pa.types.is_struct,
}


def write_datums(values: pa.Array, layout: AvroType) -> pa.Array:
    """Encode each value as an Avro datum of type `layout`, or null if it does not conform to that type."""
    if layout.kind == "null":
        return _empty_bytes_or_null(values.is_null())
    if layout.kind == "union":
        indices = _encode_varints(pa.array(range(len(layout.branches))))
        return pc.coalesce(
            *(
                _join(i, write_datums(values, branch))
                for i, branch in zip(indices, layout.branches)
            )
        )
    if layout.logical is not None and values.type.id == layout.logical.id:
        values = _to_physical_type(values.cast(layout.logical))
    if not _TYPE_CHECKS[layout.kind](values.type):
        return pa.nulls(len(values), pa.large_binary())
    if layout.kind == "record":
        columns = dict(zip(values.type.names, values.flatten()))
        nulls = pa.nulls(len(values))
        fields = (
            write_datums(columns.get(name, nulls), field_type)
            for name, field_type in layout.fields.items()
        )
        return _join(_empty_bytes_or_null(values.is_valid()), *fields)
    if layout.kind in ("string", "bytes"):
        return _join(
            _encode_varints(pc.binary_length(values)), values.cast(pa.large_binary())
        )
    if layout.kind in FIXED_WIDTH:
        dtype = np.dtype(FIXED_WIDTH[layout.kind])
        return (
            values.cast(pa.from_numpy_dtype(dtype))
            .view(pa.binary(dtype.itemsize))
            .cast(pa.large_binary())
        )
    if layout.kind == "int":
        values = pc.if_else(
            pc.equal(values, values.cast(pa.int32(), safe=False)), values, None
        )
    return _encode_varints(values)


def _to_physical_type(values: pa.Array) -> pa.Array:
    """Convert dates and timestamps to Unix epoch offsets, and decimals to unscaled big-endian bytes."""
    if not pa.types.is_decimal(values.type):
        return values.view(pa.int32() if pa.types.is_date(values.type) else pa.int64())

    def to_minimal_bytes(number: int) -> bytes:
        return number.to_bytes(
            max(number, ~number).bit_length() // 8 + 1, "big", signed=True
        )

    unscaled = values.view(pa.decimal128(values.type.precision)).to_pylist()
    return pa.array(
        [
            None if number is None else to_minimal_bytes(int(number))
            for number in unscaled
        ],
        pa.binary(),
    )


def _empty_bytes_or_null(is_valid: pa.Array) -> pa.Array:
    return pc.if_else(is_valid, pa.scalar(b"", pa.large_binary()), None)


def _join(*parts: pa.Array | pa.Scalar) -> pa.Array:
    """Concatenate row by row; a null part makes the row null."""
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def _encode_varints(numbers: pa.Array) -> pa.Array:
    """Encode zigzag varints: seven bits per byte, low bits first, with a continuation bit on all but the last byte."""
    signed = numbers.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    write_mask = shifted > 0
    write_mask[:, 0] = True
    data = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)[
        write_mask
    ]
    offsets = np.concatenate([[0], write_mask.sum(axis=1).cumsum()])
    varints = pa.Array.from_buffers(
        pa.large_binary(),
        len(zigzag),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return (
        pc.if_else(numbers.is_valid(), varints, None) if numbers.null_count else varints
    )
