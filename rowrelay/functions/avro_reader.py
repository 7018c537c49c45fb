"""Vectorized Avro decoder for `functions.avro`. Decodes an Arrow batch one field at a time across all rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowrelay.functions.avro_schema import FIXED_WIDTH, AvroType
from rowrelay.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The well-formed UTF-8 byte sequences, from RFC 3629.
_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*\z"
)


def read_datums(
    payloads: pa.Array,
    writer_schema: AvroType,
    target_type: pa.StructType,
    reader_schema: AvroType | None = None,
) -> pa.Array:
    """Decode payloads written with `writer_schema` into `target_type` structs. Corrupt payloads become null.

    Every field is validated, but only those in `target_type` are materialized. A field missing from the writer
    schema takes its default from `reader_schema`, or null. Trailing bytes after the datum are ignored.
    """
    decoder = _BatchDecoder(payloads.cast(pa.large_binary()))
    datums = decoder.read(
        writer_schema, decoder.sound.copy(), target_type, reader_schema
    )
    return pa.StructArray.from_arrays(
        datums.flatten(), fields=list(target_type), mask=pa.array(~decoder.sound)
    )


class _BatchDecoder:
    """Decoder that tracks one read offset per payload.

    Each read advances the `active` rows. `sound` is the validity mask: a decode error permanently invalidates a row.
    """

    def __init__(self, payloads: pa.LargeBinaryArray):
        _, offsets, self.buffer = payloads.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.sound = np.array(payloads.is_valid())

    def read(
        self,
        layout: AvroType,
        active: np.ndarray,
        target_type: pa.DataType | None,
        reader_schema: AvroType | None,
    ):
        """Read each active row's next value as `target_type`. If that is None, skip the value and return None."""
        if layout.kind == "union":
            return self._union(layout, active, target_type, reader_schema)
        if target_type is not None and pa.types.is_struct(target_type) != (
            layout.kind == "record"
        ):
            self.read(layout, active, None, None)
            return pa.nulls(len(active), target_type)
        if layout.kind == "record":
            return self._record(
                layout,
                active,
                target_type,
                reader_schema.main if reader_schema else layout,
            )
        values = self._primitives(layout.kind, active)
        if target_type is None:
            return None
        if layout.logical is not None and not pa.types.is_integer(target_type):
            values = _to_logical_type(values, layout.logical)
        return _cast_or_null(values, target_type)

    def _union(
        self,
        layout: AvroType,
        active: np.ndarray,
        target_type: pa.DataType | None,
        reader_schema: AvroType | None,
    ):
        branch_indices = self._integers(active)
        self.sound &= (branch_indices >= 0) & (branch_indices < len(layout.branches))
        branches = enumerate(layout.branches)
        decoded = [
            self.read(
                branch, active & (branch_indices == i), target_type, reader_schema
            )
            for i, branch in branches
        ]
        if target_type is None:
            return None
        populated = [
            values for values in decoded if values.null_count < len(values)
        ] or decoded[:1]
        return populated[0] if len(populated) == 1 else pc.coalesce(*populated)

    def _record(
        self,
        layout: AvroType,
        active: np.ndarray,
        target_type: pa.StructType | None,
        reader_schema: AvroType,
    ):
        types = {field.name: field.type for field in target_type or ()}
        values = {
            name: self.read(
                field_type, active, types.get(name), reader_schema.fields.get(name)
            )
            for name, field_type in layout.fields.items()
        }
        if target_type is None:
            return None
        for name in types.keys() - values.keys():
            values[name] = pa.repeat(
                _cast_or_null(
                    pa.array([reader_schema.defaults.get(name)]), types[name]
                )[0],
                len(active),
            )
        return pa.StructArray.from_arrays(
            [values[name] for name in types],
            fields=list(target_type),
            mask=pa.array(~active),
        )

    def _primitives(self, kind: str, active: np.ndarray) -> pa.Array:
        if kind == "null":
            return pa.nulls(len(active))
        if kind in ("string", "bytes"):
            values = self._byte_strings(active)
            return self._checked_text(values) if kind == "string" else values
        values = (
            self._fixed(active, np.dtype(FIXED_WIDTH[kind]))
            if kind in FIXED_WIDTH
            else self._integers(active)
        )
        if kind == "int":
            self.sound &= values == values.astype(np.int32)
        return pa.array(
            values == 1 if kind == "boolean" else values, mask=~(active & self.sound)
        )

    def _integers(self, active: np.ndarray) -> np.ndarray:
        """Read a zigzag varint of up to 64 bits from each active row. Inactive rows return zero."""
        self.sound &= ~active | (self.at < self.end)
        read_mask = active & self.sound
        if not read_mask.any():
            return np.zeros(len(active), np.int64)
        # Most varints are one byte, so read the first byte for the whole batch and continuation bytes only as needed.
        bits = (self.data.take(self.at, mode="clip") * read_mask).astype(np.uint64)
        self.at = self.at + read_mask
        rows = np.flatnonzero(bits > 0x7F)
        bits &= 0x7F
        for shift in range(7, 64, 7):
            if not len(rows):
                break
            self.sound[rows] = self.at[rows] < self.end[rows]
            rows = rows[self.sound[rows]]
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            bits[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift == 63:
                self.sound[rows] = byte <= 1
            rows = rows[byte > 0x7F]
        return (bits >> 1).astype(np.int64) ^ -(bits & 1).astype(np.int64)

    def _advance(self, sizes: np.ndarray) -> np.ndarray:
        """Advance by `sizes` bytes and return the previous offsets. Out-of-bounds rows are marked invalid."""
        starts = self.at
        self.sound &= (sizes >= 0) & (sizes <= self.end - starts)
        self.at = starts + np.where(self.sound, sizes, 0)
        return starts

    def _fixed(self, active: np.ndarray, dtype: np.dtype) -> np.ndarray:
        starts = self._advance(active * dtype.itemsize)
        read_mask = active & self.sound
        values = np.zeros(len(active), dtype)
        values[read_mask] = (
            self.data[starts[read_mask, None] + np.arange(dtype.itemsize)]
            .view(dtype)
            .ravel()
        )
        return values

    def _byte_strings(self, active: np.ndarray) -> pa.Array:
        """Read length-prefixed bytes by slicing the buffer into alternating values and gaps, then dropping the gaps."""
        starts = self._advance(self._integers(active))
        bounds = np.column_stack([starts, self.at]).ravel()
        slices = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), self.buffer],
        )
        return slices.take(
            pa.array(np.arange(0, len(bounds), 2), mask=~(active & self.sound))
        )

    def _checked_text(self, values: pa.Array) -> pa.Array:
        try:
            return values.cast(pa.large_string())
        except pa.ArrowInvalid:
            valid = pc.match_substring_regex(values, _UTF8_PATTERN).fill_null(True)
            self.sound &= np.array(valid)
            return pc.if_else(valid, values, None).cast(pa.large_string())


def _to_logical_type(values: pa.Array, logical_type: pa.DataType) -> pa.Array:
    """Convert Unix epoch offsets to dates or timestamps, and unscaled big-endian bytes to decimals."""
    if not pa.types.is_decimal(logical_type):
        return values.cast(
            pa.int32() if pa.types.is_date(logical_type) else pa.int64()
        ).view(logical_type)
    unscaled = (
        None if data is None else int.from_bytes(data, "big", signed=True)
        for data in values.to_pylist()
    )
    in_range = [
        None if number is None or abs(number) >= 10**logical_type.precision else number
        for number in unscaled
    ]
    return pa.array(in_range, pa.decimal128(logical_type.precision)).view(logical_type)


def _cast_or_null(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to `target_type`, returning null for values that fail. Bisect the batch to isolate those rare values."""
    try:
        return values.cast(target_type)
    except pa.ArrowNotImplementedError:
        return pa.nulls(len(values), target_type)
    except pa.ArrowInvalid:
        if len(values) == 1:
            return pa.nulls(1, target_type)
        mid = len(values) // 2
        return pa.concat_arrays(
            [
                _cast_or_null(values[:mid], target_type),
                _cast_or_null(values[mid:], target_type),
            ]
        )
