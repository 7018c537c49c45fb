"""Schema Registry wire format: a zero magic byte, a four-byte big-endian schema ID, then the payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\x00"
HEADER_BYTES = 5


def strip_wire_header(frame: Column | str) -> Column:
    """Return a frame's payload without validating the header. The result is empty if nothing follows the header."""
    return F.substr(frame, F.lit(HEADER_BYTES + 1))


def schema_id_bytes(frame: Column | str) -> Column:
    """Return the raw schema ID (bytes two to five), which may be shorter if the frame is truncated."""
    return F.substring(frame, 2, HEADER_BYTES - 1)


def has_magic(frame: Column | str) -> Column:
    """Check whether a frame starts with the magic byte."""
    return F.substring(frame, 1, 1) == F.lit(MAGIC)


def frame_schema_id(frame: Column | str) -> Column:
    """Return the schema ID from a frame's header, or null if the header is malformed."""
    has_valid_header = (F.length(frame) >= HEADER_BYTES) & has_magic(frame)
    return F.when(
        has_valid_header, F.conv(F.hex(schema_id_bytes(frame)), 16, 10).cast("long")
    )


def bytes_to_uint_string(data: Column | str) -> Column:
    """Convert big-endian bytes to an unsigned decimal string: "0" for empty input, null if it exceeds 64 bits."""
    hex_digits = F.ltrim(F.hex(data), F.lit("0"))
    return F.when(
        F.length(hex_digits) <= 16, F.conv(F.concat(F.lit("0"), hex_digits), 16, 10)
    )


def add_wire_header(schema_id: int, payload: Column) -> Column:
    """Prepend the magic byte and the writer's `schema_id` to a payload."""
    return F.concat(F.lit(MAGIC + schema_id.to_bytes(HEADER_BYTES - 1, "big")), payload)
