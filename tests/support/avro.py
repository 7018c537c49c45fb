"""A non-vectorized reference Avro codec that shares no code with the library."""

import io
import json
import struct

FLOAT_FORMATS = {"float": "<f", "double": "<d"}


class DecodeError(Exception):
    pass


def resolve(schema, named_types):
    while True:
        if isinstance(schema, str) and schema in named_types:
            schema = named_types[schema]
        elif isinstance(schema, dict) and schema["type"] != "record":
            schema = schema["type"]
        else:
            return schema


def named_records(schema):
    if isinstance(schema, list):
        return {
            name: record
            for branch in schema
            for name, record in named_records(branch).items()
        }
    if isinstance(schema, dict) and schema["type"] == "record":
        return {
            schema["name"]: schema,
            **named_records([field["type"] for field in schema["fields"]]),
        }
    return {}


def encode_varint(number):
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    out = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        out.append(low_bits + 128)
    return bytes(out) + bytes([zigzag])


def encode(schema, value):
    named_types = named_records(schema)

    def encode_datum(avro_type, datum):
        avro_type = resolve(avro_type, named_types)
        if isinstance(avro_type, list):
            branch = next(
                i
                for i, option in enumerate(avro_type)
                if (option == "null") == (datum is None)
            )
            return encode_varint(branch) + encode_datum(avro_type[branch], datum)
        if avro_type == "null":
            return b""
        if datum is None or (avro_type == "int" and not -(2**31) <= datum < 2**31):
            raise ValueError("the value does not fit")
        if isinstance(avro_type, dict):
            return b"".join(
                encode_datum(field["type"], datum.get(field["name"]))
                for field in avro_type["fields"]
            )
        if avro_type in ("string", "bytes"):
            data = datum.encode() if avro_type == "string" else datum
            return encode_varint(len(data)) + data
        if avro_type in FLOAT_FORMATS:
            return struct.pack(FLOAT_FORMATS[avro_type], datum)
        return bytes([datum]) if avro_type == "boolean" else encode_varint(datum)

    return encode_datum(schema, value)


def encode_frame(schema_id, schema, value):
    return b"\0" + schema_id.to_bytes(4, "big") + encode(schema, value)


def decode(schema_text, payload):
    """Decode an Avro payload into nested dicts, or return None if decoding fails."""
    stream = io.BytesIO(payload)

    def read_bytes(size):
        data = stream.read(size) if 0 <= size <= len(payload) else None
        if data is None or len(data) < size:
            raise DecodeError
        return data

    def read_varint(bits=64):
        zigzag = 0
        for byte_index in range(10):
            byte = read_bytes(1)[0]
            zigzag += (byte % 128) * 128**byte_index
            if byte < 128 and zigzag < 2**bits:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
            if byte < 128:
                break
        raise DecodeError

    def read_datum(avro_type):
        avro_type = resolve(avro_type, named_types)
        if isinstance(avro_type, list):
            branch = read_varint()
            if not 0 <= branch < len(avro_type):
                raise DecodeError
            return read_datum(avro_type[branch])
        if isinstance(avro_type, dict):
            return {
                field["name"]: read_datum(field["type"])
                for field in avro_type["fields"]
            }
        if avro_type in FLOAT_FORMATS:
            return struct.unpack(
                FLOAT_FORMATS[avro_type],
                read_bytes(struct.calcsize(FLOAT_FORMATS[avro_type])),
            )[0]
        return {
            "null": lambda: None,
            "boolean": lambda: read_bytes(1) == b"\1",
            "int": lambda: read_varint(32),
            "long": read_varint,
            "bytes": lambda: read_bytes(read_varint()),
            "string": lambda: read_bytes(read_varint()).decode(),
        }[avro_type]()

    try:
        schema = json.loads(schema_text or "")
        named_types = named_records(schema)
        return read_datum(schema)
    except (DecodeError, ValueError):
        return None
