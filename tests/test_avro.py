"""Test the batch Avro decoder and encoder against known bytes and a row-by-row reference codec.

The corrupt payloads are synthetic.
"""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.pandas.types import to_arrow_type

from rowrelay.functions.avro import from_avro, to_avro
from rowrelay.functions.avro_reader import read_datums
from rowrelay.functions.avro_schema import parse_schema
from rowrelay.functions.avro_writer import write_datums
from rowrelay.functions.wire import (
    bytes_to_uint_string,
    frame_schema_id,
    strip_wire_header,
)
from rowrelay.model import struct_of
from rowrelay.operators import decode
from rowrelay.plans import topics
from rowrelay.plans.common import CATALOG, DRAFTS, STOCK
from rowrelay.sources.tables import read_table
from tests.support import avro
from tests.support.awkward import BASE_SCHEMA, optional, record_schema, required
from tests.support.data import EPOCH, assert_same_rows, rows_of
from tests.support.expected import expected_rows
from tests.support.logs import create_df

# A create, an update and a delete, as written by the Apache Avro Java library.
JAVA_FRAMES = [
    "000000000b00020202026102027802310273026ed00f000a66616c73650264000273027400000202026302a01f00",
    "000000000b0202020261020278020202084f27c3a90002310273026ed00f000a66616c73650264000273027400000202027502a01f"
    "0202740202",
    "000000000b020202084f27c3a9000002310273026ed00f000a66616c73650264000273027400000202026402a01f00",
]

INNER_SCHEMA = record_schema(
    "Inner", required("small", "int"), required("text", ["string", "null"])
)
WRITABLE_FIELDS = [
    optional("first", INNER_SCHEMA),
    optional("second", "Inner"),
    required("big", "long"),
    optional("raw", "bytes"),
]
MIXED_SCHEMA = record_schema(
    "Mixed",
    *WRITABLE_FIELDS,
    required("flag", "boolean"),
    optional("ratio", "double"),
    required("gain", "float")
)

inner_fields = {
    "small": st.integers(-(2**31), 2**31 - 1),
    "text": st.none() | st.text(),
}
inner_values = st.none() | st.fixed_dictionaries(inner_fields)
mixed_values = st.fixed_dictionaries(
    {
        "first": inner_values,
        "second": inner_values,
        "big": st.integers(-(2**63), 2**63 - 1),
        "raw": st.none() | st.binary(),
        "flag": st.booleans(),
        "ratio": st.none() | st.floats(allow_nan=False),
        "gain": st.floats(width=32, allow_nan=False),
    }
)


def read(schema, payloads, target_type=None):
    parsed_schema = parse_schema(json.dumps(schema))
    sliced = pa.array([b"padding", *payloads], pa.binary())[1:]
    return read_datums(
        sliced, parsed_schema, target_type or to_arrow_type(parsed_schema.spark_type())
    ).to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(mixed_values, min_size=1))
def test_encode_decode_round_trip(values):
    assert (
        read(MIXED_SCHEMA, [avro.encode(MIXED_SCHEMA, value) for value in values])
        == values
    )


@settings(deadline=None, database=None)
@given(st.lists(mixed_values, min_size=1))
def test_batch_encoder_matches_reference(values):
    parsed_schema = parse_schema(json.dumps(MIXED_SCHEMA))
    sliced = pa.array([None, *values], to_arrow_type(parsed_schema.spark_type()))[1:]
    assert write_datums(sliced, parsed_schema).to_pylist() == [
        avro.encode(MIXED_SCHEMA, value) for value in values
    ]


def test_out_of_range_int_encodes_to_null():
    parsed_schema = parse_schema(
        json.dumps(record_schema("Key", required("id", "int")))
    )
    keys = pa.array([{"id": -(2**31)}, {"id": 2**31}, {"id": None}])
    assert write_datums(keys, parsed_schema).to_pylist() == [
        avro.encode_varint(-(2**31)),
        None,
        None,
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            mixed_values, st.integers(0, 40), st.integers(0, 40), st.binary(max_size=12)
        ),
        min_size=1,
    )
)
def test_batch_decoder_matches_reference_on_corrupt_payloads(corruptions):
    payloads = []
    for value, start, length, replacement in corruptions:
        valid_payload = avro.encode(MIXED_SCHEMA, value)
        payloads.append(
            valid_payload[:start] + replacement + valid_payload[start + length :]
        )
    assert repr(read(MIXED_SCHEMA, payloads)) == repr(
        [avro.decode(json.dumps(MIXED_SCHEMA), payload) for payload in payloads]
    )


@pytest.mark.parametrize(
    "kind, payload",
    [
        ("int", avro.encode_varint(2**31)),
        ("long", b"\xff" * 9 + b"\x02"),
        ("long", b"\x80" * 10 + b"\x00"),
        ("long", b"\x80"),
        ("long", b""),
        ("string", b"\x01"),
        ("string", avro.encode_varint(2**62) + b"x"),
        ("string", b"\x04\xc0\x80"),
        ("string", b"\x06\xed\xa0\x80"),
        ("string", b"\x02\xc3\xa9"),
        (["null", "string"], b"\x04"),
        (["null", "string"], b"\x01"),
    ],
)
def test_corrupt_field_nulls_only_its_row_even_when_not_projected(kind, payload):
    schema = record_schema("One", required("value", kind))
    datums = read(
        schema, [b"\0", payload, None, b"\0"], pa.struct({"other": pa.int32()})
    )
    assert datums == [{"other": None}, None, None, {"other": None}]


def test_batch_of_null_and_empty_payloads_decodes_to_nulls():
    assert read(BASE_SCHEMA, [None, b""]) == [None, None]


def test_values_are_cast_to_target_type_or_null():
    schema = record_schema("One", required("value", ["int", "string", "long"]))
    payloads = [
        b"\x00\x0e",
        b"\x02\x0412",
        b"\x02\x02x",
        b"\x04" + avro.encode_varint(2**40),
    ]
    assert [row["value"] for row in read(schema, payloads)] == [
        "7",
        "12",
        "x",
        str(2**40),
    ]
    assert [
        row["value"] for row in read(schema, payloads, pa.struct({"value": pa.int32()}))
    ] == [7, 12, None, None]


@pytest.mark.parametrize(
    "schema",
    [
        "string",
        record_schema("Loop", optional("next", "Loop")),
        record_schema("Odd", required("a", "Other")),
        {"type": "record"},
        5,
    ],
)
def test_invalid_or_unsupported_schema_parses_to_none(schema):
    assert parse_schema(json.dumps(schema)) is None


def test_logical_types_round_trip(spark):
    schema = record_schema(
        "Sale",
        optional(
            "price",
            {"type": "bytes", "logicalType": "decimal", "precision": 38, "scale": 2},
        ),
        required("day", {"type": "int", "logicalType": "date"}),
        required("paid", {"type": "long", "logicalType": "timestamp-millis"}),
        required("other", {"type": "long", "logicalType": "unheard-of"}),
    )
    prices = {
        b"\x00": "0",
        b"\x80": "-1.28",
        b"\x00\x80": "1.28",
        (10**38 - 1).to_bytes(16, "big"): "9" * 36 + ".99",
    }
    payloads = [
        avro.encode(schema, {"price": data, "day": -1, "paid": 1500, "other": 5})
        for data in [*prices, None]
    ]
    sales_df = spark.createDataFrame(zip(payloads), "payload BINARY").select(
        from_avro("payload", json.dumps(schema))
    )
    sales_df = sales_df.toDF("sale")

    common_fields = {
        "day": date(1969, 12, 31),
        "paid": EPOCH + timedelta(seconds=1.5),
        "other": 5,
    }
    assert rows_of(sales_df.select("sale.*")) == [
        {"price": p, **common_fields} for p in [*map(Decimal, prices.values()), None]
    ]
    assert [
        row[0] for row in sales_df.select(to_avro("sale", json.dumps(schema))).collect()
    ] == payloads


def test_decodes_frames_written_by_java_library(spark):
    frames_df = spark.createDataFrame(
        [(bytes.fromhex(frame),) for frame in JAVA_FRAMES], "msg_value BINARY"
    )
    created, updated, deleted = (
        row.envelope
        for row in decode.decode_avro(frames_df, json.dumps(BASE_SCHEMA)).collect()
    )
    source = ("1", "s", "n", 1000, "false", "d", None, "s", "t", None, None, 1)
    assert created == (None, (1, "a", "x"), source, "c", 2000, None)
    assert updated == ((1, "a", "x"), (1, "O'é", None), source, "u", 2000, ("t", 1, 1))
    assert deleted == ((1, "O'é", None), None, source, "d", 2000, None)


def test_decodes_multi_topic_batch_with_tombstone_only_topic(spark, dirty):
    values = [
        (CATALOG, None),
        (STOCK, bytes.fromhex(JAVA_FRAMES[0])),
        ("unknown", b"x"),
        (DRAFTS, b""),
    ]
    records_df = spark.createDataFrame(
        values, "topic STRING, msg_value BINARY"
    ).coalesce(1)
    decoded_df = decode.decode_with_latest(
        records_df, read_table(spark, dirty.path, "schema_versions")
    )
    assert [row.op for row in decoded_df.select("envelope.op").collect()] == [
        None,
        "c",
        None,
        None,
    ]


def test_failfast_raises_on_corrupt_value_but_not_on_tombstone(spark):
    def decode_value(value):
        frames_df = spark.createDataFrame([(value,)], "msg_value BINARY")
        return (
            decode.decode_avro(frames_df, json.dumps(BASE_SCHEMA), mode="FAILFAST")
            .select("envelope")
            .collect()
        )

    assert decode_value(None) == [(None,)]
    with pytest.raises(PythonException, match="does not decode"):
        decode_value(bytes.fromhex(JAVA_FRAMES[0])[:20])


def test_encoder_writes_minimal_varints_and_returns_null_for_invalid_values(spark):
    schema = record_schema("Writable", *WRITABLE_FIELDS, required("flag", "boolean"))
    parsed_schema = parse_schema(json.dumps(schema))
    boundary_values = [
        sign * 2**power + delta
        for power in range(0, 63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    valid_values = [
        {
            "first": {"small": n % 2**32 - 2**31, "text": "é" * (n % 9000)},
            "big": n,
            "raw": b"\xff",
            "flag": n > 0,
        }
        for n in [*boundary_values, -(2**63), 2**63 - 1]
    ]
    invalid_values = [
        {"big": None, "flag": True},
        {"first": {}, "big": 0, "flag": True},
        None,
    ]
    df = create_df(
        spark,
        [{"value": value} for value in valid_values + invalid_values],
        struct_of(value=parsed_schema.spark_type()),
    )
    encoded = [
        row[0] for row in df.select(to_avro("value", json.dumps(schema))).collect()
    ]
    assert encoded == [avro.encode(schema, value) for value in valid_values] + [
        None
    ] * len(invalid_values)


@pytest.mark.parametrize("limit", ["MAX_SHIPPED_SCHEMAS", "MAX_SHIPPED_SCHEMA_BYTES"])
@pytest.mark.parametrize(
    "job", [topics.decode_by_writer_schema, topics.decode_message_keys]
)
def test_oversized_schema_registry_falls_back_to_join(
    strained, dirty, monkeypatch, limit, job
):
    monkeypatch.setattr(decode, limit, 2)
    assert_same_rows(job(strained, dirty.path), expected_rows(job.__name__, dirty))


@pytest.mark.parametrize(
    "function, results",
    [
        (
            strip_wire_header,
            {"000000000a02": b"\x02", "0001": b"", "": b"", None: None},
        ),
        (
            frame_schema_id,
            {"00ffffffff": 2**32 - 1, "010000000a": None, "00000001": None, None: None},
        ),
        (bytes_to_uint_string, {"0000000b": "11", "": "0", None: None}),
        (
            bytes_to_uint_string,
            {"ff" * 8: str(2**64 - 1), "00" * 9 + "01": "1", "01" + "ff" * 8: None},
        ),
    ],
)
def test_wire_format_functions(spark, function, results):
    frames_df = spark.createDataFrame(
        [(text,) for text in results], "text STRING"
    ).selectExpr("*", "unhex(text) AS data")
    assert dict(frames_df.select("text", function("data")).collect()) == results
