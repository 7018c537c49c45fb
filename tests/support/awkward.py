"""Generate a small synthetic dataset with edge cases and malformed records concentrated on a few keys."""

import json
from datetime import datetime, timedelta, timezone
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rowrelay.plans.common import CATALOG, DRAFTS, PRODUCTS, STOCK
from rowrelay.sources.tables import SCHEMAS
from tests.support import avro
from tests.support.data import to_epoch_millis

TEXTS = [
    None,
    None,
    "",
    "None",
    "a",
    "A",
    "a ",
    "é",
    "é",
    'O\'x "y" \\',
    "1\n2\t\x01\x1f\x7f",
    "\U0001f600",
    "$1",
]
KEYS = [-130, -1, *range(32), *[7] * 8, 63, 64, 100, 250, 2**31 - 1]
LOG_NUMBERS = ["0a", "0b", "1", "Z", "é"]
START = datetime(2024, 3, 24, 21, tzinfo=timezone.utc)

# Request bodies that are deliberately malformed or unusual.
BODIES = [
    None,
    "",
    "{}",
    " {\n} ",
    "null",
    "[]",
    '{"name": "x"',
    '{"name": "x"} x',
    '{"name": "x"}{}',
    '{"name": "x"},{"end":0}]}',
    '{"name": "x",}',
    "{'name': 'x'}",
    '{"name": 5}',
    '{"name": true}',
    '{"name": {"name": "x"}}',
    '{"name": 5, "NAME": "last"}',
    '{"name": "first", "Name": null}',
    '{"n\\u0061me": "escaped \\u00e9\\n\\/"}',
    '{"name": "bad \\q"}',
    '{"name": "raw\ttab"}',
    '{"Kategory": 1, "name\\n": 2}',
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": 1e2}',
    '{"id": 01}',
    '{"id": -0}',
    '{"id": NaN}',
    '{"id": 9223372036854775807}',
    '{"id": 9223372036854775808}',
    '{"other": {"a": 1, "a": [2, {"name": 3}]}, "kategory": "$k"}',
]


def optional(name, kind="string"):
    return {"name": name, "type": ["null", kind], "default": None}


def required(name, kind="string"):
    return {"name": name, "type": kind}


def record_schema(name, *fields, **attributes):
    return {"type": "record", "name": name, "fields": list(fields), **attributes}


def envelope_schema(*image_fields):
    source_schema = record_schema(
        "Origin",
        *map(required, ["version", "connector", "name"]),
        required("ts_ms", "long"),
        required("snapshot", [{"type": "string", "note": "annotated"}, "null"]),
        required("db"),
        optional("sequence"),
        *map(required, ["schema", "table"]),
        *map(optional, ["change_lsn", "commit_lsn"]),
        optional("event_serial_no", "long"),
    )
    txn_schema = record_schema(
        "Txn",
        required("id"),
        required("total_order", "long"),
        required("data_collection_order", "long"),
    )
    return record_schema(
        "Change",
        optional("before", record_schema("Image", *image_fields)),
        optional("after", "Image"),
        required("source", source_schema),
        required("op"),
        optional("ts_ms", "long"),
        optional("transaction", txn_schema),
        namespace="made..up",
    )


KEY_SCHEMA = record_schema("Key", required("id", "int"))
NARROW_SCHEMA = envelope_schema(required("id", "int"), optional("name"))
BASE_SCHEMA = envelope_schema(
    required("id", "int"), optional("name"), optional("kategory")
)
WIDE_SCHEMA = envelope_schema(
    required("id", "long"),
    *map(optional, ["name", "kategory", "slug"]),
    {"name": "description", "type": ["string", "null"], "default": "it's new"},
    {"name": "revision", "type": "int", "default": 1},
)
RETYPED_SCHEMA = envelope_schema(
    optional("id", "long"),
    required("name"),
    required("extra", {"type": "int", "unit": "day"}),
)

# Schema registry entries as (subject, version, schema ID, schema).
VERSIONS = [
    *((f"{topic}-key", 1, 1, KEY_SCHEMA) for topic in (CATALOG, DRAFTS, PRODUCTS)),
    (f"{CATALOG}-value", 2, 2, NARROW_SCHEMA),
    (f"{CATALOG}-value", 9, 3, BASE_SCHEMA),
    (f"{CATALOG}-value", 10, 3, BASE_SCHEMA),
    (f"{STOCK}-value", 1, 3, BASE_SCHEMA),
    (f"{PRODUCTS}-value", 1, 2**31 + 5, BASE_SCHEMA),
    (f"{DRAFTS}-value", 1, 2, NARROW_SCHEMA),
    (f"{DRAFTS}-value", 2, 3, BASE_SCHEMA),
    (f"{DRAFTS}-value", 5, 300, WIDE_SCHEMA),
    ("idle-value", 1, 3, BASE_SCHEMA),
    ("idle-value", 2, 4, RETYPED_SCHEMA),
    ("idle-value", 3, 1, KEY_SCHEMA),
    ("idle-value", 4, 300, WIDE_SCHEMA),
    ("idle-value", 5, 3, BASE_SCHEMA),
    ("idle-Value", 1, 2, NARROW_SCHEMA),
    ("007-value", 1, 6, None),
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = Random(seed)

    def one_of(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *rare_values):
        return self.one_of(*rare_values) if self.random.random() < 0.08 else default

    def instant(self):
        days = self.one_of(0, 0, 0, 0, 0, -7, -14, 2)
        return START + timedelta(
            days,
            minutes=15 * self.random.randrange(20),
            microseconds=self.one_of(0, 0, 1, 999),
        )

    def row(self, key):
        return {
            "id": key,
            "name": self.one_of(*TEXTS),
            "kategory": self.one_of(*TEXTS[:7]),
        }

    def perhaps_moved(self, key, keys):
        return self.one_of(key, key, *self.random.choices(keys))

    def change(self, keys=KEYS):
        op = self.one_of(*"cccuuuuuudddr")
        key = self.one_of(*keys)
        lsns = {
            name: self.mostly(self.one_of(*LOG_NUMBERS), None)
            for name in ("commit_lsn", "change_lsn")
        }
        source = (
            dict.fromkeys(
                ["version", "connector", "name", "db", "schema", "table"], "x"
            )
            | lsns
        )
        commit_ms = to_epoch_millis(self.instant()) + self.one_of(
            0, 0, -1, 500, 60_000, 60_001
        )
        txn_order = self.one_of(1, 1, 1, 2, 2, 3)
        transaction = {
            "id": f"t/{self.random.randrange(90)}",
            "total_order": -txn_order,
            "data_collection_order": txn_order,
        }
        return {
            "op": self.mostly(op, "", "U", "d ", "t"),
            "before": self.mostly(
                self.row(key) if op in "ud" else None, None, self.row(5)
            ),
            "after": self.mostly(
                None if op == "d" else self.row(self.perhaps_moved(key, keys)), None
            ),
            "source": source
            | {
                "ts_ms": commit_ms,
                "event_serial_no": self.mostly(self.random.randrange(12), None),
            },
            "ts_ms": self.mostly(commit_ms + self.one_of(-3, 0, 40), None),
            "transaction": self.one_of(transaction, transaction, None),
        }

    def log(self, size):
        """Yield log positions across three partitions, including offset gaps and offsets beyond 32 bits."""
        offsets = {0: 0, 1: 17, 10: 2**32 - 9}
        for _ in range(size):
            partition = self.one_of(*offsets)
            yield {
                "partition_no": partition,
                "offset_no": offsets[partition],
                "msg_ts": self.instant(),
            }
            offsets[partition] += self.mostly(1, 2, 70)

    def stored_change(self):
        change = self.change([*KEYS, None, 2**40])
        if change["transaction"]:
            change["transaction"] |= self.mostly(
                {}, {"id": None}, {"data_collection_order": None}, {"id": ""}
            )
        return self.mostly(
            change,
            dict.fromkeys(change),
            change | {"source": None},
            change | {"op": None},
        )

    def raw_record(self, topic):
        base = 3, BASE_SCHEMA
        schema_id, schema = (
            self.one_of(base, (300, WIDE_SCHEMA))
            if topic == DRAFTS
            else self.mostly(base, (2, NARROW_SCHEMA))
        )
        change = self.change()
        for image in filter(None, (change["before"], change["after"])):
            image |= {
                "slug": self.one_of(*TEXTS),
                "description": self.one_of(*TEXTS),
                "revision": self.one_of(0, 2),
            }
        key = avro.encode_frame(
            1,
            KEY_SCHEMA,
            self.mostly(change["before"] or change["after"] or {"id": 0}, {"id": 8}),
        )
        value = avro.encode_frame(self.mostly(schema_id, 6, 2**32 - 1), schema, change)
        byte_index = self.random.randrange(len(value))
        value = self.mostly(
            value,
            b"",
            value[:3],
            value[:byte_index],
            value + b"!",
            b"\1" + value[1:],
            b'{"id": 1}',
        )
        value = self.mostly(
            self.mostly(value, value[:byte_index] + b"\xff" + value[byte_index + 1 :]),
            None,
        )
        key = self.mostly(key, None, b"", key[:2], key[:5])
        return {"topic": topic, "msg_key": key, "msg_value": value, "ts_type": 0}

    def request(self, index):
        key = self.one_of(*KEYS[2:], *range(251, 270))
        path = self.mostly(
            f"/data/{key}",
            "/data",
            f"/data/00{key}",
            "/data/1\n",
            "/data/٣",
            "/data/" + "1" * 19,
        )
        method = self.mostly(
            self.one_of("GET", "GET", "PUT", "PUT", "POST", "DELETE"), "get", "PATCH"
        )
        return {
            "request_id": 3 * index - 20,
            "received_at": self.instant(),
            "http_method": method,
            "url_path": (
                self.mostly("/data", path, "/data/") if method == "POST" else path
            ),
            "body": self.one_of(json.dumps(self.row(None)), self.one_of(*BODIES)),
        }

    def checkpoints(self):
        for sink, topic in [
            ("a", CATALOG),
            ("a", STOCK),
            ("b", CATALOG),
            ("c", "idle"),
        ]:
            for partition, base_offset in self.random.sample(
                [(0, 0), (1, 10), (10, 2**32 - 9), (4, 0)], 3
            ):
                for batch_id in range(6):
                    start_offset = self.mostly(
                        base_offset + self.random.randrange(60), 0
                    )
                    yield {
                        "sink": sink,
                        "batch_id": batch_id,
                        "topic": topic,
                        "partition_no": partition,
                        "start_offset": start_offset,
                        "end_offset": max(start_offset, base_offset)
                        + self.one_of(-2, 0, 1, 5, 16, 33),
                        "started_at": START,
                        "committed_at": self.one_of(START, START, None),
                    }

    def repeat_and_shuffle(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 30
        self.random.shuffle(rows)
        return rows

    def tables(self):
        sizes = {CATALOG: 240, STOCK: 160, DRAFTS: 120, "007": 10, "no schema": 10}
        records = [
            position | self.raw_record(topic)
            for topic, size in sizes.items()
            for position in self.log(size)
        ]
        extras = [
            {
                "tags": self.one_of(None, [], ["t", "t"]),
                "view_count": self.one_of(None, n),
            }
            for n in range(60)
        ]
        return {
            "topic_records": self.repeat_and_shuffle(records),
            "change_events": self.repeat_and_shuffle(
                [position | self.stored_change() for position in self.log(300)]
            ),
            "schema_versions": schema_versions(),
            "source_rows": [
                self.row(key) for key in sorted(set(KEYS))[:-1] if key % 4 != 1
            ],
            "replica_rows": self.repeat_and_shuffle(
                [self.row(self.one_of(*KEYS, None, 900, 901)) for _ in range(50)]
            ),
            "replica_docs": [
                {
                    "doc_id": f"{self.random.getrandbits(96):024x}",
                    **self.row(self.one_of(*KEYS, None, 900)),
                    **extra,
                }
                for extra in extras
            ],
            "api_requests": self.random.sample(
                [self.request(index) for index in range(400)], 400
            ),
            "sink_checkpoints": list(self.checkpoints()),
        }


def schema_versions():
    columns = "subject", "version", "schema_id", "schema_text"
    return [
        dict(zip(columns, (*entry, json.dumps(schema) if schema else "{")))
        for *entry, schema in VERSIONS
    ]


def write_rows(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_folder(folder, tables):
    """Write one Parquet file per table to `folder`. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return folder
