"""Brute-force reference implementations for jobs whose expected results cannot be expressed in SQL."""

import json
from collections import defaultdict
from itertools import groupby, pairwise

from rowrelay.model import (
    DRAFT_ROW,
    ENVELOPE,
    SOURCE_POSITION_COLUMNS,
    POSITION_COLUMNS,
    RECORD_ID_COLUMNS,
)
from rowrelay.plans.common import CATALOG, DRAFTS, PRODUCTS, STOCK, equivalent_sql
from tests.support import avro
from tests.support.sequential import (
    ROW_COLUMNS,
    addressed,
    filter_complete_changes,
    find_connected_components,
    key_of,
    parse_body,
    parse_path_id,
    replay_collection,
    replay_keyed,
    replay_unkeyed,
    replay_requests,
)

EXPECTED = {}
IMAGES = ("before", "after")


def expects(function):
    EXPECTED[function.__name__] = function
    return function


def expected_rows(job_name, data):
    return (
        list(EXPECTED[job_name](data))
        if job_name in EXPECTED
        else data.sql(equivalent_sql(job_name))
    )


def select_fields(row, names):
    return {name: (row or {}).get(name) for name in names}


def flatten_envelope(envelope, fields=tuple(ENVELOPE.names)):
    columns = {}
    for field in fields:
        value = (envelope or {}).get(field)
        if field in ("op", "ts_ms"):
            columns[field] = value
        else:
            columns |= {
                f"{field}_{name}": item
                for name, item in select_fields(
                    value, ENVELOPE[field].dataType.names
                ).items()
            }
    return columns


def row_fields(schema_text):
    try:
        before_type = next(
            field["type"]
            for field in json.loads(schema_text)["fields"]
            if field["name"] == "before"
        )
    except (ValueError, StopIteration):
        return {}
    return {
        field["name"]: field
        for field in next(iter(avro.named_records(before_type).values()))["fields"]
    }


def decode_with_writer_schema(data):
    """Yield records that decode with their writer schema, projecting row images onto the widest row schema."""
    for record in data.records:
        version = data.writer(record)
        envelope = version and data.decoded(record, version)
        if envelope:
            latest_fields = row_fields(
                data.latest(record["topic"] + "-value")["schema_text"]
            )
            defaults = {
                name: field.get("default") for name, field in latest_fields.items()
            }
            images = {
                image: envelope[image]
                and select_fields(defaults | envelope[image], DRAFT_ROW.names)
                for image in IMAGES
            }
            yield record | envelope | images | {"writer_version": version["version"]}


@expects
def replicate_sql_keep_key(data):
    return replay_unkeyed(
        data.table("replica_rows"), filter_complete_changes(data.topic_changes(CATALOG))
    )


@expects
def replicate_sql_rekey(data):
    return replay_unkeyed(
        data.table("replica_rows"),
        filter_complete_changes(data.topic_changes(STOCK)),
        rekey=True,
    )


@expects
def replicate_sql_in_place(data):
    rows = replay_unkeyed(
        data.table("replica_docs"),
        filter_complete_changes(data.topic_changes(STOCK)),
        rekey=True,
    )
    for row in rows:
        replica_fields = {
            "origin_doc_id": row.get("doc_id"),
            "view_count": row.get("view_count", 0),
        }
        yield select_fields(row, ROW_COLUMNS) | replica_fields | {
            "child_rows": len(row.get("tags") or [])
        }


def nulls_first_sort_key(change, *source_fields):
    values = [
        *select_fields(change["source"], source_fields).values(),
        *select_fields(change, POSITION_COLUMNS).values(),
    ]
    return [
        (value is not None, value.encode() if isinstance(value, str) else value)
        for value in values
    ]


@expects
def stream_joined_view(data):
    catalog, stock = (
        {row["id"]: row for row in data.table("source_rows")} for _ in range(2)
    )
    for topic, table in [(CATALOG, catalog), (STOCK, stock)]:
        for change in sorted(
            filter_complete_changes(data.topic_changes(topic)),
            key=lambda change: nulls_first_sort_key(change, *SOURCE_POSITION_COLUMNS),
        ):
            if change["op"] != "c":
                table.pop(change["before"]["id"], None)
            if change["op"] != "d":
                table[change["after"]["id"]] = change["after"]
    for key, row in catalog.items():
        stock_fields = {
            f"stock_{name}": value
            for name, value in select_fields(stock.get(key), ROW_COLUMNS[1:]).items()
        }
        yield row | {"has_stock": key in stock} | stock_fields


@expects
def erase_deleted_history(data):
    next_is_erased = {}
    for change in sorted(
        data.changes,
        key=lambda change: nulls_first_sort_key(
            change, "ts_ms", *SOURCE_POSITION_COLUMNS
        ),
        reverse=True,
    ):
        old_key, new_key = map(key_of, (change["before"], change["after"]))
        erased = change["op"] == "d" or next_is_erased.get(
            old_key if new_key is None else new_key, False
        )
        if change["op"] in ("u", "d") and old_key is not None:
            next_is_erased[old_key] = erased
        images = {
            image: select_fields(
                change[image], ROW_COLUMNS[:1] if erased else ROW_COLUMNS
            )
            for image in IMAGES
        }
        yield select_fields(change, [*POSITION_COLUMNS, "op"]) | {
            "erased": erased
        } | flatten_envelope(images, IMAGES)


@expects
def land_all_topics(data):
    for (topic, partition), records in groupby(
        data.records, lambda record: (record["topic"], record["partition_no"])
    ):
        blocked = not row_fields(data.latest(f"{topic}-value")["schema_text"] or "")
        consumed_records = [] if blocked else list(records)
        yield {
            "topic": topic,
            "partition_no": partition,
            "blocked": blocked,
            "next_offset": (
                consumed_records[-1]["offset_no"] + 1 if consumed_records else None
            ),
            "changes": sum(
                bool((data.decoded(record) or {}).get("op"))
                for record in consumed_records
            ),
        }


@expects
def replicate_documents(data):
    documents = replay_collection(
        data.table("replica_docs"), filter_complete_changes(data.topic_changes(CATALOG))
    )
    return [
        {"origin_doc_id": document.pop("doc_id"), **document} for document in documents
    ]


@expects
def fan_out_replication(data):
    replicas = {
        "sql": replicate_sql_keep_key(data),
        "documents": replicate_documents(data),
    }
    return [
        {"sink": sink, **select_fields(row, ROW_COLUMNS)}
        for sink, rows in replicas.items()
        for row in rows
    ]


@expects
def replicate_live_systems(data):
    for route, topic in {
        "sql_keep": CATALOG,
        "sql_rekey": STOCK,
        "documents": CATALOG,
    }.items():
        changes = [change for change in data.topic_changes(topic) if change["op"]]
        applied_count = len(filter_complete_changes(changes))
        write_count = sum(change["op"] in ("c", "u", "d") for change in changes)
        counts = {
            "applied": applied_count,
            "incomplete": write_count - applied_count,
            "skipped": len(changes) - write_count,
        }
        non_tombstones = [
            record
            for record in data.records
            if record["topic"] == topic and record["msg_value"] is not None
        ]
        counts["undecodable"] = sum(
            data.decoded(record) is None for record in non_tombstones
        )
        yield {
            "route": route,
            "topic": topic,
            "target": "parquet",
            "batches": min(sum(counts.values()), 1),
            **counts,
        }


@expects
def atomic_batch_commit(data):
    table = {row["id"]: row for row in data.table("source_rows")}
    for batch_date in sorted({change["msg_ts"].date() for change in data.changes}):
        batch = filter_complete_changes(
            change for change in data.changes if change["msg_ts"].date() == batch_date
        )
        previous_table, table = table, {
            row["id"]: row for row in replay_keyed(table.values(), batch)
        }
        yield {
            "batch_date": batch_date,
            "row_count": len(table),
            "added": len(table.keys() - previous_table.keys()),
            "removed": len(previous_table.keys() - table.keys()),
            "changed": sum(
                previous_table[key] != table[key]
                for key in previous_table.keys() & table.keys()
            ),
        }


@expects
def mirror_all_topics(data):
    rows = {}
    for change in filter_complete_changes(decode_with_writer_schema(data), "crud"):
        if change["op"] in "ud":
            rows.pop((change["topic"], change["before"]["id"]), None)
        if change["op"] != "d":
            rows[change["topic"], change["after"]["id"]] = {
                "topic": change["topic"],
                **change["after"],
            }
    return rows.values()


@expects
def append_changes_to_table(data):
    return [
        select_fields(change, POSITION_COLUMNS) | flatten_envelope(change)
        for change in data.topic_changes(CATALOG)
        if change["op"]
    ]


@expects
def split_topic_by_operation(data):
    branch_by_op = {"c": "creates", "u": "updates", "d": "deletes"}
    for change in data.topic_changes(DRAFTS):
        if change["op"] in branch_by_op:
            yield {"branch": branch_by_op[change["op"]]} | select_fields(
                change, POSITION_COLUMNS
            ) | flatten_envelope(change, [*IMAGES, "ts_ms"])


@expects
def decode_envelopes(data):
    for record in data.records:
        envelope = data.decoded(record)
        status = (
            "tombstone"
            if record["msg_value"] is None
            else "decoded" if envelope else "undecodable"
        )
        yield select_fields(record, RECORD_ID_COLUMNS) | {
            "status": status
        } | flatten_envelope(envelope)


@expects
def decode_by_writer_schema(data):
    for change in decode_with_writer_schema(data):
        row = select_fields(change["after"] or change["before"], DRAFT_ROW.names)
        yield select_fields(change, [*RECORD_ID_COLUMNS, "writer_version", "op"]) | row


@expects
def decode_message_keys(data):
    for record in data.records:
        key_schema = data.latest(record["topic"] + "-key")["schema_text"]
        key_id = key_of(avro.decode(key_schema, (record["msg_key"] or b"")[5:]))
        envelope = data.decoded(record)
        row_id = key_of(envelope and (envelope["after"] or envelope["before"]))
        checks = {
            "no_key": record["msg_key"] is None,
            "bad_key": key_id is None,
            "no_row": row_id is None,
        }
        status = next(
            (name for name, failed in checks.items() if failed),
            "ok" if key_id == row_id else "mismatch",
        )
        yield select_fields(record, RECORD_ID_COLUMNS) | {
            "key_id": key_id,
            "row_id": row_id,
            "status": status,
        }


@expects
def quarantine_bad_records(data):
    def get_quarantine_reason(record):
        if len(record["msg_value"]) < 5:
            return "short_frame"
        if record["msg_value"][0]:
            return "bad_magic"
        if not data.writer(record):
            return "unknown_schema"
        envelope = data.decoded(record, data.writer(record))
        if not envelope:
            return "undecodable"
        if envelope["op"] not in list("crud"):
            return "unknown_op"
        return None if filter_complete_changes([envelope], "crud") else "missing_image"

    for record in data.records:
        if record["msg_value"] is not None and get_quarantine_reason(record):
            yield select_fields(record, RECORD_ID_COLUMNS) | {
                "reason": get_quarantine_reason(record),
                "value_hex": record["msg_value"].hex().upper(),
            }


@expects
def republish_changes(data):
    def encode_frame_hex(subject_suffix, value):
        version = data.latest(f"{PRODUCTS}-{subject_suffix}")
        try:
            return (
                avro.encode_frame(
                    version["schema_id"], json.loads(version["schema_text"]), value
                )
                .hex()
                .upper()
            )
        except ValueError:
            return None

    for change in data.changes:
        if value_hex := encode_frame_hex("value", change):
            key_hex = encode_frame_hex("key", change["after"] or change["before"] or {})
            yield select_fields(change, POSITION_COLUMNS) | {
                "key_hex": key_hex,
                "value_hex": value_hex,
            }


@expects
def unpaired_deletes(data):
    events_by_key = defaultdict(list)
    for record in data.records:
        if record["msg_key"] is not None:
            event_type = (
                "tombstone"
                if record["msg_value"] is None
                else (data.decoded(record) or {}).get("op")
            )
            events_by_key[
                record["topic"], record["partition_no"], record["msg_key"]
            ].append((event_type, record))
    for (_, _, key), events in events_by_key.items():
        for (event_type, record), (next_event_type, next_record) in pairwise(
            [(None, None), *events, (None, None)]
        ):
            if event_type == "d" and next_event_type != "tombstone":
                yield select_fields(record, RECORD_ID_COLUMNS) | {
                    "key_hex": key.hex().upper(),
                    "problem": "no_tombstone",
                }
            if event_type != "d" and next_event_type == "tombstone":
                yield select_fields(next_record, RECORD_ID_COLUMNS) | {
                    "key_hex": key.hex().upper(),
                    "problem": "no_delete",
                }


@expects
def schema_changes(data):
    def get_type_names(field):
        branches = field["type"] if isinstance(field["type"], list) else [field["type"]]
        return [
            branch if isinstance(branch, str) else branch["type"] for branch in branches
        ]

    for subject, versions in data.subjects.items():
        for old_version, new_version in pairwise(
            versions if subject.endswith("-value") else []
        ):
            old_fields, new_fields = row_fields(old_version["schema_text"]), row_fields(
                new_version["schema_text"]
            )
            for name in old_fields | new_fields:
                old_types, new_types = (
                    get_type_names(fields[name]) if name in fields else []
                    for fields in (old_fields, new_fields)
                )
                readable_types = {*new_types, *(["int"] if "long" in new_types else [])}
                if old_types != new_types:
                    yield {
                        "subject": subject,
                        "version": new_version["version"],
                        "field_name": name,
                        "kind": (
                            "retyped"
                            if old_types and new_types
                            else "added" if new_types else "removed"
                        ),
                        "old_type": "|".join(old_types) or None,
                        "new_type": "|".join(new_types) or None,
                        "breaking": (
                            bool(new_types and set(old_types) - readable_types)
                            if old_types
                            else "default" not in new_fields[name]
                        ),
                    }


@expects
def schema_misreads(data):
    def get_op_and_images(change):
        return change["op"], *(
            change[image] and select_fields(change[image], ROW_COLUMNS)
            for image in ("before", "after")
        )

    outcomes_by_version = defaultdict(list)
    for change in decode_with_writer_schema(data):
        decoded_with_latest = data.decoded(change)
        outcome = (
            "dropped"
            if not decoded_with_latest
            else (
                "misread"
                if get_op_and_images(decoded_with_latest) != get_op_and_images(change)
                else "same"
            )
        )
        outcomes_by_version[change["topic"], change["writer_version"]].append(outcome)
    for (topic, version), outcomes in outcomes_by_version.items():
        counts = {
            "records": len(outcomes),
            "dropped": outcomes.count("dropped"),
            "misread": outcomes.count("misread"),
        }
        yield {"topic": topic, "writer_version": version, **counts}


@expects
def batch_row_counts(data):
    ops_by_partition = defaultdict(list)
    for record in data.records:
        op = (data.decoded(record) or {}).get("op")
        ops_by_partition[record["topic"], record["partition_no"]].append(
            (record["offset_no"], op)
        )
    ops_by_batch = defaultdict(list)
    for row in data.table("sink_checkpoints"):
        partition_ops = ops_by_partition[row["topic"], row["partition_no"]]
        ops_by_batch[row["sink"], row["batch_id"]] += [
            op
            for offset, op in partition_ops
            if row["start_offset"] <= offset < row["end_offset"]
        ]
    for (sink, batch_id), ops in ops_by_batch.items():
        counts = {
            "creates": ops.count("c"),
            "updates": ops.count("u"),
            "deletes": ops.count("d"),
        }
        yield {
            "sink": sink,
            "batch_id": batch_id,
            "records": len(ops),
            "received": sum(map(bool, ops)),
            **counts,
        }


@expects
def apply_in_commit_order(data):
    first_by_position = {}
    for change in filter_complete_changes(data.changes):
        position = tuple(
            select_fields(
                change["source"], ["commit_lsn", "change_lsn", "event_serial_no"]
            ).values()
        )
        if None not in position:
            first_by_position.setdefault(position, change)
    return replay_keyed(
        data.table("source_rows"),
        [first_by_position[position] for position in sorted(first_by_position)],
        rekey=True,
    )


@expects
def apply_key_updates(data):
    rows = [row | {"origin_id": row["id"]} for row in data.table("replica_rows")]
    return replay_unkeyed(rows, filter_complete_changes(data.changes, "u"), rekey=True)


@expects
def merge_document_fields(data):
    return replay_collection(
        data.table("replica_docs"), filter_complete_changes(data.changes, "u")
    )


@expects
def soft_delete_replica(data):
    active_fields = {"is_deleted": False, "deleted_at": None}
    table = {row["id"]: row | active_fields for row in data.table("source_rows")}
    for change in filter_complete_changes(data.changes):
        key = addressed(change)
        if change["op"] == "c" or (key in table and not table[key]["is_deleted"]):
            soft_delete_fields = {"is_deleted": True, "deleted_at": change["msg_ts"]}
            table[key] = (
                table[key] | soft_delete_fields
                if change["op"] == "d"
                else change["after"] | active_fields | {"id": key}
            )
    return table.values()


@expects
def replay_conflicts(data):
    table = {row["id"]: row for row in data.table("source_rows")}
    for change in filter_complete_changes(data.changes):
        key = addressed(change)
        existing_row = table.pop(key, None)
        table.update(
            {
                key: row
                for row in replay_keyed(
                    [existing_row] if existing_row else [], [change]
                )
            }
        )
        if change["op"] == "c":
            conflict = existing_row and "duplicate_create"
        else:
            conflict = (
                "missing_row"
                if not existing_row
                else "stale_before" if existing_row != change["before"] else None
            )
        if conflict:
            existing_values = {
                f"held_{name}": value
                for name, value in select_fields(existing_row, ROW_COLUMNS[1:]).items()
            }
            yield select_fields(change, [*POSITION_COLUMNS, "op"]) | {
                "id": key,
                "conflict": conflict,
            } | existing_values


@expects
def key_lineage(data):
    keys = [row["id"] for row in data.table("source_rows")]
    rows = [
        {"origin_id": key, "final_id": key, "moves": 0, "is_deleted": False}
        for key in keys
    ]
    rows_by_key = {row["origin_id"]: [row] for row in rows}
    for change in filter_complete_changes(data.changes, "ud"):
        for row in rows_by_key.pop(addressed(change), []):
            if change["op"] == "d":
                row["is_deleted"] = True
            else:
                row["moves"] += row["final_id"] != change["after"]["id"]
                row["final_id"] = change["after"]["id"]
                rows_by_key.setdefault(row["final_id"], []).append(row)
    return rows


@expects
def independent_transaction_groups(data):
    changes = [
        change
        for change in filter_complete_changes(data.changes)
        if key_of(change["transaction"]) is not None
    ]
    changes.sort(key=lambda change: change["msg_ts"])
    for batch_date, batch in groupby(changes, lambda change: change["msg_ts"].date()):
        images_by_op = {"c": ["after"], "u": ["before", "after"], "d": ["before"]}
        edges = [
            (change["transaction"]["id"], change[image]["id"])
            for change in batch
            for image in images_by_op[change["op"]]
        ]
        components = find_connected_components(edges)
        for transaction_id in {transaction_id for transaction_id, _ in edges}:
            members = [
                node for node in components[transaction_id] if isinstance(node, str)
            ]
            group = {"group_id": min(members), "group_size": len(members)}
            yield {"batch_date": batch_date, "transaction_id": transaction_id, **group}


@expects
def replay_crud_requests(data):
    return replay_requests(data.table("source_rows"), data.requests)[0]


@expects
def answer_crud_requests(data):
    return replay_requests(data.table("source_rows"), data.requests)[1]


@expects
def changes_from_requests(data):
    table = {row["id"]: row for row in data.table("source_rows")}
    for response in answer_crud_requests(data):
        op = {"created": "c", "updated": "u", "deleted": "d"}.get(response["outcome"])
        before = table.get(response["id"])
        if op == "c" or (op and before):
            after = table[response["id"]] = (
                None if op == "d" else select_fields(response, ROW_COLUMNS)
            )
            images = flatten_envelope(
                {"before": before, "after": after}, ["before", "after"]
            )
            yield {"request_id": response["request_id"], "op": op, **images}


@expects
def insert_with_identity(data):
    created_rows = [
        response
        for response in answer_crud_requests(data)
        if response["outcome"] == "created"
    ]
    return [
        select_fields(row, [*ROW_COLUMNS, "request_id"])
        for row in data.table("source_rows") + created_rows
    ]


@expects
def update_by_key(data):
    table = {row["id"]: row | {"request_id": None} for row in data.table("source_rows")}
    for request in data.requests:
        key = parse_path_id(request)
        body = parse_body(request["body"])
        if request["http_method"] == "PUT" and body and key in table:
            table[key] = body | {"id": key, "request_id": request["request_id"]}
    return table.values()


@expects
def parse_json_records(data):
    for request in data.requests:
        if request["http_method"] in ("POST", "PUT"):
            body = parse_body(request["body"])
            yield {
                "request_id": request["request_id"],
                "accepted": body is not None,
                **select_fields(body, ROW_COLUMNS),
            }


@expects
def render_json_records(data):
    escapes = {code: f"\\u{code:04X}" for code in range(32)} | {
        ord(c): json.dumps(c)[1:-1] for c in '"\\\b\f\n\r\t'
    }
    for row in data.table("source_rows"):
        name, kategory = (
            "null" if row[name] is None else f'"{row[name].translate(escapes)}"'
            for name in ROW_COLUMNS[1:]
        )
        yield {
            "id": row["id"],
            "json_text": f'{{"id":{row["id"]},"name":{name},"kategory":{kategory}}}',
        }
