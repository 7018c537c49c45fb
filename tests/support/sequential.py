"""In-memory reference implementations that apply changes or requests sequentially."""

import json
import re
from collections import defaultdict

ROW_COLUMNS = ("id", "name", "kategory")


def key_of(image):
    return image["id"] if image else None


def filter_complete_changes(changes, ops="cud"):
    required_images = {
        "c": ["after"],
        "r": ["after"],
        "u": ["before", "after"],
        "d": ["before"],
    }
    return [
        change
        for change in changes
        if change["op"] in list(ops)
        and all(
            key_of(change[image]) is not None for image in required_images[change["op"]]
        )
    ]


def addressed(change):
    return key_of(change["before" if change["op"] in "ud" else "after"])


def replay_keyed(rows, changes, rekey=False):
    table = {row["id"]: row for row in rows}
    for change in changes:
        key, after = addressed(change), change["after"]
        if change["op"] in "cr":
            table[key] = after
        elif table.pop(key, None) and change["op"] == "u":
            row = after if rekey else after | {"id": key}
            table[row["id"]] = row
    return list(table.values())


def replay_unkeyed(rows, changes, rekey=False, first_only=False):
    """Apply each change to all rows with a matching key, or only to the first if `first_only` is set.

    The initial rows are ordered as given, followed by new rows in insertion order.
    """
    rows, indices_by_key = list(rows), defaultdict(set)
    for index, row in enumerate(rows):
        indices_by_key[row["id"]].add(index)
    for change in changes:
        key, after = addressed(change), change["after"]
        if change["op"] in "cr":
            indices_by_key[key].add(len(rows))
            rows.append(after)
            continue
        for index in sorted(indices_by_key[key])[: 1 if first_only else None]:
            indices_by_key[key].remove(index)
            rows[index] = (
                None
                if change["op"] == "d"
                else rows[index] | after | ({} if rekey else {"id": key})
            )
            if rows[index]:
                indices_by_key[rows[index]["id"]].add(index)
    return [row for row in rows if row]


def replay_collection(documents, changes, rekey=True):
    sorted_documents = sorted(
        documents, key=lambda document: document["doc_id"].encode()
    )
    defaults = dict.fromkeys(("doc_id", "tags", "view_count"))
    return [
        defaults | document
        for document in replay_unkeyed(
            sorted_documents, changes, rekey, first_only=True
        )
    ]


class JsonMembers(list):
    pass


def parse_body(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        members = json.loads(
            text or "", object_pairs_hook=JsonMembers, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(members, JsonMembers):
        return None
    fields = {name.encode().lower().decode(): value for name, value in members}
    record = {
        name: default if fields.get(name) is None else fields[name]
        for name, default in zip(ROW_COLUMNS, (0, "", ""))
    }
    has_valid_types = [type(value) for value in record.values()] == [int, str, str]
    return record if has_valid_types and -(2**63) <= record["id"] < 2**63 else None


def parse_path_id(request):
    match = re.fullmatch(r"/data/([0-9]{1,18})", request["url_path"])
    return int(match[1]) if match else None


def replay_requests(rows, requests):
    """Apply CRUD requests in order and return the final table rows and the response to each request."""
    table = {row["id"]: row for row in rows}
    last_id, responses = max(table, default=0), []
    for request in requests:
        method = request["http_method"]
        key = parse_path_id(request)
        body = parse_body(request["body"])
        is_create = (method, request["url_path"]) == ("POST", "/data")
        if not is_create and (key is None or method not in ("GET", "PUT", "DELETE")):
            outcome, row = "unrouted", {}
        elif method in ("POST", "PUT") and not body:
            outcome, row = "bad_body", {}
        elif is_create:
            last_id += 1
            outcome, row = "created", table.setdefault(last_id, body | {"id": last_id})
        elif method == "PUT":
            outcome, row = "updated", body | {"id": key}
            table.update({key: row} if key in table else {})
        elif method == "DELETE":
            outcome, row = "deleted", {"id": key}
            table.pop(key, None)
        else:
            outcome, row = (
                ("found", table[key]) if key in table else ("missing", {"id": key})
            )
        responses.append(
            {
                "request_id": request["request_id"],
                "outcome": outcome,
                **dict.fromkeys(ROW_COLUMNS),
                **row,
            }
        )
    return list(table.values()), responses


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
