"""Test request body parsing and ID generation. The malformed bodies are synthetic test data."""

import json
from random import Random

from rowrelay.model import ROW
from rowrelay.operators.crud import parse_json_records
from rowrelay.plans import crud
from tests.support import awkward, logs
from tests.support.data import assert_same_rows, rows_of
from tests.support.expected import expected_rows
from tests.support.sequential import parse_body

JSON_FRAGMENTS = [
    *'{}[]",:\\ \n$0-1.e',
    "null",
    '"id"',
    '"name":',
    '"NAME":"',
    "\\u00",
    ',{"end":0}]}',
    "/**/",
    "﻿",
    "é",
]


def test_parsing_fuzzed_bodies_matches_strict_parser(spark):
    rng = Random(11)
    typical_bodies = [
        '{"id": 12, "name": "a\\"b", "kategory": null, "x": [1]}',
        '{"name":"a","id":-120,"name":"\\u00e9"}',
    ]
    seed_bodies = [body for body in awkward.BODIES if body] + typical_bodies * 10
    bodies = {
        *awkward.BODIES,
        '{"name": "' + "\\n" * 100_000 + '"}',
        "{" + '"id": 1,' * 50_000 + '"id": null}',
    }
    for body in rng.choices(seed_bodies, k=25_000):
        index = rng.randrange(len(body) + 1)
        fragment = "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(3)))
        bodies.add(body[:index] + fragment + body[index + rng.randrange(3) :])
    bodies_df = spark.createDataFrame(
        [(body, body) for body in bodies], "text STRING, body STRING"
    )
    expected = [{"text": body, "record": parse_body(body)} for body in bodies]
    assert_same_rows(parse_json_records(bodies_df, "body", ROW), expected)


def write_request_folder(folder, source_rows, *request_lines):
    requests = [
        {
            "request_id": request_id,
            "received_at": awkward.START,
            "http_method": method,
            "url_path": path,
            "body": "{}",
        }
        for request_id, (method, path) in enumerate(map(str.split, request_lines))
    ]
    return str(
        awkward.write_folder(
            folder, {"source_rows": source_rows, "api_requests": requests}
        )
    )


def test_deleted_row_id_is_not_reused_by_next_run(spark, tmp_path):
    first_dir = write_request_folder(
        tmp_path / "first", logs.rows("4:a"), "POST /data", "DELETE /data/5"
    )
    rows = rows_of(
        crud.replay_crud_requests(spark, first_dir, output=str(tmp_path / "out"))
    )
    second_dir = write_request_folder(tmp_path / "second", rows, "POST /data")
    for job in (crud.replay_crud_requests, crud.insert_with_identity):
        assert sorted(
            row.id
            for row in job(spark, second_dir, previous=str(tmp_path / "out")).collect()
        ) == [4, 6]


def test_ids_start_at_one_in_an_empty_table(spark, tmp_path):
    data_dir = write_request_folder(
        tmp_path, [], "GET /data/1", "POST /data", "GET /data/01"
    )
    responses = (
        crud.answer_crud_requests(spark, data_dir).orderBy("request_id").collect()
    )
    assert [(row.outcome, row.id) for row in responses] == [
        ("missing", 1),
        ("created", 1),
        ("found", 1),
    ]


def test_rejections_and_responses_are_written(spark, dirty, tmp_path):
    responses = expected_rows("answer_crud_requests", dirty)
    crud.replay_crud_requests(spark, dirty.path, str(tmp_path / "replay"))
    rejected = {
        r["request_id"]: r["outcome"]
        for r in responses
        if r["outcome"] in ("unrouted", "bad_body")
    }
    assert (
        dict(spark.read.parquet(str(tmp_path / "replay/rejected")).collect())
        == rejected
    )

    crud.answer_crud_requests(spark, dirty.path, str(tmp_path / "answers"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "answers" / "answers"))
        .filter("response IS NOT NULL")
        .collect()
    )
    assert {row.request_id: json.loads(row.response) for row in written_rows} == {
        response["request_id"]: {name: response[name] for name in ROW.names}
        for response in responses
        if response["outcome"] in ("created", "found", "updated")
    }


def test_json_lines_export_round_trips(spark, dirty, tmp_path):
    crud.render_json_records(spark, dirty.path, str(tmp_path / "json"))
    exported_rows = [
        json.loads(row.value)
        for row in spark.read.text(str(tmp_path / "json")).collect()
    ]
    assert sorted(exported_rows, key=lambda row: row["id"]) == dirty.table(
        "source_rows"
    )
