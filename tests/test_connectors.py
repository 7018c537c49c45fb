"""Connector tests that need no server: embedded Derby, a file-backed MongoDB fake and stubbed HTTP responses.

All addresses and credentials here are dummy test values.
"""

import io
import json
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from rowrelay.cli import main
from rowrelay.model import CHANGE_EVENT, ROW, TOPIC_RECORD
from rowrelay.plans import replication
from rowrelay.plans.common import CATALOG, STOCK, stored_topics
from rowrelay.sinks.jdbc import Database, JdbcTable
from rowrelay.sinks.mongo import Collection, MongoReplica
from rowrelay.sinks.replicas import RowReplica
from rowrelay.sources import registry
from rowrelay.sources.topics import KAFKA_COLUMNS, KafkaTopics
from rowrelay.storage import create_empty_df
from rowrelay.streaming.deployment import Deployment, MongoTarget, SqlTarget
from rowrelay.streaming.landing import ChangeTable
from rowrelay.streaming.replication import Replication
from tests.support import logs
from tests.support.data import assert_same_rows
from tests.support.expected import expected_rows
from tests.support.sequential import (
    filter_complete_changes,
    replay_collection,
    replay_keyed,
)

ROW_COLUMNS = '"id" BIGINT, "name" VARCHAR(200), "kategory" VARCHAR(200)'


class DerbyDatabase:
    def __init__(self, spark):
        self.spark = spark
        self.database = Database(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
        )
        self.connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.database.url
        )

    def create(self, table_name, columns=ROW_COLUMNS, rows=()):
        self.connection.createStatement().executeUpdate(
            f"CREATE TABLE {table_name} ({columns})"
        )
        for row in rows:
            insert = self.connection.prepareStatement(
                f"INSERT INTO {table_name} VALUES ({', '.join('?' * len(row))})"
            )
            for index, value in enumerate(row.values(), 1):
                insert.setObject(index, value)
            insert.executeUpdate()

    def table_names(self):
        tables_df = self.spark.read.jdbc(self.database.url, "SYS.SYSTABLES").filter(
            "tabletype = 'T'"
        )
        return {row.TABLENAME for row in tables_df.collect()}


class FakeMongo:
    def __init__(self, path, documents):
        self.path = path
        self.collection = Collection(str(path), "shop", "catalog", connections=2)
        path.write_text(
            json.dumps(
                [document | {"_id": document["doc_id"]} for document in documents]
            )
        )

    def documents(self):
        """Return the documents sorted by `_id`, with missing fields set to None."""
        sorted_docs = sorted(
            json.loads(self.path.read_text()), key=lambda document: document.pop("_id")
        )
        return [
            dict.fromkeys(["doc_id", "tags", "view_count"]) | document
            for document in sorted_docs
        ]


@pytest.fixture
def derby(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return DerbyDatabase(spark)


@pytest.fixture
def mongo(spark, dirty, tmp_path):
    for module in (Path(__file__).parent / "support" / "fake_mongo").glob("*.py"):
        spark.sparkContext.addPyFile(str(module))
    return FakeMongo(tmp_path / "collection.json", dirty.table("replica_docs"))


def test_replicates_three_routes_to_sql_and_mongodb(spark, dirty, derby, mongo):
    for table_name in ('"catalog"', '"dbo"."stock"'):
        derby.create(table_name, rows=dirty.table("replica_rows"))
    summary_df = replication.replicate_live_systems(
        spark,
        dirty.path,
        postgres=derby.database,
        sql_server=derby.database,
        mongodb=mongo.collection,
    )
    routes = zip(
        expected_rows("replicate_live_systems", dirty), ["sql", "sql", "mongodb"]
    )
    assert_same_rows(
        summary_df, [route | {"target": target_type} for route, target_type in routes]
    )
    assert_same_rows(
        JdbcTable(spark, derby.database, "catalog").read(),
        expected_rows("replicate_sql_keep_key", dirty),
    )
    stock_table = JdbcTable(spark, derby.database, "stock", db_schema="dbo")
    assert_same_rows(stock_table.read(), expected_rows("replicate_sql_rekey", dirty))
    assert mongo.documents() == replay_collection(
        dirty.table("replica_docs"),
        filter_complete_changes(dirty.topic_changes(CATALOG)),
    )
    assert derby.table_names() == {"catalog", "stock", "rowrelay_commits"}


def test_sql_batch_commit_is_atomic_and_idempotent(spark, derby):
    derby.create(
        '"odd ""name"""', ROW_COLUMNS + ', CHECK ("id" < 100)', logs.rows("1:a, 2:b")
    )
    replica = RowReplica(JdbcTable(spark, derby.database, 'odd "name"'), ROW)
    with pytest.raises(Py4JJavaError, match="check constraint"):
        replica.apply(0, logs.changes(spark, "d 1, c 100:too large"))
    assert replica.last_batch() is None
    assert_same_rows(replica.table.read(), logs.rows("1:a, 2:b"))

    for _ in range(2):
        replica.apply(0, logs.changes(spark, "d 1, c 2:'); DROP TABLE x; --, u 3>3:c"))
    assert_same_rows(replica.table.read(), logs.rows("2:b, 2:'); DROP TABLE x; --"))


def test_updates_preserve_child_rows_and_inserts_use_defaults(spark, dirty, derby):
    documents = dirty.table("replica_docs")
    extra_columns = '"origin_doc_id" VARCHAR(24) UNIQUE, "view_count" BIGINT DEFAULT 0'
    parent_rows = (
        {name: row[name] for name in (*ROW.names, "doc_id", "view_count")}
        for row in documents
    )
    derby.create('"stock"', f"{ROW_COLUMNS}, {extra_columns}", parent_rows)
    derby.connection.createStatement().execute(
        'ALTER TABLE "stock" ADD "next_id" BIGINT GENERATED ALWAYS AS ("id" + 1)'
    )
    fk_ddl = '"origin_doc_id" VARCHAR(24) REFERENCES "stock" ("origin_doc_id") ON DELETE CASCADE'
    derby.create(
        '"stock_tags"',
        fk_ddl,
        ({"parent": row["doc_id"]} for row in documents for _ in row["tags"] or []),
    )
    result_df = replication.replicate_sql_in_place(
        spark, dirty.path, database=derby.database
    )
    assert_same_rows(result_df, expected_rows("replicate_sql_in_place", dirty))
    assert (
        JdbcTable(spark, derby.database, "stock").read().rdd.getNumPartitions()
        == derby.database.connections
    )


def test_primary_key_swap_is_applied_as_update(spark, derby):
    rows = [row | {"note": f"was {row['id']}"} for row in logs.rows("1:a, 2:b, 3:c")]
    derby.create(
        '"t"',
        f'{ROW_COLUMNS}, "note" VARCHAR(9) DEFAULT \'new\', PRIMARY KEY ("id")',
        rows,
    )
    replica = RowReplica(
        JdbcTable(spark, derby.database, "t"), ROW, rekey=True, on_duplicate="replace"
    )
    replica.apply(0, logs.changes(spark, "u 1>9:a, u 2>1:b, u 9>2:x, u 3>3:y, c 4:z"))
    result_df = replica.table.read().select("id", "name", "note")
    assert sorted(result_df.collect()) == [
        (1, "b", "was 2"),
        (2, "x", "was 1"),
        (3, "y", "was 3"),
        (4, "z", "new"),
    ]


@pytest.mark.parametrize("rekey", [False, True])
def test_table_with_primary_key_matches_sequential_replay(spark, dirty, derby, rekey):
    derby.create(
        '"t"', ROW_COLUMNS + ', PRIMARY KEY ("id")', dirty.table("source_rows")
    )
    replica = RowReplica(
        JdbcTable(spark, derby.database, "t"), ROW, rekey=rekey, on_duplicate="replace"
    )
    log = filter_complete_changes(dirty.changes)[:60]
    replica.apply(0, logs.create_df(spark, log, CHANGE_EVENT))
    assert_same_rows(
        replica.table.read(), replay_keyed(dirty.table("source_rows"), log, rekey)
    )


def test_flattened_changes_are_appended_to_sql_table_exactly_once(
    spark, derby, tmp_path
):
    derby.create(
        '"changes"', '"offset_no" BIGINT, "op" VARCHAR(9), "after_name" VARCHAR(9)'
    )
    job = ChangeTable(
        spark,
        str(tmp_path),
        copy_to=JdbcTable(spark, derby.database, "changes", keys=()),
    )
    for batch_id, log in [(0, "c 1:a"), (0, "c 1:a"), (1, "c 1:a, d 1")]:
        job.process(job.prepare(logs.changes(spark, log)), batch_id)
    assert sorted(job.copy_to.read().collect()) == [(0, "c", "a"), (1, "d", None)]


def test_mongo_batch_is_idempotent(spark, dirty, mongo, tmp_path):
    replica = MongoReplica(spark, mongo.collection, str(tmp_path / "plans"), ROW)
    log = filter_complete_changes(dirty.changes)
    for batch_id, batch in [(0, log[:90]), (0, log[:90]), (1, log[90:]), (1, log[90:])]:
        replica.apply(batch_id, logs.create_df(spark, batch, CHANGE_EVENT))
    assert mongo.documents() == replay_collection(dirty.table("replica_docs"), log)


def test_mongo_batch_that_fails_after_planning_is_retried_on_restart(
    spark, dirty, mongo, tmp_path
):
    def fail(*_):
        raise OSError("simulated failure")

    def create_job():
        replica = MongoReplica(spark, mongo.collection, str(tmp_path / "plans"), ROW)
        return Replication(spark, str(tmp_path / "state"), replica)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="simulated failure"
    ):
        patch.setattr(type(spark.range(0)), "foreachPartition", fail)
        job = create_job()
        job.process(job.prepare(logs.changes(spark, "c 1:a")), 0)
    create_job().catch_up()
    assert mongo.documents() == replay_collection(
        dirty.table("replica_docs"), logs.log("c 1:a")
    )


@pytest.mark.parametrize(
    "reader, method", [(DataFrameReader, "scan"), (DataStreamReader, "stream")]
)
def test_kafka_reader_receives_expected_options(spark, monkeypatch, reader, method):
    captured_options = {}
    monkeypatch.setattr(
        reader,
        "options",
        lambda self, **options: captured_options.update(options) or self,
    )
    monkeypatch.setattr(
        reader,
        "load",
        lambda self: create_empty_df(spark, TOPIC_RECORD).toDF(*KAFKA_COLUMNS),
    )
    read_topic = getattr(
        KafkaTopics("broker.invalid:9092", options={"kafka.security.protocol": "SSL"}),
        method,
    )

    assert read_topic(spark, CATALOG).columns == TOPIC_RECORD.names
    assert captured_options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": CATALOG,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    read_topic(spark, CATALOG, {0: 7})
    assert json.loads(captured_options["startingOffsets"]) == {CATALOG: {"0": 7}}


def test_stored_topic_is_read_from_starting_offsets(spark, dirty):
    offsets = {0: 30, 10: 2**32}
    stock_records = (
        record for record in dirty.table("topic_records") if record["topic"] == STOCK
    )
    expected = [
        record
        for record in stock_records
        if record["offset_no"] >= offsets.get(record["partition_no"], 0)
    ]
    assert_same_rows(stored_topics(dirty.path).scan(spark, STOCK, offsets), expected)


def test_fetches_schema_versions_from_registry(spark, monkeypatch):
    entry = {"subject": "a/b-value", "version": 3, "id": 41, "schema": "{}"}
    responses = {
        "": ["a/b-value", "other-value"],
        "/a%2Fb-value/versions": [3],
        "/a%2Fb-value/versions/3": entry,
    }

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up"
        return io.StringIO(
            json.dumps(
                responses[
                    request.full_url.removeprefix("http://registry.invalid/subjects")
                ]
            )
        )

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    versions_df = registry.fetch_versions(
        spark, "http://registry.invalid/", ["a/b"], {"Authorization": "Bearer made-up"}
    )
    assert versions_df.collect() == [(41, "a/b-value", 3, "{}")]


def test_config_reads_secrets_from_environment(monkeypatch):
    monkeypatch.setenv("SHOP_PASSWORD", 'made "up"')
    database = {
        "url": "jdbc:sqlserver://db.invalid",
        "properties": {"password": "${SHOP_PASSWORD}"},
    }
    stock_target = {
        "database": database,
        "db_schema": "dbo",
        "table": "t",
        "rekey": True,
    }
    routes = [
        {"name": "stock", "topic": STOCK, "start": {"0": 7}, "sql": stock_target},
        {
            "name": "docs",
            "topic": CATALOG,
            "mongodb": {"uri": "mongodb://db.invalid", "database": "d", "name": "c"},
        },
    ]
    config = {
        "kafka": {"bootstrap_servers": "broker.invalid"},
        "registry": "http://r.invalid",
        "state": "s",
    }
    deployment = Deployment.from_json(json.dumps(config | {"routes": routes}))
    assert [route.start for route in deployment.routes] == [{0: 7}, None]
    assert deployment.source == KafkaTopics("broker.invalid")
    assert [route.target for route in deployment.routes] == [
        SqlTarget(
            Database(database["url"], {"password": 'made "up"'}), "t", "dbo", rekey=True
        ),
        MongoTarget(Collection("mongodb://db.invalid", "d", "c")),
    ]
    assert "made" not in repr(deployment)


def test_cli_commands_produce_expected_output(spark, dirty, tmp_path, capsys):
    config = {
        "stored": {"path": f"{dirty.path}/topic_records.parquet"},
        "registry": f"{dirty.path}/schema_versions.parquet",
        "state": str(tmp_path / "state"),
        "routes": [
            {
                "name": "copy",
                "topic": CATALOG,
                "load_snapshots": True,
                "parquet": {"on_duplicate": "replace"},
            }
        ],
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    commands = {
        "[day=2024-03-25]": ["list"],
        "made..up": ["inspect", str(tmp_path / "config.json"), CATALOG],
        "|copy ": ["replicate", str(tmp_path / "config.json")],
        "2024-03-12": [
            "run",
            "table_as_of",
            dirty.path,
            'days=["2024-03-12"]',
            "--result",
            str(tmp_path / "result"),
        ],
    }
    for expected_output, arguments in commands.items():
        main(arguments)
        assert expected_output in capsys.readouterr().out
    assert (tmp_path / "result" / "_SUCCESS").exists()


def test_cli_mirrors_all_topics(spark, dirty, tmp_path):
    config = {
        "stored": {"path": f"{dirty.path}/topic_records.parquet"},
        "state": str(tmp_path),
    }
    (tmp_path / "config.json").write_text(
        json.dumps(config | {"registry": f"{dirty.path}/schema_versions.parquet"})
    )
    main(["mirror", str(tmp_path / "config.json")])
    assert (tmp_path / "mirror" / "tables" / f"topic={STOCK}" / "0.snapshot").is_dir()


def test_cli_passes_database_config_to_job(spark, dirty, derby):
    derby.create('"shop"."stock"', rows=dirty.table("replica_rows"))
    database_json = json.dumps({"url": derby.database.url, "connections": 2})
    main(
        [
            "run",
            "replicate_sql_rekey",
            dirty.path,
            "db_schema=shop",
            f"database={database_json}",
        ]
    )
    stock_table = JdbcTable(spark, derby.database, "stock", db_schema="shop")
    assert_same_rows(stock_table.read(), expected_rows("replicate_sql_rekey", dirty))
