"""Tests for the built-in jobs: parity with reference SQL, pipeline stages and performance-critical query plans."""

import re
import subprocess
import sys
from importlib.resources import files

import duckdb
import pytest
from pyspark import cloudpickle

from corpus_pipeline import STAGES
from rowrelay.llm import (
    chat,
    packing,
    queries,
    repeated_passages,
    secret_scan,
    stages,
    toxicity,
    training_order,
)
from rowrelay.llm.corpus import read_documents, read_table
from rowrelay.llm.decontamination import CONTAINMENT_SQL
from rowrelay.llm.near_duplicates import COMPONENTS_SQL
from rowrelay.llm.simhash import fingerprint_documents
from tests.conftest import configured
from tests.llm.support import (
    LARGE_CORPUS_SETTINGS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
)
from tests.support.data import assert_same_rows, rows_of
from tests.test_plans import executed_plan
from tests.test_recovery import losing_shuffle_output
from tests.test_shipping import LOAD_WITHOUT_PACKAGE


@pytest.mark.parametrize(
    "job, query",
    [
        (queries.benchmark_leaks, CONTAINMENT_SQL),
        (queries.near_duplicate_groups, COMPONENTS_SQL),
        (queries.repeated_passage_report, repeated_passages.KEPT_WORDS_SQL),
    ],
    ids=["leaks", "near duplicates", "passages"],
)
def test_job_matches_reference_sql(spark, sample, job, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample.path}/{name}.parquet'"
            )
        expected = connection.sql(query).to_arrow_table().to_pylist()
    assert expected
    assert_same_rows(job(spark, sample.path), expected)


@pytest.mark.parametrize(
    "job, columns",
    [
        (
            queries.secret_report,
            "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
        ),
        (
            queries.packed_pieces,
            "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,"
            "doc_tokens:bigint,sequence_id:bigint,offset:bigint",
        ),
        (
            queries.toxicity_scores,
            "doc_id:bigint,held_out:boolean,score:double,predicted:int",
        ),
        (
            queries.training_shards,
            "slot:bigint,sequence_no:bigint,shard:bigint,byte_offset:bigint,n_tokens:bigint",
        ),
    ],
    ids=["secrets", "packing", "toxicity", "shards"],
)
def test_job_returns_expected_schema(spark, sample, job, columns):
    result = job(spark, sample.path)
    assert result.schema.simpleString().startswith(f"struct<{columns}") and rows_of(
        result
    )


def test_each_stage_processes_previous_stage_output(
    spark, medium_sample, encode, tmp_path
):
    generator = TextGenerator(11)
    benchmark_text = read_table(spark, medium_sample.path, "benchmark").first().text
    original = generator.prose(3000)
    # The insults and the password are synthetic test data.
    injected_docs = {
        100: f"{original} " + "idiot moron trash " * 30,
        101: original,
        102: generator.edited(original, 5),
        103: f"{generator.prose(500)} {benchmark_text}",
        104: "my password: aaaabbbbcccc1 is safe",
    }
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), *injected_docs, 101, None]
    texts = [*EDGE_CASE_TEXTS, *injected_docs.values(), original, "no id"]
    docs = documents(spark, texts, doc_ids).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    result = stages.run_stages(spark, docs, medium_sample.path, STAGES, str(tmp_path))

    stage_outputs = [
        spark.read.parquet(str(path)) for path in sorted(tmp_path.iterdir())[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    dropped_ids = [
        set(doc_ids) - {row.doc_id for row in df.collect()} for df in stage_outputs
    ]
    assert dropped_ids == [
        {100},
        {100, 102, 4, None},
        {100, 102, 4, None, 103},
        {100, 102, 4, None, 103},
    ]
    expected_texts = {
        doc_id: text
        for doc_id, text in zip(doc_ids, texts)
        if doc_id not in dropped_ids[-1]
    } | {104: "my [REDACTED] is safe"}
    expected = [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        for doc_id, text in expected_texts.items()
    ]
    assert_same_rows(stage_outputs[-1].select("doc_id", "text", "n_chars"), expected)
    token_counts = dict(result.groupBy("doc_id").sum("length").collect())
    assert token_counts.keys() == expected_texts.keys()
    assert all(
        token_counts[doc_id] == len(encode(expected_texts[doc_id])) + 1
        for doc_id in (0, 101, 104)
    )


def test_readme_example_runs(spark, sample, tmp_path):
    readme = (files("rowrelay.llm") / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "data_dir": sample.path, "output": str(tmp_path)}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert len(namespace["resumed"]) == 2048


def test_all_stages_handle_empty_input(spark, sample):
    assert (
        stages.run_stages(spark, documents(spark, []), sample.path, STAGES).count() == 0
    )


@pytest.mark.parametrize(
    "job",
    [queries.training_shards, queries.packed_pieces, queries.repeated_passage_report],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample, job):
    with losing_shuffle_output(spark):
        recovered_rows = rows_of(job(spark, sample.path))
    assert_same_rows(job(spark, sample.path), recovered_rows)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_native_operators_avoid_python_udfs_and_cross_joins(spark, sample):
    for result in (
        queries.benchmark_leaks(spark, sample.path),
        fingerprint_documents(read_documents(spark, sample.path)),
    ):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(result)
        )


def test_passage_removal_shuffles_texts_once(spark, sample):
    with configured(spark, LARGE_CORPUS_SETTINGS):
        plan = executed_plan(
            repeated_passages.remove_repeated_passages(
                read_table(spark, sample.path, "documents")
            )
        )
    assert plan.count("documents.parquet") == 1


def test_executor_code_unpickles_without_package_installed():
    executor_code = [
        chat.ChatCodec,
        packing.FirstFit,
        repeated_passages._find_repeated_spans,
        secret_scan._Scanner,
        toxicity._tag_texts,
    ]
    pickled = cloudpickle.dumps(
        [
            *executor_code,
            packing.Tokenizer,
            training_order._split_at_sequence_boundaries,
            training_order._write_shard,
        ]
    )
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_PACKAGE],
        input=pickled,
        check=True,
        timeout=120,
    )
