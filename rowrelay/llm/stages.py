"""Pipeline stages that wrap the operators. Each takes `(spark, docs, data_dir)` and returns the next stage's `docs`.

Every stage except `pack` preserves its input columns, including extra ones. Empty input produces empty output.

The stages share long-lived executors whose heap eventually reaches its maximum, so they keep Python worker memory low.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.llm.corpus import broadcast_if_small, deduplicate_by_id, read_table
from rowrelay.llm.decontamination import find_contamination
from rowrelay.llm.near_duplicates import near_duplicate_components
from rowrelay.llm.packing import pack_documents
from rowrelay.llm.queries import PACKED_END_ID, TOXICITY_THRESHOLD, is_held_out
from rowrelay.llm.secret_scan import frequent_identifiers, redacted
from rowrelay.llm.tokenizer import Tokenizer
from rowrelay.llm.toxicity import fit_on_documents, toxic_spans
from rowrelay.storage import new_folder, scratch_scope, stage_and_count, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_CACHE_SIZE = 250_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows scored as toxic by a model trained on the labelled documents in `data_dir`. Null texts are kept."""
    _set_default_arrow_batch_size(spark)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    model = fit_on_documents(read_table(spark, data_dir, "documents"), labels)
    return docs.filter(toxic_spans("text", model)["score"] < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Apply `deduplicate_by_id`, then keep the smallest id in each near-duplicate group. All blank texts are kept."""
    _set_default_arrow_batch_size(spark)
    unique_docs = deduplicate_by_id(docs)
    return _exclude_documents(
        unique_docs, near_duplicate_components(unique_docs).filter(~F.col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply `deduplicate_by_id`, then drop the documents that contain an item from the benchmark in `data_dir`."""
    unique_docs = deduplicate_by_id(docs)
    return _exclude_documents(
        unique_docs,
        find_contamination(unique_docs, read_table(spark, data_dir, "benchmark")),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact every secret and update `n_chars` if present. All rows are kept; those without secrets are unchanged."""
    _set_default_arrow_batch_size(spark)
    cleaned = docs.select(
        F.struct("*").alias("row"),
        redacted("text", frequent_identifiers(docs)).alias("text"),
    )
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length("text").cast(docs.schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return cleaned.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into training sequences and return the pieces from `pack_documents`, including token ids."""
    _set_default_arrow_batch_size(spark)
    tokenizer = Tokenizer(
        spark, plain_specials=False, remembered_words=_WORD_CACHE_SIZE
    )
    return pack_documents(docs, tokenizer, PACKED_END_ID)


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
) -> DataFrame:
    """Run named stages in order. Each result is written to a new Parquet table under `output` for the next to read."""
    output_dir = output or new_folder(spark, "pipeline")
    for stage_number, (name, stage_fn) in enumerate(stages, 1):
        with scratch_scope(spark):
            docs = write_table(
                stage_fn(spark, docs, data_dir), f"{output_dir}/{stage_number}-{name}"
            )
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB unless the session sets its own limit. Each batch is held twice, off-heap."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "1m")
    )


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(*stage_and_count(rejected.select("doc_id")))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
