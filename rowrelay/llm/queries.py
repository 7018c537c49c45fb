"""Ready-made jobs that run the operators on a data directory. Each takes `(spark, data_dir)` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.llm.corpus import read_documents, read_table
from rowrelay.llm.decontamination import find_contamination
from rowrelay.llm.near_duplicates import near_duplicate_components
from rowrelay.llm.packing import pack_documents
from rowrelay.llm.repeated_passages import remove_repeated_passages
from rowrelay.llm.secret_scan import PATTERN_KINDS, frequent_identifiers, scan_secrets
from rowrelay.llm.tokenizer import Tokenizer
from rowrelay.llm.toxicity import fit_on_documents, score_toxicity
from rowrelay.llm.training_order import write_training_shards
from rowrelay.storage import new_folder

# End-of-document token id in packed sequences.
PACKED_END_ID = 1
TOXICITY_THRESHOLD = 0.5

_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row's `doc_id` falls in the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_documents(spark, data_dir)
    return scan_secrets(docs, frequent_identifiers(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all documents as binary shards in the training order seeded by `key`, and list the sequences."""
    tokenizer = Tokenizer(spark)
    output_dir = output or new_folder(spark, "training-shards")
    return write_training_shards(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer,
        tokenizer.end_of_text,
        key,
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, with a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and list each piece's position and token id checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        Tokenizer(spark, plain_specials=False),
        PACKED_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split, and return every document's score and toxic spans."""
    docs = read_documents(spark, data_dir)
    model = fit_on_documents(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, and flag the document to keep in each group."""
    return near_duplicate_components(read_documents(spark, data_dir))
