"""Jobs that reconcile replicas with their source and repair them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.operators import reconcile
from rowrelay.operators.labels import predict_labels, train_rules
from rowrelay.plans.common import output_folder
from rowrelay.sources.tables import read_table
from rowrelay.storage import write_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids of missing, orphaned, duplicated or mismatched rows in the SQL replica."""
    return reconcile.reconcile(*_tables(spark, data_dir, "source_rows", "replica_rows"))


def range_checksums(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """Compute source and replica checksums by id range, so that only mismatched ranges need resyncing."""
    return reconcile.range_checksums(
        *_tables(spark, data_dir, "source_rows", "replica_rows"), width
    )


def compare_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the differences between the SQL replica and the document replica."""
    return reconcile.compare_sinks(
        *_tables(spark, data_dir, "replica_rows", "replica_docs")
    )


def clean_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SQL replica with stringified nulls normalized and duplicate inserts removed."""
    cleaned = reconcile.clean_replica(
        *_tables(spark, data_dir, "replica_rows", "source_rows")
    )
    return write_table(cleaned, output_folder(spark, output, "cleaned"))


def repair_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the repairs that sync the documents with the source. Write the `actions` and the repaired `collection`."""
    documents, source = _tables(spark, data_dir, "replica_docs", "source_rows")
    output = output_folder(spark, output, "repair")
    repairs = write_table(
        reconcile.plan_document_repairs(documents, source), f"{output}/actions"
    )
    reconcile.apply_repairs(documents, repairs).write.parquet(f"{output}/collection")
    return repairs


def fill_missing_kategory(
    spark: SparkSession, data_dir: str, holdout_every: int = 5
) -> DataFrame:
    """Predict missing `kategory` values from `name`, using rules trained on labelled rows.

    Labelled rows whose id is a multiple of `holdout_every` are held out from training and included in the
    predictions so that accuracy can be evaluated.
    """
    is_labelled = F.coalesce(F.col("kategory") != "", F.lit(False))
    is_holdout = is_labelled & (F.col("id") % holdout_every == 0)
    rows = read_table(spark, data_dir, "source_rows")
    rules = train_rules(rows.filter(is_labelled & ~is_holdout), "name", "kategory")
    predictions = predict_labels(rows.filter(~is_labelled | is_holdout), rules, "name")
    return predictions.select(
        "id", is_holdout.alias("held_out"), "kategory", "predicted"
    )
