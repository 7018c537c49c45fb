"""Reconcile replicas against their source and each other, and repair the differences.

Replicas have no key constraint, so an id may have any number of duplicates. String comparisons are always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowrelay.functions.changes import overlay_image
from rowrelay.functions.clock import floor_div
from rowrelay.functions.json_records import render_record
from rowrelay.operators.envelopes import append_rows
from rowrelay.operators.skew import lookup

# Sinks that format values into SQL text store this string instead of null.
NULL_AS_TEXT = "None"


def reconcile(source: DataFrame, replica: DataFrame, key: str = "id") -> DataFrame:
    """Return the keys that are `missing`, `left_over`, `duplicated` or `different` in the replica."""
    row = F.struct(*source.columns)
    joined = lookup(
        replica.select(key, row.alias("copy")),
        source.select(key, row.alias("original")),
        [key],
    )
    comparisons = joined.selectExpr(
        key, "false AS is_source", "copy <=> original AS is_equal"
    )
    counts = (
        comparisons.union(source.selectExpr(key, "true", "false"))
        .groupBy(key)
        .agg(
            F.max("is_source").alias("in_source"),
            F.count_if(~F.col("is_source")).alias("copies"),
            F.count_if("is_equal").alias("equal_copies"),
        )
    )
    status = """CASE WHEN copies = 0 THEN 'missing' WHEN NOT in_source THEN 'left_over'
                     WHEN copies > 1 THEN 'duplicated' WHEN equal_copies = 0 THEN 'different' END AS status"""
    return counts.selectExpr(key, status, "copies", "equal_copies").filter(
        "status IS NOT NULL"
    )


def range_summary(df: DataFrame, width: int, key: str = "id") -> DataFrame:
    """Compute `(range_no, count, checksum)` per range of `width` keys. Source and replica can each run this locally.

    The checksum sums two 60-bit slices of each row's SHA-256. A sum is order-independent, supports map-side
    aggregation and, unlike XOR, does not cancel out duplicate rows.
    """
    digests = df.filter(F.col(key).isNotNull()).select(
        floor_div(F.col(key), width).alias("range_no"),
        F.sha2(render_record(df.columns), 256).alias("digest"),
    )
    sums = [
        F.expr(f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS DECIMAL(28)))")
        for start in (1, 16)
    ]
    checksum = F.md5(F.concat_ws(":", *sums)).alias("checksum")
    return digests.groupBy("range_no").agg(F.count("*").alias("count"), checksum)


def range_checksums(
    source: DataFrame, replica: DataFrame, width: int, key: str = "id"
) -> DataFrame:
    """Join the `range_summary` of the source and the replica, and flag whether each range is `in_sync`."""
    left = range_summary(source, width, key).toDF(
        "range_no", "source_count", "source_checksum"
    )
    right = range_summary(replica.select(*source.columns), width, key)
    return left.join(
        right.toDF("range_no", "replica_count", "replica_checksum"), "range_no", "full"
    ).selectExpr(
        "range_no",
        "coalesce(source_count, 0) AS source_count",
        "coalesce(replica_count, 0) AS replica_count",
        "source_checksum <=> replica_checksum AS in_sync",
        "source_checksum",
        "replica_checksum",
    )


def compare_sinks(sql_rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the SQL and document replicas, treating the string `None` as null."""
    columns = [
        _parse_null_string(name) if name in _text_columns(sql_rows) else name
        for name in sql_rows.columns
    ]
    combined = sql_rows.select(*columns, F.lit(True).alias("_in_sql")).union(
        documents.select(*columns, F.lit(False))
    )
    counts = combined.groupBy(*sql_rows.columns).agg(
        F.count_if("_in_sql").alias("sql_copies"),
        F.count_if(~F.col("_in_sql")).alias("document_copies"),
    )
    return counts.filter("sql_copies <> document_copies")


def clean_replica(replica: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Convert the string `None` to null unless the source holds the same literal, then deduplicate.

    `copies` counts each row's occurrences. Keys that still have multiple rows are flagged as `contested`.
    """
    text_cols = _text_columns(replica)
    none_flags = [
        F.col(name).eqNullSafe(NULL_AS_TEXT).alias(name) for name in text_cols
    ]
    literal_none_rows = source.filter(
        F.array_contains(F.array(*text_cols), NULL_AS_TEXT)
    )
    joined = lookup(
        replica,
        literal_none_rows.select(key, F.struct(*none_flags).alias("_genuine")),
        [key],
    )
    cleaned_cols = {
        name: F.when(F.col("_genuine")[name], F.col(name)).otherwise(
            _parse_null_string(name)
        )
        for name in text_cols
    }
    deduplicated = (
        joined.withColumns(cleaned_cols)
        .groupBy(*replica.columns)
        .agg(F.count("*").alias("copies"))
    )
    conflicting_keys = (
        deduplicated.groupBy(key)
        .count()
        .filter("count > 1")
        .select(key, F.lit(True).alias("contested"))
    )
    flagged = lookup(deduplicated, conflicting_keys, [key], weigh=replica).fillna(
        {"contested": False}
    )
    return flagged.select(*deduplicated.columns, "contested")


def plan_document_repairs(
    documents: DataFrame, source: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the minimal `insert`, `update` and `delete` actions that leave one correct document per source row.

    When documents share a key, the one with the lowest `doc_id` is kept.
    """
    row = F.struct(*source.columns)
    canonical_docs = documents.groupBy(key).agg(
        F.min("doc_id").alias("doc_id"), F.min_by(row, "doc_id").alias("_held")
    )
    joined = source.join(canonical_docs, key, "left")
    action = (
        F.when(F.col("doc_id").isNull(), "insert").otherwise("update").alias("action")
    )
    upserts = joined.filter(~row.eqNullSafe(F.col("_held"))).select(
        action, "doc_id", *source.columns
    )
    retained_ids = joined.filter("doc_id IS NOT NULL").select("doc_id")
    deletes = documents.join(retained_ids, "doc_id", "left_anti").select(
        F.lit("delete").alias("action"), "doc_id", key
    )
    return append_rows(upserts, deletes)


def apply_repairs(
    documents: DataFrame, repairs: DataFrame, key: str = "id"
) -> DataFrame:
    """Apply the actions from `plan_document_repairs` to the collection.

    Retained documents keep their extra fields, and inserted documents get a generated `doc_id`.
    """
    fields = repairs.drop("action", "doc_id").columns
    doc_repairs = repairs.filter("action <> 'insert'").select(
        "doc_id", F.struct("action", *fields).alias("_repair")
    )
    retained = documents.join(doc_repairs, "doc_id", "left").filter(
        "NOT _repair.action <=> 'delete'"
    )
    new_doc_id = F.substring(F.sha2(F.col(key).cast("string"), 256), 1, 24)
    inserted = repairs.filter("action = 'insert'").withColumn("doc_id", new_doc_id)
    return append_rows(
        retained.select(overlay_image(documents.columns, "_repair", fields)), inserted
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _parse_null_string(col_name: str) -> Column:
    return F.nullif(F.col(col_name), F.lit(NULL_AS_TEXT)).alias(col_name)
