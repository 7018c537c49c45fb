"""Schema registry reports: current versions, usage and schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.bitmaps import pack_bits, word_index
from rowrelay.functions.evaluation import pushdown_barrier
from rowrelay.functions.wire import HEADER_BYTES, frame_schema_id
from rowrelay.model import TOPIC_PARTITION_COLUMNS, change_schema
from rowrelay.operators.decode import decode_with_latest, decode_with_writer
from rowrelay.sources.registry import VALUE, latest_schemas, writer_schemas


def current_schemas(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest value schema and a `has_records` flag for every topic with a value schema or records."""
    active_topics = (
        records.select("topic").distinct().withColumn("has_records", F.lit(True))
    )
    return (
        latest_schemas(versions)
        .join(active_topics, "topic", "full")
        .fillna({"has_records": False})
    )


def schema_usage(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Report the version, `is_latest` flag, record count and time range for each topic and schema id in use."""
    # Group by the raw header bytes so the schema id is parsed after aggregation instead of for every record.
    header = F.substring("msg_value", 1, HEADER_BYTES).alias("header")
    bitmap_words = records.groupBy(
        *TOPIC_PARTITION_COLUMNS, header, word_index("offset_no")
    ).agg(
        pack_bits("offset_no").alias("bits"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    header_stats = bitmap_words.groupBy("topic", "header").agg(
        F.expr("sum(bit_count(bits)) AS records"),
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last_ts) AS last_ts"),
    )
    usage = (
        header_stats.withColumn(
            "schema_id", pushdown_barrier(frame_schema_id("header"))
        )
        .drop("header")
        .dropna(subset="schema_id")
    )
    is_latest = (
        F.col("version") == F.max("version").over(Window.partitionBy("topic"))
    ).alias("is_latest")
    registered = writer_schemas(versions).select(
        "topic", "schema_id", "version", is_latest
    )
    return registered.join(usage, ["topic", "schema_id"], "right").fillna(
        {"is_latest": False}
    )


def count_schema_misreads(
    records: DataFrame, versions: DataFrame, image_schema: StructType
) -> DataFrame:
    """Count the valid records that the latest schema drops or misreads, per topic and `writer_version`.

    A record is `dropped` if the latest schema cannot decode it, and `misread` if the decoded operation or images
    differ from those decoded with the writer schema.
    """
    envelope_schema = change_schema(image_schema)
    writer_decoded = decode_with_writer(
        records.filter("msg_value IS NOT NULL"), versions, envelope_schema
    )
    valid_records = writer_decoded.filter("envelope IS NOT NULL").withColumnRenamed(
        "envelope", "written"
    )
    latest_decoded = decode_with_latest(valid_records, versions, envelope_schema)
    grouped = latest_decoded.groupBy(
        *TOPIC_PARTITION_COLUMNS, "writer_version", word_index("offset_no")
    )
    metrics = {
        "records": "true",
        "dropped": "envelope IS NULL",
        "misread": "envelope <> written",
    }
    bitmaps = grouped.agg(
        *(
            pack_bits("offset_no", condition).alias(name)
            for name, condition in metrics.items()
        )
    )
    return bitmaps.groupBy("topic", "writer_version").agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in metrics)
    )


def schema_changes(versions: DataFrame) -> DataFrame:
    """Return the row fields `added`, `removed` or `retyped` between consecutive versions of each value schema.

    A change is `breaking` if it is not backward compatible: an added field has no default, or a new type is
    missing one of the old union branches. Promoting an int to a long is compatible.
    """
    version_window = Window.partitionBy("subject").orderBy("version")
    fields = versions.filter(F.col("subject").endswith(VALUE)).select(
        "subject",
        "version",
        F.lag("version").over(version_window).alias("older"),
        F.lead("version").over(version_window).alias("newer"),
        _parse_row_fields(F.col("schema_text")).alias("fields"),
    )
    fields = fields.select("subject", "version", "older", "newer", F.inline("fields"))
    old = fields.filter("newer IS NOT NULL").selectExpr(
        "subject", "newer AS version", "field_name", "types AS old"
    )
    new = fields.filter("older IS NOT NULL").withColumnRenamed("types", "new")
    changed_fields = old.join(new, ["subject", "version", "field_name"], "full").filter(
        "NOT old <=> new"
    )
    return changed_fields.selectExpr(
        "subject",
        "version",
        "field_name",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'retyped' END AS kind",
        "array_join(old, '|') AS old_type",
        "array_join(new, '|') AS new_type",
        """CASE WHEN old IS NULL THEN NOT has_default WHEN new IS NULL THEN false
                ELSE exists(array_except(old, new), lost -> lost <> 'int' OR NOT array_contains(new, 'long'))
           END AS breaking""",
    )


def _parse_row_fields(schema_text: Column) -> Column:
    """Extract `(field_name, types, has_default)` for each field of the record type defined by `before`."""

    def get_string(node: Column, path: str) -> Column:
        return F.try_variant_get(node, path, "string")

    def get_array(node: Column, path: str) -> Column:
        return F.try_variant_get(node, path, "array<variant>")

    def get_union_branches(field: Column) -> Column:
        return F.coalesce(
            get_array(field, "$.type"),
            F.array(F.try_variant_get(field, "$.type", "variant")),
        )

    def parse_field(field: Column) -> Column:
        types = F.transform(
            get_union_branches(field),
            lambda branch: F.coalesce(
                get_string(branch, "$.type"), get_string(branch, "$")
            ),
        )
        has_default = (
            F.try_variant_get(field, "$.default", "variant")
            .isNotNull()
            .alias("has_default")
        )
        return F.struct(
            get_string(field, "$.name").alias("field_name"),
            types.alias("types"),
            has_default,
        )

    envelope_fields = get_array(F.try_parse_json(schema_text), "$.fields")
    before = F.get(
        F.filter(
            envelope_fields, lambda field: get_string(field, "$.name") == "before"
        ),
        0,
    )
    row_type = F.get(
        F.filter(
            get_union_branches(before),
            lambda branch: get_string(branch, "$.type") == "record",
        ),
        0,
    )
    return F.transform(get_array(row_type, "$.fields"), parse_field)
