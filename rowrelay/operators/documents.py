"""Replay changes into a document collection, where an update or delete affects only the first match.

The documents that share a key form a queue, ordered by `doc_id` and then by insertion. The replay determines which
document is at the head of the queue when each change arrives, then applies each document's last matching change.

Most keys are never the source or target of a key change. Their queues are FIFO, so a few counts per key determine
the result, even for hot keys. Only keys connected by key changes are processed by `linked_queues`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.changes import (
    DELETE,
    UPDATE,
    WRITE_OPS,
    record_position,
    start_of_log,
    overlay_image,
)
from rowrelay.model import INT, LONG, POSITION_COLUMNS, struct_of
from rowrelay.operators.envelopes import (
    deduplicate_records,
    extract_row_image,
    filter_operation,
    image_fields,
    union_by_name,
)
from rowrelay.operators.graph import component_leaders
from rowrelay.operators.linked_queues import resolve_last_hops
from rowrelay.operators.numbering import number_rows_per_key
from rowrelay.operators.skew import lookup
from rowrelay.operators.timelines import scan_timelines, total
from rowrelay.storage import stage, stage_and_count

# Sorts documents inserted by a replay after those that have a `doc_id`, for which this column is null.
INSERTED_AT = "inserted_at"
_INSERTED_AT_SCHEMA = struct_of(batch_id=LONG, partition_no=INT, offset_no=LONG)


def as_collection(documents: DataFrame) -> DataFrame:
    """Add a null `inserted_at` column if the documents do not already have one."""
    if INSERTED_AT in documents.columns:
        return documents
    return documents.withColumn(INSERTED_AT, F.lit(None).cast(_INSERTED_AT_SCHEMA))


def replay_documents(
    documents: DataFrame,
    changes: DataFrame,
    key: str = "id",
    *,
    rekey: bool = True,
    ops: Sequence[str] = WRITE_OPS,
    batch_id: int = 0,
) -> DataFrame:
    """Apply the changes whose operation is in `ops`, in log order, ignoring incomplete changes and duplicate records.

    A create inserts a document, even if its key already exists. An update sets the image's fields (including the key,
    if `rekey`) on the first match and preserves its other fields. A delete removes the first match. To continue
    from the result, pass it back with a higher `batch_id`.
    """
    matched = with_last_change(
        documents, changes, key, rekey=rekey, ops=ops, batch_id=batch_id
    )
    retained = matched.filter(f"_hit IS NULL OR _hit.op <> '{DELETE}'")
    return retained.select(
        overlay_image(
            matched.drop("_hit").columns, "_hit.image", image_fields(changes, "after")
        )
    )


def with_last_change(
    documents: DataFrame,
    changes: DataFrame,
    key: str,
    *,
    rekey: bool,
    ops: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Return the existing and new documents, each with the `op` and `image` of its last change in `_hit`."""
    edits = extract_row_image(changes, key, ops, rekey=rekey)
    mutations = filter_operation(edits, UPDATE, DELETE).selectExpr(
        *POSITION_COLUMNS, "row_key", "struct(op, image) AS _hit"
    )
    new_fields = (
        field
        for field in edits.schema["image"].dataType
        if field.name not in documents.columns
    )
    documents = documents.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in new_fields}
    )
    entries = _to_queue_entries(as_collection(documents), key, start_of_log())
    if insert_ops := set(ops) - {UPDATE, DELETE}:
        entries = entries.union(
            stage(
                _created_queue_entries(
                    entries, filter_operation(edits, *insert_ops), key, batch_id
                )
            )
        )
    if not rekey:
        return _match_independent_queues(entries, mutations)

    key_edges = mutations.select(
        F.col("row_key").alias("a"), F.col("_hit.image")[key].alias("b")
    )
    components = component_leaders(key_edges).toDF("row_key", "leader")
    entries, mutations = (
        lookup(df, components, ["row_key"]) for df in (entries, mutations)
    )
    independent = _match_independent_queues(
        entries.filter("leader IS NULL"), mutations.filter("leader IS NULL")
    )
    linked = _match_linked_queues(
        entries.filter("leader IS NOT NULL"),
        mutations.filter("leader IS NOT NULL"),
        key,
    )
    return independent.union(linked)


def _to_queue_entries(
    documents: DataFrame, key: str, insert_position: Sequence[Column]
) -> DataFrame:
    """Build queue entries with the `row_key`, insert position, string sort key `doc` and full `document` struct."""
    # Flip the sign bit so that the hex strings sort in the same order as the signed values.
    hex_fields = (
        f"lpad(hex(bigint({INSERTED_AT}.{name}) ^ shiftleft(1L, 63)), 16, '0')"
        for name in _INSERTED_AT_SCHEMA.names
    )
    sort_key = F.expr(
        f"if({INSERTED_AT} IS NULL, concat('0', doc_id), concat('1', {', '.join(hex_fields)})) AS doc"
    )
    return documents.select(
        F.col(key).alias("row_key"),
        *insert_position,
        sort_key,
        F.struct("*").alias("document"),
    )


def _created_queue_entries(
    existing_entries: DataFrame, creates: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Build queue entries for the documents inserted by `creates`, with the same fields as `existing_entries`."""
    inserted_at = F.struct(
        F.lit(batch_id).cast("long").alias("batch_id"), *POSITION_COLUMNS
    ).alias(INSERTED_AT)
    images = deduplicate_records(creates, "image").select("image.*", inserted_at)
    documents = images.to(existing_entries.schema["document"].dataType.toNullable())
    return _to_queue_entries(
        documents,
        key,
        [F.col(INSERTED_AT)[name].alias(name) for name in POSITION_COLUMNS],
    )


def _match_independent_queues(entries: DataFrame, mutations: DataFrame) -> DataFrame:
    """Match each document to its last change, for queues that are unaffected by key changes.

    Each delete removes the head of its key's queue, or is a no-op if the queue is empty. The number of no-ops is the
    maximum running excess of deletes over enqueued documents. An update affects the result only if it is the key's
    last mutation: it applies to the first remaining document, provided that document was inserted before it.
    """
    is_existing = record_position() == F.struct(*start_of_log())
    inserts = entries.filter(~is_existing).select(
        "row_key", *POSITION_COLUMNS, F.lit(-1).alias("takes")
    )
    deletes = mutations.filter(F.col("_hit.op") == DELETE).select(
        "row_key", *POSITION_COLUMNS, F.lit(1).alias("takes")
    )
    running_totals = scan_timelines(
        inserts.union(deletes),
        ["row_key"],
        POSITION_COLUMNS,
        {"lead": total(F.col("takes"))},
    )
    summary_inputs = union_by_name(
        running_totals.filter("takes = 1").selectExpr("row_key", "lead + 1 AS lead"),
        entries.filter(is_existing).selectExpr("row_key", "true AS stored"),
        mutations.select(
            "row_key", F.struct(record_position().alias("at"), "_hit").alias("request")
        ),
    )
    key_summaries = summary_inputs.groupBy("row_key").agg(
        F.expr("count(lead) - greatest(max(lead) - count(stored), 0) AS removed"),
        F.expr("max_by(request, request.at) AS last"),
    )
    ranked = lookup(
        number_rows_per_key(entries, "row_key", ["doc"], "place"),
        key_summaries,
        ["row_key"],
        weigh=entries,
    )
    deletion = F.struct(F.lit(DELETE).alias("op"), F.lit(None).alias("image"))
    is_updated = (F.col("last._hit.op") == UPDATE) & (
        F.col("last.at") > record_position()
    )
    rank = F.col("place")
    removed_count = F.col("removed")
    last_change = F.when(rank < removed_count, deletion).when(
        (rank == removed_count) & is_updated, F.col("last._hit")
    )
    return ranked.select("document.*", last_change.alias("_hit"))


def _match_linked_queues(
    entries: DataFrame, mutations: DataFrame, key: str
) -> DataFrame:
    transitions = (
        mutations.distinct()
        .withColumnRenamed("row_key", "source")
        .withColumn("target", F.col("_hit.image")[key])
    )
    hops, hop_count = stage_and_count(
        union_by_name(entries.withColumnRenamed("row_key", "target"), transitions)
    )
    last_changes = resolve_last_hops(hops, hop_count).join(
        hops.filter("source IS NOT NULL").select(*POSITION_COLUMNS, "_hit"),
        list(POSITION_COLUMNS),
    )
    documents = hops.filter("source IS NULL").select("doc", "document")
    return documents.join(last_changes, "doc", "left").select("document.*", "_hit")
