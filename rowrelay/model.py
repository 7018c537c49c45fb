"""Column names and schemas shared by the whole library."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
BYTES = BinaryType()
INSTANT = TimestampType()

# A record's position within one topic. Sorting by these two columns gives log order.
POSITION_COLUMNS = ("partition_no", "offset_no")
# Uniquely identifies a record across topics. Rows that match on these columns are duplicates.
RECORD_ID_COLUMNS = ("topic", *POSITION_COLUMNS)
# Identifies a partition across topics. Offsets are assigned per partition.
TOPIC_PARTITION_COLUMNS = ("topic", "partition_no")
# A change's position in the source database's transaction log; these are fields of the envelope's `source`.
SOURCE_POSITION_COLUMNS = ("commit_lsn", "change_lsn", "event_serial_no")


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def change_schema(row_schema: StructType) -> StructType:
    """Build an envelope schema with the operation and the before and after images of type `row_schema`."""
    return struct_of(before=row_schema, after=row_schema, op=TEXT)


def replay_schema(row_schema: StructType, key: str = "id") -> StructType:
    """Build the minimal envelope schema needed for replay, with the before image pruned to the key."""
    return struct_of(before=StructType([row_schema[key]]), after=row_schema, op=TEXT)


ROW = struct_of(id=LONG, name=TEXT, kategory=TEXT)

# The widest row schema of any captured table.
DRAFT_ROW = StructType([*ROW, *struct_of(slug=TEXT, description=TEXT, revision=INT)])

ENVELOPE = struct_of(
    before=ROW,
    after=ROW,
    source=struct_of(
        version=TEXT,
        connector=TEXT,
        name=TEXT,
        ts_ms=LONG,
        snapshot=TEXT,
        db=TEXT,
        sequence=TEXT,
        schema=TEXT,
        table=TEXT,
        change_lsn=TEXT,
        commit_lsn=TEXT,
        event_serial_no=LONG,
    ),
    op=TEXT,
    ts_ms=LONG,
    transaction=struct_of(id=TEXT, total_order=LONG, data_collection_order=LONG),
)

TOPIC_RECORD = struct_of(
    msg_key=BYTES,
    msg_value=BYTES,
    topic=TEXT,
    partition_no=INT,
    offset_no=LONG,
    msg_ts=INSTANT,
    ts_type=INT,
)

DELIVERY = struct_of(partition_no=INT, offset_no=LONG, msg_ts=INSTANT)

CHANGE_EVENT = StructType([*DELIVERY, *ENVELOPE])

SCHEMA_VERSION = struct_of(schema_id=LONG, subject=TEXT, version=INT, schema_text=TEXT)

DOCUMENT = struct_of(
    doc_id=TEXT,
    id=LONG,
    name=TEXT,
    kategory=TEXT,
    tags=ArrayType(TEXT),
    view_count=LONG,
)

API_REQUEST = struct_of(
    request_id=LONG, received_at=INSTANT, http_method=TEXT, url_path=TEXT, body=TEXT
)

SINK_CHECKPOINT = struct_of(
    sink=TEXT,
    batch_id=LONG,
    topic=TEXT,
    partition_no=INT,
    start_offset=LONG,
    end_offset=LONG,
    started_at=INSTANT,
    committed_at=INSTANT,
)

TRANSACTION_MARKER = struct_of(
    offset_no=LONG,
    msg_ts=INSTANT,
    status=TEXT,
    transaction_id=TEXT,
    ts_ms=LONG,
    event_count=LONG,
    data_collections=ArrayType(struct_of(data_collection=TEXT, event_count=LONG)),
)
