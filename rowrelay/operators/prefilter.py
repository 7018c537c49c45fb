"""Prefilter a large table to the rows that changes may affect, using bitmaps of the changed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.bitmaps import pack_bits, explode_bits, word_index
from rowrelay.functions.changes import WRITE_OPS
from rowrelay.functions.clock import utc_date
from rowrelay.operators.envelopes import filter_operation

# Bloom filter size in bits. The bitmap has at most about two million words, so it is safe to broadcast.
_HASH_SLOTS = 2**27


def bloom_filter_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys` on its columns, plus some false positives, without shuffling `df`.

    Uses a Bloom filter with one hash function: ten million keys give a false positive rate of about 7 percent.
    """
    bit_index = F.pmod(
        F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys.columns)),
        _HASH_SLOTS,
    )
    bitmap = (
        keys.select(bit_index.alias("slot"))
        .groupBy(word_index("slot"))
        .agg(pack_bits("slot"))
        .toDF("_word_no", "_bits")
    )
    is_bit_set = (F.col("_word_no") == F.shiftright(bit_index, 6)) & (
        F.getbit("_bits", (bit_index % 64).cast("int")) == 1
    )
    return df.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def changed_key_bitmaps(changes: DataFrame, key: str = "id") -> DataFrame:
    """Build a sparse bitmap of the integer keys changed on each UTC day, with 64 consecutive keys per `word_no`."""
    changed_keys = filter_operation(changes, *WRITE_OPS).select(
        utc_date("msg_ts").alias("batch_date"),
        F.explode(F.array(F.col("before")[key], F.col("after")[key])).alias("row_key"),
    )
    return (
        changed_keys.dropna()
        .groupBy("batch_date", word_index("row_key"))
        .agg(pack_bits("row_key").alias("bits"))
    )


def prefilter_rows(table: DataFrame, bitmaps: DataFrame, key: str = "id") -> DataFrame:
    """Return `(batch_date, key)` for the rows of a keyed table found in `changed_key_bitmaps`, with no false positives.

    The table's keys are first packed into the same bitmap format, so the join intersects 64 keys at a time.
    """
    table_bitmap = table.groupBy(word_index(key)).agg(pack_bits(key).alias("stored"))
    matches = bitmaps.join(table_bitmap, "word_no").withColumn(
        "bits", F.expr("bits & stored")
    )
    return matches.filter("bits <> 0").select(
        "batch_date", explode_bits("bits").alias(key)
    )
