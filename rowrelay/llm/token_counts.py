"""Count tokens per document in unindexed flat token files by scanning for the end-of-document id.

Files are split into blocks that tasks scan independently. A document can span many blocks, so a prefix scan over one
summary row per block computes the start offset and ordinal of each block's first document. Token data is never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowrelay.llm.tasks.files import open_seekable
from rowrelay.storage import stage, stage_and_count

_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `length` in bytes of each file in a directory or glob, without reading its contents."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select("path", "length")


def count_tokens(
    files_df: DataFrame,
    end_id: int,
    dtype: str | np.dtype = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in `files_df` (`path`, `length`), where each file is a flat array of `dtype` ids.

    Returns one row per document with `path`, `ordinal` (zero-based index within the file), `start` (token offset),
    `n_tokens` (excluding `end_id`) and `terminated`. Consecutive separators produce an empty document. Ids after a
    file's last separator form a document with `terminated` false, and trailing bytes shorter than one id are ignored.
    Empty files and rows containing nulls are skipped, and files are deduplicated by path.
    """
    dtype = np.dtype(dtype)
    blocks_df, block_count = stage_and_count(
        _split_into_blocks(files_df, dtype.itemsize, block_tokens)
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                with open_seekable(block["path"]) as file:
                    size = min(block_tokens, block["file_tokens"] - block["first"])
                    ids = np.frombuffer(
                        file.read_at(
                            size * dtype.itemsize, block["first"] * dtype.itemsize
                        ),
                        dtype,
                    )
                ends = block["first"] + np.flatnonzero(ids == end_id)
                if block["first"] + size == block["file_tokens"] and ids[-1] != end_id:
                    ends = np.append(ends, block["file_tokens"])
                yield batch.slice(row_index, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    n_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        block_count // _BLOCKS_PER_TASK,
    )
    ends_df = blocks_df.repartition(n_partitions).mapInArrow(
        find_document_ends,
        "path string, file_tokens long, first long, ends array<long>",
    )
    return _assemble_documents(
        stage(
            ends_df.withColumns(
                {"n_ends": F.size("ends"), "last_end": F.array_max("ends")}
            )
        )
    )


def _split_into_blocks(
    files_df: DataFrame, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Return one row per file block, with its starting token offset in `first`."""
    sizes_df = files_df.groupBy("path").agg(
        F.expr(f"max(length) div {bytes_per_token}").alias("file_tokens")
    )
    starts = F.sequence(
        F.lit(0).cast("long"),
        F.col("file_tokens") - 1,
        F.lit(block_tokens).cast("long"),
    )
    return sizes_df.filter(
        F.col("path").isNotNull() & (F.col("file_tokens") > 0)
    ).withColumn("first", F.explode(starts))


def _assemble_documents(blocks_df: DataFrame) -> DataFrame:
    """Build one row per document from the end offsets found in each block."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = blocks_df.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "ends_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    spans = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.col("ends_before") + index).alias("ordinal"),
            (F.coalesce(F.get("ends", index - 1), "end_before") + 1).alias("start"),
            end.alias("end"),
        ),
    )
    docs_df = blocks_df.join(prefix_df, ["path", "first"]).select(
        "path", "file_tokens", F.inline(spans)
    )
    return docs_df.select(
        "path",
        "ordinal",
        "start",
        (F.col("end") - F.col("start")).alias("n_tokens"),
        (F.col("end") < F.col("file_tokens")).alias("terminated"),
    )
