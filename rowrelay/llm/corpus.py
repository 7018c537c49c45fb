"""Corpus table schemas, readers and DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowrelay.sources.tables import table_path
from rowrelay.storage import stage

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Maximum row count for broadcasting a narrow table, which avoids shuffling the text on the other side of the join.
BROADCAST_ROWS_CONF = "spark.rowrelay.llm.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 2_000_000

# Parquet row groups are not splittable, so a table up to this size may be read by a single task.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning across all cores if it is small and has fewer files than cores."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    num_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        docs.repartition(num_cores)
        if num_bytes <= _ROW_GROUP_BYTES and len(docs.inputFiles()) < num_cores
        else docs
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions in operators. Null text becomes empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. Null ids cannot be referenced and are dropped.

    Scans only the ids to check for duplicates first, so text is shuffled only if duplicates exist.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return valid_docs
    max_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the `BROADCAST_ROWS_CONF` limit. Assumes narrow rows."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if row_count <= limit else df


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` for joining back to a DataFrame that may have hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The keys are
    therefore returned as aggregates, which hides from the planner that the result is already partitioned by them.
    """
    group_cols = [F.col(key).alias(f"_group_{key}") for key in keys]
    aggregated = df.groupBy(*group_cols).agg(
        *(F.min(key).alias(key) for key in keys), *aggregates
    )
    return aggregated.drop(*(f"_group_{key}" for key in keys))


def with_running_total(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of `value_col`, ordered by the unique `order_col`. Also return the grand total.

    Range partitions are summed in parallel. Only one subtotal per partition is collected to the driver.
    """
    partitioned = stage(
        df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id())
    )
    offsets, total = [], 0
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").agg(F.sum(value_col)).collect()
    ):
        offsets.append((partition_id, total))
        total += subtotal
    offsets_df = F.broadcast(
        df.sparkSession.createDataFrame(offsets, "_range int, _range_start long")
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(order_col)
    ) - F.col(value_col)
    joined = partitioned.withColumn(output_col, local_sum).join(offsets_df, "_range")
    return (
        joined.withColumn(output_col, F.col(output_col) + F.col("_range_start")).drop(
            "_range", "_range_start"
        ),
        total,
    )
