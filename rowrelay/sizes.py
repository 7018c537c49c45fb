"""DataFrame size estimates from plan statistics, without running a job. They affect query plans, never results."""

from pyspark.sql import DataFrame

from rowrelay.session import HOT_ROWS, get_size_setting

# A slight overestimate of the size of one change record in Parquet.
_STORED_ROW_BYTES = 100
# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def source_bytes(df: DataFrame) -> int | None:
    """Return the total size in bytes of the source files of `df`, or None if it is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_SIZE else None


def is_small(df: DataFrame) -> bool:
    """Check whether the source files of `df` fit within the hot-key threshold. An unknown size counts as large."""
    size_bytes = source_bytes(df)
    return (
        size_bytes is not None
        and size_bytes
        <= get_size_setting(df.sparkSession, HOT_ROWS) * _STORED_ROW_BYTES
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`, so that Spark will broadcast them."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
