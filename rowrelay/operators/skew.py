"""Hot key detection and a salted join for skewed data.

Rows are counted per hash bucket of their key. That pass reads only the key columns, uses map-side aggregation and
returns at most one row per bucket. Only keys in hot buckets are salted, so an input without skew gets a regular
query plan. The results are the same either way.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from rowrelay.session import BLOCK_ROWS, HOT_ROWS, get_size_setting
from rowrelay.sizes import fits_broadcast, is_small

_BUCKETS = 65_536


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate on `keys` that matches every hot key in `rows`, or return None if there are none.

    The predicate may also match a few other keys that hash to a hot bucket.
    """
    split_counts = _get_hot_bucket_split_counts(rows, keys)
    return _bucket(keys).isin(list(split_counts)) if split_counts else None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to a lookup `table` with few rows per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. A table within Spark's broadcast threshold needs no
    shuffle. Otherwise, hot keys are salted and their table rows are replicated for every salt. If `rows` is
    expensive to compute, pass a cheaper DataFrame as `weigh` to estimate the skew. Each key should be at least
    roughly as frequent there as in `rows`.
    """
    weigh = rows if weigh is None else weigh
    split_counts = (
        {}
        if is_small(weigh) or fits_broadcast(table)
        else _get_hot_bucket_split_counts(weigh, keys)
    )
    if not split_counts:
        return rows.join(table, list(keys), how)
    # Hashing the input partition id with the row spreads exact duplicates too, and keeps salts stable on retry.
    scalar_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *scalar_cols),
        _salt_count(_bucket(keys), split_counts),
    )
    table_bucket = _bucket(
        [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), _salt_count(table_bucket, split_counts) - 1)
    )
    salted = rows.withColumn("_salt", salt)
    return salted.join(
        table.withColumn("_salt", all_salts), [*keys, "_salt"], how
    ).drop("_salt")


def _bucket(keys: Sequence[Column | str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))


def _get_hot_bucket_split_counts(
    rows: DataFrame, keys: Sequence[str]
) -> dict[int, int]:
    """Return the split count for each bucket larger than `HOT_ROWS`, `BLOCK_ROWS` and twice the mean bucket size."""
    if is_small(rows):
        return {}
    hot_threshold, block_rows = (
        get_size_setting(rows.sparkSession, name) for name in (HOT_ROWS, BLOCK_ROWS)
    )
    observation = Observation()
    counts = (
        rows.groupBy(_bucket(keys))
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    bucket_sizes = dict(counts.filter(F.col("count") > hot_threshold).collect())
    if not bucket_sizes:
        return {}
    rows_per_split = max(block_rows, 2 * observation.get["rows"] / _BUCKETS)
    return {
        bucket: math.ceil(size / rows_per_split)
        for bucket, size in bucket_sizes.items()
        if size > rows_per_split
    }


def _salt_count(bucket: Column, split_counts: dict[int, int]) -> Column:
    """Return the number of salts for a bucket, rounded up to a power of two to keep the expression short."""
    buckets_by_count = defaultdict(list)
    for bucket_id, count in split_counts.items():
        buckets_by_count[2 ** math.ceil(math.log2(count))].append(bucket_id)
    return F.coalesce(
        *(F.when(bucket.isin(ids), count) for count, ids in buckets_by_count.items()),
        F.lit(1),
    )
