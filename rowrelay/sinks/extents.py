"""Per-batch min/max column ranges, used to skip non-overlapping stored batches without reading them.

Multiple ranges are tracked because one late record could stretch a single min/max range across the entire history.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowrelay.functions.clock import HOUR_MS, floor_div
from rowrelay.model import INSTANT, TEXT

# Batches that exceed this limit fall back to a single min/max range.
_MAX_RANGES = 128


class Extent(NamedTuple):
    """Inclusive `ranges` covering a set of values. Timestamps use epoch microseconds to be time zone independent."""

    ranges: list[list[int | str]]
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Extent:
        """Compute one range per hour for timestamps or epoch milliseconds, or per half-length prefix for strings."""
        data_type = df.schema[column].dataType
        value = F.unix_micros(column) if data_type == INSTANT else F.col(column)
        if data_type == TEXT:
            bucket = F.left(value, F.shiftright(F.length(value), 1))
        else:
            bucket = floor_div(
                value, HOUR_MS * 1000 if data_type == INSTANT else HOUR_MS
            )
        bucket_stats = (
            df.groupBy(bucket).agg(F.min(value), F.max(value)).take(_MAX_RANGES + 1)
        )
        if len(bucket_stats) > _MAX_RANGES:
            bucket_stats = (
                df.groupBy(value.isNull()).agg(F.min(value), F.max(value)).collect()
            )
        ranges = sorted(bounds for _, *bounds in bucket_stats if None not in bounds)
        return cls(ranges, len(ranges) < len(bucket_stats))

    def widened(self, margin: int) -> Extent:
        """Return a copy with each numeric range expanded by `margin` on both sides."""
        return Extent(
            [[low - margin, high + margin] for low, high in self.ranges], self.has_null
        )

    def overlaps(self, other: Extent) -> bool:
        """Return whether the extents have intersecting ranges or both contain nulls."""
        if self.has_null and other.has_null:
            return True
        return any(
            low <= end and start <= high
            for low, high in self.ranges
            for start, end in other.ranges
        )

    def covers(self, field: StructField) -> Column:
        """Build a predicate for values in this extent that can be pushed down to Parquet statistics."""
        column = F.col(field.name)
        condition = column.isNull() if self.has_null else F.lit(False)
        for bounds in self.ranges:
            literals = (
                (
                    F.timestamp_micros(F.lit(bound))
                    if field.dataType == INSTANT
                    else F.lit(bound)
                )
                for bound in bounds
            )
            condition |= column.between(*literals)
        return condition
