"""Helpers that prevent Catalyst from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse `value` instead of recomputing it.

    This is a single-row generator, so use it as a top-level expression in `withColumn` or `select`.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]
