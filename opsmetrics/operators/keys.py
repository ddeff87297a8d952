"""Helpers for grouping keys that may hold NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_key(*cols: str) -> Column:
    """One struct key that compares NULL equal to NULL.

    Equi-joins and window partitions on this key treat NULL values as one group,
    and a join on it leaves the data hash-partitioned by the same key, so a
    window over it that follows reuses the partitioning without a new shuffle.
    """
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}_is_null"), F.col(c).alias(c)]
    return F.struct(*fields)


def ascending_nulls_last(*cols: str) -> Column:
    """Struct that orders rows by ``cols`` ascending with NULLs last, for min/max/min_by."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}_is_null"), F.col(c).alias(c)]
    return F.struct(*fields)
