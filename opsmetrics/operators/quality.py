"""Duplicate detection over keys and full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.operators.keys import null_safe_key

_KEY = "_dup_key"


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag: str = "is_duplicate") -> DataFrame:
    """Keep every row and add ``flag`` = 1 when its key occurs on more than one row.

    Every member of a duplicate group is flagged, the first one too; NULL key
    values compare equal. The per-key counts are combined map-side and only the
    duplicated keys are joined back, so the join side is small and a hot key
    never lands in one task.
    """
    keyed = df.withColumn(_KEY, null_safe_key(*keys))
    repeated = (
        keyed.groupBy(_KEY).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(_KEY, F.lit(1).alias(flag))
    )
    out = keyed.join(repeated, _KEY, "left")
    return out.select(*[F.col(c) for c in df.columns], F.coalesce(F.col(flag), F.lit(0)).cast("int").alias(flag))


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring on more than one row, with ``n_rows`` and ``n_distinct_rows``.

    Distinct rows compare all columns with NULLs equal. Done as two aggregations
    (per full row, then per key) so that nothing is collected per group.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .filter(F.col("n_rows") > 1)
    )


def exact_repeats(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct full rows that occur more than once, with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)).filter(F.col(copies) > 1)
