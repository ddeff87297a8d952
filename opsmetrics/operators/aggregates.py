"""Conditional distinct counts.

``count(DISTINCT CASE WHEN cond THEN item END)`` for several conditions makes
Spark expand every row once per distinct expression. Here the rows are first
reduced to one row per (group, item) holding a 0/1 flag per condition, then the
flags are summed per group: two hash aggregations, both combined map-side, and
no expansion per condition. Several distinct items (say drivers and parcels)
expand each row once per item only, so the input is still read once. The counts
equal the distinct counts exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grouped by many columns, a row takes about half a KB of a task's memory: so many take some 130 MB.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks should group the rows of ``df``; this counts them.

    Adaptive execution merges shuffle partitions by their compressed size, so a task may get millions of
    rows that are small on disk and large in memory. A repartition to a given number stays as it is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def count_distinct_where(
    df: DataFrame, keys: Sequence[str], item: str, conditions: Mapping[str, Column | None]
) -> DataFrame:
    """Per group of ``keys``: for each named condition, the number of distinct
    non-NULL ``item`` values on rows where the condition is true (``None`` means
    every row). Every group with a row appears, with 0 where nothing matches."""
    has_item = F.col(item).isNotNull()
    per_item = df.groupBy(*keys, item).agg(
        *[
            F.max(F.when(has_item & (F.lit(True) if cond is None else cond), 1).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ]
    )
    return per_item.groupBy(*keys).agg(*[F.sum(name).cast("long").alias(name) for name in conditions])


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, tuple[str, Column | None]]
) -> DataFrame:
    """Distinct counts of several items per group, in one pass over ``df``.

    ``specs`` maps an output name to (item column, condition or None). With one
    item this is :func:`count_distinct_where`. With several, every row becomes
    one entry per item holding that item's value and its conditions' 0/1 flags,
    so the input is read once and no per-item results need joining; the entries
    are then reduced per (group, item, value) and summed per group, both
    aggregations combined map-side. NULL keys form one group.
    """
    by_item: dict[str, dict[str, Column | None]] = {}
    for name, (item, cond) in specs.items():
        by_item.setdefault(item, {})[name] = cond
    if len(by_item) == 1:
        ((item, conds),) = by_item.items()
        return count_distinct_where(df, keys, item, conds).select(*keys, *specs.keys())

    items = list(by_item)
    entries = []
    for i, item in enumerate(items):
        fields = [F.lit(i).alias("_item")]
        fields += [(F.col(other) if other == item else F.lit(None).cast(df.schema[other].dataType)).alias(f"_v{j}")
                   for j, other in enumerate(items)]
        for name, (spec_item, cond) in specs.items():
            hit = F.col(item).isNotNull() & (F.lit(True) if cond is None else cond)
            fields.append((F.when(hit, 1).otherwise(0) if spec_item == item else F.lit(0)).alias(name))
        entries.append(F.struct(*fields))
    exploded = df.select(*keys, F.explode(F.array(*entries)).alias("_e")).select(*keys, "_e.*")
    values = ["_item", *[f"_v{j}" for j in range(len(items))]]
    per_value = exploded.groupBy(*keys, *values).agg(*[F.max(name).alias(name) for name in specs])
    return per_value.groupBy(*keys).agg(*[F.sum(name).cast("long").alias(name) for name in specs]).select(*keys, *specs.keys())


def approx_count_distinct_by(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, tuple[str, Column | None]], rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct counts per group with HyperLogLog++ sketches.

    Same ``specs`` as :func:`count_distinct_by`. The sketches have a fixed size
    and merge map-side, so one shuffle of sketch-sized rows suffices however
    large or skewed the groups are; the relative standard error is ``rsd``.
    """
    aggs = []
    for name, (item, cond) in specs.items():
        value = F.col(item) if cond is None else F.when(cond, F.col(item))
        aggs.append(F.approx_count_distinct(value, rsd).cast("long").alias(name))
    return df.groupBy(*keys).agg(*aggs)
