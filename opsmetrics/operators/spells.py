"""Spells: longest runs of rows with equal values in the ordered history of a key.

A window over a whole key puts all its rows into one task, which breaks when one key holds a large share of
the table. Here a history is cut into segments, such as days. Rows are windowed and reduced to runs within a
segment; whether a run goes on in the next segment is decided on a table with one row per key and segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.sources.sinks import stored


def _same(a: str, b: str, columns: Sequence[str]) -> Column:
    """Whether two structs agree in all columns; NULL equals NULL."""
    equal = F.lit(True)
    for c in columns:
        equal = equal & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return equal


def spells(
    history: DataFrame, key: str, segment: Column, order_by: Sequence[str], values: Sequence[str], last: Sequence[str] = ()
) -> DataFrame:
    """One row per spell of equal ``values`` in the history of each ``key``.

    Rows are ordered by ``order_by``, ascending; neither these columns nor the key may be NULL, and ``segment``
    must never fall as the first of them rises. Returns the key, ``spell_no`` (from 1), the values, ``start`` (the
    order columns of its first row, as a struct), ``next_start`` (those of the next spell, NULL for the last one)
    and ``end`` (the ``last`` columns on the spell's last row, as a struct). Repeated rows change nothing.
    """
    place = F.struct(*order_by)
    rows = history.select(
        F.col(key).alias("k"), segment.alias("s"), F.struct(*values).alias("value"), place.alias("start"),
        F.struct(*(last or order_by[:1])).alias("end"))

    # Runs within a segment, in one shuffle. Two steps read them, so they are written once.
    inside = Window.partitionBy("k", "s").orderBy("start")
    marked = rows.withColumn("before", F.lag(F.struct("value")).over(inside))
    changed = F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))
    runs = (
        marked.withColumn("run", F.sum(changed.cast("long")).over(inside))
        .groupBy("k", "s", "run").agg(
            F.min("start").alias("start"), F.max(F.struct("start", "end"))["end"].alias("end"), F.first("value").alias("value")))
    follow = Window.partitionBy("k", "s").orderBy("run")
    runs = stored(runs.withColumn("next_start", F.lead("start").over(follow)))

    # One row per segment: does its first run go on from the segment before, and where does the next spell start?
    run = F.struct("run", "start", "end", "value", "next_start")
    segments = runs.groupBy("k", "s").agg(F.min_by(run, "run").alias("head"), F.max_by(run, "run").alias("tail"))
    order = Window.partitionBy("k").orderBy("s")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    segments = segments.withColumn("tail_before", F.lag("tail").over(order)).withColumn(
        "goes_on", F.when(F.col("tail_before").isNotNull(), _same("tail_before.value", "head.value", values)).otherwise(False))
    # Its first start, and how the spell before that one ended.
    fresh = F.when(~F.col("goes_on"), F.struct(F.col("head.start").alias("start"), F.col("tail_before.end").alias("end"))).when(
        F.col("head.next_start").isNotNull(), F.struct(F.col("head.next_start").alias("start"), F.col("head.end").alias("end")))
    segments = segments.withColumn("fresh", fresh).select(
        "k", "s", "goes_on",
        F.coalesce(F.sum(F.col("tail.run") - F.col("goes_on").cast("long")).over(earlier), F.lit(0)).alias("spells_before"),
        F.first("fresh", ignorenulls=True).over(later).alias("next_fresh"),
        F.last("tail.end").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("key_end"))

    is_last = F.col("next_start").isNull()
    joined = runs.join(segments, ["k", "s"]).filter((F.col("run") > 1) | ~F.col("goes_on"))
    return joined.select(
        F.col("k").alias(key), (F.col("spells_before") + F.col("run") - F.col("goes_on").cast("long")).alias("spell_no"), "value.*",
        "start", F.when(is_last, F.col("next_fresh.start")).otherwise(F.col("next_start")).alias("next_start"),
        F.when(~is_last, F.col("end")).when(F.col("next_fresh").isNotNull(), F.col("next_fresh.end")).otherwise(F.col("key_end")).alias("end"))
