"""Per-entity histories: previous values, change flags, validity intervals.

``previous_values`` gives the value on the previous row of an entity's ordered
history. A plain ``lag`` over ``partitionBy(entity)`` puts a whole entity into one
task, which breaks when one entity (for example all rows with a NULL name) holds
a large share of the table. Here the history is cut into segments by the first
ordering column (the day): rows are windowed per (entity, segment), and the first
row of a segment takes the last row of the previous segment, found on a table with
one row per segment. The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.operators.keys import ascending_nulls_last, null_safe_key

_EK = "_entity_key"
_SK = "_segment_key"


def previous_values(
    df: DataFrame,
    entity: str,
    order_by: Sequence[str],
    attrs: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<a>`` for each attribute: its value on the previous row of the
    entity, rows ordered by ``order_by`` ascending with NULLs last. NULL entities
    form one group; the first row of a group gets NULL. NULL values are not
    skipped.
    """
    if not order_by:
        raise ValueError("order_by needs at least one column")
    segment, within = order_by[0], list(order_by[1:])
    keyed = df.withColumns({_EK: null_safe_key(entity), _SK: null_safe_key(segment)})

    # Last row of every (entity, segment): one row per segment, partially aggregated.
    last_in_segment = keyed.groupBy(_EK, _SK).agg(
        F.max_by(F.struct(*[F.col(a) for a in attrs]), ascending_nulls_last(*within) if within else F.lit(0))
        .alias("_last")
    )
    # Previous segment's last row, per entity: at most one row per segment value.
    by_segment = Window.partitionBy(_EK).orderBy(F.col(f"{_SK}.{segment}_is_null"), F.col(f"{_SK}.{segment}"))
    carried = last_in_segment.select(_EK, _SK, F.lag("_last").over(by_segment).alias("_carried"))

    # The join leaves rows hash-partitioned by (entity, segment); the window reuses that.
    joined = keyed.join(carried, [_EK, _SK], "left")
    order = [F.col(c).asc_nulls_last() for c in within] or [F.lit(0)]
    in_segment = Window.partitionBy(_EK, _SK).orderBy(*order)
    first = F.row_number().over(in_segment) == 1
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(first, F.col(f"_carried.{a}")).otherwise(F.lag(a).over(in_segment)).alias(f"{prefix}{a}")
            for a in attrs
        ],
    )
    return out


def change_flag(prev: str, cur: str) -> F.Column:
    """1 when the previous and current values are both non-NULL and differ, else 0.

    A change to or from NULL is no change, so A, NULL, B flags nothing.
    """
    return F.when(F.col(prev).isNotNull() & F.col(cur).isNotNull() & (F.col(prev) != F.col(cur)), 1).otherwise(0)


def ever_flags(df: DataFrame, entity: str, flags: Sequence[str], suffix: str = "_all") -> DataFrame:
    """Add ``<flag>_all``: 1 on every row of a non-NULL entity with some row flagged.

    Computed as a per-entity aggregate joined back, not as a window: the aggregate
    is combined map-side, and the join can split a hot entity across tasks.
    NULL entities always get 0.
    """
    per_entity = (
        df.filter(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(*[F.max(F.col(f)).alias(f"{f}{suffix}") for f in flags])
    )
    joined = df.join(per_entity, on=entity, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(f"{f}{suffix}"), F.lit(0)).cast("int").alias(f"{f}{suffix}") for f in flags],
    )


def validity_intervals(
    changes: DataFrame, key: str, start: str, value: str, next_col: str = "next_transfer_date"
) -> DataFrame:
    """Turn change records into half-open intervals ``[start, next start)``.

    Rows of a key are ordered by ``start`` then ``value``, both ascending with
    NULLs last; the last row is open-ended. Of two rows on one day the earlier in
    that order gets an empty interval, so at most one interval contains a day.
    Rows are kept as they are, repeats included.
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_last(), F.col(value).asc_nulls_last())
    return changes.select(*changes.columns, F.lead(start).over(w).alias(next_col))
