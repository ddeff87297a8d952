"""Daily driver roster: change audit, duplicate flags and the reports built on them.

The audit groups roster rows by driver name, orders each group's history and
compares every attribute with its value on the previous row. It answers
questions such as "which drivers ever changed agency?" and feeds a derived
agency transfer history. Duplicate flags show roster keys loaded more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.operators.graph import shared_value_components
from opsmetrics.operators.history import change_flag, ever_flags, previous_values
from opsmetrics.operators.keys import ascending_nulls_last
from opsmetrics.operators.quality import duplicate_groups, flag_duplicates
from opsmetrics.operators.spells import spells
from opsmetrics.plans.last_mile import LastMileRun
from opsmetrics.sources.sinks import stored
from opsmetrics.sources.tables import read_table

# Audited attributes and the name of each one's change flag, in output order.
AUDIT_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("driver_id", "is_driver_id_change"),
    ("agency", "is_agency_transfer"),
    ("fms_vehicle_type", "is_fms_vehicle_type_change"),
    ("station_name", "is_station_change"),
    ("parcel_hub", "is_parcel_hub_change"),
    ("driver_status", "is_driver_status_change"),
    ("driver_name", "is_driver_name_change"),
    ("driver_group_name", "is_driver_group_name_change"),
)
AUDIT_FLAGS = tuple(flag for _, flag in AUDIT_ATTRIBUTES)
ROSTER_KEY = ("status_date", "driver_id")
# Attributes whose changes start a new period of the roster history.
HISTORY_ATTRIBUTES = ("driver_name", "agency", "fms_vehicle_type", "station_name", "driver_status", "driver_group_name")


def default_order(columns: Sequence[str], entity: str = "driver_name") -> list[str]:
    """status_date, driver_id, updated_at, then the remaining columns in table order."""
    first = [c for c in ("status_date", "driver_id", "updated_at") if c in columns]
    return first + [c for c in columns if c not in first and c != entity]


def change_rows(
    roster: DataFrame,
    entity: str = "driver_name",
    order_by: Sequence[str] | None = None,
    attributes: Sequence[tuple[str, str]] = AUDIT_ATTRIBUTES,
) -> DataFrame:
    """Every roster row plus ``prev_<attr>`` and the row-level change flags."""
    order = list(order_by) if order_by is not None else default_order(roster.columns, entity)
    with_prev = previous_values(roster, entity, order, [a for a, _ in attributes])
    return with_prev.select(
        "*", *[change_flag(f"prev_{a}", a).cast("int").alias(flag) for a, flag in attributes]
    )


def audit_changes(
    roster: DataFrame,
    entity: str = "driver_name",
    order_by: Sequence[str] | None = None,
    attributes: Sequence[tuple[str, str]] = AUDIT_ATTRIBUTES,
) -> DataFrame:
    """Change audit: previous value, changed flag and ever-changed flag per attribute.

    Rows are grouped by ``entity`` (NULL entities form one group) and ordered by
    ``order_by`` ascending with NULLs last. A change to or from NULL is no change.
    ``<flag>_all`` is 1 on every row of a non-NULL entity that has a flagged row.
    Unknown input columns pass through.
    """
    rows = change_rows(roster, entity, order_by, attributes)
    return ever_flags(rows, entity, [flag for _, flag in attributes])


def driver_attribute_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change audit over the whole daily driver roster, with all columns that it has."""
    return _audit_once(read_table(spark, source_dir, "driver_days", extra=True))


def _audit_once(table: DataFrame) -> DataFrame:
    """The change audit with its flagged rows stored: the output and the ever-changed flags both read them."""
    return ever_flags(stored(change_rows(table)), "driver_name", AUDIT_FLAGS)


def productivity_change_audit(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Change audit over the driver productivity report: which drivers changed agency, station or vehicle while at work."""
    return _audit_once(LastMileRun.load(spark, source_dir, start, end).productivity())


def drivers_ever_changed_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver names whose agency ever changed, with the first change day and the number of changes."""
    rows = change_rows(read_table(spark, source_dir, "driver_days"))
    return (
        rows.filter(F.col("driver_name").isNotNull() & (F.col("is_agency_transfer") == 1))
        .groupBy("driver_name")
        .agg(F.min("status_date").alias("first_change_date"), F.count(F.lit(1)).alias("n_changes"))
    )


def driver_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver name (NULL names as one row): roster rows and rows flagging each change."""
    rows = change_rows(read_table(spark, source_dir, "driver_days"))
    return rows.groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(f).cast("long").alias(f"n_{f}") for f in AUDIT_FLAGS]
    )


def agency_transfer_history_from_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agency transfer history derived from the roster's agency changes."""
    rows = change_rows(read_table(spark, source_dir, "driver_days"))
    return (
        rows.filter((F.col("is_agency_transfer") == 1) & F.col("driver_id").isNotNull())
        .select("driver_id", F.col("status_date").alias("transfer_date"), F.col("agency").alias("agency_history"))
        .distinct()
    )


def driver_day_duplicate_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every roster row with ``is_duplicate`` = 1 when its (day, driver) key repeats."""
    return flag_duplicates(read_table(spark, source_dir, "driver_days", extra=True), ROSTER_KEY)


def driver_day_duplicate_flags_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every roster row with ``is_duplicate`` = 1 when its (day, driver) key repeats within the load of its ``updated_at``.

    A driver-day that a later load brings again is no duplicate: it tells which load itself was faulty.
    """
    return flag_duplicates(read_table(spark, source_dir, "driver_days", extra=True), ("updated_at", *ROSTER_KEY))


def roster_history(roster: DataFrame, attributes: Sequence[str] = HISTORY_ATTRIBUTES) -> DataFrame:
    """One row per driver and period of unchanged ``attributes``, for lookups by day.

    Of several rows of a driver and day the one loaded last counts (a NULL load time is the earliest), then the
    first one by the other columns in table order, NULLs last. ``valid_to`` is the start of the driver's next
    period, NULL for the last one; days without a row end no period. NULL equals NULL.
    """
    loaded = F.col("updated_at")
    others = [c for c in roster.columns if c not in (*ROSTER_KEY, "updated_at")]
    latest_first = F.struct(loaded.isNull().alias("unknown"), (-F.unix_micros(loaded)).alias("age"), ascending_nulls_last(*others).alias("row"))
    days = roster.groupBy(*ROSTER_KEY).agg(F.min(latest_first).alias("first")).select(*ROSTER_KEY, *[f"first.row.{a}" for a in attributes])
    periods = spells(days, "driver_id", F.trunc("status_date", "month"), ["status_date"], attributes)
    return periods.select(
        "driver_id", F.col("start.status_date").alias("valid_from"), F.col("next_start.status_date").alias("valid_to"), *attributes)


def driver_roster_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily roster as periods of unchanged driver attributes."""
    return roster_history(read_table(spark, source_dir, "driver_days"))


def driver_day_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (day, driver) keys with their row and distinct-row counts."""
    return duplicate_groups(read_table(spark, source_dir, "driver_days"), ROSTER_KEY)


def identity_clusters(roster: DataFrame, id_col: str = "driver_id", name_col: str = "driver_name") -> DataFrame:
    """Cluster ids linked through shared names: every id with the smallest id of
    its connected component and the component's number of ids."""
    nodes = roster.filter(F.col(id_col).isNotNull()).select(id_col)
    edges = roster.filter(F.col(id_col).isNotNull() & F.col(name_col).isNotNull()).select(id_col, name_col)
    labels = shared_value_components(nodes, edges, id_col, name_col)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        id_col, F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long")
    )


def driver_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver ids grouped through shared roster names (id changes and namesakes)."""
    return identity_clusters(read_table(spark, source_dir, "driver_days"))
