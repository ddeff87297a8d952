"""Last-mile driver productivity and the stages it is built from.

Flow for a report window of feed days:

1. ``active_operator_ids`` - scan users with a non-empty operator tag.
2. ``resolve_scans`` - delivery and handover scans of the market's local feed,
   the driver id taken from the operator tag for shared user-0 scans.
3. ``enrich_scans`` - shipment, driver, station, hub, the agency in force that
   day and the weight class; standard-channel parcels and delivery vehicles only.
4. ``first_handovers`` / ``handover_counts`` - parcels handed over, credited to
   the previous driver named in the first handover scan's payload.
5. ``productivity`` - one row per driver, day, station, hub and labels, with
   distinct delivered and handed-over parcels by bulky class.

The station list is broadcast. Adaptive execution chooses the other joins from the
sizes it meets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions.columns import (
    bracketed_id,
    collapse_whitespace,
    contract_label,
    json_int,
    trim_whitespace,
    vehicle_label,
    weight_class,
)
from opsmetrics.operators.aggregates import count_distinct_by, count_distinct_where, tasks_for
from opsmetrics.operators.history import validity_intervals
from opsmetrics.rules import DEFAULT_END, DEFAULT_RULES, DEFAULT_START, Rules, as_date
from opsmetrics.sources.sinks import stored
from opsmetrics.sources.tables import LastMileSources

# Dimension columns of the productivity report, in output order.
PRODUCTIVITY_DIMENSIONS = (
    "status_date", "driver_id", "driver_name", "agency", "station_id", "station_name", "parcel_hub_id",
    "parcel_hub", "driver_group_name", "contract_type", "driver_status", "fms_vehicle_type",
    "driver_region", "driver_subregion",
)
HANDOVER_COUNTS = ("fed_assigned_bulky", "fed_assigned_non_bulky", "fed_success_bulky", "fed_success_non_bulky")
DELIVERY_COUNTS = (
    "delivered_assigned_bulky", "delivered_assigned_non_bulky", "delivered_success_bulky", "delivered_success_non_bulky",
)
# Families the report carries as constant 0 (returns, seller and buyer pick-ups, other services).
PLACEHOLDER_FAMILIES = ("rts", "pick_up_from_seller", "pick_up_from_buyer", "ros")
PLACEHOLDER_COUNTS = tuple(
    f"{family}_{kind}" for family in PLACEHOLDER_FAMILIES
    for kind in ("assigned_bulky", "assigned_non_bulky", "success_bulky", "success_non_bulky")
)

ENRICHED_COLUMNS = (
    "status_date", "driver_region", "parcel_hub_id", "station_id", "driver_subregion", "station_name", "driver_id",
    "driver_name", "contract_type", "driver_status", "fms_vehicle_type", "driver_group_name", "parcel_hub",
    "bulky_type", "shipment_id", "status", "agency",
)


def in_window(df: DataFrame, col: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose ``col`` lies in ``[start, end]``; a literal range, so it prunes partitions and row groups.

    Without ``start`` and ``end`` all rows.
    """
    if start is None and end is None:
        return df
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def active_operator_ids(tracking: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Distinct scan user ids with a non-empty (blank counts) operator tag on some window scan."""
    return (
        in_window(tracking, "biz_date", start, end)
        .filter(F.col("user_id").isNotNull() & (F.col("operator") != ""))
        .select("user_id")
        .distinct()
    )


def resolved_driver_id(user_id: Column, operator: Column) -> Column:
    """The scanning driver: the user id, or for shared user-0 scans the id in the operator tag."""
    return F.when(user_id == 0, bracketed_id(operator).cast("long")).otherwise(user_id)


def resolve_scans(tracking: DataFrame, start: dt.date, end: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Delivery and handover scans of the window with the driver id resolved.

    Keeps the market's local feed, scans with a station, and users that carry an
    operator tag on some window scan. Repeated scans repeat.
    """
    scans = scan_candidates(tracking, start, end, rules)
    admitted = scans.join(active_operator_ids(tracking, start, end), "user_id", "left_semi")
    return with_resolved_driver(admitted)


def scan_candidates(
    tracking: DataFrame, start: dt.date | None, end: dt.date | None, rules: Rules = DEFAULT_RULES, more: tuple[str, ...] = ()
) -> DataFrame:
    """Window scans that ``resolve_scans`` keeps once their user is admitted, with ``more`` of their columns if asked."""
    return in_window(tracking, "biz_date", start, end).filter(
        F.col("status").isin(*rules.scan_statuses)
        & (F.col("region_code") == rules.region)
        & (F.col("tz_type") == rules.tz_type)
        & F.col("content_station_id").isNotNull()
        & F.col("user_id").isNotNull()
    ).select("shipment_id", "user_id", "operator", "status", "content_station_id", "biz_date", *more)


def with_resolved_driver(scans: DataFrame) -> DataFrame:
    """Admitted scans in the resolved-scan layout, the driver id taken from the tag for user 0."""
    return scans.select(
        "shipment_id",
        resolved_driver_id(F.col("user_id"), F.col("operator")).alias("driver_id"),
        "status",
        "content_station_id",
        "biz_date",
    )


def standard_shipments(shipments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parcel master rows of the market's local variant on the standard channel."""
    return shipments.filter(
        (F.col("channel_id") == rules.channel_id)
        & (F.col("region_code") == rules.region)
        & (F.col("tz_type") == rules.tz_type)
    )


def agency_intervals(transfers: DataFrame) -> DataFrame:
    """Non-empty agency validity intervals ``[transfer_date, next_transfer_date)``."""
    iv = validity_intervals(transfers, "driver_id", "transfer_date", "agency_history")
    return iv.filter(
        F.col("transfer_date").isNotNull()
        & (F.col("next_transfer_date").isNull() | (F.col("next_transfer_date") > F.col("transfer_date")))
    )


def agency_validity_intervals_of(transfers: DataFrame) -> DataFrame:
    """Every transfer row with the start of the next one of the same driver."""
    return validity_intervals(transfers, "driver_id", "transfer_date", "agency_history")


def _in_force(day: Column, iv_start: Column, iv_end: Column) -> Column:
    return (day >= iv_start) & (iv_end.isNull() | (day < iv_end))


def agency_on_day(interval_start: Column, interval_agency: Column, current_agency: Column) -> Column:
    """The agency from a matched interval (NULL stays NULL), else the current agency; trimmed."""
    return F.when(interval_start.isNotNull(), trim_whitespace(interval_agency)).otherwise(trim_whitespace(current_agency))


def delivery_drivers(drivers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Driver rows whose raw vehicle type is set and not a denied (non-delivery) type."""
    v = F.col("fms_vehicle_type")
    return drivers.filter(v.isNotNull() & ~v.isin(*rules.denied_vehicle_types))


def enrich_scans(
    scans: DataFrame,
    src: LastMileSources,
    rules: Rules = DEFAULT_RULES,
    facts: tuple[str, ...] = ("status",),
) -> DataFrame:
    """Resolved scans joined to parcel, driver, stations and agency; rows are NOT yet distinct.

    Shipment and driver are required; the two station lookups and the agency
    interval are optional. Driver attributes stay raw. ``facts`` are the columns
    that tell what happened to the parcel.
    """
    ships = standard_shipments(src.shipments, rules).select(
        "shipment_id", "dest_station_id", "chargeable_weight"
    )
    drv = delivery_drivers(src.drivers, rules).select(
        "driver_id", "driver_name", "contract_type", "driver_status", "fms_vehicle_type", "driver_group_name",
        F.col("agency").alias("current_agency"),
    )
    st = F.broadcast(src.stations)
    own_station = st.select(
        F.col("station_id").alias("_own_station"),
        F.col("region_gen").alias("driver_region"),
        F.col("subregion").alias("driver_subregion"),
        F.col("hub").alias("station_name"),
    )
    hub = st.select(F.col("station_id").alias("_hub_station"), F.col("hub").alias("parcel_hub"))
    iv = agency_intervals(src.agency_transfers).select(
        F.col("driver_id").alias("_iv_driver"),
        F.col("transfer_date").alias("_iv_start"),
        F.col("next_transfer_date").alias("_iv_end"),
        F.col("agency_history").alias("_iv_agency"),
    )

    rows = (
        scans.join(ships, "shipment_id")
        .join(drv, "driver_id")
        .join(own_station, F.col("content_station_id") == F.col("_own_station"), "left")
        .join(hub, F.col("dest_station_id") == F.col("_hub_station"), "left")
        .join(
            iv,
            (F.col("driver_id") == F.col("_iv_driver")) & _in_force(F.col("biz_date"), F.col("_iv_start"), F.col("_iv_end")),
            "left",
        )
    )
    return rows.select(
        F.col("biz_date").alias("status_date"),
        "driver_region",
        F.col("dest_station_id").alias("parcel_hub_id"),
        F.col("content_station_id").alias("station_id"),
        "driver_subregion",
        "station_name",
        "driver_id",
        "driver_name",
        "contract_type",
        "driver_status",
        "fms_vehicle_type",
        "driver_group_name",
        "parcel_hub",
        weight_class("chargeable_weight", rules.bulky_weight_limit).alias("bulky_type"),
        "shipment_id",
        *facts,
        agency_on_day(F.col("_iv_start"), F.col("_iv_agency"), F.col("current_agency")).alias("agency"),
    )


def handover_rows(tracking: DataFrame, start: dt.date, end: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Handover scans of the market's local feed in the window, with the payload's previous driver."""
    rows = in_window(tracking, "biz_date", start, end).filter(
        F.col("status").isin(rules.handover_assigned, rules.handover_success)
        & (F.col("region_code") == rules.region)
        & (F.col("tz_type") == rules.tz_type)
    )
    return rows.select("biz_date", "shipment_id", "status", "ctime", json_int("content", "pre_driver_id").alias("pre_driver_id"))


# Packing (scan time, 32-bit number) into one decimal: the time times this factor plus the number shifted to
# 1..2^32 (0 for NULL). Its min is the earliest time, then NULL first, then the smallest number.
_TIME_FACTOR = 10**10
_ID_SHIFT = 2**31 + 1


def _packed(seconds: str, number: str) -> Column:
    return F.col(seconds).cast("decimal(38,0)") * F.lit(_TIME_FACTOR) + F.coalesce(F.col(number).cast("long") + F.lit(_ID_SHIFT), F.lit(0))


def _unpacked(packed: str) -> tuple[Column, Column]:
    """The time and the number of a packed value."""
    low = F.pmod(F.col(packed), F.lit(_TIME_FACTOR))
    seconds = ((F.col(packed) - low) / F.lit(_TIME_FACTOR)).cast("long")
    return seconds, F.when(low != 0, low.cast("long") - F.lit(_ID_SHIFT)).cast("int")


def earliest_handovers(rows: DataFrame) -> DataFrame:
    """First handover per (day, shipment, status) of ``handover_rows`` output.

    The earliest non-NULL ``ctime`` wins; among scans at that time the smallest
    payload id, NULL first. The order is packed into one decimal so the min is a
    hash aggregation combined map-side (a min over a struct would sort every
    row); a min is also what a streaming aggregation keeps up to date.
    """
    first_time, first_id = _unpacked("_first")
    return (
        rows.groupBy("biz_date", "shipment_id", "status")
        .agg(F.min(_packed("ctime", "pre_driver_id")).alias("_first"))
        .select(
            "biz_date", "shipment_id", "status",
            F.timestamp_seconds(first_time).alias("first_feeding_time"),
            first_id.alias("pre_driver_id"),
        )
    )


def first_handovers_of(tracking: DataFrame, start: dt.date, end: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First handover scan per (day, shipment, status) and the previous driver in its payload."""
    return earliest_handovers(handover_rows(tracking, start, end, rules))


def handover_counts_of(
    firsts: DataFrame, scanned_driver_ids: DataFrame, src: LastMileSources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parcels handed over per (day, driver id, raw driver name), by stored bulky class.

    Only handovers naming a driver seen in the enriched scans count; each is
    combined with every driver row of that id and needs a standard shipment row.
    """
    credited = firsts.join(
        scanned_driver_ids.select(F.col("driver_id").alias("pre_driver_id")), "pre_driver_id", "left_semi"
    )
    drv = src.drivers.select(
        F.col("driver_id").alias("pre_driver_id"), "driver_id", "driver_name"
    )
    ships = standard_shipments(src.shipments, rules).select("shipment_id", "bulky_type")
    rows = credited.join(drv, "pre_driver_id").join(ships, "shipment_id").withColumnRenamed("biz_date", "fed_date")
    s, b = F.col("status"), F.col("bulky_type")
    return count_distinct_where(
        rows,
        ["fed_date", "driver_id", "driver_name"],
        "shipment_id",
        {
            "fed_assigned_bulky": (s == rules.handover_assigned) & (b == 1),
            "fed_assigned_non_bulky": (s == rules.handover_assigned) & (b == 0),
            "fed_success_bulky": (s == rules.handover_success) & (b == 1),
            "fed_success_non_bulky": (s == rules.handover_success) & (b == 0),
        },
    )


def kept_for_report(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Enriched rows whose agency is set and is not the excluded (in-house) agency."""
    return enriched.filter(F.col("agency").isNotNull() & (F.col("agency") != rules.excluded_agency))


def parcels_by_driver(
    scans: DataFrame, src: LastMileSources, rules: Rules = DEFAULT_RULES, tasks: int | None = None
) -> DataFrame:
    """Resolved scans as one enriched row per parcel, driver, station and day: was it ``assigned``, was it ``delivered``?

    Scans are grouped while they are narrow, before the lookups add their labels; ``tasks`` share them.
    Repeated rows of a lookup repeat the result's.
    """
    status = F.col("status")
    by_parcel = scans.repartition(tasks, "shipment_id") if tasks else scans.repartition("shipment_id")
    visits = by_parcel.groupBy("shipment_id", "driver_id", "content_station_id", "biz_date").agg(
        F.max(status.isin(*rules.delivery_assigned)).alias("assigned"), F.max(status.isin(*rules.delivery_success)).alias("delivered")
    )
    return enrich_scans(visits, src, rules, ("assigned", "delivered"))


def productivity(
    parcels: DataFrame, handovers: DataFrame, rules: Rules = DEFAULT_RULES, tasks: int | None = None
) -> DataFrame:
    """The productivity report from the rows of ``parcels_by_driver`` and handover counts.

    One row per distinct 14 dimensions (names, contracts and vehicles normalized)
    and four handover counts; distinct delivered parcels by bulky class. ``tasks``
    share the parcels; without it adaptive execution deals them out.
    """
    kept = kept_for_report(parcels, rules)
    fed = handovers.select(
        F.col("fed_date").alias("_fd"), F.col("driver_id").alias("_fid"), F.col("driver_name").alias("_fname"),
        *HANDOVER_COUNTS,
    )
    joined = kept.join(
        fed,
        (F.col("driver_id") == F.col("_fid")) & (F.col("status_date") == F.col("_fd")) & (F.col("driver_name") == F.col("_fname")),
        "left",
    )
    rows = joined.select(
        "status_date", "driver_id",
        collapse_whitespace("driver_name").alias("driver_name"),
        "agency", "station_id", "station_name", "parcel_hub_id", "parcel_hub", "driver_group_name",
        contract_label("contract_type", rules.independent_contractor, rules.subcontractor).alias("contract_type"),
        "driver_status",
        vehicle_label("fms_vehicle_type", rules.vehicle_labels).alias("fms_vehicle_type"),
        "driver_region", "driver_subregion",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in HANDOVER_COUNTS],
        "shipment_id", "assigned", "delivered", "bulky_type",
    )
    if tasks:
        rows = rows.repartition(tasks, "shipment_id", "driver_id")
    assigned, success, b = F.col("assigned"), F.col("delivered"), F.col("bulky_type")
    keys = [*PRODUCTIVITY_DIMENSIONS, *HANDOVER_COUNTS]
    counts = count_distinct_where(
        rows, keys, "shipment_id",
        {
            "delivered_assigned_bulky": assigned & (b == 1),
            "delivered_assigned_non_bulky": assigned & (b == 0),
            "delivered_success_bulky": success & (b == 1),
            "delivered_success_non_bulky": success & (b == 0),
        },
    )
    return counts.select(
        *PRODUCTIVITY_DIMENSIONS, *DELIVERY_COUNTS, *HANDOVER_COUNTS,
        *[F.lit(0).cast("int").alias(c) for c in PLACEHOLDER_COUNTS],
    )


class LastMileRun:
    """The stages of one report window, built once and shared by the reports."""

    def __init__(self, src: LastMileSources, start, end, rules: Rules = DEFAULT_RULES):
        self.src = src
        self.start = as_date(start, DEFAULT_START)
        self.end = as_date(end, DEFAULT_END)
        self.rules = rules
        self._parcels: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str, start=None, end=None, rules: Rules = DEFAULT_RULES):
        return cls(LastMileSources.load(spark, source_dir), start, end, rules)

    def resolved(self) -> DataFrame:
        return resolve_scans(self.src.tracking, self.start, self.end, self.rules)

    def enriched_rows(self) -> DataFrame:
        return enrich_scans(self.resolved(), self.src, self.rules)

    def enriched(self) -> DataFrame:
        return self.enriched_rows().distinct().select(*ENRICHED_COLUMNS)

    def first_handovers(self) -> DataFrame:
        return first_handovers_of(self.src.tracking, self.start, self.end, self.rules)

    def scanned_driver_ids(self) -> DataFrame:
        return self.enriched_rows().select("driver_id").distinct()

    def handover_counts(self) -> DataFrame:
        return handover_counts_of(self.first_handovers(), self.scanned_driver_ids(), self.src, self.rules)

    def parcels(self) -> DataFrame:
        """The rows of ``parcels_by_driver``, computed once into the shared checkpoint folder.

        The productivity report reads them twice: its rows, and only the driver
        ids for handover credit. A lost executor starts again from the written
        rows, not from the scan log.
        """
        if self._parcels is None:
            tasks = tasks_for(scan_candidates(self.src.tracking, self.start, self.end, self.rules))
            self._parcels = stored(parcels_by_driver(self.resolved(), self.src, self.rules, tasks))
        return self._parcels

    def productivity(self) -> DataFrame:
        tasks = tasks_for(self.parcels())
        scanned = self.parcels().select("driver_id").distinct()
        firsts = self.first_handovers().repartition(tasks, "shipment_id")
        credit = handover_counts_of(firsts, scanned, self.src, self.rules)
        return productivity(self.parcels(), credit, self.rules, tasks)


# Queries over the default window, each taking (spark, source_dir).


def active_operator_ids_report(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Scan user ids with a non-empty operator tag in the window."""
    run = LastMileRun.load(spark, source_dir, start, end)
    return active_operator_ids(run.src.tracking, run.start, run.end)


def resolved_scans(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Delivery and handover scans of the window with resolved driver ids."""
    return LastMileRun.load(spark, source_dir, start, end).resolved()


def enriched_scans(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Distinct enriched scans of the window."""
    return LastMileRun.load(spark, source_dir, start, end).enriched()


def first_handovers(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """First handover scan per day, shipment and status."""
    return LastMileRun.load(spark, source_dir, start, end).first_handovers()


def handover_counts(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Parcels handed over per driver and day, by stored bulky class."""
    return LastMileRun.load(spark, source_dir, start, end).handover_counts()


def driver_daily_productivity(
    spark: SparkSession, source_dir: str, start=None, end=None, excluded_agency: str = DEFAULT_RULES.excluded_agency
) -> DataFrame:
    """Driver productivity per day, station and hub for ``[start, end]``."""
    from dataclasses import replace

    rules = replace(DEFAULT_RULES, excluded_agency=excluded_agency)
    return LastMileRun.load(spark, source_dir, start, end, rules).productivity()


def driver_productivity_to_date(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """Productivity from the first report day up to the day before ``run_date``."""
    day = as_date(run_date, dt.date(2024, 10, 22))
    return driver_daily_productivity(spark, source_dir, DEFAULT_START, day - dt.timedelta(days=1))


def normalized_driver_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver list with reporting labels for names, contracts and vehicles."""
    drivers = LastMileSources.load(spark, source_dir).drivers
    return drivers.select(
        "driver_id",
        collapse_whitespace("driver_name").alias("driver_name"),
        contract_label("contract_type").alias("contract_type"),
        vehicle_label("fms_vehicle_type").alias("fms_vehicle_type"),
    )


def agency_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agency transfer rows with the start of each driver's next transfer."""
    return agency_validity_intervals_of(LastMileSources.load(spark, source_dir).agency_transfers)


def agency_by_day(drivers: DataFrame, transfers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Agency of every driver row on every window day: the transfer in force, else the current agency.

    The day grid is generated per driver row (no cross join); the interval lookup
    is an equi-join on driver id with a range condition.
    """
    days = drivers.select(
        "driver_id", F.col("agency").alias("current_agency"),
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("status_date"),
    )
    iv = agency_intervals(transfers).select(
        F.col("driver_id").alias("_iv_driver"), F.col("transfer_date").alias("_iv_start"),
        F.col("next_transfer_date").alias("_iv_end"), F.col("agency_history").alias("_iv_agency"),
    )
    joined = days.join(
        iv,
        (F.col("driver_id") == F.col("_iv_driver")) & _in_force(F.col("status_date"), F.col("_iv_start"), F.col("_iv_end")),
        "left",
    )
    return joined.select(
        "driver_id", "status_date",
        agency_on_day(F.col("_iv_start"), F.col("_iv_agency"), F.col("current_agency")).alias("agency"),
    ).distinct()


def driver_agency_by_day(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """The agency each listed driver belongs to on each window day."""
    run = LastMileRun.load(spark, source_dir, start, end)
    return agency_by_day(run.src.drivers, run.src.agency_transfers, run.start, run.end)


def agency_headcount_by_day(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Listed drivers per agency and day."""
    run = LastMileRun.load(spark, source_dir, start, end)
    per_day = agency_by_day(run.src.drivers, run.src.agency_transfers, run.start, run.end)
    return per_day.groupBy("status_date", "agency").agg(F.count_distinct("driver_id").alias("drivers"))


def station_daily_deliveries(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Drivers and distinct parcels assigned, delivered and delivered bulky, per station and day."""
    run = LastMileRun.load(spark, source_dir, start, end)
    return station_counts(run.enriched_rows(), run.rules)


def station_counts(enriched_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per station and day: distinct drivers and distinct parcels assigned, delivered, delivered bulky."""
    s = F.col("status")
    return count_distinct_by(
        enriched_rows, ["status_date", "station_id"],
        {
            "drivers": ("driver_id", None),
            "assigned": ("shipment_id", s.isin(*rules.delivery_assigned)),
            "delivered": ("shipment_id", s.isin(*rules.delivery_success)),
            "bulky_delivered": ("shipment_id", s.isin(*rules.delivery_success) & (F.col("bulky_type") == 1)),
        },
    )


def agency_daily_deliveries(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Drivers and delivered parcels per agency (in force that day) and day."""
    run = LastMileRun.load(spark, source_dir, start, end)
    return count_distinct_by(
        run.enriched_rows(), ["status_date", "agency"],
        {
            "drivers": ("driver_id", None),
            "delivered": ("shipment_id", F.col("status").isin(*run.rules.delivery_success)),
        },
    )


def driver_day_productivity_rollup(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per driver and day: productivity rows and distinct parcels assigned and delivered, any class."""
    run = LastMileRun.load(spark, source_dir, start, end)
    rows = run.productivity().groupBy("status_date", "driver_id").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = count_distinct_where(
        kept_for_report(run.parcels(), run.rules), ["status_date", "driver_id"], "shipment_id",
        {"delivered_assigned": F.col("assigned"), "delivered_success": F.col("delivered")},
    )
    out = rows.join(totals, ["status_date", "driver_id"])
    return out.select(
        "status_date", "driver_id", "n_rows", "delivered_assigned", "delivered_success",
        F.when(F.col("delivered_assigned") > 0, F.col("delivered_success") / F.col("delivered_assigned")).alias("success_rate"),
    )


def productivity_duplicate_flags(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Productivity rows flagged when their (day, driver) key repeats."""
    from opsmetrics.operators.quality import flag_duplicates

    return flag_duplicates(LastMileRun.load(spark, source_dir, start, end).productivity(), ["status_date", "driver_id"])


def multi_station_driver_days(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Driver-days scanned at two or more stations, with the sorted station ids.

    The station list of a driver-day holds distinct station ids only, so it is
    bounded by the size of the station table.
    """
    scans = LastMileRun.load(spark, source_dir, start, end).resolved().filter(F.col("driver_id").isNotNull())
    per_station = scans.select("biz_date", "driver_id", "content_station_id").distinct()
    return (
        per_station.groupBy("biz_date", "driver_id")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.sort_array(F.collect_list("content_station_id")).alias("stations"))
        .filter(F.col("n_stations") >= 2)
    )


def scan_station_resolution(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Station of each window scan, falling back to the last station of its route path."""
    from opsmetrics.functions.columns import last_path_id

    run = LastMileRun.load(spark, source_dir, start, end)
    rows = in_window(run.src.tracking, "biz_date", run.start, run.end)
    return rows.select(
        "shipment_id", "status", "biz_date", "content_station_id",
        last_path_id("order_path").alias("path_station_id"),
    ).withColumn("station_id", F.coalesce("content_station_id", "path_station_id"))


def operator_tag_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct operator tag with the id it yields and how often it occurs."""
    tracking = LastMileSources.load(spark, source_dir).tracking
    per_tag = (
        tracking.filter(F.col("operator").isNotNull())
        .groupBy("operator")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("user_id") == 0, 1)).alias("n_user0_rows"))
    )
    return per_tag.select("operator", bracketed_id("operator").alias("tag_id"), "n_rows", "n_user0_rows")


def shipment_first_last_scan(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First and last scan time and status of every shipment in the market's local feed."""
    tracking = LastMileSources.load(spark, source_dir).tracking
    rows = tracking.filter(
        (F.col("region_code") == rules.region) & (F.col("tz_type") == rules.tz_type) & F.col("ctime").isNotNull()
    )
    scan = _packed("ctime", "status")
    agg = rows.groupBy("shipment_id").agg(
        F.min(scan).alias("_first"), F.max(scan).alias("_last"), F.count(F.lit(1)).alias("n_scans")
    )
    (first_time, first_status), (last_time, last_status) = _unpacked("_first"), _unpacked("_last")
    return agg.select(
        "shipment_id",
        first_time.alias("first_ctime"), last_time.alias("last_ctime"),
        first_status.alias("first_status"), last_status.alias("last_status"),
        "n_scans",
    )


def bulky_class_mismatch(spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shipment variants whose stored bulky class is missing or disagrees with their weight."""
    ships = LastMileSources.load(spark, source_dir).shipments
    rows = (
        ships.filter(F.col("chargeable_weight").isNotNull())
        .select("shipment_id", "region_code", "tz_type", "chargeable_weight", "bulky_type")
        .distinct()
        .withColumn("weight_class", weight_class("chargeable_weight", rules.bulky_weight_limit))
    )
    return rows.filter(F.col("bulky_type").isNull() | (F.col("bulky_type") != F.col("weight_class")))


def handover_credit_breakdown(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per day and handover status: first handovers credited to a driver, and why the others are not."""
    run = LastMileRun.load(spark, source_dir, start, end)
    known = run.src.drivers.select(F.col("driver_id").alias("_known")).distinct()
    scanned = run.scanned_driver_ids().select(F.col("driver_id").alias("_scanned"))
    rows = (
        run.first_handovers()
        .join(known, F.col("pre_driver_id") == F.col("_known"), "left")
        .join(scanned, F.col("pre_driver_id") == F.col("_scanned"), "left")
    )
    pre = F.col("pre_driver_id")
    no_pre = pre.isNull()
    unknown = pre.isNotNull() & F.col("_known").isNull()
    not_in_scans = F.col("_known").isNotNull() & F.col("_scanned").isNull()
    creditable = F.col("_scanned").isNotNull() & F.col("_known").isNotNull()

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return rows.groupBy("biz_date", "status").agg(
        F.count(F.lit(1)).alias("handovers"),
        n(no_pre).alias("no_pre_driver"),
        n(unknown).alias("unknown_driver"),
        n(not_in_scans).alias("not_in_scans"),
        n(creditable).alias("creditable"),
    )


def scan_lookup_misses(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Per day: resolved scans lacking a driver, a shipment or a station in the lookups."""
    run = LastMileRun.load(spark, source_dir, start, end)
    r = run.rules
    drivers = run.src.drivers.select(F.col("driver_id").alias("_d")).distinct()
    ships = (
        run.src.shipments.filter((F.col("region_code") == r.region) & (F.col("tz_type") == r.tz_type))
        .select(F.col("shipment_id").alias("_s")).distinct()
    )
    stations = run.src.stations.select(F.col("station_id").alias("_st")).distinct()
    rows = (
        run.resolved()
        .join(drivers, F.col("driver_id") == F.col("_d"), "left")
        .join(ships, F.col("shipment_id") == F.col("_s"), "left")
        .join(stations, F.col("content_station_id") == F.col("_st"), "left")
    )
    return rows.groupBy("biz_date").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.col("_d").isNull(), 1)).alias("no_driver"),
        F.count(F.when(F.col("_s").isNull(), 1)).alias("no_shipment"),
        F.count(F.when(F.col("_st").isNull(), 1)).alias("no_station"),
    )
