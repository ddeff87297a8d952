"""What happens to each parcel: who held it when, where it waits, how long it takes, and whether its first day out delivered it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.functions.columns import json_int, utc_date_of_epoch
from opsmetrics.operators.spells import spells
from opsmetrics.plans.last_mile import active_operator_ids, resolved_driver_id, scan_candidates
from opsmetrics.rules import DEFAULT_END, DEFAULT_RULES, DEFAULT_START, Rules, as_date
from opsmetrics.sources.tables import read_table

DAY_SECONDS = 86400

#: Shares of parcels, in percent, whose lead times are reported.
LEAD_TIME_PERCENTS = {"median_seconds": 50, "p90_seconds": 90}


def custody_scans(tracking: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(shipment_id, ctime, status, holder) of all scans that tell who holds a parcel.

    The holder is the scanning driver. Where a handover is only assigned it is still the previous driver,
    whom the payload names. Scans without a holder or a time tell nothing.
    """
    scans = scan_candidates(tracking, None, None, rules, more=("ctime", "content"))
    admitted = scans.join(active_operator_ids(tracking, None, None), "user_id", "left_semi")
    holder = F.when(F.col("status") == rules.handover_assigned, json_int("content", "pre_driver_id").cast("long")).otherwise(
        resolved_driver_id(F.col("user_id"), F.col("operator")))
    return admitted.select("shipment_id", "ctime", "status", holder.alias("holder")).filter("holder IS NOT NULL AND ctime IS NOT NULL")


def custody_history(tracking: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per spell in which a parcel stays with one driver, numbered by parcel.

    Scans are ordered by time, then status, then holder. A spell ends when the next one starts. A driver who
    gets the parcel back starts a new spell. Repeated scans change nothing.
    """
    held = spells(custody_scans(tracking, rules), "shipment_id", F.floor(F.col("ctime") / DAY_SECONDS), ["ctime", "status", "holder"], ["holder"], ["status"])
    return held.select(
        "shipment_id", "spell_no", F.col("holder").alias("driver_id"), F.col("start.ctime").alias("from_ctime"),
        F.col("next_start.ctime").alias("to_ctime"), F.col("end.status").alias("last_status"))


def parcel_custody_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who held each parcel from when to when, over the whole scan log: traces lost parcels and disputed handovers."""
    return custody_history(read_table(spark, source_dir, "tracking"))


def timed_scans(tracking: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scans of the market's local feed that have a time, with ``day``, the local day of that time."""
    return tracking.filter(
        (F.col("region_code") == rules.region) & (F.col("tz_type") == rules.tz_type) & F.col("ctime").isNotNull()
    ).withColumn("day", utc_date_of_epoch("ctime", rules.local_utc_offset_hours))


def first_attempts(tracking: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per parcel that went out: day and station of its dispatch, and whether it was delivered that day or on a later one.

    The dispatch is the first scan that sends a parcel out; at one time the smallest station counts, NULL
    last. Only deliveries from then on count. Days are local ones of the scan times.
    """
    status, ctime = F.col("status"), F.col("ctime")
    scans = timed_scans(tracking, rules).filter(status.isin(*rules.delivery_assigned, *rules.delivery_success))
    station = F.col("content_station_id")

    def delivered(when: Column) -> Column:
        return F.max(F.when(status.isin(*rules.delivery_success), when))

    # Two sums that combine before the shuffle, so no parcel's scans ever meet in one task. Whether the dispatch was
    # followed by a delivery on its own day shows in that day's last delivery, otherwise in the last one of all.
    by_day = scans.groupBy("shipment_id", "day").agg(
        F.min(F.when(status.isin(*rules.delivery_assigned), F.struct(ctime, station.isNull().alias("unknown"), station))).alias("out"),
        delivered(ctime).alias("last_delivery"))
    first = F.when(F.col("out").isNotNull(), F.struct("out", "day", "last_delivery"))
    parcels = by_day.groupBy("shipment_id").agg(F.min(first).alias("first"), F.max("last_delivery").alias("last_delivery")).filter("first IS NOT NULL")
    same_day = F.coalesce(F.col("first.last_delivery") >= F.col("first.out.ctime"), F.lit(False))
    at_all = F.coalesce(F.col("last_delivery") >= F.col("first.out.ctime"), F.lit(False))
    return parcels.select(
        "shipment_id", F.col("first.day").alias("dispatch_date"), F.col("first.out.content_station_id").alias("station_id"),
        same_day.alias("same_day"), (at_all & ~same_day).alias("later"))


def first_attempt_delivery_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: parcels that first went out, and how many of them were delivered that day, later, or not at all."""
    parcels = first_attempts(read_table(spark, source_dir, "tracking"))
    counts = parcels.groupBy("dispatch_date", "station_id").agg(
        F.count("*").alias("parcels"), F.count_if("same_day").alias("delivered_same_day"), F.count_if("later").alias("delivered_later"))
    return counts.select(
        "*", (F.col("parcels") - F.col("delivered_same_day") - F.col("delivered_later")).alias("undelivered"),
        (F.col("delivered_same_day") / F.col("parcels")).alias("same_day_rate"))


def station_backlog(tracking: DataFrame, start: dt.date, end: dt.date, idle_days: int = 3, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Undelivered parcels at each station at the end of each day, and those of them without a new scan for ``idle_days``.

    A parcel lies at the station of its latest scan that names one; at one time the highest status, then the
    highest station counts. It leaves the backlog on the day of its first delivery scan, for good. Scans from
    before ``start`` count. Repeated scans change nothing.

    A parcel's day is one row, however often it was scanned. From one such day to the next the parcel stays where it is, so
    it adds one to the station's running sum when it comes and takes one off when it goes; days of waiting add no rows.
    """
    status, station = F.col("status"), F.col("content_station_id")
    # What happens after the last reported day doesn't matter; a bound on the time itself reaches the Parquet scan.
    after = int((end - dt.date(1970, 1, 1)).days + 1) * DAY_SECONDS - rules.local_utc_offset_hours * 3600
    days = timed_scans(tracking.filter(F.col("ctime") < after), rules).groupBy("shipment_id", "day").agg(
        F.max(F.when(station.isNotNull(), F.struct("ctime", "status", station)))["content_station_id"].alias("station_id"),
        F.max(status.isin(*rules.delivery_success)).alias("delivered"))
    parcel = Window.partitionBy("shipment_id")  # at most a row for each day
    waits = (
        days.withColumn("delivery_day", F.min(F.when(F.col("delivered"), F.col("day"))).over(parcel))
        .filter("station_id IS NOT NULL")
        .withColumn("next_day", F.lead("day").over(parcel.orderBy("day")))
        .withColumn("since", F.greatest("day", F.lit(start)))
        .withColumn("until", F.least("next_day", "delivery_day", F.lit(end + dt.timedelta(days=1))))
        .filter("since < until"))
    idle_since = F.least(F.greatest(F.date_add("day", idle_days), "since"), "until")

    def change(day: Column, parcels: int, idle: int) -> Column:
        return F.struct(day.alias("day"), F.lit(parcels).alias("parcels"), F.lit(idle).alias("idle_parcels"))

    changes = waits.select(
        "station_id", F.inline(F.array(change(F.col("since"), 1, 0), change(idle_since, 0, 1), change(F.col("until"), -1, -1)))
    ).groupBy("station_id", "day").agg(F.sum("parcels").alias("parcels"), F.sum("idle_parcels").alias("idle_parcels"))
    # One row per station and day from here on.
    by_day = Window.partitionBy("station_id").orderBy("day")
    levels = changes.select(
        "station_id", "day", F.lead("day").over(by_day).alias("next_day"),
        F.sum("parcels").over(by_day).alias("parcels"), F.sum("idle_parcels").over(by_day).alias("idle_parcels")).filter("parcels > 0")
    return levels.select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("backlog_date"), "station_id", "parcels", "idle_parcels")


def station_backlog_by_day(spark: SparkSession, source_dir: str, start=None, end=None, idle_days: int = 3) -> DataFrame:
    """How many undelivered parcels lie at each station at the end of each day, and how many of them have stopped moving."""
    return station_backlog(read_table(spark, source_dir, "tracking"), as_date(start, DEFAULT_START), as_date(end, DEFAULT_END), idle_days)


def milestones(tracking: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per delivered parcel the times of its first scan, its dispatch, and its first delivery scan not before the dispatch.

    Parcels that never went out, or weren't delivered since, are left out.
    """
    status, ctime = F.col("status"), F.col("ctime")
    out, done = status.isin(*rules.delivery_assigned), status.isin(*rules.delivery_success)
    # A parcel's scans are put in order within a day only. A delivery on the day of dispatch must follow it; on later days
    # the first one counts, which one row per parcel and day tells.
    out_today = F.min(F.when(out, ctime)).over(Window.partitionBy("shipment_id", "day"))
    days = timed_scans(tracking, rules).select("shipment_id", "day", "ctime", "status").withColumn("out_today", out_today).groupBy("shipment_id", "day").agg(
        F.min("ctime").alias("first"), F.min("out_today").alias("dispatch"), F.min(F.when(done, ctime)).alias("delivery"),
        F.min(F.when(done & (ctime >= F.col("out_today")), ctime)).alias("delivery_after_dispatch"))
    dispatch_day = F.min(F.when(F.col("dispatch").isNotNull(), F.col("day"))).over(Window.partitionBy("shipment_id"))
    delivery = F.when(F.col("day") == F.col("dispatch_day"), F.col("delivery_after_dispatch")).when(F.col("day") > F.col("dispatch_day"), F.col("delivery"))
    return days.withColumn("dispatch_day", dispatch_day).groupBy("shipment_id").agg(
        F.min("first").alias("first"), F.min("dispatch").alias("dispatch"), F.min(delivery).alias("delivery")).filter("delivery IS NOT NULL")


def exact_percentiles(values: DataFrame, keys: list[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group the number of rows, as ``parcels``, and for each name the smallest value that its percentage of rows don't exceed.

    Exact and never interpolated. Rows are counted by value first, so a group is as large as its distinct values.
    NULL keys form one group.
    """
    counts = values.groupBy(*keys, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("up_to", F.sum("n").over(group.orderBy(value))).withColumn("parcels", F.sum("n").over(group))
    return ranked.groupBy(*keys).agg(F.sum("n").alias("parcels"), *[
        F.min(F.when(F.col("up_to") * 100 >= F.col("parcels") * percent, F.col(value))).alias(name) for name, percent in percents.items()])


def lead_times(tracking: DataFrame, shipments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Median and 90th percentile of the seconds that delivered parcels took, by destination hub and stage of the way."""
    hubs = shipments.filter((F.col("region_code") == rules.region) & (F.col("tz_type") == rules.tz_type)).select(
        "shipment_id", F.col("dest_station_id").alias("parcel_hub_id")).distinct()

    def stage(name: str, since: str, until: str) -> Column:
        return F.struct(F.lit(name).alias("stage"), (F.col(until) - F.col(since)).alias("seconds"))

    stages = milestones(tracking, rules).join(hubs, "shipment_id", "left").select("parcel_hub_id", F.inline(F.array(
        stage("before_dispatch", "first", "dispatch"), stage("out_for_delivery", "dispatch", "delivery"), stage("total", "first", "delivery"))))
    return exact_percentiles(stages, ["parcel_hub_id", "stage"], "seconds", LEAD_TIME_PERCENTS)


def delivery_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long parcels take per destination hub, and whether the time passes before or after they go out for delivery."""
    return lead_times(read_table(spark, source_dir, "tracking"), read_table(spark, source_dir, "shipments"))
