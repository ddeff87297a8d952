"""How drivers work: their shifts, and what a change of agency does to their deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.functions.columns import trim_whitespace
from opsmetrics.operators.aggregates import count_distinct_by, count_distinct_where
from opsmetrics.plans.last_mile import active_operator_ids, agency_intervals, resolve_scans, resolved_driver_id, scan_candidates
from opsmetrics.rules import DEFAULT_RULES, Rules
from opsmetrics.sources.sinks import stored
from opsmetrics.sources.tables import read_table

DAY_SECONDS = 86400


def _run_start(time: str, before: str, max_gap: int, order) -> Column:
    """Start of the run that a row belongs to: the latest time more than ``max_gap`` after the one before."""
    begins = F.col(before).isNull() | (F.col(time) - F.col(before) > max_gap)
    return F.last(F.when(begins, F.col(time)), ignorenulls=True).over(order)


def work_shifts(tracking: DataFrame, max_gap: int = 4 * 3600, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per shift: a driver's scans with no more than ``max_gap`` seconds from one to the next.

    Shared accounts count for the driver named in the tag. Scans without a driver or a time are left out. Repeated
    scans change nothing. ``delivered_per_hour`` is NULL for shifts without length.

    Scans are put in order within a driver's day; whether a run of scans goes on overnight is decided on one row per run.
    """
    candidates = scan_candidates(tracking, None, None, rules, more=("ctime",))
    admitted = candidates.join(active_operator_ids(tracking, None, None), "user_id", "left_semi")
    scans = admitted.select(
        resolved_driver_id(F.col("user_id"), F.col("operator")).alias("driver_id"), F.floor(F.col("ctime") / DAY_SECONDS).alias("day"), "ctime",
        F.col("content_station_id").alias("station"), F.when(F.col("status").isin(*rules.delivery_success), F.col("shipment_id")).alias("parcel"),
    ).filter("driver_id IS NOT NULL AND ctime IS NOT NULL")

    in_day = Window.partitionBy("driver_id", "day").orderBy("ctime")
    # Two steps read the runs' stations and parcels, so they are written once.
    work = stored(
        scans.withColumn("before", F.lag("ctime").over(in_day)).withColumn("run", _run_start("ctime", "before", max_gap, in_day))
        .groupBy("driver_id", "day", "run", "station", "parcel").agg(F.max("ctime").alias("last")))

    by_run = Window.partitionBy("driver_id").orderBy("run")
    runs = work.groupBy("driver_id", "run").agg(F.max("last").alias("run_end")).withColumn("before", F.lag("run_end").over(by_run)).select(
        "driver_id", "run", _run_start("run", "before", max_gap, by_run).alias("shift_start"), "run_end")
    shifts = runs.groupBy("driver_id", "shift_start").agg(F.max("run_end").alias("shift_end"))
    counts = count_distinct_by(
        work.join(runs.select("driver_id", "run", "shift_start"), ["driver_id", "run"]), ["driver_id", "shift_start"],
        {"stations": ("station", None), "delivered": ("parcel", None)})
    seconds = F.col("shift_end") - F.col("shift_start")
    return shifts.join(counts, ["driver_id", "shift_start"]).select(
        "driver_id", "shift_start", "shift_end", "stations", "delivered",
        F.when(seconds > 0, F.col("delivered") / (seconds / 3600)).alias("delivered_per_hour"))


def driver_work_shifts(spark: SparkSession, source_dir: str, max_gap: int = 4 * 3600) -> DataFrame:
    """When each driver worked, and how many parcels they delivered per hour, with night shifts kept whole."""
    return work_shifts(read_table(spark, source_dir, "tracking"), max_gap)


def agency_moves(transfers: DataFrame) -> DataFrame:
    """Drivers' moves from one agency to another: the day, both agencies, and the days on which each stay begins and ends.

    Of several transfers on a day the last one counts. A stay without a known agency is no side of a move.
    """
    stays = agency_intervals(transfers).withColumn("agency", trim_whitespace("agency_history"))
    driver = Window.partitionBy("driver_id").orderBy("transfer_date")  # a driver's transfers are few
    return stays.select(
        "driver_id", "transfer_date", F.lag("agency").over(driver).alias("from_agency"), F.col("agency").alias("to_agency"),
        F.lag("transfer_date").over(driver).alias("from_start"), F.col("next_transfer_date").alias("to_end"),
    ).filter("from_agency <> to_agency")


def transfer_effect(transfers: DataFrame, tracking: DataFrame, days: int = 14, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deliveries per working day before and after moves between two agencies, over up to ``days`` days on each side.

    Only time spent with the two agencies counts, and only moves with a working day on both sides. Repeated rows
    change nothing.
    """
    work = count_distinct_where(
        resolve_scans(tracking, None, None, rules), ["driver_id", "biz_date"], "shipment_id",
        {"delivered": F.col("status").isin(*rules.delivery_success)})
    day, moved = F.col("biz_date"), F.col("transfer_date")
    before = (day < moved) & (day >= F.col("from_start")) & (day >= F.date_sub(moved, days))
    after = (day >= moved) & (F.col("to_end").isNull() | (day < F.col("to_end"))) & (day < F.date_add(moved, days))
    sides = agency_moves(transfers).join(work, "driver_id").filter(before | after)
    is_after = day >= moved
    moves = sides.groupBy("driver_id", "transfer_date", "from_agency", "to_agency").agg(
        F.count_if(~is_after).alias("days_before"), F.sum(F.when(~is_after, F.col("delivered"))).alias("delivered_before"),
        F.count_if(is_after).alias("days_after"), F.sum(F.when(is_after, F.col("delivered"))).alias("delivered_after"),
    ).filter("days_before > 0 AND days_after > 0")
    return moves.groupBy("from_agency", "to_agency").agg(
        F.count("*").alias("transfers"),
        (F.sum("delivered_before") / F.sum("days_before")).alias("before_per_day"),
        (F.sum("delivered_after") / F.sum("days_after")).alias("after_per_day"))


def agency_transfer_effect(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    """Whether drivers deliver more or fewer parcels per working day after moving from one agency to another."""
    return transfer_effect(read_table(spark, source_dir, "agency_transfers"), read_table(spark, source_dir, "tracking"), days)
