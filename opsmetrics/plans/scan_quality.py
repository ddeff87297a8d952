"""Data-quality reports over the scan log, the transfer history and the roster.

They explain where report rows go missing: unusable scans, exact repeats, lookups
that fail, transfer records that tie or repeat, and roster days without scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions.columns import bracketed_id, json_int, utc_date_of_epoch
from opsmetrics.operators.aggregates import approx_count_distinct_by
from opsmetrics.operators.quality import exact_repeats
from opsmetrics.plans.last_mile import LastMileRun, in_window
from opsmetrics.rules import DEFAULT_RULES, Rules
from opsmetrics.sources.sinks import replace_table, stored
from opsmetrics.sources.tables import LastMileSources, read_table

TRACKING_COLUMNS = (
    "shipment_id", "user_id", "operator", "status", "content_station_id", "order_path", "biz_date",
    "region_code", "tz_type", "ctime", "content",
)


def quarantine_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """First reason that makes a scan unusable, or NULL for a clean scan."""
    handover = F.col("status").isin(rules.handover_assigned, rules.handover_success)
    local_day = utc_date_of_epoch("ctime", rules.local_utc_offset_hours)
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when((F.col("user_id") == 0) & bracketed_id("operator").isNull(), "bad_operator_tag")
        .when(F.col("content_station_id").isNull(), "null_station")
        .when(F.col("ctime").isNull(), "null_ctime")
        .when(handover & json_int("content", "pre_driver_id").isNull(), "bad_handover_payload")
        .when((F.col("tz_type") == rules.tz_type) & (F.col("biz_date") != local_day), "late")
    )


def triage_scans(tracking: DataFrame, start, end, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every window scan with its quarantine reason (NULL when usable)."""
    return in_window(tracking, "biz_date", start, end).select(*TRACKING_COLUMNS, quarantine_reason(rules).alias("reason"))


def quarantine_bad_scans(
    spark: SparkSession, source_dir: str, clean_table: str = "clean_scans", quarantine_table: str = "quarantined_scans",
    start=None, end=None,
) -> DataFrame:
    """Split the window's scans into two tables and return those that cannot be used, with their reasons."""
    return split_scans(spark, source_dir, clean_table, quarantine_table, start, end)[1]


def split_scans(
    spark: SparkSession, source_dir: str, clean_table: str, quarantine_table: str, start=None, end=None
) -> tuple[DataFrame, DataFrame]:
    """Write usable window scans to ``clean_table`` and the rest, with reasons, to ``quarantine_table``.

    The reason is a deterministic expression, so every window scan lands in
    exactly one of the two tables; both are replaced in full on every run.
    """
    run = LastMileRun.load(spark, source_dir, start, end)
    triaged = stored(triage_scans(run.src.tracking, run.start, run.end, run.rules))
    clean = replace_table(triaged.filter(F.col("reason").isNull()).drop("reason"), clean_table)
    bad = replace_table(triaged.filter(F.col("reason").isNotNull()), quarantine_table)
    return clean, bad


def repeated_scan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated scan rows with their number of copies."""
    return exact_repeats(LastMileSources.load(spark, source_dir).tracking)


def agency_transfer_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer records that tie on a day, repeat, lack a date or agency, or name an unknown driver."""
    src = LastMileSources.load(spark, source_dir)
    t = src.agency_transfers
    key = ["driver_id", "transfer_date"]

    def issue(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.lit(name).alias("issue"))

    ties = t.groupBy(*key).agg(
        (F.count_distinct("agency_history") + F.max(F.col("agency_history").isNull().cast("int"))).alias("_values")
    ).filter(F.col("_values") >= 2)
    repeats = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    known = src.drivers.select("driver_id").distinct()
    return (
        issue(ties, "same_day_tie")
        .unionByName(issue(repeats, "repeated_row"))
        .unionByName(issue(t.filter(F.col("transfer_date").isNull()), "null_date"))
        .unionByName(issue(t.filter(F.col("agency_history").isNull()), "null_agency"))
        .unionByName(issue(t.join(known, "driver_id", "left_anti"), "unknown_driver"))
        .distinct()
    )


def roster_scan_reconciliation(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Driver-days found in only one of the roster and the enriched scans.

    Both sides are reduced to flagged pairs, unioned and aggregated once: no
    full outer join.
    """
    run = LastMileRun.load(spark, source_dir, start, end)
    roster = (
        in_window(read_table(spark, source_dir, "driver_days"), "status_date", run.start, run.end)
        .filter(F.col("driver_id").isNotNull())
        .select("status_date", "driver_id", F.lit(True).alias("in_roster"), F.lit(False).alias("in_scans"))
    )
    scans = run.enriched_rows().filter(F.col("driver_id").isNotNull()).select(
        "status_date", "driver_id", F.lit(False).alias("in_roster"), F.lit(True).alias("in_scans")
    )
    pairs = roster.unionByName(scans).groupBy("status_date", "driver_id").agg(
        F.max("in_roster").alias("in_roster"), F.max("in_scans").alias("in_scans")
    )
    return pairs.filter(F.col("in_roster") != F.col("in_scans"))


def approx_station_daily_deliveries(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Approximate per-station daily drivers and parcels, from mergeable sketches in one shuffle."""
    run = LastMileRun.load(spark, source_dir, start, end)
    s, r = F.col("status"), run.rules
    return approx_count_distinct_by(
        run.enriched_rows(), ["status_date", "station_id"],
        {
            "drivers": ("driver_id", None),
            "assigned": ("shipment_id", s.isin(*r.delivery_assigned)),
            "delivered": ("shipment_id", s.isin(*r.delivery_success)),
            "bulky_delivered": ("shipment_id", s.isin(*r.delivery_success) & (F.col("bulky_type") == 1)),
        },
    )


def approx_window_reach(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Approximate distinct shipments, drivers and stations with resolved scans in the window."""
    scans = LastMileRun.load(spark, source_dir, start, end).resolved()
    return approx_count_distinct_by(
        scans, [],
        {"shipments": ("shipment_id", None), "drivers": ("driver_id", None), "stations": ("content_station_id", None)},
    )


def scan_arrival_lag(spark: SparkSession, source_dir: str, start=None, end=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per feed day of the market's local feed: scans and parcels by how many days late they arrived.

    ``lag_days`` is the feed day minus the local day of the scan time (0 when on
    time); scans without a time are left out. The largest lag says how far back a
    daily rerun has to reach to pick up late scans.
    """
    run = LastMileRun.load(spark, source_dir, start, end, rules)
    rows = in_window(run.src.tracking, "biz_date", run.start, run.end).filter(
        (F.col("region_code") == rules.region) & (F.col("tz_type") == rules.tz_type) & F.col("ctime").isNotNull()
    )
    lag = F.datediff(F.col("biz_date"), utc_date_of_epoch("ctime", rules.local_utc_offset_hours))
    return rows.groupBy("biz_date", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("scans"), F.count_distinct("shipment_id").alias("shipments")
    )
