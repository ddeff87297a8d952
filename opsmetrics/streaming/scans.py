"""Scan-feed streams: deduplication, first handovers, resolved scans and the reports on them.

The scan log streams in; parcels, drivers, stations and agency history are
static lookups. Scans may arrive in any order, days late, repeated, and a scan
may become admissible only through a later row (its user's first operator tag),
so every stream here gives, once the whole log has arrived, exactly the batch
report over the whole log.

* ``scan_dedup`` - Spark's streaming ``dropDuplicates`` on all columns; the
  Parquet file sink commits each batch once.
* ``first_handovers`` - a streaming min aggregation per (day, shipment, status);
  a later scan with a smaller time replaces the earlier answer.
* ``ScanAdmission`` - keeps admitted users and the scans still waiting for their
  user as batch logs. A scan is released in the batch where both it and its
  user's first tagged scan have arrived, so each scan is released exactly once;
  only waiting scans are kept, so a batch reads the few scans of users without
  a tag, not the whole log.
* ``resolved_scans`` - the released scans, append only.
* ``station_daily_deliveries`` / ``driver_productivity`` - recompute only the
  (day, station) keys or days that a batch touched, from the released scans of
  those days; handover credit also follows drivers first seen in the batch.
* ``handover_counts`` - that credit alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsmetrics.operators.aggregates import tasks_for
from opsmetrics.plans.last_mile import (
    HANDOVER_COUNTS,
    earliest_handovers,
    enrich_scans,
    handover_counts_of,
    handover_rows,
    in_window,
    parcels_by_driver,
    productivity,
    scan_candidates,
    standard_shipments,
    station_counts,
    with_resolved_driver,
)
from opsmetrics.rules import DEFAULT_END, DEFAULT_RULES, DEFAULT_START, Rules, as_date
from opsmetrics.sources.schemas import schema_of
from opsmetrics.sources.sinks import checkpoint_dir
from opsmetrics.sources.tables import LastMileSources, SourceTables
from opsmetrics.streaming.runner import (
    BatchLog,
    latest_groups,
    latest_per_key,
    run_batches,
    run_until_caught_up,
    run_updates,
    stream_root,
    stream_table,
)

CANDIDATE_SCHEMA = "shipment_id BIGINT, user_id BIGINT, operator STRING, status INT, content_station_id INT, biz_date DATE"
RESOLVED_SCHEMA = "shipment_id BIGINT, driver_id BIGINT, status INT, content_station_id INT, biz_date DATE"
HANDOVER_ROW_SCHEMA = "shipment_id BIGINT, status INT, ctime BIGINT, pre_driver_id INT, biz_date DATE"
FIRST_HANDOVER_SCHEMA = "biz_date DATE, shipment_id BIGINT, status INT, first_feeding_time TIMESTAMP, pre_driver_id INT"
STATION_SCHEMA = "status_date DATE, station_id INT, drivers BIGINT, assigned BIGINT, delivered BIGINT, bulky_delivered BIGINT"
HANDOVER_COUNT_SCHEMA = "fed_date DATE, driver_id BIGINT, driver_name STRING, " + ", ".join(f"{c} BIGINT" for c in HANDOVER_COUNTS)
USER_SCHEMA = "user_id BIGINT"
DRIVER_SCHEMA = "driver_id BIGINT"
DAY_SCHEMA = "status_date DATE"


def _lookups(spark: SparkSession, source_dir: str, rules: Rules) -> SourceTables:
    """Static lookups of the scan streams, with the parcel master prepared once per run.

    A stream-static join reads its static side again in every micro-batch. The
    parcel master is the one large lookup, so its standard-channel rows are
    checkpointed once, hash-partitioned by shipment id: a batch then reads that
    copy, and its join on shipment id shuffles only the batch's scans.
    """
    src = LastMileSources.load(spark, source_dir)
    checkpoint_dir(spark)
    ships = standard_shipments(src.shipments, rules).repartition("shipment_id").checkpoint()
    return SourceTables(spark, source_dir, shipments=ships)


def _window(start, end) -> tuple[dt.date, dt.date]:
    return as_date(start, DEFAULT_START), as_date(end, DEFAULT_END)


def _days_of(df: DataFrame, col: str) -> list[dt.date]:
    """Distinct days of ``col``: at most the days of the report window, used to prune log folders."""
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]


# --- exact deduplication ------------------------------------------------------


def scan_dedup(
    spark: SparkSession, source_dir: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each distinct full scan row once, however many copies arrive and whenever.

    Spark keeps the rows seen so far in its state store; the file sink's commit
    log makes each batch's output visible exactly once.
    """
    root = stream_root(spark, "scan_dedup", source_dir, root=root)
    scans = stream_table(spark, source_dir, "tracking", max_files_per_trigger)
    writer = scans.dropDuplicates().writeStream.format("parquet").option("path", f"{root}/sink")
    run_until_caught_up(writer, root)
    return spark.read.schema(schema_of("tracking")).parquet(f"{root}/sink")


# --- first handovers ----------------------------------------------------------


def first_handovers(
    spark: SparkSession, source_dir: str, start=None, end=None, rules: Rules = DEFAULT_RULES,
    root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """First handover per (day, shipment, status), kept current by a streaming min."""
    start, end = _window(start, end)
    root = stream_root(spark, "first_handovers", source_dir, start, end, rules, root=root)
    rows = handover_rows(stream_table(spark, source_dir, "tracking", max_files_per_trigger), start, end, rules)
    sink = BatchLog(spark, f"{root}/sink", FIRST_HANDOVER_SCHEMA)
    sink.ensure()
    run_updates(earliest_handovers(rows), root, lambda changed, batch_id: sink.write(changed, batch_id))
    return latest_per_key(sink, ["biz_date", "shipment_id", "status"])


# --- admission of scans by operator tags ----------------------------------------


class ScanAdmission:
    """Scans wait until their user has an operator tag on some window scan, then are released once.

    ``admitted`` holds each user once, in the batch of their first tagged scan;
    ``waiting`` holds the candidate scans whose user was not admitted when they
    arrived; ``resolved`` holds the released scans by release batch and day.
    """

    def __init__(self, spark: SparkSession, root: str, start: dt.date, end: dt.date, rules: Rules):
        self.start, self.end, self.rules = start, end, rules
        self.admitted = BatchLog(spark, f"{root}/admitted", USER_SCHEMA)
        self.waiting = BatchLog(spark, f"{root}/waiting", CANDIDATE_SCHEMA)
        self.resolved = BatchLog(spark, f"{root}/resolved", RESOLVED_SCHEMA, ["biz_date"])
        for log in (self.admitted, self.waiting, self.resolved):
            log.ensure()

    def step(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch of scan rows; return the scans released by it (as stored)."""
        tagged = (
            in_window(rows, "biz_date", self.start, self.end)
            .filter(F.col("user_id").isNotNull() & (F.col("operator") != ""))
            .select("user_id").distinct()
        )
        new_users = tagged.join(self.admitted.read(before=batch_id), "user_id", "left_anti")
        self.admitted.write(new_users, batch_id)

        users_so_far = self.admitted.read(upto=batch_id).select("user_id")
        candidates = scan_candidates(rows, self.start, self.end, self.rules)
        self.waiting.write(candidates.join(users_so_far, "user_id", "left_anti"), batch_id)
        arrived_now = candidates.join(users_so_far, "user_id", "left_semi")
        released = arrived_now
        users_now = self.admitted.read(only=batch_id).select("user_id")
        if not users_now.isEmpty():
            waited = self.waiting.read(before=batch_id).join(users_now, "user_id", "left_semi")
            released = arrived_now.unionByName(waited.select(*arrived_now.columns))
        self.resolved.write(with_resolved_driver(released), batch_id)
        return self.resolved.read(only=batch_id)


def resolved_scans(
    spark: SparkSession, source_dir: str, start=None, end=None, rules: Rules = DEFAULT_RULES,
    root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivery and handover scans with resolved driver ids, appended as they become admissible."""
    start, end = _window(start, end)
    root = stream_root(spark, "resolved_scans", source_dir, start, end, rules, root=root)
    admission = ScanAdmission(spark, root, start, end, rules)
    run_batches(stream_table(spark, source_dir, "tracking", max_files_per_trigger), root, admission.step)
    return admission.resolved.read().select(*admission.resolved.columns)


# --- reports recomputed for the keys a batch touched -------------------------------


def station_daily_deliveries(
    spark: SparkSession, source_dir: str, start=None, end=None, rules: Rules = DEFAULT_RULES,
    root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-station daily drivers and distinct parcels, updated for the (day, station) keys each batch touches."""
    start, end = _window(start, end)
    root = stream_root(spark, "station_daily_deliveries", source_dir, start, end, rules, root=root)
    src = _lookups(spark, source_dir, rules)
    admission = ScanAdmission(spark, root, start, end, rules)
    sink = BatchLog(spark, f"{root}/sink", STATION_SCHEMA)
    sink.ensure()

    def step(rows: DataFrame, batch_id: int) -> None:
        released = admission.step(rows, batch_id)
        days = _days_of(released, "biz_date")
        if not days:
            return
        touched = released.select("biz_date", "content_station_id").distinct()
        scans = (
            admission.resolved.read(upto=batch_id)
            .filter(F.col("biz_date").isin(*days))
            .join(touched, ["biz_date", "content_station_id"], "left_semi")
            .select(*admission.resolved.columns)
        )
        sink.write(station_counts(enrich_scans(scans, src, rules), rules), batch_id)

    run_batches(stream_table(spark, source_dir, "tracking", max_files_per_trigger), root, step)
    return latest_per_key(sink, ["status_date", "station_id"])


class HandoverCredit:
    """Credit for handovers, recomputed for the days on which a batch may change it.

    ``handovers`` holds the handover scans by day, ``scanned`` each driver in the batch whose released scans
    first showed them. A day's credit changes when it gets a handover scan, as an earlier one moves the
    parcel to another driver, and when a driver whom its handovers name is seen for the first time.
    """

    def __init__(self, spark: SparkSession, root: str, src: SourceTables, start: dt.date, end: dt.date, rules: Rules):
        self.src, self.start, self.end, self.rules = src, start, end, rules
        self.handovers = BatchLog(spark, f"{root}/handovers", HANDOVER_ROW_SCHEMA, ["biz_date"])
        self.scanned = BatchLog(spark, f"{root}/scanned", DRIVER_SCHEMA)
        for log in (self.handovers, self.scanned):
            log.ensure()

    def step(self, rows: DataFrame, released: DataFrame, batch_id: int) -> set[dt.date]:
        """Log a batch's scans and newly seen drivers; return the days whose credit may have changed."""
        self.handovers.write(handover_rows(rows, self.start, self.end, self.rules), batch_id)
        seen = enrich_scans(released, self.src, self.rules).select("driver_id").distinct()
        self.scanned.write(seen.join(self.scanned.read(before=batch_id), "driver_id", "left_anti"), batch_id)
        days = set(_days_of(self.handovers.read(only=batch_id), "biz_date"))
        new_drivers = self.scanned.read(only=batch_id).select(F.col("driver_id").alias("_new"))
        if not new_drivers.isEmpty():
            credited_late = self.handovers.read(upto=batch_id).join(
                new_drivers, F.col("pre_driver_id").cast("long") == F.col("_new"), "left_semi"
            )
            days |= set(_days_of(credited_late, "biz_date"))
        return days

    def counts(self, days: list[dt.date], batch_id: int) -> DataFrame:
        """Handover counts of whole ``days``, from all batches so far; other days' scans aren't read."""
        firsts = earliest_handovers(self.handovers.read(upto=batch_id).filter(F.col("biz_date").isin(*days)))
        return handover_counts_of(firsts, self.scanned.read(upto=batch_id).select("driver_id"), self.src, self.rules)


def handover_counts(
    spark: SparkSession, source_dir: str, start=None, end=None, rules: Rules = DEFAULT_RULES,
    root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parcels handed over per driver and day, replaced for the days whose credit each batch may change.

    A driver who loses their last handover of a day to another one disappears from that day.
    """
    start, end = _window(start, end)
    root = stream_root(spark, "handover_counts", source_dir, start, end, rules, root=root)
    src = _lookups(spark, source_dir, rules)
    admission = ScanAdmission(spark, root, start, end, rules)
    credit = HandoverCredit(spark, root, src, start, end, rules)
    counts = BatchLog(spark, f"{root}/counts", HANDOVER_COUNT_SCHEMA)
    days_done = BatchLog(spark, f"{root}/count_days", "fed_date DATE")
    for log in (counts, days_done):
        log.ensure()

    def step(rows: DataFrame, batch_id: int) -> None:
        days = sorted(credit.step(rows, admission.step(rows, batch_id), batch_id))
        if days:
            counts.write(credit.counts(days, batch_id), batch_id)
            days_done.write(spark.createDataFrame([(d,) for d in days], "fed_date DATE"), batch_id)

    run_batches(stream_table(spark, source_dir, "tracking", max_files_per_trigger), root, step)
    return latest_groups(counts, days_done, ["fed_date"])


def driver_productivity(
    spark: SparkSession, source_dir: str, start=None, end=None, rules: Rules = DEFAULT_RULES,
    root: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Driver productivity per day, station and hub, recomputed for the days each batch touches.

    A batch touches the days of the scans it releases and those whose handover credit it may change. Each
    touched day is replaced as a whole, so rows whose counts changed are retracted.
    """
    start, end = _window(start, end)
    root = stream_root(spark, "driver_productivity", source_dir, start, end, rules, root=root)
    src = _lookups(spark, source_dir, rules)
    admission = ScanAdmission(spark, root, start, end, rules)
    credit = HandoverCredit(spark, root, src, start, end, rules)
    report = BatchLog(spark, f"{root}/report", _productivity_schema(spark, src, rules))
    days_done = BatchLog(spark, f"{root}/report_days", DAY_SCHEMA)
    for log in (report, days_done):
        log.ensure()

    def step(rows: DataFrame, batch_id: int) -> None:
        released = admission.step(rows, batch_id)
        days = sorted(credit.step(rows, released, batch_id) | set(_days_of(released, "biz_date")))
        if not days:
            return
        scans = admission.resolved.read(upto=batch_id).filter(F.col("biz_date").isin(*days))
        parcels = parcels_by_driver(scans.select(*admission.resolved.columns), src, rules)
        report.write(productivity(parcels, credit.counts(days, batch_id), rules, tasks_for(scans)), batch_id)
        days_done.write(spark.createDataFrame([(d,) for d in days], DAY_SCHEMA), batch_id)

    run_batches(stream_table(spark, source_dir, "tracking", max_files_per_trigger), root, step)
    return latest_groups(report, days_done, ["status_date"])


def _productivity_schema(spark: SparkSession, src: SourceTables, rules: Rules) -> StructType:
    """Schema of the productivity report (taken from its plan, no data read)."""
    empty = spark.createDataFrame([], RESOLVED_SCHEMA)
    firsts = spark.createDataFrame([], FIRST_HANDOVER_SCHEMA)
    ids = spark.createDataFrame([], DRIVER_SCHEMA)
    parcels = parcels_by_driver(empty, src, rules)
    return productivity(parcels, handover_counts_of(firsts, ids, src, rules), rules).schema
