"""Jobs that write result tables, and the command line that runs them.

Each job computes a report and writes it with the sink its table needs: a full
refresh, a create-if-absent, a partitioned load or a day-range merge. Each
returns the written table read back. Tables live in the session catalog, whose
warehouse is shared storage on a cluster.

Run for example::

    python -m opsmetrics.plans.jobs driver_daily_productivity --source /data/raw \
        --table lm_driver_daily --start 2024-10-01 --end 2024-10-15
"""

from __future__ import annotations

import argparse
import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.plans import last_mile, marketplace, roster
from opsmetrics.plans.scan_quality import split_scans
from opsmetrics.rules import DEFAULT_RUN_DATE, as_date
from opsmetrics.sources.sinks import create_table_if_absent, load_partitioned, replace_days, replace_table
from opsmetrics.sources.tables import check_schema, read_table, table_path


def _per_source(name: str, source_dir: str) -> str:
    return f"{name}_{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:10]}"


def ingest_tracking_by_day(spark: SparkSession, source_dir: str, table: str = "tracking_by_day") -> DataFrame:
    """Load the scan log with its declared schema into a table partitioned by feed day.

    A column of another type in any file fails the job; a rerun replaces the table.
    """
    check_schema(spark, table_path(source_dir, "tracking"), "tracking", every_file=True)
    return load_partitioned(read_table(spark, source_dir, "tracking", check=False), table, "biz_date")


def replace_result_table(
    spark: SparkSession, source_dir: str, table: str = "daily_marketplace_kpis", run_date=None
) -> DataFrame:
    """Full refresh of the daily KPI table: drop it if it exists, then create it from the new rows."""
    kpis = marketplace.daily_marketplace_kpis(spark, source_dir, as_date(run_date, DEFAULT_RUN_DATE))
    return replace_table(kpis, table)


def write_if_absent(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Create the roster duplicate-flag table only when it does not exist yet.

    By default the table name carries a digest of the source folder, so each
    source gets its own table.
    """
    name = table or _per_source("driver_day_duplicate_flags", source_dir)
    return create_table_if_absent(roster.driver_day_duplicate_flags(spark, source_dir), name)


def productivity_day_upsert(
    spark: SparkSession,
    source_dir: str,
    table: str = "driver_daily_productivity_merged",
    existing=(dt.date(2024, 10, 1), dt.date(2024, 10, 10)),
    recomputed=(dt.date(2024, 10, 8), dt.date(2024, 10, 15)),
) -> DataFrame:
    """Build the productivity table for ``existing`` days, then merge a rerun of ``recomputed`` days.

    The merge replaces exactly the recomputed days (also days with no new rows)
    and keeps all others; repeating it changes nothing.
    """
    base = last_mile.driver_daily_productivity(spark, source_dir, *existing)
    replace_table(base, table, partition_by=["status_date"])
    new = last_mile.driver_daily_productivity(spark, source_dir, *recomputed)
    return replace_days(new, table, "status_date", as_date(recomputed[0]), as_date(recomputed[1]))


def run_daily_marketplace_kpis(spark: SparkSession, source_dir: str, table: str, run_date=None) -> DataFrame:
    """Daily KPI job: run date defaults to today; the table is replaced in full."""
    return replace_table(marketplace.marketplace_kpis_for(spark, source_dir, run_date), table)


def run_driver_daily_productivity(spark: SparkSession, source_dir: str, table: str, start, end) -> DataFrame:
    """Driver productivity job for ``[start, end]``; the table is replaced in full, partitioned by day."""
    return replace_table(last_mile.driver_daily_productivity(spark, source_dir, start, end), table, ["status_date"])


def run_driver_productivity_to_date(spark: SparkSession, source_dir: str, table: str, run_date=None) -> DataFrame:
    """Rolling daily rerun from the first report day to yesterday; the table is replaced in full, partitioned by day."""
    day = as_date(run_date)
    return replace_table(last_mile.driver_productivity_to_date(spark, source_dir, day), table, ["status_date"])


def run_productivity_rerun(spark: SparkSession, source_dir: str, table: str, start, end) -> DataFrame:
    """Recompute driver productivity for ``[start, end]`` and merge it into ``table``.

    Exactly the days of the range are replaced (also days with no new rows);
    all other days stay as they are, and repeating the run changes nothing.
    """
    start, end = as_date(start), as_date(end)
    rerun = last_mile.driver_daily_productivity(spark, source_dir, start, end)
    return replace_days(rerun, table, "status_date", start, end)


def run_change_audit(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Change audit over the whole roster; the table is replaced in full."""
    return replace_table(roster.driver_attribute_change_audit(spark, source_dir), table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "job",
        choices=[
            "daily_marketplace_kpis", "driver_daily_productivity", "driver_productivity_to_date",
            "driver_attribute_change_audit", "ingest_tracking_by_day", "split_scans", "productivity_rerun",
        ],
    )
    parser.add_argument("--source", required=True, help="folder holding one Parquet table per source")
    parser.add_argument("--table", required=True, help="result table name")
    parser.add_argument("--quarantine-table", help="quarantine table of split_scans")
    parser.add_argument("--run-date")
    parser.add_argument("--start")
    parser.add_argument("--end")
    args = parser.parse_args(argv)
    if args.job == "split_scans" and not args.quarantine_table:
        parser.error("split_scans needs --quarantine-table")
    spark = SparkSession.builder.appName(f"opsmetrics-{args.job}").getOrCreate()
    if args.job == "daily_marketplace_kpis":
        run_daily_marketplace_kpis(spark, args.source, args.table, args.run_date)
    elif args.job == "driver_daily_productivity":
        run_driver_daily_productivity(spark, args.source, args.table, args.start, args.end)
    elif args.job == "driver_productivity_to_date":
        run_driver_productivity_to_date(spark, args.source, args.table, args.run_date)
    elif args.job == "driver_attribute_change_audit":
        run_change_audit(spark, args.source, args.table)
    elif args.job == "ingest_tracking_by_day":
        ingest_tracking_by_day(spark, args.source, args.table)
    elif args.job == "productivity_rerun":
        run_productivity_rerun(spark, args.source, args.table, args.start, args.end)
    elif args.job == "split_scans":
        split_scans(spark, args.source, args.table, args.quarantine_table, args.start, args.end)


if __name__ == "__main__":
    main()
