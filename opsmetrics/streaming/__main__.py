"""Run one stream until it has caught up with its sources, then stop.

Schedule it as often as results should refresh; each run resumes from the
stream's checkpoint under ``spark.checkpoint.dir`` (or ``--root``). Example::

    python -m opsmetrics.streaming driver_productivity --source /data/raw --max-files-per-trigger 100
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from opsmetrics.streaming import marketplace, roster, scans

STREAMS = {
    "scan_dedup": scans.scan_dedup,
    "first_handovers": scans.first_handovers,
    "resolved_scans": scans.resolved_scans,
    "station_daily_deliveries": scans.station_daily_deliveries,
    "driver_productivity": scans.driver_productivity,
    "handover_counts": scans.handover_counts,
    "daily_active_users": marketplace.daily_active_users,
    "daily_buyers_sellers": marketplace.daily_buyers_sellers,
    "agency_change_events": roster.agency_change_events,
    "driver_change_audit": roster.driver_change_audit,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("stream", choices=sorted(STREAMS))
    parser.add_argument("--source", required=True, help="folder holding one Parquet table per source")
    parser.add_argument("--root", help="folder of the stream's checkpoint and tables (default: under spark.checkpoint.dir)")
    parser.add_argument("--max-files-per-trigger", type=int, help="files per micro-batch (default: all new files)")
    parser.add_argument("--table", help="also write the current result to this table (full refresh)")
    parser.add_argument("--start", help="first day of the report window")
    parser.add_argument("--end", help="last day of the report window")
    parser.add_argument("--run-date", help="day that the marketplace streams report for")
    args = parser.parse_args(argv)
    stream = STREAMS[args.stream]
    days = {name: value for name in ("start", "end", "run_date") if (value := getattr(args, name))}
    if unused := sorted(days.keys() - inspect.signature(stream).parameters.keys()):
        parser.error(f"{args.stream} takes no {', '.join(unused)}")
    spark = SparkSession.builder.appName(f"opsmetrics-stream-{args.stream}").getOrCreate()
    result = stream(spark, args.source, root=args.root, max_files_per_trigger=args.max_files_per_trigger, **days)
    if args.table:
        from opsmetrics.sources.sinks import replace_table

        replace_table(result, args.table)


if __name__ == "__main__":
    main()
