import datetime as dt
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opsmetrics.plans import jobs, last_mile, roster
from opsmetrics.sources.sinks import create_table_if_absent, replace_days, replace_table
from opsmetrics.sources.tables import SchemaMismatch, read_table
from tests.compare import normalize


def test_replace_table_replaces_schema_and_rows(spark):
    replace_table(spark.createDataFrame([(1, "a")], "x int, y string"), "t_replace")
    out = replace_table(spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date"), "t_replace")
    assert out.columns == ["d"] and out.count() == 1


def test_create_if_absent_keeps_first_rows(spark):
    first = create_table_if_absent(spark.createDataFrame([(1,)], "x int"), "t_absent")
    second = create_table_if_absent(spark.createDataFrame([(2,), (3,)], "x int"), "t_absent")
    assert [r.x for r in first.collect()] == [1] and [r.x for r in second.collect()] == [1]


def test_replace_days_replaces_only_the_range(spark):
    d = [dt.date(2024, 10, i) for i in range(1, 6)]
    base = spark.createDataFrame([(d[i], i) for i in range(5)], "status_date date, v int")
    replace_table(base, "t_days", partition_by=["status_date"])
    # The rerun covers days 2..4 and has rows for day 3 only: days 2 and 4 are emptied.
    new = spark.createDataFrame([(d[2], 30)], "status_date date, v int")
    merged = replace_days(new, "t_days", "status_date", d[1], d[3])
    assert sorted((r.status_date.day, r.v) for r in merged.collect()) == [(1, 0), (3, 30), (5, 4)]
    again = replace_days(new, "t_days", "status_date", d[1], d[3])
    assert sorted((r.status_date.day, r.v) for r in again.collect()) == [(1, 0), (3, 30), (5, 4)]


def test_productivity_day_upsert(spark, sf001):
    merged = jobs.productivity_day_upsert(spark, sf001, table="t_upsert")
    old = last_mile.driver_daily_productivity(spark, sf001, dt.date(2024, 10, 1), dt.date(2024, 10, 10))
    new = last_mile.driver_daily_productivity(spark, sf001, dt.date(2024, 10, 8), dt.date(2024, 10, 15))
    expected = old.filter(F.col("status_date") < F.lit(dt.date(2024, 10, 8))).unionByName(new)
    assert merged.columns == expected.columns
    assert normalize(merged.collect()) == normalize(expected.collect())
    again = jobs.productivity_day_upsert(spark, sf001, table="t_upsert")
    assert normalize(again.collect()) == normalize(expected.collect())


def test_ingest_round_trip_and_schema_check(spark, sf0001):
    out = jobs.ingest_tracking_by_day(spark, sf0001, table="t_ingest")
    raw = spark.read.parquet(f"{sf0001}/tracking.parquet")
    assert out.columns == raw.columns
    assert normalize(out.collect()) == normalize(raw.collect())
    assert jobs.ingest_tracking_by_day(spark, sf0001, table="t_ingest").count() == raw.count()

    bad_dir = tempfile.mkdtemp(prefix="opsmetrics-bad-")
    try:
        # A made-up table whose status column has the wrong type.
        pq.write_table(pa.table({"shipment_id": [1], "status": ["4"]}), f"{bad_dir}/tracking.parquet")
        with pytest.raises(SchemaMismatch):
            read_table(spark, bad_dir, "tracking")
    finally:
        shutil.rmtree(bad_dir)


def test_wrong_type_in_any_file_stops_the_ingest(spark, sf0001, tmp_path):
    good = pq.read_table(f"{sf0001}/tracking.parquet").slice(0, 5)
    folder = tmp_path / "tracking.parquet"
    folder.mkdir()
    pq.write_table(good, folder / "a.parquet")
    jobs.ingest_tracking_by_day(spark, str(tmp_path), table="t_two_files")
    # A made-up second file whose scan time is a 32-bit number.
    at = good.schema.get_field_index("ctime")
    pq.write_table(good.set_column(at, "ctime", pa.array([1] * 5, pa.int32())), folder / "b.parquet")
    with pytest.raises(Exception, match="(?i)merge"):
        jobs.ingest_tracking_by_day(spark, str(tmp_path), table="t_two_files")


def test_reports_open_only_the_tables_they_use(spark, sf0001, tmp_path):
    from opsmetrics.plans import marketplace

    read_table(spark, sf0001, "user_snapshots").write.parquet(f"{tmp_path}/user_snapshots.parquet")
    assert marketplace.eligible_users(spark, str(tmp_path)).count() == marketplace.eligible_users(spark, sf0001).count() > 0


def test_write_if_absent_on_second_run(spark, sf0001):
    first = jobs.write_if_absent(spark, sf0001, table="t_flags")
    expected = roster.driver_day_duplicate_flags(spark, sf0001)
    assert normalize(first.collect()) == normalize(expected.collect())
    assert normalize(jobs.write_if_absent(spark, sf0001, table="t_flags").collect()) == normalize(expected.collect())


def test_replace_result_table(spark, sf0001):
    out = jobs.replace_result_table(spark, sf0001, table="t_kpis")
    assert out.columns[0] == "biz_date" and out.count() > 0


def test_productivity_rerun_replaces_only_its_days(spark, sf001):
    table = "t_productivity_rerun"
    jobs.run_driver_daily_productivity(spark, sf001, table, "2024-10-01", "2024-10-10")
    jobs.main(["productivity_rerun", "--source", sf001, "--table", table, "--start", "2024-10-08", "--end", "2024-10-15"])
    kept = last_mile.driver_daily_productivity(spark, sf001, "2024-10-01", "2024-10-10").filter(F.col("status_date") < dt.date(2024, 10, 8))
    rerun = last_mile.driver_daily_productivity(spark, sf001, "2024-10-08", "2024-10-15")
    once = normalize(spark.table(table).select(*rerun.columns).collect())
    jobs.run_productivity_rerun(spark, sf001, table, "2024-10-08", "2024-10-15")
    assert normalize(spark.table(table).select(*rerun.columns).collect()) == once
    assert once == normalize(kept.unionByName(rerun).collect())


def test_split_scans_puts_every_window_scan_in_exactly_one_table(spark, sf0001):
    jobs.main(["split_scans", "--source", sf0001, "--table", "t_clean_scans", "--quarantine-table", "t_bad_scans"])
    clean, bad = spark.table("t_clean_scans"), spark.table("t_bad_scans")
    window = last_mile.in_window(read_table(spark, sf0001, "tracking"), "biz_date", dt.date(2024, 10, 1), dt.date(2024, 10, 15))
    assert bad.filter(F.col("reason").isNull()).count() == 0
    together = clean.unionByName(bad.drop("reason"))
    assert normalize(together.select(*window.columns).collect()) == normalize(window.collect())


def _days(spark, rows):
    return spark.createDataFrame([(dt.date(2024, 1, d), x) for d, x in rows], "day date, x int")


def test_leftover_folder_does_not_stop_a_refresh(spark):
    from pathlib import Path

    from opsmetrics.sources import sinks

    folder = Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")) / "left_over"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_text("made up: what a stopped job left")
    assert sinks.replace_table(_days(spark, [(1, 1)]), "left_over").count() == 1
    assert sinks.replace_table(_days(spark, [(1, 1), (2, 2)]), "left_over").count() == 2


def test_failed_or_misplaced_rows_leave_the_old_days(spark):
    import pytest
    from pyspark.sql import functions as F

    from opsmetrics.sources import sinks

    span = (dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    sinks.replace_days(_days(spark, [(1, 1), (2, 2)]), "kept_days", "day", *span)
    failing = _days(spark, [(1, 5)]).withColumn("x", F.raise_error(F.lit("made up")).cast("int"))
    with pytest.raises(Exception, match="made up"):
        sinks.replace_days(failing, "kept_days", "day", *span).collect()
    with pytest.raises(ValueError, match="outside"):
        sinks.replace_days(_days(spark, [(9, 9)]), "kept_days", "day", *span)
    assert sorted(r.x for r in spark.table("kept_days").collect()) == [1, 2]
    assert [r.x for r in sinks.replace_days(_days(spark, [(2, 7)]), "kept_days", "day", *span).collect()] == [7]
