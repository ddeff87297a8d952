"""Streams give the batch reports once all input has arrived, across restarts and replays.

The streamed tables are copied from the odd-rows test tables (NULLs, repeated
rows, repeated keys) in shuffled order and split into several files, so rows
arrive out of order over many micro-batches. Half of the files are offered
first, the stream stops, the rest arrive and the stream resumes from its
checkpoint. One test also replays the last micro-batch, as after a crash
between writing a batch's output and recording its commit.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from opsmetrics.plans import last_mile, marketplace, roster
from opsmetrics.streaming import marketplace as stream_marketplace
from opsmetrics.streaming import roster as stream_roster
from opsmetrics.streaming import scans as stream_scans
from tests.compare import normalize

PARTS = 6


def _source(spark, streamed: list[str], seed: int = 7) -> tuple[str, callable]:
    """A source folder whose ``streamed`` tables are folders of shuffled chunks; others link to the originals.

    Returns the folder and a function that adds the second half of the chunks.
    """
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for name in os.listdir(odd):
        if name.endswith(".parquet") and name[: -len(".parquet")] not in streamed:
            os.symlink(os.path.join(odd, name), os.path.join(folder, name))
    chunked = {
        name: spark.read.parquet(os.path.join(odd, f"{name}.parquet")).withColumn("_chunk", F.floor(F.rand(seed) * PARTS))
        for name in streamed
    }

    def add(chunks) -> None:
        for i in chunks:
            for name, df in chunked.items():
                df.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(
                    os.path.join(folder, f"{name}.parquet")
                )

    add(range(PARTS // 2))
    return folder, lambda: add(range(PARTS // 2, PARTS))


def _same(got, want) -> None:
    assert got.columns == want.columns
    g, w = normalize(got.collect()), normalize(want.collect())
    assert g == w, f"missing {list((w - g).items())[:3]}; unexpected {list((g - w).items())[:3]}"


def _run_in_two_parts(spark, stream_job, streamed, replay_last: bool = False):
    source, add_rest = _source(spark, streamed)
    root = tempfile.mkdtemp(prefix="stream-root-")
    stream_job(spark, source, root=root, max_files_per_trigger=1)
    add_rest()
    result = stream_job(spark, source, root=root, max_files_per_trigger=1)
    if replay_last:
        commits = os.path.join(root, "checkpoint", "commits")
        last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
        result = stream_job(spark, source, root=root, max_files_per_trigger=1)
    return source, result


def test_scan_dedup_keeps_each_distinct_row_once(spark):
    source, got = _run_in_two_parts(spark, stream_scans.scan_dedup, ["tracking"])
    _same(got, spark.read.parquet(os.path.join(source, "tracking.parquet")).distinct())


def test_first_handovers_stream(spark):
    source, got = _run_in_two_parts(spark, stream_scans.first_handovers, ["tracking"])
    _same(got, last_mile.first_handovers(spark, source))


def test_resolved_scans_stream_survives_a_replayed_batch(spark):
    source, got = _run_in_two_parts(spark, stream_scans.resolved_scans, ["tracking"], replay_last=True)
    _same(got, last_mile.resolved_scans(spark, source))


def test_station_daily_deliveries_stream(spark):
    source, got = _run_in_two_parts(spark, stream_scans.station_daily_deliveries, ["tracking"])
    _same(got, last_mile.station_daily_deliveries(spark, source))


def test_driver_productivity_stream_survives_a_replayed_batch(spark):
    source, got = _run_in_two_parts(spark, stream_scans.driver_productivity, ["tracking"], replay_last=True)
    _same(got, last_mile.driver_daily_productivity(spark, source))


def test_daily_active_users_stream(spark):
    source, got = _run_in_two_parts(spark, stream_marketplace.daily_active_users, ["daily_active"])
    _same(got, marketplace.daily_active_users(spark, source))


def test_daily_buyers_stream(spark):
    source, got = _run_in_two_parts(spark, stream_marketplace.daily_buyers_sellers, ["market_sales", "digital_sales"])
    _same(got, marketplace.daily_buyers_sellers(spark, source))


def test_agency_change_events_stream(spark):
    source, got = _run_in_two_parts(spark, stream_roster.agency_change_events, ["driver_days"], replay_last=True)
    audit = roster.driver_attribute_change_audit(spark, source)
    want = audit.filter(F.col("is_agency_transfer") == 1).select(
        "status_date", "driver_id", "driver_name", "prev_agency", "agency"
    )
    _same(got, want)


def test_driver_change_audit_stream_survives_a_replayed_batch(spark):
    source, got = _run_in_two_parts(spark, stream_roster.driver_change_audit, ["driver_days"], replay_last=True)
    _same(got, roster.driver_attribute_change_audit(spark, source))


def test_handover_counts_stream_survives_a_replayed_batch(spark):
    source, got = _run_in_two_parts(spark, stream_scans.handover_counts, ["tracking"], replay_last=True)
    _same(got, last_mile.handover_counts(spark, source))


def test_folder_of_another_window_is_refused(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-root-")
    stream_marketplace.daily_active_users(spark, sf0001, "2022-03-15", root=root)
    assert stream_marketplace.daily_active_users(spark, sf0001, root=root).count() > 0  # the same day by default
    with pytest.raises(ValueError, match="holds the state of"):
        stream_marketplace.daily_active_users(spark, sf0001, "2022-03-14", root=root)


@pytest.mark.parametrize("late_first", [True, False])
def test_late_tag_admits_earlier_scans(spark, late_first):
    """Scans of a driver whose only tagged scan arrives before or after the untagged ones are all admitted."""
    # Made-up scans for this test: driver 42 scans three parcels, only the last scan carries a tag.
    rows = [
        (1, 42, "", 150, 7, None, "2024-10-02", "PH", "local", 100, None),
        (2, 42, None, 150, 7, None, "2024-10-02", "PH", "local", 101, None),
        (3, 42, "[42]rider", 150, 7, None, "2024-10-03", "PH", "local", 102, None),
    ]
    schema = (
        "shipment_id BIGINT, user_id BIGINT, operator STRING, status INT, content_station_id INT, order_path STRING, "
        "biz_date STRING, region_code STRING, tz_type STRING, ctime BIGINT, content STRING"
    )
    df = spark.createDataFrame(rows, schema).withColumn("biz_date", F.to_date("biz_date"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    order = [rows[2:], rows[:2]] if late_first else [rows[:2], rows[2:]]
    for part in order:
        ids = [r[0] for r in part]
        df.filter(F.col("shipment_id").isin(ids)).coalesce(1).write.mode("append").parquet(f"{folder}/tracking.parquet")
    root = tempfile.mkdtemp(prefix="stream-root-")
    got = stream_scans.resolved_scans(spark, folder, root=root, max_files_per_trigger=1)
    assert sorted(r.shipment_id for r in got.collect()) == [1, 2, 3]


def test_stream_command_line_writes_the_result_table(spark, sf0001):
    from opsmetrics.streaming.__main__ import main

    root = tempfile.mkdtemp(prefix="stream-root-")
    main(["daily_active_users", "--source", sf0001, "--root", root, "--table", "t_stream_active"])
    _same(spark.table("t_stream_active"), marketplace.daily_active_users(spark, sf0001))
