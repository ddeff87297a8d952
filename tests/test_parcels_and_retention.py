"""Hand-derived cases of parcel custody, first attempts, roster periods, sliding spans and cohorts. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from opsmetrics.plans import kpi_history, marketplace, parcels, retention, roster
from opsmetrics.sources.schemas import schema_of
from opsmetrics.sources.tables import MarketplaceSources, read_table

DAY = 86400
D = dt.date(2024, 10, 1)


def scans(spark, rows):
    """(shipment, user, tag, status, station, ctime, payload) as rows of the market's local feed."""
    full = [(s, u, tag, status, station, "[1]", D, "PH", "local", ctime, payload) for s, u, tag, status, station, ctime, payload in rows]
    return spark.createDataFrame(full, schema_of("tracking"))


def test_custody_goes_back_and_forth(spark):
    rows = [
        (1, 7, "[7]a", 149, 3, 100, None), (1, 7, "[7]a", 149, 3, 100, None), (1, 8, "[8]b", 137, 3, 3 * DAY, None),
        # Assigned only: driver 8 still holds it. The next scan has no holder, and the one after is the first driver's again.
        (1, 9, "[9]c", 50, 3, 3 * DAY + 5, '{"pre_driver_id": "8"}'), (1, 9, "[9]c", 50, 3, 3 * DAY + 6, "{'pre_driver_id': 5}"),
        (1, 7, None, 4, 3, 9 * DAY, None), (1, 7, "[7]a", 4, 3, None, None),
        # A shared account names the driver in its tag; user 6 has no tag on any scan. At one time the smaller status comes first.
        (2, 0, "[9]c", 150, 3, 50, None), (2, 7, None, 4, 3, 50, None), (2, 6, "", 4, 3, 60, None), (3, 0, "broken", 4, 3, 50, None),
    ]
    got = parcels.custody_history(scans(spark, rows)).orderBy("shipment_id", "spell_no").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, 7, 100, 3 * DAY, 149), (1, 2, 8, 3 * DAY, 9 * DAY, 50), (1, 3, 7, 9 * DAY, None, 4),
        (2, 1, 7, 50, 50, 4), (2, 2, 9, 50, None, 150),
    ]


def test_first_attempts(spark):
    noon = 20_000 * DAY + 4 * 3600  # noon in the local zone
    rows = [
        (1, 7, "", 2, 3, noon, None), (1, 7, "", 4, 3, noon + 60, None),  # that day
        (2, 7, "", 4, 3, noon - 60, None), (2, 7, "", 149, None, noon, None), (2, 7, "", 2, 5, noon, None), (2, 7, "", 150, 3, noon + 13 * 3600, None),  # the next day
        (3, 7, "", 2, 3, noon, None), (3, 7, "", 4, 3, noon - 60, None), (3, 7, "", 4, 3, None, None),  # not since it went out
        (4, 7, "", 4, 3, noon, None), (5, 7, "", 2, None, noon, None), (5, 7, "", 4, 3, noon, None),
    ]
    got = {r.shipment_id: tuple(r)[2:] for r in parcels.first_attempts(scans(spark, rows)).collect()}
    assert got == {1: (3, True, False), 2: (5, False, True), 3: (3, False, False), 5: (None, True, False)}


def test_roster_periods(spark):
    def row(day, agency, loaded=None, shift="s"):
        return (D + dt.timedelta(day), 1, "Ann", agency, "2WH", "S", "H", "on", "G", shift, loaded and dt.datetime(2024, 11, loaded))

    days = [row(0, "A"), row(1, "A"), row(1, "B", 2), row(1, "C", 1), row(1, None, 2), row(3, "B", 1), row(40, None), row(45, "B"), row(45, "B", None, "r"), row(99, "B")]
    got = roster.roster_history(spark.createDataFrame(days, schema_of("driver_days"))).orderBy("valid_from").collect()
    assert [((r.valid_from - D).days, r.valid_to and (r.valid_to - D).days, r.agency) for r in got] == [(0, 1, "A"), (1, 40, "B"), (40, 45, None), (45, None, "B")]


def test_users_in_sliding_spans(spark):
    days = [(1, 0), (1, 0), (1, 3), (2, 1), (None, 5), (3, 9), (4, None)]
    table = spark.createDataFrame([(u, None if d is None else D + dt.timedelta(d)) for u, d in days], "user_id long, biz_date date")
    got = [tuple(r)[1:] for r in retention.active_in_spans(table, (1, 3)).orderBy("biz_date").collect()]
    assert got == [(1, 1), (1, 2), (0, 2), (1, 2), (0, 1), (0, 1), (0, 0), (0, 0), (0, 0), (1, 1)]
    assert retention.active_in_spans(table.limit(0)).count() == 0


def test_cohorts(spark):
    def at(year, month, day):
        return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp())

    orders = [(1, at(2021, 11, 30)), (1, at(2022, 1, 1)), (1, at(2022, 1, 31)), (2, at(2021, 11, 1)), (3, at(2022, 1, 5)), (None, at(2021, 1, 1))]
    got = retention.cohort_retention(spark.createDataFrame(orders, "user_id long, create_time long")).collect()
    assert {tuple(r) for r in got} == {
        (dt.date(2021, 11, 1), 0, 2, 2, 1.0), (dt.date(2021, 11, 1), 2, 2, 1, 0.5), (dt.date(2022, 1, 1), 0, 1, 1, 1.0)}


def test_kpi_history_equals_each_run(spark, sf0001):
    src = MarketplaceSources.load(spark, sf0001)
    both = src.user_snapshots.unionByName(read_table(spark, sf0001, "user_snapshot_archive"))
    history = kpi_history.kpi_history(src, both).cache()
    for run in (dt.date(2022, 2, 11), dt.date(2022, 3, 5), dt.date(2022, 3, 15)):
        tables = MarketplaceSources(both, src.order_items, src.digital_orders, src.market_sales, src.digital_sales, src.daily_active)
        want = {tuple(r) for r in marketplace.marketplace_kpis(tables, run).collect()}
        assert {tuple(r)[1:] for r in history.filter(F.col("run_date") == F.lit(run)).collect()} == want and want
    assert history.filter("run_date = '2022-02-21'").count() == 0  # no snapshot of the day before


def test_unknown_roster_columns_come_through(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/driver_days.parquet").limit(50).withColumn("depot no", F.lit(3)).write.parquet(f"{tmp_path}/driver_days.parquet")
    for job in (roster.driver_attribute_change_audit, roster.driver_day_duplicate_flags, roster.driver_day_duplicate_flags_by_batch):
        got = job(spark, str(tmp_path))
        assert got.columns[11] == "depot no" and {r["depot no"] for r in got.collect()} == {3}
