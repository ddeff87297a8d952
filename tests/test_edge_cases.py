"""Hand-derived cases of the point-in-time agency, first handover, marketplace day and driver day rules.

All rows in these cases are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from opsmetrics.operators import aggregates
from opsmetrics.plans import last_mile, marketplace
from opsmetrics.sources.schemas import schema_of
from opsmetrics.sources.tables import LastMileSources, MarketplaceSources

D = dt.date(2024, 10, 1)


def day(n):
    return D + dt.timedelta(days=n - 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schema_of(name))


def test_agency_in_force(spark):
    drivers = table(spark, "drivers", [(1, "n", None, "active", "2WH", "G", " C ")])
    transfers = table(spark, "agency_transfers", [(1, day(5), "X"), (1, day(10), " Y"), (1, day(12), None)])
    got = {r.status_date.day: r.agency for r in last_mile.agency_by_day(drivers, transfers, day(1), day(14)).collect()}
    assert [got[d] for d in (4, 5, 9, 10, 12)] == ["C", "X", "X", "Y", None]


def test_same_day_transfers_give_one_interval(spark):
    transfers = table(spark, "agency_transfers", [(1, day(5), "B"), (1, day(5), "A"), (1, None, "Z")])
    drivers = table(spark, "drivers", [(1, "n", None, "active", "2WH", "G", "C")])
    got = {r.status_date.day: r.agency for r in last_mile.agency_by_day(drivers, transfers, day(4), day(6)).collect()}
    assert got == {4: "C", 5: "B", 6: "B"}


def tracking_row(shipment, user, status, ctime, content, station=3, biz=None, op="[1]a"):
    return (shipment, user, op, status, station, "[1]", biz or D, "PH", "local", ctime, content)


def test_first_handover_ties(spark):
    rows = [
        tracking_row(1, 5, 50, 10, '{"pre_driver_id": 7}'), tracking_row(1, 5, 50, 20, '{"pre_driver_id": 8}'),
        tracking_row(2, 5, 50, 10, None), tracking_row(2, 5, 50, 20, '{"pre_driver_id": 8}'),
        tracking_row(3, 5, 50, None, '{"pre_driver_id": 9}'), tracking_row(3, 5, 50, 20, '{"pre_driver_id": 8}'),
        tracking_row(4, 5, 50, 10, '{"pre_driver_id": 8}'), tracking_row(4, 5, 50, 10, '{"pre_driver_id": 7}'),
        tracking_row(5, 5, 137, None, '{"pre_driver_id": 7}'),
    ]
    firsts = last_mile.first_handovers_of(table(spark, "tracking", rows), D, D)
    got = {r.shipment_id: (r.pre_driver_id, r.first_feeding_time) for r in firsts.collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 7, 2: None, 3: 8, 4: 7, 5: None}
    assert got[5][1] is None and got[1][1] == dt.datetime(1970, 1, 1, 0, 0, 10)


def test_driver_day(spark):
    scans = [
        tracking_row(11, 1, 2, 100, None), tracking_row(11, 1, 4, 200, None), tracking_row(11, 1, 4, 201, None),
        tracking_row(12, 1, 4, 300, None), tracking_row(13, 1, 50, 400, '{"pre_driver_id": 1}'),
    ]
    ships = [
        (11, 101, 5000.0, 1, 1, "PH", "local"), (12, 102, None, None, 1, "PH", "local"),
        (13, 101, 5000.0, 0, 1, "PH", "local"),
    ]
    src = LastMileSources(
        table(spark, "tracking", scans),
        table(spark, "shipments", ships),
        table(spark, "drivers", [(1, "Ann  Lee", None, "active", "2WH", "G", "A")]),
        table(spark, "stations", [(3, "R", "S", "Home"), (101, "R", "S", "H1"), (102, "R", "S", "H2")]),
        table(spark, "agency_transfers", []),
    )
    report = last_mile.LastMileRun(src, D, D).productivity()
    got = {r.parcel_hub: r for r in report.collect()}
    assert set(got) == {"H1", "H2"}
    h1, h2 = got["H1"], got["H2"]
    assert (h1.delivered_assigned_bulky, h1.delivered_success_bulky, h1.fed_assigned_non_bulky) == (1, 1, 1)
    assert (h2.delivered_assigned_bulky, h2.delivered_success_bulky, h2.fed_assigned_non_bulky) == (0, 0, 1)
    assert h2.delivered_success_non_bulky == 0 and h1.driver_name == "Ann Lee"
    assert h1.contract_type == "Subcontractor (Agency)" and h1.rts_assigned_bulky == 0


def test_parcels_are_grouped_in_bounded_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 25)
    n = 1000
    rows = {
        "tracking": [tracking_row(i, 1, 4, 100, None) for i in range(n)],
        "shipments": [(i, 101, 5000.0, 1, 1, "PH", "local") for i in range(n)],
        "drivers": [(1, "Ann Lee", None, "active", "2WH", "G", "A")],
        "stations": [(3, "R", "S", "Home"), (101, "R", "S", "H1")],
        "agency_transfers": [],
    }
    for name in rows:
        table(spark, name, rows[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    run = last_mile.LastMileRun.load(spark, str(tmp_path), D, D)
    per_task = run.parcels().groupBy(F.input_file_name()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_task[0] == n and per_task[1] < 4 * 25
    assert [r.delivered_success_bulky for r in run.productivity().collect()] == [n]


def test_marketplace_day(spark):
    run = dt.date(2024, 5, 2)
    snap = dt.date(2024, 5, 1)
    sale_day = dt.date(2024, 4, 20)
    t0 = int(dt.datetime(2024, 4, 20, 3, 0, tzinfo=dt.timezone.utc).timestamp())
    src = MarketplaceSources(
        table(spark, "user_snapshots", [(1, 1, snap, 0, 0), (2, 1, snap, 0, 0), (3, 0, snap, 0, 0)]),
        table(spark, "order_items", [(1, 500, t0, 0, sale_day), (3, 501, t0, 0, sale_day)]),
        table(spark, "digital_orders", [(2, "0042", t0 - 50, 10.0, "P1")]),
        table(spark, "market_sales", [
            (sale_day, dt.datetime(2024, 4, 20, 3, 0, tzinfo=dt.timezone.utc), 5, 1, 0),
            (sale_day, dt.datetime(2024, 4, 20, 3, 0, tzinfo=dt.timezone.utc), 6, 3, 0),
        ]),
        table(spark, "digital_sales", [(sale_day, t0, 2)]),
        table(spark, "daily_active", [(sale_day, 1), (sale_day, 3), (sale_day, None)]),
    )
    rows = marketplace.marketplace_kpis(src, run).collect()
    assert [tuple(r) for r in rows] == [(sale_day, 1, 2, 2, None, 1)]


def test_bad_digital_order_id_fails(spark):
    import pytest

    orders = table(spark, "digital_orders", [(1, "12x", 10, 5.0, "P1")])
    items = table(spark, "order_items", [])
    with pytest.raises(Exception, match="not an integer"):
        marketplace.first_order_times_of(items, orders).collect()
    dropped = table(spark, "digital_orders", [(1, "12x", 10, 0.0, "P1")])
    assert marketplace.first_order_times_of(items, dropped).count() == 0


def test_earliest_handover_tie_rules(spark):
    rows = spark.createDataFrame(
        [
            # Equal earliest times: the NULL payload id wins over any id.
            (day(1), 1, 50, 100, 9), (day(1), 1, 50, 100, None), (day(1), 1, 50, 101, None),
            # Equal earliest times, no NULL: the smallest id, negatives included; later times never win.
            (day(1), 2, 50, 200, 7), (day(1), 2, 50, 200, -3), (day(1), 2, 50, 150, 2147483647),
            # NULL times are ignored, and a group with only NULL times has no first handover.
            (day(1), 3, 137, None, 1), (day(1), 3, 137, 5, -2147483648), (day(2), 4, 137, None, 8),
        ],
        "biz_date date, shipment_id bigint, status int, ctime bigint, pre_driver_id int",
    )
    got = {
        (r.shipment_id, r.status): (None if r.first_feeding_time is None else int(r.first_feeding_time.timestamp()), r.pre_driver_id)
        for r in last_mile.earliest_handovers(rows).collect()
    }
    assert got == {(1, 50): (100, None), (2, 50): (150, 2147483647), (3, 137): (5, -2147483648), (4, 137): (None, None)}
