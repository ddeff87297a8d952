"""Hand-derived rows of the last-mile reports over two days of a few parcels. All rows are made up for the tests."""

import datetime as dt

import pytest

from opsmetrics.plans import last_mile, scan_quality
from opsmetrics.sources.schemas import schema_of

D1, D2 = dt.date(2024, 10, 1), dt.date(2024, 10, 2)


def scan(shipment, user, status, ctime, station=3, payload=None, tag="[1]a", day=D1):
    return (shipment, user, tag, status, station, "[1]", day, "PH", "local", ctime, payload)


TABLES = {
    "tracking": [
        scan(11, 1, 2, 100), scan(11, 1, 4, 200, 4), scan(11, 1, 4, 200, 4), scan(12, 2, 150, 300),
        scan(99, 1, 4, 150, 9), scan(12, 0, 4, 400, tag="[x]"),  # unknown parcel and station; no driver in the tag
        scan(12, 1, 50, 500, payload='{"pre_driver_id": 1}'), scan(11, 1, 50, 510, payload='{"pre_driver_id": 3}'),
        scan(13, 1, 50, 520, payload='{"pre_driver_id": 77}'), scan(14, 1, 50, 530), scan(12, 2, 4, 86500, day=D2),
    ],
    "shipments": [
        (11, 3, 5000.0, 0, 1, "PH", "local"), (12, 3, 100.0, 0, 1, "PH", "local"), (13, 3, None, 1, 1, "PH", "local"),
        (14, 3, 3999.0, None, 1, "PH", "local"), (14, 3, 3999.0, None, 1, "PH", "local"),
    ],
    "drivers": [(1, "Ann", None, "on", "2WH", "G", " A "), (2, "Ben", None, "on", "2WH", "G", None), (3, "Cy", None, "on", "6WH", "G", "B")],
    "stations": [(3, "R", "S", "Home"), (4, "R", "S", "Away")],
    "agency_transfers": [(2, D2, "B")],
    "driver_days": [(day, driver, "n", *["x"] * 7, None) for day, driver in ((D1, 1), (D2, 1), (D1, 3))],
}

EXPECTED = {
    last_mile.shipment_first_last_scan: {
        (11, 100, 510, 2, 50, 4), (12, 300, 86500, 150, 4, 4), (13, 520, 520, 50, 50, 1), (14, 530, 530, 50, 50, 1), (99, 150, 150, 4, 4, 1)},
    last_mile.agency_daily_deliveries: {(D1, "A", 1, 1), (D1, None, 1, 1), (D2, "B", 1, 1)},
    last_mile.driver_day_productivity_rollup: {(D1, 1, 2, 1, 1, 1.0), (D2, 2, 1, 0, 1, None)},
    last_mile.multi_station_driver_days: {(D1, 1, 3, (3, 4, 9))},
    last_mile.bulky_class_mismatch: {(11, "PH", "local", 5000.0, 0, 1), (14, "PH", "local", 3999.0, None, 0)},
    last_mile.handover_credit_breakdown: {(D1, 50, 4, 1, 1, 1, 1)},
    last_mile.scan_lookup_misses: {(D1, 10, 1, 1, 1), (D2, 1, 0, 0, 0)},
    scan_quality.roster_scan_reconciliation: {(D2, 1, True, False), (D1, 3, True, False), (D1, 2, False, True), (D2, 2, False, True)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows_of(df):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, folder, report):
    assert rows_of(report(spark, folder)) == EXPECTED[report]


def test_agency_headcount(spark, folder):
    got = rows_of(last_mile.agency_headcount_by_day(spark, folder))
    assert {r for r in got if r[0] <= D2} == {(D1, "A", 1), (D1, None, 1), (D1, "B", 1), (D2, "A", 1), (D2, "B", 2)}
    assert {r[0] for r in got} == {D1 + dt.timedelta(n) for n in range(15)}
