"""Hand-derived cases of backlogs, lead times, shifts, agency moves, conversions and similar shops. All rows are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from opsmetrics.plans import parcels, retention, shops, workforce
from opsmetrics.sources.schemas import schema_of
from tests.test_parcels_and_retention import scans

DAY, HOUR = 86400, 3600
D = dt.date(2024, 10, 1)
NOON = (D - dt.date(1970, 1, 1)).days * DAY + 4 * HOUR  # noon of D in the local zone


def day(n):
    return D + dt.timedelta(n)


def test_backlog(spark):
    rows = [
        # Comes before the first day, waits, moves on day 2 and is delivered on day 4; a later scan doesn't bring it back.
        (1, 7, "", 1, 3, NOON - 9 * DAY, None), (1, 7, "", 10, 5, NOON + 2 * DAY, None), (1, 7, "", 4, None, NOON + 4 * DAY, None),
        (1, 7, "", 10, 5, NOON + 5 * DAY, None),
        # At one time the highest status counts, then the highest station. A scan without a station moves nothing.
        (2, 7, "", 10, 3, NOON, None), (2, 7, "", 2, 9, NOON, None), (2, 7, "", 10, 5, NOON, None), (2, 7, "", 99, None, NOON + DAY, None),
        # Delivered on the day it comes; never at a station; after the last day.
        (3, 7, "", 1, 3, NOON, None), (3, 7, "", 150, 3, NOON + 60, None), (4, 7, "", 1, None, NOON, None), (5, 7, "", 1, 3, NOON + 6 * DAY, None),
        # Just past local midnight: the next day.
        (6, 7, "", 1, 8, NOON + 4 * DAY + 12 * HOUR, None),
    ]
    got = parcels.station_backlog(scans(spark, rows + rows[:5]), D, day(5), idle_days=2)
    assert sorted(tuple(r) for r in got.collect()) == [
        (day(0), 3, 1, 1), (day(0), 5, 1, 0), (day(1), 3, 1, 1), (day(1), 5, 1, 0), (day(2), 5, 2, 1), (day(3), 5, 2, 1),
        (day(4), 5, 1, 1), (day(5), 5, 1, 1), (day(5), 8, 1, 0)]
    assert parcels.station_backlog(scans(spark, rows).limit(0), D, day(5)).count() == 0


def test_milestones(spark):
    rows = [
        (1, 7, "", 1, 3, 100, None), (1, 7, "", 4, 3, 150, None), (1, 7, "", 2, 3, 200, None), (1, 7, "", 2, 3, 400, None), (1, 7, "", 4, 3, 300, None),
        (2, 7, "", 149, 3, 100, None), (2, 7, "", 150, 3, 100, None),  # at one time
        (3, 7, "", 4, 3, 100, None), (3, 7, "", 2, 3, 200, None), (3, 7, "", 4, 3, 3 * DAY, None), (3, 7, "", 2, 3, 3 * DAY + 5, None),
        (4, 7, "", 4, 3, 100, None), (4, 7, "", 2, 3, 200, None), (5, 7, "", 4, 3, 100, None), (6, 7, "", 2, 3, 100, None),
    ]
    got = parcels.milestones(scans(spark, rows)).orderBy("shipment_id").collect()
    assert [tuple(r) for r in got] == [(1, 100, 200, 300), (2, 100, 100, 100), (3, 100, 200, 3 * DAY)]


def test_percentiles_are_values_that_occur(spark):
    values = [("a", v) for v in (5, 1, 9, 9)] + [(None, 7)] + [("b", v) for v in range(1, 11)]
    got = parcels.exact_percentiles(spark.createDataFrame(values, "hub string, s long"), ["hub"], "s", {"median": 50, "p90": 90}).collect()
    assert {tuple(r) for r in got} == {("a", 4, 5, 9), (None, 1, 7, 7), ("b", 10, 5, 9)}


def test_shifts(spark):
    late = DAY - HOUR
    rows = [
        # One shift over midnight, with a gap of exactly the limit in it; a second more starts the next one.
        (1, 7, "t", 4, 3, late, None), (1, 7, "t", 4, 3, late, None), (2, 7, "t", 150, 5, late + 4 * HOUR, None), (1, 7, "t", 150, 3, late + 5 * HOUR, None),
        (3, 7, "t", 4, 3, late + 9 * HOUR + 1, None), (4, 7, "t", 2, 3, late + 9 * HOUR + 1, None),
        # The shared account is driver 8 here; no time, no driver and no tag anywhere give no shift.
        (5, 0, "[8]x", 2, 3, 50, None), (5, 0, "[8]x", 2, 3, 50 + 2 * HOUR, None), (6, 7, "t", 4, 3, None, None), (7, 0, "x", 4, 3, 50, None), (8, 9, "", 4, 3, 50, None),
    ]
    got = workforce.work_shifts(scans(spark, rows)).orderBy("driver_id", "shift_start").collect()
    assert [tuple(r) for r in got] == [
        (7, late, late + 5 * HOUR, 2, 2, 0.4), (7, late + 9 * HOUR + 1, late + 9 * HOUR + 1, 1, 1, None), (8, 50, 50 + 2 * HOUR, 1, 0, 0.0)]


def test_agency_moves(spark):
    moves = [
        (1, day(0), " A"), (1, day(10), "A\t"), (1, day(20), "B"), (1, day(20), "B"), (1, day(22), "C"),  # A to A is no move
        (2, day(0), "A"), (2, day(5), None), (2, day(9), "B"), (3, None, "A"), (3, day(3), "B"), (4, day(0), "A"), (4, day(3), "B")]
    transfers = spark.createDataFrame(moves, schema_of("agency_transfers"))
    got = [tuple(r) for r in workforce.agency_moves(transfers).orderBy("driver_id", "transfer_date").collect()]
    assert got == [
        (1, day(20), "A", "B", day(10), day(22)), (1, day(22), "B", "C", day(20), None), (4, day(3), "A", "B", day(0), None)]

    def work(driver, n, delivered):
        return [(100 * n + i, driver, "t", 4 if i < delivered else 2, 3, 0, None, day(n)) for i in range(max(delivered, 1))]

    # Driver 1: days 9 and 16 to 21 exist on the sides of the first move; day 9 belongs to an earlier stay. Day 21 is also "before" the second.
    days = work(1, 9, 9) + work(1, 16, 4) + work(1, 19, 0) + work(1, 21, 3) + work(1, 22, 1) + work(4, 2, 1) + work(4, 2, 1)
    full = [(s, u, tag, st, station, None, d, "PH", "local", t, None) for s, u, tag, st, station, t, _, d in days]
    effect = workforce.transfer_effect(transfers, spark.createDataFrame(full, schema_of("tracking")), days=5).collect()
    assert {tuple(r) for r in effect} == {("A", "B", 1, 2.0, 3.0), ("B", "C", 1, 3.0, 1.0)}


def test_conversion(spark):
    start = 20_000 * DAY
    users = [(1, start + HOUR), (1, start + HOUR), (2, start), (3, start + 5), (4, start + 5), (5, None), (6, start + 10 * DAY)]
    orders = [
        (1, start), (1, start + HOUR + DAY),  # too early, and a second too late for the first day
        (2, start), (3, start + 4), (3, start + 5 + 7 * DAY - 1), (6, start), (6, start + 11 * DAY), (None, start), (5, start)]
    first = dt.date(1970, 1, 1) + dt.timedelta(20_000)
    got = retention.conversion(
        spark.createDataFrame(users, "user_id long, registration_timestamp long"), spark.createDataFrame(orders, "user_id long, create_time long"),
        first + dt.timedelta(12)).orderBy("registration_date").collect()
    assert [tuple(r) for r in got] == [(first, 4, 1, 3, None), (first + dt.timedelta(10), 1, 0, None, None)]


@pytest.mark.parametrize("shops_per_part", [1, 7, 1000])
def test_every_shared_buyer_counts_once(spark, shops_per_part):
    random.seed(3)
    bought = {(shop, user) for user in range(30) for shop in random.sample(range(1, 60), random.choice([1, 2, 5, 50]))}
    got = shops.shared_buyers(spark.createDataFrame(sorted(bought), "shopid long, userid long"), shops_per_part).collect()
    by_shop = {s: {u for shop, u in bought if shop == s} for s, _ in bought}
    want = {(a, b, len(by_shop[a] & by_shop[b])) for a, b in itertools.combinations(sorted(by_shop), 2) if by_shop[a] & by_shop[b]}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_similar_shops_rank_ties_by_id(spark):
    bought = [(1, 1), (1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (5, 9), (None, 1), (6, None)]
    got = shops.most_similar(spark.createDataFrame(bought, "shopid long, userid long"), k=2).collect()
    assert {tuple(r) for r in got} == {
        (1, 1, 2, 1, 1.0), (1, 2, 4, 1, 1.0), (2, 1, 1, 1, 1.0), (2, 2, 4, 1, 1.0), (3, 1, 1, 1, 0.5), (3, 2, 2, 1, 0.5), (4, 1, 1, 1, 1.0), (4, 2, 2, 1, 1.0)}
