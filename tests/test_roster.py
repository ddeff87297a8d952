"""Roster audit and duplicate flags: the reference SQL on the test tables, and small cases.

The driver names, agencies and ids in the small cases are made up for the tests.
"""

import datetime as dt

from pyspark.sql import Row

from opsmetrics.operators.quality import duplicate_groups, flag_duplicates
from opsmetrics.plans import roster
from opsmetrics.plans.sql import reference_sql
from tests.compare import assert_same


def test_change_audit_matches_reference(spark, sf001):
    df = roster.driver_attribute_change_audit(spark, sf001)
    assert_same(df, reference_sql("driver_attribute_change_audit"), sf001)


def test_change_audit_null_rules(spark):
    d = dt.date(2024, 10, 1)
    rows = [
        ("a", d, "X"), ("a", d + dt.timedelta(1), "Y"),
        ("b", d, "X"), ("b", d + dt.timedelta(1), None), ("b", d + dt.timedelta(2), "Y"),
        (None, d, "X"), (None, d + dt.timedelta(1), "Y"),
    ]
    df = spark.createDataFrame(rows, "driver_name string, status_date date, agency string")
    out = roster.audit_changes(
        df, order_by=["status_date"], attributes=[("agency", "is_agency_transfer")]
    )
    got = {(r.driver_name, r.status_date.day): (r.prev_agency, r.is_agency_transfer, r.is_agency_transfer_all)
           for r in out.collect()}
    assert got == {
        ("a", 1): (None, 0, 1), ("a", 2): ("X", 1, 1),
        ("b", 1): (None, 0, 0), ("b", 2): ("X", 0, 0), ("b", 3): (None, 0, 0),
        (None, 1): (None, 0, 0), (None, 2): ("X", 1, 0),
    }
    assert out.count() == df.count()


def test_previous_values_cross_segments_with_ties_inside(spark):
    # Several rows per (name, day): the first row of a day takes the last row of the previous day.
    d = dt.date(2024, 10, 1)
    rows = [("n", d, 1, "A"), ("n", d, 2, "B"), ("n", d + dt.timedelta(2), 1, "C"), ("n", d + dt.timedelta(2), 0, "D")]
    df = spark.createDataFrame(rows, "driver_name string, status_date date, seq int, agency string")
    out = roster.audit_changes(df, order_by=["status_date", "seq"], attributes=[("agency", "is_agency_transfer")])
    got = {(r.status_date.day, r.seq): r.prev_agency for r in out.collect()}
    assert got == {(1, 1): None, (1, 2): "A", (3, 0): "B", (3, 1): "D"}


def test_productivity_audit_equals_one_window_per_name(spark, sf0001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from opsmetrics.plans import last_mile

    report = last_mile.driver_daily_productivity(spark, sf0001)
    order = Window.partitionBy("driver_name").orderBy(*[F.col(c).asc_nulls_last() for c in roster.default_order(report.columns)])
    expected = report.select("driver_name", "status_date", "agency", F.lag("agency").over(order).alias("prev_agency"))
    got = roster.productivity_change_audit(spark, sf0001)
    assert sorted(map(str, got.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))


def test_duplicate_flags(spark):
    rows = [(1, 7), (1, 7), (2, 7), (1, None), (1, None), (3, 8)]
    df = spark.createDataFrame(rows, "day int, driver bigint")
    out = flag_duplicates(df, ["day", "driver"]).collect()
    assert sorted((r.day, r.driver or -1, r.is_duplicate) for r in out) == sorted(
        [(1, 7, 1), (1, 7, 1), (2, 7, 0), (1, -1, 1), (1, -1, 1), (3, 8, 0)]
    )
    groups = duplicate_groups(spark.createDataFrame([Row(d=1, k=1, v="a"), Row(d=1, k=1, v="a"), Row(d=1, k=1, v=None)]), ["d", "k"])
    assert [(r.n_rows, r.n_distinct_rows) for r in groups.collect()] == [(3, 2)]


def test_identity_clusters(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None), (6, "d"), (6, "d")]
    df = spark.createDataFrame(rows, "driver_id bigint, driver_name string")
    got = {(r.driver_id, r.cluster_id, r.cluster_size) for r in roster.identity_clusters(df).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)}


def _union_find_clusters(pairs):
    """Brute force: components of ids linked by shared names, labelled by their smallest id."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_id_of_name = {}
    for driver_id, name in pairs:
        parent.setdefault(driver_id, driver_id)
        if name is None:
            continue
        if name in first_id_of_name:
            a, b = find(driver_id), find(first_id_of_name[name])
            parent[max(a, b)] = min(a, b)
        else:
            first_id_of_name[name] = driver_id
    label = {x: find(x) for x in parent}
    sizes = {}
    for root in label.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {(x, label[x], sizes[label[x]]) for x in parent}


def test_identity_clusters_match_brute_force(spark, sf001):
    from opsmetrics.sources.tables import read_table

    roster_rows = read_table(spark, sf001, "driver_days").filter("driver_id is not null")
    pairs = [(r.driver_id, r.driver_name) for r in roster_rows.select("driver_id", "driver_name").distinct().collect()]
    got = {(r.driver_id, r.cluster_id, r.cluster_size) for r in roster.driver_identity_clusters(spark, sf001).collect()}
    assert got == _union_find_clusters(pairs)
