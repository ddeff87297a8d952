"""Conditional distinct counts against a brute-force count in Python.

The rows are random made-up values with NULL keys, NULL items and repeats.
"""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsmetrics.operators.aggregates import count_distinct_by, count_distinct_where

SCHEMA = "day int, station int, driver bigint, parcel bigint, status int"


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)

    def maybe(v, p=0.15):
        return None if rnd.random() < p else v

    return [
        (maybe(rnd.randint(1, 3)), maybe(rnd.randint(1, 2)), maybe(rnd.randint(1, 6)), maybe(rnd.randint(1, 20)),
         maybe(rnd.choice([2, 4, 150])))
        for _ in range(n)
    ]


def _brute(rows, specs):
    """specs: name -> (item index, predicate on the row or None)."""
    groups = {}
    for r in rows:
        key = (r[0], r[1])
        seen = groups.setdefault(key, {name: set() for name in specs})
        for name, (idx, pred) in specs.items():
            if r[idx] is not None and (pred is None or pred(r)):
                seen[name].add(r[idx])
    return {k: tuple(len(v[name]) for name in specs) for k, v in groups.items()}


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_count_distinct_by_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    s = F.col("status")
    got = count_distinct_by(
        df, ["day", "station"],
        {
            "drivers": ("driver", None),
            "assigned": ("parcel", s.isin(2, 150)),
            "delivered": ("parcel", s == 4),
        },
    )
    want = _brute(rows, {
        "drivers": (2, None),
        "assigned": (3, lambda r: r[4] in (2, 150)),
        "delivered": (3, lambda r: r[4] == 4),
    })
    assert got.columns == ["day", "station", "drivers", "assigned", "delivered"]
    assert {(r.day, r.station): (r.drivers, r.assigned, r.delivered) for r in got.collect()} == want


def test_count_distinct_where_one_item(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = count_distinct_where(df, ["day", "station"], "parcel", {"all": None, "delivered": F.col("status") == 4})
    want = _brute(rows, {"all": (3, None), "delivered": (3, lambda r: r[4] == 4)})
    assert {(r.day, r.station): (r.all, r.delivered) for r in got.collect()} == want
