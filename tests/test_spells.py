"""Spells against a plain loop over each key's history. All rows are made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from opsmetrics.operators.spells import spells


def plain_spells(rows):
    for key, history in itertools.groupby(sorted(set(rows), key=lambda r: r[:3]), key=lambda r: r[0]):
        runs = [list(run) for _, run in itertools.groupby(history, key=lambda r: r[3:5])]
        for n, run in enumerate(runs, 1):
            after = runs[n][0][1:3] if n < len(runs) else None
            yield key, n, *run[0][3:5], run[0][1:3], after, run[-1][5]


@pytest.mark.parametrize("segment", [1, 4, 1000])
def test_spells_equal_a_plain_loop(spark, segment):
    rng = random.Random(segment)
    # Key 0 has most rows. Orders are total: a place (t, u) of a key has one row, apart from repeats.
    places = {(rng.choice([0, 0, 0, k]), rng.randrange(60), rng.randrange(3)) for k in range(1, 40) for _ in range(12)}
    rows = [(*place, rng.choice(["a", "b", None]), rng.choice([1, 1, 1, None]), rng.randrange(99)) for place in places]
    rows += rows[:20]
    table = spark.createDataFrame(rows, "k int, t int, u int, v string, w int, e int").repartition(5)
    got = spells(table, "k", F.floor(F.col("t") / segment), ["t", "u"], ["v", "w"], ["e"]).collect()
    found = {(r.k, r.spell_no, r.v, r.w, tuple(r.start), r.next_start and tuple(r.next_start), r.end.e) for r in got}
    assert found == set(plain_spells(rows)) and len(got) == len(found) > 50


def test_no_rows(spark):
    table = spark.createDataFrame([], "k int, t int, v string")
    assert spells(table, "k", F.col("t"), ["t"], ["v"]).count() == 0
