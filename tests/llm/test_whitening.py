"""Whitening against sums of Python's whole numbers. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from opsmetrics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, id int"


@pytest.mark.parametrize("spread", [1, 100, 1 << 38])
def test_products_are_exact(spread):
    x = np.random.default_rng(1).integers(-spread, spread, (150, 5)) + 10**6
    x[:, 2] = 7
    rows = [[*map(int, r), 1] for r in x]
    assert whitening.products(x).tolist() == [[sum(r[i] * r[j] for r in rows) for j in range(6)] for i in range(6)]


def test_squared_distances_are_exact():
    x = np.random.default_rng(2).integers(0, 5000, (50, 6)) + 10**6
    for n in (3, 10**9 + 7):
        sums = [int(s) * n // 50 for s in x.sum(axis=0)]
        centred, got = whitening.squared_distances(x, n, sums)
        assert got == [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
        assert np.allclose(centred, x - np.array(sums) / n)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) + 5).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x", 1) for i, v in enumerate(base)]
    copies = [(1000 + i, rows[i][1], "x", 1) for i in range(40)]
    odd = [(2000, None), (2001, [None] * 20), (2002, [math.nan] * 20), (2003, [math.inf] + [0.0] * 19), (2004, [1e30] * 20)]
    table = spark.createDataFrame([*rows, *copies, rows[0], (None, rows[1][1], None, None), *[(*r, "x", 1) for r in odd]], SCHEMA)
    got = whitening.whiten(table).collect()
    assert len(got) == 342 and {r.vec_id for r in got if (r.vec_id or 0) >= 2000} == set()
    x = np.floor(64 * base.astype(float)) + 10**6
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    by_id = {r.vec_id: r for r in got if r.vec_id is not None}
    found = np.array([by_id[i].whitened for i in range(300)])
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-6)
    assert np.allclose(np.cov(found.T, bias=True), np.identity(16), atol=1e-9) and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, values[::-1][:16] / values.sum()) and {r.n for r in got} == {300}
    sums = [sum(int(v) for v in column) for column in x.T]
    assert all(by_id[i].deviation == sum((300 * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i in range(300))
    assert by_id[1005].whitened == by_id[5].whitened


def test_few_vectors_and_dimensions(spark):
    def shapes(rows):
        return [(r.vec_id, r.n, len(r.whitened)) for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()]

    assert shapes([]) == shapes([(1, None, "", 0)]) == []
    assert shapes([(1, [1.0, 2.0], "", 0)]) == [(1, 1, 0)] and shapes([(1, [], "", 0)]) == [(1, 1, 0)]
    # A shorter vector ends in zeros, and the constant third dimension gives no component.
    assert shapes([(1, [1.0, 2.0, 0.0], "", 0), (2, [3.0, -1.0], "", 0), (3, [0.0, 2.5], "", 0)]) == [(1, 3, 2), (2, 3, 2), (3, 3, 2)]
