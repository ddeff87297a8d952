"""Vector groups against all pairs, and archives through a round trip. All rows are made up for the tests."""

import gzip
import os
import uuid

import numpy as np
import pytest

from opsmetrics.llm import archives, vector_dedup


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 24))
    near = np.concatenate([base, base + rng.normal(size=base.shape) * 0.25, base[:5], base[:5] * 2])
    rows = [(i, [float(x) for x in v], i % 150 % 3) for i, v in enumerate(near)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, rows[0][1], None), (None, rows[0][1], 0)]
    got = {r.vec_id: r for r in vector_dedup.vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(near), dtype=bool)
    found = np.array([got[i].n_links for i in range(len(near))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.95 * linked.sum() > 100
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905)) and not got[None].kept
    assert vector_dedup.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("n", [10**5, 10**7])
@pytest.mark.parametrize("common", [0, 0.7, 0.8])
def test_few_pairs_are_missed_in_large_tables(n, common):
    """Pairs just above the threshold, of vectors that share a direction with this part of their squared length."""
    rng = np.random.default_rng(6)

    def vectors(own):
        return np.sqrt(common) * np.eye(64)[0] + np.sqrt(1 - common) * np.pad(own / np.linalg.norm(own, axis=1, keepdims=True), ((0, 0), (1, 0)))

    own = rng.normal(size=(12000, 63))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    off = rng.normal(size=own.shape)
    off -= (off * own).sum(axis=1, keepdims=True) * own
    inner = (0.935 - common) / (1 - common)
    x, y = vectors(own), vectors(inner * own + np.sqrt(1 - inner**2) * off / np.linalg.norm(off, axis=1, keepdims=True))
    assert np.allclose((x * y).sum(axis=1), 0.935)
    centre, projections, masks = vector_dedup.plan_tables(x[:9000], n, 0.93)
    differ = vector_dedup.bit_codes(x[9000:], centre, projections) ^ vector_dedup.bit_codes(y[9000:], centre, projections)
    missed = np.all([(differ[:, rotation] & np.uint64(mask)) != 0 for rotation, mask in masks], axis=0)
    assert missed.mean() < (0.05 if common else 0.015)


def arc(version, blocks):
    body = f"{version} 0 test\n{' '.join(archives.FIELDS[version])}\n".encode()
    more = " 200 - - 0 x.arc" if version == "2" else ""
    parts = [f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {len(body)}\n".encode() + body]
    parts += [f"{url} 192.0.2.1 20010203040506 text/html{more} {len(b)}\n".encode() + b for url, b in blocks]
    return b"\n".join(parts) + b"\n"


def test_both_arc_versions_become_warc(spark):
    def page(n, body):
        return f"HTTP/1.0 200 OK\r\nX-Capture-Id: {n}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body

    first = arc("1", [("http://a.example/x y", page(1, b"same\r\n\r\ntext")), ("http://a.example/2", page(2, b"")), ("dns:a.example", b"192.0.2.9")])
    second = gzip.compress(arc("2", [("http://b.example/", page(3, b"same\r\n\r\ntext")), ("http://b.example/4", page(4, "é".encode()))]))
    rows = [("one.arc", first), ("two.arc.gz", second), ("none.arc", None), ("broken.arc", b"no header\n")]
    target = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"warc-{uuid.uuid4()}")
    archives.arc_to_warc(spark.createDataFrame(rows, "path string, content binary"), target)
    got = archives.read_warc(spark.read.format("binaryFile").load(target)).collect()
    pages = {r["rank"]: r for r in got if r["rank"]}
    assert {k: r.record_type for k, r in pages.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response"}
    assert pages[1].refers_to == pages[3].record_id and pages[1].payload_bytes == 12 and pages[3].payload == b"same\r\n\r\ntext"
    assert pages[1].url == "http://a.example/x y" and pages[4].date == "2001-02-03T04:05:06Z"
    assert pages[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert sorted(r.record_type for r in got if not r["rank"]) == ["resource", "warcinfo", "warcinfo"]
