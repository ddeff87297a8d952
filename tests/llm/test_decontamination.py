"""Benchmark windows in documents against a plain search. All texts are made up for the tests."""

import random
import re

import pytest

from opsmetrics.llm import decontamination

DOCS = "doc_id long, text string, row int, item string, words string"
ITEMS = "item_id long, text string, window int"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items):
    """(number of words, words hit, items found) of each text."""
    cut = {}
    for key, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            cut.setdefault(tuple(w[i : i + 10]), set()).add(key)
    for text in texts:
        w = words(text)
        found = [(i, n, cut[tuple(w[i : i + n])]) for n in range(1, 11) for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in cut]
        hit = {k for i, n, _ in found for k in range(i, i + n)}
        yield len(w), len(hit), sorted({str(k) for *_, keys in found for k in keys if k is not None})


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)

    def prose(n, vocabulary=40):
        return " ".join(rng.choice(["the", "The", f"w{rng.randrange(vocabulary)}", "é中", "x-1"]) for _ in range(n))

    items = [(i, prose(rng.choice([3, 9, 10, 11, 30]))) for i in range(40)]
    # Repeated words, equal items, an item in two rows, one word, none, null, and no id.
    items += [(90, "la " * 14), (91, "la " * 12), (92, items[4][1]), (92, items[5][1]), (93, "Unique"), (94, " .,"), (95, None), (None, prose(20)), (10, items[3][1])]
    texts = [None, "", "?!", "unique", "UNIQUE unique", "la " * 30, "la " * 9, prose(3000)]
    for k in range(60):
        parts = [prose(rng.randrange(1, 60)) for _ in range(3)]
        other = words(items[rng.randrange(len(items) - 5)][1])
        cut = other[: rng.choice([9, 10, 12, 50])]
        texts.append(" ".join([parts[0], rng.choice([", ", "\n"]).join(cut).upper() if k % 2 else parts[1], parts[2]]))
    return texts + texts[8:12], items


def test_hits_equal_a_plain_search(spark, tables):
    texts, items = tables
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, spark.createDataFrame([(*i, 1) for i in items], ITEMS)).collect()}
    want = list(plain_search(texts, items))
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in range(len(texts))] == want
    assert sum(n > 0 for _, n, _ in want) > 20 and len(got) == len(texts)
    assert all(len({k for s in r.spans for k in range(s.start, s.end)}) == r.n_hit for r in got.values())


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame([(1, "a b", 1, "x", "y"), (None, None, 1, "x", "y")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert decontamination.benchmark_hits(docs.limit(0), items).count() == 0
    assert [(r.n_words, r.n_hit, r.items) for r in decontamination.benchmark_hits(docs, items.limit(0)).collect()] == [(2, 0, []), (0, 0, [])]
    assert [(r.n_words, r.n_hit, r.items) for r in decontamination.benchmark_hits(docs, items).collect()] == [(2, 1, ["1"]), (0, 0, [])]
