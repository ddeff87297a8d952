"""Text operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opsmetrics.llm import chunk_dedup, language_id, licences, mixing, packing, quality_classifier, quality_rules, shingle_join
from opsmetrics.llm.text_stats import STATS, smallest_hashes, text_stats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, label int, digest string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "un") for b in ("s", "nd", "r", "vel") for c in ("a", "en", "o", "ish", "um")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(300)) for _ in range(n))


def docs(spark, texts, first=1):
    rows = [(i, t, "xx", "ab"[i % 2] if i % 5 else None, len(t or ""), 7, 8, "x") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns with names that the operators use themselves."""
    texts = [None, "", " \n\t ", "one", prose(1, 30), prose(2, 9000), "Aé 中文 \U0001f600 x", prose(1, 30), prose(1, 30)]
    rows = docs(spark, texts)
    return rows.union(rows.filter("doc_id = 5")).union(rows.filter("doc_id = 6").selectExpr("CAST(NULL AS long) doc_id", *rows.columns[1:]))


@pytest.fixture(scope="module")
def empty(spark):
    return docs(spark, [])


def sets(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_shingle_groups_equal_all_pairs(spark):
    base, texts = prose(3, 60).split(), []
    for k in range(40):
        rng, w = random.Random(k), list(base)
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = "edit" + str(rng.randrange(30))
        texts.append(" ".join(w))
    texts += [prose(k, 40) for k in range(20)] + ["a b", "a b", "a"]
    found, root = [sets(t, 3) for t in texts], list(range(len(texts)))
    for i, a in enumerate(found):
        for j, b in enumerate(found[:i]):
            if 100 * len(a & b) >= 90 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    got = {r.doc_id: r for r in shingle_join.shingle_groups(docs(spark, texts), width=3, percent=90).collect()}
    assert [got[i + 1].component_id - 1 for i in range(len(texts))] == root
    assert [got[i + 1].n_shingles for i in range(len(texts))] == [len(s) for s in found]


def test_shingle_groups_on_odd_rows(odd, empty):
    got = shingle_join.shingle_groups(odd).collect()
    assert len(got) == odd.count() and {r.component_id for r in got if r.doc_id in (5, 8, 9)} == {5}
    assert {r.component_id for r in got if r.doc_id is None} == {None}
    assert {r.component_id for r in got if r.doc_id in (1, 2, 3)} == {1, 2, 3}
    assert shingle_join.shingle_groups(empty).count() == 0
    kept = shingle_join.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7]


def test_packing_restores_every_text(odd, empty):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd, capacity=64).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for key in (1, 2, 3, 4, 6, 7):
        ids = np.array(exact.encode(texts[key], add_special_tokens=False).ids + [2], "<u4")
        mine = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece)
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine]
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 64 for r in mine[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= sum(ends.values()) // 64 + 2
    assert packing.pack_documents(empty).count() == 0


def test_tokenizer_equals_the_plain_one_on_white_space():
    tokenizer = packing.load(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    for text in ["a  b", "a   b", " a", "a ", "a \n b", "a\n b\t c", "it's  ", "  x   y", "<|endoftext|> a", "  ", "a\x1c b", ""]:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer.exact.encode(text, add_special_tokens=False).ids, repr(text)


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = np.sort(rng.integers(1, 33, rng.integers(1, 60)))[::-1]
        sequence, _, free = packing.best_fit_decreasing(lengths, 32)
        assert packing.lower_bound(lengths, 32) <= len(free) and (np.bincount(sequence, lengths) + free == 32).all()


def test_mix_meets_its_targets(spark, odd, empty):
    many = docs(spark, [prose(k, 200 + k) for k in range(60)])
    documents, slots, fragments = mixing.mixture(many, [5, 2, 1], 1.5, block_words=16)
    taken = mixing._taken(slots, fragments).join(documents, "row").selectExpr("source", "target", "n_words * times AS n", "size").collect()
    for source in (None, "a", "b"):
        mine = [r for r in taken if r.source == source]
        assert abs(sum(r.n for r in mine) / mine[0].target - 1) < 0.02
    mixed = mixing.mix_texts(odd, [5, 2, 1], 1.5)
    assert mixed.columns == odd.columns and {r.doc_id for r in mixed.collect()} <= {None, 4, 5, 6, 7, 8, 9}
    assert mixing.mix_texts(empty, [1], 1.0).count() == 0


def test_shards_vary_like_a_multinomial_draw(spark):
    many = docs(spark, [prose(k, 800) for k in range(100)])
    _, slots, _ = mixing.mixture(many, [5, 2, 1], 1.5, block_words=2, shard_blocks=256)
    counts = slots.groupBy("shard").pivot("source").count().toPandas().drop(columns="shard").fillna(0).to_numpy()
    sizes, share = counts.sum(axis=1), counts.sum(axis=0) / counts.sum()
    assert len(sizes) > 200 and abs(sizes.mean() / 256 - 1) < 0.01
    spread = (counts - sizes[:, None] * share) ** 2 / (sizes[:, None] * share * (1 - share))
    assert (abs(spread.mean(axis=0) - 1) < 0.35).all()  # 1 for a multinomial draw


def test_repeated_rows_are_all_mixed(spark):
    rows = docs(spark, [prose(1, 500), prose(2, 700)])
    documents, slots, fragments = mixing.mixture(rows.union(rows.filter("doc_id = 1")), [1], 2.0)
    assert sorted((r.doc_id, r.size) for r in documents.collect()) == [(1, 500), (1, 500), (2, 700)]
    mixed = mixing.mix_texts(rows.union(rows.filter("doc_id = 1")), [1], 2.0).collect()
    assert sorted(r.doc_id for r in mixed) == [1, 1, 1, 1, 2, 2]


def test_sample_has_the_smallest_hashes(spark):
    rows = spark.range(5000)
    best = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(50).collect()]
    assert [r.id for r in smallest_hashes(rows, "id", 50, 5000).collect()] == best
    assert smallest_hashes(rows, "id", 6000, 5000).count() == 5000


def test_mixed_texts_have_no_gaps(spark):
    texts = [" ".join(f"{k}.{i}" for i in range(300 + k)) for k in range(30)]
    mixed = mixing.mix_texts(docs(spark, texts), [5, 2, 1], 1.0, block_words=16).collect()
    assert len(mixed) > 60 and all(r.text in texts[r.doc_id - 1] and r.n_chars == len(r.text) for r in mixed)
    assert abs(sum(len(r.text.split()) for r in mixed) / sum(len(t.split()) for t in texts) - 1) < 0.02


def test_pipeline_keeps_most_words_of_every_source(spark):
    texts = [prose(k, 400) for k in range(60)]
    table = docs(spark, texts)
    mixed = corpus_pipeline.source_mix(spark, table, "").collect()
    for source in (None, "a", "b"):
        had = sum(len(r.text.split()) for r in table.collect() if r.source == source)
        assert sum(len(r.text.split()) for r in mixed if r.source == source) > 0.9 * had


def test_common_passages_are_cut_once(spark, odd, empty):
    passage = prose(50, 55)
    texts = [f"{prose(100 + k, 80)} {passage if k % 3 == 0 else ''} {prose(200 + k, 70 + k)}" for k in range(12)]
    found = chunk_dedup.repeated_passages(docs(spark, texts)).collect()
    assert {r.doc_id for r in found} == {4, 7, 10} and {r.first_id for r in found} == {1} and all(20 <= r.n_words <= 55 for r in found)
    cut = {r.doc_id: r for r in chunk_dedup.cut_repeats(docs(spark, texts)).collect()}
    assert all(cut[i + 1].text == t for i, t in enumerate(texts) if i % 3 or i == 0)
    assert all(texts[i - 1].startswith(cut[i].text[:400]) and cut[i].n_chars == len(cut[i].text) < len(texts[i - 1]) - 100 for i in (4, 7, 10))
    assert chunk_dedup.cut_repeats(odd).count() == odd.count() and chunk_dedup.cut_repeats(empty).count() == 0


def test_stages_take_other_columns(spark):
    """Without ``n_chars``, with columns that steps use themselves, and with ids that are null or repeat."""
    passage = prose(50, 60)
    texts = [(1, prose(1, 80) + " " + passage), (1, "too short"), (2, f"{prose(2, 90)} {passage}"), (None, "short too"), (None, prose(3, 50))]
    table = spark.createDataFrame([(i, t, "a", 5, 6, "x") for i, t in texts], "doc_id long, text string, source string, row int, n_words int, kept string")
    kept = quality_rules.drop_rejected(table, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == table.columns and {r.text for r in kept.collect()} == {t for _, t in texts if len(t) > 20}
    for stage in (chunk_dedup.cut_repeats, lambda t: mixing.mix_texts(t, [5, 2, 1], 1.5)):
        assert stage(kept).columns == table.columns and {r["row"] for r in stage(kept).collect()} == {5}


def test_long_words_are_not_remembered():
    tokenizer = packing.load(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    before = len(tokenizer.known)
    tokenizer.encode("a " + "longword" * 9)
    assert len(tokenizer.known) == before


def test_stats_and_base_rules(spark, odd, empty):
    text = "a b c d e\nx # y\na b c d e\n\n \nx # y\nAé |"
    row = text_stats(docs(spark, [text])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (18, 19, 3, 2, 16)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality_rules.judge(odd, labels).collect()
    assert len(got) == odd.count() and {r.doc_id for r in got if r.kept} == {None, 5, 6, 8, 9}
    assert quality_rules.judge(empty, labels).count() == 0 and len(STATS) == len(set(STATS))


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_on_held_out_rows(corpus, odd, empty):
    table, labels = corpus
    scored = quality_classifier.score_documents(table, labels).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) > 0.97 * len(scored)
    judged = quality_rules.judge(table, labels).filter("crc32(CAST(CAST(doc_id AS string) AS binary)) % 5 = 0 AND NOT base_failed")
    judged = judged.join(labels, "doc_id").collect()
    assert sum(r.kept == bool(r.quality) for r in judged) > 0.97 * len(judged)
    scores = [r.score for r in quality_classifier.score_documents(odd, labels).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    assert quality_classifier.score_documents(empty, labels).count() == 0


def test_languages_on_held_out_rows(corpus, odd, empty):
    table, _ = corpus
    got = language_id.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").filter("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang_pred == r.lang for r in got) > 0.97 * len(got)
    odd_rows = {r.doc_id: r for r in language_id.identify_languages(odd).collect()}
    assert odd_rows[1].lang_pred == odd_rows[3].lang_pred == "und" and odd_rows[5].lang_pred == "xx"
    assert language_id.identify_languages(empty).count() == 0


def test_letters_beyond_the_first_plane_count():
    for text in ("\U0001e900\U0001e901 \U0001e902", "\U00020000\U00020001"):  # Adlam and rare ideographs
        assert len(language_id.gram_counts(text)[0]) >= 2
    assert language_id.gram_counts("\U0001f600 1") is None


def test_licences_in_other_spellings(spark, odd, empty):
    isc = dict(licences.KNOWN_LICENCES)["ISC"]
    texts = ["RELEASED under the MIT licence!", f"Copyright (c) 2020 Nobody\n\n{isc.replace(',', ' ,')}", "x\nreleased under the  MIT License\ny", "MIT"]
    got = {(r.doc_id, r.license, r.whole_text, r.n_lines) for r in licences.find_licences(docs(spark, texts)).collect()}
    assert got == {(1, "MIT", True, 1), (2, "ISC", True, 0), (3, "MIT", False, 1)}
    assert licences.find_licences(odd).count() == 0 and licences.find_licences(empty).count() == 0


def test_full_licences_in_any_wrapping(spark):
    known = {name: text for name, text in reversed(licences.licence_texts())}
    texts = []
    for k, (name, text) in enumerate(sorted(known.items())):
        wrapped = "\n\n".join(p if re.search("copyright [(©]", p, re.I) else textwrap.fill(p, 40 + 3 * k) for p in text.split("\n\n"))
        texts += [(name, text), (name, f"{prose(k, 30)}\n# {wrapped}\n{prose(k + 1, 30)}")]
    texts += [("MIT", " ".join(["Read me.", *known["MIT"].split(), "Thanks."])), ("MIT", "a\nReleased under\nthe MIT License.\nb")]
    got = {(r.doc_id, r.license): r for r in licences.find_licences(docs(spark, [t for _, t in texts])).collect()}
    assert {"MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"} <= set(known)
    assert set(got) == {(i, name) for i, (name, _) in enumerate(texts, 1)}
    assert all(r.whole_text if i % 2 and i < len(texts) - 1 else r.passage and not r.whole_text for (i, _), r in got.items())
