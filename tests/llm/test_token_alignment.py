"""Token alignment against whole-text encodings and all pairs of tokens. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opsmetrics.llm import token_alignment

SCHEMA = "doc_id long, text string, row int, part string, run int"
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b\tc", "\n", "x  y", "<|endoftext|> <s> <0x41>", "▁", "a ▁b", "café naïve \U0001f600 中文字", "haha haha",
    "it's 'tis don't", "a\x1c b \x1c c", "w" * 300 + " " + "w" * 300, "1 2 33 4444 55555", " a", "ﬁ ½ é", "\x00 a",
]


def plain_alignment(texts):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(letters)))}
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a = b = a_bytes = b_bytes = []
        a_ends, b_ends = np.cumsum([0, *map(len, a_bytes)]), np.cumsum([0, *map(len, b_bytes)])
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if max(a_ends[i], b_ends[j]) < min(a_ends[i + 1], b_ends[j + 1])]
        cuts = [c for c in a_ends if c in b_ends]
        groups = ";".join(
            ",".join(str(x) for x, e in zip(a, a_ends[1:]) if low < e <= high) + "|" + ",".join(str(y) for y, e in zip(b, b_ends[1:]) if low < e <= high)
            for low, high in zip(cuts, cuts[1:]))
        rows.append((len(a), len(b), len(cuts) - 1, links, groups))
        counts.update(links)
    best = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    return [(a, b, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), s) for a, b, g, links, s in rows]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_all_pairs(spark, monkeypatch, small):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choice(["the", "an", "re", "Un", "x9"]) + rng.choice(["ing", "tion.", "é", "", ",", "中"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    if small:  # many short runs, merged in several turns; the slices are dealt where the job is planned
        monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(9 if small else 2)).collect()}
    want = plain_alignment(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == want[i], repr(text)
    assert len(got) == len(texts) and sum(w[0] == 0 for w in want) < 8


def test_runs_keep_all_records():
    known = token_alignment.load(os.environ["TOKENIZER_DIR"], "byte_bpe_50k", "piece_bpe_32k")
    documents = [np.array([known[w] for w in text.split()], np.int64) for text in ("unhappy haha unhappy", "haha", "", "totally other")]
    found = Counter()
    for _, totals, records in token_alignment.write_runs(known, documents):
        pairs, n = token_alignment.unpacked(pa.scalar(totals, pa.binary()))
        document, times, new = token_alignment.unpacked(pa.scalar(records, pa.binary()))
        for pair, d, t in zip(pairs[np.cumsum(new) - 1], document, times):
            found[int(pair), int(d)] += int(t)
        assert dict(zip(pairs.tolist(), n.tolist())) == {p: sum(t for (q, _), t in found.items() if q == p) for p in pairs.tolist()}
    want = Counter((known.links[k], d) for d, numbers in enumerate(documents) for c in numbers for k in range(known.ends[c], known.ends[c + 1]))
    assert found == want


def test_rows_that_repeat_and_digests(spark):
    rows = [(1, "one two", 0, "", 0), (1, "one two", 0, "", 0), (None, "one", 0, "", 0)]
    plain, digests = (sorted(map(tuple, token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA), digest=d).collect()), key=str) for d in (False, True))
    assert len(plain) == 3 and plain[0] == plain[1] and plain[0][5] == plain[0][4]
    assert [r[7] for r in digests] == [hashlib.sha256(r[7].encode()).hexdigest() for r in plain]
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in token_alignment.align_tokens(spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA)).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
