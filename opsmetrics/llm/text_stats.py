"""Counts of whole texts that quality rules and classifiers work on, one row per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from opsmetrics.llm.words import Words, scan_words, slices, windows

_BYTE = np.arange(256)
#: Bytes that count for each figure; a character beyond ASCII counts by its first byte.
CHARACTERS = {
    "n_chars": (_BYTE & 0xC0) != 0x80,
    "n_symbols": np.isin(_BYTE, [*b"#*$%&|<>"]),
    "n_upper": (_BYTE >= 65) & (_BYTE <= 90),
    "n_digits": (_BYTE >= 48) & (_BYTE <= 57),
    "n_stops": np.isin(_BYTE, [*b".,;:"]),
    "n_marks": np.isin(_BYTE, [*b"!?=_~^@/\\{}[]+"]),
    "n_lines": _BYTE == 10,
}
#: Words of a window; a window found again in the text makes its words repeated ones.
REPEAT_WINDOW = 5
#: Words back in which a word counts as a recent one; unlike distinct words, this doesn't depend on length.
RECENT = 8
STATS = ["n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_recent_words", "n_same_next", *CHARACTERS]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_words(found: np.ndarray) -> int:
    _, again, times = np.unique(found, return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[again] > 1)
    if not len(at):
        return 0
    inside = np.zeros(len(found) + REPEAT_WINDOW, np.int32)
    np.add.at(inside, at, 1)
    np.add.at(inside, at + REPEAT_WINDOW, -1)
    return int((np.cumsum(inside) > 0).sum())


def _stats(words: Words) -> Iterator[list]:
    def per_text(flags: np.ndarray) -> list[int]:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets]).tolist()

    letters = CHARACTERS["n_chars"][words.data]
    total = np.concatenate([[0], np.cumsum(letters)])
    in_words = np.concatenate([[0], np.cumsum(total[words.ends] - total[words.starts])])[words.first]
    found, raw, first = windows(words.hashes, REPEAT_WINDOW), words.data.tobytes(), words.first.tolist()
    texts = list(zip(first, first[1:]))
    yield np.diff(words.first).tolist()
    yield np.diff(in_words).tolist()
    yield [_repeated_lines(raw[a:b]) for a, b in zip(words.offsets, words.offsets[1:])]
    yield [_repeated_words(found[a : b - REPEAT_WINDOW + 1]) if b - a > REPEAT_WINDOW else 0 for a, b in texts]
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    recent = np.zeros(len(place), bool)
    for back in range(RECENT, 0, -1):
        same = np.zeros(len(place), bool)
        same[back:] = (words.hashes[back:] == words.hashes[:-back]) & (place[back:] >= back)
        recent |= same
    for flags in (recent, same):
        yield np.diff(np.concatenate([[0], np.cumsum(flags)])[words.first]).tolist()
    yield from (per_text(flags[words.data]) for flags in CHARACTERS.values())


def with_stats(rows: DataFrame) -> DataFrame:
    """The counts of a text beside the column that comes with it. ``rows`` has these two columns, the text last."""
    kept = rows.schema[0]

    def scan(batches):
        for batch in batches:
            for at, part in slices(batch.column(1)):
                columns = [pa.array(c, pa.int64()) for c in _stats(scan_words(part))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), *columns], [kept.name, *STATS])

    return rows.mapInArrow(scan, StructType([kept, *(StructField(c, LongType()) for c in STATS)]))


def text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each whole text, as ``STATS`` names them; all are 0 for a null or empty text.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``: lines with a word that
    equal an earlier line. ``n_repeat_words``: words in five-word windows that the text has twice or more.
    ``n_recent_words``: words found among the eight before them; ``n_same_next``: equal to the one before.
    """
    return with_stats(docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col)))


#: Figures that don't grow with the length of a text, as SQL over the counts. The 10 keeps a few words from giving an extreme share.
SHARES = {
    name: f"{part} / ({whole} + 10)"
    for name, part, whole in [
        ("symbol_share", "n_symbols", "word_chars"),
        ("upper_share", "n_upper", "word_chars"),
        ("digit_share", "n_digits", "word_chars"),
        ("stop_share", "n_stops", "n_words"),
        ("mark_share", "n_marks", "n_words"),
        ("line_share", "n_lines", "n_words"),
        ("recent_share", "n_recent_words", "n_words"),
        ("repeat_share", "n_repeat_words", "n_words"),
        ("same_next_share", "n_same_next", "n_words"),
    ]
}


def _candidates(rows: DataFrame, key: str, limit: int, total: int) -> DataFrame:
    """Of rows with ``total`` keys, those with small hashes, half as many again as ``limit``; all rows if there are few."""
    if total <= 2 * limit + 200:
        return rows
    return rows.filter(F.xxhash64(key) < int(2**64 * (1.5 * limit + 100) / total) - 2**63)


def smallest_hashes(rows: DataFrame, key: str, limit: int, total: int) -> DataFrame:
    """The ``limit`` rows with the smallest hashes of ``key``, of about ``total``: the same ones in every run.

    Only rows under a bound that few more meet are sorted, so the one task that picks them gets few more than it keeps.
    """
    return _candidates(rows, key, limit, total).orderBy(F.xxhash64(key), *rows.columns).limit(limit)


def known_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """doc_id and label of documents to learn from, whose crc32(doc_id as text) mod 5 isn't 0.

    Of many, only ids with small hashes: about 2 * ``limit`` + 200 different ids at most, whatever the input.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(F.col("label").isin(0, 1) & ~held_out())
    return _candidates(known, "doc_id", limit, known.select("doc_id").distinct().count())


def labelled(stats: DataFrame, labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Rows with a label to learn from, as ``known_labels`` gives them, at most ``limit``: those with the smallest hashes."""
    return stats.join(known_labels(labels, label_col, limit), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)


def held_out():
    """Rows kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
