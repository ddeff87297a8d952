"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is the product of its letters' vectors, each
rotated by the letter's place; a text is the sum over its n-grams. A language's prototype is the sum over
all texts in it, and a text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.text_stats import held_out
from opsmetrics.llm.words import slices

#: Letters share 64 codes: 0 is anything but a letter, a to z have their own, others go by code point.
LETTERS = 64
GRAM = 3
DIMENSIONS = 1024


@cache
def _codes() -> np.ndarray:
    """Code of each character."""
    codes = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(len(codes)):
        letter = chr(point)
        if letter.isalpha():
            small = letter.lower()[0]
            codes[point] = ord(small) - 96 if "a" <= small <= "z" else 27 + ord(small) % (LETTERS - 27)
    return codes


@cache
def _letter_vectors() -> np.ndarray:
    """Vectors of the letters at each place of an n-gram, the first place turned furthest."""
    letters = np.random.default_rng(17).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.stack([np.roll(letters, GRAM - 1 - place, axis=1) for place in range(GRAM)])


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Vectors of these n-grams of codes."""
    vectors = np.ones((len(grams), DIMENSIONS), np.int8)
    for place, letters in enumerate(_letter_vectors()):
        vectors *= letters[grams // LETTERS ** (GRAM - 1 - place) % LETTERS]
    return vectors


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Distinct n-grams of a whole text and how often each occurs, or None for a text without a letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _codes()[points].astype(np.int64)
    if not codes.any():
        return None
    codes = np.concatenate([[0], codes[(codes > 0) | (np.roll(codes, 1) > 0)], [0]])  # one gap between words
    grams = codes[:-2] * LETTERS * LETTERS + codes[1:-1] * LETTERS + codes[2:]
    times = np.bincount(grams)
    found = np.flatnonzero(times)
    return found, times[found]


def prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Learned languages and their unit vectors, from all rows with a language that aren't held out."""

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                if found := gram_counts(text.as_py()):
                    total.setdefault(lang, np.zeros(LETTERS**GRAM, np.int64))[found[0]] += found[1]
        for lang, counts in total.items():
            grams, bundle = np.flatnonzero(counts), np.zeros(DIMENSIONS, np.int64)
            for at in range(0, len(grams), 4096):
                some = grams[at : at + 4096]
                bundle += counts[some] @ gram_vectors(some)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS, pa.string()), pa.array(np.arange(DIMENSIONS)), pa.array(bundle)], ["lang", "dimension", "n"])

    known = docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    # One row for each language and dimension, whatever the input.
    sums = known.mapInArrow(count, "lang string, dimension long, n long").groupBy("lang", "dimension").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["lang"].unique())
    vectors = sums.sort_values(["lang", "dimension"])["n"].to_numpy(float).reshape(len(names), DIMENSIONS)
    return names, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text from its letters alone.

    Learns from ``text`` and ``lang`` of ``docs`` (doc_id, text, lang), never from held-out rows. Returns
    doc_id, ``held_out``, ``lang_pred`` and ``score``, the cosine with the prototype (0 to 1). ``lang_pred``
    is "und" and the score 0 for a null text, one without a letter, and where nothing could be learned. Of
    equal cosines the first language by name wins. Repeated rows and rows without an id are predicted alike;
    an empty table gives an empty result.
    """
    names, vectors = prototypes(docs)
    sent = docs.sparkSession.sparkContext.broadcast((names, vectors.astype(np.float32)))

    def predict(batches):
        names, vectors = sent.value
        for batch in batches:
            for at, part in slices(batch.column(1)):
                found = [gram_counts(t.as_py()) if names else None for t in part]
                rows = [i for i, f in enumerate(found) if f]
                lang, score = np.full(len(part), "und", object), np.zeros(len(part))
                if rows:
                    # Sum the vectors of the n-grams that occur in this slice.
                    used, place = np.unique(np.concatenate([found[i][0] for i in rows]), return_inverse=True)
                    times = np.zeros((len(rows), len(used)), np.float32)
                    times[np.repeat(np.arange(len(rows)), [len(found[i][0]) for i in rows]), place] = np.concatenate([found[i][1] for i in rows])
                    texts = times @ gram_vectors(used).astype(np.float32)
                    cosine = texts @ vectors.T / np.maximum(np.linalg.norm(texts, axis=1, keepdims=True), 1e-9)
                    lang[rows] = [names[k] for k in cosine.argmax(axis=1)]
                    score[rows] = np.clip(cosine.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame({"doc_id": batch.column(0).slice(at, len(part)).to_pandas().astype("Int64"), "lang_pred": lang, "score": score}),
                    pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())]), preserve_index=False)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def corpus_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(spark.read.parquet(f"{source_dir}/documents.parquet"))
