"""Passages that repeat across documents, by content-defined chunks.

A rolling gear hash over the last four words decides where a chunk ends, so a passage is cut alike
wherever it stands and an insertion shifts nothing beyond its own chunks. Each chunk is taken together
with the one after it, and such pairs are compared by digest over all documents. Overlapping repeated
pairs make up a passage. The document with the smallest id keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from opsmetrics.llm.words import mix, powers, scan_words, slices

#: Words that the gear hash remembers.
MEMORY = 4


def chunk_pairs(words, mean_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word in the text, number of words, digest) of each two adjacent chunks of a slice of texts."""
    n = len(words.hashes)
    gear = words.hashes.copy()
    gear[1:] += gear[:-1] << np.uint64(16)
    gear[2:] += gear[:-2] << np.uint64(32)
    stop = gear < np.uint64((1 << 64) // mean_words)
    sizes = np.diff(words.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(n) - np.repeat(words.first[:-1], sizes)
    stop &= place >= MEMORY - 1  # before that the hash would depend on the text before
    stop[words.first[1:][sizes > 0] - 1] = True
    ends = np.flatnonzero(stop) + 1
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    # The second chunk of a pair, or none for a text of one chunk.
    owner = text[starts]
    close = ends.copy()
    close[:-1] = np.where(owner[1:] == owner[:-1], ends[1:], ends[:-1])
    alone = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(ends) else np.zeros(0, bool)
    use = (close > ends) | alone
    starts, close = starts[use], close[use]
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:-1], out=total[1:])
    digest = mix((total[close] - total[starts]) * down[starts] + (close - starts).astype(np.uint64))
    return text[starts], place[starts], close - starts, digest.view(np.int64)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 15, mean_words: int = 4) -> DataFrame:
    """Passages that a document with a smaller id has too.

    Chunks at a passage's two ends reach beyond it, so about ``2 * mean_words + 3`` of its words are not
    found; with the defaults nearly every common passage of over 50 words is. Returns per passage the id,
    ``first_word`` (from 0), ``n_words`` and ``first_id``, the smallest id that has a part of it.

    Words are runs of characters other than ASCII white space. Null and empty texts have no passage.
    Rows that repeat an id are one document; rows without an id are left alone. Repeats within one
    document are no repeats across documents. Columns other than the two named are not read.
    """

    def scan(batches):
        for batch in batches:
            for at, part in slices(batch.column(1)):
                text, first, n, digest = chunk_pairs(scan_words(part), mean_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + at)), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(digest)],
                    ["id", "word", "n", "digest"])

    chunks = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
        .mapInArrow(scan, "id long, word int, n int, digest long")
    )
    shared = chunks.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("_last")).filter("first_id < _last").drop("_last")
    again = chunks.join(shared, "digest").filter("id > first_id").select("id", "word", (F.col("word") + F.col("n")).alias("end"), "first_id")
    order = W.partitionBy("id").orderBy("word", "end")
    reached = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    return (
        again.withColumn("_new", F.coalesce((F.col("word") > reached).cast("int"), F.lit(1)))
        .withColumn("_run", F.sum("_new").over(order.rowsBetween(W.unboundedPreceding, 0)))
        .groupBy("id", "_run").agg(F.min("word").alias("first_word"), F.max("end").alias("_end"), F.min("first_id").alias("first_id"))
        .select(F.col("id").alias(id_col), "first_word", (F.col("_end") - F.col("first_word")).alias("n_words"), "first_id")
        .filter(F.col("n_words") >= min_words)
    )


def without_words(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Each text without the word ranges (first_word, n_words) listed for it."""
    out = texts.to_pylist()
    for i, ranges in enumerate(cuts.to_pylist()):
        if ranges and out[i]:
            words = scan_words(pa.array([out[i]], pa.large_string()))
            raw, kept, at = words.data.tobytes(), [], 0
            for r in sorted(ranges, key=lambda r: r["first_word"]):
                last = min(r["first_word"] + r["n_words"], len(words.starts)) - 1
                if last >= r["first_word"]:
                    kept.append(raw[at : words.starts[r["first_word"]]])
                    at = words.ends[last]
            out[i] = b"".join([*kept, raw[at:]]).decode()
    return pa.array(out, pa.string())


def cut_repeats(docs: DataFrame, min_words: int = 15) -> DataFrame:
    """Documents without the passages that a document with a smaller id has too; a text may become empty.

    ``n_chars``, if there, is brought up to date. Documents without such a passage stay as they are, and so do
    null and empty texts and rows without an id. Rows that repeat an id are cut alike. An empty table gives an
    empty result.
    """
    cuts = repeated_passages(docs, min_words=min_words).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("_cuts"))
    cut = F.arrow_udf(without_words, "string")
    joined = docs.join(cuts, F.col("doc_id") == F.col("_id"), "left")
    joined = joined.withColumn("_text", cut("text", "_cuts"))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    whole = F.col("_cuts").isNull()
    return joined.withColumns({c: F.when(whole, F.col(c)).otherwise(new) for c, new in changed.items()}).select(*docs.columns)


def corpus_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document has too."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
