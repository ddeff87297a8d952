"""Benchmark decontamination by a prefix-filtered set join: which documents hold windows of benchmark items.

1. Each item is cut into windows of some consecutive words, and each window into shingles of fewer words.
   Only the shingles of items are counted in the documents.
2. The shingles of a window are ordered by rarity. A document that holds the whole window holds its rarest
   shingle too, so this prefix is all that the join needs; a window with a shingle that no document has is out.
3. Where a prefix is found, its place in the window tells where the window would lie. If it fits into the
   document there, its words are compared one by one.

Documents are read twice and never shuffled: only the words around a found prefix are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.words import Words, scan_words, slices, windows
from opsmetrics.sources.sinks import stored

#: Words of a shingle.
SHINGLE_WORDS = 5
#: The table that keeps other shingles out has 2**FILTER_BITS bits: 8 MB, whatever the number of items.
FILTER_BITS = 26
_bytes = np.arange(256)
#: Bytes between words: all of ASCII but letters and digits.
GAPS = (_bytes < 128) & ~np.isin(_bytes, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The runs ``values[starts[i] : starts[i] + sizes[i]]`` as a column of lists."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values[at].view(np.int64)))


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """(item, words) of all runs of ``width`` words, as hashes; an item of fewer words is one run."""

    def scan(batches):
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                words = scan_words(texts, fold_case=True, gaps=GAPS)
                n = np.diff(words.first)
                sizes = np.minimum(n, width)
                number = np.where(n > 0, n - sizes + 1, 0)
                owner = np.repeat(np.arange(len(n)), number)
                starts = words.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + owner)), ragged(words.hashes, starts, sizes[owner])], ["item", "words"])

    return items.mapInArrow(scan, f"item {items.schema['item'].dataType.simpleString()}, words array<long>")


def window_shingles(found: DataFrame) -> DataFrame:
    """(window, n_words, width, offset, shingle) for each shingle of each window."""

    def cut(batches):
        for batch in batches:
            lists = [w.values.to_numpy().view(np.uint64) for w in batch.column(1)]
            widths = [min(SHINGLE_WORDS, len(w)) for w in lists]
            shingles = [windows(w, width).view(np.int64) for w, width in zip(lists, widths)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(widths, pa.int32()), pa.array(shingles, pa.list_(pa.int64()))], ["window", "width", "shingles"])

    return found.select("window", "words").mapInArrow(cut, "window long, width int, shingles array<long>").select(
        "window", "width", F.size("shingles").alias("n"), F.posexplode("shingles").alias("offset", "shingle"))


def shingle_filter(shingles: DataFrame) -> np.ndarray:
    """Table of fixed size with the bits of all values of ``shingle``."""
    places = shingles.select(F.shiftrightunsigned("shingle", 64 - FILTER_BITS).alias("place"))
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    rows = places.groupBy(F.shiftright("place", 6).alias("row")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    table[rows.column("row").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def found_shingles(words: Words, width: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word positions, values) of the shingles of ``width`` words that the table may have, none across two texts."""
    values = windows(words.hashes, width)
    place = values >> np.uint64(64 - FILTER_BITS)
    at = np.flatnonzero(table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))
    at = at[at + width <= words.first[np.searchsorted(words.first, at, "right")]]
    return at, values[at]


def shingle_counts(texts: DataFrame, widths: list[int], table: np.ndarray) -> DataFrame:
    """(shingle, times) of the shingles that the table may have, over all texts."""
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches):
        for batch in batches:
            for _, part in slices(batch.column(0)):
                words = scan_words(part, fold_case=True, gaps=GAPS)
                values, times = np.unique(np.concatenate([found_shingles(words, w, sent.value)[1] for w in widths]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], ["shingle", "times"])

    return texts.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))


def prefixes_in(texts: DataFrame, widths: list[int], table: np.ndarray, width: int) -> DataFrame:
    """Per text its number of words, and each shingle found with the words around it that a window may hold.

    ``at`` is the shingle's first word, ``before`` the number of words that precede it in ``words``.
    """
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def scan(batches):
        for batch in batches:
            for first, part in slices(batch.column(2)):
                words = scan_words(part, fold_case=True, gaps=GAPS)
                found = [found_shingles(words, w, sent.value) for w in widths]
                at, values = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, values = at[order], values[order]
                text = np.searchsorted(words.first, at, "right") - 1
                low = np.maximum(at - width + 1, words.first[text])
                around = ragged(words.hashes, low, np.minimum(at + width, words.first[text + 1]) - low)
                entries = pa.StructArray.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(at - words.first[text]), pa.array(at - low), around], ["shingle", "at", "before", "words"])
                ends = pa.array(np.searchsorted(at, words.first), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), batch.column(1).slice(first, len(part)), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(ends, entries)], ["row", "id", "n_words", "found"])

    id_type = texts.schema["id"].dataType.simpleString()
    entry = "struct<shingle:long,at:long,before:long,words:array<long>>"
    return texts.mapInArrow(scan, f"row long, id {id_type}, n_words long, found array<{entry}>")


def _covered(spans: str) -> Column:
    """Number of words in sorted spans (start, end), those in several spans counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(total: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], total["end"]), F.lit(0).cast("long"))
        return F.struct((total["n"] + more).alias("n"), F.greatest(total["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda total: total["n"])


def benchmark_hits(
    docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Find all windows of ``width`` consecutive words of the items in whole documents.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. An item of
    fewer words is one window. Returns per row of ``docs``: the id, ``n_words``, ``n_hit`` (words that lie in
    a window found), ``spans`` (start and end of each, in words) and ``items`` (distinct ids of their items, as
    sorted strings).

    Null, empty and wordless texts have no words and no windows. Repeated rows count each for itself. Words of
    an item without an id are hit, but it isn't listed. Without items nothing is hit; an empty table gives
    an empty result. Other columns are not read.
    """
    pieces = stored(item_windows(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), width).distinct())
    distinct = stored(pieces.select("words").distinct().withColumn("window", F.monotonically_increasing_id()))
    shingles = stored(window_shingles(distinct))
    widths = [r[0] for r in shingles.select("width").distinct().collect()] or [SHINGLE_WORDS]  # up to SHINGLE_WORDS numbers
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    counts = shingle_counts(texts.select("text"), widths, shingle_filter(shingles))
    prefixes = stored(
        shingles.join(counts, "shingle").groupBy("window")
        .agg(F.min_by(F.struct("shingle", "offset", "width"), F.struct("times", "offset")).alias("rarest"), F.count("*").alias("held"), F.max("n").alias("n"))
        .filter("held = n").select("window", "rarest.*").join(distinct, "window").withColumnRenamed("words", "wanted"))

    scanned = stored(prefixes_in(texts, widths, shingle_filter(prefixes), width))
    start, n = F.col("before") - F.col("offset"), F.size("wanted")
    fits = (start >= 0) & (start + n <= F.size("words"))
    same = F.when(fits, F.slice("words", (start + 1).cast("int"), n) == F.col("wanted"))
    begin = F.col("at") - F.col("offset")
    hits = stored(
        scanned.select("row", F.inline("found")).join(prefixes, "shingle").filter(same)
        .select("row", "window", begin.alias("start"), (begin + n).alias("end")))
    spans = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    named = (
        hits.select("row", "window").distinct().join(distinct.join(pieces, "words").select("window", "item"), "window")
        .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    return scanned.drop("found").join(spans, "row", "left").join(named, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(_covered("spans"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"), F.coalesce("items", none).alias("items"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents against all benchmark items, the items found given by a digest of their ids."""
    hits = benchmark_hits(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
