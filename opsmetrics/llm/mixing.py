"""Mix sources to target weights, in DataFrame operations only.

The words of each source, document after document, form one long stream that is cut into blocks of fixed
length. The mix has a number of slots for each source, and every slot draws its output shard. So a shard's
counts by source vary as in a multinomial draw, while their totals meet the targets. A permutation of each
source's block numbers says which block a slot takes, and blocks join by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from opsmetrics.sources.sinks import stored

WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\v\f\r"
#: Documents whose places in the stream one sort works out.
RUN_DOCUMENTS = 10_000
#: Parts into which the slots are cut to find a slot's source by an equality join.
LOOKUP_PARTS = 1024


def permuted(x: Column, n: Column, key: Column, rounds: int = 6) -> Column:
    """Position of ``x`` in a pseudorandom order of 0 to n - 1, the same for the same key.

    Each round pairs the positions up and swaps the pairs that a hash picks, so no two meet.
    """

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), n) - at, n)
        picked = F.xxhash64(key, turn, F.greatest(at, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(picked, partner).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, range(rounds))), x, swap)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words that each source gives. Weights go round the sources by code point, null last.

    The sources share ``share`` times all words by weight. None gives more than ``most`` times what it
    has; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in order of limit by weight.
    order = W.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    everything = W.orderBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    weighed = weighed.withColumns({
        "_want": F.sum("source_size").over(everything) * F.lit(float(share)),
        "_left": F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(order), F.lit(0.0)),
        "_given": F.coalesce(F.sum("_cap").over(order), F.lit(0.0)),
    })
    weighed = weighed.withColumn("_full", F.col("_given") + F.col("_cap") / F.col("_w") * F.col("_left") <= F.col("_want"))
    rest = F.col("_want") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    weight = F.sum(F.when(F.col("_full"), F.lit(0.0)).otherwise(F.col("_w"))).over(everything)
    return weighed.select(
        "source", "source_size",
        F.when(F.col("_full"), F.col("_cap")).otherwise(rest * F.col("_w") / weight).alias("target"))


def mixture(
    docs: DataFrame, weights: list[float], share: float, most: int = 2, block_words: int = 64, shard_blocks: int = 4096, seed: int = 11,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, text, source): documents, slots and fragments.

    - documents: ``row`` (a number of its own), doc_id, source, ``size`` in words, ``source_size`` and ``target``.
    - slots: ``shard``, ``source``, ``block`` and ``turn``: the how-manieth time the mix takes this block, from 0 to ``most`` - 1.
    - fragments: ``row``, ``digest`` (hash of the row), ``source``, ``block``, ``first_word`` and ``n_words``: what a block holds.

    Identical rows are documents of their own. Null and empty texts have no words and are never taken. An
    empty table gives three empty tables. Reruns give the same plan, but may number rows differently.
    """
    spark = docs.sparkSession
    weights = [float(w) for w in weights]
    sizes = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), _digest(docs).alias("digest"), "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    runs = sizes.count() // RUN_DOCUMENTS + 1
    sources = source_targets(sizes, weights, share, most)
    blocks = F.ceil(F.col("source_size") / block_words)
    slots_of = F.least(F.round(F.col("target") * blocks / F.greatest("source_size", F.lit(1))), blocks * most).cast("long")
    sources = sources.withColumns({"blocks": blocks, "slots": slots_of})
    sources = stored(sources.withColumn("low", F.sum("slots").over(W.orderBy(F.col("source").asc_nulls_last())) - F.col("slots")))

    # Places in a source's stream: sums within runs of documents, then over the runs.
    sizes = sizes.withColumn("run", F.pmod("digest", F.lit(runs)))
    runs_of = sizes.groupBy("source", "run").agg(F.sum("size").alias("_words"))
    runs_of = runs_of.withColumn("_before", F.sum("_words").over(W.partitionBy("source").orderBy("run")) - F.col("_words"))
    before = W.partitionBy("source", "run").orderBy("digest", "row").rowsBetween(W.unboundedPreceding, 0)
    placed = sizes.withColumn("_at", F.sum("size").over(before) - F.col("size"))
    placed = (
        placed.alias("d").join(runs_of.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.run") == F.col("r.run")))
        .filter("size > 0").select("d.row", "d.digest", "d.source", "d.size", (F.col("_at") + F.col("_before")).alias("at"))
    )
    last = F.col("at") + F.col("size")
    fragments = (
        placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words), F.floor((last - 1) / block_words))))
        .withColumn("_from", F.greatest("at", F.col("block") * block_words))
        .select("row", "digest", "source", "block", (F.col("_from") - F.col("at")).alias("first_word"),
                (F.least(last, (F.col("block") + 1) * block_words) - F.col("_from")).alias("n_words"))
    )

    n = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    width = n // LOOKUP_PARTS + 1
    ranges = sources.filter("slots > 0").withColumn(
        "part", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("low") + F.col("slots") - 1) / width))))
    slots = (
        spark.range(n).withColumn("part", F.floor(F.col("id") / width)).join(ranges, "part")
        .filter("id >= low AND id < low + slots").withColumn("_n", F.col("id") - F.col("low"))
        .withColumn("turn", F.floor(F.col("_n") / F.col("blocks")))
        .select(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n // shard_blocks + 1)).alias("shard"), "source",
                permuted(F.col("_n") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source", "turn")).alias("block"), "turn")
    )
    documents = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "d.row", "d.doc_id", "d.source", "d.size", "s.source_size", "s.target")
    return documents, slots, fragments


def _digest(docs: DataFrame) -> Column:
    """Hash of a whole row; which columns are null counts too."""
    return F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))


def _taken(slots: DataFrame, fragments: DataFrame) -> DataFrame:
    """Fragments with ``times``, how often the mix takes them."""
    times = slots.groupBy("source", "block").agg(F.count("*").alias("times"))
    return fragments.alias("f").join(
        times.alias("t"), F.col("f.source").eqNullSafe(F.col("t.source")) & (F.col("f.block") == F.col("t.block"))
    ).select("f.row", "f.first_word", "f.n_words", "t.times")


def mixed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus, by source weights 5, 2, 1."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    documents, slots, fragments = mixture(docs, [5, 2, 1], 1.5)
    taken = _taken(slots, fragments).groupBy("row").agg(F.sum(F.col("n_words") * F.col("times")).alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_texts(docs: DataFrame, weights: list[float], share: float, block_words: int = 256, shard_blocks: int = 4096) -> DataFrame:
    """The mix as documents, shard after shard and in random order within each.

    A text that is taken twice is two rows, and one taken in part is a row for each run of words; no row joins
    words across a gap. A run lies in the shard that its first block's slot drew, so texts stay whole where
    blocks end. Columns are those of ``docs``, with ``n_chars``, if there, brought up to date. Identical rows
    are mixed as documents of their own; texts that are null or have no words are never taken. An empty table
    gives an empty result.
    """
    _, slots, fragments = mixture(docs, weights, share, block_words=block_words, shard_blocks=shard_blocks)
    taken = fragments.alias("f").join(slots.alias("s"), F.col("f.source").eqNullSafe(F.col("s.source")) & (F.col("f.block") == F.col("s.block")))
    part = F.struct(F.col("first_word").alias("at"), (F.col("first_word") + F.col("n_words")).alias("end"), "shard")
    parts = taken.groupBy("row", "digest", "turn").agg(F.sort_array(F.collect_list(part)).alias("_parts"))
    # A run begins where no part ends, and ends where no part begins.
    begins = F.filter("_parts", lambda p, i: ~F.get("_parts", i - 1)["end"].eqNullSafe(p["at"]))
    ends = F.filter("_parts", lambda p, i: ~F.get("_parts", i + 1)["at"].eqNullSafe(p["end"]))
    run = F.zip_with(begins, ends, lambda b, e: F.struct(b["at"].cast("int").alias("at"), (e["end"] - b["at"]).cast("int").alias("n"), b["shard"].alias("shard")))
    runs = parts.select(F.col("digest").alias("_key"), F.col("turn").alias("_turn"), run.alias("_runs"))
    # Each word with the white space after it. As the one element of an array, a text is split once and not for each run.
    words = F.array(F.split(F.ltrim("text", F.lit(WHITE)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"))
    texts = F.flatten(F.transform(words, lambda w: F.transform("_runs", lambda r: F.struct(
        r["shard"].alias("shard"), r["at"].alias("at"),
        F.when(r["n"] == F.size(w), F.col("text")).otherwise(F.array_join(F.slice(w, r["at"] + 1, r["n"]), "")).alias("text")))))
    mixed = docs.withColumn("_digest", _digest(docs)).dropDuplicates(["_digest"]).join(runs, F.col("_digest") == F.col("_key"))
    mixed = mixed.withColumn("_run", F.explode(texts)).withColumns({
        "text": F.col("_run.text"), "_shard": F.col("_run.shard"), "_place": F.xxhash64("_run.shard", "_digest", "_turn", "_run.at")})
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns, "_shard", "_place").repartition("_shard").sortWithinPartitions("_shard", "_place").select(*docs.columns)
