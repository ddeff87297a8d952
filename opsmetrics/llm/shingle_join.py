"""N-gram Jaccard join by prefix trees: which documents share almost all of their word shingles.

1. All shingles are ordered globally, rare ones first; how often one occurs is read from a table of
   counters of fixed size that is filled from all documents.
2. Two sets as similar as asked share one of their first few shingles. Each set first goes to the block
   of one set that it meets so. Where sets that meet are still apart, all of them go to the block of the
   smallest one, whole.
3. In a block the sets are stored in a trie. One walk over the trie counts the overlap of each path
   with all sets of the block, shared beginnings once; a subtree is left when the lengths that remain
   can't reach the overlap asked for.
4. Only links that join two groups are returned, never all pairs of a group of copies, and connected
   components turn them into groups. Documents with equal sets are one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.blocks import beside_smallest, in_tiles
from opsmetrics.llm.words import mix, shingle_sets
from opsmetrics.operators.graph import connected_components
from opsmetrics.sources.sinks import stored

#: The table of counters has 2**SKETCH_BITS entries: 1 MB as sent to the tasks.
SKETCH_BITS = 20
_CHUNK = 1 << 12
#: First shingles that two similar sets must share; asking for more keeps chance meetings out.
SHARED = 8
#: The table that tells which texts may be needed has 2**WANTED_BITS bits, 64 to a row: under 20 MB as broadcast.
WANTED_BITS = 25
#: Shingles that a task of the last step takes at once, about; larger blocks are split into pairs of tiles.
TILE_SHINGLES = 1 << 20


def _frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How often the shingles of each counter occur, as a logarithmic level of one byte."""

    def count(batches):
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch.column(0), width):
                np.add.at(total, (found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
        chunks = total.astype(np.int32).reshape(-1, _CHUNK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(chunks)), pa.int32()), pa.array([x.tobytes() for x in chunks], pa.binary())], ["chunk", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                width_of = np.int32 if len(counts.as_buffer()) == 4 * _CHUNK else np.int64
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_buffer(), width_of).astype(np.int64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    summed = texts.mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
    levels = np.zeros((1 << SKETCH_BITS) // _CHUNK * _CHUNK, np.uint8).reshape(-1, _CHUNK)
    for chunk, counts in summed.collect():  # 256 rows, whatever the input
        levels[chunk] = 4 * np.log2(1 + np.frombuffer(counts, np.int64))
    return levels.reshape(-1)


def _first_shingles(texts: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document its number of shingles, a digest of the set, and the shingles by which it must be found."""
    sent = texts.sparkSession.sparkContext.broadcast(levels)

    def scan(batches):
        for batch in batches:
            sizes, digests, first = [], [], []
            for found in shingle_sets(batch.column(1), width):
                level = sent.value[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
                order = (level << np.uint64(56)) | (mix(found) >> np.uint64(8))
                n = len(found)
                keep = n - -(-percent * n // 100) + SHARED
                first.append((np.partition(order, keep - 1)[:keep] if keep < n else order).view(np.int64))
                sizes.append(n)
                digests.append(int(mix(found + np.uint64(n)).sum(dtype=np.uint64).view(np.int64)))
            ends = np.cumsum([0, *map(len, first)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*first, np.zeros(0, np.int64)])))],
                ["id", "n_shingles", "digest", "first"])

    return texts.mapInArrow(scan, "id long, n_shingles long, digest long, first array<long>")


def _enough(number: str, n_shingles: str, percent: int) -> Column:
    """Whether so many common first shingles may do for a link: ``SHARED``, or all that a small set needs."""
    return F.col(number) >= F.least(F.lit(SHARED), F.ceil(F.col(n_shingles) * percent / 100))


def _may_link(sets: DataFrame, percent: int) -> DataFrame:
    """(digest, n_shingles, shingle) of the sets that may link with another, by their first shingles.

    Similar sets have similar sizes, so they are in the same band of sizes or in adjacent ones, and share
    ``SHARED`` of their first shingles, or all they need to if that is less.
    """
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100.001 / percent)))
    bands = F.array(band, band + 1)
    # Dealt by shingle once, for all steps until the sets are put together again. No digest is null, but a later join
    # asks for that; asked here, both uses of the entries have the same plan and so share one shuffle.
    entries = sets.filter("digest IS NOT NULL").select("digest", "n_shingles", F.explode("first").alias("shingle")).repartition("shingle")
    together = (
        entries.withColumn("band", F.explode(bands)).groupBy("shingle", "band")
        .agg(F.min("digest").alias("_low"), F.max("digest").alias("_high")).filter("_low < _high")
        .groupBy("shingle").agg(F.collect_list("band").alias("_bands"))
    )
    met = entries.join(together, "shingle").select(
        "digest", "n_shingles", "shingle", F.explode(F.array_intersect(bands, "_bands")).alias("band")).distinct()
    return (
        met.repartition("digest", "n_shingles").groupBy("digest", "n_shingles", "band").agg(F.collect_list("shingle").alias("_met"))
        .withColumn("_n", F.size("_met")).filter(_enough("_n", "n_shingles", percent))
        .groupBy("digest", "n_shingles").agg(F.array_distinct(F.flatten(F.collect_list("_met"))).alias("_met"))
        .select("digest", "n_shingles", F.explode("_met").alias("shingle"))
    )


def _still_apart(members: DataFrame, percent: int) -> DataFrame:
    """(node, n_shingles, block) of the sets that may link with a set of another label.

    ``members``: shingle, node, n_shingles, label. Such two sets share enough shingles that have several
    labels. Sets without enough of them go, and then so do shingles that only they kept open.
    """
    for _ in range(2):
        blocks = members.groupBy("shingle").agg(F.min("label").alias("block"), F.max("label").alias("_last")).filter("block < _last")
        met = stored(members.select("shingle", "node", "n_shingles", "label").join(blocks.select("shingle", "block"), "shingle"))
        open_ = met.groupBy("node").agg(F.count("*").alias("_n"), F.min("n_shingles").alias("_size")).filter(_enough("_n", "_size", percent))
        members = met.join(open_, "node", "left_semi")
    return members.select("node", "n_shingles", "block").distinct()


def _with_guess(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_maybe``: true for every ``id`` that is a node of ``wanted``, and for few others while the bits suffice.

    A join that follows decides, and so shuffles little more than the rows that it needs.
    """
    place = "pmod(xxhash64({}), %dL)" % (1 << WANTED_BITS)
    bit = "shiftleft(1L, CAST(_place % 64 AS INT))"
    bits = (
        wanted.select(F.expr(place.format("node")).alias("_place"))
        .groupBy(F.expr("_place div 64").alias("_row")).agg(F.expr(f"bit_or({bit})").alias("_bits"))
    )
    placed = rows.withColumn("_place", F.expr(place.format("id"))).withColumn("_row", F.expr("_place div 64"))
    guess = F.coalesce(F.expr(f"(_bits & {bit}) <> 0"), F.lit(False))
    return placed.join(F.broadcast(bits), "_row", "left").select(*rows.columns, guess.alias("_maybe"))


def trie_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links (a, b) between the sets of one block that connect exactly what all its links connect.

    Two sets link when 100 * intersection >= percent * union, in whole numbers.
    """
    n = len(sets)
    tokens, local, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(tokens))  # frequent ones first: long shared paths
    shared = int((times > 1).sum())
    ends = np.cumsum([0, *map(len, sets)])
    paths = [np.sort(p[p < shared]) for p in (rank[local[a:b]] for a, b in zip(ends[:-1], ends[1:]))]
    owner = np.repeat(np.arange(n), [len(p) for p in paths])
    flat = np.concatenate(paths)
    owner = owner[np.argsort(flat, kind="stable")]
    at = np.concatenate([[0], np.cumsum(np.bincount(flat, minlength=shared))])
    order = sorted(range(n), key=lambda i: paths[i].astype(">u4").tobytes())
    group = np.arange(n)
    stack = [(0, n, 0, np.zeros(n, np.int64))]
    while stack:
        low, high, depth, overlap = stack.pop()
        one, last = paths[order[low]], paths[order[high - 1]]
        m = min(len(one), len(last))
        apart = np.flatnonzero(one[depth:m] != last[depth:m])
        end = depth + int(apart[0]) if len(apart) else m
        if end > depth:
            held = np.concatenate([owner[at[t] : at[t + 1]] for t in one[depth:end]])
            overlap = overlap + np.bincount(held, minlength=n)
        while low < high and len(paths[order[low]]) == end:
            i = order[low]
            found = 100 * overlap >= percent * (sizes[i] + sizes - overlap)
            found[i] = True
            labels = np.unique(group[found])
            if len(labels) > 1:
                yield from ((int(labels[0]), int(x)) for x in labels[1:])
                group[np.isin(group, labels)] = labels[0]
            low += 1
        if low == high:
            continue
        below = np.array(order[low:high])
        more = max(len(paths[i]) for i in below) - end
        reach = np.minimum(overlap + more, sizes)
        alive = 100 * reach >= percent * (sizes[below].min() + sizes - reach)
        if not alive.any() or len(np.unique(group[np.concatenate([np.flatnonzero(alive), below])])) == 1:
            continue
        heads = np.array([paths[i][end] for i in below])
        cuts = [0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1), len(below)]
        stack.extend((low + a, low + b, end, overlap) for a, b in zip(cuts[:-1], cuts[1:]))


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; whole texts count.
    Returns per row of ``docs``: the id, ``n_shingles`` (size of its set) and ``component_id`` (smallest
    id that links reach, itself included).

    A text of fewer words than ``width`` is one shingle; a null or empty one has none and links with
    nothing. Rows with equal sets link. Rows that repeat an id are joined through it. A row without an
    id links with nothing and has no component. An empty table gives an empty result; columns other
    than the two named are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    levels = _frequency_levels(texts.select("text"), width)
    scanned = stored(_first_shingles(texts, width, percent, levels))
    usable = scanned.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(usable.groupBy("digest", "n_shingles").agg(F.min("id").alias("node")))
    members = stored(_may_link(usable, percent).join(classes, ["digest", "n_shingles"]))
    # First each set goes to one block only. That links most copies, at little cost.
    near = beside_smallest(members, TILE_SHINGLES).join(members.select("node", "digest").distinct(), "node")
    near = stored(near.groupBy("node", "digest").agg(F.collect_list(F.struct("block", "tile", "other")).alias("places")))

    def same(batches):
        for batch in batches:
            found = [int(mix(x + np.uint64(len(x))).sum(dtype=np.uint64).view(np.int64)) for x in shingle_sets(batch.column(1), width)]
            # A repeated id may have brought another text.
            yield batch.select(["node", "text", "places"]).filter(pa.array([x == y for x, y in zip(found, batch.column(2).to_pylist())], pa.bool_()))

    # Texts are shuffled, not their sets: these take more room, and hashes don't compress.
    whole = stored(
        _with_guess(texts, near).filter("_maybe").join(near, F.col("id") == F.col("node")).select("node", "text", "digest", "places")
        .mapInArrow(same, "node long, text string, places array<struct<block:long,tile:int,other:int>>"))

    def links(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table.column("text").combine_chunks(), width))
        nodes = table.column("node").to_pylist()
        pairs = list(trie_links(sets, np.array([len(x) for x in sets]), percent))
        return pa.table({"a": pa.array([nodes[i] for i, _ in pairs], pa.int64()), "b": pa.array([nodes[j] for _, j in pairs], pa.int64())})

    def linked(placed: DataFrame) -> DataFrame:
        return placed.select("node", "text", "block", "tile", "other").groupBy("block", "tile", "other").applyInArrow(links, "a long, b long")

    # Rows of one id belong together even where their texts differ.
    repeated = usable.join(classes, ["digest", "n_shingles"]).filter("id <> node").select("id", "node")
    joined = stored(linked(whole.select("node", "text", F.inline("places"))).union(repeated))
    labels = connected_components(joined).withColumnRenamed("node", "_node")
    # Then every two sets that may still link two groups meet.
    open_ = members.join(labels, F.col("node") == F.col("_node"), "left").withColumn("label", F.coalesce("label", "node"))
    places = _still_apart(stored(open_.select("shingle", "node", "n_shingles", "label")), percent)
    rest = linked(in_tiles(places, ["block"], "node", "n_shingles", TILE_SHINGLES).join(whole, "node"))
    components = connected_components(joined.union(rest))
    return (
        scanned.join(components, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("label", "id").alias("component_id"))
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, over all documents."""
    return shingle_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), width=3, percent=90)


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near copies: of each group the one with the smallest id stays.

    Rows that repeat an id count as copies, and one of them stays; rows without an id all stay. Texts are
    shuffled only where their id repeats or has a copy with a smaller one, as far as a bit table can tell.
    """
    groups = shingle_groups(docs, width=width, percent=percent).filter("doc_id IS NOT NULL")
    unsure = stored(
        groups.groupBy(F.col("doc_id").alias("node")).agg(F.min("component_id").alias("_first"), F.count("*").alias("_rows"))
        .withColumn("is_copy", F.expr("_first < node")).filter("is_copy OR _rows > 1").select("node", "is_copy"))
    # Each row travels as one value, so its columns may have any names.
    rows = _with_guess(docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("doc")), unsure)
    open_ = F.col("id").isNotNull() & F.col("_maybe")
    copies = unsure.filter("is_copy").select(F.col("node").alias("id"))
    decided = rows.filter(open_).join(copies, "id", "left_anti").dropDuplicates(["id"])
    return rows.filter(~open_).select("doc.*").union(decided.select("doc.*"))
