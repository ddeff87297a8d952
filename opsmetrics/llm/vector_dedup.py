"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations, learned on a bounded sample, turn a vector into balanced bits that keep angles. Each table is
keyed by a few bits that no other table uses; vectors that agree in all of them meet there, and the original
vectors decide. There are as many tables as it takes to miss few pairs at the threshold, and as many
rotations as it takes to give each table bits of its own: tables that share bits miss the same pairs. Equal vectors
are one vector with a number of copies, and a block returns counts and joining links, never its pairs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.blocks import in_tiles
from opsmetrics.llm.text_stats import smallest_hashes
from opsmetrics.operators.graph import connected_components
from opsmetrics.sources.sinks import stored

#: Vectors that the rotations are learned from.
SAMPLE = 20_000
#: Bits of a rotation at most.
BITS = 64
#: Vectors in a block over all labels on average, and at most in a tile.
BLOCK_VECTORS, TILE_VECTORS = 1024, 4096
#: Share of the pairs right at the threshold that may meet in no table, and made-up pairs by which that is measured.
MISSED, PLANNING_PAIRS = 0.01, 4000
#: Tables at most. Only vectors that nearly all point the same way would take more.
MOST_TABLES = 512


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones are padded with zeros."""
    if pa.types.is_list(column.type) and len(column) and (np.diff(column.offsets.to_numpy()) == size).all():
        out = column.flatten().to_numpy().astype(float).reshape(-1, size)
    else:
        out = np.zeros((len(column), size))
        for i, v in enumerate(column.to_pylist()):
            out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Tables(NamedTuple):
    centre: np.ndarray
    projections: list[np.ndarray]  # one for each rotation; signs of the projected vectors are their bits
    masks: list[tuple[int, int]]  # (rotation, its bits) of each table


def pairs_at(x: np.ndarray, centre: np.ndarray, cosine: float, draw: np.random.Generator) -> np.ndarray:
    """For each unit vector one whose cosine with it is ``cosine``, as far from the centre and off in a direction in which vectors differ."""
    own = x - centre
    square = np.maximum((own**2).sum(axis=1, keepdims=True), 1e-12)
    off = x[draw.permutation(len(x))] - x[draw.permutation(len(x))] + 1e-9 * draw.normal(size=x.shape)
    off -= (off * own).sum(axis=1, keepdims=True) / square * own
    off *= np.sqrt(square) / np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-300)
    turn = np.maximum(1 - (1 - cosine) / square, 0)  # cosine of the angle at the centre
    return centre + turn * own + np.sqrt(1 - turn**2) * off


def plan_tables(x: np.ndarray, n: int, cosine: float, turns: int = 30) -> Tables:
    """Learn rotations on the sample ``x``, and add tables until few made-up pairs right at the threshold miss all of them.

    More bits to a table for more vectors keep blocks small, and then it takes more tables. Each uses bits of
    its own. Where vectors share a common direction, the rest of them differs more between near ones, so
    it takes more tables too: how many shows in the sample.
    """
    # Bits fit the vectors that they were learned on better than others, so pairs are made up from others, if there are enough.
    some = x[:PLANNING_PAIRS]
    x = x[PLANNING_PAIRS:] if len(x) >= 2 * PLANNING_PAIRS else x
    centre = x.mean(axis=0)
    values, axes = np.linalg.eigh((x - centre).T @ (x - centre))
    axes = axes[:, np.argsort(-values)[:BITS]]
    low, bits = (x - centre) @ axes, axes.shape[1]
    width = min(bits, max(6, math.ceil(math.log2(max(n, 1) / BLOCK_VECTORS))))
    draw = np.random.default_rng(9)
    near = pairs_at(some, centre, cosine, draw)
    apart, projections, masks = np.ones(len(some), bool), [], []
    while not masks or (apart.mean() > MISSED and len(masks) < MOST_TABLES):
        turn, _ = np.linalg.qr(np.random.default_rng(5 + len(projections)).normal(size=(bits, bits)))
        for _ in range(turns):
            left, _, right = np.linalg.svd(np.sign(low @ turn).T @ low)
            turn = (left @ right).T
        projections.append(axes @ turn)
        differ = ((some - centre) @ projections[-1] > 0) != ((near - centre) @ projections[-1] > 0)
        order = draw.permutation(bits)
        for at in range(0, bits - width + 1, width):
            own = order[at : at + width]
            masks.append((len(projections) - 1, sum(1 << int(b) for b in own)))
            apart &= differ[:, own].any(axis=1)
            if apart.mean() <= MISSED:
                break
    return Tables(centre, projections, masks)


def bit_codes(x: np.ndarray, centre: np.ndarray, projections: list[np.ndarray]) -> np.ndarray:
    """A row for each vector, with its bits by each rotation as a number."""
    bits = [(x - centre) @ projection > 0 for projection in projections]
    return np.stack([(b.astype(np.uint64) << np.arange(b.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64) for b in bits], axis=1)


def block_links(x: np.ndarray, codes: np.ndarray, copies: np.ndarray, own: np.ndarray, table: int, masks: list[tuple[int, int]], cosine: float, across: bool):
    """(number of linked vectors of each vector, links that join the same groups as all links do).

    A pair that an earlier table has too is counted there. ``across``: only pairs of two tiles count here.
    """
    n, group, links = np.zeros(len(x), np.int64), np.arange(len(x)), []
    for a in range(0, len(x), 256):
        i, j = np.nonzero(x[a : a + 256] @ x.T >= cosine)
        i += a
        use = (i != j) & ((own[i] != own[j]) | (not across))
        i, j = i[use], j[use]
        for rotation, mask in masks[:table]:
            use = ((codes[i, rotation] ^ codes[j, rotation]) & np.uint64(mask)) != 0
            i, j = i[use], j[use]
        np.add.at(n, i, copies[j])
        cuts = np.flatnonzero(np.diff(i)) + 1
        for row, found in zip(i[np.concatenate([[0], cuts])] if len(i) else [], np.split(j, cuts)):
            labels = np.unique(group[np.append(found, row)])
            if len(labels) > 1:
                links.extend((int(labels[0]), int(k)) for k in labels[1:])
                group[np.isin(group, labels)] = labels[0]
    return n, links


def vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Group vectors of equal label whose cosine is ``cosine`` or more.

    ``vectors``: vec_id, embedding, label. Returns per row vec_id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id that links reach, itself included) and ``kept`` (it is that
    one). All links returned are real ones; about ``MISSED`` of the pairs right at the threshold are missed,
    and fewer above it.

    Vectors without a label, and those that are null, zero or hold a null or non-finite component, link with
    nothing. Rows that repeat a vec_id are vectors of their own. A null vec_id has no component and isn't
    kept. An empty table gives an empty result; other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label")
    broken = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~broken & F.exists("embedding", lambda v: v != 0), F.lit(False))
    # Two hashes of 64 bits name a class of equal vectors.
    keys = [F.xxhash64("label", "embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding", "label").alias("k2")]
    good = rows.filter(usable).select("vec_id", "embedding", "label", *keys)
    classes = stored(good.groupBy("k1", "k2").agg(
        F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding")))
    n, size = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    sample = smallest_hashes(classes.select("node", "embedding"), "node", SAMPLE, n).select("embedding").toArrow().column(0).combine_chunks()
    x = unit_vectors(sample, size) if n else np.eye(size)
    centre, projections, masks = plan_tables(x, n, cosine)

    def encode(batches):
        for batch in batches:
            codes = bit_codes(unit_vectors(batch.column(1), size), centre, projections)
            keys = codes[:, [rotation for rotation, _ in masks]] & np.array([mask for _, mask in masks], np.uint64)
            lists = [pa.array(list(rows.view(np.int64)), pa.list_(pa.int64())) for rows in (codes, keys)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["node", "codes", "keys"])

    codes = stored(classes.select("node", "embedding").mapInArrow(encode, "node long, codes array<long>, keys array<long>"))
    places = codes.join(classes.select("node", "label"), "node").select("node", "label", F.posexplode("keys").alias("table", "key"))
    places = in_tiles(places.withColumn("_one", F.lit(1)), ["label", "table", "key"], "node", "_one", TILE_VECTORS)

    def codes_in(block: pa.Table) -> np.ndarray:
        return block.column("codes").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, len(projections))

    def links(block: pa.Table) -> pa.Table:
        if block.num_rows < 2:
            return empty
        node = block.column("node").to_numpy()
        found, joined = block_links(
            unit_vectors(block.column("embedding").combine_chunks(), size), codes_in(block),
            block.column("copies").to_numpy(), block.column("own_tile").to_numpy(), block.column("table")[0].as_py(), masks, cosine,
            block.column("tile")[0].as_py() != block.column("other")[0].as_py())
        some = np.flatnonzero(found)
        ends = np.array(joined, np.int64).reshape(-1, 2)
        return pa.table({
            "node": np.concatenate([node[some], node[ends[:, 0]]]), "n": np.concatenate([found[some], np.zeros(len(ends), np.int64)]),
            "to": pa.array([None] * len(some) + node[ends[:, 1]].tolist(), pa.int64())})

    empty = pa.table({"node": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
    met = places.join(codes.select("node", "codes"), "node").join(classes.select("node", "copies", "embedding"), "node")
    found = stored(met.groupBy("label", "table", "key", "tile", "other").applyInArrow(links, "node long, n long, to long"))
    components = connected_components(found.select("node", "to")).withColumnRenamed("node", "_node")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    verdicts = (
        classes.select("k1", "k2", "node", "copies").join(counts, "node", "left").join(components, F.col("node") == F.col("_node"), "left")
        .select("k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "node").alias("_component"))
    )
    named = rows.select("vec_id", *(F.when(usable, k).alias(name) for k, name in zip(keys, ("k1", "k2"))))
    component = F.coalesce(F.col("_component"), F.col("vec_id").cast("long"))
    return named.join(verdicts, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return vector_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
