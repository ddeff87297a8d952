"""Blocks that fit a task: large ones are split into tiles, and each two tiles meet in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tiles(members: DataFrame, keys: list[str], member: str, weight: str, limit: int) -> DataFrame:
    """Add ``tile`` and ``other`` so that each (keys, tile, other) has about twice ``limit`` of weight at most.

    A block within the limit is (0, 0). A larger one is dealt into tiles by its members' hashes; each tile is
    a task with itself and one with every other tile. ``own_tile`` tells a member's own one: two members of a
    block meet once, if pairs within a tile are left to the task of that tile alone.
    """
    large = (
        members.groupBy(*keys).agg(F.sum(weight).alias("_w")).filter(F.col("_w") > limit)
        .select(*keys, F.ceil(F.col("_w") / limit).cast("int").alias("_tiles"))
    )
    own = F.pmod(F.xxhash64(member), F.col("_tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_tiles") - 1),
        lambda t: F.struct(F.least(t, F.col("own_tile")).alias("tile"), F.greatest(t, F.col("own_tile")).alias("other")),
    )
    return (
        members.join(large, keys, "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1))).withColumn("own_tile", own)
        .withColumn("_pair", F.explode(pairs)).select(*members.columns, "own_tile", "_pair.*")
    )


def beside_smallest(members: DataFrame, limit: int) -> DataFrame:
    """Place each node in one block: that of the smallest node with which it shares a shingle.

    ``members``: shingle, node, n_shingles. A block over ``limit`` is split, and each part gets the smallest
    node too, so parts full of its copies still come together. Returns (node, block, tile, other).
    """
    smallest = members.groupBy("shingle").agg(F.min("node").alias("block"))
    own = members.join(smallest, "shingle").groupBy("node").agg(F.min("block").alias("block"), F.max("n_shingles").alias("_w"))
    parts = own.groupBy("block").agg(F.ceil(F.sum("_w") / limit).cast("int").alias("_parts"))
    placed = own.join(parts, "block").select("node", "block", F.pmod(F.xxhash64("node"), "_parts").cast("int").alias("tile"))
    heads = parts.select(F.col("block").alias("node"), "block", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("tile"))
    return placed.union(heads).distinct().withColumn("other", F.lit(0))
