"""Alignment of two tokenizers over a corpus: which tokens of one cover the same bytes as tokens of the other.

How often a pair of ids overlaps is counted over all documents, outside memory:

1. Tasks tokenise documents and collect (pair of ids, document) records. From time to time the records are
   sorted and written as runs, zstd-compressed, one for each radix partition of the second tokenizer's ids.
2. The pairs of the runs of a partition, summed by run, are merged through a heap, some runs at a time,
   until one run holds the counts. It is ordered by the second id, so each id's maximum is found on the way.
3. The counts go back to the runs, and each run passes its documents what their pairs contribute.

No task holds more than some runs of one partition, however frequent a pair is.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.packing import rank_tokenizer
from opsmetrics.sources.sinks import stored

#: Radix partitions of the pairs.
PARTITIONS = 16
#: Chunks of text whose records go into one run, and chunks whose alignment is remembered.
RUN_CHUNKS, REMEMBERED_CHUNKS = 400_000, 200_000
#: Characters of the longest chunk that is remembered.
LONGEST = 64
#: Runs that are merged at once.
FAN_IN = 64


class Alignments(dict):
    """Numbers of chunks of text, each standing for its alignment. A new chunk is aligned when it is looked up.

    A chunk starts after a single space that belongs to it. Both tokenizers begin a token there and never
    join one with the text before, so a text is aligned chunk by chunk.
    """

    cuts = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, folder: str, ranks: str, pieces: str):
        import sentencepiece

        self.a = rank_tokenizer(folder, ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, f"{pieces}.model"))
        self.a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        #: A pair's code is code[b] + a: first by radix partition, then by b, then by a.
        self.codes_per_partition = -(-len(names) // PARTITIONS) * len(self.a_bytes)
        self.code = [i % PARTITIONS * self.codes_per_partition + i // PARTITIONS * len(self.a_bytes) for i in range(len(names))]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups: list[str] = []  # text of the chunk's groups
        self.sizes = array("q")  # tokens by a, by b, groups and links of each chunk; -1 where bytes differ
        self.links, self.ends = array("q"), array("q", [0])

    def full(self) -> bool:
        return len(self.groups) > REMEMBERED_CHUNKS or len(self.links) > 10 * REMEMBERED_CHUNKS

    def __missing__(self, chunk: str) -> int:
        number = len(self.groups)
        a, b = self.a.encode_ordinary(" " + chunk), self.b.encode(chunk)
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) == b"".join(b_parts) == (" " + chunk).encode():
            groups = self._align(a, b, [*map(len, a_parts)], [*map(len, b_parts)])
            self.sizes.extend((len(a), len(b), len(groups), len(self.links) - self.ends[-1]))
            self.groups.append(";".join(groups))
        else:
            self.sizes.extend((-1, 0, 0, 0))
            self.groups.append("")
        self.ends.append(len(self.links))
        if len(chunk) <= LONGEST:
            self[chunk] = number
        return number

    def _align(self, a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[str]:
        """Add the chunk's links, and return its groups: the ids up to each place where tokens of both end."""
        groups, i, j, i0, j0 = [], 0, 0, 0, 0
        ahead = a_sizes[0] - b_sizes[0]  # bytes by which the token of a ends after that of b
        while True:
            self.links.append(self.code[b[j]] + a[i])
            if ahead < 0:
                i += 1
                ahead += a_sizes[i]
            elif ahead > 0:
                j += 1
                ahead -= b_sizes[j]
            else:
                i, j = i + 1, j + 1
                groups.append(f"{','.join(map(str, a[i0:i]))}|{','.join(map(str, b[j0:j]))}")
                if i == len(a):
                    return groups
                i0, j0, ahead = i, j, a_sizes[i] - b_sizes[j]


@cache
def load(folder: str, ranks: str, pieces: str) -> Alignments:
    """One memory of alignments for each Python worker."""
    return Alignments(folder, ranks, pieces)


def packed(**columns: np.ndarray) -> bytes:
    """Columns of numbers as zstd-compressed bytes."""
    batch, out = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(data: pa.Scalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.ipc.open_stream(data.as_buffer()).read_all().columns]


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def write_runs(known: Alignments, documents: list[np.ndarray]):
    """(partition, totals, records) of the documents' pairs; a document is the numbers of its chunks."""
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    chunks, times = summed(np.concatenate([*documents, np.zeros(0, np.int32)]) * len(documents) + owner, np.ones(len(owner), np.int64))
    ends, links = np.array(known.ends), np.array(known.links)
    chunk, owner = np.divmod(chunks, max(len(documents), 1))
    sizes = ends[chunk + 1] - ends[chunk]
    at = np.repeat(ends[chunk] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    keys, times = summed(links[at] * len(documents) + np.repeat(owner, sizes), np.repeat(times, sizes))
    pair, owner = np.divmod(keys, max(len(documents), 1))
    cuts = np.searchsorted(pair, np.arange(PARTITIONS + 1) * known.codes_per_partition)
    for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        if high > low:
            first = np.flatnonzero(np.diff(pair[low:high], prepend=-1))
            yield (part, packed(pair=pair[low:high][first], n=np.add.reduceat(times[low:high], first)),
                   packed(document=owner[low:high].astype(np.int32), n=times[low:high].astype(np.int32), new=np.diff(pair[low:high], prepend=-1) > 0))


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge ``totals`` until each partition has one run, with the sum of each pair. ``runs``: part, run, totals."""

    def merge(table: pa.Table) -> pa.Table:
        pairs, sums = array("q"), array("q")
        for pair, n in heapq.merge(*(zip(*(c.tolist() for c in unpacked(run))) for run in table.column("totals"))):
            if pairs and pairs[-1] == pair:
                sums[-1] += n
            else:
                pairs.append(pair)
                sums.append(n)
        one = packed(pair=np.array(pairs), n=np.array(sums))
        return pa.table({"part": table.column("part")[:1], "run": table.column("slice")[:1], "totals": pa.array([one], pa.binary())})

    while True:
        slices = run_slices(runs)
        runs = stored(runs.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)))
                      .groupBy("part", "slice").applyInArrow(merge, "part int, run long, totals binary"))
        if slices == 1:
            return runs


def run_slices(runs: DataFrame) -> int:
    """Into how many slices the runs of a partition are dealt, for about ``FAN_IN`` in each."""
    return -(-(runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0) // FAN_IN) or 1


def contributions(runs: DataFrame, counts: DataFrame, ids: int) -> DataFrame:
    """(row, n_best, count_sum) that each run's pairs give its documents. ``ids``: number of the first tokenizer's ids."""

    def give(some: pa.Table, total: pa.Table) -> pa.Table:
        pairs, n = unpacked(total.column("totals")[0])
        second = np.flatnonzero(np.diff(pairs // ids, prepend=-1))  # where the next id of the second tokenizer starts
        best = n == np.repeat(np.maximum.reduceat(n, second), np.diff(second, append=len(pairs)))
        rows, bests, sums = ([np.zeros(0, np.int64)] for _ in range(3))
        for run, totals, records in zip(some.column("run").to_pylist(), some.column("totals"), some.column("records")):
            document, times, new = unpacked(records)
            at = np.searchsorted(pairs, unpacked(totals)[0])[np.cumsum(new) - 1]
            given = np.zeros((2, document.max() + 1), np.int64)
            np.add.at(given[0], document, times * best[at])
            np.add.at(given[1], document, times * n[at])
            held = np.flatnonzero(given[1])
            rows.append(run + held)
            bests.append(given[0, held])
            sums.append(given[1, held])
        return pa.table({"row": np.concatenate(rows), "n_best": np.concatenate(bests), "count_sum": np.concatenate(sums)})

    slices = run_slices(runs)
    dealt = runs.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int"))
    copies = counts.select("part", "totals", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return (
        dealt.groupBy("part", "slice").cogroup(copies.groupBy("part", "slice"))
        .applyInArrow(give, "row long, n_best long, count_sum long")
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, ranks: str = "byte_bpe_50k", pieces: str = "piece_bpe_32k",
    digest: bool = False, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Align the tokens of two tokenizers over whole documents, and count pairs of ids over all of them.

    ``tokenizer_dir`` holds the byte-level vocabulary as ``<ranks>.tiktoken`` and the other as
    ``<pieces>.model``, by default the folder that TOKENIZER_DIR names. Both encode the text after a space,
    with strings of special tokens as plain text. Two tokens are linked when they share bytes; a group ends
    where tokens of both end.

    Returns per row: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is
    the most frequent one of its second id, ties included), ``count_sum`` (frequencies of the pairs of all
    links) and ``groups``, such as ``12,7|431;9|5,6``. With ``digest`` that is the SHA-256 of the text.

    Null and empty texts, and those that a tokenizer doesn't restore byte by byte, have no tokens: zeros and
    an empty string. Repeated rows and rows without an id are documents of their own. An empty table gives
    an empty result; other columns are not read.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    fields = f"id {id_type}, row long, n_a long, n_b long, n_groups long, n_links long, groups string"
    runs_fields = "part int, run long, totals binary, records binary"

    def scan(batches):
        known = load(folder, ranks, pieces)
        row = first = TaskContext.get().partitionId() << 40
        waiting, held = [], 0

        def runs():
            found = list(write_runs(known, waiting))
            columns = list(zip(*found)) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [*(pa.nulls(len(found), t) for t in kinds), pa.array(columns[0], pa.int32()), pa.array([first] * len(found), pa.int64()),
                 *(pa.array(c, pa.binary()) for c in columns[1:])], names)

        for batch in batches:
            kinds = [batch.column(0).type, *[pa.int64()] * 5, pa.string()]
            names = ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "part", "run", "totals", "records"]
            sizes, groups = [], []
            for text in batch.column(1):
                text = text.as_py()
                numbers = np.fromiter(map(known.__getitem__, known.cuts.split(text)), np.int64) if text else np.zeros(0, np.int64)
                found = np.frombuffer(known.sizes, np.int64).reshape(-1, 4)[numbers]
                if (found[:, 0] < 0).any():
                    numbers, found = numbers[:0], found[:0]
                sizes.append(found.sum(axis=0))
                aligned = ";".join(map(known.groups.__getitem__, numbers.tolist()))
                groups.append(hashlib.sha256(aligned.encode()).hexdigest() if digest and aligned else aligned)
                waiting.append(numbers)
                held += len(numbers)
                if held > RUN_CHUNKS or known.full():
                    yield runs()
                    first += len(waiting)
                    waiting, held = [], 0
                    if known.full():
                        known.forget()
            sizes = np.array(sizes, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.arange(row, row + batch.num_rows)), *map(pa.array, sizes.T), pa.array(groups, pa.string()),
                 *(pa.nulls(batch.num_rows, t) for t in (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], names)
            row += batch.num_rows
        if waiting:
            yield runs()

    found = stored(texts.mapInArrow(scan, f"{fields}, {runs_fields}"))
    runs = found.filter("part IS NOT NULL").select("part", "run", "totals", "records")
    given = contributions(runs, merge_runs(runs.drop("records")), rank_tokenizer(folder, ranks).n_vocab)
    zero = F.lit(0).cast("long")
    return found.filter("part IS NULL").join(given, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups")


def aligned_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, their groups given by a digest."""
    return align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), digest=True).withColumnRenamed("groups", "groups_sha256")
