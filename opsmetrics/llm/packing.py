"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces are dealt to tasks and each task packs its share by best-fit decreasing. Dual-feasible functions
give a lower bound for the number of sequences that a share needs. A share that meets its bound is
settled; those with a gap put the pieces of their unfilled sequences together, deal them anew and pack
again, as long as that saves sequences.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.sources.sinks import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task packs: a few numbers each.
PIECES_PER_TASK = 50_000
#: Words whose ids a task remembers, and characters of the longest of them.
REMEMBERED_WORDS, LONGEST = 500_000, 64


def rank_tokenizer(folder: str, name: str):
    """The vocabulary ``<name>.tiktoken``; strings of special tokens are plain text to it."""
    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Remembered(dict):
    """Ids of a word after a space, encoded when it is first looked up. Long words aren't kept."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids


class Tokenizer:
    """Ids of whole texts as little-endian 32-bit numbers, remembering those of frequent words."""

    #: A space inside a run of white space: there the text can't be cut into words.
    _runs = re.compile(r"\s (?:\s|$)")

    def __init__(self, folder: str, name: str):
        import tokenizers

        self.exact = tokenizers.Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [t.content for t in self.exact.get_added_tokens_decoder().values()]
        self.words = rank_tokenizer(folder, name)
        self.known = Remembered(self._plain)

    def _plain(self, text: str) -> bytes:
        return np.array(self.words.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self._runs.search(text):
            return self._plain(text)
        head, *rest = text.split(" ")
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return b"".join([self._plain(head), *map(self.known.__getitem__, rest)])


@cache
def load(folder: str, name: str) -> Tokenizer:
    """One tokenizer for each Python worker."""
    return Tokenizer(folder, name)


def token_pieces(docs: DataFrame, capacity: int, folder: str, name: str, end_id: int) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity`` into pieces, the first the shortest."""

    def scan(batches):
        tokenizer = load(folder, name)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows.extend((i, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(scan, "id long, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that these lengths need at least, the best bound of two families of dual-feasible functions."""
    times = np.bincount(lengths, minlength=capacity + 1)
    number, volume = np.cumsum(times), np.cumsum(times * np.arange(capacity + 1))
    small = np.arange(capacity // 2 + 1)  # shorter pieces count nothing, those that only they could join count as full
    full = number[-1] - number[capacity - small]
    between = volume[capacity - small] - np.where(small > 0, volume[small - 1], 0)
    best = int(np.max(-(-(full * capacity + between) // capacity)))
    size = np.arange(capacity + 1)
    for k in range(1, 21):
        parts = (k + 1) * size
        value = np.where(parts % capacity == 0, k * size, parts // capacity * capacity)
        best = max(best, -(-int((times * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, which come in falling order, and the free space of each sequence."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, free, sequence, offset = 0, [], [], []
    for length in lengths.tolist():
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            k = open_at[space].pop()
            if not open_at[space]:
                spaces ^= 1 << space
        else:
            space, k = capacity, len(free)
            free.append(capacity)
        sequence.append(k)
        offset.append(capacity - space)
        free[k] = rest = space - length
        if rest:
            open_at[rest].append(k)
            spaces |= 1 << rest
    return np.array(sequence, np.int64), np.array(offset, np.int64), np.array(free, np.int64)


def _pack_once(pieces: DataFrame, capacity: int, turn: int, n: int) -> DataFrame:
    """Deal pieces to tasks and pack each share. ``unfilled``: the share has a gap and this sequence has space."""

    def pack(batches):
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        rows = pa.Table.from_batches(found).sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("id", "ascending"), ("piece", "ascending")])
        lengths = rows.column("length").to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        gap = len(free) > lower_bound(lengths, capacity)
        base = (turn << 56) + (TaskContext.get().partitionId() << 28)
        for name, values in (("sequence_id", base + sequence), ("offset", offset), ("unfilled", gap & (free[sequence] > 0))):
            rows = rows.append_column(name, pa.array(values))
        yield from rows.to_batches()

    fields = "id long, piece int, start long, length long, ids_crc32 long"
    dealt = pieces.repartition(-(-n // PIECES_PER_TASK) or 1, F.xxhash64(F.lit(turn), "id", "piece", "ids_crc32"))
    return stored(dealt.mapInArrow(pack, f"{fields}, sequence_id long, offset long, unfilled boolean"))


def pack_documents(
    docs: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None, tokenizer: str = "byte_bpe_50k",
    end_id: int = 2, exchanges: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best-fit decreasing finds.

    ``tokenizer_dir`` holds the vocabulary as ``<tokenizer>.json`` and ``.tiktoken``, by default the folder
    that TOKENIZER_DIR names. Only documents over ``capacity`` are cut. Returns per piece: the id,
    ``piece`` (from 0), ``start`` (its document's tokens before it), ``length``, ``ids_crc32`` (of its ids
    as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place there, without gaps).

    A null or empty text is the end token alone. Repeated rows and rows without an id are documents of
    their own. An empty table gives an empty result; other columns are not read.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(token_pieces(texts, capacity, folder, tokenizer, end_id))
    packed = _pack_once(pieces, capacity, 0, pieces.count())
    for turn in range(1, exchanges + 1):
        pool = packed.filter("unfilled")
        n, before = pool.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if not n:
            break
        again = _pack_once(pool.select(*pieces.columns), capacity, turn, n)
        if again.filter("offset = 0").count() >= before:
            break
        packed = packed.filter("NOT unfilled").union(again)
    return packed.drop("unfilled").withColumnRenamed("id", id_col)


def packed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
