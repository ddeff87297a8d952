"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes are the same in every process, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is taken on its own.
SLICE_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _LETTER.copy()
_FOLDED[65:91] = _LETTER[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one per word
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    first: np.ndarray  # words of text i are first[i] to first[i + 1]
    data: np.ndarray  # the texts' UTF-8 bytes
    offsets: np.ndarray  # bytes of text i are offsets[i] to offsets[i + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into (first row, rows) of about SLICE_BYTES each; null becomes the empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield at, texts.slice(at, end - at)
        at = end


def scan_words(texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Words of a slice of texts. fold_case: A-Z count as a-z. gaps: for each byte, whether it lies between words."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    ink = ~gaps[data]
    begins, closes = ink.copy(), ink.copy()
    begins[1:] &= ~ink[:-1]
    closes[:-1] &= ~ink[1:]
    # Texts lie end to end: a word also starts and ends where its text does.
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = ink[inner]
    closes[inner - 1] = ink[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _LETTER)[data] * up[:-1], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, in order."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    up, _ = powers(width + 1)
    return mix(sum(hashes[i : len(hashes) - width + 1 + i] * up[i + 1] for i in range(width)))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text, lower-cased; a text of fewer words is one shingle."""
    for _, part in slices(texts):
        words = scan_words(part, fold_case=True)
        whole = windows(words.hashes, width)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= width:
                yield np.unique(whole[a : b - width + 1])
            else:
                yield mix(windows(words.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else whole[:0]
