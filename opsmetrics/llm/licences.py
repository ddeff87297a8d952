"""Licence scan by canonical digests.

Texts that differ only in case, punctuation, white space, copyright lines or spelling have one canonical
form. Its digest is looked up among those of known licence texts, for the whole document, for each of its
lines and for each passage that may be a known text, so a licence is found whether it is the document, a
part of it or a notice in it. The full texts are in the folder ``licence_texts``, by SPDX name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from importlib.resources import files
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices and short texts by SPDX name.
KNOWN_LICENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
]

#: Spellings that count as the same, applied in this order to lower-case text. None joins words, as a line may end between them.
SPELLINGS = [
    ("licence", "license"), ("https", "http"), ("sublicens", "sub-licens"), ("noncommercial", "non-commercial"), ("percent", "per cent"),
    ("merchantibility", "merchantability"), ("favour", "favor"), ("organisation", "organization"),
]
_OWNER = re.compile(r"copyright([\W_]+)owner")
#: A copyright line, and not a line of prose that happens to begin with that word.
_NOTICE = re.compile(
    r"[\W_]*(?:copyright\b(?![\W_]*(?:also|and|are|disclaimers?|doctrines|holders?|if|in|including|interests?|is|laws?|licenses?|like|line|more|notices?"
    r"|of|on|or|owners?|ownership|patent|permission|resulting|statements?|the (?:library|program|software)|then|those|treaty)\b)"
    r"|(?:\(c\)|©)[\W_]*(?:copyright|\d{4}|year|yyyy)|©|all rights reserved[\W_]*$)")
_WORD = re.compile(r"[^\W_]+")
#: The part of a long licence that is the same in all its editions.
_TERMS = re.compile(r"TERMS AND CONDITIONS.*?END OF TERMS AND CONDITIONS", re.DOTALL)
#: Texts of so many words are also found within lines; shorter ones only as whole lines.
LONG_WORDS = 50
#: Digests sent on at once.
BATCH_ROWS = 50_000


def licence_texts() -> list[tuple[str, str]]:
    """(SPDX name, text) of the full texts: with and without the title, without clause numbers, and the terms alone."""
    found = []
    for file in files("opsmetrics.llm").joinpath("licence_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        body = text.partition("\n\n")[2]
        forms = [text, body, *_TERMS.findall(text)]
        forms += [re.sub(r"(?m)^\s*\d\. ", "", form) for form in forms[:2]]
        found += [(file.name.removesuffix(".txt").partition("_")[0], form) for form in forms]
    return found


def canonical_lines(text: str) -> list[str]:
    """Each line in lower case and one spelling, with single spaces instead of other characters; copyright lines are empty."""
    text = text.lower()
    for found, used in SPELLINGS:
        text = text.replace(found, used)
    text = _OWNER.sub(r"copyright\1holder", text)
    return ["" if _NOTICE.match(line) else " ".join(_WORD.findall(line)) for line in text.split("\n")]


def _digest(canonical: str) -> bytes:
    return hashlib.sha256(canonical.encode()).digest()


class KnownTexts:
    """Digests of known texts, and how each text of several words begins, how long it is and how it ends."""

    def __init__(self, texts: Iterable[tuple[str, str]]):
        self.licences: set[tuple[str, bytes]] = set()
        self.shapes: dict[tuple[str, str], set[tuple[int, str]]] = {}
        for licence, text in texts:
            words = " ".join(filter(None, canonical_lines(text or ""))).split()
            if words:
                self.licences.add((licence, _digest(" ".join(words))))
            if len(words) > 1:
                self.shapes.setdefault((words[0], words[1]), set()).add((len(words), words[-1]))
        self.digests = {digest for _, digest in self.licences}

    def found_in(self, text: str) -> Iterator[tuple[str, bytes]]:
        """(part, digest) of each known text that is the whole "text", a "line" of it or another "passage"."""
        lines = [line for line in canonical_lines(text) if line]
        whole = " ".join(lines)
        found = [("text", _digest(whole))] if lines else []
        found += [("line", _digest(line)) for line in lines]
        words, ends = whole.split(" "), None
        for at, pair in enumerate(zip(words, words[1:])):
            for n, last in self.shapes.get(pair, ()):
                if at + n <= len(words) and words[at + n - 1] == last:
                    ends = ends or {0, *accumulate(line.count(" ") + 1 for line in lines)}
                    if n >= LONG_WORDS or (at in ends and at + n in ends):
                        found.append(("passage", _digest(" ".join(words[at : at + n]))))
        return (f for f in found if f[1] in self.digests)


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that a document is, that it contains, or that a line of it names.

    ``known`` has ``license`` and ``text``, and its digests must fit in memory; by default the texts and notices
    of this module. Returns the id, ``license``, ``whole_text`` (the whole document is that text), ``n_lines``
    (lines that are it) and ``passage`` (a run of lines is it, or for long texts any run of words).

    Null and empty texts, and those that are nothing but copyright lines or punctuation, have no licence.
    Repeated rows are one document, with their lines added up; rows without an id share the null id. An empty
    table gives an empty result, and other columns are not read.
    """
    texts = KnownTexts(KNOWN_LICENCES + licence_texts() if known is None else known.select("license", "text").toLocalIterator())
    digests = docs.sparkSession.createDataFrame(list(texts.licences), "license string, digest binary")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def scan(batches):
        for batch in batches:
            at, parts, found = [], [], []
            for i, text in enumerate(batch.column(1)):
                for part, digest in texts.found_in(text.as_py() or ""):
                    at.append(i)
                    parts.append(part)
                    found.append(digest)
                if len(at) > BATCH_ROWS or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at, pa.int64())), pa.array(parts, pa.string()), pa.array(found, pa.binary())],
                        ["_id", "part", "digest"])
                    at, parts, found = [], [], []

    found = rows.mapInArrow(scan, f"_id {rows.schema[0].dataType.simpleString()}, part string, digest binary")
    return (
        found.join(F.broadcast(digests), "digest").groupBy(F.col("_id").alias(id_col), "license")
        .agg(F.bool_or(F.col("part") == "text").alias("whole_text"), F.count_if(F.col("part") == "line").alias("n_lines"),
             F.bool_or(F.col("part") == "passage").alias("passage"))
    )


def corpus_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences found in all documents."""
    return find_licences(spark.read.parquet(f"{source_dir}/documents.parquet"))
