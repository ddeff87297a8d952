"""Quality rules: fixed base rules, then a decision list learned from labelled text counts.

Sequential covering learns one rule after another. A rule grows by the threshold that gains most
information, is pruned on rows that it did not grow on, and covers the rejected texts that earlier rules
left. The list is one ordered Spark conditional expression, so filtering runs without Python.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.text_stats import SHARES, known_labels, labelled, text_stats, with_stats
from opsmetrics.sources.sinks import stored

#: A rule is conditions (figure, at least?, threshold) that must all hold.
Rule = list[tuple[str, bool, float]]


def _holds(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    found = np.ones(n, bool)
    for name, at_least, limit in rule:
        found &= rows[name] >= limit if at_least else rows[name] <= limit
    return found


def _best_condition(rows: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, tuple[str, bool, float]]:
    """The threshold with the largest information gain for bad rows among those inside."""
    p, n = bad[inside].sum(), (~bad[inside]).sum()
    now, best = np.log2(p / (p + n)), (0.0, ("", True, 0.0))
    for name, values in rows.items():
        order = np.argsort(values[inside], kind="stable")
        value, is_bad = values[inside][order], bad[inside][order]
        cut = np.flatnonzero(value[1:] > value[:-1]) + 1
        below, below_good = np.cumsum(is_bad)[cut - 1], np.cumsum(~is_bad)[cut - 1]
        for at_least, pos, neg in ((True, p - below, n - below_good), (False, below, below_good)):
            gain = pos * (np.log2(np.maximum(pos, 1e-9) / (pos + neg)) - now)
            if len(cut) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), (name, at_least, float((value[cut[k] - 1] + value[cut[k]]) / 2)))
    return best


def learn_decision_list(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, support: int = 5, seed: int = 3) -> list[Rule]:
    """Ordered rules that find bad rows. Learning ends with the first rule that is less precise than asked."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    draw = np.random.default_rng(seed)
    while (bad & left).sum() >= support:
        grow = left & (draw.random(len(bad)) < 2 / 3)
        rule: Rule = []
        inside = grow.copy()
        while bad[inside].any() and (~bad[inside]).any() and len(rule) < 6:
            gain, condition = _best_condition(rows, bad, inside)
            if gain <= 0:
                break
            rule.append(condition)
            inside &= _holds([condition], rows, len(bad))
        test = left & ~grow

        def worth(r: Rule) -> float:
            hit = _holds(r, rows, len(bad)) & test
            return (bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1)

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        hit = _holds(rule, rows, len(bad)) & left
        if bad[hit].sum() < max(support, precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false for the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        condition = F.lit(True)
        for name, at_least, limit in rule:
            condition &= F.expr(SHARES[name]) >= limit if at_least else F.expr(SHARES[name]) <= limit
        verdict = F.when(condition, False) if verdict is None else verdict.when(condition, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, sample: int = 50_000) -> DataFrame:
    """Judge every whole text: its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated five-word windows; such
    texts aren't kept. Null and empty texts fail. The rules are learned from at most ``sample`` rows with
    a label in ``labels`` (doc_id, quality); without any, only the base rules decide. Repeated rows and
    rows without an id are judged alike. An empty table gives an empty result.
    """
    stats = stored(text_stats(docs))
    return _judged(stats, _learned(stats, labels, sample))


def _learned(stats: DataFrame, labels: DataFrame, sample: int) -> list[Rule]:
    known = labelled(stats.filter("n_words >= 10"), labels, "quality", sample).select("label", *(F.expr(c).alias(k) for k, c in SHARES.items())).toPandas()
    return learn_decision_list({k: known[k].to_numpy(float) for k in SHARES}, known["label"].to_numpy() == 0)


def _judged(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keeps(rules))


def judged_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every document, with the counts of the base rules."""
    read = spark.read.parquet
    return judge(read(f"{source_dir}/documents.parquet"), read(f"{source_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def drop_rejected(docs: DataFrame, labels: DataFrame, sample: int = 50_000) -> DataFrame:
    """Documents that the rules keep, each by its own text, also where ids are null or repeat.

    Rules are learned as in ``judge``. The ids to learn from are few enough to go to every executor, so no
    text is shuffled.
    """
    ids = known_labels(labels, "quality", sample).select("doc_id").distinct()
    rules = _learned(text_stats(docs.join(F.broadcast(ids), "doc_id", "left_semi")), labels, sample)
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"), "text")
    return _judged(with_stats(rows), rules).filter("kept").select("doc.*")
