"""Quality classifier: regularised quadratic discriminant over transformed text counts.

Each class is a normal distribution. Its covariance is shrunk towards the pooled one and that towards
its diagonal, so a small class stays invertible. A score compares the two log densities, from
Mahalanobis distances by Cholesky factors that are computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.text_stats import SHARES, held_out, labelled, text_stats
from opsmetrics.sources.sinks import stored

FIGURES = [*SHARES, "length"]


class Discriminant(NamedTuple):
    """Per class: mean, inverse Cholesky factor of the covariance, and constant part of the log density."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def transformed(figures: pd.DataFrame) -> np.ndarray:
    """Shares are skewed towards 0; square roots bring them nearer to a normal distribution."""
    return np.sqrt(figures[FIGURES].to_numpy(float))


def fit(x: np.ndarray, label: np.ndarray, towards_pooled: float = 0.2, towards_diagonal: float = 0.1) -> Discriminant:
    """Learn both classes. A class without rows takes the overall mean and half a row of weight."""
    groups = [x[label == k] for k in (0, 1)]
    centre = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    means = np.array([g.mean(axis=0) if len(g) else centre for g in groups])
    spread = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    floor = 1e-4 * np.eye(x.shape[1])
    pooled = sum(spread) / max(len(x), 1)
    whiten, constants = [], []
    for g, s in zip(groups, spread):
        own = (1 - towards_pooled) * s / max(len(g), 1) + towards_pooled * pooled
        own = (1 - towards_diagonal) * own + towards_diagonal * np.diag(np.diag(own)) + floor
        factor = np.linalg.cholesky(own)
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log((len(g) + 0.5) / (len(x) + 1)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(constants))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 50_000) -> DataFrame:
    """Score every whole text for quality; only its characters and words are inputs.

    Learns from at most ``sample`` rows with a label in ``labels`` (doc_id, quality), never from held-out
    ones. Returns doc_id, ``held_out``, ``score`` (0 to 1, higher: good text likelier) and ``predicted``
    (1 from ``threshold`` on). Null and empty texts get the score of a text without words. Repeated rows
    and rows without an id are scored alike; an empty table gives an empty result.
    """
    figures = [*(F.expr(c).alias(k) for k, c in SHARES.items()), F.log1p("n_words").alias("length")]
    stats = stored(text_stats(docs).select("doc_id", *figures))
    known = labelled(stats, labels, "quality", sample).toPandas()
    model = fit(transformed(known), known["label"].to_numpy())

    def score(batches):
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": model.score(transformed(rows))})

    scored = stats.mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def scored_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
