"""Toxicity as expected severity, by cumulative-link ordinal regression.

Severity has ordered grades: 0 clean, and 1 to 3 for toxic texts.  One weight
vector scores a text's sparse features (its distinct words, and the first
letters of words, which stand for a stem); ordered thresholds cut that score
into grades: P(grade >= j) = sigmoid(score - threshold j).  Their sum is the
expected severity.

Labels only say toxic or not.  The grade of a toxic text in the fit comes from
its tell-tale features, those at least ``TELLING`` times as frequent in toxic
texts as in clean ones: up to 2, up to 5, or more of them.  Weights are kept
sparse by soft thresholding, so most words weigh nothing.

The fit reads a bounded sample (``SAMPLE_ROWS`` per label) outside the held-out
fold; whole texts are scored.  Null and empty texts have no features.  Without
labels of both kinds, every text has severity 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.llm.columns import add_column
from crecer.llm.quality import held_out, labelled_sample
from crecer.llm.words import words

SAMPLE_ROWS = 4000
STEM = 6  # bytes of a word that stand for its stem
RARE = 4  # texts of the sample that a feature must occur in
TELLING = 8
GRADES = (1, 3, 6)  # tell-tale features from which each grade of a toxic text starts
STEPS, RATE, SPARSE = 300, 0.3, 0.0015


def features(text: bytes) -> set[bytes]:
    """Distinct words, and stems of longer words (marked by a star)."""
    found = set(words(text))
    return found | {w[:STEM] + b"*" for w in found if len(w) > STEM}


@dataclass
class Severity:
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def score(self, text: bytes) -> float:
        """Expected severity of a text, from 0 to the number of thresholds."""
        total = sum(map(self.weights.get, features(text) & self.weights.keys()))
        return float((1 / (1 + np.exp(np.clip(self.thresholds - total, -30, 30)))).sum())


def fit(sample: list[tuple[bytes, int]]) -> Severity:
    """Fit weights and thresholds by proximal gradient descent."""
    toxic = np.array([y for _, y in sample], bool)
    if toxic.all() or not toxic.any():
        return Severity({}, np.full(len(GRADES), 30.0))
    seen: dict[bytes, list[int]] = {}
    for i, (text, _) in enumerate(sample):
        for f in features(text):
            seen.setdefault(f, []).append(i)
    names = [f for f, rows in seen.items() if len(rows) >= RARE]
    rows = np.concatenate([seen[f] for f in names]) if names else np.empty(0, int)
    column = np.repeat(np.arange(len(names)), [len(seen[f]) for f in names])
    hits = np.bincount(column, toxic[rows], len(names)) / toxic.sum()
    misses = (np.bincount(column, ~toxic[rows], len(names)) + 0.5) / (~toxic).sum()
    tell_tale = np.bincount(rows, (hits > TELLING * misses)[column], len(sample))
    grade = np.where(toxic, 1 + sum((tell_tale >= least).astype(int) for least in GRADES[1:]), 0)

    least = np.arange(1, len(GRADES) + 1)
    reached = grade[:, None] >= least
    weights, thresholds = np.zeros(len(names)), least.astype(float)
    scale, moved = np.full(len(names), 1e-8), np.full(len(GRADES), 1e-8)
    for _ in range(STEPS):
        total = np.bincount(rows, weights[column], len(sample))
        error = (1 / (1 + np.exp(np.clip(thresholds - total[:, None], -30, 30))) - reached) / len(sample)
        slope = np.bincount(column, error.sum(axis=1)[rows], len(names))
        scale += slope**2
        pace = RATE / np.sqrt(scale)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * SPARSE, 0)
        moved += error.sum(axis=0) ** 2
        thresholds = np.sort(thresholds + RATE * error.sum(axis=0) / np.sqrt(moved))
    return Severity({f: float(w) for f, w in zip(names, weights, strict=True) if w}, thresholds)


def score_severity(docs: DataFrame, model: Severity, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the expected ``severity`` of every whole text."""
    return add_column(docs, "text", "severity", "double", lambda texts: [model.score((t or "").encode()) for t in texts], keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, severity, grade, toxic``.

    ``grade`` is the severity rounded; a document is toxic from grade 1 on.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_severity(docs, fit(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS)), keep=["doc_id"])
    grade = F.round("severity").cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "severity", grade.alias("grade"), (grade >= 1).alias("toxic"))
