"""Score the quality of documents by pairwise ranking.

Each text is described by its writing: shares of characters and words of
several kinds.  A Bradley-Terry model learns from pairs of a good and a bad
document: the chance that one is better is the logistic function of the
difference of their scores, and a score is a weighted sum of the features.
The scores of all labelled documents that are not held out give the threshold:
the quantile at the share of bad ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm.labels import fold, training_sample
from helpwise.llm.wordhash import as_lists, pieces, text_bytes, word_hashes
from helpwise.session import ship_package, stored

KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r", b".", b",", b"!", b"?",
    b"|", b"*", b"#", b"$", b"%", b"&", b"<>{}[]()=/\\_~^`", b"'\"-:;+@", bytes(range(128, 256)),
]
_KIND = np.zeros((256, len(KINDS)))
for _k, _kind in enumerate(KINDS):
    _KIND[np.frombuffer(_kind, np.uint8), _k] = 1

ACCEPT = 0.7  # score at the threshold


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; an empty one has zeros but for the constant length terms."""
    data, bounds = text_bytes(texts)
    words, first = word_hashes(data, bounds)
    out = np.zeros((len(texts), len(KINDS) + 5))
    for i, (a, b, c, d) in enumerate(zip(bounds[:-1], bounds[1:], first[:-1], first[1:], strict=True)):
        if d > c:
            own = words[c:d]
            share = np.bincount(data[a:b], minlength=256) @ _KIND / (b - a)
            out[i, : len(KINDS)] = np.log1p(100 * share)
            out[i, len(KINDS) :] = (
                np.log1p(100 * (own[1:] == own[:-1]).mean()) if d - c > 1 else 0,
                sum(len(np.unique(own[k : k + 200])) for k in range(0, d - c, 200)) / (d - c), len(np.unique(own)) / (d - c) ** 0.9,
                np.log((b - a) / (d - c)), np.log1p(d - c),
            )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the line that turns a sum into a score from 0 to 1."""

    weights: np.ndarray
    threshold: float
    slope: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = self.slope * (features @ self.weights - self.threshold) + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs: int = 50_000, ridge: float = 1e-3) -> QualityModel:
    """Learn from random pairs of a good and a bad row, by Newton's method on the logistic loss."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(features.shape[1]), 0.0, 1.0)
    rng = np.random.default_rng(1)
    better, worse = (rng.choice(np.flatnonzero(x), pairs) for x in (good, ~good))
    scale = features.std(axis=0) + 1e-6
    gap = (features[better] - features[worse]) / scale
    w = np.zeros(gap.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(gap @ w, -30, 30)))
        slope = gap.T @ (p - 1) / pairs + ridge * w
        curve = (gap * (p * (1 - p))[:, None]).T @ gap / pairs + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return QualityModel(w / scale, 0.0, 1.0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            rows = text_features(piece.column("text")).astype(np.float32)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "features": as_lists(list(rows))})


def _sums(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch({"raw": rows.astype(float) @ model.weights})

    return run


def _scores(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.score(rows.astype(float))})

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for all documents.

    ``docs`` has a unique ``doc_id`` and a ``text``; ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad, null unknown).  A quarter of all documents
    is held out: their labels are never learned from.  The weights are fitted on
    at most ``most_labels`` of the others, half of them good; the threshold
    follows from all of the others.  A null text counts as empty; all
    empty texts have the same score.  Without labels of both kinds, every
    document passes.
    """
    ship_package(docs.sparkSession)
    features = stored(docs.select("doc_id", "text").mapInArrow(_features, "doc_id long, features array<float>"))
    known = features.join(training_sample(labels, "quality", 4, 2, most_labels), "doc_id").toPandas().sort_values("doc_id")
    rows = np.stack(known["features"]) if len(known) else np.zeros((0, len(KINDS) + 5))
    model = fit_pairs(rows.astype(float), known["label"].to_numpy(int) == 1)
    if model.weights.any():
        judged = features.join(labels.where("quality in (0, 1)").where(fold(F.col("doc_id"), 4) != 2), "doc_id")
        rows, bad = judged.agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
        raw = judged.select("features").mapInArrow(_sums(model), "raw double")
        around = F.percentile_approx("raw", [(bad - 0.5) / rows, (bad + 0.5) / rows], 100_000)  # the last below, the first above
        model = replace(model, threshold=sum(raw.agg(around).first()[0]) / 2)
    return features.mapInArrow(_scores(model), "doc_id long, score double").select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learned from the labelled ones."""
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    return quality_scores(docs, labels)
