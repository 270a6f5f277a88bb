"""Find toxic documents with a small convolutional network.

Words are hashed to embeddings; filters over one, two and three words in a row
each report their strongest match anywhere in the text, and a logistic layer
weighs those.  The network is trained in numpy.  Its threshold is set for each
language by itself; the language is read from the text's own common words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.llm.labels import fold, training_sample
from helpwise.llm.wordhash import NOT_WORD, as_lists, pieces, text_bytes, word_hashes
from helpwise.session import ship_package, stored

BUCKETS = 1 << 22
WIDTHS = (1, 2, 3)
FILTERS = 4  # of each width
DEPTH = 8  # numbers in an embedding

#: Words that are frequent in one language and rare in the others.
COMMON = {
    "en": "the of and to in is that was for on with are be this have from",
    "de": "der die und das ist nicht ein eine mit von den zu im auf dem für",
    "fr": "le les et des une est dans que pour du par au qui sur pas vous",
    "es": "el los y las una es en que para del por con se al como más",
}


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of all texts, and for each text the index of its first word (and the total)."""
    words, first = word_hashes(*text_bytes(texts), NOT_WORD)
    return (words % np.uint64(BUCKETS)).astype(np.int32), first


def _language_table() -> np.ndarray:
    table = np.zeros(BUCKETS, np.int8)
    for k, words in enumerate(COMMON.values(), 1):
        table[buckets(pa.array([words]))[0]] = k
    return table


def languages(words: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The index in COMMON of each text's language, the first where no common word tells."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    counts = np.bincount(text * (len(COMMON) + 1) + table[words], minlength=(len(first) - 1) * (len(COMMON) + 1))
    return counts.reshape(-1, len(COMMON) + 1)[:, 1:].argmax(axis=1)


@dataclass
class ToxicityModel:
    """Row 0 of the embeddings stands for all words that training has hardly seen, and for what lies past the end."""

    row: np.ndarray  # of each bucket
    embedding: np.ndarray
    filters: dict[int, np.ndarray]  # by width: (width, DEPTH, FILTERS)
    weights: np.ndarray
    bias: float = 0.0

    def matches(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's strongest match of each filter, and the position of the match; rows hold no empty text."""
        best, where = [], []
        ends = np.repeat(first[1:], np.diff(first))
        at = np.arange(len(rows))
        for width, bank in self.filters.items():
            found = np.zeros((len(rows), FILTERS), np.float32)
            for k in range(width):
                inside = np.append(rows, 0)[np.minimum(at + k, len(rows))] if k else rows
                found += (self.embedding @ bank[k])[np.where(at + k < ends, inside, 0)]
            top = np.maximum.reduceat(found, first[:-1], axis=0)
            best.append(top)
            hit = found == np.repeat(top, np.diff(first), axis=0)
            where.append(np.stack([
                np.minimum.reduceat(np.where(hit[:, f], at, len(rows)), first[:-1]) for f in range(FILTERS)
            ], axis=1) if self.training else None)
        return np.concatenate(best, axis=1), np.concatenate(where, axis=1) if self.training else None

    training: bool = False

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """An empty text has only the unseen row to match."""
        filled = np.diff(first) > 0
        nothing = np.concatenate([(self.embedding[0] @ bank).sum(axis=0) for bank in self.filters.values()])
        out = np.full(len(filled), float(np.maximum(nothing, 0) @ self.weights + self.bias))
        if filled.any():
            starts = np.append(first[:-1][filled], first[-1])
            best, _ = self.matches(self.row[words], starts)
            out[filled] = np.maximum(best, 0) @ self.weights + self.bias
        return out


def fit(texts: list[np.ndarray], toxic: np.ndarray, least: int = 5, epochs: int = 8, batch: int = 64) -> ToxicityModel:
    """Train on texts given as word buckets, by Adam on the logistic loss; ``least`` texts must hold a word to give it an embedding."""
    rng = np.random.default_rng(2)
    seen, texts_with = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
    kept = seen[texts_with >= least]
    row = np.zeros(BUCKETS, np.int32)
    row[kept] = np.arange(1, len(kept) + 1)
    model = ToxicityModel(
        row, rng.normal(0, 0.1, (len(kept) + 1, DEPTH)).astype(np.float32), {w: rng.normal(0, 0.4, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.full(len(WIDTHS) * FILTERS, 0.5), training=True,
    )
    rows = [row[t] for t in texts]
    state = {}
    step = 0

    def adam(name, value, slope, rate=0.02):
        m, v = state.get(name, (0.0, 0.0))
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        state[name] = m, v
        return value - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for a in range(0, len(order), batch):
            step += 1
            own = order[a : a + batch]
            flat = np.concatenate([rows[i] for i in own])
            first = np.concatenate([[0], np.cumsum([len(rows[i]) for i in own])])
            best, where = model.matches(flat, first)
            on = np.maximum(best, 0)
            miss = (1 / (1 + np.exp(-(on @ model.weights + model.bias))) - toxic[own]) / len(own)
            back = miss[:, None] * model.weights * (best > 0)
            slope = 1e-4 * model.embedding
            ends = first[1:, None]
            filters = {}
            for n, (width, bank) in enumerate(model.filters.items()):
                part = slice(n * FILTERS, (n + 1) * FILTERS)
                change = 1e-4 * bank
                for k in range(width):
                    at = where[:, part] + k
                    used = np.where(at < ends, np.append(flat, 0)[np.minimum(at, len(flat))], 0)
                    change[k] += np.einsum("df,dfe->ef", back[:, part], model.embedding[used])
                    np.add.at(slope, used, back[:, part, None] * bank[k].T[None])
                filters[width] = adam(("filter", width), bank, change)
            model.embedding = adam("embedding", model.embedding, slope)
            model.filters = filters
            model.weights = adam("weights", model.weights, on.T @ miss + 1e-4 * model.weights)
            model.bias = float(adam("bias", model.bias, miss.sum()))
    model.training = False
    return model


def best_cut(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest wrong calls, in the widest gap where several have as few.

    ``clean`` and ``toxic`` count the texts at each logit, in ascending order.
    """
    wrong = np.append(0, np.cumsum(toxic)) + clean.sum() - np.append(0, np.cumsum(clean))
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    cut = np.where(wrong == wrong.min(), np.diff(edges), -1).argmax()
    return float(edges[cut : cut + 2].mean())


def calibrate(judged: DataFrame, least: int = 30, steps: int = 100) -> np.ndarray:
    """For each language, the threshold with the fewest wrong calls over all labelled texts (logit, language, toxic).

    Logits are counted in ``steps`` steps a unit, so that the counts stay as
    small with any number of texts.  A language with fewer than ``least`` texts
    of either label takes the threshold of all.
    """
    counts = judged.groupBy("language", F.round(F.col("logit") * steps).alias("step")).agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")
    ).toPandas()  # at most 100 * steps + 1 for each language

    def best(own: pd.DataFrame) -> float:
        sums = own.groupby("step")[["clean", "toxic"]].sum()
        return best_cut(sums.index.to_numpy() / steps, sums["clean"].to_numpy(), sums["toxic"].to_numpy())

    overall = best(counts)
    own = (counts[counts["language"] == k] for k in range(len(COMMON)))
    return np.array([best(c) if min(c["clean"].sum(), c["toxic"].sum()) >= least else overall for c in own])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            words, first = buckets(piece.column("text"))
            yield pa.record_batch({
                "doc_id": piece.column("doc_id"), "label": piece.column("label"),
                "words": as_lists(np.split(words, first[1:-1])),
            })


def _logits(model: ToxicityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _language_table()
        for batch in batches:
            for piece in pieces(batch):
                words, first = buckets(piece.column("text"))
                z = np.clip(model.logits(words, first), -50, 50) if model else np.full(len(piece), -5.0)
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"), "logit": z, "language": languages(words, first, table).astype(np.int32),
                })

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_labels: int = 6000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for all documents.

    ``docs`` has a unique ``doc_id`` and a ``text``; ``labels`` has ``doc_id``
    and ``toxic`` (1, 0 or null for unknown).  A fifth of all documents is held
    out: their labels are never learned from.  The network is trained on the
    whole texts of at most ``most_labels`` of the others; the thresholds follow
    from all of the others.  A null text counts as empty.  Without labels of both kinds, no document is called toxic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    sample = training_sample(labels, "toxic", 5, 0, most_labels).toPandas()
    chosen = F.broadcast(spark.createDataFrame(sample, "doc_id long, label int"))  # most_labels rows at most
    known = docs.join(chosen, "doc_id").mapInArrow(_words, "doc_id long, label int, words array<int>").toPandas()
    known = known[known["words"].str.len() > 0].sort_values("doc_id")
    toxic, model = known["label"].to_numpy(int) == 1, None
    if toxic.any() and not toxic.all():
        texts = [np.asarray(t) for t in known["words"]]
        model = fit(texts, toxic)
    scored, thresholds = docs.mapInArrow(_logits(model), "doc_id long, logit double, language int"), np.zeros(len(COMMON))
    if model:
        scored = stored(scored)
        judged = labels.where("toxic in (0, 1)").where(fold(F.col("doc_id"), 5) != 0).select("doc_id", "toxic")
        thresholds = calibrate(scored.join(judged, "doc_id"))
    threshold = F.get(F.lit(thresholds.tolist()), F.col("language"))
    return scored.withColumn("score", 1 / (1 + F.exp(threshold - F.col("logit")))).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic all documents are, learned from the labelled ones."""
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    return toxicity_scores(docs, labels)
