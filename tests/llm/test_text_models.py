"""Held-out accuracy of the classifiers, and odd rows, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from helpwise.llm.quality import KINDS, quality_scores, text_features
from helpwise.llm.toxicity import best_cut, toxicity_scores

ODD = [(9000, None), (9001, ""), (9002, " \n"), (9003, "word " * 20000), (9004, "word " * 20000)]
SCHEMA = "doc_id long, text string, score string"


def made_up(spoil, n=700):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghi") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(n):
        text, bad = [rng.choice(words) for _ in range(rng.randrange(20, 80))], i % 3 == 0
        rows.append((i, " ".join(spoil(text, rng) if bad else text), "x"))
        labels.append((i, bad))
    return [*rows, *((i, t, None) for i, t in ODD)], labels


def check(scores, labels, held_out):
    rows = {r.doc_id: r for r in scores.collect()}
    tested = [(rows[i], bad) for i, bad in labels if rows[i].held_out]
    assert len(rows) == len(labels) + len(ODD) and len(tested) > held_out
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert rows[9000].score == rows[9001].score and rows[9003].score == rows[9004].score
    return sum(r.predicted == bad for r, bad in tested) / len(tested)


def test_quality(spark):
    rows, labels = made_up(lambda text, rng: [w.upper() + "!!" if rng.random() < 0.7 else w for w in text])
    known = spark.createDataFrame([(i, int(not bad)) for i, bad in labels] + [(9000, None)], "doc_id long, quality int")
    scores = quality_scores(spark.createDataFrame(rows, SCHEMA), known)
    assert check(scores, [(i, not bad) for i, bad in labels], 100) > 0.97


def test_quality_threshold_keeps_the_share_of_bad_documents(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(3000):
        bad = i % 8 == 0
        loud = rng.gauss(0.5 if bad else 0.35, 0.1)
        rows.append((i, " ".join("WORD" if rng.random() < loud else "word" for _ in range(60)), "x"))
        labels.append((i, int(not bad)))
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = quality_scores(spark.createDataFrame(rows, SCHEMA), known, most_labels=400).collect()
    assert abs(sum(r.predicted == 0 for r in scores) / len(scores) - 1 / 8) < 0.03


def test_distinct_words_of_the_whole_text():
    varied = " ".join(f"w{i}" for i in range(200))
    shares = text_features(pa.array([varied, varied + " again" * 600, varied + " " + varied]))[:, len(KINDS) + 1]
    assert shares.tolist() == [1, (200 + 3) / 800, 1]


def test_toxicity(spark):
    rows, labels = made_up(lambda text, rng: [*text[:9], rng.choice(("Badword!", "insult")), *text[9:]])
    known = spark.createDataFrame([(i, int(bad)) for i, bad in labels] + [(9000, None)], "doc_id long, toxic int")
    assert check(toxicity_scores(spark.createDataFrame(rows, SCHEMA), known), labels, 80) > 0.95


def test_toxicity_threshold_follows_the_share_of_toxic_documents(spark):
    """One document in ten is toxic; a word that a fifth of either kind holds must not count against clean ones."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(4000):
        bad = i % 10 == 0
        text = [f"w{rng.randrange(300)}" for _ in range(30)]
        word = ("insult" if rng.random() < 0.8 else "crude") if bad else "crude" if rng.random() < 0.2 else "fine"
        rows.append((i, " ".join([*text[:9], word, *text[9:]]), "x"))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows, SCHEMA)
    for known in (1000, 4000):
        scores = toxicity_scores(docs, spark.createDataFrame(labels[:known], "doc_id long, toxic int"), most_labels=600).collect()
        assert sum(r.predicted != labels[r.doc_id][1] for r in scores if r.held_out) / sum(r.held_out for r in scores) < 0.04


def test_best_cut():
    z = np.array([-2.0, -1, 0, 3, 4])
    assert best_cut(z, np.array([5, 3, 1, 0, 0]), np.array([0, 0, 0, 2, 2])) == 1.5
    assert best_cut(z, np.array([9, 9, 9, 9, 9]), np.array([1, 1, 1, 1, 1])) == 4.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (2, None, "")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.predicted for r in quality_scores(docs, none).collect()} == {1}
    assert {r.predicted for r in toxicity_scores(docs, none).collect()} == {0}
    assert quality_scores(docs.limit(0), none).count() == 0 == toxicity_scores(docs.limit(0), none).count()
