import random
import re

import numpy as np
import pytest

from helpwise.llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(rows, words, percent):
    """Every pair compared, for (doc_id, text) rows."""
    sets = {}
    for i, text in rows:
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    lead = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((lead[a], lead[b]))
                lead = {k: low if v == high else v for k, v in lead.items()}
    return {i: (len(sets[i]), lead[i]) for i in ids}


def made_up_texts(seed=3):
    """Texts invented for the test: near copies in groups, a passage many share, and odd rows."""
    rng = random.Random(seed)
    def word():
        return "".join(rng.choice("abcdéf") for _ in range(4))

    passage = [word() for _ in range(12)]
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((5, 40, 120)))]
        for _ in range(rng.choice((1, 3, 9))):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy + passage * rng.randrange(2)))
    rows += [None, "", " \n\t", "one", "One", "one two", "ONE\ttwo", "É x y z", "é x y z", "a b c d", "a b c d a b c d"]
    return [(i * 7 % 1009, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 1000), (5, 80, 3), (2, 50, 4)])
def test_matches_comparing_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, words, percent).collect()}
    assert got == brute(rows, words, percent)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.ngram_components(docs).count() == 0


def test_tree_finds_each_pair_once():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 30, rng.integers(1, 25))) for _ in range(60)]
    sizes = np.array([len(s) for s in sets])
    found = [tuple(sorted((int(i), int(j)))) for i, others in ngram_join.tree_links(sets, sizes, 60) for j in others]
    expected = [
        (a, b) for a in range(60) for b in range(a + 1, 60)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))
    ]
    assert sorted(found) == expected
