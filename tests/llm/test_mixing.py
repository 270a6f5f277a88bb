from collections import defaultdict

import pytest

from helpwise.llm.mixing import mixed_documents, mixture

SCHEMA = "doc_id long, text string, source string, size int, n_chars long"


def rows():
    sizes = {"a": [3, 0, 50, 7], "b": [400] * 9, "é": [1], None: [20, 20], "zero": [0, 0], "z": [1000]}
    out = []
    for source, counts in sizes.items():
        for n in counts:
            out.append((len(out) * 3, "w \t" * n if n else (None if len(out) % 2 else " "), source, -1, 3 * n))
    return out


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, fix the sources that are over, share the rest again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_budgets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = {r.doc_id: r for r in mixture(docs).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, text, source, *_ in rows():
        n = len((text or "").split())
        assert got[doc_id].size == n
        assert 0 <= got[doc_id].taken <= 3 * n
        sizes[source] += n
        taken[source] += got[doc_id].taken
    targets = expected_targets(sizes)
    for doc_id, _, source, *_ in rows():
        assert got[doc_id].target == pytest.approx(targets[source])
        assert got[doc_id].source_size == sizes[source]
    assert all(taken[s] == pytest.approx(targets[s], abs=0.51) for s in sizes)
    again = {r.doc_id: r.taken for r in mixture(docs.repartition(5)).collect()}
    assert again == {k: r.taken for k, r in got.items()}


def test_documents_of_the_mix(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    words = defaultdict(int)
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words == {r.doc_id: r.taken for r in mixture(docs).collect() if r.taken}


def test_no_documents(spark):
    assert mixture(spark.createDataFrame([], SCHEMA)).count() == 0
