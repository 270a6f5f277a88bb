import hashlib
from base64 import b64decode

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from helpwise.llm.fingerprints import compared_with_next, winnow


@given(st.text("abé ", max_size=60), st.text("cdé", min_size=14, max_size=30), st.text("ab", max_size=40))
def test_shared_passage_shares_a_hash(before, shared, after):
    a, b = winnow(before + shared, 5, 10), winnow(shared + after, 5, 10)
    assert set(a[0]) & set(b[0])
    assert np.all(np.diff(a[1]) >= 0) and (a[1] < len(before + shared)).all()


def test_rightmost_of_equal_hashes():
    assert winnow("a" * 30, 3, 8)[1].tolist() == list(range(7, 28))


@pytest.mark.parametrize(("band", "most_bands"), [(2, 100), (2, 3), (1000, 100)])
def test_neighbours_and_edits(spark, band, most_bands):
    texts = {i * 3: ("é%d " % (i % 7)) * i for i in range(40)} | {500: None, 501: "x" * 3000, 502: "x" * 3000}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, band int").repartition(5)
    got = {r.doc_id: r for r in compared_with_next(docs, band, most_bands).collect()}
    order = sorted(texts, reverse=True)
    assert set(got) == set(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, other = texts[i] or "", texts[after] or ""
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        assert got[i].n_chars == len(own)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        marks = np.frombuffer(b64decode(got[i].fingerprint), ">u4").tolist()
        placed = [(at, mark) for mark, places in zip(marks, got[i].positions, strict=True) for at in places]
        assert sorted(placed) == [(at, mark) for mark, at in zip(*winnow(own), strict=True)]
        assert 0 <= got[i].near_edited <= 1 and (edited != own or got[i].near_edited == 1)
    assert got[502].fingerprint == got[501].fingerprint and got[502].near_next == 1


def test_short_texts_stay_near_their_edited_copies(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choice(words, 60))[: rng.integers(50, 201)] for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.near_edited > r.near_next + 0.1 for r in compared_with_next(docs).collect())


def test_few_documents(spark):
    one = spark.createDataFrame([(4, "abcd")], "doc_id long, text string")
    assert compared_with_next(one).first().edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert compared_with_next(one.limit(0)).count() == 0
