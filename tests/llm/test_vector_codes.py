import hashlib
import math
import os

import numpy as np
import pytest

from helpwise.llm.vector_codes import Slices, compressed, embedding_codes, restored


def plain(rows, parts, entries, rounds, scale=4096):
    """Codes and codebooks by comparing every part with every entry, in Python's own integers."""
    rows = {i: [math.floor(scale * x) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(rows.values()))) // parts
    out, books = {i: [] for i in rows}, []
    for p in range(parts):
        own = {i: v[p * width : (p + 1) * width] for i, v in rows.items()}
        book = list(own.values())[:entries]
        for last in [False] * rounds + [True]:
            near = {i: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book)) for i, v in own.items()}
            if not last:
                for k in range(len(book)):
                    members = [own[i] for i, (_, n) in near.items() if n == k]
                    if members:
                        book[k] = [sum(c) // len(members) for c in zip(*members)]
        for i, found in near.items():
            out[i].append(found)
        books.append(book)
    return {i: (bytes(k for _, k in found), sum(d for d, _ in found)) for i, found in out.items()}, books


def test_slices_find_the_first_nearest_entry():
    rng = np.random.default_rng(3)
    for entries, span in ((1, 5), (16, 4), (64, 1000)):
        book, rows = rng.integers(-span, span, (entries, 3)), rng.integers(-span, span, (500, 3))
        far = ((rows[:, None] - book[None]) ** 2).sum(axis=2)
        code, error = Slices(book).nearest(rows)
        assert code.tolist() == far.argmin(axis=1).tolist()
        assert error.tolist() == far.min(axis=1).tolist()


def test_equals_comparing_all(spark):
    rng = np.random.default_rng(4)
    rows = {int(i): rng.normal(0, 0.2, 8).tolist() for i in rng.permutation(300)}
    rows |= {400 + i: rows[i] for i in range(20)}
    odd = [(900, None), (901, []), (902, [0.1] * 7), (903, [0.1] * 7 + [None]), (904, [0.1] * 7 + [math.inf]), (905, [math.nan] * 8)]
    df = spark.createDataFrame([(i, v, None, 5) for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, label int, code int")
    codes, books = compressed(df.repartition(5), parts=4, entries=7, rounds=3)
    expected, expected_books = plain(rows, 4, 7, 3)
    found = codes.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected and len(found) == len(rows)
    assert books.tolist() == expected_books
    back = restored([expected[5][0]], books)[0]
    assert np.abs(back - rows[5]).max() < 1
    assert abs(((4096 * (back - rows[5])) ** 2).sum() ** 0.5 - expected[5][1] ** 0.5) < 3


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, _ = compressed(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (2, [1e30, -1e30, 0.0], 1)], schema), parts=2)
    assert {(r.vec_id, bytes(r.code), r.error) for r in codes.collect()} == {(1, b"\0\0", 0), (2, b"\1\1", 0)}
    assert compressed(spark.createDataFrame([], schema))[0].count() == 0
    with pytest.raises(ValueError):
        compressed(spark.createDataFrame([], schema), entries=65)


def test_table(spark, sf0001):
    table = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()
    expected, books = plain({r.vec_id: r.embedding for r in table if r.embedding is not None}, 8, 16, 6)
    by_label = {}
    for r in table:
        if r.vec_id in expected:
            by_label[r.label] = by_label.get(r.label, 0) + expected[r.vec_id][1]
    label = {r.vec_id: r.label for r in table}
    checksum = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    rows = embedding_codes(spark, sf0001).collect()
    assert {tuple(r) for r in rows} == {(i, c.hex(), e, by_label[label[i]], checksum) for i, (c, e) in expected.items()}
    assert len(rows) == len(expected)
