import random

from helpwise.llm.line_dedup import without_repeats


def brute(rows, words):
    """Look up every run of lines with enough words among all earlier runs."""
    first, gone = {}, {}
    runs = []
    for doc_id, text in sorted(rows):
        lines = [(k, tuple(x.lower().split())) for k, x in enumerate((text or "").split("\n")) if x.split()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x) for _, x in lines[a:b]) >= words:
                    key = tuple(x for _, x in lines[a:b])
                    runs.append((key, doc_id, lines[a][0], lines[b - 1][0] + 1))
                    first.setdefault(key, runs[-1][1:])
    for key, doc_id, a, b in runs:
        d, _, stop = first[key]
        if doc_id > d or a >= stop:
            gone.setdefault(doc_id, set()).update(range(a, b))
    out = {}
    for doc_id, text in rows:
        blank = {k for k, x in enumerate((text or "").split("\n")) if not x.split()}
        drop = gone.get(doc_id, set())
        out[doc_id] = [x for k, x in enumerate((text or "").split("\n")) if k not in drop and k not in blank]
    return out


def test_matches_looking_up_every_run(spark):
    rng = random.Random(4)
    pool = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.choice((1, 2, 3, 6, 11)))) for _ in range(25)]
    rows = [(i * 5 % 101, "\n".join(rng.choice([*pool, "", " "]) for _ in range(rng.randrange(14)))) for i in range(60)]
    rows += [(200, None), (201, ""), (202, "\n"), (203, rows[0][1]), (204, rows[0][1].upper()), (205, "é " * 12)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, starts int, removed string")
    expected = brute(rows, 10)
    for r in without_repeats(docs, words=10).collect():
        assert [x for x in (r.text or "").split("\n") if x.split()] == expected[r.row.doc_id], r
        assert r.row.removed == "x"
        assert r.removed == 0 or r.text != r.row.text


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
