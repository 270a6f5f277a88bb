"""All addresses and numbers here are made up for the test."""

import hashlib
import os
import re

from helpwise.llm.personal_data import KINDS, document_personal_data, find_personal_data, vote_chances

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """The strict spans by Python's own matcher."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]:
                out.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(out)


TEXTS = [
    None, "", "é😀 a.b@c.de, x@y.z_q@r.st @a.b a@b a@b.c.", "é 1.2.3.4 300.1.1.1 1.2.3.4.5.6.7.8 001.002.003.004 1.2.3",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111", "+1 (999) 555-0100. +12 +1 2 3 4 5 6 7 8 9-",
    "7" * 30000, "a" * 30000 + "@", "+" + "1 " * 5000, "a@b.c" * 3, "1 " * 4000,
    "é x.y@example.com " * 5000,
] + [f"please call (999) 555-0{k:03d} today, or +1 (999) 555-0{k:03d}; order 123456{k:03d}7" for k in range(100, 160)]


def test_matches_plain_patterns_and_adds_local_numbers(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, email string")
    added = 0
    for r in find_personal_data(docs).collect():
        got = sorted((s.start, k, s.stop) for k, kind in enumerate(KINDS) for s in r[kind])
        assert got == plain(TEXTS[r.doc_id]), r.doc_id
        for s in r.more:
            assert all(s.stop <= a or b <= s.start for a, _, b in got)
            added += r.doc_id >= 12 and TEXTS[r.doc_id][s.start : s.stop].startswith("(999)")
    assert added == 60


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    for r in document_personal_data(spark, sf0001).collect():
        spans = plain(texts[r.doc_id])
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(k == j for _, k, _ in spans) for j in range(4)]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_reliable_labelers_outvote(spark):
    chances = vote_chances({(1, 1, 1): 50, (0, 0, 0): 50, (1, 1, 0): 5, (0, 0, 1): 5})
    assert chances[1, 1, 0] > 0.5 > chances[0, 0, 1]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
