import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from helpwise.llm.token_links import Chunks, aligned, common_cuts, document_token_links

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
WHOLE_A, WHOLE_B = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
WHOLE_A.encode_special_tokens = True
BYTE_OF = {}
_plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF.update({chr(b): b for b in _plain})
BYTE_OF.update({chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _plain)})


def plain(text):
    """(a ids, b ids, groups) by encoding the whole text and comparing all pairs of ends."""
    if not text:
        return [], [], []
    a, b = WHOLE_A.encode(" " + text, add_special_tokens=False).ids, WHOLE_B.encode(text)
    in_a = [bytes(BYTE_OF[c] for c in WHOLE_A.id_to_token(i)) for i in a]
    in_b = [bytes([int(p[3:5], 16)]) if WHOLE_B.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, WHOLE_B.id_to_piece(b))]
    if b"".join(in_a) != (" " + text).encode() or b"".join(in_b) != (" " + text).encode():
        return [], [], []
    groups, i, j, own, other = [], 0, 0, 0, 0
    for k in range(len(a)):
        own += len(in_a[k])
        while other < own:
            other += len(in_b[j])
            j += 1
        if own == other:
            before = groups[-1][2:] if groups else (0, 0)
            groups.append((a[before[0] : k + 1], b[before[1] : j], k + 1, j))
    return a, b, [(x, y) for x, y, *_ in groups]


def named(groups):
    return ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)


ODD = st.text(
    alphabet=st.one_of(st.sampled_from("abc's THE\n\t.,!*$<|>019_\x1c▁  ̈\0😀ß"), st.characters(codec="utf-8")), max_size=40
)


@settings(max_examples=400, deadline=None)
@given(ODD)
def test_chunks_align_as_the_whole_text_does(text):
    chunks = Chunks(A, B)
    at, _ = chunks.read([text])
    got = "" if chunks.column(Chunks.WRONG)[at].any() else ";".join(chunks.groups[k] for k in at)
    assert got == named(plain(text)[2])


def test_common_cuts():
    a, b = common_cuts(np.array([2, 1, 3]), np.array([1, 2, 3]))
    assert a.tolist() == b.tolist() == [2, 3]


TEXTS = [
    None, "", " ", "the the cat's 😀 \n\n  end ", "Überraschung, naïve façade!", "▁", "the cat", "the cat", "<s> <|endoftext|>",
    "x" * 5000, "the " * 3000, "日本語のテキスト and ünïcödé", "a" + " " * 3000 + "b", "$$$%%% 😀😀😀",
]


@pytest.mark.parametrize("most", [1_000_000, 5])
def test_counts_over_all_documents(spark, most):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, docs int, pair string").repartition(3)
    links = [Counter((x, y) for a, b in plain(t)[2] for x in a for y in b) for t in TEXTS]
    counts = Counter(pair for own in links for pair in own)
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = aligned(docs, A, B, most=most).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        (a, b, groups), own = plain(TEXTS[r.doc_id]), links[r.doc_id]
        assert tuple(r) == (
            r.doc_id, len(a), len(b), len(groups), own.total(), named(groups),
            sum(n for p, n in own.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in own.items()),
        )


def test_no_documents(spark):
    assert aligned(spark.createDataFrame([], "doc_id long, text string"), A, B).count() == 0


def test_columns(spark, sf0001):
    assert document_token_links(spark, sf0001).columns == [
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    ]
