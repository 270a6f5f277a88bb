import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from helpwise.llm.packing import binary_lengths, pack, word_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)


def ids_of(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(deadline=None)  # the first text also loads the tokenizer
@given(st.text(alphabet=st.one_of(st.sampled_from("abcÉßÿ' \n\t.,!*<|>019_\x1c ̈Σσİµª×"), st.characters(codec="utf-8")), max_size=40))
def test_word_by_word_encoding_equals_whole_text(text):
    assert np.frombuffer(word_ids(PATH).encode(text), "<u4").tolist() == ids_of(text)


def test_special_token_text():
    for text in ("a <|endoftext|> b", "a<|endoftext|>b", "it's WE'LL 'tis"):
        assert np.frombuffer(word_ids(PATH).encode(text), "<u4").tolist() == ids_of(text)


def test_binary_lengths():
    assert binary_lengths(4096 * 2 + 5, 4096) == [4096, 4096, 4, 1]
    assert all(sum(binary_lengths(n, 64)) == n for n in range(1, 300))


def test_round_trip(spark):
    texts = {1: "Hello, wörld!\nAgain  again.", 2: None, 3: "", 5: "word " * 3000, 9: "x" * 5000, 10: "Hello, wörld!\nAgain  again."}
    docs = spark.createDataFrame([(k, v, 7, 8) for k, v in texts.items()], "doc_id long, text string, ids int, start int")
    rows = pack(docs, PATH, most=1024).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.offset == 0 for r in pieces)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*ids_of(text or ""), 2]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert zlib.crc32(np.array([2], "<u4").tobytes()) == zlib.crc32(next(r.ids for r in rows if r.doc_id == 3))


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
